import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlake.llm.pieces import encode_and_decode
from orderlake.llm.token_counts import with_token_count


@pytest.fixture
def odd_texts():
    rng = random.Random(1)
    letters = "aeinst rth▁ \n\t  éß<s>0x0A日本語の한😀\x00'’"
    texts = ["", "  ", " a  b ", "\n\n", "▁▁ x", "a" * 500, "<s> </s><unk><0x0A>", "ab" * 300, " " * 40 + "x", "in" * 3000,
             "a<|endoftext|>b <|endoftext|> ", "it's we'll  DON'T"]
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(600)]


def test_pieces_equal_those_of_the_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    frame = spark.createDataFrame([*enumerate(odd_texts), (9999, None)], "doc_id long, text string").selectExpr("*", "1 AS ids")
    rows = encode_and_decode(frame, "text", path).collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)
    assert encode_and_decode(frame.limit(0), "text", path).count() == 0


def test_token_counts_equal_those_of_the_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    frame = spark.createDataFrame([*enumerate(odd_texts), (9999, None)], "doc_id long, text string")
    for row in with_token_count(frame, "text", path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
