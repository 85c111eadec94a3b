import random

from pyspark.sql import functions as F

from orderlake.llm.toxicity import toxicity, train, train_on_sample


def labelled_texts(count, seed):
    """Invented sentences; a toxic one holds one of two insults made up for the test."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(30)]
        if toxic := int(rng.random() < 0.3):
            text[rng.randrange(30)] = rng.choice(["blorgface", "Zwackhead!"])
        rows.append((i, " ".join(text), toxic))
    return rows


def test_unseen_texts_and_disguised_insults_are_recognised(spark):
    rows = labelled_texts(600, 3)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, toxic int")
    model = train_on_sample(docs, labels, "doc_id", "text", "toxic")
    more = [(1000, "you b-l-o-r-g-f-a-c-e"), (1001, "you blorgXface"), (1002, "z w a c k h e a d"), (1003, None), (1004, "")]
    scored = {r.doc_id: r.score for r in docs.union(spark.createDataFrame(more, docs.schema))
              .select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()}
    unseen = [(scored[i], toxic) for i, _, toxic in rows[400:]]
    assert sum((score >= 0.7) == bool(toxic) for score, toxic in unseen) >= 0.98 * len(unseen)
    assert scored[1000] >= 0.7 and scored[1001] > 0.3 and scored[1002] >= 0.7
    assert scored[1003] == scored[1004] < 0.5


def test_one_class_or_no_labels_give_one_score():
    for texts, labels in (([], []), (["a b"], [0]), (["a b"], [1])):
        assert len(set(train(texts, labels).score(["x", "", "a b"], {}))) == 1


def test_numbers_are_not_taken_for_insults():
    rows = labelled_texts(400, 5)  # with another made-up insult, whose letters once had the codes of digits
    model = train([t.replace("blorgface", "mopsurn").replace("Zwackhead!", "mopsurn") for _, t, _ in rows], [r[2] for r in rows])
    insult, number = model.score(["such a mopsurn today", "order number 0236851 shipped"], {})
    assert insult >= 0.7 and number < 0.5
