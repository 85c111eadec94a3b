import os
import time

import pytest

from orderlake.operators.gates import GateError
from orderlake.session import freed_shuffles
from orderlake.sources.staging import briefly_staged


def test_a_brief_copy_is_removed_when_it_has_been_used(spark):
    with pytest.raises(GateError), briefly_staged(spark.range(3), "brief") as copy:
        folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
        assert os.path.exists(folder) and copy.count() == 3
        raise GateError("stopped")
    assert not os.path.exists(folder)


def test_shuffle_files_go_with_their_query(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    with freed_shuffles():
        spark.range(1000).repartition(4, "id").write.format("noop").mode("overwrite").save()
    waited = time.time() + 20
    while files() > before and time.time() < waited:
        time.sleep(0.2)
    assert files() <= before


def _files(spark, files):
    return spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, length long, content binary")


def test_check_dataset_gate(spark):
    from orderlake.operators.gates import check_dataset

    df = spark.range(3).withColumnRenamed("id", "k")
    assert check_dataset(df, ["k"], "t", expected_rows=3) == 3
    with pytest.raises(GateError):
        check_dataset(df, ["k", "missing"], "t")
    with pytest.raises(GateError):
        check_dataset(df, ["k"], "t", expected_rows=4)
