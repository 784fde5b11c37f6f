"""Staged tables."""

import time

from tidewater.session import stage


def test_shuffle_files_go_once_a_table_is_staged(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffled()
    staged = stage(spark.range(1000).repartition(3, "id"), "rows")
    patience = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < patience:
        time.sleep(0.1)
    assert not shuffled() - before
    assert staged.count() == 1000
