"""What a written table leaves behind."""

import os
import time

import pytest

from tillstream.llm import tables
from tillstream.sinks import files


@pytest.mark.parametrize("keep", [tables.kept, files.kept])
def test_shuffle_files_go_when_a_table_is_written(spark, keep):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}
    before = shuffled()
    keep(spark.range(10_000).repartition(3, "id"), "numbers")
    end = time.time() + 10  # Spark deletes them in the background
    while shuffled() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffled() - before
