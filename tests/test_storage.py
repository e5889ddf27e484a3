"""Split quotas, parameter checks and stored tables."""

import pytest
from pyspark.sql import functions as F
from lanewatch.plans import jobs

from conftest import data_dir


def test_only_written_recordings_are_read_back(spark, tmp_path):
    out = str(tmp_path / "windows")
    larger = jobs.write_window_partitions(spark, data_dir("sf0.01"), out)
    assert larger.count() == spark.read.parquet(data_dir("sf0.01") + "/conflict_windows.parquet").count()
    source = spark.read.parquet(data_dir("sf0.001") + "/conflict_windows.parquet")
    back = jobs.write_window_partitions(spark, data_dir("sf0.001"), out)
    key = ["recId", "laneId", "t0"]
    assert sorted(map(tuple, back.select(key).collect())) == sorted(map(tuple, source.select(key).collect()))
    assert back.agg(F.countDistinct("recId")).first()[0] == source.agg(F.countDistinct("recId")).first()[0]
