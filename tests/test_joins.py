"""The size-checked joins give the same rows whether or not a side is broadcast."""

import pytest
from pyspark.sql import functions as F
from reelmine.operators import joins
from tests.helpers import rows


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.reelmine.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.reelmine.broadcastMaxRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_dealt_by_a_key_get_more_partitions_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    df = joins.dealt_by(spark.range(400).selectExpr("id % 50 AS k", "id"), "k")
    assert df.rdd.getNumPartitions() == 40
    assert df.select("k", F.spark_partition_id()).distinct().count() == df.select("k").distinct().count() == 50
