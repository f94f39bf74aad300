"""Side tables are broadcast only when they are small in rows and in size."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators.joins import join_side_table


@pytest.mark.parametrize(("limits", "broadcast"), [({}, True), ({"row_limit": 9}, False), ({"char_limit": 5000}, False)])
def test_broadcast_follows_the_measured_size(spark, capsys, limits, broadcast):
    side = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("wide"), F.lit(None).cast("binary").alias("none"))
    joined = join_side_table(spark.range(20).hint("merge"), side, "id", **limits)
    joined.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcast
    assert joined.count() == 10


def test_empty_side_table(spark):
    assert join_side_table(spark.range(3), spark.range(0), "id", "left").count() == 3
