"""Physical-plan properties that matter at scale."""

import pytest

from reelytics import RentalTables
from reelytics.plans import  hours, revenue


@pytest.fixture(scope="module")
def t(spark, folders):
    return RentalTables.load(spark, folders["sf0.001"])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_are_pruned_at_the_scan(t):
    p = plan(hours.top_category_by_rental_hours(t))
    assert "ReadSchema: struct<rental_date:timestamp_ntz,inventory_id:bigint,customer_id:bigint," \
           "return_date:timestamp_ntz>" in p
    assert "staff_id" not in p and "description" not in p


def test_segments_read_rentals_once(t):
    p = optimized(hours.top_category_by_rental_hours(t))
    assert p.count("Relation [rental_id") == 1


def test_top_one_per_group_is_an_aggregate(t):
    p = optimized(hours.top_category_by_rental_hours_per_city(t))
    assert "Window" not in p and "min(struct(" in p


def test_dense_rank_all_matches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from reelytics.operators.ranking import dense_rank_all

    df = spark.range(0, 5000).select((F.col("id") % 997).alias("v"), F.col("id"))
    df = df.union(spark.createDataFrame([(None, -1)], "v long, id long"))
    want = {r.id: r.r for r in df.select("id", F.dense_rank().over(
        Window.orderBy(F.col("v").desc_nulls_first())).alias("r")).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranked = dense_rank_all(df, "v", "r", nulls_first=True, partitions=7)
            got = {r.id: r.r for r in ranked.collect()}
            executed = ranked._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.exchange.reuse", "true")
        assert got == want
        if reuse == "true":
            # Numbers and offsets come from one run of the range exchange: the exchange
            # above it (by partition number) is reused, so the whole subtree runs once.
            assert any("ReusedExchange" in line and "hashpartitioning(_part" in line
                       for line in executed.split("\n")), executed
