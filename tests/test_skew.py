"""A renter and a film each holding a third of all rentals: results stay exact and the
skewed joins only see pre-aggregated rows.

All tables here are generated for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, norm, same_bag
from reelytics import RentalTables
from reelytics.plans import cities, hours, revenue
from reelytics.sources.schemas import TABLE_COLUMNS

N_RENTALS = 30000


def build(spark, folder):
    def write(name, df):
        cols = [c.name for c in TABLE_COLUMNS[name]]
        full = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols])
        full.write.parquet(os.path.join(folder, f"{name}.parquet"))

    write("category", spark.createDataFrame([(1, "Drama"), (2, "Comedy"), (3, "Horror")],
                                            "category_id long, name string"))
    write("city", spark.createDataFrame([(1, "Aden"), (2, "Al-Ayn"), (3, "Oslo")], "city_id long, city string"))
    films = spark.range(1, 201).select(F.col("id").alias("film_id"), F.concat(F.lit("F"), F.col("id")).alias("title"),
                                       F.lit(3).alias("rental_duration"))
    write("film", films)
    write("film_category", spark.range(1, 201).select(F.col("id").alias("film_id"),
                                                      (F.col("id") % 3 + 1).alias("category_id")))
    write("inventory", spark.range(1, 1001).select(F.col("id").alias("inventory_id"),
                                                   (F.col("id") % 200 + 1).alias("film_id"),
                                                   (F.col("id") % 2 + 1).alias("store_id")))
    write("address", spark.range(1, 101).select(F.col("id").alias("address_id"), (F.col("id") % 3 + 1).alias("city_id")))
    write("renter", spark.range(1, 101).select(F.col("id").alias("customer_id"), F.col("id").alias("address_id"),
                                               F.lit(1).cast("int").alias("active"), F.lit("R").alias("first_name"),
                                               F.lit("R").alias("last_name")))
    rid = F.col("id")
    # A third of the rentals go to renter 1, and a third to copies of film 1.
    customer = F.when(rid % 3 == 0, F.lit(1)).otherwise(rid % 100 + 1)
    copy = F.when(rid % 3 == 1, (rid % 5) * 200 + 200).otherwise(rid % 1000 + 1)
    start = F.make_timestamp_ntz(F.lit(2024), F.lit(1), (rid % 28 + 1).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    rentals = spark.range(1, N_RENTALS + 1).select(
        rid.alias("rental_id"), start.alias("rental_date"), copy.alias("inventory_id"), customer.alias("customer_id"),
        F.when(rid % 50 == 0, F.lit(None)).otherwise(start + F.make_dt_interval(F.lit(0), (rid % 90).cast("int")))
        .alias("return_date"),
        F.lit(1).alias("staff_id"), start.alias("last_update"))
    write("rental", rentals)
    write("payment", spark.range(1, N_RENTALS + 1).select(
        F.col("id").alias("payment_id"), F.col("id").alias("rental_id"), F.lit(1).alias("customer_id"),
        (F.col("id") % 7 + 0.99).cast("decimal(12,2)").alias("amount"),
        F.lit("2024-02-01 00:00:00").cast("timestamp_ntz").alias("payment_date")))
    write("actor", spark.createDataFrame([], "actor_id long"))
    write("film_actor", spark.createDataFrame([], "actor_id long, film_id long"))


@pytest.fixture(scope="module")
def skewed(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="reelytics-skew-")
    build(spark, folder)
    return folder


@pytest.mark.parametrize("report,sql", [
    (hours.category_city_rental_hours, hours.CATEGORY_CITY_RENTAL_HOURS_SQL),
    (hours.top_category_by_rental_hours, hours.TOP_CATEGORY_BY_RENTAL_HOURS_SQL),
    (revenue.revenue_by_category_and_city, revenue.REVENUE_BY_CATEGORY_AND_CITY_SQL),
    (cities.city_rental_activity, cities.CITY_RENTAL_ACTIVITY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_exact_under_skew(spark, skewed, report, sql):
    got = [tuple(norm(x) for x in r) for r in report(RentalTables.load(spark, skewed)).collect()]
    want = [tuple(norm(x) for x in r) for r in duck(skewed).execute(sql).fetchall()]
    assert got and same_bag(got, want)


def test_renter_join_sees_aggregated_rows(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = hours.category_city_rental_hours(RentalTables.load(spark, skewed))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.split("\n")
    idx = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(customer_id" in line]
    assert idx, plan
    # Directly below the shuffle on the renter key is the final (film, renter) aggregate.
    below = lines[idx[0] + 1]
    assert "HashAggregate(keys=[film_id" in below and "customer_id" in below, below
