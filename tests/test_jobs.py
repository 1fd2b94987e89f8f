"""Write jobs: reruns, restarts, partition laws and input checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of, same_bag, tables
from reelytics import MissingInputError, RentalTables, jobs
from reelytics.plans import batch, quality
from reelytics.sources.schemas import TABLE_NAMES
from reelytics.sources.tables import load_typed_tables, read_table


def test_missing_table_is_named(spark, scratch):
    t = RentalTables.load(spark, scratch)
    with pytest.raises(MissingInputError, match="category"):
        load_typed_tables(t)


def test_missing_column_is_named(spark, scratch, folders):
    path = os.path.join(scratch, "city.parquet")
    spark.read.parquet(os.path.join(folders["sf0.001"], "city.parquet")).drop("city").write.parquet(path)
    with pytest.raises(MissingInputError, match="city"):
        read_table(spark, scratch, "city")


def test_unused_columns_may_be_missing_and_extra_ones_are_dropped(spark, scratch, folders):
    path = os.path.join(scratch, "category.parquet")
    (spark.read.parquet(os.path.join(folders["sf0.001"], "category.parquet"))
     .drop("last_update").withColumn("extra", F.lit(1)).write.parquet(path))
    df = read_table(spark, scratch, "category")
    assert df.columns == ["category_id", "name", "last_update"]
    assert df.where(F.col("last_update").isNotNull()).count() == 0


def test_dedup_load_is_idempotent_and_resumes(spark, scratch, folders):
    t = RentalTables.load(spark, folders["odd"])
    target = os.path.join(scratch, "rental")
    # A stop after part of a load: only some rows reached the target.
    quality.dedup_rentals(t.rental).where(F.col("rental_id") % 3 == 0).write.parquet(target)
    quality.write_dedup_rentals(t, target)
    quality.write_dedup_rentals(t, target)
    out = spark.read.parquet(target)
    n_ids = t.rental.select("rental_id").distinct().count()
    assert out.count() == n_ids == out.select("rental_id").distinct().count()
    again = quality.dedup_rentals(out)
    assert same_bag(rows_of(again), rows_of(out))


def test_quarantine_partitions_the_input(spark, scratch, folders):
    t = RentalTables.load(spark, folders["odd"])
    base = os.path.join(scratch, "q")
    clean, bad = quality.write_quarantine(t, base)
    quality.write_quarantine(t, base)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    assert n_clean + n_bad == t.rental.count()
    assert spark.read.parquet(clean).where(F.col("reason").isNotNull()).count() == 0
    assert spark.read.parquet(bad).where(F.col("reason").isNull()).count() == 0
    reasons = {r[0] for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"missing_inventory", "missing_customer", "negative_duration"}


def test_revenue_store_merges_once_and_survives_a_restart(spark, scratch, folders):
    t = RentalTables.load(spark, folders["odd"])
    store = batch.RevenueStore(spark, os.path.join(scratch, "store"))
    end = dt.date(2100, 1, 1)
    assert store.backfill(t, today=dt.date(2021, 7, 1)) == 1
    # A restarted process sees only the folder.
    store = batch.RevenueStore(spark, os.path.join(scratch, "store"))
    assert store.merge(t, dt.date(2021, 7, 1), end, today=end) == 2
    assert store.merge(t, dt.date(2021, 7, 1), end, today=end) == 2
    want = duck(folders["odd"]).execute(batch.INCREMENTAL_REVENUE_BY_CATEGORY_MERGE_SQL).fetchall()
    assert same_bag(rows_of(store.table()), [(n, float(r) if r is not None else None) for n, r in want])


def test_revenue_store_rerun_after_stop_before_log(spark, scratch, folders):
    t = RentalTables.load(spark, folders["odd"])
    root = os.path.join(scratch, "store2")
    store = batch.RevenueStore(spark, root)
    store.backfill(t, today=dt.date(2021, 1, 1))
    # Simulate a stop after the totals of merge 2 were written but before its log: write
    # a bogus totals folder for version 2 that a rerun must replace.
    spark.createDataFrame([("Bogus", None)], "name string, revenue decimal(22,2)") \
        .write.parquet(f"{root}/totals/version=2")
    store.backfill(t, today=dt.date(2100, 1, 1))
    names = {r[0] for r in store.table().collect()}
    assert "Bogus" not in names


def test_nightly_batch_writes_seven_reports(spark, folders):
    out = {r.report: r.rows_written for r in jobs.nightly_report_batch(spark, folders["sf0.001"]).collect()}
    assert set(out) == set(batch.NIGHTLY_REPORTS)
    assert out["top_revenue_category"] == 1


def test_integrity_report_lists_every_rule(spark, folders):
    rows = jobs.rental_integrity_report(spark, folders["odd"]).collect()
    assert len(rows) == 21 and len({(r.table_name, r.rule) for r in rows}) == 21
    t = RentalTables.load(spark, folders["odd"])
    repeated = t.rental.count() - t.rental.select("rental_id").distinct().count()
    assert repeated > 0 and any(r.table_name == "rental" and r.violations == repeated for r in rows)


def test_load_registers_typed_views(spark, folders):
    t = RentalTables.load(spark, folders["sf0.001"])
    counts = {r.table_name: r.row_count for r in load_typed_tables(t, prefix="typed_").collect()}
    assert len(counts) == 11
    assert spark.table("typed_rental").count() == counts["rental"]
    assert spark.table("typed_payment").schema["amount"].dataType.simpleString() == "decimal(12,2)"


def test_interval_durations_round_trip_to_seconds(spark, folders):
    folder = folders["odd"]
    intervals = jobs.rental_durations(spark, folder).select(
        "rental_id", F.col("duration").cast("decimal(20,6)").alias("s"))
    seconds = jobs.rental_duration_seconds(spark, folder).select("rental_id", F.col("seconds").alias("s"))
    assert same_bag(rows_of(intervals), rows_of(seconds))
    assert intervals.count() == RentalTables.load(spark, folder).rental.count()


def test_nightly_outputs_equal_the_reports(spark, folders, scratch):
    t = RentalTables.load(spark, folders["odd"])
    out = os.path.join(scratch, "nightly")
    batch.nightly_report_batch(t, out)
    for name, report in batch.NIGHTLY_REPORTS.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert same_bag(rows_of(written), rows_of(report(t))), name


def test_a_rewritten_table_is_checked_again(spark, scratch, folders):
    path = os.path.join(scratch, "city.parquet")
    source = spark.read.parquet(os.path.join(folders["sf0.001"], "city.parquet"))
    source.write.parquet(path)
    assert RentalTables.load(spark, scratch).city.count() == source.count()
    source.drop("city").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingInputError, match="city"):
        RentalTables.load(spark, scratch).city


def test_an_unfinished_payment_day_is_not_merged(spark, scratch, folders):
    t = RentalTables.load(spark, folders["odd"])
    store = batch.RevenueStore(spark, os.path.join(scratch, "store3"))
    day = t.payment.agg(F.to_date(F.max("payment_date"))).first()[0]
    assert store.merge(t, day, day, today=day) == 0
    assert store.merge(t, day, day, today=day + dt.timedelta(days=1)) == 1
    assert [r.day for r in store.merged_days().collect()] == [day]


def test_a_repeated_rental_counts_once_in_store_revenue_and_staff_activity(spark, scratch):
    at = "2021-03-04 10:00:00"
    t = tables(spark, {
        "film": (["film_id"], [(1,)]),
        "inventory": (["inventory_id", "film_id", "store_id"], [(10, 1, 7)]),
        "rental": (["rental_id", "inventory_id", "customer_id", "staff_id", "rental_date"],
                   [(100, 10, 1, 3, at), (100, 10, 1, 3, at), (101, 10, 1, None, at)]),
        "payment": (["payment_id", "rental_id", "staff_id", "amount", "payment_date"],
                    [(1, 100, 3, "2.50", at), (2, 101, 4, "1.00", at), (3, None, 4, None, at)]),
    })
    for name in TABLE_NAMES:
        t.table(name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    month = dt.date(2021, 3, 1)
    assert rows_of(jobs.store_revenue_by_month(spark, scratch)) == [(7, month, 3.5)]
    assert same_bag(rows_of(jobs.staff_activity_by_month(spark, scratch)),
                    [(3, month, 1, 2.5), (4, month, 0, 1.0), (None, month, 1, None)])
