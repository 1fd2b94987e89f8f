"""Scheduled batch jobs: the nightly report run and the incremental revenue store."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import revenue
from ..sources.tables import RentalTables
from . import actors, cities, films, hours, revenue as revenue_reports
from .common import category_links, copies
from .revenue import CATEGORY_TOTALS

# The seven standing reports of the nightly run, by output name.
NIGHTLY_REPORTS = {
    "films_per_category": films.films_per_category,
    "top_actors_by_rentals": actors.top_actors_by_rentals,
    "top_revenue_category": revenue_reports.top_revenue_category,
    "films_not_in_inventory": films.films_not_in_inventory,
    "top_actors_in_category": actors.top_actors_in_category,
    "customer_activity_by_city": cities.customer_activity_by_city,
    "top_category_by_rental_hours": hours.top_category_by_rental_hours,
}


def nightly_report_batch(t: RentalTables, out_root: str, parallel: int = 4) -> DataFrame:
    """Run the seven standing reports over one loaded table set and write each.

    Tables are opened once (with their declared schemas) and shared by all
    reports; each report is written as Parquet to ``<out_root>/<report>``,
    replacing the previous run, so a rerun after a stop is safe.  Up to
    ``parallel`` reports are submitted at once from driver threads, so the
    cluster stays busy while one job finishes its last tasks.  Returns a
    summary read back from what was written: (report, rows_written).
    """
    t.require(["category", "film", "film_category", "actor", "film_actor", "inventory",
               "rental", "payment", "renter", "address", "city"])

    def run(item):
        name, report = item
        report(t).write.mode("overwrite").parquet(f"{out_root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(run, NIGHTLY_REPORTS.items()))
    parts = [t.spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("report"), "rows_written") for name in NIGHTLY_REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_category_revenue(t: RentalTables, payments: DataFrame) -> DataFrame:
    """(day, name, revenue) for the given payment rows, joined as the revenue reports join.

    ``day`` is the calendar day of payment_date.  Payments are summed per
    (rental, day) before they meet rentals, and per film before the
    category bridge.
    """
    pay = (payments.where(F.col("rental_id").isNotNull())
           .select("rental_id", F.to_date("payment_date").alias("day"), "amount")
           .groupBy("rental_id", "day").agg(F.sum("amount").alias("amount")))
    per_copy = (t.rental.select("rental_id", "inventory_id").join(pay, "rental_id")
                .groupBy("inventory_id", "day").agg(F.sum("amount").alias("amount")))
    per_film = (per_copy.join(copies(t), "inventory_id")
                .groupBy("film_id", "day").agg(F.sum("amount").alias("amount")))
    return (category_links(t).join(per_film, "film_id")
            .groupBy("day", F.col("category_name").alias("name")).agg(F.sum("amount").alias("revenue")))


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


class RevenueStore:
    """A stored revenue-per-category table kept current by merging daily payment batches.

    Layout under ``root``: ``totals/version=N`` holds the table after merge
    ``N`` and ``log/version=N`` the calendar days that merge added.  A merge
    is committed once its log is written; the current version is the
    largest logged one.  A merge recomputes the same version path if it is
    rerun after a stop, and days already in the log are never merged again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def current_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        return int(log.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0])

    def table(self) -> DataFrame:
        """The stored table: (name, revenue)."""
        v = self.current_version()
        if v == 0:
            return self.spark.createDataFrame([], "name string, revenue decimal(22,2)")
        return self.spark.read.parquet(f"{self.root}/totals/version={v}").select("name", "revenue")

    def merged_days(self) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "day date")
        return log.select("day")

    def merge(self, t: RentalTables, first: dt.date, last: dt.date, today: dt.date | None = None) -> int:
        """Merge the payment days from ``first`` to ``last`` that are not in the log; returns the version.

        Only those days' payments are read.  Days from ``today`` (default: the current
        date) on may still fill up, so they are neither merged nor logged.
        """
        end = min(last + dt.timedelta(days=1), today or dt.date.today())
        return self._merge(t, t.payment.where((F.col("payment_date") >= _midnight(first))
                                              & (F.col("payment_date") < _midnight(end))))

    def backfill(self, t: RentalTables, today: dt.date | None = None) -> int:
        """Merge every finished payment day that is not in the log, from all payments."""
        return self._merge(t, t.payment.where(F.col("payment_date") < _midnight(today or dt.date.today())))

    def _merge(self, t: RentalTables, payments: DataFrame) -> int:
        # The pending days are pinned in the checkpoint folder: the log they are
        # computed from is appended to by this very merge.
        pending_days = (payments.select(F.to_date("payment_date").alias("day")).distinct()
                        .join(self.merged_days(), "day", "left_anti")).checkpoint()
        version = self.current_version()
        if pending_days.isEmpty():
            return version
        batch = daily_category_revenue(t, payments.join(
            pending_days, F.to_date(payments["payment_date"]) == pending_days["day"], "left_semi"))
        added = batch.groupBy("name").agg(F.sum("revenue").alias("added"))
        self._commit(version, added, pending_days)
        return version + 1

    def _commit(self, version: int, added: DataFrame, days: DataFrame) -> None:
        new = version + 1
        current = self.table().withColumnRenamed("revenue", "stored")
        both = current.join(added, current["name"].eqNullSafe(added["name"]), "full_outer")
        total = F.when(F.col("stored").isNull() & F.col("added").isNull(), F.lit(None)) \
            .otherwise(F.coalesce(F.col("stored"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0)))
        merged = both.select(F.coalesce(current["name"], added["name"]).alias("name"),
                             revenue(total).alias("revenue"))
        merged.write.mode("overwrite").parquet(f"{self.root}/totals/version={new}")
        days.select("day").write.mode("overwrite").parquet(f"{self.root}/log/version={new}")


INCREMENTAL_REVENUE_BY_CATEGORY_MERGE_SQL = CATEGORY_TOTALS
