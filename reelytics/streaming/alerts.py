"""Alert streams: rentals nobody paid for, and copies that did not come back.

Both wait before they speak: a payment, a return or the copy's next rental may still
arrive, up to ``lateness`` after newer rows.  A case is decided once the event-time
watermark has passed the last moment at which it could have been settled.  It is then
appended to the target table once; the checkpoint remembers which cases are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.durations import event_time
from ..session import DISK_STATE_CONF, session_with
from ..sources.tables import RentalTables
from .jobs import Lookups, _trigger, fact_stream


def _append(rows: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


# --- unpaid rentals ----------------------------------------------------------

def start_unpaid_rentals(spark: SparkSession, rental_dir: str, payment_dir: str, target: str, checkpoint: str,
                         days: int = 7, lateness: str = "60 days", file_glob: str = "*.parquet",
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each rental that has no payment within ``days`` days before or after it.

    Both tables are streams.  The rows of a rental's id fall into sessions: groups in which
    no two neighbours are more than ``days`` apart.  Copies of a rental share its date, so its
    nearest other row is a payment, and a session with a rental and no payment is an unpaid
    rental.  One row per session is remembered, until nothing can join it any more.  Those
    rows are kept on disk, as the first batch may bring years of rentals.
    The slower table sets the pace: neither is judged by what the other has not delivered
    yet.  After a restart, both have to deliver a row before more rentals are decided.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    own = session_with(spark, DISK_STATE_CONF)

    def rows_of(table: str, folder: str, date: str, rental: Column) -> DataFrame:
        return (fact_stream(own, table, folder, file_glob, max_files_per_trigger)
                .select("rental_id", event_time(date).alias("_at"), rental.alias("rental"))
                .withWatermark("_at", f"{lateness} 1 millisecond"))  # a session also ends on the watermark itself

    rentals = rows_of("rental", rental_dir, "rental_date", F.struct("customer_id", "rental_date"))
    payments = rows_of("payment", payment_dir, "payment_date",
                       F.lit(None).cast("struct<customer_id: bigint, rental_date: timestamp_ntz>"))
    # Payments without a rental id belong to no session, but their dates still count for the pace:
    # tied to the event time, the id is tested for null only after the watermark has seen the row.
    known_id = F.when(F.col("_at").isNotNull(), F.col("rental_id"))
    unpaid = (rentals.unionByName(payments).withColumn("rental_id", known_id).where(F.col("rental_id").isNotNull())
              .groupBy("rental_id", F.session_window("_at", f"{int(days)} days"))
              .agg(F.max("rental").alias("rental"), F.max(F.col("rental").isNull()).alias("paid"))
              .where(F.col("rental").isNotNull() & ~F.col("paid")).select("rental_id", "rental.*"))
    return _append(unpaid, target, checkpoint, available_now)


UNPAID_RENTAL_STREAM_SQL = """
SELECT DISTINCT rental_id, customer_id, rental_date
FROM rental
WHERE rental_date + INTERVAL 67 DAY < least((SELECT max(rental_date) FROM rental), (SELECT max(payment_date) FROM payment))
  AND rental_id NOT IN (SELECT p.rental_id FROM payment p JOIN rental r ON p.rental_id = r.rental_id
                        WHERE abs(epoch_us(p.payment_date) - epoch_us(r.rental_date)) <= 7 * 86400000000)
"""


# --- overdue copies ----------------------------------------------------------

def start_overdue_alerts(spark: SparkSession, t: RentalTables, rental_dir: str, target: str, checkpoint: str,
                         lateness: str = "60 days", file_glob: str = "*.parquet", available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append an alert for each rental whose copy was not back ``rental_duration`` days after it began.

    A rental without a return date ended with the copy's next later rental, if there is
    one.  So rentals that came back late or not at all are joined with the stream's own
    later rentals of the copy.  One that meets none by its due date is overdue; a late
    return never meets any.
    """
    def rentals() -> DataFrame:
        return fact_stream(spark, "rental", rental_dir, file_glob, max_files_per_trigger)

    lookups = Lookups(spark)
    periods = (t.inventory.select("inventory_id", "store_id", "film_id")
               .join(t.film.select("film_id", "rental_duration"), "film_id").drop("film_id"))
    periods = lookups.pin(periods, "inventory_id", "rental_periods")
    longest = t.film.agg(F.max("rental_duration")).first()[0] or 0

    due_date = F.col("rental_date") + F.make_dt_interval(F.coalesce("rental_duration", F.lit(0)))
    # Rentals of unknown films raise no alert, but count for the time that has passed: tied to the event
    # time, their missing store is tested only after the watermark has seen them.
    known = F.when(F.col("_due").isNotNull(), F.col("store_id")).isNotNull()
    cases = (rentals().join(periods, "inventory_id", "left").withColumn("due_date", due_date)
             .withColumn("_due", event_time("due_date")).withWatermark("_due", lateness)
             .where(known & F.coalesce(F.col("return_date") > F.col("due_date"), F.lit(True)))
             .select("rental_id", "inventory_id", "store_id", "customer_id", "due_date", "_due",
                     F.when(F.col("return_date").isNull(), F.col("rental_date")).alias("open_since"))
             .dropDuplicates(["rental_id", "_due"]))
    later = (rentals().select(F.col("inventory_id").alias("next_copy"), F.col("rental_date").alias("next_date"),
                              event_time("rental_date").alias("_next"))
             .withWatermark("_next", lateness))
    # The last bound follows from the others; it tells Spark when to forget a later rental.
    came_back = ((F.col("inventory_id") == F.col("next_copy"))
                 & (F.col("next_date") > F.col("open_since")) & (F.col("_next") <= F.col("_due"))
                 & F.expr(f"_due <= _next + interval {int(longest)} days"))
    alerts = (cases.join(later, came_back, "left_outer").where(F.col("next_copy").isNull())
              .select("rental_id", "inventory_id", "store_id", "customer_id", "due_date"))
    return lookups.belong_to(_append(alerts, target, checkpoint, available_now))


OVERDUE_ALERT_STREAM_SQL = """
WITH followed AS (
    SELECT *, coalesce(return_date, min(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date
               RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING)) AS back_at
    FROM rental
)
SELECT DISTINCT rental_id, inventory_id, store_id, customer_id, rental_date + to_days(rental_duration) AS due_date
FROM followed JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE (back_at IS NULL OR back_at > rental_date + to_days(rental_duration))
  AND rental_date + to_days(rental_duration) + INTERVAL 60 DAY < (SELECT max(rental_date) FROM rental)
"""
