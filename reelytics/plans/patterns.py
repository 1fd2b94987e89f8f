"""Reports on how people rent over time: return times, visits, and days out of the ordinary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_DAY, duration_micros, wall_clock_micros
from ..session import written
from ..sources.tables import RentalTables
from .common import category_links, copies
from .decisions import GUEST_ACCOUNT
from .quality import dedup_rentals

YEAR_WEEKS = 52
SEASON_YEARS = 3  # earlier years that the season is taken from
WEEKS_BEFORE = 13  # a quarter, and an odd number, so that the median is one of them


def return_time_curve(t: RentalTables) -> DataFrame:
    """Per category name and number of days, the share of rentals still out after them.

    This is the Kaplan-Meier estimate.  An open rental is known to have lasted until the
    copy's next rental, or else until the latest rental of all.  Up to then it counts among
    the rentals still out, and afterwards not at all, so it neither passes for a return nor
    shortens the curve.  Rentals are counted per film and length before they meet categories.
    """
    by_time = Window.partitionBy("inventory_id").orderBy("began")
    later = by_time.rangeBetween(1, Window.unboundedFollowing)
    rented = (dedup_rentals(t.rental.select("rental_id", "inventory_id", "rental_date", "return_date"))
              .withColumn("began", wall_clock_micros("rental_date"))
              .withColumn("next_date", F.min("rental_date").over(later)))
    followed_until = F.coalesce("return_date", "next_date", t.rental.agg(F.max("rental_date")).scalar())
    length = duration_micros("rental_date", followed_until)
    per_film = (rented.withColumn("length", length).where("length >= 0").join(copies(t), "inventory_id")
                .groupBy("film_id", F.ceil(F.col("length") / F.lit(MICROS_PER_DAY).cast("decimal(20,0)")).cast("bigint").alias("days"))
                .agg(F.count("return_date").alias("returned"), F.count(F.lit(1)).alias("ended")))
    per_day = (per_film.join(category_links(t).distinct(), "film_id").groupBy("category_name", "days")
               .agg(F.sum("returned").alias("num_returned"), F.sum("ended").alias("ended")))
    so_long = Window.partitionBy("category_name").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("category_name").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    kept = 1 - F.col("num_returned") / F.col("num_at_risk")
    return (per_day.withColumn("num_at_risk", F.sum("ended").over(so_long)).where("num_returned > 0")
            .withColumn("still_out", F.product(kept).over(so_far))
            .select("category_name", "days", "num_at_risk", "num_returned", "still_out"))


RETURN_TIME_CURVE_SQL = """
WITH once AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental),
lasted AS (
    SELECT film_id, return_date IS NOT NULL AS came_back,
           epoch_us(coalesce(return_date, (SELECT min(n.rental_date) FROM rental n
                                           WHERE n.inventory_id = o.inventory_id AND n.rental_date > o.rental_date),
                             (SELECT max(rental_date) FROM rental))) - epoch_us(rental_date) AS micros
    FROM once o JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id)
), named AS (SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)),
lengths AS (
    SELECT name, (micros + 86399999999) // 86400000000 AS days, came_back FROM lasted JOIN named USING (film_id)
    WHERE micros >= 0
), counts AS (
    SELECT name, days, count(*) FILTER (WHERE came_back) AS num_returned,
           sum(count(*)) OVER (PARTITION BY name ORDER BY days DESC) AS num_at_risk
    FROM lengths GROUP BY name, days
)
SELECT name AS category_name, days, num_at_risk, num_returned,
       product(1 - num_returned / num_at_risk) OVER (PARTITION BY name ORDER BY days) AS still_out
FROM counts WHERE num_returned > 0
"""


def renter_visit_sessions(t: RentalTables, gap_minutes: float = 60) -> DataFrame:
    """Visits of each renter: runs of rentals that begin at most ``gap_minutes`` apart.

    The guest account is many people and is left out.
    """
    starts = (dedup_rentals(t.rental.where(F.col("customer_id") != GUEST_ACCOUNT)
                            .select("rental_id", "customer_id", "rental_date"))
              .groupBy("customer_id", "rental_date").agg(F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("customer_id").orderBy("rental_date")
    pause = duration_micros(F.lag("rental_date").over(by_time), "rental_date")
    is_new = (pause > F.lit(round(gap_minutes * 60_000_000))).cast("int")
    return (starts.withColumn("is_new", F.coalesce(is_new, F.lit(0))).withColumn("visit", F.sum("is_new").over(by_time))
            .groupBy("customer_id", "visit")
            .agg(F.min("rental_date").alias("visit_start"), F.max("rental_date").alias("visit_end"),
                 F.sum("n").alias("num_rentals"))
            .drop("visit"))


RENTER_VISIT_SESSIONS_SQL = """
WITH starts AS (
    SELECT rental_id, customer_id, rental_date,
           NOT EXISTS (SELECT 1 FROM rental p WHERE p.customer_id = r.customer_id AND p.rental_date < r.rental_date
                       AND p.rental_date >= r.rental_date - INTERVAL 1 HOUR) AS opens
    FROM rental r WHERE customer_id <> 1
)
SELECT s.customer_id, s.visit_start, max(r.rental_date) AS visit_end, count(DISTINCT r.rental_id) AS num_rentals
FROM starts r ASOF JOIN (SELECT DISTINCT customer_id, rental_date AS visit_start FROM starts WHERE opens) s
     ON s.customer_id = r.customer_id AND s.visit_start <= r.rental_date
GROUP BY ALL
"""


def unusual_rental_days(t: RentalTables, factor: int = 5) -> DataFrame:
    """Days on which a store's rentals were far from those of the same weekday in the 13 weeks before.

    Medians are used for the usual number and for its spread, so one strange day does not
    hide the next.  The calendar has no gaps: days without rentals count as zero.
    """
    first, last = (t.rental.agg(F.to_date(f("rental_date"))).scalar() for f in (F.min, F.max))
    calendar = t.inventory.select("store_id").distinct().select("store_id", F.explode(F.sequence(first, last)).alias("day"))
    rented = (dedup_rentals(t.rental.select("rental_id", "inventory_id", "rental_date"))
              .groupBy("inventory_id", F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
              .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
              .groupBy("store_id", "day").agg(F.sum("n").alias("n")))
    weeks_before = (Window.partitionBy("store_id", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS_BEFORE, -1))
    middle = WEEKS_BEFORE // 2
    return (calendar.join(rented, ["store_id", "day"], "left")
            .withColumn("num_rentals", F.coalesce("n", F.lit(0)))
            .withColumn("before", F.collect_list("num_rentals").over(weeks_before))
            .where(F.size("before") == WEEKS_BEFORE)
            .withColumn("usual_rentals", F.sort_array("before")[middle])
            .withColumn("off", F.transform("before", lambda n: F.abs(n - F.col("usual_rentals"))))
            .withColumn("spread", F.greatest(F.sort_array("off")[middle], F.lit(1).cast("bigint")))
            .where(F.abs(F.col("num_rentals") - F.col("usual_rentals")) > F.col("spread") * factor)
            .select("store_id", "day", "num_rentals", "usual_rentals", "spread"))


UNUSUAL_RENTAL_DAYS_SQL = """
WITH days AS (
    SELECT store_id, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT store_id FROM inventory),
         (SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY)) AS day FROM rental)
), counts AS (
    SELECT d.store_id, d.day, count(DISTINCT r.rental_id) AS n
    FROM days d LEFT JOIN (SELECT rental_id, store_id, rental_date::DATE AS day FROM rental JOIN inventory USING (inventory_id)) r
         ON r.store_id = d.store_id AND r.day = d.day
    GROUP BY ALL
), usual AS (
    SELECT c.store_id, c.day, c.n, CAST(median(p.n) AS BIGINT) AS m, list(p.n) AS past
    FROM counts c JOIN counts p ON p.store_id = c.store_id AND p.day < c.day AND p.day >= c.day - 91
         AND (c.day - p.day) % 7 = 0
    GROUP BY ALL HAVING count(*) = 13
), spreads AS (
    SELECT *, greatest(1, CAST(list_median(list_transform(past, lambda x: abs(x - m))) AS BIGINT)) AS spread FROM usual
)
SELECT store_id, day, n AS num_rentals, m AS usual_rentals, spread FROM spreads WHERE abs(n - m) > 5 * spread
"""


def store_demand_forecast(t: RentalTables, end: dt.date | None = None, weeks: int = 8) -> DataFrame:
    """Rentals to expect per store, category name and week, for ``weeks`` weeks from ``end`` on.

    A store's weekly average of the year before is multiplied by the season: how all
    stores' rentals in the same week of earlier years compared with the average of the year
    before them.  Without such years the average stands alone.  ``end`` is the day of the
    latest rental unless given; rentals from then on are not looked at.
    """
    end = end or t.rental.agg(F.max("rental_date").cast("date")).first()[0]
    week = F.floor(F.datediff(F.col("rental_date").cast("date"), F.lit(end).cast("date")) / 7).cast("int")
    rented = (dedup_rentals(t.rental.select("rental_id", "inventory_id", "rental_date")).withColumn("week", week)
              .where("week < 0").groupBy("inventory_id", "week").agg(F.count(F.lit(1)).alias("n")))
    stock = t.inventory.select("inventory_id", "film_id", "store_id").join(t.film, "film_id", "left_semi")
    per_film = rented.join(stock, "inventory_id").groupBy("store_id", "film_id", "week").agg(F.sum("n").alias("n"))
    names = category_links(t).where("category_name IS NOT NULL").distinct()
    past = written(per_film.join(names, "film_id").groupBy("store_id", "category_name", "week")
                   .agg(F.sum("n").alias("n")), "weekly-rentals")

    first = past.agg(F.min("week")).first()[0] or -1
    years = [y for y in range(1, SEASON_YEARS + 1) if first <= -YEAR_WEEKS * (y + 1)]
    recent = past.where(F.col("week") >= -YEAR_WEEKS * (SEASON_YEARS + 1))  # one total for each of these weeks
    totals = dict(recent.groupBy("week").agg(F.sum("n")).collect())
    usual = sum(totals.get(-w, 0) for y in years for w in range(YEAR_WEEKS * y + 1, YEAR_WEEKS * (y + 1) + 1)) / YEAR_WEEKS
    season = [sum(totals.get(w % YEAR_WEEKS - YEAR_WEEKS * y, 0) for y in years) / usual if usual else 1.0
              for w in range(weeks)]

    last_year = F.sum(F.when(F.col("week") >= -YEAR_WEEKS, F.col("n")).otherwise(0))
    average = past.groupBy("store_id", "category_name").agg((last_year / min(YEAR_WEEKS, -first)).alias("average"))
    return (average.select("*", F.posexplode(F.array(*map(F.lit, season))).alias("at", "season"))
            .select("store_id", "category_name", F.date_add(F.lit(end).cast("date"), F.col("at") * 7).alias("week_start"),
                    (F.col("average") * F.col("season")).alias("expected_rentals")))
