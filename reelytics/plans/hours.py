"""Rental-duration reports.

Durations are exact micro-second differences of wall-clock timestamps.
Totals are summed as exact decimals, compared and ranked on that exact
value, and divided into hours once at the end, so results do not depend on
how rows were partitioned.  A total is null only when every duration behind
it is null (all rentals still open).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import (duration_hours, duration_interval, duration_micros,
                                   duration_seconds, exact_micros, micros_to_hours)
from ..functions.text import DEFAULT_SEGMENTS
from ..operators.ranking import asc, desc, top_one_per_group
from ..sources.tables import RentalTables
from .common import (category_links, copy_categories, renter_cities, rental_hours_measures,
                     rentals_per_film_and_renter, segment_renters)


def _micros_per_film_and_renter(t: RentalTables) -> DataFrame:
    return rentals_per_film_and_renter(t, rental_hours_measures())


def category_city_micros(t: RentalTables) -> DataFrame:
    """(category_name, city, micros): exact duration totals per category and renter city."""
    per_film_city = (_micros_per_film_and_renter(t)
                     .join(renter_cities(t).select("customer_id", "city"), "customer_id")
                     .groupBy("film_id", "city").agg(F.sum("micros").alias("micros")))
    return (category_links(t).join(per_film_city, "film_id")
            .groupBy("category_name", "city").agg(F.sum("micros").alias("micros")))


def category_city_rental_hours(t: RentalTables) -> DataFrame:
    """Total rental hours per category name and renter city name."""
    return category_city_micros(t).select(
        "category_name", "city", micros_to_hours("micros").alias("total_rental_hours"))


# Hours of each copy per home city of its renters, and the genres of each copy, one row per link.
_HELD = """
held AS (
    SELECT inventory_id, city, sum(epoch_us(return_date) - epoch_us(rental_date)) AS micros
    FROM rental JOIN (SELECT customer_id, city FROM city JOIN address USING (city_id) JOIN renter USING (address_id))
         USING (customer_id)
    GROUP BY inventory_id, city
), genres AS (
    SELECT inventory_id, name AS category_name
    FROM (SELECT film_id, name FROM category JOIN film_category USING (category_id)) JOIN inventory USING (film_id)
    WHERE film_id IN (SELECT film_id FROM film)
)
"""

CATEGORY_CITY_RENTAL_HOURS_SQL = f"""
WITH {_HELD}
SELECT category_name, city, CAST(sum(micros) AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM genres JOIN held USING (inventory_id) GROUP BY category_name, city
"""


def category_rental_hours(t: RentalTables) -> DataFrame:
    """Total rental hours per category name, over rentals whose renter has a city.

    Equal to summing the per-(category, city) subtotals; computed without
    the city grain, since only the existence of the renter's city matters.
    """
    located = renter_cities(t).select("customer_id")
    per_film = (_micros_per_film_and_renter(t).join(located, "customer_id", "left_semi")
                .groupBy("film_id").agg(F.sum("micros").alias("micros")))
    return (category_links(t).join(per_film, "film_id")
            .groupBy("category_name").agg(micros_to_hours(F.sum("micros")).alias("total_rental_hours")))


CATEGORY_RENTAL_HOURS_SQL = f"""
WITH {_HELD}
SELECT category_name, CAST(sum(micros) AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM genres JOIN held USING (inventory_id) GROUP BY category_name
"""


def top_category_by_rental_hours_per_city(t: RentalTables) -> DataFrame:
    """For every renter city name, the category with the most rental hours.

    A null total ranks first; ties go to the smaller category name.
    """
    best = top_one_per_group(category_city_micros(t), ["city"],
                             [desc("micros", nulls_first=True), asc("category_name")],
                             ["category_name", "micros"])
    return best.select("city", "category_name", micros_to_hours("micros").alias("total_rental_hours"))


TOP_CATEGORY_BY_RENTAL_HOURS_PER_CITY_SQL = f"""
WITH {_HELD}, t AS (
    SELECT category_name, city, sum(micros) AS micros FROM genres JOIN held USING (inventory_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city
        ORDER BY micros DESC NULLS FIRST, category_name ASC NULLS LAST) AS rn
    FROM t
)
SELECT city, category_name, CAST(micros AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM ranked WHERE rn = 1
"""


def segment_category_micros(t: RentalTables, segments: Mapping[str, str] = DEFAULT_SEGMENTS) -> DataFrame:
    """(condition, category_name, micros) for every city segment, in one pass over rentals."""
    per_seg_film = (_micros_per_film_and_renter(t)
                    .join(segment_renters(t, segments), "customer_id")
                    .groupBy("condition", "film_id").agg(F.sum("micros").alias("micros")))
    return (category_links(t).join(per_seg_film, "film_id")
            .groupBy("condition", "category_name").agg(F.sum("micros").alias("micros")))


def top_category_by_rental_hours(t: RentalTables, segments: Mapping[str, str] = DEFAULT_SEGMENTS,
                                 nulls_first: bool = True) -> DataFrame:
    """For each labelled group of renter cities, the category with the most rental hours.

    ``segments`` maps a label to a case-sensitive LIKE pattern on the city
    name; a city may feed several segments.  Rentals are read once for all
    segments.  A null total ranks first unless ``nulls_first`` is false;
    ties go to the smaller category name.
    """
    best = top_one_per_group(segment_category_micros(t, segments), ["condition"],
                             [desc("micros", nulls_first=nulls_first), asc("category_name")],
                             ["category_name", "micros"])
    return best.select("condition", "category_name",
                       micros_to_hours("micros").alias("total_rental_hours"))


TOP_CATEGORY_BY_RENTAL_HOURS_SQL = f"""
WITH {_HELD}, segments(condition, pattern) AS (VALUES ('A% condition', 'A%'), ('%-% condition', '%-%')),
totals AS (
    SELECT condition, category_name, sum(micros) AS micros
    FROM genres JOIN held USING (inventory_id) JOIN segments ON city LIKE pattern
    GROUP BY ALL
)
SELECT condition, category_name, CAST(micros AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM totals
QUALIFY row_number() OVER (PARTITION BY condition ORDER BY micros DESC NULLS FIRST, category_name NULLS LAST) = 1
"""


def rental_hours_by_city_segment(t: RentalTables, segments: Mapping[str, str] = DEFAULT_SEGMENTS) -> DataFrame:
    """Rental rows and total hours of renters living in each labelled group of cities."""
    per_renter = t.rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_micros()).alias("micros"))
    return (per_renter.join(segment_renters(t, segments), "customer_id")
            .groupBy("condition")
            .agg(F.sum("n").alias("num_rentals"),
                 micros_to_hours(F.sum("micros")).alias("total_rental_hours")))


RENTAL_HOURS_BY_CITY_SEGMENT_SQL = f"""
WITH rows AS (
    SELECT ci.city, epoch_us(r.return_date) - epoch_us(r.rental_date) AS micros
    FROM rental r
    JOIN renter cu ON r.customer_id = cu.customer_id
    JOIN address a ON cu.address_id = a.address_id
    JOIN city ci ON a.city_id = ci.city_id
)
SELECT 'A% condition' AS condition, count(*) AS num_rentals,
       CAST(sum(micros) AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM rows WHERE city LIKE 'A%' HAVING count(*) > 0
UNION ALL
SELECT '%-% condition' AS condition, count(*) AS num_rentals,
       CAST(sum(micros) AS DOUBLE) / 3600000000.0 AS total_rental_hours
FROM rows WHERE city LIKE '%-%' HAVING count(*) > 0
"""


def rental_durations(t: RentalTables) -> DataFrame:
    """Each rental row with its duration as a day-to-second interval."""
    return t.rental.select("rental_id", duration_interval().alias("duration"))


def rental_duration_seconds(t: RentalTables) -> DataFrame:
    """Each rental row with its exact elapsed seconds (six decimals)."""
    return t.rental.select("rental_id", duration_seconds().alias("seconds"))


RENTAL_DURATION_SECONDS_SQL = """
SELECT rental_id,
       CAST(CAST(epoch_us(return_date) - epoch_us(rental_date) AS DECIMAL(20,0)) / 1000000
            AS DECIMAL(20,6)) AS seconds
FROM rental
"""


def rental_duration_hours(t: RentalTables) -> DataFrame:
    """Each rental row with its elapsed hours as a fraction."""
    return t.rental.select("rental_id", duration_hours().alias("hours"))


RENTAL_DURATION_HOURS_SQL = """
SELECT rental_id, (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS hours
FROM rental
"""


def rentals_within_hours(t: RentalTables, bound: float = 24) -> DataFrame:
    """Rental rows returned within ``bound`` hours (bound included, negatives kept)."""
    bound_micros = F.lit(int(round(bound * 3_600_000_000)))
    return (t.rental.where(duration_micros() <= bound_micros)
            .select("rental_id", duration_hours().alias("hours")))


RENTALS_WITHIN_HOURS_SQL = """
SELECT rental_id, (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0 AS hours
FROM rental
WHERE epoch_us(return_date) - epoch_us(rental_date) <= 24 * 3600000000
"""


def rental_hours_quantiles_by_category(t: RentalTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rental hours per category name.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    category holding most rows is never gathered in one place.  Its rank
    error is at most ``n / accuracy``.
    """
    rows = (t.rental.select("inventory_id", duration_hours().alias("hours"))
            .where(F.col("hours").isNotNull())
            .join(copy_categories(t), "inventory_id"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category_name").agg(F.count("hours").alias("n"), q.alias("_q"))
            .select("category_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
