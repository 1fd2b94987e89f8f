"""Rental-row reports: the rental-to-category chain, open rentals, stores, renters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.durations import MICROS_PER_HOUR, exact_micros, micros_to_hours
from ..operators.ranking import asc, desc, sort_by
from ..sources.tables import RentalTables
from .common import category_links, copy_categories, renter_cities
from .quality import dangling_ids


def rental_film_chain(t: RentalTables) -> DataFrame:
    """Each rental row joined through its copy and film to every category name of the film.

    The copy-to-category lookup is joined from the dimension side, so rental
    rows are shuffled once, by copy.
    """
    return (t.rental.select("rental_id", "inventory_id")
            .join(copy_categories(t), "inventory_id")
            .select("rental_id", "film_id", "category_name"))


RENTAL_FILM_CHAIN_SQL = """
SELECT r.rental_id, f.film_id, c.name AS category_name
FROM rental r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
"""


def rentals_missing_inventory(t: RentalTables) -> DataFrame:
    """Rental rows whose copy id matches no inventory row.

    Only the distinct copy ids of rentals are anti-joined to inventory; the
    rental rows then meet the (small) set of missing ids, so the fact table
    itself is never shuffled against inventory.
    """
    rows = t.rental.select("rental_id", "inventory_id", "customer_id", "rental_date")
    missing = dangling_ids(t.rental, "inventory_id", t.inventory).withColumn("_missing", F.lit(True))
    return (rows.join(missing, "inventory_id", "left")
            .where(F.col("_missing") | F.col("inventory_id").isNull())
            .select("rental_id", "inventory_id", "customer_id", "rental_date"))


RENTALS_MISSING_INVENTORY_SQL = """
SELECT r.rental_id, r.inventory_id, r.customer_id, r.rental_date
FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
"""


def _per_category(t: RentalTables, per_copy: DataFrame, extra_keys: list[str], measure: str,
                  inventory_cols: list[str] | None = None) -> DataFrame:
    """Roll per-copy counts up to (category_name, *extra_keys) through the film bridge."""
    inv = t.inventory.select("inventory_id", "film_id", *(inventory_cols or []))
    inv = inv.join(t.film.select("film_id"), "film_id", "left_semi")
    per_film = (per_copy.join(inv, "inventory_id")
                .groupBy("film_id", *extra_keys).agg(F.sum(measure).alias(measure)))
    return (category_links(t).join(per_film, "film_id")
            .groupBy("category_name", *extra_keys).agg(F.sum(measure).alias(measure)))


def unreturned_rentals_by_category(t: RentalTables) -> DataFrame:
    """Open rentals (no return date) per category name, most first."""
    per_copy = (t.rental.where(F.col("return_date").isNull())
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("num_open")))
    return sort_by(_per_category(t, per_copy, [], "num_open"),
                   [desc("num_open"), asc("category_name")])


UNRETURNED_RENTALS_BY_CATEGORY_SQL = """
SELECT c.name AS category_name, count(*) AS num_open
FROM rental r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
WHERE r.return_date IS NULL
GROUP BY c.name
ORDER BY num_open DESC, c.name ASC NULLS LAST
"""


def category_rentals_by_store(t: RentalTables) -> DataFrame:
    """Rental rows per category name and store of the rented copy."""
    per_copy = t.rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("num_rentals"))
    out = _per_category(t, per_copy, ["store_id"], "num_rentals", inventory_cols=["store_id"])
    return out.select("category_name", "store_id", "num_rentals")


CATEGORY_RENTALS_BY_STORE_SQL = """
SELECT c.name AS category_name, i.store_id, count(*) AS num_rentals
FROM rental r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name, i.store_id
"""


def approx_distinct_renters_by_category(t: RentalTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct renters per category name (HyperLogLog++, relative SD ``rsd``).

    Rental rows meet the copy-to-category lookup in one shuffle by copy; the
    sketches are built per task and merged, so neither a category nor the
    guest renter is ever gathered in one task, and repeats need no
    deduplication shuffle.
    """
    return (t.rental.select("inventory_id", "customer_id").join(copy_categories(t), "inventory_id")
            .groupBy("category_name")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("est_renters")))


def overdue_rentals_by_category(t: RentalTables) -> DataFrame:
    """Returned rentals kept longer than their film's rental period, per category name.

    A rental is overdue when its exact duration exceeds ``rental_duration``
    days of its film.  ``overdue_hours`` sums the time beyond the period.
    Open rentals are not counted.  Rentals are first joined to their copy's
    film (the period is per film), then counted per film before the
    category bridge.
    """
    period = (t.film.select("film_id", (F.col("rental_duration").cast("decimal(20,0)")
                                        * F.lit(24 * MICROS_PER_HOUR)).alias("_allowed")))
    per_copy = t.inventory.select("inventory_id", "film_id").join(period, "film_id")
    late = (t.rental.select("inventory_id", exact_micros().alias("_micros"))
            .join(per_copy, "inventory_id")
            .where(F.col("_micros") > F.col("_allowed"))
            .groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("num_overdue"),
                 F.sum(F.col("_micros") - F.col("_allowed")).alias("_over")))
    per_cat = (category_links(t).join(late, "film_id")
               .groupBy("category_name")
               .agg(F.sum("num_overdue").alias("num_overdue"), F.sum("_over").alias("_over")))
    return sort_by(per_cat.select("category_name", "num_overdue",
                                  micros_to_hours("_over").alias("overdue_hours")),
                   [desc("num_overdue"), asc("category_name")])


OVERDUE_RENTALS_BY_CATEGORY_SQL = """
WITH late AS (
    SELECT f.film_id,
           epoch_us(r.return_date) - epoch_us(r.rental_date)
               - CAST(f.rental_duration AS BIGINT) * 86400000000 AS over_us
    FROM (SELECT DISTINCT * FROM rental) r
    JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film f ON i.film_id = f.film_id
    WHERE epoch_us(r.return_date) - epoch_us(r.rental_date) > CAST(f.rental_duration AS BIGINT) * 86400000000
)
SELECT c.name AS category_name, count(*) AS num_overdue,
       CAST(sum(late.over_us) AS DOUBLE) / 3600000000.0 AS overdue_hours
FROM late
JOIN film_category fc ON late.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY num_overdue DESC, c.name ASC NULLS LAST
"""


def overdue_open_rentals(t: RentalTables, as_of: str | None = None) -> DataFrame:
    """Rentals still out past their film's rental period on a date, per store of the copy.

    A rental is overdue and open when it has no return date and
    ``rental_date + rental_duration days`` lies before ``as_of`` (a
    wall-clock timestamp; by default the latest rental_date in the table).
    Per store: the number of such rentals, the oldest rental_date among
    them, and the hours they are past due in total.  Only open rentals meet
    their copy and film.
    """
    cutoff = (F.lit(as_of).cast("timestamp_ntz") if as_of is not None
              else t.rental.agg(F.max("rental_date")).scalar())
    period = t.film.select("film_id", "rental_duration")
    copies_ = t.inventory.select("inventory_id", "film_id", "store_id").join(period, "film_id")
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    open_rows = (t.rental.where(F.col("return_date").isNull())
                 .select("inventory_id", "rental_date")
                 .join(copies_, "inventory_id")
                 .where(due < cutoff)
                 .select("store_id", "rental_date", exact_micros(due, cutoff).alias("_over")))
    per_store = open_rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("num_overdue"), F.min("rental_date").alias("oldest_rental_date"),
        F.sum("_over").alias("_over"))
    return sort_by(per_store.select("store_id", "num_overdue", "oldest_rental_date",
                                    micros_to_hours("_over").alias("overdue_hours")),
                   [desc("num_overdue"), asc("store_id")])


OVERDUE_OPEN_RENTALS_SQL = """
WITH cutoff AS (SELECT max(rental_date) AS as_of FROM rental),
open_rows AS (
    SELECT i.store_id, r.rental_date,
           epoch_us(c.as_of) - epoch_us(r.rental_date) - CAST(f.rental_duration AS BIGINT) * 86400000000 AS over_us
    FROM (SELECT DISTINCT * FROM rental) r
    JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film f ON i.film_id = f.film_id
    CROSS JOIN cutoff c
    WHERE r.return_date IS NULL
      AND epoch_us(r.rental_date) + CAST(f.rental_duration AS BIGINT) * 86400000000 < epoch_us(c.as_of)
)
SELECT store_id, count(*) AS num_overdue, min(rental_date) AS oldest_rental_date,
       CAST(sum(over_us) AS DOUBLE) / 3600000000.0 AS overdue_hours
FROM open_rows
GROUP BY store_id
ORDER BY num_overdue DESC, store_id ASC NULLS LAST
"""


def late_return_rate_by_city(t: RentalTables) -> DataFrame:
    """Share of returned rentals kept past their film's rental period, per renter city name.

    Each returned rental is compared with ``rental_duration`` days of its
    film; rentals are then counted per renter (returned, late) before the
    renter-to-city lookup, so the guest account is one row per task.
    """
    period = t.film.select("film_id", (F.col("rental_duration").cast("decimal(20,0)")
                                        * F.lit(24 * MICROS_PER_HOUR)).alias("_allowed"))
    per_copy = t.inventory.select("inventory_id", "film_id").join(period, "film_id")
    per_renter = (t.rental.where(F.col("return_date").isNotNull())
                  .select("inventory_id", "customer_id", exact_micros().alias("_micros"))
                  .join(per_copy, "inventory_id")
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("_micros") > F.col("_allowed"), F.lit(1))).alias("late")))
    per_city = (per_renter.join(renter_cities(t).select("customer_id", "city"), "customer_id")
                .groupBy("city").agg(F.sum("n").alias("num_returned"), F.sum("late").alias("num_late")))
    return per_city.select("city", "num_returned", "num_late",
                           (F.col("num_late") / F.col("num_returned")).alias("late_rate"))


LATE_RETURN_RATE_BY_CITY_SQL = """
WITH rows AS (
    SELECT ci.city,
           epoch_us(r.return_date) - epoch_us(r.rental_date)
               > CAST(f.rental_duration AS BIGINT) * 86400000000 AS late
    FROM (SELECT DISTINCT * FROM rental) r
    JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film f ON i.film_id = f.film_id
    JOIN renter cu ON r.customer_id = cu.customer_id
    JOIN address a ON cu.address_id = a.address_id
    JOIN city ci ON a.city_id = ci.city_id
    WHERE r.return_date IS NOT NULL
)
SELECT city, count(*) AS num_returned, count(*) FILTER (WHERE late) AS num_late,
       count(*) FILTER (WHERE late) / count(*) AS late_rate
FROM rows GROUP BY city
"""
