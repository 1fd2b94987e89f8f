"""Renter and city reports.

City names are compared exactly (case, spaces, Unicode form); a null name is
one group, and city ids sharing a name merge.  Renters are first rolled up
per city id and rentals per renter, so the city lookup (tiny, broadcast)
and the renter lookup see pre-aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import is_active, is_inactive, is_other_activity, mark
from ..functions.text import DEFAULT_SEGMENTS, matching_labels
from ..operators.aggregates import conditional_counts
from ..operators.ranking import asc, desc, sort_by, top_k
from ..sources.tables import RentalTables
from .common import renter_cities


def _renters_per_city_id(t: RentalTables) -> DataFrame:
    """(city_id, active_1, active_0, active_other) over renters with an existing address."""
    joined = t.renter.select("address_id", "active").join(
        t.address.select("address_id", "city_id"), "address_id")
    return joined.groupBy("city_id").agg(*conditional_counts({
        "active_1": is_active(), "active_0": is_inactive(), "active_other": is_other_activity()}))


def customer_activity_by_city(t: RentalTables) -> DataFrame:
    """Active and inactive renters per city name, most inactive first, then by name."""
    per_name = (_renters_per_city_id(t).join(t.city.select("city_id", "city"), "city_id")
                .groupBy("city").agg(F.sum("active_1").alias("num_active_customers"),
                                     F.sum("active_0").alias("num_inactive_customers")))
    return sort_by(per_name, [desc("num_inactive_customers"), asc("city")])


CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT ci.city,
       count(CASE WHEN cu.active = 1 THEN 1 END) AS num_active_customers,
       count(CASE WHEN cu.active = 0 THEN 1 END) AS num_inactive_customers
FROM renter cu
JOIN address a ON cu.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY ci.city
ORDER BY num_inactive_customers DESC, ci.city ASC NULLS LAST
"""


def renter_activity_by_city_id(t: RentalTables) -> DataFrame:
    """Renters by activity flag for each address city id (null id is one group)."""
    return _renters_per_city_id(t)


RENTER_ACTIVITY_BY_CITY_ID_SQL = """
SELECT a.city_id,
       count(*) FILTER (WHERE cu.active = 1) AS active_1,
       count(*) FILTER (WHERE cu.active = 0) AS active_0,
       count(*) FILTER (WHERE cu.active IS NULL OR cu.active NOT IN (0, 1)) AS active_other
FROM renter cu JOIN address a ON cu.address_id = a.address_id
GROUP BY a.city_id
"""


def city_rental_activity(t: RentalTables) -> DataFrame:
    """Rental rows per renter city name, split by the renter's activity flag.

    Rentals are counted per renter before the lookup, so the guest account
    travels as one row per task.
    """
    per_renter = t.rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_renter.join(renter_cities(t).select("customer_id", "active", "city"), "customer_id")

    def part(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    per_city = joined.groupBy("city").agg(
        part(is_active()).alias("rentals_active"),
        part(is_inactive()).alias("rentals_inactive"),
        part(is_other_activity()).alias("rentals_other"))
    total = F.col("rentals_active") + F.col("rentals_inactive") + F.col("rentals_other")
    return per_city.orderBy(total.desc(), F.col("city").asc_nulls_last())


CITY_RENTAL_ACTIVITY_SQL = """
SELECT ci.city,
       count(*) FILTER (WHERE cu.active = 1) AS rentals_active,
       count(*) FILTER (WHERE cu.active = 0) AS rentals_inactive,
       count(*) FILTER (WHERE cu.active IS NULL OR cu.active NOT IN (0, 1)) AS rentals_other
FROM rental r
JOIN renter cu ON r.customer_id = cu.customer_id
JOIN address a ON cu.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY ci.city
ORDER BY count(*) DESC, ci.city ASC NULLS LAST
"""


def top_one_city_by_renters(t: RentalTables) -> DataFrame:
    """The city name with the most renters; ties go to the smaller name."""
    per_name = (_renters_per_city_id(t).join(t.city.select("city_id", "city"), "city_id")
                .groupBy("city").agg(
                    (F.sum("active_1") + F.sum("active_0") + F.sum("active_other")).alias("num_renters")))
    return top_k(per_name, [desc("num_renters"), asc("city")], 1)


TOP_ONE_CITY_BY_RENTERS_SQL = """
SELECT ci.city, count(*) AS num_renters
FROM renter cu
JOIN address a ON cu.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY ci.city
ORDER BY num_renters DESC, ci.city ASC NULLS LAST
LIMIT 1
"""


def addresses_per_city(t: RentalTables) -> DataFrame:
    """Address rows per city id, dangling and null ids included."""
    per = t.address.groupBy("city_id").agg(F.count(F.lit(1)).alias("num_addresses"))
    return sort_by(per, [desc("num_addresses"), asc("city_id")])


ADDRESSES_PER_CITY_SQL = """
SELECT city_id, count(*) AS num_addresses FROM address GROUP BY city_id
ORDER BY num_addresses DESC, city_id ASC NULLS LAST
"""


def cities_with_prefix(t: RentalTables, prefix: str = "A") -> DataFrame:
    """Cities whose name starts with ``prefix`` (literal code points, case-sensitive)."""
    return t.city.select("city_id", "city").where(F.col("city").startswith(F.lit(prefix)))


CITIES_WITH_PREFIX_SQL = """
SELECT city_id, city FROM city WHERE starts_with(city, 'A')
"""


def cities_containing_text(t: RentalTables, text: str = "-") -> DataFrame:
    """Cities whose name contains ``text`` anywhere (literal code points)."""
    return t.city.select("city_id", "city").where(F.col("city").contains(F.lit(text)))


CITIES_CONTAINING_TEXT_SQL = """
SELECT city_id, city FROM city WHERE contains(city, '-')
"""


def city_segments_union(t: RentalTables, segments: Mapping[str, str] = DEFAULT_SEGMENTS) -> DataFrame:
    """City rows matched by each labelled LIKE pattern, stacked with the label.

    One pass over ``city``: each row is tagged with every label it matches.
    """
    return t.city.select(F.explode(matching_labels("city", segments)).alias("condition"),
                         "city_id", "city")


CITY_SEGMENTS_UNION_SQL = """
SELECT 'A% condition' AS condition, city_id, city FROM city WHERE city LIKE 'A%'
UNION ALL
SELECT '%-% condition' AS condition, city_id, city FROM city WHERE city LIKE '%-%'
"""


def renter_active_marks(t: RentalTables) -> DataFrame:
    """Per renter: 1 when active (resp. inactive), null in every other case."""
    return t.renter.select("customer_id", mark(is_active()).alias("active_mark"),
                           mark(is_inactive()).alias("inactive_mark"))


RENTER_ACTIVE_MARKS_SQL = """
SELECT customer_id,
       CAST(CASE WHEN active = 1 THEN 1 END AS INTEGER) AS active_mark,
       CAST(CASE WHEN active = 0 THEN 1 END AS INTEGER) AS inactive_mark
FROM renter
"""


def renters_without_rentals(t: RentalTables) -> DataFrame:
    """Renters no rental row points at."""
    renting = t.rental.select("customer_id").distinct()
    return (t.renter.select("customer_id", "first_name", "last_name", "active")
            .join(renting, "customer_id", "left_anti"))


RENTERS_WITHOUT_RENTALS_SQL = """
SELECT cu.customer_id, cu.first_name, cu.last_name, cu.active
FROM renter cu
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = cu.customer_id)
"""


def rentals_per_renter(t: RentalTables) -> DataFrame:
    """Rental rows per customer id (guest and dangling ids included), most first."""
    per = t.rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_rentals"))
    return sort_by(per, [desc("num_rentals"), asc("customer_id")])


RENTALS_PER_RENTER_SQL = """
SELECT customer_id, count(*) AS num_rentals FROM rental GROUP BY customer_id
ORDER BY num_rentals DESC, customer_id ASC NULLS LAST
"""


def renter_first_rental_cohorts(t: RentalTables) -> DataFrame:
    """Renters grouped by the month of their first rental, followed month by month.

    One row per (cohort_month, month) with rentals: ``active_renters`` is the
    number of renters of the cohort who rented in that month, ``num_rentals``
    their rental rows (repeats counted).  Only rentals of existing renters
    count.  Rentals are first counted per (renter, month), so the guest
    account is one row per month before any join.
    """
    per_month = (t.rental.select("customer_id", F.trunc(F.to_date("rental_date"), "month").alias("month"))
                 .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n"))
                 .join(t.renter.select("customer_id"), "customer_id", "left_semi"))
    cohorts = per_month.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (per_month.join(cohorts, "customer_id")
            .groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("active_renters"), F.sum("n").alias("num_rentals")))


RENTER_FIRST_RENTAL_COHORTS_SQL = """
WITH r AS (
    SELECT r.customer_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM rental) r JOIN renter c ON r.customer_id = c.customer_id
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM r GROUP BY customer_id
)
SELECT f.cohort_month, r.month, count(DISTINCT r.customer_id) AS active_renters, count(*) AS num_rentals
FROM r JOIN firsts f ON r.customer_id = f.customer_id
GROUP BY f.cohort_month, r.month
"""
