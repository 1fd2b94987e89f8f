"""Payment revenue reports.

Payments are summed per rental id first; rental rows then pick up their
rental's total (a repeated rental row picks it up again), and totals are
rolled up per copy, per film and only then spread over the film's
categories.  All sums are exact decimals; a total is null only when every
amount behind it is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import revenue
from ..operators.ranking import asc, dense_rank_all, desc, top_k, top_one_per_group
from ..sources.tables import RentalTables
from .common import (category_links, copies, payments_per_rental, renter_cities,
                     rental_revenue, revenue_per_film)
from .quality import dangling_ids


def category_revenue(t: RentalTables) -> DataFrame:
    """(category_name, revenue) over all joined payments, exact, untruncated type."""
    return (category_links(t).join(revenue_per_film(t), "film_id")
            .groupBy("category_name").agg(F.sum("amount").alias("revenue")))


def top_revenue_category(t: RentalTables, n: int = 1, nulls_first: bool = True) -> DataFrame:
    """The ``n`` category names with the largest payment revenue.

    A null total sorts first unless ``nulls_first`` is false; ties go to the
    smaller name.
    """
    best = top_k(category_revenue(t),
                 [desc("revenue", nulls_first=nulls_first), asc("category_name")], n)
    return best.select(F.col("category_name").alias("name"), revenue("revenue").alias("revenue"))


CATEGORY_TOTALS = """
WITH earned AS (
    SELECT film_id, sum(amount) AS amount
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id)
    GROUP BY film_id
)
SELECT name, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM earned JOIN film_category USING (film_id) JOIN category USING (category_id)
GROUP BY name
"""

TOP_REVENUE_CATEGORY_SQL = CATEGORY_TOTALS + "ORDER BY revenue DESC NULLS FIRST, name ASC NULLS LAST LIMIT 1"


def category_revenue_by_month(t: RentalTables) -> DataFrame:
    """Revenue per category name and first day of the payment's calendar month."""
    pay = (t.payment.where(F.col("rental_id").isNotNull())
           .select("rental_id", F.trunc(F.to_date("payment_date"), "month").alias("month"), "amount")
           .groupBy("rental_id", "month").agg(F.sum("amount").alias("amount")))
    per_copy = (t.rental.select("rental_id", "inventory_id").join(pay, "rental_id")
                .groupBy("inventory_id", "month").agg(F.sum("amount").alias("amount")))
    per_film = (per_copy.join(copies(t), "inventory_id")
                .groupBy("film_id", "month").agg(F.sum("amount").alias("amount")))
    return (category_links(t).join(per_film, "film_id")
            .groupBy("category_name", "month").agg(revenue(F.sum("amount")).alias("revenue")))


CATEGORY_REVENUE_BY_MONTH_SQL = """
WITH earned AS (
    SELECT film_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, sum(amount) AS amount
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id)
    GROUP BY ALL
)
SELECT name AS category_name, month, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM earned JOIN film_category USING (film_id) JOIN category USING (category_id)
GROUP BY name, month
"""


def film_revenue_and_rentals(t: RentalTables) -> DataFrame:
    """Per rented film: rental rows and the exact revenue of their payments."""
    per_copy = (t.rental.select("rental_id", "inventory_id")
                .join(payments_per_rental(t), "rental_id", "left")
                .groupBy("inventory_id")
                .agg(F.count("rental_id").alias("num_rentals"), F.sum("amount").alias("amount")))
    per_film = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id")
                .agg(F.sum("num_rentals").alias("num_rentals"), F.sum("amount").alias("amount")))
    return (t.film.select("film_id", "title").join(per_film, "film_id")
            .select("film_id", "title", "num_rentals", revenue("amount").alias("revenue")))


FILM_REVENUE_AND_RENTALS_SQL = """
WITH rr AS (
    SELECT f.film_id, f.title, r.rental_id
    FROM film f
    JOIN inventory i ON f.film_id = i.film_id
    JOIN rental r ON i.inventory_id = r.inventory_id
), pp AS (
    SELECT rental_id, sum(amount) AS amount FROM payment GROUP BY rental_id
)
SELECT rr.film_id, rr.title, count(*) AS num_rentals, CAST(sum(pp.amount) AS DECIMAL(22,2)) AS revenue
FROM rr LEFT JOIN pp ON rr.rental_id = pp.rental_id
GROUP BY rr.film_id, rr.title
"""


def top_k_films_by_revenue(t: RentalTables, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest revenue (null first), ties by film id."""
    per_film = t.film.select("film_id", "title").join(revenue_per_film(t), "film_id")
    best = top_k(per_film, [desc("amount", nulls_first=True), asc("film_id")], k)
    return best.select("film_id", "title", revenue("amount").alias("revenue"))


TOP_K_FILMS_BY_REVENUE_SQL = """
SELECT f.film_id, f.title, CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue
FROM film f
JOIN inventory i ON f.film_id = i.film_id
JOIN rental r ON i.inventory_id = r.inventory_id
JOIN payment p ON r.rental_id = p.rental_id
GROUP BY f.film_id, f.title
ORDER BY sum(p.amount) DESC NULLS FIRST, f.film_id ASC
LIMIT 10
"""


def revenue_by_category_and_city(t: RentalTables) -> DataFrame:
    """Revenue per category name and the city name of the rental's renter.

    Payments are rolled up per (film, renter), then per (film, city) before
    the category bridge; the hot guest renter never ships more than one row
    per film and task.
    """
    return _category_city_revenue(t).select("category_name", "city", revenue("amount").alias("revenue"))


def _category_city_revenue(t: RentalTables) -> DataFrame:
    per_film_renter = (rental_revenue(t).join(copies(t), "inventory_id")
                       .groupBy("film_id", "customer_id").agg(F.sum("amount").alias("amount")))
    per_film_city = (per_film_renter.join(renter_cities(t).select("customer_id", "city"), "customer_id")
                     .groupBy("film_id", "city").agg(F.sum("amount").alias("amount")))
    return (category_links(t).join(per_film_city, "film_id")
            .groupBy("category_name", "city").agg(F.sum("amount").alias("amount")))


REVENUE_BY_CATEGORY_AND_CITY_SQL = """
SELECT c.name AS category_name, ci.city, CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue
FROM film f
JOIN inventory i ON f.film_id = i.film_id
JOIN rental r ON i.inventory_id = r.inventory_id
JOIN payment p ON r.rental_id = p.rental_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
JOIN renter cu ON r.customer_id = cu.customer_id
JOIN address a ON cu.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY c.name, ci.city
"""


def top_revenue_category_per_city(t: RentalTables) -> DataFrame:
    """For every renter city name, the category with the largest revenue (null first, then by name)."""
    best = top_one_per_group(_category_city_revenue(t), ["city"],
                             [desc("amount", nulls_first=True), asc("category_name")],
                             ["category_name", "amount"])
    return best.select("city", "category_name", revenue("amount").alias("revenue"))


TOP_REVENUE_CATEGORY_PER_CITY_SQL = """
WITH t AS (
    SELECT c.name AS category_name, ci.city, sum(p.amount) AS revenue
    FROM film f
    JOIN inventory i ON f.film_id = i.film_id
    JOIN rental r ON i.inventory_id = r.inventory_id
    JOIN payment p ON r.rental_id = p.rental_id
    JOIN film_category fc ON f.film_id = fc.film_id
    JOIN category c ON fc.category_id = c.category_id
    JOIN renter cu ON r.customer_id = cu.customer_id
    JOIN address a ON cu.address_id = a.address_id
    JOIN city ci ON a.city_id = ci.city_id
    GROUP BY c.name, ci.city
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city
        ORDER BY revenue DESC NULLS FIRST, category_name ASC NULLS LAST) AS rn
    FROM t
)
SELECT city, category_name, CAST(revenue AS DECIMAL(22,2)) AS revenue FROM ranked WHERE rn = 1
"""


def renter_spend_ranking(t: RentalTables) -> DataFrame:
    """Renters with their exact payment total and its dense rank (null totals first)."""
    per_renter = (t.payment.groupBy("customer_id").agg(F.sum("amount").alias("total_amount"))
                  .join(t.renter.select("customer_id"), "customer_id", "left_semi"))
    ranked = dense_rank_all(per_renter, "total_amount", "spend_rank", nulls_first=True)
    return ranked.select("customer_id", revenue("total_amount").alias("total_amount"), "spend_rank")


RENTER_SPEND_RANKING_SQL = """
WITH s AS (
    SELECT p.customer_id, sum(p.amount) AS total_amount
    FROM payment p JOIN renter c ON p.customer_id = c.customer_id
    GROUP BY p.customer_id
)
SELECT customer_id, CAST(total_amount AS DECIMAL(22,2)) AS total_amount,
       dense_rank() OVER (ORDER BY total_amount DESC NULLS FIRST) AS spend_rank
FROM s
"""


def payment_totals_per_rental(t: RentalTables) -> DataFrame:
    """Exact payment total per rental id (null id is one group)."""
    return t.payment.groupBy("rental_id").agg(revenue(F.sum("amount")).alias("total_amount"))


PAYMENT_TOTALS_PER_RENTAL_SQL = """
SELECT rental_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM payment GROUP BY rental_id
"""


def paid_amounts_per_rental(t: RentalTables) -> DataFrame:
    """Non-null payment amounts per rental id (null id is one group)."""
    return t.payment.groupBy("rental_id").agg(F.count("amount").alias("num_amounts"))


PAID_AMOUNTS_PER_RENTAL_SQL = """
SELECT rental_id, count(amount) AS num_amounts FROM payment GROUP BY rental_id
"""


def payments_missing_rental(t: RentalTables) -> DataFrame:
    """Payments whose rental id matches no rental row (null ids included).

    The distinct rental ids of payments are anti-joined to rental first;
    payment rows then meet only the small set of missing ids.
    """
    rows = t.payment.select("payment_id", "rental_id", "amount", "payment_date")
    missing = dangling_ids(t.payment, "rental_id", t.rental).withColumn("_missing", F.lit(True))
    return (rows.join(missing, "rental_id", "left")
            .where(F.col("_missing") | F.col("rental_id").isNull())
            .select("payment_id", "rental_id", "amount", "payment_date"))


PAYMENTS_MISSING_RENTAL_SQL = """
SELECT p.payment_id, p.rental_id, p.amount, p.payment_date
FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def store_revenue_by_month(t: RentalTables) -> DataFrame:
    """Revenue per store of the rented copy and first day of the payment's month.

    Joined as the category revenue reports join rentals to copies (the copy's
    film must exist), without the category bridge.  A payment counts once if
    ``t.rental`` holds each rental once.
    """
    pay = (t.payment.where(F.col("rental_id").isNotNull())
           .select("rental_id", F.trunc(F.to_date("payment_date"), "month").alias("month"), "amount")
           .groupBy("rental_id", "month").agg(F.sum("amount").alias("amount")))
    per_copy = (t.rental.select("rental_id", "inventory_id").join(pay, "rental_id")
                .groupBy("inventory_id", "month").agg(F.sum("amount").alias("amount")))
    stores = (t.inventory.select("inventory_id", "film_id", "store_id")
              .join(t.film.select("film_id"), "film_id", "left_semi"))
    return (per_copy.join(stores, "inventory_id")
            .groupBy("store_id", "month").agg(revenue(F.sum("amount")).alias("revenue")))


STORE_REVENUE_BY_MONTH_SQL = """
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue
FROM film f
JOIN inventory i ON f.film_id = i.film_id
JOIN (SELECT DISTINCT * FROM rental) r ON i.inventory_id = r.inventory_id
JOIN payment p ON r.rental_id = p.rental_id
GROUP BY 1, 2
"""


def staff_activity_by_month(t: RentalTables) -> DataFrame:
    """Rentals handled and payment revenue taken per staff id and calendar month.

    A rental belongs to its own staff id and month, a payment to its own.  Repeated
    deliveries of a rental count once; a null staff id is a group like any other.
    """
    handled = (t.rental.select("rental_id", "staff_id", F.trunc(F.to_date("rental_date"), "month").alias("month"))
               .dropDuplicates(["rental_id"]).groupBy("staff_id", "month").agg(F.count("*").alias("num_rentals"))
               .withColumn("amount", F.lit(None).cast("decimal(22,2)")))
    taken = (t.payment.groupBy("staff_id", F.trunc(F.to_date("payment_date"), "month").alias("month"))
             .agg(revenue(F.sum("amount")).alias("amount")).withColumn("num_rentals", F.lit(0).cast("bigint")))
    return (handled.unionByName(taken).groupBy("staff_id", "month")
            .agg(F.sum("num_rentals").alias("num_rentals"), revenue(F.sum("amount")).alias("revenue")))


STAFF_ACTIVITY_BY_MONTH_SQL = """
WITH handled AS (
    SELECT staff_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, count(DISTINCT rental_id) AS num_rentals
    FROM rental GROUP BY ALL
), taken AS (
    SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, sum(amount) AS revenue
    FROM payment GROUP BY ALL
)
SELECT coalesce(h.staff_id, p.staff_id) AS staff_id, coalesce(h.month, p.month) AS month,
       coalesce(num_rentals, 0) AS num_rentals, CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM handled h FULL JOIN taken p ON h.staff_id IS NOT DISTINCT FROM p.staff_id AND h.month = p.month
"""


def revenue_cube(t: RentalTables) -> DataFrame:
    """Payments and their total per category name, store and month, with all subtotals.

    Payments are first summed per film, store and month, which is all that the eight levels
    need.  Totals over all categories come from there, and not from the categories, so a
    film with several of them or with none counts once in them.
    """
    films_of = (t.inventory.select("inventory_id", "film_id", "store_id")
                .join(t.film.select("film_id"), "film_id", "left_semi"))
    paid = (t.payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id", F.trunc(F.to_date("payment_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    sums = [F.sum("n").alias("n"), F.sum("amount").alias("amount")]
    per_copy = (t.rental.select("rental_id", "inventory_id").dropDuplicates(["rental_id"]).join(paid, "rental_id")
                .groupBy("inventory_id", "month").agg(*sums))
    per_film = per_copy.join(films_of, "inventory_id").groupBy("film_id", "store_id", "month").agg(*sums)
    in_all = per_film.select(F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category_name"),
                             "store_id", "month", "n", "amount")
    in_each = per_film.join(category_links(t).distinct(), "film_id").select(
        F.lit(False).alias("all_categories"), "category_name", "store_id", "month", "n", "amount")
    kept = ["all_categories", "category_name"]
    levels = [[*kept, "store_id", "month"], [*kept, "store_id"], [*kept, "month"], kept]
    return (in_all.unionByName(in_each).groupingSets(levels, *kept, "store_id", "month")
            .agg(F.grouping("store_id").cast("boolean").alias("all_stores"),
                 F.grouping("month").cast("boolean").alias("all_months"),
                 F.sum("n").alias("num_payments"), revenue(F.sum("amount")).alias("revenue"))
            .select("all_categories", "all_stores", "all_months", "category_name", "store_id", "month",
                    "num_payments", "revenue"))


REVENUE_CUBE_SQL = """
WITH used AS (
    SELECT payment_id, film_id, store_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, amount
    FROM payment JOIN (SELECT DISTINCT rental_id, inventory_id FROM rental) USING (rental_id)
         JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id)
), named AS (
    SELECT DISTINCT payment_id, store_id, month, amount, name
    FROM used JOIN film_category USING (film_id) JOIN category USING (category_id)
)
SELECT true AS all_categories, grouping(store_id) = 1 AS all_stores, grouping(month) = 1 AS all_months,
       NULL AS category_name, store_id, month, count(*) AS num_payments, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM used GROUP BY CUBE (store_id, month) HAVING count(*) > 0
UNION ALL
SELECT false, grouping(store_id) = 1, grouping(month) = 1, name, store_id, month, count(*),
       CAST(sum(amount) AS DECIMAL(22,2))
FROM named GROUP BY name, CUBE (store_id, month)
"""
