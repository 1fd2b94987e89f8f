"""Jobs about renters: their accounts, their private data, their next film and their loose payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..operators.ranking import running_totals
from ..sources.tables import RentalTables
from .common import copies
from .decisions import GUEST_ACCOUNT


def _same_text(*columns: str) -> Column:
    """One text that equals another account's exactly when all ``columns`` do; null if one is missing.

    Case and spaces at the ends don't count, and empty text is missing.
    """
    parts = [F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit("")) for c in columns]
    missing = F.exists(F.array(*parts), lambda p: p.isNull())
    return F.when(~missing, F.to_json(F.array(*parts)))


def duplicate_renter_accounts(t: RentalTables) -> DataFrame:
    """Accounts of people who hold several: customer_id, person_id, num_accounts.

    Accounts with one email, or with one name and address, belong together, also through
    other accounts.  Every account is linked to the first with the same text rather than to
    all of them, so a text that many accounts share gives one link each.
    """
    same = F.explode(F.array(_same_text("email"), _same_text("first_name", "last_name", "address_id")))
    texts = t.renter.select("customer_id", same.alias("same")).where("same IS NOT NULL")
    first = texts.groupBy("same").agg(F.min("customer_id").alias("first_id"))
    links = texts.join(first, "same").where("customer_id <> first_id").select(
        F.col("customer_id").alias("a"), F.col("first_id").alias("b"))
    people = smallest_reachable(links).select(F.col("node").alias("customer_id"), F.col("label").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("num_accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "num_accounts")


DUPLICATE_RENTER_ACCOUNTS_SQL = """
WITH RECURSIVE texts AS (
    SELECT customer_id, [lower(trim(email))] AS same FROM renter WHERE trim(email) <> ''
    UNION ALL
    SELECT customer_id, [lower(trim(first_name)), lower(trim(last_name)), CAST(address_id AS VARCHAR)] FROM renter
    WHERE trim(first_name) <> '' AND trim(last_name) <> '' AND address_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM texts a JOIN texts b USING (same)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS customer_id, min(other) AS person_id, count(*) AS num_accounts
FROM reached GROUP BY one HAVING count(*) > 1
"""


def write_without_stale_data(t: RentalTables, target: str, days: int = 730) -> RentalTables:
    """Write ``renter`` and ``address`` to ``target`` without the personal data of renters who stayed away.

    Those are renters whose account and rentals are all over ``days`` days older than the
    latest rental.  An address goes when all who have it are such renters.  Ids, cities,
    stores, flags and dates stay, so reports keep their results, and a second run changes
    nothing.  Returns the tables with the two written ones in place.
    """
    limit = t.rental.agg(F.max("rental_date") - F.expr(f"INTERVAL '{int(days)}' DAY")).scalar()
    last = t.rental.groupBy("customer_id").agg(F.max("rental_date").alias("_last"))
    stale = (F.col("create_date") < limit) & (F.col("_last").isNull() | (F.col("_last") < limit))
    judged = t.renter.join(last, "customer_id", "left").withColumn("_stale", F.coalesce(stale, F.lit(False)))
    unused = judged.groupBy("address_id").agg(F.bool_and("_stale").alias("_unused")).where("_unused")
    addresses = t.address.join(unused, "address_id", "left")

    def erased(df: DataFrame, where: str, values: dict[str, str | None], columns: list[str]) -> DataFrame:
        return df.select(*[F.when(F.col(where), F.lit(values[c])).otherwise(F.col(c)).alias(c) if c in values else c
                           for c in columns])

    results = {
        "renter": erased(judged, "_stale", {"first_name": "", "last_name": "", "email": None}, t.renter.columns),
        "address": erased(addresses, "_unused", {"address": "", "address2": None, "postal_code": None, "phone": None},
                          t.address.columns)}
    for name, rows in results.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        rows.write.parquet(path)
        t = t.with_table(name, t.spark.read.schema(rows.schema).parquet(path))
    return t


RENTER_DATA_ERASURE_SQL = """
WITH stale AS (
    SELECT customer_id FROM renter LEFT JOIN rental USING (customer_id) GROUP BY customer_id
    HAVING greatest(max(create_date), max(rental_date)) < (SELECT max(rental_date) FROM rental) - INTERVAL 730 DAY
)
SELECT customer_id, store_id, CASE WHEN s.customer_id IS NULL THEN first_name ELSE '' END AS first_name,
       CASE WHEN s.customer_id IS NULL THEN last_name ELSE '' END AS last_name,
       CASE WHEN s.customer_id IS NULL THEN email END AS email, address_id, active, create_date, last_update
FROM renter LEFT JOIN stale s USING (customer_id)
"""


def renter_film_suggestions(t: RentalTables, k: int = 10) -> DataFrame:
    """For every renter, the ``k`` films with the most renters among those they have not rented.

    Films are numbered by their renters.  Someone who rented m films finds k others among
    the first k + m numbers, so nobody meets the whole catalogue.
    """
    rented = (t.rental.where(F.col("customer_id") != GUEST_ACCOUNT).select("customer_id", "inventory_id")
              .join(copies(t), "inventory_id").select("customer_id", "film_id").distinct())
    renters = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"))
    order = F.struct((-F.coalesce("renters", F.lit(0))).alias("renters"), "film_id")
    films = (running_totals(copies(t).select("film_id").distinct().join(renters, "film_id", "left")
                            .select(order.alias("_value"), F.lit(1).alias("_weight")), F.col("_value").asc())
             .select(F.col("_value.film_id").alias("film_id"), F.col("_upto").alias("number")))
    known = rented.join(films, "film_id").groupBy("customer_id").agg(F.collect_list("number").alias("known"))
    numbers = F.sequence(F.lit(1).cast("bigint"), F.size("known") + F.lit(k).cast("bigint"))
    open_numbers = F.array_except(numbers, "known")
    return (known.select("customer_id", F.posexplode(F.slice(open_numbers, 1, k)).alias("at", "number"))
            .join(films, "number")
            .select("customer_id", (F.col("at") + 1).cast("bigint").alias("suggestion_rank"), "film_id"))


RENTER_FILM_SUGGESTIONS_SQL = """
WITH fans AS (
    SELECT DISTINCT customer_id, film_id
    FROM rental JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id) WHERE customer_id <> 1
), stocked AS (
    SELECT film_id, (SELECT count(*) FROM fans WHERE fans.film_id = film.film_id) AS num_fans
    FROM film SEMI JOIN inventory USING (film_id)
)
SELECT p.customer_id,
       row_number() OVER (PARTITION BY p.customer_id ORDER BY s.num_fans DESC, s.film_id) AS suggestion_rank, s.film_id
FROM (SELECT DISTINCT customer_id FROM fans) p CROSS JOIN stocked s
WHERE (p.customer_id, s.film_id) NOT IN (SELECT (customer_id, film_id) FROM fans)
QUALIFY suggestion_rank <= 10
"""


def unlinked_payment_matches(t: RentalTables, days: int = 30) -> DataFrame:
    """For every payment without a rental, the renter's latest unpaid rental of the ``days`` days before it.

    Rentals and payments of a renter are put in order of time, and each payment looks back
    at the last unpaid rental, so no payment is compared with all rentals.
    """
    def of_one_renter(df: DataFrame) -> DataFrame:
        return df.where(F.col("customer_id") != GUEST_ACCOUNT)

    unpaid = (of_one_renter(t.rental).join(t.payment.select("rental_id"), "rental_id", "left_anti")
              .select("customer_id", F.col("rental_date").alias("at"),
                      F.struct("rental_date", "rental_id").alias("rental")))
    loose = of_one_renter(t.payment.where("rental_id IS NULL")).select(
        "customer_id", F.col("payment_date").alias("at"),
        F.struct("payment_id", "amount", "payment_date").alias("payment"))
    in_time = Window.partitionBy("customer_id").orderBy("at", F.col("payment").isNotNull(), "rental.rental_id")
    before = F.last("rental", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    recent = F.col("before.rental_date") >= F.col("at") - F.expr(f"INTERVAL '{int(days)}' DAY")
    both = unpaid.unionByName(loose, allowMissingColumns=True)
    return (both.withColumn("before", before).where("payment IS NOT NULL")
            .select("payment.payment_id", "customer_id", "payment.amount", "payment.payment_date",
                    F.when(recent, F.col("before.rental_id")).alias("matched_rental_id")))


UNLINKED_PAYMENT_MATCHES_SQL = """
SELECT p.payment_id, p.customer_id, p.amount, p.payment_date,
       arg_max(r.rental_id, (r.rental_date, r.rental_id)) AS matched_rental_id
FROM payment p
LEFT JOIN (SELECT * FROM rental ANTI JOIN payment USING (rental_id)) r
    ON r.customer_id = p.customer_id AND r.rental_date BETWEEN p.payment_date - INTERVAL 30 DAY AND p.payment_date
WHERE p.rental_id IS NULL AND p.customer_id <> 1
GROUP BY ALL
"""
