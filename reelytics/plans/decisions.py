"""Reports that support decisions: what to stock, suggest and collect, and whom to reward."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.durations import duration_hours, exact_micros, micros_to_hours
from ..operators.aggregates import revenue
from ..operators.ranking import share_score
from ..session import work_dir
from ..sources.tables import RentalTables
from .common import category_links, copies, payments_per_rental
from .quality import dedup_rentals

GUEST_ACCOUNT = 1  # customer_id of the walk-in account, shared by many people


def times_out(t: RentalTables) -> DataFrame:
    """(inventory_id, out_from, out_until): when each copy was out, without overlaps.

    A rental without a return date ends with the copy's next later rental, or else
    with the latest rental_date of all, where all times end.  The part of a rental
    that earlier rentals of the copy cover is cut off.
    """
    by_start = Window.partitionBy("inventory_id").orderBy("rental_date")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    end = t.rental.agg(F.max("rental_date")).scalar()
    starts = (t.rental.groupBy("inventory_id", "rental_date")
              .agg(F.max("return_date").alias("returned"),
                   F.bool_or(F.col("return_date").isNull()).alias("is_open")))
    until = F.greatest("returned", F.when(F.col("is_open"), F.coalesce(F.lead("rental_date").over(by_start), end)))
    spans = starts.select("inventory_id", "rental_date", F.least(until, end).alias("out_until"))
    return (spans.withColumn("out_from", F.greatest("rental_date", F.max("out_until").over(earlier)))
            .where("out_from < out_until").select("inventory_id", "out_from", "out_until"))


def film_sold_out_hours(t: RentalTables) -> DataFrame:
    """Hours during which a store had no copy of a film on the shelf, per store and film.

    Copies on the shelf are a running balance over departures and returns; the stock
    itself enters as a change without a time, which comes first.
    """
    stock = (t.inventory.select("inventory_id", "store_id", "film_id")
             .join(t.film.select("film_id"), "film_id", "left_semi"))
    moves = (times_out(t).join(stock, "inventory_id")
             .select("store_id", "film_id", F.inline(F.array(
                 F.struct(F.col("out_from").alias("at"), F.lit(-1).alias("change")),
                 F.struct(F.col("out_until").alias("at"), F.lit(1).alias("change"))))))
    held = stock.select("store_id", "film_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(1).alias("change"))
    in_order = Window.partitionBy("store_id", "film_id").orderBy(F.col("at").asc_nulls_first())
    balance = (held.unionByName(moves).groupBy("store_id", "film_id", "at").agg(F.sum("change").alias("change"))
               .withColumn("on_shelf", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next_at", F.lead("at").over(in_order)))
    empty = F.when((F.col("on_shelf") == 0) & F.col("at").isNotNull(), exact_micros("at", "next_at"))
    per_film = balance.groupBy("store_id", "film_id").agg(
        F.max(F.when(F.col("at").isNull(), F.col("change"))).alias("copies_held"),
        micros_to_hours(F.coalesce(F.sum(empty), F.lit(0))).alias("sold_out_hours"))
    return (per_film.join(t.film.select("film_id", "title"), "film_id")
            .select("store_id", "film_id", "title", "copies_held", "sold_out_hours"))


FILM_SOLD_OUT_HOURS_SQL = """
WITH spells AS (
    SELECT DISTINCT i.store_id, i.film_id, i.inventory_id, r.rental_date AS a,
           least((SELECT max(rental_date) FROM rental),
                 coalesce(r.return_date, r.next_date, TIMESTAMP '9999-01-01')) AS b
    FROM (SELECT x.*, min(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date
                 RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_date
          FROM rental x) r
    JOIN inventory i USING (inventory_id)
), points AS (
    SELECT store_id, film_id, a AS p FROM spells WHERE a < b UNION SELECT store_id, film_id, b FROM spells WHERE a < b
), gaps AS (
    SELECT *, lead(p) OVER (PARTITION BY store_id, film_id ORDER BY p) AS q FROM points
), busy AS (
    SELECT g.store_id, g.film_id, g.p, g.q, count(DISTINCT s.inventory_id) AS n_out
    FROM gaps g JOIN spells s ON s.store_id = g.store_id AND s.film_id = g.film_id AND s.a <= g.p AND s.b >= g.q
    GROUP BY ALL
), stock AS (
    SELECT store_id, film_id, title, count(*) AS copies_held FROM inventory JOIN film USING (film_id) GROUP BY ALL
)
SELECT k.store_id, k.film_id, k.title, k.copies_held,
       coalesce(sum(epoch_us(q) - epoch_us(p)) FILTER (WHERE n_out = copies_held), 0) / 3600000000.0 AS sold_out_hours
FROM stock k LEFT JOIN busy b ON b.store_id = k.store_id AND b.film_id = k.film_id
GROUP BY ALL
"""


def _most_shared(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` most frequent other films of each film, from (film_id, films) rows ordered by film."""
    pair = ["film_id", "other_film_id"]

    def best(counts: pd.DataFrame) -> pa.RecordBatch:
        ranked = counts.sort_values(["film_id", "num_renters", "other_film_id"], ascending=[True, False, True])
        ranked["other_rank"] = ranked.groupby("film_id").cumcount() + 1
        return pa.RecordBatch.from_pandas(ranked[ranked["other_rank"] <= k], preserve_index=False)

    open_counts = pd.DataFrame({c: np.empty(0, np.int64) for c in [*pair, "num_renters"]})
    for batch in batches:
        film, films = batch.column("film_id").to_numpy(), batch.column("films")
        pairs = pd.DataFrame({"film_id": np.repeat(film, films.value_lengths().to_numpy()),
                              "other_film_id": films.flatten().to_numpy(), "num_renters": 1})
        counts = (pd.concat([open_counts, pairs[pairs["film_id"] != pairs["other_film_id"]]])
                  .groupby(pair, as_index=False, sort=False)["num_renters"].sum())
        is_open = counts["film_id"] == film[-1] if len(film) else counts["film_id"].notna()
        yield best(counts[~is_open])
        open_counts = counts[is_open]
    yield best(open_counts)


def films_rented_together(t: RentalTables, k: int = 10, block_films: int = 500) -> DataFrame:
    """For every film, the ``k`` other films that most of its renters also rented.

    A renter's films travel as one list to each of them, not as a row for every pair, and
    are counted where they arrive, film after film.  Long lists are cut into blocks of
    ``block_films``.  The guest account is not one renter and is left out.
    """
    rented = (t.rental.where(F.col("customer_id") != GUEST_ACCOUNT).select("customer_id", "inventory_id")
              .join(copies(t), "inventory_id").groupBy("customer_id").agg(F.collect_set("film_id").alias("own"))
              .where(F.size("own") > 1))
    blocks = F.transform(F.sequence(F.lit(1), F.size("own"), F.lit(block_films)), lambda i: F.slice("own", i, block_films))
    lists = rented.select("own", F.explode(blocks).alias("films")).select(F.explode("own").alias("film_id"), "films")
    return (lists.repartition("film_id").sortWithinPartitions("film_id")
            .mapInArrow(lambda batches: _most_shared(batches, k),
                        "film_id bigint, other_film_id bigint, num_renters bigint, other_rank bigint"))


FILMS_RENTED_TOGETHER_SQL = """
WITH fans AS (
    SELECT DISTINCT film_id, customer_id
    FROM rental JOIN inventory USING (inventory_id) SEMI JOIN film USING (film_id) WHERE customer_id <> 1
)
SELECT a.film_id, b.film_id AS other_film_id, count(*) AS num_renters,
       row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id) AS other_rank
FROM fans a JOIN fans b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
GROUP BY a.film_id, b.film_id
QUALIFY other_rank <= 10
"""


def renter_value_scores(t: RentalTables) -> DataFrame:
    """Renters scored from 1 to 5 by how recently and often they rented and how much they paid.

    The measures, one row per renter, are stored once, as every score looks at all of them.
    """
    rented = (dedup_rentals(t.rental.select("rental_id", "customer_id", "rental_date")).groupBy("customer_id")
              .agg(F.max("rental_date").alias("last_rental"), F.count(F.lit(1)).alias("num_rentals")))
    paid = t.payment.groupBy("customer_id").agg(F.sum("amount").alias("amount"))
    measures = (rented.join(t.renter.select("customer_id"), "customer_id", "left_semi")
                .join(paid, "customer_id", "left")
                .select("customer_id", "last_rental", "num_rentals",
                        revenue(F.coalesce("amount", F.lit(0))).alias("total_amount")))
    path = work_dir(t.spark, "renter-measures")
    measures.write.parquet(path)
    stored = t.spark.read.parquet(path)
    return stored.select("*", share_score(stored, "last_rental").alias("recency_score"),
                         share_score(stored, "num_rentals").alias("frequency_score"),
                         share_score(stored, "total_amount").alias("money_score"))


RENTER_VALUE_SCORES_SQL = """
WITH paid AS (SELECT customer_id, sum(amount) AS amount FROM payment GROUP BY customer_id),
measures AS (
    SELECT customer_id, max(rental_date) AS last_rental, count(DISTINCT rental_id) AS num_rentals,
           CAST(coalesce(any_value(amount), 0) AS DECIMAL(22,2)) AS total_amount
    FROM renter JOIN rental USING (customer_id) LEFT JOIN paid USING (customer_id) GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_rental) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY num_rentals) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS money_score
FROM measures
"""


def underpaid_rentals(t: RentalTables) -> DataFrame:
    """Rentals whose payments fall short of their film's rental rate, with the shortfall."""
    rates = (t.inventory.select("inventory_id", "film_id", "store_id")
             .join(t.film.select("film_id", "rental_rate"), "film_id"))
    settled = (dedup_rentals(t.rental.select("rental_id", "customer_id", "inventory_id"))
               .join(payments_per_rental(t), "rental_id", "left")
               .withColumn("paid", revenue(F.coalesce("amount", F.lit(0)))))
    return (settled.join(rates, "inventory_id").where(F.col("paid") < F.col("rental_rate"))
            .select("rental_id", "customer_id", "store_id", "rental_rate", "paid",
                    revenue(F.col("rental_rate") - F.col("paid")).alias("shortfall")))


UNDERPAID_RENTALS_SQL = """
WITH settled AS (SELECT rental_id, sum(amount) AS amount FROM payment GROUP BY rental_id)
SELECT r.rental_id, r.customer_id, store_id, rental_rate, CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS paid,
       CAST(rental_rate - coalesce(amount, 0) AS DECIMAL(22,2)) AS shortfall
FROM (SELECT DISTINCT * FROM rental) r
JOIN inventory USING (inventory_id) JOIN film USING (film_id) LEFT JOIN settled s ON s.rental_id = r.rental_id
WHERE coalesce(amount, 0) < rental_rate
"""


def rental_facts(t: RentalTables) -> DataFrame:
    """One wide row per rental with its film, categories, store, renter city, hours and payments.

    No rental is dropped: what an unknown or null id would lead to is null.
    """
    names = (category_links(t).groupBy("film_id")
             .agg(F.array_sort(F.collect_set("category_name")).alias("names")))
    film = t.film.select("film_id", "title").join(names, "film_id", "left").withColumnRenamed("film_id", "known_film")
    copy = (t.inventory.select("inventory_id", "store_id", "film_id")
            .join(film, F.col("film_id") == F.col("known_film"), "left")
            .select("inventory_id", "store_id", F.col("known_film").alias("film_id"), "title", "names"))
    home = (t.renter.select("customer_id", "address_id")
            .join(t.address.select("address_id", "city_id"), "address_id")
            .join(t.city.select("city_id", "city"), "city_id").select("customer_id", "city"))
    paid = (t.payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("payments"), revenue(F.sum("amount")).alias("revenue")))
    rentals = dedup_rentals(t.rental.select("rental_id", "rental_date", "return_date", "customer_id", "staff_id",
                                            "inventory_id"))
    return (rentals.join(paid, "rental_id", "left").join(copy, "inventory_id", "left").join(home, "customer_id", "left")
            .select("rental_id", "rental_date", "return_date", "customer_id", "staff_id", "store_id", "film_id", "title",
                    F.coalesce("names", F.array().cast("array<string>")).alias("categories"), "city",
                    duration_hours().alias("rental_hours"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("num_payments"), "revenue"))


def write_rental_facts(t: RentalTables, target: str) -> DataFrame:
    """Write ``rental_facts`` as the table at ``target``; return it, read back.

    The write replaces the whole table, so a rerun, also after a stop half-way, leaves
    no missing or doubled row.
    """
    rental_facts(t).write.mode("overwrite").parquet(target)
    return t.spark.read.parquet(target)


RENTAL_FACT_TABLE_SQL = """
WITH genres AS (
    SELECT film_id, list_sort(list(DISTINCT name)) AS names
    FROM film_category JOIN category USING (category_id) WHERE name IS NOT NULL GROUP BY film_id
), paid AS (SELECT rental_id, count(*) AS n, sum(amount) AS amount FROM payment GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, r.staff_id, i.store_id, f.film_id, f.title,
       coalesce(CASE WHEN f.film_id IS NOT NULL THEN g.names END, []) AS categories, ci.city,
       (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 AS rental_hours,
       coalesce(p.n, 0) AS num_payments, CAST(p.amount AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM rental) r
LEFT JOIN paid p ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN genres g ON g.film_id = f.film_id
LEFT JOIN renter c ON c.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
LEFT JOIN city ci ON ci.city_id = a.city_id
"""
