"""Data-quality jobs: integrity counts, quarantine of bad rentals, deduplicated load.

Dangling-key checks never shuffle whole fact rows.  The distinct key values
of the fact are computed first (map-side deduplication), anti-joined to the
referenced table, and only that small set of dangling ids meets the fact
again, where adaptive execution broadcasts it once its measured size allows
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import is_other_activity
from ..operators.aggregates import count_where
from ..sources.schemas import TABLE_COLUMNS
from ..sources.tables import RentalTables

RENTAL_COLUMNS = [c.name for c in TABLE_COLUMNS["rental"]]


def dangling_ids(fact: DataFrame, key: str, ref: DataFrame, ref_key: str | None = None) -> DataFrame:
    """Distinct non-null ``key`` values of ``fact`` that match no ``ref`` row."""
    ids = fact.select(key).where(F.col(key).isNotNull()).distinct()
    return ids.join(ref.select(F.col(ref_key or key).alias(key)), key, "left_anti")


def _dangling_rows(rule: str, fact: DataFrame, key: str, ref: DataFrame) -> DataFrame:
    """(rule, violations): rows of ``fact`` whose non-null ``key`` matches no ``ref`` row."""
    per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(ref.select(key), key, "left_anti")
    return missing.agg(F.lit(rule).alias("rule"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """(rule, violations): rows minus distinct rows; rows are equal when their ``keys`` are."""
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.lit("repeated_row").alias("rule"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def _counts(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """(rule, violations) of every condition, counted in one pass over ``df``."""
    counts = df.agg(F.array(*[F.struct(F.lit(rule).alias("rule"), count_where(broken).alias("violations"))
                              for rule, broken in rules.items()]).alias("counts"))
    return counts.select(F.inline("counts"))


def rental_integrity_report(t: RentalTables) -> DataFrame:
    """Violations of each integrity rule, one row per (table_name, rule), zeros included.

    Rows of ``rental`` that share a rental_id are identical copies, so repeats are
    counted by that id alone.
    """
    t.require(TABLE_COLUMNS)
    parts = [
        ("rental", _repeated_rows(t.rental, ["rental_id"])),
        ("rental", _dangling_rows("dangling_inventory", t.rental, "inventory_id", t.inventory)),
        ("rental", _dangling_rows("dangling_customer", t.rental, "customer_id", t.renter)),
        ("rental", _counts(t.rental, {"open": F.col("return_date").isNull(),
                                      "negative_duration": F.col("return_date") < F.col("rental_date")})),
        ("payment", _counts(t.payment, {"null_rental": F.col("rental_id").isNull(),
                                        "null_amount": F.col("amount").isNull(),
                                        "negative_amount": F.col("amount") < 0})),
        ("payment", _dangling_rows("dangling_rental", t.payment, "rental_id", t.rental)),
        ("inventory", _counts(t.inventory, {"null_film": F.col("film_id").isNull()})),
        ("inventory", _dangling_rows("dangling_film", t.inventory, "film_id", t.film)),
        ("film_category", _dangling_rows("dangling_film", t.film_category, "film_id", t.film)),
        ("film_category", _dangling_rows("dangling_category", t.film_category, "category_id", t.category)),
        ("film_actor", _repeated_rows(t.film_actor, t.film_actor.columns)),
        ("film_actor", _dangling_rows("dangling_film", t.film_actor, "film_id", t.film)),
        ("film_actor", _dangling_rows("dangling_actor", t.film_actor, "actor_id", t.actor)),
        ("renter", _counts(t.renter, {"null_address": F.col("address_id").isNull(),
                                      "other_active": is_other_activity()})),
        ("renter", _dangling_rows("dangling_address", t.renter, "address_id", t.address)),
        ("address", _counts(t.address, {"null_city": F.col("city_id").isNull()})),
        ("address", _dangling_rows("dangling_city", t.address, "city_id", t.city)),
    ]
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), "rule", "violations") for table, df in parts])


RENTAL_INTEGRITY_REPORT_SQL = """
SELECT 'rental' AS table_name, 'repeated_row' AS rule,
       (SELECT count(*) FROM rental) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS violations
UNION ALL SELECT 'rental', 'dangling_inventory', (SELECT count(*) FROM rental r WHERE r.inventory_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id))
UNION ALL SELECT 'rental', 'dangling_customer', (SELECT count(*) FROM rental r WHERE r.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id))
UNION ALL SELECT 'rental', 'open', (SELECT count(*) FROM rental WHERE return_date IS NULL)
UNION ALL SELECT 'rental', 'negative_duration', (SELECT count(*) FROM rental WHERE return_date < rental_date)
UNION ALL SELECT 'payment', 'null_rental', (SELECT count(*) FROM payment WHERE rental_id IS NULL)
UNION ALL SELECT 'payment', 'dangling_rental', (SELECT count(*) FROM payment p WHERE p.rental_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id))
UNION ALL SELECT 'payment', 'null_amount', (SELECT count(*) FROM payment WHERE amount IS NULL)
UNION ALL SELECT 'payment', 'negative_amount', (SELECT count(*) FROM payment WHERE amount < 0)
UNION ALL SELECT 'inventory', 'null_film', (SELECT count(*) FROM inventory WHERE film_id IS NULL)
UNION ALL SELECT 'inventory', 'dangling_film', (SELECT count(*) FROM inventory i WHERE i.film_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = i.film_id))
UNION ALL SELECT 'film_category', 'dangling_film', (SELECT count(*) FROM film_category x WHERE x.film_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = x.film_id))
UNION ALL SELECT 'film_category', 'dangling_category', (SELECT count(*) FROM film_category x
    WHERE x.category_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category c WHERE c.category_id = x.category_id))
UNION ALL SELECT 'film_actor', 'repeated_row',
    (SELECT count(*) FROM film_actor) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor))
UNION ALL SELECT 'film_actor', 'dangling_film', (SELECT count(*) FROM film_actor x WHERE x.film_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM film f WHERE f.film_id = x.film_id))
UNION ALL SELECT 'film_actor', 'dangling_actor', (SELECT count(*) FROM film_actor x WHERE x.actor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM actor a WHERE a.actor_id = x.actor_id))
UNION ALL SELECT 'renter', 'null_address', (SELECT count(*) FROM renter WHERE address_id IS NULL)
UNION ALL SELECT 'renter', 'dangling_address', (SELECT count(*) FROM renter c WHERE c.address_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM address a WHERE a.address_id = c.address_id))
UNION ALL SELECT 'renter', 'other_active', (SELECT count(*) FROM renter WHERE active IS NULL OR active NOT IN (0, 1))
UNION ALL SELECT 'address', 'null_city', (SELECT count(*) FROM address WHERE city_id IS NULL)
UNION ALL SELECT 'address', 'dangling_city', (SELECT count(*) FROM address a WHERE a.city_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = a.city_id))
"""


def tag_rental_quality(t: RentalTables) -> DataFrame:
    """Every rental row, unchanged, plus ``reason``: the first rule it breaks, or null.

    Rules in order: missing_inventory, missing_customer, negative_duration.
    Open rentals and late rows are clean.
    """
    bad_inv = dangling_ids(t.rental, "inventory_id", t.inventory).withColumn("_no_inv", F.lit(True))
    bad_cust = dangling_ids(t.rental, "customer_id", t.renter).withColumn("_no_cust", F.lit(True))
    joined = (t.rental.join(bad_inv, "inventory_id", "left").join(bad_cust, "customer_id", "left"))
    reason = (F.when(F.col("_no_inv") | F.col("inventory_id").isNull(), F.lit("missing_inventory"))
              .when(F.col("_no_cust") | F.col("customer_id").isNull(), F.lit("missing_customer"))
              .when(F.col("return_date") < F.col("rental_date"), F.lit("negative_duration")))
    return joined.select(*RENTAL_COLUMNS, reason.alias("reason"))


QUARANTINE_BAD_RENTALS_SQL = """
SELECT r.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
                THEN 'missing_inventory'
            WHEN NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id)
                THEN 'missing_customer'
            WHEN r.return_date < r.rental_date THEN 'negative_duration'
       END AS reason
FROM rental r
"""


def write_quarantine(t: RentalTables, base: str) -> tuple[str, str]:
    """Split rental rows into a clean table and a quarantine table in one write.

    The rows are written once, partitioned by status, so ``<base>/status=clean``
    (reason null) and ``<base>/status=quarantined`` are two separate Parquet
    tables.  The write replaces ``base`` as a whole, so a rerun after a stop
    leaves neither missing nor doubled rows.  Returns (clean, quarantined) paths.
    """
    tagged = tag_rental_quality(t)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(base)
    return f"{base}/status=clean", f"{base}/status=quarantined"


def read_quarantine(spark, base: str) -> DataFrame:
    """Both tables written by ``write_quarantine``, stacked: rental columns plus reason."""
    return spark.read.parquet(base).select(*RENTAL_COLUMNS, "reason")


def dedup_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id; rows sharing an id are identical copies."""
    return rental.dropDuplicates(["rental_id"])


def write_dedup_rentals(t: RentalTables, target: str) -> str:
    """Load rental rows into ``target`` with repeated deliveries removed.

    Rows whose rental_id is already in ``target`` are skipped, so loading
    the same input again, or rerunning after a stop that left part of a
    load behind, adds neither missing nor doubled rows.
    """
    fresh = dedup_rentals(t.rental).select(*RENTAL_COLUMNS)
    existing = _read_if_present(t.spark, target)
    if existing is None:
        fresh.write.mode("overwrite").parquet(target)
    else:
        fresh.join(existing.select("rental_id"), "rental_id", "left_anti").select(*RENTAL_COLUMNS) \
            .write.mode("append").parquet(target)
    return target


def _read_if_present(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


RENTAL_DEDUP_LOAD_SQL = """
SELECT DISTINCT * FROM rental
"""
