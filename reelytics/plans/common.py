"""Shared building blocks of the reports: dimension lookups and early aggregates.

The reports join two fact tables (rental, payment) to dimensions through two
many-to-many bridges (film_category, film_actor).  Joining raw facts through
a bridge multiplies rows, and the renter key is heavily skewed (the walk-in
guest account holds a large share of all rentals).  So facts are aggregated
before they cross a join wherever the result allows it (eager aggregation):

* rentals are counted or summed per copy (``inventory_id``) or per
  (film, renter) pair before they meet a bridge or the renter lookup; the
  partial aggregate runs map-side, so a hot renter costs one row per film per
  task instead of one row per rental;
* payments are summed per ``rental_id`` before they meet rentals.

Keys of film, category, inventory, renter, address, city and actor are
unique, so joining to them never multiplies rows; such joins act as filters
that drop dangling or null ids, as inner joins must.  Dimension joins are
left to Spark's size-checked broadcast and adaptive execution: category and
city are tiny and get broadcast, the others grow with the data and are
shuffled, with adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.durations import exact_micros
from ..functions.text import matching_labels
from ..sources.tables import RentalTables


def existing_films(t: RentalTables) -> DataFrame:
    return t.film.select("film_id")


def copies(t: RentalTables) -> DataFrame:
    """inventory_id -> film_id for copies whose film exists."""
    return (t.inventory.select("inventory_id", "film_id")
            .join(existing_films(t), "film_id", "left_semi"))


def category_links(t: RentalTables) -> DataFrame:
    """(film_id, category_name), one row per film_category link with a known category."""
    cat = t.category.select("category_id", F.col("name").alias("category_name"))
    return t.film_category.select("film_id", "category_id").join(cat, "category_id").drop("category_id")


def copy_categories(t: RentalTables) -> DataFrame:
    """(inventory_id, film_id, category_name): every category link reachable from each copy.

    Built from dimension tables only (about one row per copy and category),
    so row-level rental reports meet it in a single shuffle of rentals by
    copy instead of a second shuffle by film.
    """
    return copies(t).join(category_links(t), "film_id")


def renter_cities(t: RentalTables) -> DataFrame:
    """(customer_id, active, city_id, city) for renters whose address and city exist."""
    addr = t.address.select("address_id", "city_id")
    city = t.city.select("city_id", "city")
    return (t.renter.select("customer_id", "address_id", "active")
            .join(addr, "address_id").join(city, "city_id")
            .select("customer_id", "active", "city_id", "city"))


def segment_cities(t: RentalTables, segments: Mapping[str, str]) -> DataFrame:
    """(city_id, condition): one row per city and segment label it matches."""
    return t.city.select("city_id", F.explode(matching_labels("city", segments)).alias("condition"))


def segment_renters(t: RentalTables, segments: Mapping[str, str]) -> DataFrame:
    """(customer_id, condition) for renters living in a city of each segment."""
    addr = t.address.select("address_id", "city_id")
    return (t.renter.select("customer_id", "address_id")
            .join(addr, "address_id").join(segment_cities(t, segments), "city_id")
            .select("customer_id", "condition"))


def payments_per_rental(t: RentalTables) -> DataFrame:
    """(rental_id, amount): exact sum of non-null amounts per non-null rental_id.

    The sum is null when every amount of the rental is null, which carries
    through later sums as "no amount".
    """
    return (t.payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id").agg(F.sum("amount").alias("amount")))


def rental_revenue(t: RentalTables) -> DataFrame:
    """Rental rows with their payment total: (inventory_id, customer_id, amount).

    One row per rental row that has a payment; a repeated rental row keeps
    its copies, so its payments count again.
    """
    return (t.rental.select("rental_id", "inventory_id", "customer_id")
            .join(payments_per_rental(t), "rental_id")
            .select("inventory_id", "customer_id", "amount"))


def rentals_per_film_and_renter(t: RentalTables, measures: Mapping[str, Column]) -> DataFrame:
    """(film_id, customer_id, measures...) summed over rental rows of existing films.

    ``measures`` maps output names to per-row expressions over rental
    columns; each is summed.  Null inputs are skipped and an all-null group
    stays null.
    """
    rows = t.rental.select("inventory_id", "customer_id", *[e.alias(n) for n, e in measures.items()])
    return (rows.join(copies(t), "inventory_id")
            .groupBy("film_id", "customer_id")
            .agg(*[F.sum(n).alias(n) for n in measures]))


def rental_hours_measures() -> dict[str, Column]:
    """Exact elapsed micro-seconds of each rental row (null when open)."""
    return {"micros": exact_micros()}


def rentals_per_film(t: RentalTables) -> DataFrame:
    """(film_id, num_rentals): rental rows per existing film, repeats counted."""
    per_copy = t.rental.groupBy("inventory_id").agg(F.count("rental_id").alias("num_rentals"))
    return (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("num_rentals").alias("num_rentals"))
            .join(existing_films(t), "film_id", "left_semi"))


def revenue_per_film(t: RentalTables) -> DataFrame:
    """(film_id, amount): exact payment total per existing film.

    Null when every joined amount is null; films without any joined payment
    are absent.
    """
    per_copy = rental_revenue(t).groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    return (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("amount"))
            .join(existing_films(t), "film_id", "left_semi"))
