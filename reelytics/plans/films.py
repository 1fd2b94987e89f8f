"""Film and stock reports: categories, copies and rental counts per film."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import asc, desc, keep_top_dense, sort_by
from ..sources.tables import RentalTables
from .common import category_links, renter_cities, rentals_per_film, rentals_per_film_and_renter


def films_per_category(t: RentalTables) -> DataFrame:
    """Number of film-category links per category name, largest first.

    Links are counted per category id first (a tiny aggregate), then merged
    by name, so two ids sharing a name form one group.  ``film`` is not
    consulted: links to missing films count.
    """
    per_id = t.film_category.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_id.join(t.category.select("category_id", "name"), "category_id")
                .groupBy("name").agg(F.sum("n").alias("num_films")))
    return sort_by(per_name, [desc("num_films"), asc("name")])


FILMS_PER_CATEGORY_SQL = """
SELECT c.name, count(*) AS num_films
FROM film_category fc
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
ORDER BY num_films DESC, c.name ASC NULLS LAST
"""


def films_not_in_inventory(t: RentalTables) -> DataFrame:
    """Films with no copy in inventory (an anti join; null copy film ids hide nothing)."""
    return (t.film.select("film_id", "title")
            .join(t.inventory.select("film_id"), "film_id", "left_anti"))


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title
FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def films_in_named_category(t: RentalTables, name: str = "Children") -> DataFrame:
    """Films linked to the category whose name equals ``name`` exactly, once per link."""
    cats = t.category.where(F.col("name") == F.lit(name)).select("category_id")
    links = t.film_category.select("film_id", "category_id").join(cats, "category_id")
    return t.film.select("film_id", "title").join(links.select("film_id"), "film_id")


FILMS_IN_NAMED_CATEGORY_SQL = """
SELECT f.film_id, f.title
FROM film f
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
WHERE c.name = 'Children'
"""


def inventory_copies_per_film(t: RentalTables) -> DataFrame:
    """Copies and distinct stores per stocked film."""
    per_film = t.inventory.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("num_copies"),
        F.count_distinct("store_id").alias("num_stores"))
    return (t.film.select("film_id", "title").join(per_film, "film_id")
            .select("film_id", "title", "num_copies", "num_stores"))


INVENTORY_COPIES_PER_FILM_SQL = """
SELECT f.film_id, f.title, count(*) AS num_copies, count(DISTINCT i.store_id) AS num_stores
FROM inventory i
JOIN film f ON i.film_id = f.film_id
GROUP BY f.film_id, f.title
"""


def inventory_film_join(t: RentalTables) -> DataFrame:
    """Each inventory copy whose film exists, with the film title."""
    return (t.inventory.select("inventory_id", "film_id", "store_id")
            .join(t.film.select("film_id", "title"), "film_id")
            .select("inventory_id", "film_id", "store_id", "title"))


INVENTORY_FILM_JOIN_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id, f.title
FROM inventory i
JOIN film f ON i.film_id = f.film_id
"""


def films_never_rented(t: RentalTables) -> DataFrame:
    """Films with copies, none of which was ever rented, with their copy count.

    Rented copy ids are deduplicated map-side before they meet inventory.
    """
    rented_ids = t.rental.select("inventory_id").distinct()
    inv = t.inventory.select("inventory_id", "film_id")
    films_rented = inv.join(rented_ids, "inventory_id", "left_semi").select("film_id")
    per_film = inv.groupBy("film_id").agg(F.count(F.lit(1)).alias("num_copies"))
    return (t.film.select("film_id", "title").join(per_film, "film_id")
            .join(films_rented, "film_id", "left_anti")
            .select("film_id", "title", "num_copies"))


FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, count(*) AS num_copies
FROM film f
JOIN inventory i ON i.film_id = f.film_id
WHERE NOT EXISTS (
    SELECT 1 FROM inventory i2 JOIN rental r ON r.inventory_id = i2.inventory_id
    WHERE i2.film_id = f.film_id)
GROUP BY f.film_id, f.title
"""


def _film_rental_counts(t: RentalTables) -> DataFrame:
    return (t.film.select("film_id", "title").join(rentals_per_film(t), "film_id")
            .select("film_id", "title", "num_rentals"))


def films_sorted_by_rentals(t: RentalTables) -> DataFrame:
    """All rented films with their rental counts, most rented first, then by id."""
    return sort_by(_film_rental_counts(t), [desc("num_rentals"), asc("film_id")])


FILMS_SORTED_BY_RENTALS_SQL = """
SELECT f.film_id, f.title, count(*) AS num_rentals
FROM film f
JOIN inventory i ON f.film_id = i.film_id
JOIN rental r ON i.inventory_id = r.inventory_id
GROUP BY f.film_id, f.title
ORDER BY num_rentals DESC, f.film_id ASC
"""


def top_films_with_ties(t: RentalTables, n: int = 3) -> DataFrame:
    """Films whose rental count is among the ``n`` largest distinct counts."""
    return sort_by(keep_top_dense(_film_rental_counts(t), "num_rentals", n),
                   [desc("num_rentals"), asc("film_id")])


TOP_FILMS_WITH_TIES_SQL = """
WITH counts AS (
    SELECT f.film_id, f.title, count(*) AS num_rentals
    FROM film f
    JOIN inventory i ON f.film_id = i.film_id
    JOIN rental r ON i.inventory_id = r.inventory_id
    GROUP BY f.film_id, f.title
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY num_rentals DESC) AS rk FROM counts
)
SELECT film_id, title, num_rentals FROM ranked WHERE rk <= 3
ORDER BY num_rentals DESC, film_id ASC
"""


def film_rating_mix_by_city(t: RentalTables) -> DataFrame:
    """Rentals per film rating and renter city name, with each rating's share of the city.

    Ratings are taken as stored (a stray lower-case value stays its own
    group; null is one group).  ``share`` is the rating's rentals divided by
    all rentals of the city.  Rentals are counted per (film, renter), then
    per (film, city), before the film's rating is attached.
    """
    per_film_renter = rentals_per_film_and_renter(t, {"n": F.lit(1).cast("bigint")})
    per_film_city = (per_film_renter.join(renter_cities(t).select("customer_id", "city"), "customer_id")
                     .groupBy("film_id", "city").agg(F.sum("n").alias("n")))
    per_rating = (per_film_city.join(t.film.select("film_id", "rating"), "film_id")
                  .groupBy("city", "rating").agg(F.sum("n").alias("num_rentals")))
    city_total = F.sum("num_rentals").over(Window.partitionBy("city"))
    return per_rating.select("city", "rating", "num_rentals",
                             (F.col("num_rentals") / city_total).alias("share"))


FILM_RATING_MIX_BY_CITY_SQL = """
WITH c AS (
    SELECT ci.city, f.rating, count(*) AS num_rentals
    FROM (SELECT DISTINCT * FROM rental) r
    JOIN inventory i ON r.inventory_id = i.inventory_id
    JOIN film f ON i.film_id = f.film_id
    JOIN renter cu ON r.customer_id = cu.customer_id
    JOIN address a ON cu.address_id = a.address_id
    JOIN city ci ON a.city_id = ci.city_id
    GROUP BY ci.city, f.rating
)
SELECT city, rating, num_rentals,
       num_rentals / sum(num_rentals) OVER (PARTITION BY city) AS share
FROM c
"""


def special_feature_rentals(t: RentalTables) -> DataFrame:
    """Rentals per film special feature and category name.

    Each element of a film's ``special_features`` list counts (a feature
    listed twice counts twice; null elements are a null feature).  Rentals
    are counted per film first, so the list is exploded once per film, not
    once per rental.
    """
    features = t.film.select("film_id", F.explode("special_features").alias("feature"))
    per_feature = (rentals_per_film(t).join(features, "film_id")
                   .select("film_id", "feature", "num_rentals"))
    return (category_links(t).join(per_feature, "film_id")
            .groupBy("category_name", "feature").agg(F.sum("num_rentals").alias("num_rentals")))


SPECIAL_FEATURE_RENTALS_SQL = """
WITH features AS (
    SELECT film_id, unnest(special_features) AS feature FROM film
)
SELECT c.name AS category_name, x.feature, count(*) AS num_rentals
FROM (SELECT DISTINCT * FROM rental) r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN features x ON f.film_id = x.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name, x.feature
"""
