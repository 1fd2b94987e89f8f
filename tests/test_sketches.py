"""Approximate reports checked against brute force and their stated error bounds."""

import math
import random

from pyspark.sql import functions as F

from helpers import duck
from reelytics import jobs
from reelytics.operators.sketches import heavy_hitters
from reelytics.sources.tables import RentalTables


def test_heavy_hitters_bounds_on_skewed_weights(spark):
    rng = random.Random(7)
    # Made-up weighted keys: one key holds about a third of the weight, then a long tail.
    rows = [("hot", None, 5) for _ in range(3000)]
    rows += [(f"k{rng.randint(0, 2000)}", "x" if rng.random() < 0.5 else None, rng.randint(1, 9))
             for _ in range(20000)]
    df = spark.createDataFrame(rows, "a string, b string, w long").repartition(7)
    phi, eps = 0.01, 0.002
    got = {(r.a, r.b): r.est for r in heavy_hitters(df, ["a", "b"], "w", phi, eps).collect()}
    exact = {}
    for a, b, w in rows:
        exact[(a, b)] = exact.get((a, b), 0) + w
    total = sum(exact.values())
    for key, true in exact.items():
        if true >= phi * total:
            assert key in got
        if true < (phi - eps) * total:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - eps * total <= est <= exact[key]


def test_approx_top_actors_meets_its_bounds(spark, folders):
    folder = folders["sf0.01"]
    got = {(r.first_name, r.last_name): r for r in jobs.approx_top_actors_by_rentals(spark, folder).collect()}
    con = duck(folder)
    exact = con.execute("""
        SELECT a.first_name, a.last_name, count(*) FROM rental r
        JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
        JOIN film_actor fa ON f.film_id = fa.film_id JOIN actor a ON fa.actor_id = a.actor_id
        GROUP BY 1, 2""").fetchall()
    n = sum(c for _, _, c in exact)
    for first, last, c in exact:
        if c >= 0.001 * n:
            assert (first, last) in got
            assert abs(got[(first, last)].est_rentals - c) <= 0.0001 * n
            assert got[(first, last)].actor_name == f"{first or ''} {last or ''}"
        if c < 0.0009 * n:
            assert (first, last) not in got


def test_quantiles_are_actual_values_within_rank_error(spark, folders):
    folder = folders["sf0.01"]
    got = {r.category_name: r for r in jobs.rental_hours_quantiles_by_category(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("""
        SELECT c.name, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 AS h
        FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN film f ON i.film_id = f.film_id JOIN film_category fc ON f.film_id = fc.film_id
        JOIN category c ON fc.category_id = c.category_id WHERE r.return_date IS NOT NULL""").fetchall()
    groups = {}
    for name, h in rows:
        groups.setdefault(name, []).append(h)
    assert set(groups) == set(got)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        r = got[name]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (name, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_renters_within_five_percent(spark, folders):
    folder = folders["sf0.01"]
    got = {r.category_name: r.est_renters for r in jobs.approx_distinct_renters_by_category(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        SELECT c.name, count(DISTINCT r.customer_id) FROM rental r
        JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
        JOIN film_category fc ON f.film_id = fc.film_id JOIN category c ON fc.category_id = c.category_id
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for name, c in exact.items():
        assert abs(got[name] - c) <= max(1, 0.05 * c)


def test_heavy_hitter_stream_is_the_joined_rentals(spark, folders):
    t = RentalTables.load(spark, folders["odd"])
    total = t.rental.join(t.inventory, "inventory_id").join(t.film.select("film_id"), "film_id") \
        .join(t.film_actor.select("film_id", "actor_id"), "film_id").join(t.actor.select("actor_id"), "actor_id") \
        .agg(F.count(F.lit(1))).first()[0]
    got = jobs.approx_top_actors_by_rentals(spark, folders["odd"]).agg(F.sum("est_rentals")).first()[0]
    assert got <= total
