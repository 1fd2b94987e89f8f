"""Hand-sized tables that pin down the semantics: nulls, ties, namesakes, patterns.

All rows here are made up for the test.
"""

import pytest

from helpers import rows_of, same_bag, tables
from reelytics.plans import cities, films, hours, revenue

FIXTURE = {
    "category": (["category_id", "name"], [(1, "Children"), (2, "Drama"), (3, "Horror"), (4, "Empty")]),
    "film": (["film_id", "title"], [(1, "Ant"), (2, "Bee"), (3, "Cat"), (4, "Dog"), (5, None),
                                    (6, "Fox"), (7, "Gnu")]),
    "film_category": (["film_id", "category_id"], [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (1, 2),
                                                   (6, 2), (7, 3)]),
    "actor": (["actor_id", "first_name", "last_name"],
              [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bob", "Ray"), (4, "Cy", None),
               (5, "Di", "Orr"), (6, "Ed", "Poe")]),
    "film_actor": (["actor_id", "film_id"],
                   [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1), (3, 2),
                    (3, 3), (4, 1), (4, 2), (4, 5), (5, 3), (5, 6), (6, 5), (6, 7)]),
    "inventory": (["inventory_id", "film_id", "store_id"],
                  [(10, 1, 1), (11, 1, 1), (20, 2, 1), (60, 6, 2), (70, 7, 2), (99, None, 2)]),
    "rental": (["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"],
               [(100, 10, 1, "2024-01-01 00:00:00", "2024-01-02 01:30:00"),
                (101, 20, 3, "2024-01-01 00:00:00", "2024-01-01 02:00:00"),
                (102, 60, 2, "2024-01-01 00:00:00", "2024-01-01 03:15:00"),
                (103, 20, 4, "2024-01-03 00:00:00", "2024-01-07 04:00:00"),
                (104, 70, 5, "2024-01-01 00:00:00", None),
                (105, 11, 1, "2024-01-01 00:00:00", None)]),
    "payment": (["payment_id", "rental_id", "amount", "payment_date"],
                [(1, 100, "2.99", "2024-01-02 00:00:00"), (2, 100, "1.00", "2024-01-02 00:00:00"),
                 (3, 101, "4.99", "2024-01-02 00:00:00"), (4, 102, "5.99", "2024-01-02 00:00:00"),
                 (5, 104, "0.99", "2024-01-02 00:00:00"), (6, None, "50.00", "2024-01-02 00:00:00")]),
    "renter": (["customer_id", "first_name", "last_name", "address_id", "active"],
               [(1, "A", "A", 1, 1), (2, "B", "B", 2, 0), (3, "C", "C", 3, 1), (4, "D", "D", 4, None),
                (5, "E", "E", 5, 2), (6, "F", "F", 1, 0), (7, "G", "G", 3, 0)]),
    "address": (["address_id", "city_id"], [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6)]),
    "city": (["city_id", "city"], [(1, "Aden"), (2, "Aden"), (3, "Al-Ayn"), (4, "abu"),
                                   (5, "Saint-Denis"), (6, "Oslo")]),
}


def variant(**changes):
    spec = dict(FIXTURE)
    spec.update(changes)
    return spec


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, FIXTURE)


def test_films_per_category_counts_links_by_name(t):
    assert rows_of(films.films_per_category(t)) == [("Children", 5), ("Drama", 2), ("Horror", 1)]


def test_top_revenue_category_counts_every_payment_and_category(t):
    assert rows_of(revenue.top_revenue_category(t)) == [("Drama", 9.98)]


def test_top_revenue_category_null_total_sorts_first(spark):
    pay = FIXTURE["payment"]
    rows = [(i, r, None if r == 104 else a, d) for i, r, a, d in pay[1]]
    t2 = tables(spark, variant(payment=(pay[0], rows)))
    assert rows_of(revenue.top_revenue_category(t2)) == [("Horror", None)]
    assert rows_of(revenue.top_revenue_category(t2, nulls_first=False)) == [("Drama", 9.98)]


def test_top_revenue_category_tie_goes_to_smaller_name(spark):
    pay = FIXTURE["payment"]
    rows = [(i, r, "4.99" if r == 102 else a, d) for i, r, a, d in pay[1]]
    t2 = tables(spark, variant(payment=(pay[0], rows)))
    assert rows_of(revenue.top_revenue_category(t2)) == [("Children", 8.98)]


def test_films_not_in_inventory_ignores_null_copy_ids(t):
    assert same_bag(rows_of(films.films_not_in_inventory(t)), [(3, "Cat"), (4, "Dog"), (5, None)])


def test_customer_activity_by_city_merges_names_and_ignores_other_flags(t):
    assert rows_of(cities.customer_activity_by_city(t)) == [
        ("Aden", 1, 2), ("Al-Ayn", 1, 1), ("Saint-Denis", 0, 0), ("abu", 0, 0)]


def test_top_category_by_rental_hours_is_case_sensitive_and_nulls_first(t):
    assert same_bag(rows_of(hours.top_category_by_rental_hours(t)),
                    [("A% condition", "Drama", 28.75), ("%-% condition", "Horror", None)])


def test_segment_without_rentals_gives_no_row(spark):
    r = FIXTURE["rental"]
    rows = [x for x in r[1] if x[0] not in (101, 104)]
    t2 = tables(spark, variant(rental=(r[0], rows)))
    assert rows_of(hours.top_category_by_rental_hours(t2)) == [("A% condition", "Drama", 28.75)]


def test_city_in_two_segments_feeds_both(spark):
    r = FIXTURE["rental"]
    rows = [x for x in r[1] if x[0] != 104]
    t2 = tables(spark, variant(rental=(r[0], rows)))
    assert same_bag(rows_of(hours.top_category_by_rental_hours(t2)),
                    [("A% condition", "Drama", 28.75), ("%-% condition", "Children", 2.0)])


def test_durations_are_fractional_and_negative_when_returned_early(spark):
    t2 = tables(spark, {"rental": (["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"],
                                   [(1, 1, 1, "2024-01-01 00:00:00", "2024-01-01 01:30:00"),
                                    (2, 1, 1, "2024-01-01 00:00:00", "2023-12-31 23:00:00.5"),
                                    (3, 1, 1, "2024-01-01 00:00:00", None)])})
    assert same_bag(rows_of(hours.rental_duration_hours(t2)), [(1, 1.5), (2, -0.999861), (3, None)])
    secs = {r[0]: r[1] for r in hours.rental_duration_seconds(t2).collect()}
    assert str(secs[2]) == "-3599.500000" and secs[3] is None
    assert same_bag(rows_of(hours.rentals_within_hours(t2, bound=1.5)), [(1, 1.5), (2, -0.999861)])


def test_durations_ignore_session_time_zone(spark):
    # 02:30 on this day does not exist on New York clocks; the rental still lasted one hour.
    t2 = tables(spark, {"rental": (["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"],
                                   [(1, 1, 1, "2024-03-10 01:30:00", "2024-03-10 02:30:00")])})
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(hours.rental_duration_hours(t2)) == [(1, 1.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_city_patterns_compare_code_points(spark):
    # Made-up city names: composed and decomposed A-ring, en dash, lower case, padding.
    names = [(1, "\u00c5rhus"), (2, "A\u030arhus"), (3, "Al\u2013Ayn"), (4, "Al-Ayn"), (5, "aden"),
             (6, " Aden"), (7, None), (8, "Ab")]
    t2 = tables(spark, {"city": (["city_id", "city"], names)})
    assert sorted(r[0] for r in cities.cities_with_prefix(t2).collect()) == [2, 3, 4, 8]
    assert sorted(r[0] for r in cities.cities_with_prefix(t2, prefix="").collect()) == [1, 2, 3, 4, 5, 6, 8]
    assert sorted(r[0] for r in cities.cities_containing_text(t2).collect()) == [4]
    got = sorted((r[0], r[1]) for r in cities.city_segments_union(
        t2, {"two": "A_", "dash": "%-%"}).select("condition", "city_id").collect())
    assert got == [("dash", 4), ("two", 8)]
