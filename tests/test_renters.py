"""Accounts, erasure, suggestions, loose payments and the demand forecast on small tables."""

import datetime as dt
import os

import pytest

from helpers import duck, rows_of, same_bag, tables
from reelytics import RentalTables
from reelytics.plans import patterns, renters

RENTAL = ["rental_id", "customer_id", "inventory_id", "rental_date"]


def test_accounts_of_one_person_are_found_through_each_other(spark):
    # names and addresses made up for the test
    rows = [(9, "Ann", "Lee", "a@x.example", 1), (8, "ann ", " LEE", "b@x.example", 1), (7, "Anna", "Lee", "B@x.example ", 2),
            (6, "Anna", "Lee", None, 2), (5, "Anna", "Lee", "", None), (4, "Anna", "Lee", " ", None), (3, "", "Lee", None, 2),
            (2, "", "Lee", None, 2), (1, "Bo", "Ma", "c@x.example", 3)]
    shop = tables(spark, {"renter": (["customer_id", "first_name", "last_name", "email", "address_id"], rows)})
    assert same_bag(rows_of(renters.duplicate_renter_accounts(shop)), [(i, 6, 4) for i in (6, 7, 8, 9)])


def test_erased_data_is_in_no_file_and_nothing_else_changes(spark, scratch):
    # renters made up for the test
    people = [(1, "Old", "Gone", "old@x.example", 10, "2015-01-01"), (2, "Old", "Back", "back@x.example", 11, "2015-01-01"),
              (3, "New", "Idle", "new@x.example", 12, "2019-12-31"), (4, "Old", "Shares", None, 11, "2015-01-01"),
              (5, "Just", "Kept", "kept@x.example", None, "2018-01-02")]
    shop = tables(spark, {
        "renter": (["customer_id", "first_name", "last_name", "email", "address_id", "create_date"], people),
        "address": (["address_id", "address", "phone", "city_id"], [(i, f"{i} Street", "555", 1) for i in (10, 11, 12, 13)]),
        "rental": (RENTAL, [(1, 1, 1, "2016-01-01"), (2, 2, 1, "2016-01-01"), (3, 2, 1, "2020-01-02")])})
    once = renters.write_without_stale_data(shop, os.path.join(scratch, "once"))
    assert same_bag([(r.customer_id, r.first_name, r.last_name, r.email) for r in once.renter.collect()], [
        (1, "", "", None), *[p[:4] for p in people[1:3]], (4, "", "", None), people[4][:4]])
    assert same_bag([(r.address_id, r.address, r.phone, r.city_id) for r in once.address.collect()], [
        (10, "", None, 1), *[(i, f"{i} Street", "555", 1) for i in (11, 12, 13)]])
    twice = renters.write_without_stale_data(once, os.path.join(scratch, "twice"))
    for name in ("renter", "address"):
        assert same_bag(rows_of(twice.table(name)), rows_of(once.table(name)))
    unrented = shop.with_table("rental", shop.rental.limit(0))
    kept = renters.write_without_stale_data(unrented, os.path.join(scratch, "kept"))
    assert same_bag(rows_of(kept.renter), rows_of(shop.renter))


def test_suggestions_are_popular_films_not_rented_yet(spark):
    shop = tables(spark, {
        "film": (["film_id"], [(i,) for i in range(1, 6)]), "inventory": (["inventory_id", "film_id"], [(1, 1), (2, 2), (3, 3), (4, 4), (6, 6)]),
        "rental": (RENTAL, [(1, 2, 1, None), (2, 3, 1, None), (3, 3, 1, None), (4, 3, 3, None), (5, 4, 6, None), (6, 1, 4, None)])})
    assert same_bag(rows_of(renters.renter_film_suggestions(shop, k=2)), [(2, 1, 3), (2, 2, 2), (3, 1, 2), (3, 2, 4)])
    assert same_bag(rows_of(renters.renter_film_suggestions(shop)), [(2, 1, 3), (2, 2, 2), (2, 3, 4), (3, 1, 2), (3, 2, 4)])


def test_a_loose_payment_takes_the_latest_unpaid_rental(spark):
    rentals = [(1, 2, 1, "2020-01-01 10:00"), (2, 2, 1, "2020-01-05 10:00"), (3, 2, 1, "2020-01-05 10:00"), (4, 2, 1, "2020-01-06 10:00"),
               (5, 3, 1, "2020-01-01 10:00"), (3, 2, 1, "2020-01-05 10:00"), (6, 1, 1, "2020-01-01 10:00")]
    paid = [(10, 2, None, "2020-01-05 10:00"), (11, 2, None, "2020-01-05 09:59"), (12, 2, 4, "2020-01-07"), (13, 2, None, "2020-01-07"),
            (14, 3, None, "2020-01-31 10:00"), (15, 3, None, "2020-01-31 10:01"), (16, 1, None, "2020-01-02"), (17, None, None, "2020-01-02"),
            (18, 99, None, "2020-01-02")]
    shop = tables(spark, {"rental": (RENTAL, rentals), "payment": (["payment_id", "customer_id", "rental_id", "payment_date"], paid)})
    got = {r.payment_id: r.matched_rental_id for r in renters.unlinked_payment_matches(shop).collect()}
    assert got == {10: 3, 11: 1, 13: 3, 14: 5, 15: None, 18: None}


def test_the_forecast_follows_the_season(spark):
    end, rows = dt.date(2024, 1, 1), []
    for week in range(1, 52 * 4 + 1):
        many = 6 if week % 52 == 0 else 2  # the first week of each year is a busy one
        rows += [(100 * week + i, 2, 10, f"{end - dt.timedelta(7 * week)} 10:00") for i in range(many)]
    shop = tables(spark, {
        "film": (["film_id"], [(1,)]), "inventory": (["inventory_id", "film_id", "store_id"], [(10, 1, 1)]),
        "category": (["category_id", "name"], [(1, "A"), (2, "A"), (3, None)]), "film_category": (["film_id", "category_id"], [(1, 1), (1, 2), (1, 3)]),
        "rental": (RENTAL, [*rows, rows[0], (1, 2, 10, f"{end} 00:00")])})
    got = {r.week_start: r.expected_rentals for r in patterns.store_demand_forecast(shop, weeks=53).collect()}
    assert got == pytest.approx({end + dt.timedelta(7 * w): 6 if w in (0, 52) else 2 for w in range(53)})
    assert patterns.store_demand_forecast(shop, end=end - dt.timedelta(7 * 52 * 4)).collect() == []
    short = patterns.store_demand_forecast(shop, end=end - dt.timedelta(7 * 52 * 4 - 14), weeks=1).collect()
    assert [r.expected_rentals for r in short] == [4.0]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_the_forecast_is_as_good_as_last_years_average(spark, folders, scale):
    shop, con = RentalTables.load(spark, folders[scale]), duck(folders[scale])
    end = con.execute("SELECT max(rental_date)::DATE - 56 FROM rental").fetchone()[0]
    forecast = {(r.store_id, r.category_name, r.week_start): r.expected_rentals
                for r in patterns.store_demand_forecast(shop, end).collect()}
    counted = con.execute("""
        SELECT store_id, name, floor((rental_date::DATE - $1::DATE) / 7)::INT AS week, count(DISTINCT rental_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id) JOIN category USING (category_id)
        SEMI JOIN film USING (film_id) WHERE name IS NOT NULL GROUP BY ALL""", [end]).fetchall()
    rentals = {(s, n, w): c for s, n, w, c in counted}
    usual = {key: sum(rentals.get((*key, w), 0) for w in range(-52, 0)) / 52 for key in {(s, n) for s, n, w, _ in counted if w < 0}}
    assert set(forecast) == {(*key, end + dt.timedelta(7 * w)) for key in usual for w in range(8)}
    squares = [(rentals.get((s, n, (day - end).days // 7), 0) - x, rentals.get((s, n, (day - end).days // 7), 0) - usual[s, n])
               for (s, n, day), x in forecast.items()]
    ours, averages = (sum(e[i] ** 2 for e in squares) for i in (0, 1))
    assert ours <= 1.1 * averages


def test_empty_tables_give_empty_results(spark, scratch):
    empty = tables(spark, {})
    for job in (renters.duplicate_renter_accounts, renters.renter_film_suggestions, renters.unlinked_payment_matches,
                patterns.store_demand_forecast):
        assert job(empty).collect() == [], job.__name__
    assert renters.write_without_stale_data(empty, scratch + "/out").renter.collect() == []
