"""Return times, visits, unusual days, the revenue cube and the catalogue on hand-sized tables."""

import datetime as dt

import pytest

from helpers import rows_of, same_bag, tables
from reelytics.plans import patterns, revenue

RENTAL = ["rental_id", "customer_id", "inventory_id", "rental_date", "return_date"]


def at(text):
    return dt.datetime.fromisoformat(text)


def test_open_rentals_count_until_they_are_last_known_to_be_out(spark):
    shop = tables(spark, {
        "film": (["film_id"], [(1,)]), "inventory": (["inventory_id", "film_id"], [(i, 1) for i in range(10, 17)]),
        "category": (["category_id", "name"], [(1, "A"), (2, "A"), (3, None)]),
        "film_category": (["film_id", "category_id"], [(1, 1), (1, 2), (1, 3), (1, 3)]),
        "rental": (RENTAL, [
            (1, 2, 10, "2020-01-01 00:00", "2020-01-02 00:00"), (1, 2, 10, "2020-01-01 00:00", "2020-01-02 00:00"),
            (2, 2, 11, "2020-01-01 00:00", "2020-01-01 00:01"),  # a part of a day is a day
            (3, 2, 12, "2020-01-01 00:00", "2020-01-03 00:00"),
            (4, 2, 13, "2020-01-01 00:00", None), (5, 2, 13, "2020-01-02 12:00", "2020-01-05 12:00"),  # out for 2 days at least
            (6, 2, 14, "2020-01-05 00:00", None),  # out for one day at least, as the last rental is on the 6th
            (7, 2, 15, "2020-01-01 00:00", "2019-12-31 00:00"),  # left out
            (8, 2, 16, "2020-01-06 00:00", "2020-01-06 00:00")])})
    want = [(0, 7, 1, 6 / 7), (1, 6, 2, 6 / 7 * 4 / 6), (2, 3, 1, 6 / 7 * 4 / 6 * 2 / 3), (3, 1, 1, 0.0)]
    assert same_bag(rows_of(patterns.return_time_curve(shop)),
                    [(name, d, n, r, round(s, 6)) for name in ("A", None) for d, n, r, s in want])


def test_visits_end_after_a_pause(spark):
    days = ["2020-01-01 23:30", "2020-01-02 00:30", "2020-01-02 01:30", "2020-01-02 01:30", "2020-01-02 02:30:01"]
    rows = [(i, 2, 1, day, None) for i, day in enumerate(days)]
    shop = tables(spark, {"rental": (RENTAL, [*rows, rows[0], (9, 1, 1, days[0], None), (10, 3, 1, days[0], None)])})
    assert same_bag(rows_of(patterns.renter_visit_sessions(shop)), [
        (2, at(days[0]), at(days[3]), 4), (2, at(days[4]), at(days[4]), 1), (3, at(days[0]), at(days[0]), 1)])
    assert len(rows_of(patterns.renter_visit_sessions(shop, gap_minutes=0))) == 5


def test_days_far_from_the_usual_number_stand_out(spark):
    start, rows = dt.date(2020, 1, 1), []
    for day in range(7 * 16):
        n = {7 * 13: 0, 7 * 14: 9, 7 * 15: 8}.get(day, 3 if day % 7 == 0 else 0)
        rows += [(1000 * day + i, 2, 10, f"{start + dt.timedelta(day)} 10:00", None) for i in range(n)]
    rows.append((999_999, 2, 99, f"{start + dt.timedelta(7 * 16)} 10:00", None))  # no such copy, but the calendar goes on
    shop = tables(spark, {"rental": (RENTAL, [*rows, rows[0], *rows[-12:]]),
                          "inventory": (["inventory_id", "store_id"], [(10, 1), (11, 2)])})
    day = {n: start + dt.timedelta(7 * n) for n in (13, 14, 15, 16)}
    assert same_bag(rows_of(patterns.unusual_rental_days(shop)), [(1, day[14], 9, 3, 1)])
    assert same_bag(rows_of(patterns.unusual_rental_days(shop, factor=2)), [
        (1, day[13], 0, 3, 1), (1, day[14], 9, 3, 1), (1, day[15], 8, 3, 1), (1, day[16], 0, 3, 1)])


def test_payments_count_once_in_every_total(spark):
    shop = tables(spark, {
        "film": (["film_id"], [(1,), (2,)]), "inventory": (["inventory_id", "film_id", "store_id"], [(10, 1, 1), (20, 2, 2)]),
        "category": (["category_id", "name"], [(1, "A"), (2, "B"), (3, None)]),
        "film_category": (["film_id", "category_id"], [(1, 1), (1, 1), (1, 2), (1, 3), (2, 99)]),
        "rental": (RENTAL, [(1, 2, 10, "2020-01-01", None), (1, 2, 10, "2020-01-01", None), (2, 2, 20, "2020-01-01", None)]),
        "payment": (["payment_id", "rental_id", "amount", "payment_date"], [
            (1, 1, "2.00", "2020-01-31 23:59"), (2, 1, "3.00", "2020-02-01"), (3, 2, None, "2020-02-01"), (4, 7, "9.00", "2020-02-01")])})
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    levels = [(False, False, 1, jan, 1, 2.0), (False, False, 1, feb, 1, 3.0), (False, True, 1, None, 2, 5.0),
              (True, False, None, jan, 1, 2.0), (True, False, None, feb, 1, 3.0), (True, True, None, None, 2, 5.0)]
    each = [(False, s, m, name, store, month, n, r) for name in ("A", "B", None) for s, m, store, month, n, r in levels]
    every = [(True, s, m, None, store, month, n, r) for s, m, store, month, n, r in [
        *levels[:3], levels[3], (False, False, 2, feb, 1, None), (False, True, 2, None, 1, None),
        (True, False, None, feb, 2, 3.0), (True, True, None, None, 3, 5.0)]]
    assert same_bag(rows_of(revenue.revenue_cube(shop)), each + every)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]
