"""Decision reports and integrity counts on hand-sized tables with results worked out by hand."""

import pyarrow as pa
import pytest

from helpers import rows_of, same_bag, tables
from reelytics.plans import decisions
from reelytics.plans.quality import rental_integrity_report

RENTAL = ["rental_id", "rental_date", "return_date", "inventory_id", "customer_id"]


@pytest.fixture(scope="module")
def shop(spark):
    """Two copies of film 1 and one of film 2 in store 1; copy 13 is of no known film."""
    return tables(spark, {
        "film": (["film_id", "title", "rental_rate"], [(1, "One", "3.00"), (2, "Two", "2.00")]),
        "inventory": (["inventory_id", "film_id", "store_id"], [(10, 1, 1), (11, 1, 1), (12, 2, 1), (13, None, 1)]),
        "category": (["category_id", "name"], [(1, "b"), (2, "B"), (3, None)]),
        "film_category": (["film_id", "category_id"], [(1, 1), (1, 2), (1, 3), (1, 2), (2, 99)]),
        "city": (["city_id", "city"], [(1, "Ayr")]),
        "address": (["address_id", "city_id"], [(1, 1), (2, None)]),
        "renter": (["customer_id", "address_id", "active"], [(1, 1, 1), (2, 1, 0), (3, 2, None), (4, 9, 1)]),
        "rental": (RENTAL, [
            (100, "2020-01-01 00:00", "2020-01-01 10:00", 10, 2),
            (100, "2020-01-01 00:00", "2020-01-01 10:00", 10, 2),  # delivered twice
            (101, "2020-01-01 08:00", None, 11, 3),  # back by the copy's next rental
            (102, "2020-01-01 12:00", "2020-01-01 11:00", 11, 1),  # returned before it began
            (103, "2020-01-02 00:00", None, 12, 2),
            (104, "2020-01-01 20:00", "2020-01-05 00:00", 12, 3),  # the latest rental ends the count
            (105, "2020-01-01 00:00", "2020-01-01 01:00", 13, 8)]),
        "payment": (["payment_id", "rental_id", "customer_id", "amount", "payment_date"], [
            (1, 100, 2, "3.00", "2020-01-01"), (2, 101, 3, "4.00", "2020-01-01"), (3, 101, 3, "-1.50", "2020-01-02"),
            (4, 103, 2, None, "2020-01-02"), (5, None, 1, "9.00", "2020-01-02"), (6, 999, 4, "1.00", "2020-01-02")]),
    })


def test_sold_out_hours_count_only_times_without_any_copy(shop):
    assert same_bag(rows_of(decisions.film_sold_out_hours(shop)), [(1, 1, "One", 2, 2.0), (1, 2, "Two", 1, 4.0)])


def test_films_rented_together_leave_the_guest_account_out(shop):
    assert same_bag(rows_of(decisions.films_rented_together(shop)), [(1, 2, 2, 1), (2, 1, 2, 1)])
    assert rows_of(decisions.films_rented_together(shop, k=0)) == []


def test_long_film_lists_are_counted_in_blocks_and_over_many_batches(spark):
    films = {renter: {i for i in range(1, 31) if (i * renter) % 7 < 3} for renter in range(2, 40)}
    shop = tables(spark, {
        "film": (["film_id"], [(i,) for i in range(1, 31)]), "inventory": (["inventory_id", "film_id"], [(i, i) for i in range(1, 31)]),
        "rental": (["customer_id", "inventory_id"], [(r, i) for r, own in films.items() for i in own])})
    want = []
    for a in range(1, 31):
        shared = [(-sum(a in own and b in own for own in films.values()), b) for b in range(1, 31) if a != b]
        want += [(a, b, -n, rank) for rank, (n, b) in enumerate(sorted(s for s in shared if s[0])[:5], 1)]
    assert same_bag(rows_of(decisions.films_rented_together(shop, k=5, block_films=4)), want)
    lists = [(film, sorted(own)) for film in range(1, 31) for own in films.values() if film in own]
    batches = [pa.RecordBatch.from_pydict({"film_id": [f for f, _ in part], "films": [own for _, own in part]})
               for part in (lists[i:i + 7] for i in range(0, len(lists), 7))]
    found = pa.Table.from_batches(decisions._most_shared(iter(batches), 5)).to_pylist()
    assert same_bag([tuple(r.values()) for r in found], want)


def test_underpaid_rentals_count_refunds_and_missing_payments(shop):
    assert same_bag(rows_of(decisions.underpaid_rentals(shop)), [
        (101, 3, 1, 3.0, 2.5, 0.5), (102, 1, 1, 3.0, 0.0, 3.0), (103, 2, 1, 2.0, 0.0, 2.0), (104, 3, 1, 2.0, 0.0, 2.0)])


def test_value_scores_share_ties(shop):
    got = {r.customer_id: (r.num_rentals, float(r.total_amount), r.recency_score, r.frequency_score, r.money_score)
           for r in decisions.renter_value_scores(shop).collect()}
    assert got == {1: (1, 9.0, 1, 1, 4), 2: (2, 3.0, 4, 2, 2), 3: (2, 2.5, 2, 2, 1)}


def test_rental_facts_keep_every_rental_once_and_survive_a_rerun(shop, scratch):
    for _ in range(2):
        facts = {r.rental_id: r for r in decisions.write_rental_facts(shop, f"{scratch}/facts").collect()}
    assert sorted(facts) == [100, 101, 102, 103, 104, 105]
    assert (facts[100].categories, facts[100].city, facts[100].rental_hours) == (["B", "b"], "Ayr", 10.0)
    assert (facts[101].num_payments, float(facts[101].revenue), facts[101].city) == (2, 2.5, None)
    assert (facts[103].num_payments, facts[103].revenue, facts[103].categories) == (1, None, [])
    assert (facts[105].store_id, facts[105].film_id, facts[105].categories) == (1, None, [])


def test_integrity_counts(shop):
    got = {f"{t}.{rule}": n for t, rule, n in rows_of(rental_integrity_report(shop))}
    assert len(got) == 21 and {rule: n for rule, n in got.items() if n} == {
        "rental.repeated_row": 1, "rental.dangling_customer": 1, "rental.open": 2, "rental.negative_duration": 1,
        "payment.null_rental": 1, "payment.null_amount": 1, "payment.negative_amount": 1, "payment.dangling_rental": 1,
        "inventory.null_film": 1, "film_category.dangling_category": 1,
        "renter.other_active": 1, "renter.dangling_address": 1, "address.null_city": 1}


def test_reports_of_empty_tables_are_empty(spark):
    empty = tables(spark, {})
    for report in (decisions.film_sold_out_hours, decisions.films_rented_together, decisions.renter_value_scores,
                   decisions.underpaid_rentals, decisions.rental_facts):
        assert report(empty).collect() == []
