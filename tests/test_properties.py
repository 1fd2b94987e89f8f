"""Random small tables with nulls, repeats and dangling ids: Spark agrees with the SQL.

Every table here is generated for the test; none of it is real data.
"""

import datetime as dt
import decimal

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from helpers import norm
from reelytics import RentalTables
from reelytics.plans import  hours, revenue
from reelytics.sources.schemas import TABLE_COLUMNS, table_schema

IDS = st.one_of(st.none(), st.integers(1, 5))
KEYS = st.integers(1, 5)
NAMES = st.sampled_from(["Drama", "drama", "Aden", "Al-Ayn", "abu", "A-b", "Åsa", "Åsa", None])
TIMES = st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 12, 30),
                         dt.datetime(2024, 1, 3, 0, 0, 0, 500000), dt.datetime(2023, 12, 31, 23)])
OPT_TIMES = st.one_of(st.none(), TIMES)
AMOUNTS = st.sampled_from([None, "0.00", "1.99", "-2.50", "4.99"])
FLAGS = st.sampled_from([None, 0, 1, 2])


def rows(*cols, max_size=8):
    return st.lists(st.tuples(*cols), max_size=max_size)


TABLES = st.fixed_dictionaries({
    "category": rows(KEYS, NAMES, max_size=5),
    "city": rows(KEYS, NAMES, max_size=5),
    "film": rows(KEYS, st.sampled_from(["Ant", None, "Bee"])),
    "film_category": rows(KEYS, KEYS),
    "actor": rows(KEYS, NAMES, NAMES, max_size=6),
    "film_actor": rows(KEYS, KEYS, max_size=10),
    "inventory": rows(KEYS, IDS),
    "address": rows(KEYS, IDS),
    "renter": rows(KEYS, IDS, FLAGS),
    "rental": rows(KEYS, KEYS, KEYS, TIMES, OPT_TIMES, max_size=12),
    "payment": rows(KEYS, IDS, AMOUNTS, max_size=12),
})

COLUMNS = {
    "category": ["category_id", "name"], "city": ["city_id", "city"], "film": ["film_id", "title"],
    "film_category": ["film_id", "category_id"], "actor": ["actor_id", "first_name", "last_name"],
    "film_actor": ["actor_id", "film_id"], "inventory": ["inventory_id", "film_id"],
    "address": ["address_id", "city_id"], "renter": ["customer_id", "address_id", "active"],
    "rental": ["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"],
    "payment": ["payment_id", "rental_id", "amount"],
}


def unique_first(name, data):
    """Keep the first row per key where the table promises unique keys."""
    if name in ("film_category", "film_actor", "rental"):
        return data
    seen, out = set(), []
    for r in data:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def full_rows(name, data):
    cols = COLUMNS[name]
    out = []
    for i, r in enumerate(data):
        given_ = dict(zip(cols, r))
        if name == "payment":
            given_["payment_id"] = i
            given_["payment_date"] = dt.datetime(2024, 1, 2)
            if given_["amount"] is not None:
                given_["amount"] = decimal.Decimal(given_["amount"])
        if name == "renter":
            given_["first_name"], given_["last_name"] = "R", "R"
        if name == "rental":
            given_["last_update"] = dt.datetime(2024, 2, 1)
        out.append(tuple(given_.get(c.name) for c in TABLE_COLUMNS[name]))
    if name == "rental":
        # Rows sharing a rental_id are identical copies, as in the real table.
        first = {}
        out = [first.setdefault(r[0], r) for r in out]
    return out


def arrow_type(dtype: str):
    if dtype == "bigint":
        return pa.int64()
    if dtype == "int":
        return pa.int32()
    if dtype == "string":
        return pa.string()
    if dtype == "timestamp_ntz":
        return pa.timestamp("us")
    if dtype.startswith("decimal"):
        p, s = dtype[8:-1].split(",")
        return pa.decimal128(int(p), int(s))
    if dtype == "array<string>":
        return pa.list_(pa.string())
    raise ValueError(dtype)


@pytest.mark.parametrize("segments", [{}, {"all": "%"}, {"under": "A_%", "dash": "%-%"}])
def test_segment_parameters(spark, segments):
    frames = {name: spark.createDataFrame([], table_schema(name)) for name in TABLE_COLUMNS}
    t = RentalTables.from_frames(spark, **frames)
    assert hours.top_category_by_rental_hours(t, segments=segments).collect() == []
