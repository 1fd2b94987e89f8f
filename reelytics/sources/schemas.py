"""Declared schemas of the eleven film-rental tables.

Every table is read with these types whatever the files say, so reports see
one stable schema.  A column is *used* when some job of this library reads
it: a used column missing from the files is an error that names it, while an
unused one is filled with typed nulls.  Columns the files carry beyond these
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    used: bool = True


_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()

# Table name -> columns in file order.  Ids are 64-bit, flags and staff ids
# 32-bit, times are wall-clock timestamps without zone, money is decimal.
TABLE_COLUMNS: dict[str, tuple[Column, ...]] = {
    "category": (
        Column("category_id", _ID),
        Column("name", _STR),
        Column("last_update", _TS, used=False),
    ),
    "city": (
        Column("city_id", _ID),
        Column("city", _STR),
        Column("country_id", _ID, used=False),
        Column("last_update", _TS, used=False),
    ),
    "film": (
        Column("film_id", _ID),
        Column("title", _STR),
        Column("description", _STR, used=False),
        Column("release_year", _INT, used=False),
        Column("rental_duration", _INT),
        Column("rental_rate", T.DecimalType(4, 2)),
        Column("length", _INT, used=False),
        Column("rating", _STR),
        Column("special_features", T.ArrayType(_STR)),
        Column("last_update", _TS, used=False),
    ),
    "film_category": (
        Column("film_id", _ID),
        Column("category_id", _ID),
        Column("last_update", _TS, used=False),
    ),
    "actor": (
        Column("actor_id", _ID),
        Column("first_name", _STR),
        Column("last_name", _STR),
        Column("last_update", _TS, used=False),
    ),
    "film_actor": (
        Column("actor_id", _ID),
        Column("film_id", _ID),
        Column("last_update", _TS, used=False),
    ),
    "inventory": (
        Column("inventory_id", _ID),
        Column("film_id", _ID),
        Column("store_id", _ID),
        Column("last_update", _TS, used=False),
    ),
    "address": (
        Column("address_id", _ID),
        Column("address", _STR, used=False),
        Column("address2", _STR, used=False),
        Column("district", _STR, used=False),
        Column("city_id", _ID),
        Column("postal_code", _STR, used=False),
        Column("phone", _STR, used=False),
        Column("last_update", _TS, used=False),
    ),
    "renter": (
        Column("customer_id", _ID),
        Column("store_id", _ID, used=False),
        Column("first_name", _STR),
        Column("last_name", _STR),
        Column("email", _STR),
        Column("address_id", _ID),
        Column("active", _INT),
        Column("create_date", _TS),
        Column("last_update", _TS, used=False),
    ),
    "rental": (
        Column("rental_id", _ID),
        Column("rental_date", _TS),
        Column("inventory_id", _ID),
        Column("customer_id", _ID),
        Column("return_date", _TS),
        Column("staff_id", _INT),
        Column("last_update", _TS),
    ),
    "payment": (
        Column("payment_id", _ID),
        Column("customer_id", _ID),
        Column("staff_id", _INT),
        Column("rental_id", _ID),
        Column("amount", T.DecimalType(12, 2)),
        Column("payment_date", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)


def table_schema(name: str) -> T.StructType:
    """The declared Spark schema of one table."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in TABLE_COLUMNS[name]])
