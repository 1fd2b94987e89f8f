"""Small helpers shared by the tests: building typed tables, opening tables in DuckDB and comparing rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import SparkSession

from reelytics.sources.schemas import TABLE_COLUMNS, table_schema
from reelytics.sources.tables import RentalTables

TABLES = ["category", "city", "film", "film_category", "actor", "film_actor", "inventory",
          "address", "renter", "rental", "payment"]


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v, dtype: str):
    if v is None:
        return None
    if dtype.startswith("timestamp"):
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else v
    if dtype.startswith("decimal"):
        return decimal.Decimal(str(v))
    return v


def frame(spark: SparkSession, table: str, cols: list[str], rows: list[tuple]):
    """A table with its declared schema; columns not listed are null."""
    schema = table_schema(table)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    full = []
    for r in rows:
        given = dict(zip(cols, r))
        full.append(tuple(_value(given.get(c.name), types[c.name]) for c in TABLE_COLUMNS[table]))
    return spark.createDataFrame(full, schema)


def tables(spark: SparkSession, spec: dict[str, tuple[list[str], list[tuple]]]) -> RentalTables:
    frames = {name: frame(spark, name, cols, rows) for name, (cols, rows) in spec.items()}
    for name in TABLE_COLUMNS:
        frames.setdefault(name, spark.createDataFrame([], table_schema(name)))
    return RentalTables.from_frames(spark, **frames)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)
