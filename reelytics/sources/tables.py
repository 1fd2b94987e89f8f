"""Typed loading of the film-rental tables.

``RentalTables`` hands out one lazy DataFrame per table, read from Parquet
(``<folder>/<table>.parquet``) or taken from frames the caller already has.
Each table is brought to its declared schema: used columns are cast to their
declared type, unused ones missing from the files become typed nulls, and
extra columns are dropped, so Parquet column pruning still applies to
whatever a report selects.  Nothing is trimmed, corrected or deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import TABLE_COLUMNS, TABLE_NAMES


class MissingInputError(ValueError):
    """A table or a used column is absent from the input."""


def _missing(present: set[str], name: str) -> list[str]:
    return [c.name for c in TABLE_COLUMNS[name] if c.used and c.name.lower() not in present]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Built as one ``selectExpr`` so a load costs one call into the JVM.
    """
    present = {c.lower(): c for c in df.columns}
    missing = _missing(set(present), name)
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for c in TABLE_COLUMNS[name]:
        src = present.get(c.name.lower())
        if src is None:
            exprs.append(f"CAST(NULL AS {c.dtype.simpleString()}) AS `{c.name}`")
        elif types[src] == c.dtype and src == c.name:
            exprs.append(f"`{src}`")
        else:
            exprs.append(f"CAST(`{src}` AS {c.dtype.simpleString()}) AS `{c.name}`")
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    The file's own schema is checked on every read, so a used column that has gone
    missing since the last read is reported by name.
    """
    if name not in TABLE_COLUMNS:
        raise MissingInputError(f"unknown table {name!r}")
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"table {name!r} not found at {path}") from exc
    return conform(raw, name)


class RentalTables:
    """The eleven rental tables as lazily loaded, typed DataFrames.

    A table is read the first time a report asks for it, so a report only
    opens the files it needs and a missing table is reported by name.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RentalTables:
        """Tables under ``folder``, each read once when first asked for."""
        return cls(spark, folder=folder)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> RentalTables:
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLE_COLUMNS:
                raise MissingInputError(f"unknown table {name!r}")
            if self.folder is None:
                raise MissingInputError(f"table {name!r} was not provided")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def require(self, names: Iterable[str]) -> RentalTables:
        """Open the given tables now, failing on the first missing one."""
        for name in names:
            self.table(name)
        return self

    def with_table(self, name: str, df: DataFrame) -> RentalTables:
        """A copy of this set with one table replaced, e.g. by a cleaned version."""
        other = RentalTables(self.spark, self.folder)
        other._frames = dict(self._frames)
        other._frames[name] = conform(df, name)
        return other

    category = property(lambda self: self.table("category"))
    city = property(lambda self: self.table("city"))
    film = property(lambda self: self.table("film"))
    film_category = property(lambda self: self.table("film_category"))
    actor = property(lambda self: self.table("actor"))
    film_actor = property(lambda self: self.table("film_actor"))
    inventory = property(lambda self: self.table("inventory"))
    address = property(lambda self: self.table("address"))
    renter = property(lambda self: self.table("renter"))
    rental = property(lambda self: self.table("rental"))
    payment = property(lambda self: self.table("payment"))


def load_typed_tables(tables: RentalTables, register: bool = True, prefix: str = "") -> DataFrame:
    """Open all eleven tables with their declared schemas and count the rows read.

    One row per table (``table_name``, ``row_count``), repeated rows included.
    Any missing table or used column raises before a row is produced.  With
    ``register`` the typed tables are also registered as temporary views
    (``<prefix><table>``) for SQL and later report jobs in the session.  The
    counts are one global aggregate per table (so an empty table still gives
    its row), stacked; each is a metadata-light scan of no columns.
    """
    tables.require(TABLE_NAMES)
    if register:
        register_views(tables, prefix)
    parts = [
        tables.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES)


def register_views(tables: RentalTables, prefix: str = "") -> None:
    """Register the typed tables as temporary views for SQL users."""
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(prefix + name)
