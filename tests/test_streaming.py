"""Streaming jobs fed file by file, stopped and restarted, must end at the batch answer."""

import os

import duckdb
import pytest

from helpers import duck, norm, rows_of, same_bag
from reelytics import jobs


def land(folder: str, table: str, landing: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in its row order (no rows added or changed)."""
    con = duckdb.connect()
    src = f"{folder}/{table}.parquet"
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchall()[0][0]
    os.makedirs(landing, exist_ok=True)
    files = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        dst = os.path.join(landing, f"{table}-{k:03d}.parquet")
        files.append(dst)
        con.execute(f"""COPY (SELECT * EXCLUDE (pos) FROM (
            SELECT *, row_number() OVER () AS pos FROM read_parquet('{src}'))
            WHERE pos > {lo} AND pos <= {hi} ORDER BY pos) TO '{dst}' (FORMAT parquet)""")
    return files


def staged(folder, table, scratch, parts=4):
    """Land the first half of the files now; return a callable landing the rest."""
    everything = os.path.join(scratch, "all")
    files = land(folder, table, everything, parts)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def move(chosen):
        for f in chosen:
            os.link(f, os.path.join(landing, os.path.basename(f)))
    move(files[: parts // 2])
    return landing, lambda: move(files[parts // 2:])


def expected(folder, sql):
    return [tuple(norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


@pytest.fixture(scope="module")
def odd(folders):
    return folders["odd"]


@pytest.fixture(scope="module")
def ordered(folders):
    """Tables whose rental file keeps arrival order: late rows at most 60 days behind,
    copies soon after the first.  The odd tables are shuffled, so event-time jobs
    are checked here."""
    return folders["sf0.01"]


STREAMS = ["streaming_rental_dedup", "streaming_daily_rentals_by_category", "streaming_revenue_by_category",
           "streaming_rentals_per_actor", "streaming_rental_hours_by_segment"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_of_part_files_and_leave_no_lookup(spark, folders, scratch, name):
    folder = folders["sf0.001"]
    for file in os.listdir(folder):
        table = file.removesuffix(".parquet")
        if table in ("rental", "payment"):
            land(folder, table, os.path.join(scratch, file), 4)
        else:
            os.symlink(os.path.join(folder, file), os.path.join(scratch, file))
    got = rows_of(getattr(jobs, name)(spark, scratch))
    assert got and same_bag(got, rows_of(getattr(jobs, name)(spark, folder)))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("lookup_")]


@pytest.fixture
def few_versions(spark):
    """Let Spark keep two versions of a stream's state, and clean up after every batch."""
    settings = {"spark.sql.streaming.minBatchesToRetain": "2", "spark.sql.streaming.stateStore.minDeltasForSnapshot": "2",
                "spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
