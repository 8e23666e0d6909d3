"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import shutil
import tempfile
import uuid
from pathlib import Path

import pytest

from tidemark.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("tidemark-tests", cores="*", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture
def tables(spark, data_dir, tmp_path):
    """A copy of the small tables in which single tables can be replaced."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in Path(f"{data_dir}/sf0.001").iterdir():
        shutil.copyfile(table, folder / table.name)  # the contents only: the originals may be read-only

    def replace(name: str, df) -> str:
        path = folder / f"{name}.parquet"
        df.write.parquet(str(tmp_path / uuid.uuid4().hex))
        written_to = max((p for p in tmp_path.iterdir() if p != folder), key=lambda p: p.stat().st_mtime)
        path.unlink() if path.is_file() else shutil.rmtree(path)
        written_to.rename(path)
        return str(folder)

    return replace


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def as_multiset(rows) -> list:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(base: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


_DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint", "VARCHAR": "string",
                  "BOOLEAN": "boolean", "DOUBLE": "double", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
                  "VARCHAR[]": "array<string>"}


def duck_types(base: str, sql: str, tables: list[str]) -> list[str]:
    """The statement's column types written as Spark type names."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    out = []
    for t in con.sql(sql).types:
        t = str(t)
        out.append(_DUCK_TO_SPARK.get(t, t.lower().replace(" ", "")))
    return out
