"""Releases: complete sets of stored tables, published to consumers through views.

A release is a folder of Parquet tables under ``<root>/releases/<release>/<table>``. Small
control tables beside them record what was written (``_catalog``), each release's watermark
(``_watermarks``) and every publication (``_publications``). Publishing writes nothing new: it
points each public view at the release's files, after the release has been written and
audited. Rolling back publishes the previously published release again.

A publication is one entry that names all tables of a release, put in place by a single write after
every table is written and checked. Sessions open their views from it, so they see a release whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lineage import public_projection
from tidemark.sources.tables import read_if_written

_CATALOG_SCHEMA = ("release string, table_name string, written_at timestamp_ntz, rows long, "
                   "digest decimal(38,0)")
_WATERMARK_SCHEMA = "release string, watermark string, written_at timestamp_ntz"
_PUBLICATION_SCHEMA = "seq long, release string, table_name string, published_at timestamp_ntz"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class ReleaseStore:
    """Releases kept under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, release: str, table: str) -> str:
        return f"{self.root}/releases/{release}/{table}"

    def _control(self, name: str, schema: str) -> DataFrame:
        written = read_if_written(self.spark, f"{self.root}/{name}", schema)
        return self.spark.createDataFrame([], schema) if written is None else written

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def write(self, release: str, table: str, df: DataFrame) -> DataFrame:
        """Write (or replace) one table of a release and return it as read back.

        The number and digest of the rows are observed on their way to the files, so a later
        reader can tell whether it sees what was written.
        """
        p, seen = self.path(release, table), Observation(f"written {release} {table}")
        df.observe(seen, *_digest(public_projection(df))).write.mode("overwrite").parquet(p)
        got = seen.get
        self._append("_catalog", [(release, table, _now(), got["rows"], got["digest"] or Decimal(0))], _CATALOG_SCHEMA)
        return self.spark.read.parquet(p)

    def read(self, release: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(release, table))

    def tables(self, release: str) -> list[str]:
        """Names of the tables written to ``release`` (control metadata, one row per table)."""
        rows = self._control("_catalog", _CATALOG_SCHEMA).where(F.col("release") == release).select("table_name").distinct().collect()
        return sorted(r.table_name for r in rows)

    def as_written(self, release: str) -> dict[str, tuple[int, int]]:
        """Rows and digest of each table of ``release`` as last written."""
        rows = (self._control("_catalog", _CATALOG_SCHEMA).where(F.col("release") == release).groupBy("table_name")
                .agg(F.max_by(F.struct("rows", "digest"), "written_at").alias("last")).collect())
        return {r.table_name: (int(r.last.rows), int(r.last.digest)) for r in rows}

    def set_watermark(self, release: str, watermark: str | None) -> None:
        """Store the watermark the next load of this release starts from (None: next load is full)."""
        self._append("_watermarks", [(release, watermark, _now())], _WATERMARK_SCHEMA)

    def watermark(self, release: str) -> str | None:
        rows = (
            self._control("_watermarks", _WATERMARK_SCHEMA)
            .where(F.col("release") == release)
            .orderBy(F.col("written_at").desc())
            .limit(1)
            .collect()
        )
        return rows[0].watermark if rows else None

    def publications(self) -> DataFrame:
        return self._control("_publications", _PUBLICATION_SCHEMA)

    def published_releases(self) -> list[str]:
        """Releases in publication order (one entry per publication)."""
        rows = self.publications().groupBy("seq").agg(F.first("release").alias("release")).orderBy("seq").collect()
        return [r.release for r in rows]

    def current_release(self) -> str | None:
        """The release that is published now, whichever session published it."""
        pubs = self.published_releases()
        return pubs[-1] if pubs else None

    def current_watermark(self) -> str | None:
        """The watermark stored with the published release."""
        current = self.current_release()
        return None if current is None else self.watermark(current)

    def open_views(self) -> str | None:
        """Point this session's public views at the published release; returns its name."""
        current = self.current_release()
        for t in self.tables(current) if current else []:
            public_projection(self.read(current, t)).createOrReplaceTempView(self.view_name(t))
        return current

    def view_name(self, table: str) -> str:
        return f"public_{table}"

    def publish(self, release: str, audit: Callable[[str, str, DataFrame], None] | None = None) -> DataFrame:
        """Point every public view at ``release``; one row per view with a verification.

        ``audit(release, table, df)`` may raise to refuse publication; it runs on every table
        before any view moves. A release without tables is refused: nothing is published and
        no rows are returned.
        """
        tables = self.tables(release)
        schema = "table_name string, release string, rows bigint, columns int, verified boolean"
        if not tables:
            return self.spark.createDataFrame([], schema)
        frames = {t: self.read(release, t) for t in tables}
        if audit is not None:
            for t, df in frames.items():
                audit(release, t, df)
        out, written = [], self.as_written(release)
        for t, df in frames.items():
            shown = public_projection(df)
            got = shown.agg(*_digest(shown)).first()
            out.append((t, release, got["rows"], len(shown.columns), (got["rows"], int(got["digest"] or 0)) == written[t]))
        # one write names all tables: before it readers find the earlier release whole, after it this one
        seq = self.publications().agg(F.max("seq")).collect()[0][0] or 0
        now = _now()
        self._append("_publications", [(seq + 1, release, t, now) for t in tables], _PUBLICATION_SCHEMA)
        self.open_views()
        return self.spark.createDataFrame(out, schema)

    def rollback(self) -> DataFrame:
        """Publish the last release published before the current one; fails when there is none."""
        pubs = self.published_releases()
        earlier = [r for r in pubs if r != pubs[-1]]
        if not earlier:
            raise RuntimeError("no previous release to roll back to")
        return self.publish(earlier[-1])


def _digest(df: DataFrame) -> tuple[Column, Column]:
    """The number of rows and an order-independent sum of their hashes."""
    return (F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)")).cast("decimal(38,0)").alias("digest"))
