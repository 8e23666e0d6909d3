"""Release jobs: copy, audit, publish, roll back, and reporting views.

The stored tables of one release are the journal (``jrnl_line``), cost centres (``ccms``) and
projects (``wbse``), with keys taken from the registry.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keys import duplicate_keys
from tidemark.plans import journal as J
from tidemark.plans.runlog import STORED_TABLES, reconcile_counts
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_table

# Business keys of the stored tables.
TABLE_KEYS = {
    "jrnl_line": ["rclnt", "rbukrs", "gjahr", "belnr", "docln"],
    "ccms": ["mandt", "kokrs", "kostl", "datbi"],
    "wbse": ["pspnr"],
}

VIEW_SQL_DIR = Path(__file__).with_name("views")


def stored_release(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The stored tables as a release: name -> table."""
    return {name: read_table(spark, base, src) for name, src in STORED_TABLES.items()}


def copy_tables(store: ReleaseStore, source: dict[str, DataFrame], target: str, tables: list[str]) -> DataFrame:
    """Replace each requested target table with the source's rows; one log row per table.

    A table the source lacks is skipped; a failure is logged and the others go on.
    """
    have = set(store.tables(target))
    log = []
    for t in tables:
        if t not in source:
            log.append((t, "skipped", None, None))
            continue
        try:
            out = store.write(target, t, source[t])
            log.append((t, "synced" if t in have else "created", out.count(), None))
        except Exception as e:
            log.append((t, "failed", None, str(e)))
    return store.spark.createDataFrame(log, "table_name string, status string, rows bigint, error string")


def copy_release(spark: SparkSession, base: str) -> DataFrame:
    """Copy the stored release onto an older target release that holds part of it."""
    store = ReleaseStore(spark, new_run_dir(spark, "copy_release"))
    source = stored_release(spark, base)
    store.write("target", "ccms", source["ccms"].limit(10))
    log = copy_tables(store, source, "target", ["jrnl_line", "ccms", "wbse", "pcms"])
    log.write.mode("overwrite").parquet(f"{store.root}/copy_log")
    return spark.read.parquet(f"{store.root}/copy_log").drop("error")


def sync_summary_of(log: DataFrame) -> DataFrame:
    """Counts per copy outcome, rows copied, and success / partial / error."""
    s = F.col("status")
    g = log.agg(
        F.count_if(s == "synced").alias("synced"),
        F.count_if(s == "created").alias("created"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "skipped").alias("skipped"),
        F.coalesce(F.sum(F.when(s.isin("synced", "created"), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_copied"),
    )
    outcome = (
        F.when(F.col("failed") == 0, F.lit("success"))
        .when(F.col("synced") + F.col("created") > 0, F.lit("partial"))
        .otherwise(F.lit("error"))
    )
    return g.withColumn("outcome", outcome)


def sync_summary(spark: SparkSession, base: str) -> DataFrame:
    """Summary of the release copy."""
    return sync_summary_of(copy_release(spark, base))


def _audit(release: str, table: str, df: DataFrame) -> None:
    keys = TABLE_KEYS.get(table)
    if keys and duplicate_keys(df, keys).limit(1).count() > 0:
        raise RuntimeError(f"release {release}: table {table} has duplicate keys")


def refresh_reporting_views(spark: SparkSession, store: ReleaseStore, release: str,
                            sql_dir: Path | str = VIEW_SQL_DIR) -> DataFrame:
    """Run each ``.sql`` file of ``sql_dir`` in file-name order against the release.

    ``{target_schema}`` in a file becomes the release name; each table of the release is
    visible as ``<release>_<table>``. A failing file does not stop the others. One row per
    file: file_name, status ok/failed, error.
    """
    for t in store.tables(release):
        store.read(release, t).createOrReplaceTempView(f"{release}_{t}")
    out = []
    for f in sorted(p for p in os.listdir(sql_dir) if p.endswith(".sql")):
        text = (Path(sql_dir) / f).read_text().replace("{target_schema}", release)
        try:
            spark.sql(text.strip().rstrip(";"))
            out.append((f, "ok", None))
        except Exception as e:
            out.append((f, "failed", str(e)))
    return spark.createDataFrame(out, "file_name string, status string, error string")


def _release_r(spark: SparkSession, base: str, store: ReleaseStore) -> None:
    src = stored_release(spark, base)
    store.write("R", "jrnl_line", J.merged_journal(spark, base))
    store.write("R", "ccms", src["ccms"])
    store.write("R", "wbse", src["wbse"])
    store.set_watermark("R", J.latest_report_start(spark, base))


def publish_release(spark: SparkSession, base: str) -> DataFrame:
    """Write release R (merged journal and masters), audit it, and publish its views."""
    store = ReleaseStore(spark, new_run_dir(spark, "publish_release"))
    _release_r(spark, base, store)
    out = store.publish("R", audit=_audit)
    refresh_reporting_views(spark, store, "R")
    return out


def rollback_release(spark: SparkSession, base: str, watermark_p: str | None = J.DEFAULT_WATERMARK) -> DataFrame:
    """Publish P, then R, then roll back to P; fails when no earlier release exists."""
    store = ReleaseStore(spark, new_run_dir(spark, "rollback_release"))
    for name, df in stored_release(spark, base).items():
        store.write("P", name, df)
    store.set_watermark("P", watermark_p)
    store.publish("P", audit=_audit)
    _release_r(spark, base, store)
    store.publish("R", audit=_audit)
    out = store.rollback()
    return out


def reporting_views(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the shipped reporting views over the stored release."""
    store = ReleaseStore(spark, new_run_dir(spark, "reporting_views"))
    for name, df in stored_release(spark, base).items():
        store.write("live", name, df)
    return refresh_reporting_views(spark, store, "live")


def reconcile_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per table between the stored release and one with a fully merged journal."""
    a = stored_release(spark, base)
    b = {"jrnl_line": J.merged_journal(spark, base), "ccms": a["ccms"]}
    return reconcile_counts(a, b)
