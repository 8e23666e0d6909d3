"""A chain of nightly delta loads, each from the state and watermark that the last good night stored.

A night reads what the provider holds by then and whose entry date is on or after the stored watermark.
So a row is read by every successful night from its arrival on, until the watermark has passed its
entry date. One range join with the short list of nights finds these nights for all rows at once,
instead of one load after another; a grouped reduction then gives each night's rows per key.

Each night's rows are stored as its change set. The state after the last good night becomes a release of
a lasting store, with its watermark and the list of nights up to it, and the next call goes on from
there, in whichever session. A run that breaks off before it publishes leaves nothing behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import yyyymmdd_date
from tidemark.operators import keys as keyops
from tidemark.operators import merge as mergeops
from tidemark.operators.typing import valid_rows, violation_rows
from tidemark.plans.journal import BUSINESS, KEYS, typed_extract
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_table, write_table

FAILED_NIGHTS = ("2024-03-10", "2024-03-11")
TABLE = "jrnl_line"
_NIGHTS = "night date, status string, watermark date, fetched bigint, inserted bigint, updated bigint, table_rows bigint"


def planned_nights(days: list[dt.date], failed: set[dt.date], watermark: dt.date | None) -> list[tuple[dt.date, str, dt.date | None]]:
    """Each night with its status and the watermark it starts from; only a good night moves it."""
    out = []
    for day in sorted(days):
        out.append((day, "failed" if day in failed else "published", watermark))
        watermark = watermark if day in failed else day
    return out


def rows_by_night(rows: DataFrame, nights: DataFrame) -> DataFrame:
    """``rows`` (with ``arrived`` and ``entered``) once for every night of ``nights`` that reads them.

    ``nights`` has a row per calendar day at most, so it is sent to the rows.
    """
    reads = (F.col("arrived") <= F.col("night")) & (F.col("watermark").isNull() | (F.col("entered") >= F.col("watermark")))
    return rows.join(F.broadcast(nights), reads)


def watermark_chain(spark: SparkSession, base: str, failed_nights: tuple[str, ...] = FAILED_NIGHTS, until: str | None = None,
                    store: ReleaseStore | None = None) -> DataFrame:
    """Run all nights after the last one published in ``store``, up to ``until``; one row per night so far."""
    store = store or ReleaseStore(spark, new_run_dir(spark, "watermark_chain"))
    published = store.current_release()
    before = spark.createDataFrame([], _NIGHTS) if published is None else store.read(published, "nights")
    last = before.agg(F.max("night")).first()[0]
    live = read_table(spark, base, "journal_live") if published is None else store.read(published, TABLE)
    stored = store.current_watermark()

    raw = read_table(spark, base, "journal_extract")
    days = raw.select(F.to_date("extracted_at").alias("night")).distinct()
    if last is not None:
        days = days.where(F.col("night") > F.lit(last))
    if until is not None:
        days = days.where(F.col("night") <= F.lit(until).cast("date"))
    plan = planned_nights([r.night for r in days.collect()], {dt.date.fromisoformat(d) for d in failed_nights},
                          dt.date.fromisoformat(stored) if stored else None)
    if not plan:
        return before

    run = new_run_dir(spark, "nights")
    nights = spark.createDataFrame(plan, "night date, status string, watermark date")
    good = nights.where("status = 'published'").select("night", "watermark")
    typed = typed_extract(spark, base, raw.withColumns({"arrived": F.to_date("extracted_at"), "entered": yyyymmdd_date("cpudt")}))
    # a row that can't be typed is reported by the first night that reads it
    bad = typed.where(~F.col("_ok")).withColumn("entered", F.coalesce("entered", "arrived"))
    first = Window.partitionBy("batch_no", *KEYS, "arrived")
    bad = rows_by_night(bad, good).withColumn("_first", F.min("night").over(first)).where("night = _first")
    violation_rows(bad, ["night", "batch_no", "belnr", "docln"]).write.mode("overwrite").parquet(f"{run}/violations")

    read = rows_by_night(valid_rows(typed).select("arrived", "entered", "batch_no", *KEYS, *BUSINESS), good)
    kept = keyops.reduce_per_key(read.select("night", "batch_no", *KEYS, *BUSINESS), ["night", *KEYS], "batch_no", compare=BUSINESS)
    changes = write_table(kept.drop("batch_no"), f"{run}/changes")
    new = changes.groupBy(*KEYS).agg(F.min("night").alias("night")).join(live.select(*KEYS), KEYS, "left_anti")
    counts = changes.groupBy("night").agg(F.count("*").alias("fetched")).join(
        new.groupBy("night").agg(F.count("*").alias("inserted")), "night", "left")
    per_night = nights.join(counts, "night", "left").na.fill(0, ["fetched", "inserted"])
    so_far = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar day at most
    result = per_night.select("night", "status", "watermark", "fetched", "inserted", (F.col("fetched") - F.col("inserted")).alias("updated"),
                              (F.lit(live.count()) + F.sum("inserted").over(so_far)).alias("table_rows"))

    result = before.unionByName(write_table(result, f"{run}/nights"))
    done = [night for night, status, _ in plan if status == "published"]
    if done:
        release = f"journal-{done[-1]}"
        store.write(release, TABLE, state_after(live, changes, done[-1]))
        store.write(release, "nights", result.where(F.col("night") <= F.lit(done[-1])).coalesce(1))
        store.set_watermark(release, done[-1].isoformat())
        store.publish(release)
    return result


def state_after(live: DataFrame, changes: DataFrame, night: dt.date) -> DataFrame:
    """``live`` with the latest change of every key up to ``night``, stamped with the night of that change."""
    latest = changes.where(F.col("night") <= F.lit(night)).groupBy(*KEYS).agg(F.max(F.struct("night", *BUSINESS)).alias("_m"))
    incoming = latest.select(*KEYS, *(F.col(f"_m.{c}").alias(c) for c in BUSINESS), F.lit("primary").alias("_source"),
                             F.col("_m.night").cast("timestamp_ntz").alias("_imported_at"))
    return mergeops.upsert(live, incoming, KEYS).drop(mergeops.ACTION)
