"""Master tables loaded from recorded API reads, and the nightly run over all primary tables.

A full read of a master table is a set of pages. Only a complete one is ever loaded: a read with
failed or missing pages would look like a source that lost records. Of the complete reads the newest
counts (:func:`newest_complete_read`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import keys as keyops
from tidemark.operators import merge as mergeops
from tidemark.operators.lineage import stamp_lineage
from tidemark.operators.typing import DeclaredColumn, type_rows, valid_rows, violation_rows
from tidemark.plans import journal
from tidemark.session import new_run_dir
from tidemark.sources import pages as pg
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_table, write_rows, write_table


@dataclass(frozen=True)
class Stored:
    """The stored table that a provider table is merged onto, and its key."""

    name: str
    keys: tuple[str, ...]


MASTERS = {"CCMS": Stored("cost_centres", ("mandt", "kokrs", "kostl", "datbi")), "WBSE": Stored("wbs_elements", ("pspnr",))}
STORED = {journal.JOURNAL: Stored("journal_live", tuple(journal.KEYS)), **MASTERS}
DEFAULT_WATERMARK = "2023-06-15T10:30:00"
_COUNTS = "fetched long, inserted long, updated long, table_rows long"


def newest_complete_read(pages: DataFrame) -> int | None:
    """The complete read of a table's ``pages`` that ended last; of equal ones that with the highest id."""
    ended = pages.groupBy("fetch_id").agg(F.max("fetched_at").alias("ended"))
    complete = pg.page_count_check(pages).where("complete").join(ended, "fetch_id")
    row = complete.agg(F.max(F.struct("ended", "fetch_id")).alias("last")).first()
    return row.last.fetch_id if row.last else None


def read_records(spark: SparkSession, base: str, table: str, declared: list[DeclaredColumn]) -> DataFrame | None:
    """The records of a master table's newest complete read, conformed to its columns but not typed; None without one."""
    pages = read_table(spark, base, "page_bodies").where(F.col("table_name") == table)
    fetch = newest_complete_read(pages)
    if fetch is None:
        return None
    return pg.conform_pages(pages.where(F.col("fetch_id") == fetch), [c.name for c in declared])


def one_per_key(typed: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Valid records with a whole key; repeats count once, and a key with different rows is left out."""
    whole = valid_rows(typed).where(" and ".join(f"{k} is not null" for k in keys))
    return keyops.reduce_per_key(whole.select(*columns, F.lit(0).alias("_order")), keys, "_order").drop("_order")


def _merged(store: ReleaseStore, release: str, table: str, target: DataFrame, incoming: DataFrame, keys: list[str]) -> tuple[DataFrame, dict]:
    """Merge ``incoming`` onto ``target`` as a table of a new release; the table and the merge's counts."""
    seen, action = Observation(f"merge {table}"), F.col(mergeops.ACTION)
    merged = mergeops.upsert(target, incoming, keys).observe(
        seen, F.count_if(action == "insert").alias("inserted"), F.count_if(action == "update").alias("updated"), F.count("*").alias("table_rows"))
    out = store.write(release, table, merged.drop(mergeops.ACTION))
    return out, {"fetched": seen.get["inserted"] + seen.get["updated"], **seen.get}


def _write_findings(typed: DataFrame, delivered: DataFrame, carry: list[str], keys: list[str], folder: str) -> None:
    write_table(violation_rows(typed, carry), f"{folder}/violations")
    write_table(keyops.duplicate_keys(delivered, keys), f"{folder}/duplicate_keys")


def load_cost_centres(spark: SparkSession, base: str, load_time: str = journal.DEFAULT_LOAD_TIME) -> DataFrame:
    """Refresh the cost-centre master from the newest complete read, as a new release.

    Without a complete read the load is logged as failed and the stored master comes back as it is.
    """
    run, stored = new_run_dir(spark, "load_cost_centres"), MASTERS["CCMS"]
    live, keys = read_table(spark, base, stored.name), list(stored.keys)
    declared = journal.declared_columns(spark, base, "CCMS")
    records = read_records(spark, base, "CCMS", declared)
    log = f"status string, {_COUNTS}, load_time string"
    if records is None:
        write_rows(spark, [("failed", None, None, None, None, load_time)], log, f"{run}/run_log")
        return live
    records = write_table(records, f"{run}/records")
    typed = type_rows(records, declared, keys=[], target_schema=live.schema)
    _write_findings(typed, records, ["page_id", "position"], keys, run)
    incoming = stamp_lineage(one_per_key(typed, [c.name for c in declared], keys), "primary", load_time)
    store = ReleaseStore(spark, run)
    merged, n = _merged(store, "masters", stored.name, live, incoming, keys)
    store.publish("masters")
    write_rows(spark, [("loaded", n["fetched"], n["inserted"], n["updated"], n["table_rows"], load_time)], log, f"{run}/run_log")
    return merged


def source_deletions(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows of the primary feed whose key is in no record of the newest complete read.

    Merges never delete, so these tell which tables need a purge. A table without a complete read
    gives no rows: an incomplete one can't tell a deleted record from one that wasn't read.
    """
    columns = {k: None for stored in MASTERS.values() for k in stored.keys}
    types = {f.name: f.dataType for s in MASTERS.values() for f in read_table(spark, base, s.name).schema}
    schema = T.StructType([T.StructField("table_name", T.StringType()), *(T.StructField(c, types[c]) for c in columns),
                           T.StructField("last_import", types["_imported_at"])])
    found = spark.createDataFrame([], schema)
    for table, stored in MASTERS.items():
        declared = [c for c in journal.declared_columns(spark, base, table) if c.name in stored.keys]
        records = read_records(spark, base, table, declared)
        if records is None:
            continue
        live, keys = read_table(spark, base, stored.name), list(stored.keys)
        delivered = type_rows(records, declared, keys=[], target_schema=live.schema).select(*keys).distinct()
        blank_padded = {c.name for c in declared if c.base == "CHAR"}
        mine = live.where(F.col("_source") == "primary")
        same = [(F.rtrim(mine[k]) if k in blank_padded else mine[k]) == delivered[k] for k in keys]
        found = found.unionByName(mine.join(delivered, same, "left_anti").select(
            F.lit(table).alias("table_name"), *keys, F.col("_imported_at").alias("last_import")), allowMissingColumns=True)
    return found


def nightly_import(spark: SparkSession, base: str, watermark: str | None = DEFAULT_WATERMARK, purge: tuple[str, ...] = ("CCMS",),
                   load_time: str = journal.DEFAULT_LOAD_TIME, store: ReleaseStore | None = None) -> DataFrame:
    """One night's run over the journal and the master tables; all are published together or none.

    Tables listed in ``purge`` are emptied and loaded in full. Others load what changed since the
    watermark, if they have a delta column, or everything. Every merged table goes into one new release,
    whose publication is a single entry in the store's log; a run with a failed table makes none.

    With a lasting ``store`` the run starts from the release published there and its watermark.
    """
    run, listed = new_run_dir(spark, "nightly_import"), {t.strip().upper() for t in purge}
    release = f"nightly-{run.rpartition('-')[2]}"
    store = store or ReleaseStore(spark, run)
    published = store.current_release()
    if published is not None:
        watermark = store.watermark(published)
    registry = read_table(spark, base, "table_registry").where(
        F.col("enabled") & F.col("feed").isin("primary", "both") & F.col("table_name").isin(*STORED))
    rows = []
    for entry in sorted(registry.select("table_name", "delta", "setup_status").collect()):
        table, stored = entry.table_name, STORED[entry.table_name]
        mode = "purge" if table in listed else "delta" if entry.delta and watermark is not None else "full"
        counts = None
        if entry.setup_status not in ("pending", "blocked"):
            written = store.tables(published) if published is not None else []
            target = store.read(published, stored.name) if stored.name in written else read_table(spark, base, stored.name)
            incoming = _incoming(spark, base, table, target, entry.delta if mode == "delta" else None, watermark, f"{run}/{table.lower()}")
            if incoming is not None:
                target = target.where(F.lit(False)) if mode == "purge" else target
                _, counts = _merged(store, release, stored.name, target, stamp_lineage(incoming, "primary", load_time), list(stored.keys))
        numbers = [counts[c] if counts else None for c in ("fetched", "inserted", "updated", "table_rows")]
        rows.append((table, mode, "loaded" if counts else "failed", *numbers))
    complete = bool(rows) and all(r[2] == "loaded" for r in rows)
    if complete:
        store.set_watermark(release, journal.latest_report_start(spark, base))
        store.publish(release)
    return write_rows(spark, [(*r, complete) for r in rows],
                      f"table_name string, mode string, status string, {_COUNTS}, published boolean", f"{run}/run_log")


def _incoming(spark: SparkSession, base: str, table: str, live: DataFrame, delta: str | None, watermark: str | None,
              folder: str) -> DataFrame | None:
    """A table's delivered rows, one per key; only those from the watermark's day on if ``delta`` names a date column."""
    keys = list(STORED[table].keys)
    if table == journal.JOURNAL:
        delivered, carry = read_table(spark, base, "journal_extract"), ["batch_no", "belnr", "docln"]
        typed = journal.typed_extract(spark, base, delivered)
    else:
        declared, carry = journal.declared_columns(spark, base, table), ["page_id", "position"]
        delivered = read_records(spark, base, table, declared)
        if delivered is None:
            return None
        delivered = write_table(delivered, f"{folder}/records")
        typed = type_rows(delivered, declared, keys=[], target_schema=live.schema)
    _write_findings(typed, delivered, carry, keys, folder)
    if delta is not None:
        typed = typed.where(F.to_date(delta.lower()) >= F.to_date(F.lit(journal.delta_cut(watermark)), "yyyyMMdd"))
    if table == journal.JOURNAL:
        return journal.reduce_incoming(typed)
    return one_per_key(typed, [c.name for c in declared], keys)
