"""Journal-line loads and diagnostics.

The journal (provider table ``JRNL_LINE``) arrives as text rows in delivery batches
(``journal_extract``) and is stored typed with lineage (``journal_live``). Its business key is
``(rclnt, rbukrs, gjahr, belnr, docln)``.

A load types the delivered rows against the table's latest declared definition, leaves out
rows with any violation, reduces the rest to one row per key (the latest batch wins), merges
them onto the live table and writes the result as a new release. Findings (violations and
duplicate key groups) are written beside the release, and the release is published only
when both are empty.

Each public function here is a job of ``(spark, base, ...)``: ``base`` is the folder holding
the input tables. Jobs that must write take their output folder from the session (see
:mod:`tidemark.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import decimal_text, yyyymmdd_date
from tidemark.operators import catalog, keys as keyops, merge as mergeops
from tidemark.operators.lineage import backfill_lineage as _backfill
from tidemark.operators.lineage import public_projection as _public, stamp_lineage as _stamp
from tidemark.operators.typing import DeclaredColumn, type_rows, valid_rows, violation_rows
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_table, write_rows, write_table

JOURNAL = "JRNL_LINE"
KEYS = ["rclnt", "rbukrs", "gjahr", "belnr", "docln"]
BUSINESS = ["racct", "rcntr", "ps_posid", "hsl", "rhcur", "budat", "cpudt", "usnam", "sgtxt"]
DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"
DEFAULT_LEGACY_LOAD_TIME = "2025-01-01 04:00:00"
DEFAULT_WATERMARK = "2024-07-01T10:30:00"


def declared_columns(spark: SparkSession, base: str, table: str = JOURNAL) -> list[DeclaredColumn]:
    """Storage types of the table's latest definition that has columns.

    This collects one definition's column list (a schema, not data) to the driver.
    """
    defs = read_table(spark, base, "table_definitions").where(F.col("table_name") == table)
    latest = catalog.latest_per_table(defs, only_with_columns=True)
    rows = catalog.map_types(latest).select("ordinal", "column_name", "target_type").collect()
    return [DeclaredColumn(r.column_name.lower(), r.target_type) for r in sorted(rows, key=lambda r: r.ordinal)]


def typed_extract(spark: SparkSession, base: str, extract: DataFrame | None = None) -> DataFrame:
    """Delivered journal rows typed to the live table's types, with ``_violations``."""
    raw = extract if extract is not None else read_table(spark, base, "journal_extract")
    live_schema = read_table(spark, base, "journal_live").schema
    return type_rows(raw, declared_columns(spark, base), KEYS, target_schema=live_schema)


def reduce_incoming(typed: DataFrame) -> DataFrame:
    """Valid typed rows, one per key: the latest batch's row; ambiguous keys left out."""
    ok = valid_rows(typed).select("batch_no", *KEYS, *BUSINESS)
    return keyops.reduce_per_key(ok, KEYS, "batch_no", compare=BUSINESS).select(*KEYS, *BUSINESS)


def incoming_journal(spark: SparkSession, base: str, source: str = "primary",
                     load_time: str = DEFAULT_LOAD_TIME, extract: DataFrame | None = None) -> DataFrame:
    """Typed, checked, reduced incoming rows stamped with lineage."""
    return _stamp(reduce_incoming(typed_extract(spark, base, extract)), source, load_time)


def delta_cut(watermark: str | None) -> str | None:
    """The watermark's own calendar day as ``yyyyMMdd`` text."""
    if watermark is None:
        return None
    return watermark.replace("-", "")[:8]


def delta_extract(spark: SparkSession, base: str, watermark: str | None, column: str = "cpudt") -> DataFrame:
    """Delivered rows whose delta column text is on or after the watermark day.

    The comparison is on the raw text, so Parquet can skip row groups with it.
    """
    raw = read_table(spark, base, "journal_extract")
    cut = delta_cut(watermark)
    if cut is None or column is None:
        return raw
    return raw.where(F.col(column) >= F.lit(cut))


def merged_journal(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME,
                   watermark: str | None = None, with_action: bool = False) -> DataFrame:
    """The lazy plan of a primary load: incoming rows upserted onto ``journal_live``."""
    live = read_table(spark, base, "journal_live")
    if watermark is None:
        typed = typed_extract(spark, base)
    else:
        typed = typed_extract(spark, base, delta_extract(spark, base, watermark))
        cut_day = F.to_date(F.lit(delta_cut(watermark)), "yyyyMMdd")
        typed = typed.where(F.to_date("cpudt") >= cut_day)
    incoming = _stamp(reduce_incoming(typed), "primary", load_time)
    merged = mergeops.upsert(live, incoming, KEYS)
    return merged if with_action else merged.drop(mergeops.ACTION)


def latest_report_start(spark: SparkSession, base: str) -> str | None:
    """``start`` of the latest readable status report: the next load's watermark."""
    rep = read_table(spark, base, "status_reports").where(F.col("http_status") == 200)
    start = F.try_variant_get(F.try_parse_json("body"), "$.start", "string")
    r = rep.where(start.isNotNull()).agg(F.max_by(start, F.struct("polled_at", "poll_id"))).collect()
    return r[0][0] if r else None


def _run_load(spark: SparkSession, base: str, job: str, typed: DataFrame, raw: DataFrame,
              incoming: DataFrame, target: DataFrame, next_watermark: str | None,
              load_time: str, store: ReleaseStore | None = None) -> DataFrame:
    """Write findings, the merged release and the run log; publish when findings are empty.

    A lasting ``store`` gets a release of its own for each load.
    """
    run = new_run_dir(spark, job)
    release = "journal" if store is None else f"journal-{run.rpartition('-')[2]}"
    store = store or ReleaseStore(spark, run)
    found = Observation("findings")
    write_table(
        violation_rows(typed, ["batch_no", "belnr", "docln"]).select(
            "batch_no", F.lit(None).cast("bigint").alias("row_no"), "belnr", "docln", "column_name", "rule", "value")
        .observe(found, F.count(F.lit(1)).alias("n")),
        f"{run}/violations",
    )
    grouped = Observation("duplicate_groups")
    write_table(keyops.duplicate_keys(raw, KEYS).observe(grouped, F.count(F.lit(1)).alias("n")),
                f"{run}/duplicate_keys")
    merged = mergeops.upsert(target, incoming, KEYS)
    obs = Observation("merge")
    a = F.col(mergeops.ACTION)
    merged = merged.observe(
        obs,
        F.count_if(a == "insert").alias("inserted"),
        F.count_if(a == "update").alias("updated"),
        F.count_if(a == "skip").alias("skipped"),
    )
    out = store.write(release, "jrnl_line", merged.drop(mergeops.ACTION))
    m = obs.get
    fetched = m["inserted"] + m["updated"] + m["skipped"]
    store.set_watermark(release, next_watermark)
    clean = found.get["n"] == 0 and grouped.get["n"] == 0
    if clean:
        store.publish(release)
    write_rows(
        spark,
        [(job, "jrnl_line", fetched, m["inserted"], m["updated"], m["skipped"],
          "published" if clean else "held", load_time)],
        "job string, table_name string, rows_fetched long, rows_inserted long, rows_updated long, "
        "rows_skipped long, status string, load_time string",
        f"{run}/run_log",
    )
    return out


def full_load_journal(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Full primary load of the journal, written as a new release; returns the merged table."""
    raw = read_table(spark, base, "journal_extract")
    typed = typed_extract(spark, base, raw)
    incoming = _stamp(reduce_incoming(typed), "primary", load_time)
    live = read_table(spark, base, "journal_live")
    return _run_load(spark, base, "full_load_journal", typed, raw, incoming, live,
                     latest_report_start(spark, base), load_time)


def delta_load_journal(spark: SparkSession, base: str, watermark: str | None = DEFAULT_WATERMARK,
                       load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Incremental primary load: only rows delivered for the watermark day or later take part.

    Rows whose date can't be read take no part either, but are written as violations.
    """
    return _delta_load(spark, base, "delta_load_journal", watermark, read_table(spark, base, "journal_live"), load_time)


def continue_journal(spark: SparkSession, base: str, store: ReleaseStore,
                     load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The next load of a lasting store: from its published release and the watermark stored with it.

    A store without a published release starts from ``journal_live`` with a full load. A load with
    findings is held back, so the next one starts from the same place.
    """
    published = store.current_release()
    target = read_table(spark, base, "journal_live") if published is None else store.read(published, "jrnl_line")
    return _delta_load(spark, base, "continue_journal", store.current_watermark(), target, load_time, store)


def _delta_load(spark: SparkSession, base: str, job: str, watermark: str | None, target: DataFrame,
                load_time: str, store: ReleaseStore | None = None) -> DataFrame:
    raw = read_table(spark, base, "journal_extract")
    part, typed = raw, typed_extract(spark, base, raw)
    incoming = typed
    if watermark is not None:
        cut = F.to_date(F.lit(delta_cut(watermark)), "yyyyMMdd")
        day = yyyymmdd_date("cpudt")
        part = raw.where(day >= cut)
        typed = typed_extract(spark, base, raw.where((day >= cut) | (F.col("cpudt").isNotNull() & day.isNull())))
        incoming = typed.where(F.to_date("cpudt") >= cut)
    incoming = _stamp(reduce_incoming(incoming), "primary", load_time)
    return _run_load(spark, base, job, typed, part, incoming, target, latest_report_start(spark, base), load_time, store)


def purge_and_reload(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Empty the journal and reload it in full, so deletions at the source propagate.

    The stored watermark is cleared, so the next load is a full one too.
    """
    raw = read_table(spark, base, "journal_extract")
    typed = typed_extract(spark, base, raw)
    incoming = _stamp(reduce_incoming(typed), "primary", load_time)
    live = read_table(spark, base, "journal_live")
    empty = live.limit(0)
    return _run_load(spark, base, "purge_and_reload", typed, raw, incoming, empty, None, load_time)


def upsert(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Keyed merge of the delivered journal onto the live table, with the action per key."""
    return merged_journal(spark, base, load_time, with_action=True)


def guarded_upsert(spark: SparkSession, base: str, protected: str = "primary",
                   load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge labelled ``legacy`` that skips live rows owned by ``protected`` (or unlabelled)."""
    live = read_table(spark, base, "journal_live")
    incoming = incoming_journal(spark, base, "legacy", load_time)
    return mergeops.guarded_upsert(live, incoming, KEYS, protected)


def merge_counts(spark: SparkSession, base: str, protected: str = "primary") -> DataFrame:
    """fetched, inserted, updated, skipped and kept of the guarded merge."""
    return mergeops.merge_counts(guarded_upsert(spark, base, protected))


def conflict_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per incoming key, the stored values that the merge would change."""
    live = read_table(spark, base, "journal_live")
    return mergeops.conflict_diff(live, incoming_journal(spark, base), KEYS)


def enforce_types_journal(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered value that breaks its declared type, length or key rule."""
    typed = typed_extract(spark, base)
    return violation_rows(typed, ["batch_no", "belnr", "docln"]).select(
        "batch_no", F.lit(None).cast("bigint").alias("row_no"), "belnr", "docln", "column_name", "rule", "value")


def stamp_lineage(spark: SparkSession, base: str, source: str = "primary",
                  load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Delivered rows with one source label and one load time."""
    return _stamp(read_table(spark, base, "journal_extract"), source, load_time)


def backfill_lineage(spark: SparkSession, base: str, source: str = "primary",
                     at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Lineage columns added to the project master stored without them."""
    wbs = read_table(spark, base, "wbs_elements")
    older = wbs.drop("_source", "_imported_at")
    return _backfill(older, source, at).select("pspnr", "posid", "post1", "bukrs", "erdat", "_source", "_imported_at")


def public_projection(spark: SparkSession, base: str) -> DataFrame:
    """The consumer view of the live journal."""
    return _public(read_table(spark, base, "journal_live"))


def delta_filter(spark: SparkSession, base: str, watermark: str | None = DEFAULT_WATERMARK,
                 column: str | None = "cpudt") -> DataFrame:
    """Delivered rows whose delta column is on or after the watermark's day (text compare)."""
    return delta_extract(spark, base, watermark, column)


def delta_via_header(spark: SparkSession, base: str, watermark: str | None = DEFAULT_WATERMARK) -> DataFrame:
    """Undated lines whose document header changed on or after the watermark day."""
    raw = read_table(spark, base, "journal_extract")
    doc = ["rclnt", "rbukrs", "gjahr", "belnr"]
    headers = raw.groupBy(*doc).agg(F.max("cpudt").alias("_hdr"))
    cut = delta_cut(watermark)
    if cut is not None:
        headers = headers.where(F.col("_hdr") >= F.lit(cut))
    lines = raw.where(F.col("cpudt").isNull())
    out = lines.join(headers.select(*doc), doc, "left_semi")
    return out.select("batch_no", *KEYS, "racct", "rcntr", "ps_posid", "hsl", "rhcur", "budat", "usnam", "sgtxt")


def delta_miss_audit(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows a daily delta load misses: delta date before the previous load's day.

    Arrival days are few (one per calendar day), so the day-to-watermark map is a small
    aggregate; it is joined back without a hint, and adaptive execution broadcasts it.
    """
    raw = read_table(spark, base, "journal_extract").withColumn("arrival_day", F.to_date("extracted_at"))
    days = raw.select("arrival_day").distinct()
    prev = days.withColumn("watermark", F.lag("arrival_day").over(Window.orderBy("arrival_day")))
    j = raw.join(prev, "arrival_day").where(F.col("watermark").isNotNull())
    cp = yyyymmdd_date("cpudt")
    missed = j.where(cp.isNull() | (cp < F.col("watermark")))
    return missed.select(
        "batch_no", *KEYS, "cpudt", "arrival_day",
        F.datediff(F.col("watermark"), cp).cast("int").alias("days_late"),
    )


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Each key's delivered rows from its latest batch (explicit last-wins)."""
    return keyops.latest_rows_per_key(read_table(spark, base, "journal_extract"), KEYS, "batch_no")


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key groups delivered more than once in the whole load; any group fails the load."""
    return keyops.duplicate_keys(read_table(spark, base, "journal_extract"), KEYS)


def duplicate_column_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per duplicate key group, the columns whose values disagree, plus totals."""
    groups = keyops.duplicate_column_diff_groups(read_table(spark, base, "journal_extract"), KEYS)
    groups = write_table(groups, f"{new_run_dir(spark, 'duplicate_column_diff')}/groups")
    t = groups.agg(F.count(F.lit(1)), F.sum("rows")).collect()[0]
    return groups.select("label", "rows", "differing",
                         F.lit(int(t[0])).cast("bigint").alias("total_groups"),
                         F.lit(int(t[1] or 0)).cast("bigint").alias("total_rows"))


def whitespace_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Normalised keys that more than one distinct raw key reaches, over both feeds."""
    j = read_table(spark, base, "journal_extract").select(*[F.col(k).cast("string").alias(k) for k in KEYS])
    lg = read_table(spark, base, "legacy_extract").select(*[F.col(k).cast("string").alias(k) for k in KEYS])
    return keyops.whitespace_key_collisions(j.unionByName(lg), KEYS)


def lookup_by_key(spark: SparkSession, base: str) -> DataFrame:
    """All delivered rows and the stored row for the keys of unlabelled stored rows."""
    live = read_table(spark, base, "journal_live")
    raw = read_table(spark, base, "journal_extract")
    wanted = live.where(F.col("_source").isNull()).select(*KEYS).distinct()
    inc = keyops.semi_join_keys(raw, wanted, KEYS).select(
        F.lit("incoming").alias("side"), *KEYS, "hsl", "batch_no")
    sto = keyops.semi_join_keys(live, wanted, KEYS).select(
        F.lit("stored").alias("side"), *KEYS, decimal_text("hsl").alias("hsl"), F.lit(None).cast("bigint").alias("batch_no"))
    return inc.unionByName(sto)


def source_mix_after_delta(spark: SparkSession, base: str) -> DataFrame:
    """Journal lines and value per source and company code after the default delta load."""
    merged = merged_journal(spark, base, watermark=DEFAULT_WATERMARK)
    return merged.groupBy("_source", "rbukrs").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("hsl").cast("decimal(38,2)").alias("total_hsl"),
        F.max("_imported_at").alias("last_import"),
    )


def value_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Money per company code, year and currency before and after a full load."""
    before = read_table(spark, base, "journal_live").select("rbukrs", "gjahr", "rhcur", "hsl", F.lit(0).alias("_side"))
    after = merged_journal(spark, base).select("rbukrs", "gjahr", "rhcur", "hsl", F.lit(1).alias("_side"))
    u = before.unionByName(after)
    zero = F.lit(0).cast("decimal(38,2)")
    g = u.groupBy("rbukrs", "gjahr", "rhcur").agg(
        F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("hsl"))).cast("decimal(38,2)"), zero).alias("before_amount"),
        F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("hsl"))).cast("decimal(38,2)"), zero).alias("after_amount"),
        F.count_if(F.col("_side") == 0).alias("before_lines"),
        F.count_if(F.col("_side") == 1).alias("after_lines"),
    )
    return g.select("rbukrs", "gjahr", "rhcur", "before_amount", "after_amount",
                    (F.col("after_amount") - F.col("before_amount")).cast("decimal(38,2)").alias("difference"),
                    "before_lines", "after_lines")


def release_row_diff(spark: SparkSession, base: str) -> DataFrame:
    """Keys added, removed or changed between the live table and a fully merged one."""
    old = read_table(spark, base, "journal_live")
    new = merged_journal(spark, base)
    nonkey = [c for c in old.columns if c not in KEYS]
    o = old.select(*KEYS, *[F.col(c).alias(f"_o_{c}") for c in nonkey], F.lit(True).alias("_o"))
    n = new.select(*KEYS, *[F.col(c).alias(f"_n_{c}") for c in nonkey], F.lit(True).alias("_n"))
    j = o.join(n, KEYS, "full_outer")
    names = F.concat_ws(",", *[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in sorted(nonkey)])
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(names != "", F.lit("changed"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEYS, "change", F.when(F.col("change") == "changed", names).alias("columns"))


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct business keys per company code (HyperLogLog), to size merges."""
    raw = read_table(spark, base, "journal_extract")
    return raw.groupBy("rbukrs").agg(
        F.approx_count_distinct(F.struct("rclnt", "gjahr", "belnr", "docln"), rsd).cast("bigint").alias("est_keys"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_top_cost_centres(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Cost centres carrying more than ``share`` of the delivered lines, with their counts.

    The counts are exact: a grouped count combines map-side, so even a cost centre holding a
    third of all rows costs one partial row per task.
    """
    raw = read_table(spark, base, "journal_extract")
    n = raw.count()
    counts = raw.groupBy("rcntr").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") > F.lit(share * n))


def replay_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day, the delivered rows that day's load keeps: one per key, typed."""
    raw = read_table(spark, base, "journal_extract").withColumn("_day", F.to_date("extracted_at"))
    typed = type_rows(raw, declared_columns(spark, base), KEYS,
                      target_schema=read_table(spark, base, "journal_live").schema)
    ok = valid_rows(typed).select("_day", "batch_no", *KEYS, *BUSINESS)
    per_day = keyops.reduce_per_key(ok, ["_day", *KEYS], "batch_no", compare=BUSINESS)
    return per_day.select(F.col("_day").alias("day"), *KEYS, *BUSINESS)


def daily_replay(spark: SparkSession, base: str) -> DataFrame:
    """A year of daily deliveries applied in order onto the live table, with per-day counters.

    Instead of one merge per day, each key's kept rows are ordered by day: a key's first day
    inserts it unless the live table holds it, every later day updates it, and each row moves
    the table's amount by its value minus the value it replaces. The window runs per key over
    at most one row per arrival day. Each day's release is a change set
    of its own per day, with each day's watermark; the state after day d is the live table merged with the
    latest change per key up to d (see :func:`replay_state`).
    """
    changes = replay_changes(spark, base)
    live = read_table(spark, base, "journal_live")
    run = new_run_dir(spark, "daily_replay")
    # a file per day, and a large day dealt to several tasks
    changes.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    days = read_table(spark, base, "journal_extract").select(F.to_date("extracted_at").alias("day")).distinct()
    days.select("day", F.date_format("day", "yyyy-MM-dd'T'02:00:00").alias("watermark")) \
        .write.mode("overwrite").parquet(f"{run}/watermarks")
    stored = live.select(*KEYS, F.col("hsl").alias("_live_hsl"), F.lit(True).alias("_in_live"))
    j = changes.select("day", *KEYS, "hsl").join(stored, KEYS, "left")
    w = Window.partitionBy(*KEYS).orderBy("day")
    j = j.withColumn("_prev", F.lag("hsl").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    before = F.when(F.col("_first"), F.when(F.col("_in_live").isNotNull(), F.col("_live_hsl"))).otherwise(F.col("_prev"))
    zero = F.lit(0).cast("decimal(23,2)")
    j = j.withColumn("_delta", F.coalesce(F.col("hsl"), zero) - F.coalesce(before, zero))
    per_day = j.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("_first") & F.col("_in_live").isNull()).alias("inserted"),
        F.sum("_delta").alias("_delta"),
    )
    # a day whose rows all fail has a release too, without changes
    per_day = days.join(per_day, "day", "left").na.fill(0, ["fetched", "inserted"]).withColumn(
        "_delta", F.coalesce(F.col("_delta"), zero))
    base_counts = live.agg(F.count(F.lit(1)).alias("n"), F.sum("hsl").alias("amt")).collect()[0]
    n0 = int(base_counts["n"])
    a0 = base_counts["amt"] or 0
    # One row per arrival day: the running totals span a list bounded by the calendar.
    run_w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = per_day.select(
        "day", "fetched", "inserted",
        (F.col("fetched") - F.col("inserted")).alias("updated"),
        (F.lit(n0) + F.sum("inserted").over(run_w)).cast("bigint").alias("table_rows"),
        (F.lit(a0).cast("decimal(38,2)") + F.sum("_delta").over(run_w)).cast("decimal(38,2)").alias("amount"),
    )
    return write_table(out, f"{run}/day_counters")


def journal_as_of(spark: SparkSession, base: str, day: str = "2024-06-30") -> DataFrame:
    """The journal as it stood after the daily loads of every arrival day up to ``day``.

    Each key takes its row from the latest arrival day up to ``day`` that delivered it (stamped
    at 02:00 of that day), else keeps its live row.
    """
    return replay_state(spark, base, replay_changes(spark, base), day)


def replay_state(spark: SparkSession, base: str, changes: DataFrame, day: str,
                 load_time_of_day: str = "02:00:00") -> DataFrame:
    """The journal after replaying every day up to ``day`` from a replay change log."""
    upto = changes.where(F.col("day") <= F.to_date(F.lit(day)))
    latest = upto.groupBy(*KEYS).agg(F.max(F.struct("day", *BUSINESS)).alias("_m")).select(
        *KEYS, "_m.*")
    inc = latest.withColumn("_source", F.lit("primary")).withColumn(
        "_imported_at", F.concat(F.col("day").cast("string"), F.lit(" " + load_time_of_day)).cast("timestamp_ntz")).drop("day")
    return mergeops.upsert(read_table(spark, base, "journal_live"), inc, KEYS).drop(mergeops.ACTION)
