"""Provider feed jobs: pages, status reports, audits and table discovery.

``page_bodies`` holds raw page responses of master tables, ``status_reports`` every poll of
the provider's extraction report, ``table_registry`` the configured tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_finish_placeholder, normalize_timestamp, ntz
from tidemark.operators import catalog as cat
from tidemark.operators.lineage import stamp_lineage
from tidemark.operators.merge import insert_missing
from tidemark.operators.typing import DeclaredColumn, type_rows, valid_rows, violation_rows
from tidemark.session import new_run_dir
from tidemark.sources import pages as pg
from tidemark.sources import status as st
from tidemark.sources.tables import read_table, write_table

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_bodies")


def _reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "status_reports")


def unnest_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per delivered record of every page, plus one row per error page."""
    return pg.unnest_pages(_pages(spark, base))


def _latest_columns(spark: SparkSession, base: str, table: str) -> list[DeclaredColumn]:
    defs = read_table(spark, base, "table_definitions").where(F.col("table_name") == table)
    rows = cat.map_types(cat.latest_per_table(defs, only_with_columns=True)).select(
        "ordinal", "column_name", "target_type").collect()
    return [DeclaredColumn(r.column_name.lower(), r.target_type) for r in sorted(rows, key=lambda r: r.ordinal)]


def conformed_records(spark: SparkSession, base: str, table: str = "CCMS") -> DataFrame:
    cols = [c.name for c in _latest_columns(spark, base, table)]
    return pg.conform_pages(_pages(spark, base).where(F.col("table_name") == table), cols)


def conform_columns(spark: SparkSession, base: str, table: str = "CCMS") -> DataFrame:
    """Cost-centre records conformed to the latest definition's columns, ignoring case."""
    return conformed_records(spark, base, table)


def typed_table_sink(spark: SparkSession, base: str, table: str = "CCMS",
                     load_time: str = DEFAULT_LOAD_TIME, target: str | None = None) -> DataFrame:
    """Cost-centre pages written to a typed stored table with lineage; returns the table.

    The table is created with the typed schema when absent; a later write with the same
    columns appends. Records with a typing violation go to a violations table instead.
    """
    declared = _latest_columns(spark, base, table)
    run = target or new_run_dir(spark, "typed_table_sink")
    # Conformed records are written once; typing and both outputs read them back.
    conf = write_table(conformed_records(spark, base, table), f"{run}/conformed")
    typed = type_rows(conf, declared, keys=[])
    write_table(violation_rows(typed, ["page_id", "position"]), f"{run}/violations")
    cols = [c.name for c in declared]
    rows = stamp_lineage(valid_rows(typed).select(*cols), "primary", load_time)
    rows.write.mode("append").parquet(f"{run}/{table.lower()}")
    return spark.read.parquet(f"{run}/{table.lower()}")


def page_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Per full read: rows received against the announced count, and page-number gaps."""
    return pg.page_count_check(_pages(spark, base))


def _latest_report(spark: SparkSession, base: str) -> DataFrame:
    r = _reports(spark, base).where((F.col("http_status") == 200) & F.try_parse_json("body").isNotNull())
    top = r.agg(F.max(F.struct("polled_at", "poll_id")).alias("m"))
    return r.join(top.select(F.col("m.poll_id").alias("poll_id")), "poll_id", "left_semi")


def page_request_plan(spark: SparkSession, base: str, page_size: int = 99) -> DataFrame:
    """Offset page requests per table from the latest usable status report's counts."""
    e = st.flatten_status(_latest_report(spark, base))
    return pg.request_plan(e, page_size)


def _scan(spark: SparkSession, base: str, table: str, dialect: str, since: str | None) -> DataFrame:
    """All records of a table's latest complete read in ``dialect``, typed to its definition.

    ``complete`` is false where no read is complete and the latest one stands in for it;
    ``violations`` tells which values of a record didn't fit their types (they are NULL). With
    ``since``, only records whose delta column (from the registry) is on or after that day are
    kept, and those whose delta value can't be read.
    """
    p = _pages(spark, base).where((F.col("table_name") == table) & (F.col("dialect") == dialect))
    reads = pg.page_count_check(p).agg(F.max(F.struct("complete", "fetch_id")).alias("best"))
    best = reads.select("best.*")  # one row
    declared = _latest_columns(spark, base, table)
    place = ("fetch_id", "page_id", "position")
    typed = type_rows(pg.conform_pages(p.join(best, "fetch_id"), [c.name for c in declared], carry=place), declared, keys=[])
    if since is not None:
        reg = read_table(spark, base, "table_registry").where(F.col("table_name") == table).select("delta").collect()
        delta = reg[0].delta.lower() if reg and reg[0].delta else None
        if delta and delta in typed.columns:
            day = F.to_date(F.lit(since.replace("-", "")[:8]), "yyyyMMdd")
            unreadable = F.coalesce(F.exists("_violations", lambda v: v["column_name"] == delta), F.lit(False))
            typed = typed.where((F.to_date(delta) >= day) | unreadable)
    return typed.join(F.broadcast(best), "fetch_id").select(
        "page_id", "position", *[c.name for c in declared], "complete", F.array_compact("_violations").alias("violations"))


def paged_scan_offset(spark: SparkSession, base: str, table: str = "CCMS", since: str | None = None) -> DataFrame:
    """One provider table read through the offset-paged API, as typed records."""
    return _scan(spark, base, table, "offset", since)


def paged_scan_ordered(spark: SparkSession, base: str, table: str = "WBSE", since: str | None = None) -> DataFrame:
    """One provider table read through the key-ordered limit/offset API, as typed records."""
    return _scan(spark, base, table, "ordered", since)


def flatten_status(spark: SparkSession, base: str) -> DataFrame:
    """One row per polled report and table, with defaults for missing fields."""
    return st.flatten_status(_reports(spark, base))


def normalize_finish_times(spark: SparkSession, base: str) -> DataFrame:
    """Every report's finish time as UTC seconds ``yyyy-MM-ddTHH:mm:ss``."""
    r = _reports(spark, base).withColumn("_v", st.body_variant())
    r = r.where(st.is_object(F.col("_v")) & st.has_member(F.col("_v"), "finish"))
    raw = st.member_text(F.col("_v"), "finish")
    return r.select("poll_id", raw.alias("finish_raw"), normalize_timestamp(raw).alias("finish_norm"))


def audit_feeds(spark: SparkSession, base: str, watermark: str | None = None) -> DataFrame:
    """For every successful report and enabled primary table: load mode or blocking problem.

    The enabled tables form one small array (the registry is a fixed-size control table)
    attached to every report and exploded there, so reports are never shuffled against it.
    """
    reports = _reports(spark, base).where((F.col("http_status") == 200) & F.try_parse_json("body").isNotNull())
    reg = read_table(spark, base, "table_registry").where(F.col("enabled") & F.col("feed").isin("primary", "both"))
    tables = reg.agg(F.collect_list(F.struct("table_name", "delta", "setup_status")).alias("_tables"))
    pairs = reports.select("poll_id", "body").crossJoin(F.broadcast(tables)).select(
        "poll_id", F.explode("_tables").alias("_t")).select("poll_id", "_t.*")
    found = st.flatten_status(reports).select("poll_id", "table_name", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    j = pairs.join(found, ["poll_id", "table_name"], "left")
    problem = (
        F.when(F.col("_found").isNull(), F.lit("absent"))
        .when(F.col("_status") != "OK", F.lit("not_ok"))
        .when(F.col("setup_status").isin("pending", "blocked"), F.col("setup_status"))
    )
    has_delta = F.col("delta").isNotNull() & (F.col("delta") != "")
    mode = F.when(has_delta & F.lit(watermark is not None), F.lit("delta")).otherwise(F.lit("full"))
    j = j.select("poll_id", "table_name", mode.alias("mode"), problem.alias("problem"))
    ok = j.groupBy("poll_id").agg(F.bool_and(F.col("problem").isNull()).alias("run_ok"))
    return j.join(ok, "poll_id")


def _candidates(spark: SparkSession, base: str) -> DataFrame:
    reports = _reports(spark, base).where(F.col("http_status") == 200)
    e = st.entries(reports, trim_names=True)
    return e.groupBy("table_name").agg(F.min("polled_at").alias("first_seen"),
                                       F.countDistinct("poll_id").alias("reports"))


def discover_tables(spark: SparkSession, base: str, wanted: list[str] | None = None) -> DataFrame:
    """Table names the provider reports that the registry lacks, sorted."""
    reg = read_table(spark, base, "table_registry").select("table_name")
    c = _candidates(spark, base).join(reg, "table_name", "left_anti")
    if wanted is not None:
        c = c.where(F.col("table_name").isin([w.strip().upper() for w in wanted]))
    return c.orderBy("table_name")


def registered(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    reg = read_table(spark, base, "table_registry")
    new = _candidates(spark, base).select(
        "table_name",
        F.lit("primary").alias("feed"),
        F.lit(False).alias("enabled"),
        *[F.lit(None).cast("string").alias(c) for c in ("primary_key", "delta", "fingerprint_api", "fingerprint_local")],
        F.lit("pending").alias("setup_status"),
        F.lit(None).cast("string").alias("ecc_query"),
        ntz(load_time).alias("updated_at"),
    )
    return insert_missing(reg, new, ["table_name"])


def discover_and_register(spark: SparkSession, base: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The registry with every newly reported table added, disabled; written back."""
    return write_table(registered(spark, base, load_time), f"{new_run_dir(spark, 'discover_and_register')}/table_registry")


def status_changes_of(polls: DataFrame) -> DataFrame:
    """First poll and every poll whose content differs from the endpoint's previous one.

    The previous poll is found within (endpoint, day) windows, so an endpoint with many polls
    is spread over one task per day; the first poll of a day compares with the last content
    of the endpoint's latest earlier day, taken from a per-(endpoint, day) aggregate whose
    window spans days, not polls.
    """
    r = st.readable_polls(polls).withColumn("_day", F.to_date("polled_at"))
    in_day = Window.partitionBy("endpoint", "_day").orderBy("polled_at", "poll_id")
    r = r.withColumn("_prev", F.lag("content").over(in_day))
    days = r.groupBy("endpoint", "_day").agg(F.max_by("content", F.struct("polled_at", "poll_id")).alias("_last"))
    days = days.withColumn("_prev_day", F.lag("_last").over(Window.partitionBy("endpoint").orderBy("_day")))
    r = r.join(days.select("endpoint", "_day", "_prev_day"), ["endpoint", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return r.where(prev.isNull() | (prev != F.col("content"))).select(
        "endpoint", "poll_id", "polled_at", F.sha2(F.col("content"), 256).alias("content_hash"))


def report_gate_of(polls: DataFrame, force: bool = False) -> DataFrame:
    """Per poll: ``load`` or ``wait``, and the stored finish before the decision.

    Without ``force`` the stored value only grows: it is the greatest normalised real finish of
    the endpoint's earlier polls. With ``force`` it is the latest one. Both are computed within
    (endpoint, day) windows and carried across days by a per-(endpoint, day) aggregate, so no
    task holds all polls of one endpoint.
    """
    v = st.body_variant()
    p = polls.withColumn("_v", v).withColumn("finish", st.member_text(F.col("_v"), "finish"))
    readable = (F.col("http_status") == 200) & F.col("_v").isNotNull()
    present = F.col("finish").isNotNull() & (F.col("finish") != "")
    real = readable & present & ~is_finish_placeholder(F.col("finish"))
    p = p.withColumn("_real", F.when(real, normalize_timestamp(F.col("finish")))).withColumn("_day", F.to_date("polled_at"))
    before = Window.partitionBy("endpoint", "_day").orderBy("polled_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("endpoint").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    if force:
        p = p.withColumn("_in_day", F.last("_real", ignorenulls=True).over(before))
        days = p.groupBy("endpoint", "_day").agg(
            F.max_by("_real", F.when(F.col("_real").isNotNull(), F.struct("polled_at", "poll_id"))).alias("_d"))
        days = days.withColumn("_carried", F.last("_d", ignorenulls=True).over(earlier_days))
        stored = F.coalesce(F.col("_in_day"), F.col("_carried"))
    else:
        p = p.withColumn("_in_day", F.max("_real").over(before))
        days = p.groupBy("endpoint", "_day").agg(F.max("_real").alias("_d"))
        days = days.withColumn("_carried", F.max("_d").over(earlier_days))
        stored = F.greatest(F.col("_in_day"), F.col("_carried"))
    p = p.join(days.select("endpoint", "_day", "_carried"), ["endpoint", "_day"]).withColumn("stored_before", stored)
    decision = (
        F.when(~readable | ~present, F.lit("wait"))
        .when(F.lit(force), F.lit("load"))
        .when(is_finish_placeholder(F.col("finish")), F.lit("load"))
        .when(F.col("stored_before").isNull(), F.lit("load"))
        .when(F.col("_real") > F.col("stored_before"), F.lit("load"))
        .otherwise(F.lit("wait"))
    )
    return p.select("poll_id", "endpoint", "polled_at", decision.alias("decision"), "stored_before")


def feed_health_of(polls: DataFrame) -> DataFrame:
    """Per endpoint and day: polls, failures, unreadable bodies, distinct reports, changes."""
    p = polls.withColumn("day", F.to_date("polled_at")).withColumn("_c", F.to_json(F.try_parse_json("body")))
    ok200 = F.col("http_status") == 200
    g = p.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~ok200).alias("failed"),
        F.count_if(ok200 & F.col("_c").isNull()).alias("unreadable"),
        F.countDistinct(F.when(ok200, F.col("_c"))).alias("distinct_reports"),
    )
    ch = status_changes_of(polls).groupBy("endpoint", F.to_date("polled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"))
    return g.join(ch, ["endpoint", "day"], "left").select(
        "endpoint", "day", "polls", "failed", "unreadable", "distinct_reports",
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"))
