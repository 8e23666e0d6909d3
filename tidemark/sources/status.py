"""Status reports of the provider's daily extraction.

A report body is ``{"start", "finish", "status": [{"name", "status", "mode", "count",
"row_size", "finish"}, ...]}``. Bodies are parsed as VARIANT; key order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import canonical_json, is_finish_placeholder, normalize_timestamp

#: What :func:`report_fact` gives for polls without a report.
FAILED, UNREADABLE = "failed", "unreadable"


def body_variant(col: str = "body") -> Column:
    return F.try_parse_json(F.col(col))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def member_text(v: Column, name: str) -> Column:
    """A top-level member as text (NULL when missing or JSON null)."""
    x = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x)))


def has_member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant").isNotNull()


def entries(reports: DataFrame, trim_names: bool = False) -> DataFrame:
    """Every usable entry of every report: object entries with a non-empty name.

    Columns: the report's columns except ``body``, ``pos``, ``table_name`` (upper-cased,
    trimmed only with ``trim_names``), status, mode, count, row_size, finish, and the report's own
    ``report_start`` and ``report_finish``, taken out first so that no entry carries the whole report.
    """
    v = body_variant()
    r = reports.withColumn("_v", v).withColumn("_list", F.try_variant_get(F.col("_v"), "$.status", "array<variant>"))
    r = r.where(F.col("_list").isNotNull() & is_object(F.col("_v"))).withColumns(
        {"report_start": member_text(F.col("_v"), "start"), "report_finish": member_text(F.col("_v"), "finish")})
    keep = [c for c in reports.columns if c != "body"]
    e = r.select(*keep, "report_start", "report_finish", F.posexplode("_list").alias("pos", "_e"))
    name = F.try_variant_get(F.col("_e"), "$.name", "string")
    if trim_names:
        name = F.regexp_replace(name, r"^\s+|\s+$", "")
    e = e.where(is_object(F.col("_e")) & name.isNotNull() & (name != ""))
    return e.select(
        *keep, "report_start", "report_finish", "pos",
        F.upper(name).alias("table_name"),
        F.coalesce(F.try_variant_get(F.col("_e"), "$.status", "string"), F.lit("UNKNOWN")).alias("status"),
        F.coalesce(F.try_variant_get(F.col("_e"), "$.mode", "string"), F.lit("UNKNOWN")).alias("mode"),
        F.coalesce(F.try_variant_get(F.col("_e"), "$.count", "bigint"), F.lit(0).cast("bigint")).alias("count"),
        F.coalesce(F.try_variant_get(F.col("_e"), "$.row_size", "bigint"), F.lit(0).cast("bigint")).alias("row_size"),
        member_text(F.col("_e"), "finish").alias("finish"),
    )


def flatten_status(reports: DataFrame) -> DataFrame:
    """One row per report and table; a name repeated within a report keeps its last entry."""
    e = entries(reports)
    last = e.groupBy("poll_id", "table_name").agg(
        F.max_by(F.struct("endpoint", "status", "mode", "count", "row_size", "finish",
                          "report_start", "report_finish"), F.col("pos")).alias("_m"))
    return last.select("poll_id", "_m.endpoint", "table_name", "_m.status", "_m.mode", "_m.count",
                       "_m.row_size", "_m.finish", "_m.report_start", "_m.report_finish")


def readable_polls(reports: DataFrame) -> DataFrame:
    """Polls answered 200 whose body is JSON, with ``content`` (canonical JSON) added."""
    return reports.where(F.col("http_status") == 200).withColumn("content", canonical_json("body")).where(
        F.col("content").isNotNull())


def report_fact() -> Column:
    """What a poll says about its endpoint: the hash of its report's content, else FAILED or UNREADABLE."""
    content = canonical_json("body")
    return F.when(F.col("http_status") != 200, FAILED).when(
        F.col("http_status") == 200, F.coalesce(F.sha2(content, 256), F.lit(UNREADABLE)))


def finish_fact() -> Column:
    """A poll's normalised finish time; blank where it stands for "no time", NULL where the poll has none."""
    finish = member_text(body_variant(), "finish")
    return F.when((F.col("http_status") == 200) & (finish != ""), F.when(
        is_finish_placeholder(finish), F.lit("")).otherwise(normalize_timestamp(finish)))
