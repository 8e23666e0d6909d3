"""Paged API responses as rows.

The provider serves a table as pages. In the ``offset`` dialect a body is
``{"data": {"row": [...], "count": N, "top": 99}}``, where ``row`` may be a list, a single
object or absent; in the ``ordered`` dialect a body is a bare JSON array. A page body is parsed
once, in Python, so that numbers stay the text they were delivered as.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.json_text import field_text, parsed, written


def read_page(status: int | None, dialect: str | None, body: str | None) -> tuple[list | None, int | None, str | None]:
    """A page's records, the number of rows it announces, and why it can't be used."""
    if status != 200:
        return None, None, f"http status {status}"
    if body is None:
        return None, None, "empty body"
    is_json, value = parsed(body)
    if not is_json:
        return None, None, "body is not JSON"
    if dialect == "ordered":
        return (value, None, None) if isinstance(value, list) else (None, None, "body is not a JSON array")
    data = value.get("data") if isinstance(value, dict) else None
    if not isinstance(data, dict):
        return None, None, "body has no data object"
    rows, count = data.get("row"), str(data.get("count"))
    announced = int(count) if count.lstrip("-").isdigit() and len(count) < 19 else None
    return ([] if rows is None else rows if isinstance(rows, list) else [rows]), announced, None


def parsed_pages(pages: DataFrame, form: Callable[[Any], Any] = written, kind: str = "string") -> DataFrame:
    """Pages with ``_records`` (array of what ``form`` makes of each, NULL for error pages), ``_announced`` and ``_error``.

    A page holds many records, so pages go to Python row by row: an Arrow batch would hold thousands
    of them at once. Filters on the outcome stay behind the parsing, which they would else repeat.
    """
    def outcome(status: int | None, dialect: str | None, body: str | None) -> tuple[list | None, int | None, str | None]:
        records, announced, error = read_page(status, dialect, body)
        return None if records is None else [form(r) for r in records], announced, error

    result = f"struct<records:array<{kind}>,announced:long,error:string>"
    page = F.udf(outcome, result, useArrow=False).asNondeterministic()("http_status", "dialect", "body")
    return (pages.withColumn("_page", page).withColumns(
        {"_records": F.col("_page.records"), "_announced": F.col("_page.announced"), "_error": F.col("_page.error")})
        .drop("_page", "body"))


def delivered_records(pages: DataFrame, sort: bool = False) -> DataFrame:
    """One row per delivered record, with its fields as delivered or sorted, plus one row per unusable page."""
    p = parsed_pages(pages, partial(written, sort=sort))
    return p.select("page_id", "fetch_id", "table_name", F.posexplode_outer("_records").alias("position", "record"),
                    F.col("_error").alias("error"), F.col("_records").isNull().alias("_unusable")).where(
        F.col("position").isNotNull() | F.col("_unusable")).drop("_unusable")


def unnest_pages(pages: DataFrame) -> DataFrame:
    """One row per delivered record, plus one error row per unusable page.

    ``position`` is the record's 0-based place in its page (arrival order); ``record`` is the
    record as JSON with keys sorted and numbers kept digit for digit.
    """
    return delivered_records(pages, sort=True)


def _field_texts(record: Any, wanted: list[str]) -> list[str | None]:
    """The texts of a parsed record's ``wanted`` fields, whose names are in lower case."""
    fields = {k.lower(): v for k, v in record.items()} if isinstance(record, dict) else {}
    return [field_text(fields.get(c)) for c in wanted]


def conform_records(records: DataFrame, columns: list[str], carry: tuple[str, ...] = ("page_id", "position")) -> DataFrame:
    """Record fields matched to target ``columns`` ignoring case; missing fields are NULL.

    Matching is per record: its field names are lower-cased once, and each column is looked up
    once. Of two fields that match one column the one delivered later counts. A record that is
    not an object gives all NULL. ``carry`` names the columns that go along.
    """
    wanted = [c.lower() for c in columns]

    def conform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_field_texts(parsed(text)[1], wanted) for text in texts.to_pylist()], pa.list_(pa.string()))

    matched = records.select(*carry, F.arrow_udf(conform, "array<string>")("record").alias("_values"))
    return matched.select(*carry, *[F.col("_values")[i].alias(c) for i, c in enumerate(columns)])


def conform_pages(pages: DataFrame, columns: list[str], carry: tuple[str, ...] = ("page_id", "position")) -> DataFrame:
    """The records of all usable pages, matched to ``columns`` as :func:`conform_records` does.

    Fields are taken while a page is parsed, so its records aren't written as JSON and parsed again.
    """
    p = parsed_pages(pages, partial(_field_texts, wanted=[c.lower() for c in columns]), "array<string>")
    matched = p.select(*[c for c in carry if c != "position"], F.posexplode("_records").alias("position", "_values"))
    return matched.select(*carry, *[F.col("_values")[i].alias(c) for i, c in enumerate(columns)])


def page_count_check(pages: DataFrame) -> DataFrame:
    """Per fetch: pages, records received, announced count, error pages and completeness."""
    p = parsed_pages(pages, lambda record: None)  # only the number of records is needed
    g = p.groupBy("fetch_id").agg(
        F.first("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.size("_records")), F.lit(0)).cast("bigint").alias("rows_received"),
        F.max("_announced").alias("announced"),
        F.count_if(F.col("_records").isNull()).alias("error_pages"),
        F.min("page_no").alias("_min"), F.max("page_no").alias("_max"),
        F.countDistinct("page_no").alias("_distinct"),
    )
    complete = (
        (F.col("error_pages") == 0)
        & (F.col("_min") == 0)
        & (F.col("_max") == F.col("pages") - 1)
        & (F.col("_distinct") == F.col("pages"))
        & (F.col("announced").isNull() | (F.col("announced") == F.col("rows_received")))
    )
    return g.select("fetch_id", "table_name", "pages", "rows_received", "announced", "error_pages",
                    complete.alias("complete"))


def request_plan(entries: DataFrame, page_size: int = 99, pages_together: int = 10_000) -> DataFrame:
    """Offset requests 0, top, 2*top, ... below each table's count (one request when 0).

    Tables are first cut into runs of ``pages_together`` pages, then into pages, so no row ever
    holds all offsets of a large table.
    """
    last = F.floor(F.greatest(F.col("count") - 1, F.lit(0)) / page_size).cast("bigint")
    runs = entries.select("table_name", "count", last.alias("_last"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(pages_together).cast("bigint"))).alias("_first"))
    until = F.least(F.col("_last"), F.col("_first") + F.lit(pages_together - 1))
    e = runs.select("table_name", "count", F.explode(F.sequence("_first", until)).alias("page_no"))
    offset = (F.col("page_no") * page_size).cast("bigint")
    return e.select(
        "table_name", F.col("page_no").cast("int").alias("page_no"), offset.alias("request_offset"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.greatest(F.least(F.lit(page_size).cast("bigint"), F.col("count") - offset), F.lit(0)).cast("bigint").alias("expected_rows"),
    )
