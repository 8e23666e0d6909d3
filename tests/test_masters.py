"""Loads of master tables from API reads, and the nightly run over all tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import feeds, journal, masters
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore

OPEN, LOAD = dt.datetime(9999, 12, 31), dt.datetime(2025, 1, 1)


@pytest.fixture
def pages(spark, data_dir):
    """Made-up page responses: (fetch, page number, hour of the fetch, table, records, announced count or None for ordered pages)."""
    schema = spark.read.parquet(f"{data_dir}/sf0.001/page_bodies.parquet").schema

    def build(*reads: tuple):
        rows = []
        for fetch, number, hour, table, records, count in reads:
            body = json.dumps(records if count is None else {"data": {"row": records, "count": count, "top": 99}})
            given = {"page_id": fetch * 10 + number, "fetch_id": fetch, "table_name": table, "dialect": "ordered" if count is None else "offset",
                     "page_no": number, "http_status": 200, "fetched_at": dt.datetime(2024, 5, 1, hour), "body": body, "request_offset": 0, "page_size": 99}
            rows.append([given.get(f.name) for f in schema])
        return spark.createDataFrame(rows, schema)

    return build


def _centre(number: str, **more: str | None) -> dict:
    return {"MANDT": "100", "kokrs": "1000", "KOSTL": number, "DATBI": "99991231", **more}


def _stored(spark, base: str, *rows: tuple) -> object:
    schema = spark.read.parquet(f"{base}/cost_centres.parquet").schema
    given = [{"mandt": "100", "kokrs": "1000", "kostl": k, "datbi": OPEN, "ktext": text, "verak": "old", "_source": source} for k, text, source in rows]
    return spark.createDataFrame([[g.get(f.name) for f in schema] for g in given], schema)


def test_cost_centres_come_from_the_newest_complete_read(spark, data_dir, tables, pages):
    base = tables("cost_centres", _stored(spark, f"{data_dir}/sf0.001", ("A", "a", "legacy"), ("B", "b", None), ("Z", "z", "primary")))
    tables("page_bodies", pages(
        (1, 0, 8, "CCMS", [_centre("OLD")], 1),
        (2, 0, 9, "CCMS", [_centre("A", ktext="new \ud83d", DATAB="20240101"), _centre("B"), _centre("C", ktext="c"), _centre("C", ktext="c")], 7),
        (2, 1, 10, "CCMS", [_centre("D", ktext="1"), _centre("D", ktext="2"), _centre("E", DATAB="20241399")], 7),
        (3, 0, 11, "CCMS", [_centre("LATE")], 2)))
    got = {r.kostl: r for r in masters.load_cost_centres(spark, base).collect()}
    assert set(got) == {"A", "B", "C", "Z"}
    assert (got["A"].ktext, got["A"]._source, got["A"].datab, got["A"].verak) == ("new \\ud83d", "legacy", dt.datetime(2024, 1, 1), None)
    assert (got["B"].ktext, got["B"]._source, got["B"]._imported_at) == (None, None, LOAD)
    assert (got["C"].ktext, got["C"]._source) == ("c", "primary")
    assert (got["Z"].ktext, got["Z"]._imported_at) == ("z", None)
    assert "\\ud83d" in feeds.unnest_pages(spark, base).where("record like '%new%'").first().record


def test_without_a_complete_read_nothing_is_loaded_or_called_deleted(spark, data_dir, tables, pages):
    base = tables("cost_centres", _stored(spark, f"{data_dir}/sf0.001", ("A", "a", "primary")))
    tables("page_bodies", pages((1, 0, 8, "CCMS", [_centre("B")], 2), (2, 1, 8, "CCMS", [_centre("B")], 1)))
    assert [tuple(r) for r in masters.load_cost_centres(spark, base).collect()] == [tuple(r) for r in spark.read.parquet(f"{base}/cost_centres.parquet").collect()]
    assert masters.source_deletions(spark, base).count() == 0


def test_deleted_masters_are_found_by_key_alone(spark, data_dir, tables, pages):
    base = tables("cost_centres", _stored(spark, f"{data_dir}/sf0.001", ("A", "a", "primary"), ("B", "b", "primary"), ("C", "c", "legacy")))
    projects = spark.read.parquet(f"{base}/wbs_elements.parquet").select("pspnr", "_source", "_imported_at").collect()
    kept = [{"Pspnr": r.pspnr, "ERDAT": "never"} for r in projects[::2]]
    tables("page_bodies", pages((1, 0, 8, "CCMS", [_centre("A", DATAB="no date")], 1), (4, 0, 8, "WBSE", kept, None)))
    got = masters.source_deletions(spark, base).collect()
    assert [(r.kostl, r.datbi, r.pspnr) for r in got if r.table_name == "CCMS"] == [("B", OPEN, None)]
    assert {(r.pspnr, r.last_import) for r in got if r.table_name == "WBSE"} == {(r.pspnr, r._imported_at) for r in projects[1::2] if r._source == "primary"}


def test_a_night_publishes_all_tables_or_none(spark, data_dir, tables, pages):
    stored = _stored(spark, f"{data_dir}/sf0.001", ("A", "a", "primary"), ("B", "b", "legacy"))
    base, store = tables("cost_centres", stored), ReleaseStore(spark, new_run_dir(spark, "nightly-test"))
    centres = (1, 0, 8, "CCMS", [_centre("A"), _centre("C")], 2)
    tables("page_bodies", pages(centres))
    got = {r.table_name: r for r in masters.nightly_import(spark, base, store=store).collect()}
    assert [(t, got[t].status, got[t].published) for t in sorted(got)] == [("CCMS", "loaded", False), ("JRNL_LINE", "loaded", False), ("WBSE", "failed", False)]
    assert (got["CCMS"].mode, got["CCMS"].fetched, got["CCMS"].inserted, got["CCMS"].table_rows) == ("purge", 2, 2, 2)
    assert got["WBSE"].fetched is None and store.current_release() is None

    numbers = [r.pspnr for r in spark.read.parquet(f"{base}/wbs_elements.parquet").orderBy("pspnr").limit(2).collect()]
    projects = [{"PSPNR": numbers[0], "ERDAT": "20230615"}, {"PSPNR": numbers[1], "ERDAT": "20230614"}, {"PSPNR": 10**9, "ERDAT": "20240101"}]
    base = tables("page_bodies", pages(centres, (2, 0, 8, "WBSE", projects, None)))
    got = {r.table_name: r for r in masters.nightly_import(spark, base, store=store).collect()}
    total = spark.read.parquet(f"{base}/wbs_elements.parquet").count()
    assert tuple(got["WBSE"]) == ("WBSE", "delta", "loaded", 2, 1, 1, total + 1, True)
    first = store.current_release()
    assert store.tables(first) == ["cost_centres", "journal_live", "wbs_elements"] and store.current_watermark() is not None
    assert spark.table("public_cost_centres").count() == 2

    again = {r.table_name: r for r in masters.nightly_import(spark, base, purge=(), store=store).collect()}
    assert (again["WBSE"].mode, again["WBSE"].table_rows) == ("delta", total + 1)  # goes on from what was published
    assert store.rollback().where(F.col("release") == first).count() == 3


def test_the_nightly_run_counts_the_journal_as_its_own_load_does(spark, data_dir):
    from tidemark.operators import merge
    from tidemark.plans import journal

    base = f"{data_dir}/sf0.01"
    got = {r.table_name: r for r in masters.nightly_import(spark, base).collect()}["JRNL_LINE"]
    counts = merge.merge_counts(journal.merged_journal(spark, base, watermark=masters.DEFAULT_WATERMARK, with_action=True)).first()
    assert (got.mode, got.fetched, got.inserted, got.updated) == ("delta", counts.fetched, counts.inserted, counts.updated)


def test_an_ordered_scan_returns_typed_records(spark, tables, pages):
    base = tables("page_bodies", pages((2, 0, 8, "WBSE", [{"pspnr": 7, "ERDAT": "20240229"}, {"PSPNR": "8", "erdat": "20230229"}], None),
                                       (2, 1, 8, "WBSE", [{"pspnr": 9}], None)))
    rows = feeds.paged_scan_ordered(spark, base).orderBy("page_id", "position").collect()
    assert [(r.pspnr, r.erdat, r.complete, [v["column_name"] for v in r.violations]) for r in rows] == [
        (7, dt.datetime(2024, 2, 29), True, []), (8, None, True, ["erdat"]), (9, None, True, [])]


def test_records_of_a_read_are_conformed_while_their_pages_are_parsed(spark, tables, pages):
    base = tables("page_bodies", pages((1, 0, 8, "CCMS", [_centre("A"), _centre("C")], 2)))
    records = masters.read_records(spark, base, "CCMS", journal.declared_columns(spark, base, "CCMS"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython [") == 1 and "ArrowEvalPython" not in plan
    assert sorted(r.kostl for r in records.collect()) == ["A", "C"]
