"""Loads that go on from a lasting store, releases, paged scans and ledger reports."""

from __future__ import annotations

import json

import pytest
from conftest import as_multiset, duck_rows
from pyspark.sql import functions as F

from tidemark.functions.columns import is_finish_placeholder, normalize_timestamp
from tidemark.operators.catalog import storage_type
from tidemark.plans import catalog_load, feeds, journal, ledger, releases
from tidemark.session import new_run_dir
from tidemark.sources import paged_api
from tidemark.sources.json_text import parsed, written
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_if_written, write_table


def _clean_lines(spark, base: str, days: dict[str, str], batch: int = 1):
    """Made-up delivered lines, one per document number, with the given entry dates."""
    columns = spark.read.parquet(f"{base}/journal_extract.parquet").schema
    rows = [{"batch_no": batch, "rclnt": "100", "rbukrs": "1000", "gjahr": 2024, "belnr": number, "docln": "000001",
             "hsl": "1.00", "rhcur": "EUR", "budat": "20240701", "cpudt": day} for number, day in days.items()]
    return spark.createDataFrame([{f.name: r.get(f.name) for f in columns} for r in rows], columns)


def test_unreadable_entry_dates_hold_a_delta_load_back(spark, data_dir, tables, monkeypatch):
    lines = _clean_lines(spark, f"{data_dir}/sf0.001",
                         {"9000000001": "20241399", "9000000002": "19991399", "9000000003": "20240702", "9000000004": "20240630"})
    base, folder = tables("journal_extract", lines), new_run_dir(spark, "delta-test")
    monkeypatch.setattr(journal, "new_run_dir", lambda *_: folder)
    merged = journal.delta_load_journal(spark, base)
    found = spark.read.parquet(f"{folder}/violations").collect()
    assert sorted(r.belnr for r in found) == ["9000000001", "9000000002"]
    assert spark.read.parquet(f"{folder}/run_log").first().status == "held"
    assert [r.belnr for r in merged.where("belnr like '90000000%'").collect()] == ["9000000003"]


def test_loads_go_on_from_what_a_store_published(spark, data_dir, tables):
    small, folder = f"{data_dir}/sf0.001", new_run_dir(spark, "lasting-store")
    base = tables("journal_extract", _clean_lines(spark, small, {"9000000001": "20240101"}))
    journal.continue_journal(spark, base, ReleaseStore(spark, folder))
    first = ReleaseStore(spark, folder)
    assert first.current_watermark() == journal.latest_report_start(spark, base)
    late = journal.delta_cut(first.current_watermark())
    base = tables("journal_extract", _clean_lines(spark, small, {"9000000002": "20240102", "9000000003": late}, batch=2))
    journal.continue_journal(spark, base, ReleaseStore(spark, folder))
    again = ReleaseStore(spark, folder)
    again.open_views()
    new = "select belnr from public_jrnl_line where belnr like '90000000%' order by 1"
    assert [r.belnr for r in spark.sql(new).collect()] == ["9000000001", "9000000003"]
    again.rollback()
    assert ReleaseStore(spark, folder).current_release() == first.published_releases()[0]
    assert [r.belnr for r in spark.sql(new).collect()] == ["9000000001"]


def test_rollback_needs_another_release_and_views_are_verified(spark):
    store = ReleaseStore(spark, new_run_dir(spark, "rollback-test"))
    store.write("P", "t", spark.range(3))
    store.publish("P")
    assert [r.verified for r in store.publish("P").collect()] == [True]
    with pytest.raises(RuntimeError):
        store.rollback()
    spark.range(2).write.mode("overwrite").parquet(store.path("P", "t"))  # changed behind the store's back
    assert [r.verified for r in store.publish("P").collect()] == [False]


def test_damaged_state_is_an_error_and_not_an_empty_table(spark, tmp_path):
    state = str(tmp_path / "log")
    assert read_if_written(spark, state, "id long") is None
    write_table(spark.range(1), f"{state}/micro_batch=0")
    for part in (tmp_path / "log" / "micro_batch=0").glob("part-*"):
        part.write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|magic"):
        read_if_written(spark, state, "id long").collect()


def test_scans_take_the_latest_complete_read_and_keep_marked_records(spark, data_dir, tables):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/page_bodies.parquet")

    def page(fetch: int, number: int, rows: list[dict], count: int) -> dict:
        return {"page_id": fetch * 10 + number, "fetch_id": fetch, "table_name": "CCMS", "dialect": "offset", "page_no": number,
                "http_status": 200, "body": json.dumps({"data": {"row": rows, "count": count, "top": 99}})}

    good, bad = {"MANDT": "100", "DATBI": "99991231"}, {"mandt": "100", "DATBI": "20241399"}
    rows = [page(1, 0, [good, bad], 2), page(2, 0, [good], 5)]
    frame = spark.createDataFrame([{f.name: r.get(f.name) for f in pages.schema} for r in rows], pages.schema)
    found = feeds.paged_scan_offset(spark, tables("page_bodies", frame)).orderBy("position").collect()
    assert [(r.page_id, r.complete, [v["column_name"] for v in r.violations]) for r in found] == [(10, True, []), (10, True, ["datbi"])]
    found = feeds.paged_scan_offset(spark, tables("page_bodies", frame.where("fetch_id = 2"))).collect()
    assert [(r.page_id, r.complete) for r in found] == [(20, False)]


def test_a_failed_page_fails_the_read(spark, tmp_path, monkeypatch):
    (tmp_path / "0.json").write_text(json.dumps([{"id": i} for i in range(99)]))
    with pytest.raises(Exception, match="could not be read"):
        paged_api.read_pages(spark, f"file://{tmp_path}/{{offset}}.json", "T", "ordered").collect()


def test_numbers_stay_the_text_they_were():
    text = '{"b":1.10,"a":[-3e+16,123456789012345678901234567890123456789012.5,"1.10",null,true],"b":2.50}'
    assert written(parsed(text)[1], sort=True) == (
        '{"a":[-3e+16,123456789012345678901234567890123456789012.5,"1.10",null,true],"b":2.50}')
    assert parsed("{oops") == (False, None) and parsed(None) == (False, None)


def test_catalog_load_logs_one_row_per_table(spark, data_dir):
    log = catalog_load.catalog_driven_load(spark, f"{data_dir}/sf0.001").collect()
    assert len({r.table_name for r in log}) == len(log)
    assert [r.error_message for r in log if r.status == "error"] == []
    assert "success" in {r.status for r in log}


def test_white_space_and_parameters(spark):
    row = spark.createDataFrame([("\t soon\n", "\n null\t", "RAW(16)", "DECIMAL(10,2)")], "a string, b string, c string, d string")
    got = row.select(normalize_timestamp("a"), is_finish_placeholder("b"), storage_type(F.col("c")), storage_type(F.col("d"))).first()
    assert tuple(got) == ("soon", True, "RAW", "NUMERIC(10,2)")


def test_reporting_views_go_on_after_a_failing_file(spark, tmp_path):
    store = ReleaseStore(spark, new_run_dir(spark, "views-test"))
    store.write("live", "t", spark.range(3))
    (tmp_path / "1.sql").write_text("create temp view {target_schema}_bad as select nothing from {target_schema}_t")
    (tmp_path / "2.sql").write_text("create or replace temp view {target_schema}_good as select count(*) n from {target_schema}_t")
    got = releases.refresh_reporting_views(spark, store, "live", tmp_path).orderBy("file_name").collect()
    assert [(r.status, r.error is None) for r in got] == [("failed", False), ("ok", True)]
    assert spark.table("live_good").first().n == 3


@pytest.mark.parametrize("name", ["account_balances", "dangling_references"])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_ledger_reports_equal_their_statements(spark, data_dir, name, size):
    base = f"{data_dir}/{size}"
    want, columns = duck_rows(base, getattr(ledger, f"{name.upper()}_SQL"), ["journal_live", "cost_centres", "wbs_elements"])
    got = getattr(ledger, name)(spark, base)
    assert got.columns == columns and as_multiset(got.collect()) == as_multiset(want)
