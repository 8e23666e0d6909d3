"""Approximate counters stay inside their error bounds; page unnesting matches a Python parse."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans import feeds, journal, runlog
from tidemark.sources import pages as pg


def test_approx_distinct_keys_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{base}/journal_extract.parquet")
    exact = {r.rbukrs: (r.n, r.rows) for r in raw.groupBy("rbukrs").agg(
        F.count_distinct(F.struct("rclnt", "gjahr", "belnr", "docln")).alias("n"), F.count("*").alias("rows")).collect()}
    got = {r.rbukrs: (r.est_keys, r.rows) for r in journal.approx_distinct_keys(spark, base).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k][0] - exact[k][0]) / exact[k][0] for k in exact]
    assert all(got[k][1] == exact[k][1] for k in exact)
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_cost_centres_lists_every_heavy_centre(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{base}/journal_extract.parquet")
    n = raw.count()
    exact = {r.rcntr: r["count"] for r in raw.groupBy("rcntr").count().collect()}
    got = {r.rcntr: r.est_rows for r in journal.approx_top_cost_centres(spark, base).collect()}
    assert {k for k, v in exact.items() if v > 0.01 * n} <= set(got)
    assert all(exact[k] > 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_duration_quantiles_rank_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    runs = spark.read.parquet(f"{base}/load_runs.parquet").where("started_at is not null and finished_at is not null")
    durations: dict = {}
    for r in runs.collect():
        durations.setdefault(r.table_name, []).append((r.finished_at - r.started_at).total_seconds())
    for r in runlog.approx_load_duration_quantiles(spark, base).collect():
        d = sorted(durations[r.table_name])
        assert r.loads == len(d)
        slack = max(1, 0.01 * len(d))
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            ranks = [i + 1 for i, x in enumerate(d) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * len(d)) for k in ranks) <= slack + 1


def test_unnest_pages_matches_python_parse(spark, data_dir):
    base = f"{data_dir}/odd"
    pages = spark.read.parquet(f"{base}/page_bodies.parquet").collect()
    want_records, want_errors = Counter(), set()
    for p in pages:
        try:
            body = json.loads(p.body) if p.body is not None and p.http_status == 200 else None
        except ValueError:
            body = None
        if p.dialect == "ordered":
            rows = body if isinstance(body, list) else None
        else:
            data = body.get("data") if isinstance(body, dict) else None
            rows = None if not isinstance(data, dict) else (
                data["row"] if isinstance(data.get("row"), list) else ([] if data.get("row") is None else [data["row"]]))
        if rows is None:
            want_errors.add(p.page_id)
        else:
            want_records[p.page_id] = len(rows)
    got = feeds.unnest_pages(spark, base).collect()
    assert {r.page_id for r in got if r.error is not None} == want_errors
    assert Counter(r.page_id for r in got if r.error is None) == +want_records


def test_conform_columns_matches_python(spark, data_dir):
    base = f"{data_dir}/odd"
    cols = ["mandt", "kokrs", "kostl", "datbi", "datab", "bukrs", "prctr", "ktext", "verak"]
    recs = feeds.unnest_pages(spark, base).where("table_name = 'CCMS' and record is not null").collect()
    want = {}
    for r in recs:
        obj = json.loads(r.record)
        row = {}
        if isinstance(obj, dict):
            for k in sorted(obj):
                if k.lower() in cols:
                    v = obj[k]
                    row[k.lower()] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
        want[(r.page_id, r.position)] = tuple(row.get(c) for c in cols)
    got = {(r.page_id, r.position): tuple(r[c] for c in cols) for r in feeds.conform_columns(spark, base).collect()}
    assert got.keys() == want.keys()
    assert got == want


def test_unnested_records_keep_every_digit(spark, data_dir):
    import decimal

    base = f"{data_dir}/odd"
    pages = {p.page_id: p for p in spark.read.parquet(f"{base}/page_bodies.parquet").collect()}
    exact = {"parse_float": decimal.Decimal, "parse_int": decimal.Decimal}
    for r in feeds.unnest_pages(spark, base).where("record is not null").collect():
        p = pages[r.page_id]
        body = json.loads(p.body, **exact)
        rows = body if p.dialect == "ordered" else body["data"]["row"]
        original = rows[r.position] if isinstance(rows, list) else rows
        assert json.loads(r.record, **exact) == original


def test_typed_table_sink_matches_python_typing(spark, data_dir):
    import datetime as dt

    base = f"{data_dir}/odd"
    # CCMS columns and storage types of its latest definition: (name, CHAR?, length or None, date?).
    spec = [("mandt", True, 3, False), ("kokrs", True, 4, False), ("kostl", False, 10, False), ("datbi", False, None, True),
            ("datab", False, None, True), ("bukrs", True, 4, False), ("prctr", False, 10, False),
            ("ktext", False, 40, False), ("verak", False, 20, False)]
    want = []
    for r in feeds.conform_columns(spark, base).collect():
        row, ok = [], True
        for c, is_char, n, is_date in spec:
            v = r[c]
            if v is not None and is_date:
                try:
                    v = dt.datetime.strptime(v, "%Y%m%d") if len(v) == 8 and v.isdigit() else None
                except ValueError:
                    v = None
                ok = ok and v is not None
            elif v is not None:
                v = v.rstrip(" ") if is_char else v
                ok = ok and (n is None or len(v) <= n)
            row.append(v)
        if ok:
            want.append(tuple(row))
    got = [tuple(r[c] for c, *_ in spec) for r in feeds.typed_table_sink(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_feed_health_matches_python(spark, data_dir):
    base = f"{data_dir}/odd"
    polls = sorted(spark.read.parquet(f"{base}/status_reports.parquet").collect(), key=lambda p: (p.polled_at, p.poll_id))

    def content(p):
        if p.http_status != 200 or p.body is None:
            return None
        try:
            return json.dumps(json.loads(p.body), sort_keys=True, separators=(",", ":"))
        except ValueError:
            return None

    last, stats = {}, {}
    for p in polls:
        key = (p.endpoint, p.polled_at.date())
        s = stats.setdefault(key, {"polls": 0, "failed": 0, "unreadable": 0, "distinct": set(), "changes": 0})
        s["polls"] += 1
        c = content(p)
        if p.http_status != 200:
            s["failed"] += 1
        elif c is None:
            s["unreadable"] += 1
        else:
            s["distinct"].add(c)
            if last.get(p.endpoint) != c:
                s["changes"] += 1
            last[p.endpoint] = c
    want = {k: (v["polls"], v["failed"], v["unreadable"], len(v["distinct"]), v["changes"]) for k, v in stats.items()}
    got = {(r.endpoint, r.day): (r.polls, r.failed, r.unreadable, r.distinct_reports, r.changes)
           for r in feeds.feed_health_of(spark.read.parquet(f"{base}/status_reports.parquet")).collect()}
    assert got == want


def _norm_finish(text):
    import datetime as dt
    import re

    s = text.strip()
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", s)
    if not m:
        return s
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return s
    off = m.group(4) or ""
    minutes = 0 if off in ("", "Z") else (-1 if off[0] == "-" else 1) * (int(off[1:3]) * 60 + int(off[4:6]))
    return (local - dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")


def test_status_changes_and_gate_match_python(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    df = spark.read.parquet(f"{base}/status_reports.parquet")
    polls = sorted(df.collect(), key=lambda p: (p.polled_at, p.poll_id))
    last, changes, stored, gate = {}, set(), {}, {}
    for p in polls:
        try:
            body = json.loads(p.body) if p.body is not None else None
            readable = p.http_status == 200 and p.body is not None
        except ValueError:
            body, readable = None, False
        if readable:
            c = json.dumps(body, sort_keys=True, separators=(",", ":"))
            if last.get(p.endpoint) != c:
                changes.add(p.poll_id)
            last[p.endpoint] = c
        fin = body.get("finish") if readable and isinstance(body, dict) else None
        fin = None if fin is None else (fin if isinstance(fin, str) else json.dumps(fin))
        before = stored.get(p.endpoint)
        if not readable or fin is None or fin == "":
            d = "wait"
        elif fin.strip().lower() in ("", "null", "none", "undefined", "0", "00000000"):
            d = "load"
        else:
            n = _norm_finish(fin)
            d = "load" if before is None or n > before else "wait"
            if d == "load":
                stored[p.endpoint] = n
        gate[p.poll_id] = (d, before)
    assert {r.poll_id for r in feeds.status_changes_of(df).collect()} == changes
    assert {r.poll_id: (r.decision, r.stored_before) for r in feeds.report_gate_of(df).collect()} == gate


def test_page_bodies_are_parsed_once_and_a_few_at_a_time(spark):
    # made-up pages
    page = '{"data": {"row": [{"A": 1.50}, {"a": "x"}], "count": 2}}'
    pages = spark.range(3).selectExpr("id page_id", "id fetch_id", "'CCMS' table_name", "200 http_status", "'offset' dialect", f"'{page}' body")
    records = pg.conform_records(pg.delivered_records(pages).where("error is null"), ["a"])
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython [") == 1 and plan.count("ArrowEvalPython [") == 1
    assert sorted(tuple(r) for r in records.collect()) == [(n, k, v) for n in range(3) for k, v in enumerate(("1.50", "x"))]


def test_records_take_their_final_form_while_their_page_is_parsed(spark):
    # made-up pages
    page = '{"data": {"row": [{"B": 1.50, "a": "x"}, null, [2]], "count": 3}}'
    pages = spark.range(2).selectExpr("id page_id", "id fetch_id", "'CCMS' table_name", "200 http_status", "'offset' dialect",
                                      f"if(id = 0, '{page}', '{{') body")
    unnested, conformed = pg.unnest_pages(pages), pg.conform_pages(pages, ["A", "b"])
    for found in (unnested, conformed):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BatchEvalPython [") == 1 and "ArrowEvalPython" not in plan
    assert [(r.page_id, r.position, r.record) for r in unnested.orderBy("page_id", "position").collect()] == [
        (0, 0, '{"B":1.50,"a":"x"}'), (0, 1, "null"), (0, 2, "[2]"), (1, None, None)]
    again = pg.conform_records(pg.delivered_records(pages).where("error is null"), ["A", "b"])
    assert sorted(map(tuple, conformed.collect()), key=str) == sorted(map(tuple, again.collect()), key=str) == [
        (0, 0, "x", "1.50"), (0, 1, None, None), (0, 2, None, None)]
