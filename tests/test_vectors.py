"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.columns import compact_date, format_duration, key_text, normalize_timestamp, parse_flag
from tidemark.operators import catalog as cat
from tidemark.operators import keys as keyops
from tidemark.operators import merge as mergeops
from tidemark.plans import feeds


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_timestamp(spark):
    got = one_col(spark, ["2026-03-09 10:00:00", "2026-03-09T10:00:00.123456", "2026-03-09T11:00:00+01:00",
                          "2026-03-09T10:00:00Z", " not a time ", None, "2026-03-09T05:30:00-04:30"],
                  normalize_timestamp)
    assert got == ["2026-03-09T10:00:00"] * 4 + ["not a time", None, "2026-03-09T10:00:00"]


def test_compact_date(spark):
    assert one_col(spark, ["2024-01-15T10:30:00Z", "20240115", "2024/01/15"], compact_date) == [
        "20240115", "20240115", "2024/01/"]


def test_format_duration(spark):
    assert one_col(spark, [45, 125, 3661, 0], format_duration, "long") == ["45s", "2m 5s", "1h 1m", "0s"]


def test_key_text_and_flag(spark):
    assert one_col(spark, ["\t0100000042", "0100000042 ", None], key_text) == ["0100000042", "0100000042", ""]
    assert one_col(spark, ["Yes", "oui", "0", None], parse_flag) == [True, True, False, True]


def test_duplicate_keys_vectors(spark):
    ids = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "id long, name string")
    assert [(r.label, r.rows) for r in keyops.duplicate_keys(ids, ["id"]).collect()] == [("id=1", 2)]
    two = spark.createDataFrame([(1,), (1,), (2,), (2,)], "id long")
    assert keyops.duplicate_keys(two, ["id"]).count() == 2
    comp = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 1)], "code string, num long")
    assert [r.label for r in keyops.duplicate_keys(comp, ["code", "num"]).collect()] == ["code=A|num=1"]
    nulls = spark.createDataFrame([(None,), (None,)], "id long")
    assert [r.label for r in keyops.duplicate_keys(nulls, ["id"]).collect()] == ["id="]
    assert keyops.duplicate_keys(ids.limit(0), ["id"]).count() == 0
    assert keyops.duplicate_keys(ids, ["unknown"]).count() == 0


def test_reduce_per_key_latest_batch_and_ambiguity(spark):
    rows = [
        (1, "k1", "old"), (2, "k1", "new"), (2, "k1", "new"),  # copies count once
        (1, "k2", "x"), (3, "k2", "y"), (3, "k2", "z"),        # two rows in the latest batch
        (5, None, "n"),                                          # NULL key is a key of its own
    ]
    df = spark.createDataFrame(rows, "batch_no long, k string, v string")
    got = sorted(((r.k or ""), r.v) for r in keyops.reduce_per_key(df, ["k"], "batch_no").collect())
    assert got == [("", "n"), ("k1", "new")]


def test_merge_truth_table(spark):
    target = spark.createDataFrame(
        [(1, "t1", "primary"), (2, "t2", "legacy"), (3, "t3", None), (4, "t4", "manual")],
        "id long, v string, _source string").withColumn("_imported_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    incoming = spark.createDataFrame(
        [(1, "i1", "legacy"), (2, None, "legacy"), (3, "i3", "legacy"), (5, "i5", "legacy")],
        "id long, v string, _source string").withColumn("_imported_at", F.lit("2025-01-01").cast("timestamp_ntz"))

    def run(m):
        return {r.id: (r.v, r._source, str(r._imported_at)[:10], r._action) for r in m.collect()}

    up = run(mergeops.upsert(target, incoming, ["id"]))
    assert up[1] == ("i1", "primary", "2025-01-01", "update")
    assert up[2] == (None, "legacy", "2025-01-01", "update")  # NULL overwrites
    assert up[3] == ("i3", None, "2025-01-01", "update")
    assert up[4] == ("t4", "manual", "2020-01-01", "keep")
    assert up[5] == ("i5", "legacy", "2025-01-01", "insert")
    gu = run(mergeops.guarded_upsert(target, incoming, ["id"], "primary"))
    assert gu[1] == ("t1", "primary", "2020-01-01", "skip")
    assert gu[3] == ("t3", None, "2020-01-01", "skip")  # NULL owner is protected too
    assert gu[2][3] == "update" and gu[5][3] == "insert"
    staged = incoming.withColumn("_source", F.lit("legacy"))
    pr = run(mergeops.promote_source(target, staged, ["id"], "legacy", "primary"))
    assert pr[2] == (None, "legacy", "2025-01-01", "update")  # ownership moves with the row
    assert pr[1][3] == "skip" and pr[3][3] == "skip"
    counts = mergeops.merge_counts(mergeops.guarded_upsert(target, incoming, ["id"], "primary")).collect()[0]
    assert (counts.fetched, counts.inserted, counts.updated, counts.skipped, counts.kept) == (4, 1, 1, 2, 1)
    again = mergeops.upsert(mergeops.upsert(target, incoming, ["id"]).drop("_action"), incoming, ["id"])
    assert sorted(r.v or "" for r in again.collect()) == sorted(r[0] or "" for r in up.values())


def test_restore_source_keeps_unlabelled(spark):
    staging = spark.createDataFrame([(1, "legacy"), (2, None), (3, "primary")], "id long, _source string")
    live = spark.createDataFrame([(1, "legacy"), (3, "legacy")], "id long, _source string")
    got = sorted((r.id, r._source) for r in mergeops.restore_source(staging, live, "legacy").collect())
    assert got == [(1, "legacy"), (2, None), (3, "legacy"), (3, "primary")]


def test_catalog_vectors(spark):
    defs = spark.createDataFrame([
        (1, "T", "2024-01-01", "ID INTEGER(10),NAME VARCHAR(50)", "ID", None),
        (2, "U", "2024-01-01", "MANDT CHAR(3),WKGBTR NUMERIC(15,2),CODE CHAR(4), _source TEXT, LONELY", "mandt", None),
        (3, "V", "2024-01-01", "", None, None),
    ], "def_id long, table_name string, fetched_at string, definition string, keys_raw string, fetch_error string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    ex = cat.explode_definitions(defs).orderBy("def_id", "ordinal").collect()
    assert [(r.def_id, r.ordinal, r.column_name, r.source_type) for r in ex if r.def_id == 2] == [
        (2, 1, "MANDT", "CHAR(3)"), (2, 2, "WKGBTR", "NUMERIC(15,2)"), (2, 3, "CODE", "CHAR(4)")]
    assert [(r.ordinal, r.error) for r in ex if r.def_id == 3] == [(0, "no columns")]
    types = spark.createDataFrame([(t,) for t in [
        "INTEGER(2)", "INTEGER(3)", "INTEGER(4)", "INTEGER(5)", "NVARCHAR(100)", "NCHAR(10)", "DECIMAL(10,2)",
        "DATE", "BLOB", "", "UNKNOWN_TYPE", "CHARACTER VARYING(9)", "VARCHAR (50)", "INT", "INTEGER(X)"]], "t string")
    mapped = [r[0] for r in types.select(cat.storage_type(F.col("t"))).collect()]
    assert mapped == ["SMALLINT", "INTEGER", "INTEGER", "BIGINT", "VARCHAR(100)", "CHAR(10)", "NUMERIC(10,2)",
                      "TIMESTAMP", "BYTEA", "TEXT", "UNKNOWN_TYPE", "CHAR", "VARCHAR", "INT", "INTEGER"]
    resolved = spark.createDataFrame([("T", None)], "table_name string, primary_key string")
    fp = cat.schema_fingerprints(defs, cat.resolve_keys(resolved, defs)).where("def_id = 1").collect()[0]
    assert fp.hash_api == "95e64c0fb47fec826c20da5cb0aa82b23d3f66e2b3443c50f556161d30322dba"
    assert fp.hash_local == "cadd3bf2dbfd5d1acc03ebc2de12562f3fcf0cafb42b496384bd2863c935529a"


def test_key_text_forms(spark):
    df = spark.createDataFrame([(" ID, Name, DATE ,",), ('["A", " b "]',), ('{"keys": ["X"]}',), (None,), ("",)], "k string")
    got = [r[0] for r in df.select(cat.parse_key_text(F.col("k"))).collect()]
    assert got == [["id", "name", "date"], ["a", "b"], ["x"], [], []]


def test_schema_diff_vectors(spark):
    defs = spark.createDataFrame([
        (1, "T", "2024-01-01", "ID INTEGER,OLD_COL TEXT,C CHAR(2)"),
        (2, "T", "2024-02-01", "ID BIGINT,NAME VARCHAR(50),C CHAR(2)"),
        (3, "T", "2024-03-01", "C CHAR(2),NAME VARCHAR(50),ID BIGINT"),
    ], "def_id long, table_name string, fetched_at string, definition string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = sorted((r.def_id, r.column_name, r.change, r.old_type, r.new_type) for r in cat.schema_diff(defs).collect())
    assert got == [(2, "ID", "~", "INTEGER", "BIGINT"), (2, "NAME", "+", None, "VARCHAR(50)"),
                   (2, "OLD_COL", "-", "TEXT", None)]


# The status bodies below are made up for the test.
def test_status_changes_a_b_a_and_gate(spark):
    a = '{"finish": "2024-01-01T10:00:00", "status": []}'
    a_reordered = '{"status": [], "finish": "2024-01-01T10:00:00"}'
    b = '{"finish": "2024-01-02 10:00:00+01:00", "status": []}'
    polls = spark.createDataFrame([
        (1, "e", "2024-01-01 00:00:00", 200, a), (2, "e", "2024-01-02 00:00:00", 200, a_reordered),
        (3, "e", "2024-01-03 00:00:00", 200, b), (4, "e", "2024-01-04 00:00:00", 503, None),
        (5, "e", "2024-01-05 00:00:00", 200, a), (6, "e", "2024-01-06 00:00:00", 200, '{"finish": "0"}'),
    ], "poll_id long, endpoint string, polled_at string, http_status int, body string") \
        .withColumn("polled_at", F.col("polled_at").cast("timestamp_ntz"))
    assert [r.poll_id for r in feeds.status_changes_of(polls).orderBy("poll_id").collect()] == [1, 3, 5, 6]
    gate = {r.poll_id: (r.decision, r.stored_before) for r in feeds.report_gate_of(polls).collect()}
    assert gate[1] == ("load", None)
    assert gate[2] == ("wait", "2024-01-01T10:00:00")
    assert gate[3] == ("load", "2024-01-01T10:00:00")
    assert gate[4][0] == "wait"
    assert gate[5] == ("wait", "2024-01-02T09:00:00")
    assert gate[6][0] == "load"


def test_require_valid_raises_on_findings(spark):
    import pytest

    from tidemark.operators.typing import DeclaredColumn, ViolationsFound, require_valid, type_rows, violation_rows

    # The amount texts are made up for the test.
    df = spark.createDataFrame([("1", "12.50"), ("2", "1.234,56"), (None, "3")], "id string, amount string")
    typed = type_rows(df, [DeclaredColumn("id", "VARCHAR(3)"), DeclaredColumn("amount", "NUMERIC(23,2)")], ["id"])
    got = sorted((r.column_name, r.rule) for r in violation_rows(typed, ["id"]).collect())
    assert got == [("amount", "numeric"), ("id", "null_key")]
    with pytest.raises(ViolationsFound):
        require_valid(typed, ["id"])
    require_valid(typed.where("id = '1'"), ["id"])


# The status bodies below are made up for the test.
def test_status_jobs_across_days_match_one_window(spark):
    from pyspark.sql import Window

    from tidemark.functions.columns import canonical_json

    bodies = ['{"finish": "2024-01-01T10:00:00"}', '{"finish": "2024-01-02T10:00:00"}', '{"finish": "0"}',
              '{"finish": "2023-12-31T10:00:00"}', 'not json']
    rows = []
    pid = 0
    for day in range(1, 5):
        for k in range(4):
            pid += 1
            rows.append((pid, "e" + str(pid % 2), f"2024-02-0{day} 0{k}:00:00", 200 if pid % 7 else 503,
                         bodies[(pid * 3 + day) % len(bodies)]))
    polls = spark.createDataFrame(rows, "poll_id long, endpoint string, polled_at string, http_status int, body string") \
        .withColumn("polled_at", F.col("polled_at").cast("timestamp_ntz"))
    r = polls.where(F.col("http_status") == 200).withColumn("content", canonical_json("body")).where("content is not null")
    w = Window.partitionBy("endpoint").orderBy("polled_at", "poll_id")
    r = r.withColumn("_p", F.lag("content").over(w))
    want = sorted(x.poll_id for x in r.where("_p is null or _p <> content").collect())
    assert sorted(x.poll_id for x in feeds.status_changes_of(polls).collect()) == want
    gate = {x.poll_id: (x.decision, x.stored_before) for x in feeds.report_gate_of(polls).collect()}
    stored, seen = {}, {}
    for pid_, ep, ts, status, body in sorted(rows, key=lambda t: (t[2], t[0])):
        import json
        try:
            fin = json.loads(body).get("finish") if status == 200 else None
        except ValueError:
            fin = None
        before = stored.get(ep)
        if fin in (None, ""):
            d = "wait"
        elif fin.strip().lower() in ("", "null", "none", "undefined", "0", "00000000"):
            d = "load"
        elif before is None or fin > before:
            d = "load"
            stored[ep] = fin
        else:
            d = "wait"
        seen[pid_] = (d, before)
    assert gate == seen


def test_request_plan_and_delta_cut(spark):
    from tidemark.plans.journal import delta_cut
    from tidemark.sources.pages import request_plan

    e = spark.createDataFrame([("T", 321), ("E", 0)], "table_name string, count long")
    plan = {(r.table_name, r.page_no): (r.request_offset, r.expected_rows) for r in request_plan(e, 99).collect()}
    assert [plan[("T", i)][0] for i in range(4)] == [0, 99, 198, 297] and ("T", 4) not in plan
    assert plan[("T", 3)][1] == 24 and plan[("E", 0)] == (0, 0)
    assert delta_cut("2024-01-15T10:30:00") == "20240115" and delta_cut(None) is None


def test_reconcile_counts_and_run_totals(spark):
    from tidemark.plans.runlog import import_summary_of, reconcile_counts

    a = {"t": spark.range(100), "u": spark.range(3)}
    b = {"t": spark.range(95), "u": spark.range(3)}
    got = {r.table_name: (r.differs, r.identical) for r in reconcile_counts(a, b).collect()}
    assert got == {"t": (True, False), "u": (False, False)}
    runs = spark.createDataFrame([(1, 100, 80, "success"), (1, 200, 150, "error"), (1, None, None, "success")],
                                 "run_id long, rows_fetched long, rows_inserted long, status string") \
        .withColumn("rows_updated", F.lit(None).cast("long")).withColumn("rows_skipped", F.lit(None).cast("long"))
    r = import_summary_of(runs).collect()[0]
    assert (r.tables_processed, r.tables_successful, r.fetched, r.inserted, r.updated) == (3, 2, 300, 230, 0)


# The status body and registry rows below are made up for the test.
def test_audit_marks_reported_problem(spark, tmp_path):
    from tidemark.plans import feeds

    body = '{"start": "s", "finish": "f", "status": [{"name": "CSKS", "status": "OK"}, {"name": "prks", "status": "KO"}]}'
    spark.createDataFrame([(1, "e", 200, body)], "poll_id long, endpoint string, http_status int, body string") \
        .withColumn("polled_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")) \
        .write.parquet(str(tmp_path / "status_reports.parquet"))
    spark.createDataFrame([("CSKS", "primary", True, "DATAB", "ready"), ("PRKS", "both", True, None, None),
                           ("ABSN", "primary", True, None, "blocked"), ("LEGC", "legacy", True, None, None)],
                          "table_name string, feed string, enabled boolean, delta string, setup_status string") \
        .write.parquet(str(tmp_path / "table_registry.parquet"))
    got = {r.table_name: (r.mode, r.problem, r.run_ok) for r in feeds.audit_feeds(spark, str(tmp_path), watermark="x").collect()}
    assert got == {"CSKS": ("delta", None, False), "PRKS": ("full", "not_ok", False), "ABSN": ("full", "absent", False)}


def test_missing_columns_compare_the_first_and_latest_definition(spark):
    rows = [(1, "T", "2024-01-01", "A CHAR(1), b INTEGER, c DATE"), (2, "T", "2024-02-01", "x DATE"), (3, "T", "2024-03-01", "a CHAR(2),C DATE,D TEXT"),
            (4, "T", "2024-04-01", None), (5, "ONCE", "2024-01-01", "A CHAR(1)")]
    defs = spark.createDataFrame(rows, "def_id long, table_name string, fetched_at string, definition string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = {tuple(r) for r in cat.missing_columns(defs).collect()}
    assert got == {("T", "B", "first_only"), ("T", "D", "latest_only")}
