"""The set-based daily replay equals applying each day's load one after another."""

from __future__ import annotations

import decimal

import duckdb

from tidemark.plans import journal, duckdb_sql

_K = "rclnt, rbukrs, gjahr, belnr, docln"


def _per_day_incoming(base: str):
    typed = duckdb_sql.typed_journal_sql(extra=" CAST(extracted_at AS DATE) AS day,")
    sql = f"""WITH {typed},
valid AS (SELECT DISTINCT day, batch_no, {_K}, hsl, racct, rcntr, ps_posid, rhcur, budat, cpudt, usnam, sgtxt FROM typed WHERE ok),
latest AS (SELECT * FROM valid QUALIFY batch_no = max(batch_no) OVER (PARTITION BY day, {_K})),
one AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY day, {_K}) = 1)
SELECT day, {_K}, hsl FROM one ORDER BY day"""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW journal_extract AS SELECT * FROM read_parquet('{base}/journal_extract.parquet')")
    rows = con.execute(sql).fetchall()
    live = con.execute(f"SELECT {_K}, hsl FROM read_parquet('{base}/journal_live.parquet')").fetchall()
    return rows, live


def test_daily_replay_equals_sequential_loads(spark, data_dir):
    base = f"{data_dir}/odd"
    rows, live = _per_day_incoming(base)
    state = {tuple(r[:5]): r[5] for r in live}
    days: dict = {}
    for r in rows:
        days.setdefault(r[0], []).append(r)
    expected = []
    for day in sorted(days):
        inc = days[day]
        inserted = sum(1 for r in inc if tuple(r[1:6]) not in state)
        for r in inc:
            state[tuple(r[1:6])] = r[6]
        amount = sum((v for v in state.values() if v is not None), decimal.Decimal("0.00"))
        expected.append((day, len(inc), inserted, len(inc) - inserted, len(state), amount))
    got = sorted(tuple(r) for r in journal.daily_replay(spark, base).collect())
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [decimal.Decimal(g[5]) for g in got] == [e[5] for e in expected]


def test_journal_as_of_equals_sequential_state(spark, data_dir):
    base = f"{data_dir}/odd"
    rows, live = _per_day_incoming(base)
    cut = sorted({r[0] for r in rows})[len({r[0] for r in rows}) // 2]
    state = {tuple(r[:5]): r[5] for r in live}
    for r in rows:
        if r[0] <= cut:
            state[tuple(r[1:6])] = r[6]
    got = {tuple(r[k] for k in journal.KEYS): r.hsl for r in journal.journal_as_of(spark, base, str(cut)).collect()}
    assert got == state


def test_a_large_day_is_written_by_several_tasks(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "new_run_dir", lambda *_: str(tmp_path))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        journal.daily_replay(spark, f"{data_dir}/sf0.001")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert max(len(list(day.glob("*.parquet"))) for day in (tmp_path / "changes").glob("day=*")) > 1
