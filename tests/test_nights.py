"""The chain of nightly loads against one load after another."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.typing import valid_rows
from tidemark.plans import journal, nights
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore

FAILED = {dt.date(2024, 3, 10), dt.date(2024, 3, 11)}


def night_by_night(spark, base: str) -> tuple[list[tuple], dict]:
    """Every night's load in plain Python, and the business values of all keys at the end."""
    raw = spark.read.parquet(f"{base}/journal_extract.parquet")
    days = sorted({r.day for r in raw.select(F.to_date("extracted_at").alias("day")).collect()})
    typed = valid_rows(journal.typed_extract(spark, base, raw)).withColumn("extracted_at", F.to_date("extracted_at"))
    rows = [(r.extracted_at, r.cpudt and r.cpudt.date(), r.batch_no, tuple(r[k] for k in journal.KEYS), tuple(r[c] for c in journal.BUSINESS))
            for r in typed.collect()]
    table = {tuple(r[k] for k in journal.KEYS): tuple(r[c] for c in journal.BUSINESS) for r in spark.read.parquet(f"{base}/journal_live.parquet").collect()}
    out, watermark = [], None
    for night in days:
        if night in FAILED:
            out.append((night, "failed", watermark, 0, 0, 0, len(table)))
            continue
        latest: dict = defaultdict(lambda: (-1, set()))
        for arrived, entered, batch, key, values in rows:
            if arrived <= night and (watermark is None or (entered and entered >= watermark)):
                if batch > latest[key][0]:
                    latest[key] = (batch, {values})
                elif batch == latest[key][0]:
                    latest[key][1].add(values)
        kept = {key: next(iter(found)) for key, (_, found) in latest.items() if len(found) == 1}
        new = len(kept.keys() - table.keys())
        table |= kept
        out.append((night, "published", watermark, len(kept), new, len(kept) - new, len(table)))
        watermark = night
    return out, table


def test_the_chain_equals_one_load_after_another_also_after_a_stop(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    expected, table = night_by_night(spark, base)
    assert sorted(map(tuple, nights.watermark_chain(spark, base).collect())) == expected

    root = new_run_dir(spark, "nights-test")
    for until in ("2024-02-01", "2024-03-10", None):  # the second stops after a failed night
        found = nights.watermark_chain(spark, base, until=until, store=ReleaseStore(spark, root))
    assert sorted(map(tuple, found.collect())) == expected
    store = ReleaseStore(spark, root)
    assert store.current_watermark() == expected[-1][0].isoformat()
    state = store.read(store.current_release(), nights.TABLE)
    assert {tuple(r[k] for k in journal.KEYS): tuple(r[c] for c in journal.BUSINESS) for r in state.collect()} == table
    store.rollback()
    assert store.current_watermark() == "2024-03-09"
