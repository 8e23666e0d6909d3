"""Catalog-driven load: every enabled, ready table through its own feed, one run row each.

The registry says which tables are enabled and which feed delivers them; the setup status
says which are ready; key resolution gives each table's keys and the latest definition its
types. A table the primary feed delivers is merged onto its live table by plain upsert; one
the legacy feed delivers is merged without touching rows owned by the primary feed. Tables
with nothing delivered are logged as skipped, without running any Spark job.

Delivered data known to this job: the journal (``journal_extract`` from the primary feed,
``legacy_extract`` from the legacy feed) and the master tables read from recorded API pages
(``page_bodies``). Their live tables are ``journal_live``, ``cost_centres`` and
``wbs_elements``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog as cat
from tidemark.operators import merge as mergeops
from tidemark.operators.lineage import stamp_lineage
from tidemark.operators.typing import DeclaredColumn, type_rows, violation_rows
from tidemark.plans import catalog as catplan
from tidemark.plans import legacy
from tidemark.plans import journal
from tidemark.plans import masters
from tidemark.session import new_run_dir
from tidemark.sources.releases import ReleaseStore
from tidemark.sources.tables import read_table, write_table

# Provider table -> stored live table.
LIVE_TABLES = {"JRNL_LINE": "journal_live", "CCMS": "cost_centres", "WBSE": "wbs_elements"}

LOG_SCHEMA = (
    "run_id long, table_name string, feed string, import_type string, status string, rows_fetched long, "
    "rows_inserted long, rows_updated long, rows_skipped long, violations long, error_message string, "
    "finished_at timestamp_ntz"
)


def _page_incoming(spark: SparkSession, base: str, table: str, keys: list[str],
                   declared: list[DeclaredColumn], live: DataFrame, run: str) -> tuple[DataFrame, DataFrame] | None:
    """Records of a table's newest complete read, one per key, and all of them typed; None without such a read."""
    records = masters.read_records(spark, base, table, declared)
    if records is None:
        return None
    typed = type_rows(write_table(records, f"{run}/conformed/{table.lower()}"), declared, keys, target_schema=live.schema)
    return masters.one_per_key(typed, [c.name for c in declared if c.name in live.columns], keys), typed


def catalog_driven_load(spark: SparkSession, base: str, load_time: str = journal.DEFAULT_LOAD_TIME,
                        run_id: int = 1) -> DataFrame:
    """Load every enabled, ready table through its feed onto the live release; the run log."""
    run = new_run_dir(spark, "catalog_driven_load")
    store = ReleaseStore(spark, run)
    registry = read_table(spark, base, "table_registry")
    status = catplan.setup_status(spark, base).select("table_name", "status")
    keys = cat.resolve_keys(registry, read_table(spark, base, "table_definitions"))
    plan = (
        registry.where("enabled").select("table_name", "feed")
        .join(status, "table_name", "left")
        .join(keys, "table_name", "left")
        .collect()
    )
    log = []
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    for row in sorted(plan, key=lambda r: r.table_name):
        t, feed = row.table_name, row.feed
        ready = row.status == "ready" or feed == "legacy"
        if not ready:
            log.append((run_id, t, feed, "full", "skipped", 0, 0, 0, 0, 0, f"setup status {row.status}", now))
            continue
        if t not in LIVE_TABLES:
            log.append((run_id, t, feed, "full", "skipped", 0, 0, 0, 0, 0, "nothing delivered", now))
            continue
        try:
            live = read_table(spark, base, LIVE_TABLES[t])
            k = list(row.keys or [])
            declared = journal.declared_columns(spark, base, t)
            steps = []
            if feed in ("primary", "both"):
                if t == journal.JOURNAL:
                    typed = journal.typed_extract(spark, base)
                    inc = journal.reduce_incoming(typed)
                else:
                    found = _page_incoming(spark, base, t, k, declared, live, run)
                    if found is None:
                        log.append((run_id, t, feed, "full", "skipped", 0, 0, 0, 0, 0, "no complete read", now))
                        continue
                    inc, typed = found
                steps.append(("primary", None, stamp_lineage(inc, "primary", load_time), typed))
            if feed in ("legacy", "both") and t == journal.JOURNAL:
                steps.append(("legacy", "primary", legacy.legacy_incoming(spark, base, legacy.LOAD_TIME),
                              legacy.typed_legacy(spark, base)))
            current, total = live, [0, 0, 0, 0]
            for source, protected, inc, typed in steps:
                obs = Observation(f"{t}_{source}")
                a = F.col(mergeops.ACTION)
                merged = mergeops.merge_by_key(current, inc, k, protected=protected).observe(
                    obs, F.count_if(a == "insert").alias("i"), F.count_if(a == "update").alias("u"),
                    F.count_if(a == "skip").alias("s"))
                current = store.write(f"{t.lower()}_{source}", "table", merged.drop(mergeops.ACTION))
                m = obs.get
                bad = violation_rows(typed, k[:1] or typed.columns[:1]).count()
                total = [x + y for x, y in zip(total, (m["i"], m["u"], m["s"], bad))]
            log.append((run_id, t, feed, "full", "success", sum(total[:3]), *total, None, now))
            store.write("live", t.lower(), current)
        except Exception as e:
            log.append((run_id, t, feed, "full", "error", None, None, None, None, None, str(e), now))
    out = spark.createDataFrame(log, LOG_SCHEMA)
    out.write.mode("overwrite").parquet(f"{run}/run_log")
    return spark.read.parquet(f"{run}/run_log")
