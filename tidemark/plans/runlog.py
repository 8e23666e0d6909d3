"""Reports over the run log and the stored tables.

``load_runs`` holds one row per table load: counters, times, status and batch statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import format_duration, ntz
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_runs")


def _zero(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def import_summary_of(runs: DataFrame) -> DataFrame:
    """Per run: tables processed and successful; summed counters with NULL as 0."""
    return runs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tables_processed"),
        F.count_if(F.col("status") == "success").alias("tables_successful"),
        _zero("rows_fetched").alias("fetched"),
        _zero("rows_inserted").alias("inserted"),
        _zero("rows_updated").alias("updated"),
        _zero("rows_skipped").alias("skipped"),
    )


def import_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: tables processed and successful, and summed row counters."""
    return import_summary_of(_runs(spark, base))


def run_report(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Per run report with totals, skipped tables, duration and batch statistics.

    Each run's report, with its per-table detail, is archived as JSON.
    """
    r = _runs(spark, base)
    skipped = F.coalesce(F.col("rows_fetched"), F.lit(0)) == 0
    both = F.col("batches").isNotNull() & F.col("batch_seconds").isNotNull()
    g = r.groupBy("run_id").agg(
        F.count_if(~skipped).alias("tables"),
        F.count_if(~skipped & (F.col("status") == "success")).alias("successful"),
        F.count_if(skipped).alias("skipped_tables"),
        _zero("rows_fetched").alias("fetched"),
        _zero("rows_inserted").alias("inserted"),
        F.min("started_at").alias("started"),
        F.max("finished_at").alias("finished"),
        F.sum("batches").cast("bigint").alias("batches"),
        F.sum(F.when(both, F.col("batch_seconds"))).alias("_bs"),
        F.sum(F.when(both, F.col("batches"))).alias("_bn"),
        F.sort_array(F.collect_list(F.struct(
            "table_name", "status", "import_type", "rows_fetched", "rows_inserted", "rows_updated",
            "rows_skipped", "started_at", "finished_at", "error_message"))).alias("detail"),
    )
    secs = F.timestamp_diff("SECOND", F.col("started"), F.col("finished"))
    g = g.withColumn("duration_seconds", secs.cast("bigint")).withColumn(
        "duration_text", format_duration(F.col("duration_seconds"))).withColumn(
        "mean_batch_seconds", F.try_divide(F.col("_bs"), F.col("_bn").cast("double")))
    out = archive or new_run_dir(spark, "run_report")
    # Timestamps are archived to the microsecond, so the report reads back exactly.
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    g.drop("_bs", "_bn").write.mode("overwrite").option("timestampNTZFormat", fmt).json(f"{out}/reports")
    rep = spark.read.schema(g.drop("_bs", "_bn").schema).option("timestampNTZFormat", fmt).json(f"{out}/reports")
    return rep.select("run_id", "tables", "successful", "skipped_tables", "fetched", "inserted", "started",
                      "finished", "duration_seconds", "duration_text", "batches", "mean_batch_seconds")


def stale_tables(spark: SparkSession, base: str, as_of: str = "2025-01-01 00:00:00", days: int = 7) -> DataFrame:
    """Enabled tables whose latest successful load is older than ``days`` before ``as_of``."""
    reg = read_table(spark, base, "table_registry").where("enabled").select("table_name")
    r = _runs(spark, base).groupBy("table_name").agg(
        F.max(F.when(F.col("status") == "success", F.col("started_at"))).alias("last_success"),
        F.max("started_at").alias("last_attempt"),
        F.max_by("status", F.struct("started_at", "load_id")).alias("last_status"),
    )
    limit = F.timestamp_add("DAY", F.lit(-days), ntz(as_of))
    j = reg.join(r, "table_name", "left")
    return j.where(F.col("last_success").isNull() | (F.col("last_success") < limit)).select(
        "table_name", "last_success", "last_attempt", "last_status")


def approx_load_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of load seconds per table."""
    r = _runs(spark, base).where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    secs = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)
    q = r.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.percentile_approx(secs, [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("table_name", "loads", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def load_history_of(df: DataFrame, n: int = 30) -> DataFrame:
    """Rows per load day, the ``n`` latest days first (an unknown day sorts last)."""
    g = df.groupBy(F.to_date("_imported_at").alias("load_day")).agg(F.count(F.lit(1)).alias("rows"))
    return g.orderBy(F.col("load_day").desc_nulls_last()).limit(n)


def load_history(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """Rows per load day of the live journal, latest days first."""
    return load_history_of(read_table(spark, base, "journal_live"), n)


STORED_TABLES = {"jrnl_line": "journal_live", "ccms": "cost_centres", "wbse": "wbs_elements"}


def table_freshness(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Row count and last load per stored table, keeping the ``n`` largest."""
    parts = [
        read_table(spark, base, src).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_imported_at").alias("last_import")
        ).select(F.lit(name).alias("table_name"), "rows", "last_import")
        for name, src in STORED_TABLES.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.orderBy(F.col("rows").desc(), "table_name").limit(n)


def reconcile_counts(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> DataFrame:
    """Per table name in either release: both row counts, whether they differ, and overall."""
    parts = []
    for side, rel in (("l", left), ("r", right)):
        for name, df in rel.items():
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "l", F.col("n"))).alias("left_rows"),
        F.max(F.when(F.col("side") == "r", F.col("n"))).alias("right_rows"),
    )
    differs = ~F.col("left_rows").eqNullSafe(F.col("right_rows")) | F.col("left_rows").isNull() | F.col("right_rows").isNull()
    g = g.withColumn("differs", differs)
    # One row per table: the window spans a list bounded by the number of tables.
    return g.withColumn("identical", F.bool_and(~F.col("differs")).over(Window.partitionBy()))
