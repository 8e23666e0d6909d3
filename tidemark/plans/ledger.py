"""What the replicated journal says in money: balances per account, and lines that reports lose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: The same balances in DuckDB.
ACCOUNT_BALANCES_SQL = """
WITH months AS (
  SELECT rbukrs, gjahr, racct, rhcur, CAST(date_trunc('month', budat) AS DATE) AS month,
         CAST(COALESCE(SUM(CASE WHEN hsl > 0 THEN hsl END), 0) AS DECIMAL(38,2)) AS debit,
         CAST(COALESCE(-SUM(CASE WHEN hsl < 0 THEN hsl END), 0) AS DECIMAL(38,2)) AS credit
  FROM journal_live GROUP BY ALL)
SELECT *, CAST(SUM(debit - credit) OVER (PARTITION BY rbukrs, gjahr, racct, rhcur ORDER BY month NULLS FIRST)
               AS DECIMAL(38,2)) AS balance
FROM months
"""

#: The same lines in DuckDB.
DANGLING_REFERENCES_SQL = """
WITH checked AS (
  SELECT rbukrs, rhcur, hsl, rcntr, ps_posid,
         NOT EXISTS (SELECT 1 FROM cost_centres c WHERE c.kostl = j.rcntr) AS no_centre,
         NOT EXISTS (SELECT 1 FROM cost_centres c WHERE c.kostl = j.rcntr AND j.budat BETWEEN c.datab AND c.datbi) AS not_valid,
         NOT EXISTS (SELECT 1 FROM wbs_elements w WHERE w.posid = j.ps_posid) AS no_project
  FROM journal_live j),
problems AS (
  SELECT CASE WHEN no_centre THEN 'unknown_cost_centre' ELSE 'cost_centre_not_valid' END AS problem,
         rbukrs, rcntr AS value, rhcur, hsl
  FROM checked WHERE rcntr <> '' AND not_valid
  UNION ALL
  SELECT 'unknown_project', rbukrs, ps_posid, rhcur, hsl FROM checked WHERE ps_posid <> '' AND no_project)
SELECT problem, rbukrs, value, rhcur, COUNT(*) AS lines, CAST(COALESCE(SUM(hsl), 0) AS DECIMAL(38,2)) AS amount
FROM problems GROUP BY ALL
"""


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    """Debits, credits and running balance per company code, year, account, currency and month.

    Lines are first added up per month, so the running sum spans a few rows per account and year
    however many lines an account has.
    """
    account = ["rbukrs", "gjahr", "racct", "rhcur"]
    hsl = F.col("hsl")
    months = read_table(spark, base, "journal_live").groupBy(
        *account, F.to_date(F.date_trunc("month", "budat")).alias("month")).agg(
        _money(F.when(hsl > 0, hsl)).alias("debit"), _money(F.when(hsl < 0, -hsl)).alias("credit"))
    so_far = Window.partitionBy(*account).orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast("decimal(38,2)"))


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """Money on journal lines whose cost centre or project is missing, or not valid on the posting date.

    Lines are first added up per reference and posting day, so a cost centre that holds a large
    share of all lines joins the master data as a few rows.
    """
    lines = read_table(spark, base, "journal_live")
    total = [F.sum("lines").alias("lines"), _money(F.col("amount")).alias("amount")]

    def added_up(value: str, *more: str) -> DataFrame:
        return lines.where(F.col(value) != "").groupBy("rbukrs", "rhcur", F.col(value).alias("value"), *more).agg(
            F.count("*").alias("lines"), _money(F.col("hsl")).alias("amount"))

    centres = read_table(spark, base, "cost_centres").select(F.col("kostl").alias("value"), "datab", "datbi")
    days = added_up("rcntr", "budat")
    valid = days.join(centres, "value").where(F.col("budat").between(F.col("datab"), F.col("datbi"))).select("value", "budat")
    bad = days.join(valid.distinct(), ["value", "budat"], "left_anti").join(
        centres.select("value", F.lit(True).alias("known")).distinct(), "value", "left")
    problem = F.when(F.col("known"), F.lit("cost_centre_not_valid")).otherwise(F.lit("unknown_cost_centre"))
    projects = read_table(spark, base, "wbs_elements").select(F.col("posid").alias("value"))
    unknown = added_up("ps_posid").join(projects, "value", "left_anti").withColumn("problem", F.lit("unknown_project"))
    columns = ["problem", "rbukrs", "value", "rhcur"]
    return (bad.withColumn("problem", problem).select(*columns, "lines", "amount")
            .unionByName(unknown.select(*columns, "lines", "amount")).groupBy(*columns).agg(*total))
