"""Reporting views over stored tables, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz
from tidemark.sources.tables import read_table


def cost_centre_projects(cost_centres: DataFrame, projects: DataFrame, today: str) -> DataFrame:
    """Cost centres valid after ``today`` joined to the projects of the same company code.

    The result holds every pair within a company code by definition, so its size is the
    product of the two sides per code; NULL codes never match.
    """
    c = cost_centres.where(F.col("datbi") > ntz(f"{today} 00:00:00")).select("bukrs", "kostl", "datbi")
    p = projects.select("bukrs", "posid")
    return c.join(p, "bukrs").select("bukrs", "kostl", "datbi", "posid")


def profit_centre_postings(journal: DataFrame, cost_centres: DataFrame) -> DataFrame:
    """Sum of amounts and number of postings per profit centre through each posting's cost centre.

    Postings are first summed per (cost centre, posting day), which shrinks the journal to at
    most one row per cost centre and day before the join; a cost centre carrying a large
    share of all postings then costs one row per day, not one per posting.
    """
    daily = journal.where(F.col("rcntr").isNotNull()).groupBy("rcntr", "budat").agg(
        F.sum("hsl").alias("_amount"), F.count(F.lit(1)).alias("_postings"))
    cc = cost_centres.where(F.col("prctr").isNotNull()).select("kostl", "datab", "datbi", "prctr")
    j = daily.join(cc, (daily.rcntr == cc.kostl) & daily.budat.between(cc.datab, cc.datbi))
    return j.groupBy("prctr").agg(
        F.sum("_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("_postings").cast("bigint").alias("postings"),
    )


def view_join_filter(spark: SparkSession, base: str, today: str = "2024-07-01") -> DataFrame:
    """Cost centres still valid after ``today`` with the projects of their company code."""
    return cost_centre_projects(read_table(spark, base, "cost_centres"), read_table(spark, base, "wbs_elements"), today)


def view_join_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Posted amount and postings per profit centre of the live journal."""
    return profit_centre_postings(read_table(spark, base, "journal_live"), read_table(spark, base, "cost_centres"))
