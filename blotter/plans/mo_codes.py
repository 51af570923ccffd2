"""Modus-operandi codes that occur together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import sql_checks as q
from blotter.plans.ingest import current_reports


def code_sets(reports: DataFrame) -> DataFrame:
    """codes (sorted, distinct) and how many reports have just these; reports without a code are left out."""
    codes = F.array_sort(F.array_distinct(F.array_remove(F.split("mocodes", r"\s+"), "")))
    return (reports.select(codes.alias("codes")).where(F.size("codes") > 0)
            .groupBy("codes").agg(F.count(F.lit(1)).alias("n")))


def linked_codes(sets: DataFrame) -> DataFrame:
    """Every pair of codes that share a report, and how much more often than by chance.

    Reports with the same codes are counted first, so a common combination
    gives its pairs once.
    """
    each = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("reports"))
    pairs = (sets.select("codes", "n", F.posexplode("codes").alias("at", "code_a"))
             .select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"), "n")
             .groupBy("code_a", "code_b").agg(F.sum("n").alias("reports")))
    total = sets.agg(F.sum("n")).scalar()
    return (pairs.join(each.select(F.col("code").alias("code_a"), F.col("reports").alias("reports_a")), "code_a")
            .join(each.select(F.col("code").alias("code_b"), F.col("reports").alias("reports_b")), "code_b")
            .select("code_a", "code_b", "reports", "reports_a", "reports_b",
                    (F.col("reports").cast("double") * total / F.col("reports_a") / F.col("reports_b")).alias("lift")))


def linked_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_codes(code_sets(current_reports(spark, data_dir, "mocodes")))


LINKED_MO_CODES_SQL = rf"""
WITH {q.REPORTS_CTE},
codes AS (
  SELECT DISTINCT dr_no, unnest(regexp_split_to_array(mocodes, '\s+')) AS code FROM reports),
used AS (SELECT * FROM codes WHERE code <> ''),
each AS (SELECT code, COUNT(*) AS n FROM used GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, COUNT(*) AS reports, x.n AS reports_a, y.n AS reports_b,
       COUNT(*) * (SELECT COUNT(DISTINCT dr_no) FROM used) / (x.n * y.n) AS lift
FROM used a JOIN used b ON a.dr_no = b.dr_no AND a.code < b.code
JOIN each x ON x.code = a.code JOIN each y ON y.code = b.code
GROUP BY a.code, b.code, x.n, y.n
"""
