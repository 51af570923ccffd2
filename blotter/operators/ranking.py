"""Ranking, top-n per group and global top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_within(df: DataFrame, group: list[str], measure: str,
                      name: str = "rank") -> DataFrame:
    """Dense rank of `measure`, largest first, within each group."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.dense_rank().over(w))


def top_n_per_group(df: DataFrame, group: list[str], measure: str, n: int,
                    name: str = "rank") -> DataFrame:
    """Rows whose dense rank within their group is at most `n`; ties are kept,
    so a group can return more than `n` rows.  Spark plans the rank filter as
    a group limit below the window, so each task keeps only its top rows."""
    return dense_rank_within(df, group, measure, name).where(F.col(name) <= n)


def top_k(df: DataFrame, measure: str, k: int, tie_keys: list[str],
          largest: bool = True) -> DataFrame:
    """The `k` rows with the largest (or smallest) non-null `measure`.

    Ties are broken by `tie_keys` ascending, so the result is deterministic.
    The sort and the limit plan as one top-k step: each task keeps `k` rows
    and only those are merged.
    """
    m = F.col(measure)
    order: list[Column] = [m.desc() if largest else m.asc()]
    order += [F.col(t).asc_nulls_last() for t in tie_keys]
    return df.where(m.isNotNull()).orderBy(*order).limit(k)
