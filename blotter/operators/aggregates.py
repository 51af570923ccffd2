"""Grouped aggregates.  All of them combine partial results on the map side
before the shuffle, so a hot key costs one partial row per task, not a hot
task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "incidents") -> DataFrame:
    """Rows per value of the keys; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_and_count(df: DataFrame, key: str | list[str], mean_of: str, count_of: str,
                   mean_name: str, count_name: str) -> DataFrame:
    """Per group, the mean of `mean_of` and the non-null count of `count_of`."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(
        F.avg(mean_of).alias(mean_name), F.count(count_of).alias(count_name)
    )


def partial_sums(df: DataFrame, keys: list[str], value: str, by: list[str | Column]) -> DataFrame:
    """Partial (sum, count) of the non-null `value` per key and per extra
    grouping `by`, such as the file or batch the rows came from."""
    return df.groupBy(*keys, *by).agg(
        F.sum(value).alias("value_sum"), F.count(value).alias("value_count")
    ).drop(*[b for b in by if isinstance(b, str)])


def mean_from_partials(partials: DataFrame, keys: list[str], mean_name: str,
                       count_name: str) -> DataFrame:
    """Merge partial (value_sum, value_count) rows per key and divide.

    A key whose total count is 0 gets a null mean, never an error.
    """
    merged = partials.groupBy(*keys).agg(
        F.sum("value_sum").alias("_sum"), F.sum("value_count").alias("_count")
    )
    return merged.select(
        *keys,
        F.try_divide(F.col("_sum").cast("double"), F.col("_count")).alias(mean_name),
        F.col("_count").alias(count_name),
    )
