"""Appending tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_positional(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables by column position, keeping duplicates.

    Names and types come from `first`; the others only need the same number
    of columns in a compatible order, so header spellings may differ.
    """
    return reduce(DataFrame.union, others, first)


def union_tagged(tagged: list[tuple[object, DataFrame]], column: str,
                 column_type: str | None = None) -> DataFrame:
    """Tag each table with its own constant in `column`, then append them."""
    frames = []
    for value, df in tagged:
        tag = F.lit(value)
        frames.append(df.withColumn(column, tag.cast(column_type) if column_type else tag))
    return union_positional(*frames)
