"""Equi-joins with a selectable physical strategy.

Every strategy returns the same rows; only the plan differs.  Left to itself,
Spark broadcasts a side that is small enough, shuffles both otherwise, and
splits the partitions of hot keys while it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Strategy names: the planner's choice, then Spark's four join hints.
STRATEGIES = ("none", "broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")

# Strategies that copy the right side to every task.
COPYING = ("broadcast", "shuffle_replicate_nl")


def check_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    return strategy


def join_with_strategy(left: DataFrame, right: DataFrame, on: str | list[str] | Column,
                       strategy: str = "none", how: str = "inner",
                       copied_rows_at_most: int | None = None) -> DataFrame:
    """Join `left` (the large side) to `right` with the named strategy.

    The hint is placed on `right`, the side that is broadcast, hashed or
    replicated.  With `copied_rows_at_most`, a strategy that copies `right`
    first counts it, and a larger table is an error that states its size.
    """
    if check_strategy(strategy) in COPYING and copied_rows_at_most is not None:
        rows = right.count()
        if rows > copied_rows_at_most:
            raise ValueError(f"{strategy} would copy {rows} rows to every task; "
                             f"the caller allows {copied_rows_at_most}")
    return left.join(right if strategy == "none" else right.hint(strategy), on, how)


def join_repartitioned(left: DataFrame, right: DataFrame, on: list[str],
                       partitions: int | None = None) -> DataFrame:
    """Join two large tables by partitioning both by the keys and pairing rows per partition.

    With `partitions`, both sides get exactly that many. Otherwise Spark chooses, and splits the
    partitions of hot keys while it runs, which it can't do with a fixed number.
    """
    if partitions is not None:
        left, right = (side.repartition(partitions, *on) for side in (left, right))
    return join_with_strategy(left, right, on, "merge")
