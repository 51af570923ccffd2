"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.tables import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in `links` (a and b, of one orderable type).

    Each round hangs every neighbour of an id on the smallest one around it,
    first the larger neighbours, then the smaller ones, until only stars are
    left. Rounds grow with the logarithm of the longest path. Both steps find
    minima by aggregation, so a hub is combined in every task first, and its
    links are never gathered. A link with a null end is left out, as is an id
    that is linked to itself only.
    """
    shared_dir(links.sparkSession)
    stars = (links.filter("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        both = stars.union(stars.select("low", "id"))
        least = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("least"))
        hung = (both.join(least, "id").filter("low > id and low > least")
                .select(F.col("low").alias("id"), F.col("least").alias("low")).distinct())
        least = hung.groupBy("id").agg(F.min("low").alias("least"))
        joined = hung.join(least, "id")
        stars = (joined.filter("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
                 .union(least).distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("id", F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        state = now
