"""Exact token counts of a corpus for every context limit at once.

Documents are aggregated to a histogram of encoded lengths. Running sums from
the longest length down then tell, for any limit, how many documents exceed it
and how many tokens are left when longer ones are cut, and from the shortest up
which share of documents fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import words as w
from blotter.llm.corpus import load
from blotter.llm.tokens import vocabulary_path, word_encoder
from blotter.tables import shared_dir

#: Lengths that one task sums up; sums over such spans are added after.
SPAN = 4096


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """n_tokens and documents: how many texts have each encoded length; a null text has length 0."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            values, counts = np.unique(word_encoder(vocabulary).encode(batch.column("text"))[1], return_counts=True)
            yield pa.record_batch({"n_tokens": pa.array(values.astype(np.int64)),
                                   "documents": pa.array(counts.astype(np.int64))})

    return (documents.select("text").mapInArrow(lengths, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For each length taken as context limit, exact totals over all documents.

    longer_documents exceed it, truncated_tokens remain when those are cut to
    it, share_within is the share of documents that fit. Between two listed
    lengths, truncated_tokens grows by the longer_documents of the lower one.
    """
    span = F.floor(F.col("n_tokens") / SPAN)
    tokens = F.col("n_tokens") * F.col("documents")
    spans = histogram.groupBy(span.alias("span")).agg(
        F.sum("documents").alias("documents"), F.sum(tokens).alias("tokens"))
    shorter = Window.orderBy("span")
    spans = spans.select("span", *(
        x for name in ("documents", "tokens") for x in (
            (F.sum(name).over(shorter) - F.col(name)).alias(f"{name}_before"),
            F.sum(name).over(Window.partitionBy()).alias(f"all_{name}"))))
    within = Window.partitionBy("span").orderBy("n_tokens")
    up_to = F.col("documents_before") + F.sum("documents").over(within)
    return (histogram.withColumn("span", span).join(spans, "span")
            .withColumn("longer_documents", F.col("all_documents") - up_to)
            .withColumn("truncated_tokens", F.col("tokens_before") + F.sum(tokens).over(within)
                        + F.col("longer_documents") * F.col("n_tokens"))
            .select("n_tokens", "documents", "longer_documents", "truncated_tokens",
                    F.col("all_tokens").alias("total_tokens"),
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within")))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least `share` of the documents do not exceed; no row for an empty corpus."""
    return totals.filter(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens")).dropna()


def document_token_totals(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    shared_dir(spark)
    histogram = length_histogram(load(spark, data_dir, "documents"), vocabulary_path(vocabulary, "word_bpe_49k.json"))
    return totals_by_limit(histogram.checkpoint())  # small, and read twice
