"""Removal of repeated lines by overlapping windows of three lines.

A window is three consecutive lines. Where the same window occurs again later
in the corpus, its lines are removed there; the first occurrence stays. Three
lines in a row tell boilerplate and copied passages from short lines that many
documents happen to share.

Everything is built-in column functions. Only hashes and places are shuffled to
find repeats; minima are combined in every task before the shuffle, so a window
that fills a third of the corpus costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.corpus import load

WINDOW_LINES = 3


def line_windows(documents: DataFrame) -> DataFrame:
    """doc_id, start (from 1) and two hashes of every window that isn't blank."""
    windows = F.size("lines") - (WINDOW_LINES - 1)
    lines = documents.select("doc_id", F.split("text", "\n").alias("lines")).filter(windows > 0)
    shifted = [F.slice("lines", F.lit(k + 1), windows).alias(f"line{k}") for k in range(WINDOW_LINES)]
    window = [F.col(f"window.line{k}") for k in range(WINDOW_LINES)]
    return (lines.select("doc_id", *shifted)
            .select("doc_id", F.posexplode(F.arrays_zip(*(f"line{k}" for k in range(WINDOW_LINES))))
                    .alias("place", "window"))
            .filter(F.concat(*window).rlike(r"\S"))
            .select("doc_id", (F.col("place") + 1).alias("start"), F.xxhash64(*window).alias("hash"),
                    F.hash(*window).alias("check")))


def repeated_line_windows(documents: DataFrame) -> DataFrame:
    """doc_id and starts (ascending, from 1) of the windows that occur earlier in the corpus."""
    windows = line_windows(documents.filter("doc_id is not null and text is not null"))
    first = (windows.groupBy("hash", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                                 F.count("*").alias("n"))
             .filter("n > 1").select("hash", "check", "first"))
    later = windows.join(first, ["hash", "check"]).filter(F.struct("doc_id", "start") > F.col("first"))
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def kept_ranges(starts: Column, lines: Column) -> Column:
    """(start, length) of the runs of lines between the merged windows."""
    ends = F.concat(F.array(F.lit(1)), F.transform(starts, lambda s: s + WINDOW_LINES))
    nexts = F.concat(starts, F.array(F.size(lines) + 1))
    gaps = F.zip_with(ends, nexts, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))
    return F.filter(gaps, lambda gap: gap["length"] > 0)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that a repeated window covers, with all their columns.

    Earlier means a smaller doc_id, or a line further up. Windows are judged on
    the texts as given, not on what is left. Texts of fewer than three lines, null
    texts and rows without an id stay as they are; a document whose lines all
    repeat keeps an empty text. Rows that repeat an id and text are treated alike;
    rows with different texts need different ids, as places are known by id.
    """
    found = repeated_line_windows(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_repeated_in"), F.col("starts").alias("_repeated_starts"))
    lines = F.split("text", "\n")
    left = F.array_join(F.flatten(F.transform(
        kept_ranges(F.col("_repeated_starts"), lines),
        lambda run: F.slice(lines, run["start"], run["length"]))), "\n")
    return documents.join(found, F.col("doc_id") == F.col("_repeated_in"), "left").select(*(
        F.when(F.col("_repeated_in").isNull(), F.col("text")).otherwise(left).alias("text") if name == "text"
        else F.col(name) for name in documents.columns))


def with_length(documents: DataFrame) -> DataFrame:
    """Set n_chars, where there is such a column, to the length that the text has now."""
    return documents.select(*(F.length("text").cast("long").alias(name) if name == "n_chars" else F.col(name)
                              for name in documents.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many characters went."""
    documents = load(spark, data_dir, "documents").withColumn("chars_before", F.length("text"))
    return without_repeated_lines(documents).select(
        "doc_id", "text", (F.col("chars_before") - F.length("text")).alias("chars_removed"))
