"""Loading corpus tables, and which of their rows a model may learn from.

A corpus folder holds Parquet tables: documents (doc_id, text, lang, source,
n_chars), labels (doc_id, quality, toxic), benchmark (item_id, text) and
embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum: rows that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most `rows` rows, the ones whose key hashes lowest, so every run picks the same."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)
