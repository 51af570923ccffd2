"""Writers: by file extension, CSV and Parquet.  Each replaces what is at
the target path unless another mode is given."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.sources.readers import CSV_OPTIONS, format_of

# Writing keeps leading and trailing spaces (Spark trims them by default).
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The text of a table takes several times the room of its Parquet copy, so large CSV folders are packed.
# Readers unpack a file by its ending, as a whole, so its rows are limited.
PACKED_CSV = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": "1000000"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a CSV folder with a header row; null is written as an empty field."""
    df.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet, with one or a few files in each folder of `partition_by`."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_by_extension(df: DataFrame, filename: str, base_dir: str,
                       mode: str = "overwrite", **options) -> str:
    """Write `df` to `base_dir/filename` in the format its extension names."""
    fmt = format_of(filename)
    path = f"{base_dir.rstrip('/')}/{filename}"
    defaults = CSV_WRITE_OPTIONS if fmt == "csv" else {}
    df.write.mode(mode).format(fmt).options(**{**defaults, **options}).save(path)
    return path
