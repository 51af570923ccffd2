"""Readers: by file extension, CSV, Parquet, raw text lines, and CSV lines
held in a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Formats a file extension may name.
FORMATS = ("csv", "parquet", "json", "orc", "text")

# CSV dialect of the stored extracts: header row, comma separator, double
# quotes around fields that need them and doubled quotes inside.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}

# An empty field is null and "" is empty text.  Spark reads both as null if its
# null text is empty, so that is set to a character that no field consists of.
READ_EMPTY_TEXT = {"nullValue": "\0"}


def format_of(filename: str) -> str:
    """The format named by the text after the last dot of `filename`."""
    if "." not in filename:
        raise ValueError(f"{filename!r} has no extension naming its format")
    fmt = filename.rsplit(".", 1)[1].lower()
    if fmt not in FORMATS:
        raise ValueError(f"extension {fmt!r} of {filename!r} names no known format {FORMATS}")
    return fmt


def read_by_extension(spark: SparkSession, filename: str, base_dir: str,
                      schema: StructType | None = None, **options) -> DataFrame:
    """Load `base_dir/filename` in the format its extension names.

    CSV gets the header dialect above; `options` override any default.
    The path may be on any Hadoop-compatible file system.
    """
    fmt = format_of(filename)
    path = f"{base_dir.rstrip('/')}/{filename}"
    defaults = {**CSV_OPTIONS, **READ_EMPTY_TEXT} if fmt == "csv" else {}
    if fmt == "csv" and schema is None:
        defaults["inferSchema"] = "true"
    reader = spark.read.format(fmt).options(**{**defaults, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_schema: bool = True, **options) -> DataFrame:
    """Read a CSV file or folder with a header row.

    With a schema the columns get its names and types, and text that is
    not a valid value of its column becomes null.  Without one, types are
    inferred (one extra pass over the data) or, with `infer_schema=False`,
    every column is text.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **READ_EMPTY_TEXT, **options})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Raw lines of text files in a string column `value`, header lines dropped.

    Every part file of a CSV folder starts with the same header line.  The
    header is the first line of any file that has one unless given; every line
    equal to it is dropped, wherever it occurs.  Lines are kept exactly,
    untrimmed.  Finding the header reads one line, not the table.
    """
    lines = spark.read.text(path)
    if header is None:
        first = lines.first()
        if first is None:
            return lines
        header = first["value"]
    return lines.where(F.col("value") != F.lit(header))


def parse_csv_column(df: DataFrame, schema: StructType, column: str = "value",
                     **options) -> DataFrame:
    """Split a column of CSV lines into the typed columns of `schema`.

    Commas inside double quotes stay in their field and doubled quotes
    stand for one quote.  An empty field, or text that is not a number in a
    numeric column, gives null rather than an error.
    """
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", **READ_EMPTY_TEXT, **options}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col(column), ddl, opts)
    return df.select(parsed.alias("_row")).select("_row.*")
