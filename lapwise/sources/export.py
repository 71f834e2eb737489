"""Exporting lap tables: headed CSV folders and the published SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.sources.schema import LAP_COLUMNS, LAP_SCHEMA

# CSV options that keep text exactly as stored: no trimming, UTF-8, quotes escaped,
# and an empty unquoted field meaning null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field comes in as a mark that no text holds, and so as null, while a
# quoted one stays an empty text.
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": ""}


# Text may hold line ends, so a file is read whole by one task: files stay below some 100 MB.
ROWS_PER_FILE = 500_000


def write_laps_csv(laps: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write laps as a headed CSV folder, replacing earlier output."""
    laps.select(*LAP_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_laps_csv(spark: SparkSession, path: str, schema: T.StructType = LAP_SCHEMA) -> DataFrame:
    """Read a headed lap CSV folder with the declared schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS | READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Names under which the three analysis tables are published for SQL.
PUBLISHED = ["laps", "stints", "pit_stops"]


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table under `path/<name>` (replacing earlier output), register it as a view
    by name, and return one row per table with its written row count."""
    counts = None
    for name in PUBLISHED:
        target = f"{path.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target)
        written.createOrReplaceTempView(name)
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
