"""Intermediate tables in the shared folder, and column helpers common to the operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.sources.workspace import shared_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the files, not a rerun of what
    made them. The reader also knows the table's size, so Spark can choose its joins by it.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the corpus tables under `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of the column's text form, modulo `divisor`; null ids count as empty text."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return (F.crc32(text.cast("binary")) % divisor).cast("int")


def joined_sha256(parts: Column) -> Column:
    """Lowercase hex SHA-256 of the array's strings, comma-joined."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def same_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Only `columns`, in that order, whatever helper columns were added on the way."""
    return rows.select(*[F.col(f"`{c}`") for c in columns])
