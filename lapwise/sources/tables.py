"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.schema import LAP_RECORD_SCHEMA, RACE_EVENT_SCHEMA, SCENARIO_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (a `<name>.parquet` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_lap_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lap records, one row per record as the timing feed sent it."""
    return spark.read.schema(LAP_RECORD_SCHEMA).parquet(table_path(base_dir, "lap_records"))


def read_race_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published race calendar, re-published listings included."""
    return spark.read.schema(RACE_EVENT_SCHEMA).parquet(table_path(base_dir, "race_events"))


def read_strategy_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """What-if requests for stop strategy."""
    return spark.read.schema(SCENARIO_SCHEMA).parquet(table_path(base_dir, "strategy_scenarios"))
