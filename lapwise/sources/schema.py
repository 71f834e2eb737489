"""Declared schemas of the inputs and of the landed lap table.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

RACE_KEY = ["year", "gp"]
DRIVER_KEY = RACE_KEY + ["driver"]
LAP_KEY = DRIVER_KEY + ["lap_number"]
STINT_KEY = DRIVER_KEY + ["stint"]

LAP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("driver", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("lap_time", T.StringType()),
        T.StructField("stint", T.IntegerType()),
        T.StructField("compound", T.StringType()),
        T.StructField("tyre_life", T.IntegerType()),
        T.StructField("pit_in_time", T.DoubleType()),
        T.StructField("pit_out_time", T.DoubleType()),
        T.StructField("track_status", T.StringType()),
        T.StructField("is_accurate", T.BooleanType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gp", T.StringType()),
        T.StructField("lap_time_seconds", T.DoubleType()),
        T.StructField("lap_start_date", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RACE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gp", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("race_start", T.TimestampType()),
        T.StructField("scheduled_laps", T.IntegerType()),
        T.StructField("circuit_km", T.DoubleType()),
        T.StructField("pace_cutoff_lap", T.IntegerType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gp", T.StringType()),
        T.StructField("n_stops", T.IntegerType()),
        T.StructField("pit_loss_s", T.DoubleType()),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The twelve lap columns every analysis works with, in published order.
LAP_COLUMNS = [
    "year",
    "gp",
    "driver",
    "lap_number",
    "stint",
    "compound",
    "tyre_life",
    "lap_time_seconds",
    "pit_in_time",
    "pit_out_time",
    "track_status",
    "is_accurate",
]

LAP_SCHEMA = T.StructType([LAP_RECORD_SCHEMA[c] for c in LAP_COLUMNS])

# Columns of the landed lap table: the lap columns plus arrival bookkeeping.
LANDED_COLUMNS = LAP_COLUMNS + ["lap_start_date", "received_at", "n_versions"]
