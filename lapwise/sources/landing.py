"""Landing delivered lap records into a lap table, in full or batch by batch.

The landed table holds one row per (year, gp, driver, lap_number): the valid record
with the latest `received_at`, plus `n_versions` and the sorted receive times of every
distinct valid version seen (`version_times`). Keeping the version times is what makes
merging idempotent: re-applying a batch adds no new times, so counts never double.

Records whose duration text does not parse, or disagrees with `lap_time_seconds`, are
quarantined with a reason and take no further part.

Tables are kept as commits of whole races. A merge reads and writes only the races that a
batch touches, and takes effect in one step at its end (see `commit_races`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lapwise.functions.expressions import DURATION_PATTERN, duration_seconds
from lapwise.sources.schema import LANDED_COLUMNS, LAP_KEY, LAP_RECORD_SCHEMA, RACE_KEY
from lapwise.sources.workspace import stored

# Largest allowed difference between the duration text and lap_time_seconds.
TIME_TOLERANCE_S = 0.0005

RECORD_COLUMNS = [f.name for f in LAP_RECORD_SCHEMA.fields]
STORED_COLUMNS = LANDED_COLUMNS + ["version_times"]
STORED_SCHEMA = T.StructType(
    [LAP_RECORD_SCHEMA[c] for c in LANDED_COLUMNS if c != "n_versions"]
    + [T.StructField("n_versions", T.LongType()), T.StructField("version_times", T.ArrayType(T.TimestampType()))]
)


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add `reason`: null for a valid record, else why it is quarantined."""
    text, secs = F.col("lap_time"), F.col("lap_time_seconds")
    parsed = duration_seconds(text)
    reason = (
        F.when(text.isNotNull() & ~text.rlike(DURATION_PATTERN), F.lit("unparsable_lap_time"))
        .when(text.isNull() != secs.isNull(), F.lit("lap_time_null_mismatch"))
        .when(F.abs(parsed - secs) > TIME_TOLERANCE_S, F.lit("lap_time_disagrees"))
    )
    return records.withColumn("reason", reason)


def valid_records(records: DataFrame) -> DataFrame:
    return with_rejection_reason(records).filter(F.col("reason").isNull()).drop("reason")


COMMIT_SCHEMA = "year int, gp string, version long, commit string"


def latest_versions(valid: DataFrame) -> DataFrame:
    """One stored row per lap from valid records: the latest version, with all version times.

    One exchange on the lap key and one sort, as both windows have the same order; the version
    times of a lap are a handful of timestamps.
    """
    w = Window.partitionBy(*LAP_KEY).orderBy(F.col("received_at").desc())
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        valid.withColumn("version_times", F.sort_array(F.collect_set("received_at").over(w_all)))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .withColumn("n_versions", F.size("version_times").cast("long"))
        .select(*STORED_COLUMNS)
    )


def merge_laps(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two stored lap tables by key: union the version times, keep the latest record."""
    e = existing.select(*LAP_KEY, F.struct(*[c for c in STORED_COLUMNS if c not in LAP_KEY]).alias("_e"))
    b = incoming.select(*LAP_KEY, F.struct(*[c for c in STORED_COLUMNS if c not in LAP_KEY]).alias("_b"))
    j = e.join(b, LAP_KEY, "full_outer")
    take_new = F.col("_e").isNull() | (
        F.col("_b").isNotNull() & (F.col("_b.received_at") > F.col("_e.received_at"))
    )
    rec = F.when(take_new, F.col("_b")).otherwise(F.col("_e"))
    times = F.array_sort(
        F.array_distinct(
            F.concat(
                F.coalesce(F.col("_e.version_times"), F.array().cast("array<timestamp>")),
                F.coalesce(F.col("_b.version_times"), F.array().cast("array<timestamp>")),
            )
        )
    )
    return j.select(
        *LAP_KEY,
        *[rec[c].alias(c) for c in STORED_COLUMNS if c not in LAP_KEY + ["n_versions", "version_times"]],
        F.size(times).cast("long").alias("n_versions"),
        times.alias("version_times"),
    ).select(*STORED_COLUMNS)


def latest_of_both(laps: DataFrame, few: DataFrame) -> DataFrame:
    """The later record of each lap in two lap tables, the second of which is small as a rule.

    Written first, its size is known: a small table then goes to the other one's laps, which need
    not be shuffled. Counts of versions are left out.
    """
    columns = [c for c in LANDED_COLUMNS if c not in [*LAP_KEY, "n_versions"]]
    few = stored(few, "later-records")
    other = few.select(*LAP_KEY, F.struct(*columns).alias("_other"))
    later = F.col("_other.received_at") > F.col("received_at")
    both = laps.join(other, LAP_KEY, "left").select(
        *LAP_KEY, *[F.when(later, F.col("_other")[c]).otherwise(F.col(c)).alias(c) for c in columns]
    )
    in_both = laps.select(*LAP_KEY).join(few.select(*LAP_KEY), LAP_KEY, "left_semi")
    return both.unionByName(few.join(in_both, LAP_KEY, "left_anti").select(*LAP_KEY, *columns))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable parquet table has been written at `path`."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def commit_races(spark: SparkSession, rows: DataFrame, races: DataFrame, path: str) -> None:
    """Replace the rows of `races` in the table at `path`; races without `rows` become empty.

    A table keeps every commit's rows in a folder of their own, and a list of the races that
    each commit replaced. Readers take a race from the last commit that lists it. The list is
    one file and is written last: until then readers see the table as it was, and a commit
    that is broken off leaves nothing that they would read. Other races are not rewritten.
    """
    commit = uuid.uuid4().hex
    before = 0
    if table_exists(spark, f"{path}/races"):
        before = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/races").agg(F.max("version")).first()[0] or 0
    listed = races.select(*RACE_KEY).distinct().select(*RACE_KEY, F.lit(before + 1).cast("long").alias("version"), F.lit(commit).alias("commit"))
    rows.write.partitionBy("year").parquet(f"{path}/rows/commit={commit}")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/races")


def read_races(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that `commit_races` wrote; empty if there is none."""
    if not table_exists(spark, f"{path}/races"):
        return spark.createDataFrame([], schema)
    listed = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/races")
    current = listed.groupBy(*RACE_KEY).agg(F.max_by("commit", "version").alias("commit"))
    stored = T.StructType([*schema.fields, T.StructField("commit", T.StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    return rows.join(current, [*RACE_KEY, "commit"], "left_semi").select(*schema.names)


def read_lap_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored lap table at `path`, columns in stored order."""
    return read_races(spark, path, STORED_SCHEMA)


def write_lap_table(stored: DataFrame, path: str, records: DataFrame | None = None) -> None:
    """Replace the whole lap table at `path`.

    `records`, what the rows were made from, is cheaper to list the races from than the rows.
    """
    spark, races = stored.sparkSession, (stored if records is None else records).select(*RACE_KEY)
    if table_exists(spark, f"{path}/races"):
        races = races.union(spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/races").select(*RACE_KEY))
    commit_races(spark, stored, races, path)


def touched_races(records: DataFrame) -> DataFrame:
    """The races that `records` belong to, written as a small table.

    Its size is then known, so joins with it need not shuffle the laps, and the records are
    not read again for each use.
    """
    return stored(records.select(*RACE_KEY).distinct(), "touched-races")


def merge_records(spark: SparkSession, records: DataFrame, races: DataFrame, path: str) -> None:
    """Merge delivered records, as they are, into the lap table at `path`.

    `races` are the records' races from `touched_races`; further ones keep their laps.
    """
    rows = latest_versions(records)
    if table_exists(spark, f"{path}/races"):
        # A batch holds a few seasons: as plain values they prune the table's year partitions.
        years = [r["year"] for r in races.select("year").distinct().collect()]
        existing = read_lap_table(spark, path).filter(F.col("year").isin(years)).join(races, RACE_KEY, "left_semi")
        rows = merge_laps(existing, rows)
    commit_races(spark, rows, races, path)


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Keep a batch's rejected records under a name made from them: a repeat replaces itself."""
    # Kept for both uses, so that the whole batch is checked once; rejected records are few.
    rejected = checked.filter(F.col("reason").isNotNull()).persist()
    try:
        total = rejected.agg(F.count("*"), F.sum(F.xxhash64(*rejected.columns).cast("decimal(38,0)"))).first()
        rejected.write.mode("overwrite").parquet(f"{path}/batch={total[0]}_{total[1] or 0}")
    finally:
        rejected.unpersist()


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, quarantine_path: str | None = None) -> None:
    """Merge the valid ones of delivered records into the lap table at `path`.

    Rejected records go to `quarantine_path` if given. Merging a batch again changes nothing.
    """
    checked = with_rejection_reason(batch.select(*RECORD_COLUMNS))
    if quarantine_path:
        write_quarantine(checked, quarantine_path)
    merge_records(spark, checked.filter(F.col("reason").isNull()).drop("reason"), touched_races(batch), path)
