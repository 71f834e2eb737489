"""Exact medians and ranks in groups of any size.

Values are first counted by narrow ranges, which partial aggregation keeps small, and the
counts are summed up in order. Only the values of one range are then ordered among
themselves, so no task holds a whole group. Callers should pass rows that are cheap to read
twice, such as a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.sources.workspace import stored

# Width of a range in the unit of the values. For lap times in seconds, a race then has some
# hundred counts and each range a small part of its laps.
RANGE_WIDTH = 0.05


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys`, where null equals null; each key appears once in the result."""
    renamed = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


def _range_of(value: str) -> Column:
    return F.floor(F.col(value) / RANGE_WIDTH)


def _range_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and `_range`: its rows `_in`, those in lower ranges `_below`, the group's `_all`."""
    group = Window.partitionBy(*keys)
    return (
        rows.groupBy(*keys, "_range")
        .agg(F.count(F.lit(1)).alias("_in"))
        .withColumn("_below", F.sum("_in").over(group.orderBy("_range")) - F.col("_in"))
        .withColumn("_all", F.sum("_in").over(group))
    )


def group_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """`keys` and the median of `value` as `name`; nulls do not count, groups without values have no row."""
    known = rows.filter(F.col(value).isNotNull()).select(*keys, value, _range_of(value).alias("_range"))
    # The one or two places in the middle, counted from 1.
    first, second = F.ceil(F.col("_all") / 2), F.floor(F.col("_all") / 2) + 1
    middle = _range_counts(known, keys).filter((F.col("_below") < second) & (F.col("_below") + F.col("_in") >= first))
    # One or two rows per group. Written first, its size is known: a small table then goes to the
    # values, so that only those in the middle are shuffled.
    middle = stored(middle, "middle-ranges")
    values = join_groups(known, middle, [*keys, "_range"]).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_same"), F.first("_below").alias("_below"), F.first("_all").alias("_all")
    )
    group = Window.partitionBy(*keys)
    last = F.min("_below").over(group) + F.sum("_same").over(group.orderBy(value))
    placed = values.withColumn("_last", last)
    return (
        placed.filter((F.col("_last") - F.col("_same") < second) & (F.col("_last") >= first))
        .groupBy(*keys)
        .agg(F.avg(value).alias(name))
    )


def ranked(rows: DataFrame, keys: list[str], value: str, rank: str, size: str) -> DataFrame:
    """`rows` with the ascending rank of `value` in its group, ties sharing one, and the group's size.

    Rows with a null value are left out.
    """
    known = rows.filter(F.col(value).isNotNull()).withColumn("_range", _range_of(value))
    within = F.rank().over(Window.partitionBy(*keys, "_range").orderBy(value))
    return (
        join_groups(known, _range_counts(known, keys), [*keys, "_range"])
        .withColumn(rank, (F.col("_below") + within).cast("int"))
        .withColumn(size, F.col("_all").cast("long"))
        .drop("_range", "_in", "_below", "_all")
    )
