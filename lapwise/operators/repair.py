"""Filling in what the timing feed left out about a car's tyres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.expressions import UNKNOWN_COMPOUNDS
from lapwise.sources.schema import DRIVER_KEY

RUN_KEY = [*DRIVER_KEY, "_run"]


def repaired_stints(laps: DataFrame) -> DataFrame:
    """`laps` with missing stint, compound and tyre age filled in, and `filled`, how many were.

    A car keeps its tyres between visits to the pits. So a missing value takes that of the
    nearest laps before and after it in the same run between stops: of one side if only one has
    it, of both if they agree. Otherwise it stays as delivered. Tyre age is compared and carried
    on as its distance from the lap number, which stays the same within a run. All windows share
    the exchange by driver; a run is a few dozen laps.
    """
    in_turn = Window.partitionBy(*DRIVER_KEY).orderBy("lap_number")
    begins = (
        F.coalesce(F.lag("lap_number").over(in_turn) != F.col("lap_number") - 1, F.lit(True))
        | F.lag("pit_in_time").over(in_turn).isNotNull()
        | F.col("pit_out_time").isNotNull()
    )
    run = Window.partitionBy(*RUN_KEY).orderBy("lap_number")
    known = {
        "stint": F.col("stint"),
        "compound": F.when(~F.col("compound").isin(UNKNOWN_COMPOUNDS), F.col("compound")),
        "tyre_life": F.col("tyre_life") - F.col("lap_number"),
    }

    def filling(value: Column) -> Column:
        before = F.last(value, ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, -1))
        after = F.first(value, ignorenulls=True).over(run.rowsBetween(1, Window.unboundedFollowing))
        agreed = F.coalesce(before, after)
        return F.when(value.isNull() & (F.coalesce(after, before) == agreed), agreed)

    runs = laps.withColumn("_starts", begins.cast("int")).withColumn("_run", F.sum("_starts").over(in_turn))
    found = runs.withColumns({f"_{name}": filling(value) for name, value in known.items()})
    found = found.withColumn("_tyre_life", F.col("_tyre_life") + F.col("lap_number"))
    filled = sum((F.col(f"_{name}").isNotNull().cast("int") for name in known), F.lit(0))
    return found.select(*[F.coalesce(f"_{c}", c).alias(c) if c in known else F.col(c) for c in laps.columns], filled.alias("filled"))
