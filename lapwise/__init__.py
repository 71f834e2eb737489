"""lapwise: lap-timing analytics on Spark.

Turns raw timing-feed lap records into clean laps, stint and pit-stop tables,
tyre-wear regressions, pit-loss estimates and ranked stop strategies, for any
number of races in one Spark plan.
"""

__version__ = "0.1.0"
