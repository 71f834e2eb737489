"""Column expressions and the fixed vocabularies of the timing feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dry tyre compounds, in the order used for tie-breaking and report columns.
DRY_COMPOUNDS = ["SOFT", "MEDIUM", "HARD"]
# Wet-weather compounds; the first lap on one marks the rain onset.
WET_COMPOUNDS = ["INTERMEDIATE", "WET"]
# What the feed writes when it does not know the compound.
UNKNOWN_COMPOUNDS = ["UNKNOWN", "TEST_UNKNOWN"]
# Track status code of a green-flag lap; any other code means the field was slowed.
GREEN = "1"

# Digits of a track status code; a lap's code lists every state seen during the lap
# ("45" is a safety car followed by a red flag). 1 green, 2 yellow flag, 4 safety car,
# 5 red flag, 6 virtual safety car deployed, 7 virtual safety car ending.
YELLOW_DIGITS = "2"
SAFETY_CAR_DIGITS = "4"
RED_FLAG_DIGITS = "5"
VIRTUAL_SAFETY_CAR_DIGITS = "67"

# Pattern of a lap duration as the feed writes it, e.g. "0 days 00:01:23.456000".
DURATION_PATTERN = r"^(\d+) days (\d{2}):(\d{2}):(\d{2}(\.\d+)?)$"


def duration_seconds(text: Column) -> Column:
    """Seconds in a 'D days HH:MM:SS.ffffff' duration; null when null or unparsable.

    The arithmetic runs in decimal so that millisecond values stay exact.
    """
    ok = text.rlike(DURATION_PATTERN)
    # The pattern fixes where each part stands, so none needs it again.
    clock = F.substring_index(text, " ", -1)
    minutes = F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")
    secs = (
        F.substring_index(text, " ", 1).cast("decimal(12,0)") * 86400
        + minutes * 60
        + F.substring_index(text, ":", -1).cast("decimal(18,9)")
    )
    return F.when(ok, secs.cast("double"))


def is_green(status: Column) -> Column:
    """True when the track status is exactly the green code; false for null."""
    return F.coalesce(status == F.lit(GREEN), F.lit(False))


def round_to(col: Column, places: int) -> Column:
    """Round half away from zero to `places` decimals."""
    return F.round(col, places)


def compound_rank(col: Column) -> Column:
    """Position of a dry compound in SOFT < MEDIUM < HARD order (null otherwise)."""
    return (
        F.when(col == "SOFT", F.lit(0))
        .when(col == "MEDIUM", F.lit(1))
        .when(col == "HARD", F.lit(2))
    )


def neutral_kind(status: Column) -> Column:
    """Strongest neutralisation in a track status code (or a concatenation of codes).

    'red_flag' over 'safety_car' over 'virtual_safety_car' over 'yellow'; null when the
    code holds none of them (green, or null).
    """

    def has(digits: str) -> Column:
        return status.rlike(f"[{digits}]")

    return (
        F.when(has(RED_FLAG_DIGITS), F.lit("red_flag"))
        .when(has(SAFETY_CAR_DIGITS), F.lit("safety_car"))
        .when(has(VIRTUAL_SAFETY_CAR_DIGITS), F.lit("virtual_safety_car"))
        .when(has(YELLOW_DIGITS), F.lit("yellow"))
    )
