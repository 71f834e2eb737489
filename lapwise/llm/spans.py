"""Find pattern matches with their positions, using SQL functions only.

Spark returns the matches of a pattern, or what lies between them, but not where they are.
Put together, the lengths of both give every position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "struct<start: int, end: int, match: string, part: string, before: string>"
#: Elements that are summed up one by one before their sums are.
SUM_BLOCK = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` worked out once, also where `use` has functions over arrays,
    which would otherwise repeat it for every element."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column, levels: int = 3) -> Column:
    """The sums of an integer array up to each of its elements.

    Adding to an array copies it, so sums are taken in small blocks, then over the blocks'
    totals in the same way. The work grows in proportion to the array, not with its square.
    """
    none = F.array().cast("array<int>")
    if not levels:
        add = lambda sums, n: F.array_append(sums, F.coalesce(F.element_at(F.slice(sums, -1, 1), 1), F.lit(0)) + n)
        return F.aggregate(numbers, none, lambda sums, n: F.when(F.size(sums) == 0, F.array(n)).otherwise(add(sums, n)))

    def in_blocks(all_numbers: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(SUM_BLOCK))
        return F.transform(begins, lambda at: running_sums(F.slice(all_numbers, at, SUM_BLOCK), 0))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0)))
        return F.flatten(F.zip_with(blocks, bound(totals, lambda t: F.concat(F.array(F.lit(0)), F.slice(running_sums(t, levels - 1), F.lit(1), F.size(t) - 1))), lambda b, before: F.transform(b, lambda n: n + before)))

    return bound(numbers, lambda n: bound(in_blocks(n), joined))


def matches(text: Column, pattern: str, hint: str, part: int = 0, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of a Java pattern, as an array of MATCH structs.

    Positions count code points from 0, `end` is exclusive, and `part` is the capture group
    of that number. `before` has up to `context` characters in front of the match, reaching back
    over one earlier match at most. `hint` is a pattern found in every text that has a match
    worth keeping: other texts give an empty array after one search.
    """
    none = F.array().cast(f"array<{MATCH}>")

    def placed(found: Column) -> Column:
        whole, gaps, parts = found["whole"], found["gaps"], found["parts"]
        steps = F.zip_with(whole, gaps, lambda m, gap: F.length(m) + F.length(gap))
        before = F.transform(gaps, lambda gap: F.right(gap, F.lit(context))) if context else gaps
        if context:
            tails = lambda values: F.concat(F.array(F.lit("")), values)
            earlier = F.zip_with(before, whole, lambda gap, m: F.concat(gap, F.right(m, F.lit(context))))
            before = F.zip_with(tails(earlier), before, lambda one, gap: F.right(F.concat(F.coalesce(one, F.lit("")), F.coalesce(gap, F.lit(""))), F.lit(context)))
        lines = F.arrays_zip(whole.alias("match"), parts.alias("part"), running_sums(steps).alias("end"), *([F.slice(before, F.lit(1), F.size(whole)).alias("before")] if context else []))
        return F.transform(lines, lambda m: F.struct(
            (m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"), m["match"].alias("match"), m["part"].alias("part"),
            (m["before"] if context else F.lit("")).alias("before"),
        ).cast(MATCH))

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part))
    found = bound(F.struct(whole.alias("whole"), F.split(text, pattern, -1).alias("gaps"), parts.alias("parts")), lambda f: F.struct(
        f["whole"].alias("whole"), F.slice(f["gaps"], F.lit(1), F.size(f["whole"])).alias("gaps"), f["parts"].alias("parts")))
    return F.when(text.rlike(hint), bound(found, placed)).otherwise(none)


def span_texts(spans: Column) -> Column:
    """`kind:start:end` of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
