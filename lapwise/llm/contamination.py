"""Find benchmark items that documents quote, word for word.

A set join with a prefix filter. Each item is cut into windows; a document can only hold a
window if it holds the window's rarest shingle, so only that one is looked up. Rarity is
counted over all documents. The shingle's place gives the place where the window would have
to begin, and the words there are compared exactly. DataFrame functions do all of the work.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.tables import joined_sha256, read_table, same_columns, stored

#: Words per window of an item, and per shingle of a window.
WINDOW, SHINGLE = 13, 3
#: A document is contaminated if at least one in so many of its words is in a window.
HIT_SHARE = 20

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column | str) -> Column:
    """Runs of digits, letters and all characters beyond ASCII; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _small(text: str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _shingle(words: str, at: Column, length: int) -> Column:
    """A hash of `length` words from the zero-based position `at`; null beyond the end."""
    own = F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])
    return F.when(at + length <= F.size(words), own)


def item_windows(items: DataFrame) -> DataFrame:
    """`item`, its id as text, and `window`, an array of words, for each of its windows."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words(_small("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    cut = words.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
    return cut.select("item", F.slice("words", F.col("start"), WINDOW).alias("window")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Each distinct window with all of its shingles and their offsets in it."""
    one = windows.select("window").distinct().withColumn("length", F.least(F.size("window"), F.lit(SHINGLE)))
    each = one.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("length"))))
    hashed = F.coalesce(*[F.when(F.col("length") == n, _shingle("window", F.col("offset"), n)) for n in range(1, SHINGLE + 1)])
    return each.select("window", "length", "offset", hashed.alias("shingle"))


def shingle_places(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Where documents hold any of `shingles`: `doc_id`, `at`, `n_words`, and the words around.

    `around` begins at word `from` and has all that a window over the place could cover.
    """
    known = stored(shingles.select("shingle", "length").distinct(), "item-shingles")
    # Shorter shingles exist only where an item has fewer words than a shingle.
    lengths = sorted(row["length"] for row in known.select("length").distinct().collect())
    words = docs.select("doc_id", _words(_small("text")).alias("words"))
    each = words.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
    found = []
    for length in lengths:
        own = each.withColumn("shingle", _shingle("words", F.col("at"), length))
        held = own.join(known.where(F.col("length") == length).select("shingle"), "shingle", "left_semi")
        begin = F.greatest(F.col("at") - WINDOW + 1, F.lit(0))
        found.append(held.select("doc_id", "shingle", "at", F.size("words").alias("n_words"), begin.alias("from"), F.slice("words", begin + 1, 2 * WINDOW).alias("around")))
    if not found:
        return each.select("doc_id", F.lit(0).cast("long").alias("shingle"), "at", F.lit(0).alias("n_words"), F.lit(0).alias("from"), F.col("words").alias("around")).limit(0)
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything


def window_occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `end` and `window` wherever a document holds a whole window."""
    shingles = _window_shingles(windows)
    places = stored(shingle_places(docs, shingles), "shingle-places")
    counts = places.groupBy("shingle").agg(F.count("*").alias("times"))
    rarest = F.min(F.struct("times", "shingle", "offset")).alias("rarest")
    # A window with a shingle that no document holds cannot occur: it drops out here.
    ranked = shingles.join(counts, "shingle", "left").groupBy("window").agg(rarest, F.count("*").alias("all"), F.count("times").alias("held"))
    prefix = stored(ranked.where("all = held").select("window", "rarest.shingle", "rarest.offset"), "window-prefixes")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    met = places.join(prefix, (places["shingle"] == prefix["shingle"]) & fits & same)
    return met.select("doc_id", start.alias("start"), (start + F.size("window")).alias("end"), "window")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `n_hit`, `items` and `contaminated`.

    `n_hit` counts the words inside any window, `items` has the sorted ids, as text, of the
    items whose windows occur. A-Z count as a-z. An item with fewer words than a window is
    one window; one without words, or null, has none. Rows that repeat an id must repeat its
    text. Documents without words, and all documents where there are no items, are clean.
    """
    windows = stored(item_windows(items), "item-windows")
    found = stored(window_occurrences(docs, windows), "occurrences")
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = found.select("doc_id", "start", "end").distinct().select("doc_id", F.greatest(F.col("end") - reached, F.lit(0)).alias("new"))
    hits = covered.groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    quoted = found.select("doc_id", "window").distinct().join(windows, "window").groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = stored(hits.join(quoted, "doc_id"), "hits").withColumnRenamed("doc_id", "hit_id")
    n_words, n_hit = F.size(_words("text")).cast("long"), F.coalesce("n_hit", F.lit(0))
    counted = docs.select("doc_id", n_words.alias("n_words")).join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    return counted.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without its contaminated rows; all columns stay."""
    bad = stored(contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_gone")).distinct(), "contaminated")
    return same_columns(docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti"), docs.columns)


def benchmark_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is quoted from benchmark items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), joined_sha256(F.col("items")).alias("items_sha256"), "contaminated")
