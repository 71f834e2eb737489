"""Find credentials in documents and tell live-looking ones from widely copied examples.

Patterns propose candidates. Their hashes are then counted over the whole corpus by distinct
repositories and owners: a value that several owners have is an example from some manual or
tutorial; one that a single owner has, and that looks random, may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.spans import count_kind, matches, span_texts
from lapwise.llm.tables import joined_sha256, read_table, stored

KINDS = ["assign", "access", "hex"]
#: Owners from which on a value counts as a widely copied example.
WIDE_OWNERS = 3
#: Distinct characters that a live-looking value has at least.
LIVE_CHARACTERS = 8

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""


def candidates(text: Column) -> Column:
    """Spans `start`, `place` (of the kind in KINDS), `end`, `kind` and `value` (a hash),
    sorted; `varied` tells whether the value has enough distinct characters to be live."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(matches(text, _ASSIGNED % "+", _ASSIGNED % "{8}", 1), lambda m: F.length(m["part"]) >= 8)
    access = F.filter(matches(text, "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}"), lambda m: F.length(m["match"]) >= 16)
    # A run of 32 or more is matched from its first character, as a search for any run would.
    hexes = matches(text, "[0-9a-f]{32,}", "[0-9a-f]{32}")

    def kind(found: Column, place: int) -> Column:
        distinct = lambda m: F.size(F.array_distinct(F.split(m["part"], "")))
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(KINDS[place]).alias("kind"),
            F.xxhash64(m["part"]).alias("value"), (distinct(m) >= LIVE_CHARACTERS).alias("varied"),
        ))

    return F.array_sort(F.concat(kind(assigned, 0), kind(access, 1), kind(hexes, 2)))


def secret_spans(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `spans`, `n_live` and `n_example`.

    `spans` is what `candidates` finds. `n_live` counts spans whose value a single owner has
    and that looks random, `n_example` those that at least WIDE_OWNERS owners have. A null
    text has no spans; documents without a repository or owner count as one unnamed one.
    Rows that repeat an id add up; an empty table gives an empty result.
    """
    unnamed = F.lit("")
    found = stored(docs.select(
        "doc_id", F.coalesce(repository.cast("string"), unnamed).alias("repository"), F.coalesce(owner.cast("string"), unnamed).alias("owner"),
        candidates(F.col("text")).alias("spans"),
    ), "secret-candidates")
    each = found.select("doc_id", "repository", "owner", F.inline("spans"))
    spread = stored(each.groupBy("value").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")), "secret-owners")
    wide = F.col("owners") >= WIDE_OWNERS
    live = (F.col("owners") == 1) & F.col("varied")
    counts = each.join(spread, "value").groupBy("doc_id").agg(F.count_if(live).alias("n_live"), F.count_if(wide).alias("n_example"))
    counts = counts.withColumnRenamed("doc_id", "of_id")
    return found.join(counts, F.col("doc_id").eqNullSafe(F.col("of_id")), "left").select(
        "doc_id", "spans", F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document. A source is both repository and owner, unless its name has
    the form owner/repository."""
    source = F.col("source")
    found = secret_spans(read_table(spark, sf_dir, "documents"), source, F.substring_index(source, "/", 1))
    texts = span_texts(F.col("spans"))
    counts = [count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, joined_sha256(texts).alias("base_sha256"), F.array_join(texts, ",").alias("spans"), "n_live", "n_example")
