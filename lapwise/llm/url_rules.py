"""Judge urls by host and path rules, and carry decisions over to aliases of a page.

Redirects and canonical links say that two addresses are one page. Connected components over
them carry a block to all aliases; an explicit allow on any alias takes precedence. A url's
own rule always decides for itself. DataFrame functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.components import connected_components
from lapwise.llm.tables import read_table, stored

#: Rules as host, then path: each fits the host and its subdomains, where the path begins so.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_BASE = r"""(?i)<base\b[^>]*\bhref\b[^>]*>"""


def url_host(url: Column) -> Column:
    """From after the first :// up to / ? # or the end; A-Z become small; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        same = (host == of_host) | host.endswith(f".{of_host}")
        fits.append(F.when(same & path.startswith(slash + of_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def rule_verdict(rule: Column, rules: dict[str, str]) -> Column:
    """`allow` or `block` as the rule says; null without one."""
    return F.coalesce(*[F.when(rule == r, F.lit(verdict)) for r, verdict in rules.items()], F.lit(None).cast("string"))


def url_query(url: Column) -> Column:
    """The ? after the path and what follows it up to # or the end; empty without any."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?>.*?://)[^?#]*(\?[^#]+)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """The path with its . and .. steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.array_append(done, step))
    ))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """One name for spellings of an address that servers treat alike; null without a host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_replace(_without_dots(url_path(url)), "/+$", ""), url_query(url)))


def resolved(url: Column, target: Column) -> Column:
    """The full url that `target` means on the page `url`; null if it leads to no other page."""
    origin, path = F.concat(F.lit("http://"), url_host(url)), url_path(url)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path, target))
        .otherwise(F.concat(origin, F.regexp_replace(path, "[^/]*$", ""), F.when(path == "", F.lit("/")).otherwise(F.lit("")), target))
    )


def alias_targets(url: Column, html: Column) -> Column:
    """All urls that the page names as its canonical one or sends its readers on to."""
    def named(element: str, attribute: str) -> Column:
        value = rf"""(?i)\b{attribute}\s*=\s*["']?([^"'\s>]+)"""
        return F.transform(F.regexp_extract_all(html, F.lit(element), F.lit(0)), lambda found: F.replace(F.regexp_extract(found, value, 1), F.lit("&amp;"), F.lit("&")))

    base = F.coalesce(resolved(url, F.get(named(_BASE, "href"), F.lit(0))), url)
    return F.transform(F.concat(named(_CANONICAL, "href"), named(_REFRESH, "url")), lambda target: resolved(base, target))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per row of `pages` (`page_id`, `url`, `html`): `page_id`, `host`, `path`,
    `rule` and `verdict`.

    Without a rule of its own, a page is allowed if any alias has an allow rule, blocked if
    any has a block rule, and else allowed. A null url, or one without ://, has an empty host
    and path and no aliases.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = pages.select("page_id", "url", host.alias("host"), path.alias("path"), alias_targets(F.col("url"), F.col("html")).alias("targets"))
    judged = stored(read.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), _address(F.col("url")).alias("address"), "targets"), "judged-urls")
    links = judged.where("address is not null").select("address", F.explode("targets").alias("to"))
    links = stored(links.select("address", _address(F.col("to")).alias("target"), fitting_rule(url_host(F.col("to")), _without_dots(url_path(F.col("to"))), rules).alias("target_rule")), "links")
    aliases = connected_components(links.select(F.col("address").alias("a"), F.col("target").alias("b")))
    aliases = stored(aliases.select(F.col("node").alias("address"), "component"), "aliases")
    ruled = judged.select("address", "rule").union(links.select("target", "target_rule")).where("address is not null and rule is not null").distinct()
    verdict = rule_verdict(F.col("rule"), rules)
    # "allow" sorts before "block", so the least verdict gives an allow precedence.
    carried = ruled.join(aliases, "address", "left").groupBy(F.coalesce("component", "address").alias("page")).agg(F.min(verdict).alias("carried"))
    grouped = judged.join(aliases, "address", "left").withColumn("page", F.coalesce("component", "address"))
    return grouped.join(carried, "page", "left").select("page_id", "host", "path", "rule", F.coalesce(verdict, "carried", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return judge_urls(read_table(spark, sf_dir, "pages"), RULES)
