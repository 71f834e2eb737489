"""Extract the main text of web pages, without menus, adverts and other boilerplate.

Markup tells most of it: an article or main element holds the text, and elements that are
named for navigation, adverts, forms, comments and the like are left out. What is left of all
pages of a host is put together as one stream of tokens with a suffix array, which finds long
runs of tokens that come back on distinct pages. How many pages it takes depends on the markup:

* Blocks of pages without an article or main element, and blocks in elements that have a listed
  name only as a part of theirs, are in question. They go if a few pages repeat them.
* Other blocks go if nearly all pages of the host have them, as notices in plain paragraphs do.
  Articles also quote each other, so fewer pages do not tell.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.tables import read_table, stored

#: Tokens of the shortest run that counts as repeated, and the pages it is on at least.
RUN_TOKENS, RUN_PAGES = 8, 3
#: Share of a block's tokens in repeated runs from which on the block is boilerplate.
COVERED = 0.6
#: Pages of one host whose tokens share a suffix array. Larger hosts are dealt out into
#: several, and the pages that each finds a run on are added up.
HOST_PAGES = 2000
#: Share of a host's pages, and their least number, that have a run which is site-wide.
SITE_SHARE, SITE_PAGES = 0.8, 10
#: Characters of HTML of one host whose tokens share a suffix array for site-wide runs. Such runs
#: are on most pages of each part, so larger hosts are dealt out and no counts are added up.
SITE_CHARS = 1 << 24

#: Elements whose content is never main text, by name and by class, id or role.
_LEFT_OUT = frozenset("nav footer aside form button select textarea template noscript iframe svg canvas object dialog menu head".split())
_LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe nav navigation navbar menu breadcrumb breadcrumbs "
    "sidebar footer comment comments respond replies share sharing social related recommended pagination pager complementary contentinfo".split()
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section "
    "summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(script|style)\b[^>]*>(?:.*?</\1\s*>|.*)|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that a start tag closes if they are still open, back to the element that holds them.
_ITEMS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
    "tbody": (("thead", "tbody", "tfoot"), ("table",)), "tfoot": (("thead", "tbody", "tfoot"), ("table",)),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
}
#: Blocks that may stand inside a paragraph without ending it do not exist, but for table parts.
_ENDS_PARAGRAPH = _BLOCKS - frozenset("body caption html option tbody td tfoot th thead title tr".split())
#: Ids of these mark places in an article, whatever they are called.
_PLACES = frozenset("section h1 h2 h3 h4 h5 h6".split())


def _host() -> Column:
    """The host of the column `url`; pages without one share the host of an empty name."""
    return F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))


def _names(name: str, attributes: str, in_article: bool) -> list[str]:
    """The classes, roles and ids that say what an element is for."""
    if "=" not in attributes:
        return []
    found = [a or b or c for kind, a, b, c in _NAMES.findall(attributes) if not (in_article and name in _PLACES and kind.lower() == "id")]
    return " ".join(found).lower().split()


def _is_left_out(name: str, names: list[str], in_article: bool) -> bool:
    if name in _LEFT_OUT or name == "header" and not in_article:
        return True
    return name not in ("html", "body") and not _LEFT_OUT_WORDS.isdisjoint(names)


def _is_doubtful(names: list[str]) -> bool:
    """Whether a part of a name is a listed word, as in has-sidebar or related-work."""
    return any(not _LEFT_OUT_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", name)) for name in names)


class _OpenElements:
    """The elements that are open at a place of a page, and how many of them matter there."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, bool, bool, bool]] = []
        self.left_out = self.doubtful = self.articles = 0

    def open(self, name: str, left_out: bool, doubtful: bool, article: bool) -> None:
        self.stack.append((name, left_out, doubtful, article))
        self.left_out += left_out
        self.doubtful += doubtful
        self.articles += article

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            _, left_out, doubtful, article = self.stack.pop()
            self.left_out -= left_out
            self.doubtful -= doubtful
            self.articles -= article

    def innermost(self, names: Iterable[str], within: Iterable[str] = ()) -> int | None:
        """The depth of the innermost open element of these names, not looking out of `within`."""
        for depth in range(len(self.stack) - 1, -1, -1):
            name = self.stack[depth][0]
            if name in names:
                return depth
            if name in within:
                return None
        return None


def page_blocks(page: str) -> tuple[list[str], list[bool]]:
    """The blocks of text that markup does not rule out, and which of them are in question.

    An article or main element vouches for its blocks, except in elements with a doubtful
    name; then blocks outside of it are left out. Without one, all blocks are in question.
    Paragraphs, list items, table cells and the like end where the next one begins, as their
    end tags may be missing.
    """
    inside: list[tuple[str, bool]] = []
    outside: list[tuple[str, bool]] = []
    parts: list[str] = []
    elements, vouched = _OpenElements(), False

    def end_block() -> None:
        if parts:
            block = " ".join("".join(parts).split())
            parts.clear()
            if block:
                (inside if elements.articles else outside).append((block, not elements.articles or elements.doubtful > 0))

    at = 0
    for found in _MARKUP.finditer(page):
        if not elements.left_out and found.start() > at:
            parts.append(html.unescape(page[at : found.start()]))
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            end_block()
        elif name == "br":
            parts.append(" ")
        if found[2]:
            # An end tag reaches out of a list item or cell only to what holds the item.
            within = _ITEMS[name][1] if name in _ITEMS else () if name in _BLOCKS else _BLOCKS
            depth = elements.innermost((name,), within)
            if depth is not None:
                elements.close_from(depth)
            continue
        if name in _ENDS_PARAGRAPH:
            depth = elements.innermost(("p",), _BLOCKS)
            if depth is not None:
                elements.close_from(depth)
        if name in _ITEMS:
            depth = elements.innermost(*_ITEMS[name])
            if depth is not None:
                elements.close_from(depth)
        if name in _VOID:
            continue
        in_article = elements.articles > 0
        names = _names(name, found[4], in_article)
        left_out, article = _is_left_out(name, names, in_article), name in ("article", "main")
        if article and not left_out and not in_article:
            # An element left open before it must not swallow the article.
            elements.close_from(0)
            vouched = True
        doubtful = in_article and not left_out and name in _BLOCKS and _is_doubtful(names)
        elements.open(name, left_out, doubtful, article and not left_out and not elements.left_out)
    if not elements.left_out:
        parts.append(html.unescape(page[at:]))
    end_block()
    blocks = inside if vouched else outside
    return [block for block, _ in blocks], [in_question for _, in_question in blocks]


def count_runs(tokens: np.ndarray, pages: np.ndarray, run: int = RUN_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct run of `run` tokens, and the number of pages that have it.

    `tokens` has the streams of all pages, one after another; `pages` tells the page of each.
    The suffix array is sorted by doubling, only as far as the first `run` tokens.
    """
    n = len(tokens)
    starts = np.arange(max(n - run + 1, 0))
    starts = starts[pages[starts] == pages[starts + run - 1]]
    if not len(starts):
        return starts, starts
    rank, known = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1, 1
    while known < run:
        step = min(known, run - known)
        ahead = np.zeros(n, np.int64)
        ahead[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 2) + ahead, return_inverse=True)[1].astype(np.int64) + 1
        known += step
    suffixes = starts[np.lexsort((pages[starts], rank[starts]))]
    new_run = np.append(True, rank[suffixes[1:]] != rank[suffixes[:-1]])
    new_page = new_run | np.append(True, pages[suffixes[1:]] != pages[suffixes[:-1]])
    firsts = np.flatnonzero(new_run)
    return suffixes[firsts], np.add.reduceat(new_page.astype(np.int64), firsts)


def _token_stream(pages: Sequence[list[str]] | pd.Series) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Hashes of the words of all pages, the page of each, and the words in each block."""
    words = [[block.lower().split() for block in blocks] for blocks in pages]
    sizes = [[len(block) for block in page] for page in words]
    tokens = pd.util.hash_array(np.array([w for page in words for block in page for w in block], object))
    return tokens, np.repeat(np.arange(len(pages)), [sum(s) for s in sizes]), sizes


def _run_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of the run that begins at each token; the same on every host and machine."""
    places = max(len(tokens) - RUN_TOKENS + 1, 0)
    hashes = np.zeros(places, np.uint64)
    for k in range(RUN_TOKENS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + tokens[k : k + places]
    return hashes.view(np.int64)


def _runs_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The runs in one part of a host with their number of pages. A part that is the whole
    host needs only those on enough pages."""
    tokens, pages, _ = _token_stream(rows["blocks"])
    places, counts = count_runs(tokens, pages)
    enough = counts >= (RUN_PAGES if rows["parts"].iloc[0] == 1 else 1)
    return pd.DataFrame({"host": rows["host"].iloc[0], "part": rows["part"].iloc[0], "run": _run_hashes(tokens)[places[enough]], "pages": counts[enough]})


def _repeated_blocks(rows: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """Which blocks of each page consist mostly of the given runs."""
    tokens, pages, sizes = _token_stream(rows["blocks"])
    covered, repeated, at = _covered(tokens, pages, runs["run"].to_numpy(np.int64)), [], 0
    for lengths in sizes:
        ends = at + np.cumsum(lengths)
        repeated.append([bool(covered[end - length : end].mean() >= COVERED) for end, length in zip(ends, lengths, strict=True)])
        at = ends[-1]
    return pd.DataFrame({"host": rows["host"], "content": rows["content"], "repeated": repeated})


def _covered(tokens: np.ndarray, pages: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which tokens are in one of the given runs; a run does not reach over two pages."""
    found = np.flatnonzero(np.isin(_run_hashes(tokens), runs))
    found = found[pages[found] == pages[found + RUN_TOKENS - 1]]
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + RUN_TOKENS, -1)
    return np.cumsum(change[:-1]) > 0


def _site_runs_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The runs that nearly all distinct pages in one part of a host have."""
    distinct = rows["tokens"].drop_duplicates()
    runs = np.empty(0, np.int64)
    if len(distinct) >= SITE_PAGES:
        streams = [np.frombuffer(t, np.uint32) for t in distinct]
        tokens = np.concatenate(streams).astype(np.uint64)
        places, counts = count_runs(tokens, np.repeat(np.arange(len(streams)), [len(s) for s in streams]))
        runs = _run_hashes(tokens)[places[counts >= max(SITE_PAGES, SITE_SHARE * len(streams))]]
    return pd.DataFrame({"host": rows["host"].iloc[0], "run": runs})


def site_wide_runs(pages: DataFrame) -> DataFrame:
    """`host` and `site_runs`, the hashes of its site-wide runs, of `pages` with `host` and `html`.

    Only hosts that have such runs are listed. Since a run is on most pages, a host has hardly
    more of them than a page has words. Pages with equal words count as one page.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Page by page, as the words of a whole batch take much memory.
            streams = [_token_stream([page_blocks(page.as_py() or "")[0]])[0].astype(np.uint32).tobytes() for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(streams, pa.binary())], names=["host", "tokens"])

    # At most one host for each SITE_CHARS of the table, so this is small.
    large = pages.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / SITE_CHARS).alias("parts")).where("parts > 1")
    words = pages.select("host", "html").mapInArrow(read, "host string, tokens binary").where(F.length("tokens") > 0)
    dealt = words.join(F.broadcast(large), "host", "left").withColumn("part", F.pmod(F.xxhash64("tokens"), F.coalesce("parts", F.lit(1))))
    runs = dealt.select("host", "part", "tokens").groupBy("host", "part").applyInPandas(_site_runs_of_part, "host string, run long")
    return stored(runs.groupBy("host").agg(F.collect_set("run").alias("site_runs")), "site-runs")


def _without_site_runs(blocks: list[str], in_question: list[bool], runs: np.ndarray) -> tuple[list[str], list[bool]]:
    """The blocks of a page but for those not in question that site-wide runs cover.

    If these are most of the page's words, its host has near copies of one article: all stay.
    """
    tokens, pages, (sizes,) = _token_stream([blocks])
    if len(tokens) < RUN_TOKENS:
        return blocks, in_question
    covered, ends = _covered(tokens.astype(np.uint32).astype(np.uint64), pages, runs), np.cumsum(sizes)
    goes = [not doubt and covered[end - size : end].mean() >= COVERED for end, size, doubt in zip(ends, sizes, in_question, strict=True)]
    if 2 * sum(size for size, go in zip(sizes, goes, strict=True) if go) > len(tokens):
        return blocks, in_question
    return [b for b, go in zip(blocks, goes, strict=True) if not go], [q for q, go in zip(in_question, goes, strict=True) if not go]


def without_boilerplate(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text` of pages with `row`, `blocks` and `in_question`: the blocks
    but for those in question that mostly repeat what other pages of the host have.

    Pages of a host with equal blocks count as one page.
    """
    pages = pages.withColumn("host", _host()).withColumn("content", F.sha2(F.array_join("blocks", "\n").cast("binary"), 256))
    distinct = pages.groupBy("host", "content").agg(F.min("row").alias("row"))
    parts = distinct.groupBy("host").agg(F.ceil(F.count("*") / HOST_PAGES).alias("parts"))
    dealt = distinct.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")))
    dealt = stored(dealt.join(pages.select("row", "blocks"), "row"), "distinct-pages")
    counted = stored(dealt.groupBy("host", "part").applyInPandas(_runs_of_part, "host string, part long, run long, pages long"), "page-runs")
    often = counted.groupBy("host", "run").agg(F.sum("pages").alias("on")).where(F.col("on") >= RUN_PAGES).select("host", "run")
    runs = counted.join(often, ["host", "run"]).select("host", "part", "run")
    judged = dealt.groupBy("host", "part").cogroup(runs.groupBy("host", "part")).applyInPandas(_repeated_blocks, "host string, content string, repeated array<boolean>")
    kept = F.filter(F.arrays_zip("blocks", "in_question", "repeated"), lambda b: ~(b["in_question"] & b["repeated"]))
    return pages.join(judged, ["host", "content"]).select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["blocks"]), "\n").alias("text"))


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text` for every row of `pages`.

    A null or empty page, or one without main text, has an empty text. Rows that repeat an id
    are judged each on their own; a null url counts as a host of its own.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, blocks, in_question = [], [], []
            for page, runs in zip(batch["html"], batch["site_runs"], strict=True):
                found, doubtful = page_blocks(page.as_py() or "")
                if found and runs.is_valid:
                    found, doubtful = _without_site_runs(found, doubtful, runs.values.to_numpy())
                is_open = any(doubtful)
                texts.append(None if is_open else "\n".join(found))
                blocks.append(found if is_open else None)
                in_question.append(doubtful if is_open else None)
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(blocks, pa.list_(pa.string())), pa.array(in_question, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "blocks", "in_question"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html", _host().alias("host"))
    marked = pages.join(site_wide_runs(pages), "host", "left").select("page_id", "url", "html", "site_runs")
    read = marked.mapInArrow(parse, f"page_id {id_type}, url string, text string, blocks array<string>, in_question array<boolean>")
    # Few pages have blocks in question. The texts of the others are not kept: reading their
    # markup again takes less than a copy of them on disk.
    in_question = stored(read.where("text is null").drop("text").withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    return read.where("text is not null").select("page_id", "url", "text").union(without_boilerplate(in_question))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
