"""The main text of web pages, told from boilerplate by suffix arrays per host.

The pages of a host are read together. Their text is joined into one stream of
words; in its suffix array, word runs that occur on several pages stand next to
each other. What these runs cover is boilerplate, what is left is unique to its
page. Markup is checked last: blocks marked as menu, advert, form and the like
go even where they are unique, and a page with an article element is that
article.

How common a run must be depends on where it stands. Outside articles, a tenth
of the host's pages is enough. Articles quote licences and each other, so text
in them is a site's notice only if at least half of the pages have it; an
article that would lose most of its words is a copy of others and stays whole.

A large host is read in parts of bounded size. A run that is common on a host
is common in one of its parts at least, so each part names its own common runs,
which are then counted over all pages. The result does not depend on the parts.

Defined cases: null and empty html give an empty text; pages without a url form
a host of their own; repeated rows are kept, and pages of equal text count as
one; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from searchlens.llm.arrow import pieces, with_columns
from searchlens.llm.suffixes import suffix_array
from searchlens.llm.tables import written

#: Text of one part of a host.
PART_BYTES = 2_000_000
#: Words in a row that must occur on several pages to be boilerplate.
REPEATED_WORDS = 6
#: Share and least number of a host's pages that have a run of boilerplate, outside articles and in them.
OUTSIDE_SHARE, OUTSIDE_PAGES = 0.1, 2
ARTICLE_SHARE, ARTICLE_PAGES = 0.5, 5

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never read.
SILENT = set("head title script style noscript template svg iframe object select option button textarea canvas audio video".split())
#: Elements and marks (role, class and id) of what surrounds an article.
AROUND = set("nav aside footer form dialog menu".split())
MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments discussion disqus respond cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe signup share sharing social related recommended pagination "
    "login search complementary contentinfo toolbar skip".split()
)
PAGE_HEADER = {"header", "masthead"}
#: Marks that a wrapper of the whole page may have too, as the name of its layout.
LAYOUT = set("sidebar menu nav navbar header footer banner toolbar".split())
#: Elements that leave the head of a page open.
IN_HEAD = set("base link meta noscript script style template title".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)


def _marks(attributes: dict[str, str | None]) -> set[str]:
    """Names that say what an element is for; of a compound name, its first and last part count."""
    found = {(attributes.get("role") or "").lower()}
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        parts = re.split(r"[-_]+", name)
        if parts[0] not in ("has", "no", "with", "without"):
            found |= {parts[0], parts[-1]}
    return found


#: Stands for True where only a form or the name of a layout marks what is around an article.
WRAPPED = 2


class Blocks(HTMLParser):
    """Collects (text, in article, marked as surrounding) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.names: Counter[str] = Counter()  # of the open elements

    def flush(self) -> None:
        if words := " ".join("".join(self.text).split()):
            self.found.append((words, *self.open[-1][1:3]))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_last("p")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.close_last("head")
        if tag in VOID:
            return
        if tag == "li" and self.open[-1][0] == "li":
            self.close_last("li")
        _, article, around, silent = self.open[-1]
        attributes = dict(attrs)
        marks = _marks(attributes)
        if tag in ("article", "main"):
            if around == WRAPPED and not article:
                article, around = WRAPPED, False
            around = around or bool(marks & {"comment", "comments", "related", "sponsored"})
            article = article or not around
        elif tag not in ("html", "body"):
            own = tag in AROUND or bool(marks & MARKS) or (not article and bool(({tag} | marks) & PAGE_HEADER))
            if own and (tag == "form" or tag not in AROUND | PAGE_HEADER) and not marks & (MARKS | PAGE_HEADER) - LAYOUT:
                around = around or WRAPPED
            elif own:
                around = True
        self.open.append((tag, article, around, silent or tag in SILENT or "hidden" in attributes))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.close_last(tag)

    def close_last(self, tag: str) -> None:
        """Close the innermost element of this name, if any is open, and those inside it."""
        while self.names[tag]:
            name = self.open.pop()[0]
            self.names[name] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.text.append(data)


def blocks_of(html: str) -> list[tuple[str, bool, bool]]:
    parser = Blocks()
    # A tag that never ends is not text; the parser would read on to the end for each of them.
    complete = html.rfind(">") + 1
    if unfinished := re.compile("<[a-zA-Z/!?]").search(html, complete):
        html = html[: unfinished.start()]
    parser.feed(html)
    parser.close()
    parser.flush()
    # An article in such a wrapper is the page's own, unless another one stands outside.
    outside = any(article == 1 and not around for _, article, around in parser.found)
    return [(b, bool(article), bool(around) or (outside and article == WRAPPED)) for b, article, around in parser.found]


def run_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of the ``REPEATED_WORDS`` tokens from each place on, where so many follow."""
    words = tokens.astype(np.uint64)
    found = np.zeros(max(0, len(words) - REPEATED_WORDS + 1), dtype=np.uint64)
    for i in range(REPEATED_WORDS if len(found) else 0):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(found)]
    return found.view(np.int64)


def common_runs(tokens: np.ndarray, page_of: np.ndarray, least: float) -> np.ndarray:
    """Hashes of the runs that at least so many pages have; ``page_of`` names each token's page."""
    places, keys = suffix_array(tokens.view(np.uint32), REPEATED_WORDS, REPEATED_WORDS)
    if not len(places):
        return np.zeros(0, dtype=np.int64)
    # Equal runs stand together, in the order of their pages.
    new_run = np.append(True, keys[1:] != keys[:-1])
    new_page = new_run | np.append(True, np.diff(page_of[places]) != 0)
    starts = np.flatnonzero(new_run)
    common = starts[np.add.reduceat(new_page.astype(np.int64), starts) >= least]
    return run_hashes(tokens)[places[common]]


def repeated_blocks(blocks: list[tuple[str, bool, bool]], tokens: np.ndarray, outside: np.ndarray, inside: np.ndarray) -> list[bool]:
    """Which blocks consist for the most part of their host's common runs, outside articles and in them."""
    lengths = np.array([b.count(" ") + 1 for b, *_ in blocks])
    starts = np.append(0, np.cumsum(lengths + 1)[:-1])
    in_article = np.array([article for _, article, _ in blocks])
    repeated = np.zeros(len(blocks), dtype=bool)
    runs = run_hashes(tokens)
    for known, where in ((outside, ~in_article), (inside, in_article)):
        hits = np.isin(runs, known)
        if hits.any():
            covered = np.convolve(hits, np.ones(REPEATED_WORDS)) > 0.5
            repeated |= where & (2 * np.add.reduceat(covered, starts, dtype=np.int64) >= lengths)
    if 2 * lengths[repeated & in_article].sum() > lengths[in_article].sum():
        repeated &= ~in_article
    return repeated.tolist()


def main_text(blocks: list[tuple[str, bool, bool]], repeated: list[bool] | None = None) -> str:
    """The main text of a page, without blocks that its host repeats."""
    repeated = repeated or [False] * len(blocks)
    kept = [(b, article) for (b, article, around), gone in zip(blocks, repeated, strict=True) if not gone and not around]
    has_article = any(article for _, article in kept)
    return "\n\n".join(b for b, article in kept if article or not has_article)


BLOCK = pa.struct([("text", pa.string()), ("article", pa.bool_()), ("around", pa.bool_())])


def _add_blocks(pages: DataFrame, html: str, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, html):
            found = [[dict(zip(("text", "article", "around"), b, strict=True)) for b in blocks_of(t.decode())] for t in texts]
            yield with_columns(batch, keep, {"_blocks": pa.array(found, pa.list_(BLOCK))})

    blocks = T.StructField("_blocks", from_arrow_type(pa.list_(BLOCK)))
    return pages.select(*dict.fromkeys([*keep, html])).mapInArrow(run, T.StructType([*[pages.schema[c] for c in keep], blocks]))


def _tokens(blocks: str) -> Column:
    """Hashes of the words of all blocks; 0 ends each block."""
    words = F.split(F.concat(F.array_join(F.col(f"{blocks}.text"), " \n "), F.lit(" \n")), " ")
    return F.transform(words, lambda w: F.when(w == "\n", 0).otherwise(F.hash(w)))


def _runs_of_hosts(parsed: DataFrame, part_bytes: int) -> DataFrame:
    """(_host, _outside, _inside): hashes of each host's common runs.

    A host has few of them: at most ten times the words of an average page.
    """
    filled = parsed.where(F.size("_blocks") > 0)
    size = F.octet_length(F.array_join("_blocks.text", " ")).alias("_bytes")
    prints = filled.select("_host", F.xxhash64("_blocks.text").alias("_print"), "_row", size)
    first = prints.groupBy("_host", "_print").agg(F.min("_row").alias("_first"), F.min("_bytes").alias("_bytes"))
    first = written(first, "distinct-pages")
    copies = prints.drop("_bytes").join(first, ["_host", "_print"]).where(F.col("_row") != F.col("_first")).select("_row")
    pages = filled.join(written(copies, "page-copies"), "_row", "left_anti").select("_host", "_row", _tokens("_blocks").alias("_tokens"))
    sizes = first.groupBy("_host").agg(F.count("*").alias("_pages"), F.sum("_bytes").alias("_bytes"))
    sizes = written(sizes.where(F.col("_pages") >= OUTSIDE_PAGES), "host-sizes")
    parts = F.ceil(F.col("_bytes") / part_bytes)
    # One key of host and part, so that the parts of a host are dealt out apart.
    part = F.concat_ws(" ", "_host", F.pmod(F.xxhash64("_row"), parts))
    dealt = pages.join(sizes, "_host").select("_host", "_tokens", (parts == 1).alias("_whole"), part.alias("_part"))

    def name_common(table: pa.Table) -> pa.Table:
        least = max(OUTSIDE_SHARE * table.num_rows, OUTSIDE_PAGES if table["_whole"][0].as_py() else 1)
        tokens = [t.values.to_numpy() for t in table["_tokens"]]
        runs = common_runs(np.concatenate(tokens), np.repeat(np.arange(len(tokens)), [len(t) for t in tokens]), least)
        return pa.table({"_host": pa.array([table["_host"][0].as_py()] * len(runs), pa.int64()), "run": pa.array(runs)})

    named = dealt.groupBy("_part").applyInArrow(name_common, "_host long, run long")
    known = written(named.groupBy("_host").agg(F.collect_set("run").alias("_known")), "named-runs")

    def find_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found = [], [np.zeros(0, dtype=np.int64)]
            for host, tokens, runs in zip(*batch.columns, strict=True):
                found.append(np.intersect1d(run_hashes(tokens.values.to_numpy()), runs.values.to_numpy()))
                hosts += [host.as_py()] * len(found[-1])
            yield pa.record_batch({"_host": pa.array(hosts, pa.int64()), "run": pa.array(np.concatenate(found))})

    found = pages.join(known, "_host").select("_host", "_tokens", "_known").mapInArrow(find_known, "_host long, run long")
    counted = found.groupBy("_host", "run").count().join(sizes, "_host")

    def common(share: float, least: int) -> Column:
        return F.collect_list(F.when(F.col("count") >= F.greatest(share * F.col("_pages"), F.lit(least)), F.col("run")))

    return counted.groupBy("_host").agg(
        common(OUTSIDE_SHARE, OUTSIDE_PAGES).alias("_outside"), common(ARTICLE_SHARE, ARTICLE_PAGES).alias("_inside")
    )


def extract_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    keep: tuple[str, ...] = ("page_id", "url"),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """(keep, text, n_chars): the main text of every page and its length in code points."""
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#]*)", 1)))
    parsed = _add_blocks(pages.withColumn("_host", host), html, [*keep, "_host"])
    parsed = written(parsed.withColumn("_row", F.monotonically_increasing_id()), "page-blocks", "zstd")
    runs = written(_runs_of_hosts(parsed, part_bytes), "host-runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page, *arrays in zip(*[batch[c] for c in ("_blocks", "_tokens", "_outside", "_inside")], strict=True):
                blocks = [tuple(b.values()) for b in page.as_py()]
                known = blocks and arrays[1].is_valid and len(arrays[1])
                repeated = repeated_blocks(blocks, *[a.values.to_numpy() for a in arrays]) if known else None
                found.append(main_text(blocks, repeated))
            lengths = pa.array([len(t) for t in found], pa.int64())
            yield with_columns(batch, list(keep), {"text": pa.array(found, pa.string()), "n_chars": lengths})

    results = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    schema = T.StructType([*[pages.schema[c] for c in keep], *results])
    known = parsed.join(runs, "_host", "left").withColumn("_tokens", F.when(F.size("_outside") > 0, _tokens("_blocks")))
    return known.drop("_host", "_row").mapInArrow(run, schema)
