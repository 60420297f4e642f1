"""Main text of web pages, with the help of each site's style tree.

Pages of one host share a template.  Their DOMs are merged into one tree;
its nodes are known by the path of tags and classes that leads to them.  A
node matters if its pages lay it out differently or, above all, if they fill
it with different text; what repeats from page to page is template.

Elements that say what they are (``nav``, ``footer``, ``form``, a class
``ad``) go first, as adverts and notices change from page to page and would
look important.  Where a page marks its ``article`` or ``main`` part, the
text is that part; the style tree decides on everything else.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
NOISE = set("aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
NOISE_NAMES = set(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter
    notice notices pagination popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
CONTENT_NAMES = set("article body content entry main page post story text".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What an opening tag closes if it is still open, and where that search ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table article section div main aside nav body".split())


_HOST_PARTS = 64


class Block(NamedTuple):
    """Text between two block boundaries."""

    path: str
    main: bool
    text: str


class _Open(NamedTuple):
    tag: str
    path: str
    noise: bool
    main: bool


def _attributes(written: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_noise(tag: str, attributes: dict[str, str], inside_main: bool) -> bool:
    """Whether an element says that it is no content.

    Inside an article only whole names count: its ids and classes often tell
    what a section is about (``search-algorithms``), as a heading's id always does."""
    if tag in NOISE and not (tag == "header" and inside_main):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _UNSEEN.search(attributes.get("style", "")):
        return True
    for kind in ("class", "id", "role"):
        for value in attributes.get(kind, "").lower().split():
            if inside_main:
                if value in NOISE_NAMES and not (kind == "id" and tag in HEADINGS):
                    return True
                continue
            names = set(_NAME.findall(value))
            if names & NOISE_NAMES and not names & CONTENT_NAMES or names & {"comment", "comments", "share"}:
                return True
    return False


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, without those of elements that are noise by name."""
    page, found, words = page or "", [], []
    stack = [_Open("", "", False, False)]

    def flush() -> None:
        top = stack[-1]
        if words and not top.noise and (text := _SPACE.sub(" ", html.unescape("".join(words))).strip()):
            found.append(Block(top.path, top.main, text))
        words.clear()

    def close(tags: set[str], scopes: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                flush()
                del stack[k:]
                return
            if stack[k].tag in scopes:
                return

    at = 0
    while match := _TAG.search(page, at):
        words.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag in BLOCKS:
                flush()
            close({tag}, set())
        elif tag in VOID:
            if tag in BLOCKS:
                flush()
            elif tag == "br":
                words.append(" ")
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            if tag in BLOCKS:
                flush()
                close({"p"}, SCOPES)
            if tag in CLOSES:
                close(CLOSES[tag], SCOPES)
            top, attributes = stack[-1], _attributes(match[3]) if match[3] else {}
            noise = top.noise or _is_noise(tag, attributes, top.main)
            if noise != top.noise:
                flush()
            if tag in BLOCKS or noise != top.noise:
                named = attributes.get("class", "")
                stack.append(_Open(tag, f"{top.path}/{tag}" + (f".{named}" if named else ""), noise, top.main or tag in ("article", "main")))
            elif match[3].rstrip().endswith("/"):
                continue
            else:
                stack.append(top._replace(tag=tag))
    words.append(page[at:])
    flush()
    return found


def style_tree(pages: DataFrame, least_pages: int = 4, depth_weight: float = 0.9, threshold: float = 0.3) -> DataFrame:
    """Unimportant nodes of every host's merged tree: ``host`` and ``unimportant`` paths.

    A text's entropy over m pages is log_m of the pages that show it: 1 for
    text on all pages, 0 for text on one.  The content part of a node's
    importance is 1 less the mean entropy of its texts, the presentation part
    the entropy of its layouts.  Equal pages count once, and hosts with fewer
    than ``least_pages`` different ones have no verdict."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for host, page in zip(b["host"], b["html"], strict=True):
                own = [x for x in blocks(page) if not x.main]
                whole = xxhash.xxh64_intdigest("\n".join(x.text for x in own)) >> 1
                layouts: dict[str, int] = {}
                for x in own:
                    layouts[x.path] = layouts.get(x.path, 0) + 1
                rows += {(host, x.path, whole, xxhash.xxh64_intdigest(x.text) >> 1, layouts[x.path]) for x in own}
            yield pd.DataFrame(rows, columns=["host", "path", "page", "text", "layout"])

    seen = pages.select("host", "html").mapInPandas(nodes, "host string, path string, page long, text long, layout long").distinct()
    texts = seen.groupBy("host", "path", "text").agg(F.count(F.lit(1)).alias("shown"))
    layouts = seen.groupBy("host", "path", "layout").agg(F.approx_count_distinct("page").alias("pages"))
    sizes = seen.groupBy("host", "path").agg(F.approx_count_distinct("page", 0.01).alias("m")).where(F.col("m") >= least_pages)
    content = texts.join(sizes, ["host", "path"]).groupBy("host", "path").agg(
        (1 - F.sum(F.col("shown") * F.least(F.lit(1.0), F.log("shown") / F.log("m"))) / F.sum("shown")).alias("content")
    )
    share = F.least(F.lit(1.0), F.col("pages") / F.col("m"))
    layout = layouts.join(sizes, ["host", "path"]).groupBy("host", "path").agg(F.sum(-share * F.log(share) / F.log("m")).alias("layout"))
    importance = depth_weight * F.col("content") + (1 - depth_weight) * F.col("layout")
    return content.join(layout, ["host", "path"]).where(importance < threshold).groupBy("host").agg(F.collect_set("path").alias("unimportant"))


def main_text(page: str | None, unimportant: set[str]) -> str:
    """Blocks of the article, or of what the style tree leaves, joined by empty lines."""
    found = blocks(page)
    inside = [x for x in found if x.main]
    return "\n\n".join(x.text for x in inside or found if x.main or x.path not in unimportant)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    Null pages and pages without text give an empty text.  Pages without a
    readable ``url`` share one tree.  Other columns are ignored."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    own = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            drop = [set() if x is None else set(x) for x in b["unimportant"]]
            texts = [main_text(page, paths) for page, paths in zip(b["html"], drop, strict=True)]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts})

    # A host may have a third of all pages, so its pages meet its tree in several places.
    parts = F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))).alias("part")
    trees = style_tree(own).select("host", "unimportant", parts)
    own = own.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(_HOST_PARTS)).cast("int"))
    marked = own.join(trees, ["host", "part"], "left").select("page_id", "url", "html", "unimportant")
    return marked.mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages with its length in ``n_chars``."""
    texts = extract_main_text(read_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
