"""Main text of web pages by containers that the pages of a host agree on.

Pages of a host mostly share a template.  The containers of each page are scored by
their running text, their links and their place, and the host's pages vote on them by
generalised paths of tags and classes.  The path with most text of its own is the
host's article.  Other paths are template if most of their pages repeat each other's
text there, if they hold mostly links, or if they follow the article with far less
text, as reader comments do.  Each page is then read again without its host's template.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tallyspark.llm.urls import url_host
from tallyspark.operators.joins import broadcast_if_small

# Pages on which a host must use a container to agree on it, and the share of the pages
# with its most common container.  The share bounds the containers that a host agrees on.
AGREEING_PAGES = 2
AGREEING_SHARE = 0.02

# Share of the largest container's text on most pages that a container after the article
# must stay below to be template.
LATER_SHARE = 1 / 3

# Characters from which text beside an article element belongs to the article in any case.
LONG_BLOCK = 80

# Pages that a task turns into Python strings together.
PAGES_AT_ONCE = 64

# Pages of a host that meet its template in one task; larger hosts are split.
PAGES_PER_PART = 5_000

# Elements whose whole content is no text.
UNREAD = {"script", "style", "title", "template", "noscript", "textarea", "svg", "iframe"}

# Elements that never belong to the main text.
LEFT_OUT = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "select"}

# Elements that no class, id or role leaves out.
NEVER_LEFT_OUT = {"html", "body", "main", "article"}

# Words of a class, id or role that mark menus, notices, adverts and comments.  A
# container with most of the page's text has them for what else it holds.
LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "aside", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "discussion", "footer", "form", "login",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "respond", "responses", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
HEADER_WORDS = {"header", "masthead", "topbar"}
ARTICLE_ELEMENTS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_ELEMENTS = {"p", *HEADINGS}

# Elements inside a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements without content, and those that end an open one of their kind.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "option"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# The rest of a span that ends in its line.
_LINE_SPAN = re.compile(
    rf"((?:[^<]|<span\b[^>]*>|</?(?:{'|'.join(sorted(INLINE - {'span'}))})\b[^>]*>)*+)</span[^>]*>", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of text with the path of its container and its innermost element."""

    path: str
    tag: str
    text: str
    # Characters in links; a heading that is a link has none.
    linked: int


def _is_marked(tag: str, words: set[str], path: str) -> bool:
    """Whether an element is left out unless it holds most of the page's text."""
    if tag in NEVER_LEFT_OUT:
        return False
    return tag == "form" or bool(words & LEFT_OUT_WORDS) or (
        not _in_article(path) and (tag == "header" or bool(words & HEADER_WORDS))
    )


def _in_article(path: str) -> bool:
    return any(part.partition(".")[0] in ARTICLE_ELEMENTS for part in path.split("/"))


def text_blocks(page: str, with_spans: bool = False) -> list[Block]:
    """The blocks of a page outside of menus and the like.

    ``with_spans`` keeps spans named like adverts or notices, as a page does that
    has most of its text in them.
    """
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    # Open elements: (tag, path of containers, left out, marked elements around it).
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    pieces: list[str] = []
    # Characters in each marked element.
    marked: list[int] = []
    in_spans = 0
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal in_link, linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            tag, path, left_out, marks = stack[-1]
            if text and not left_out:
                blocks.append((Block(path, tag, text, 0 if tag in HEADINGS else min(linked, len(text))), marks))
                for mark in marks:
                    marked[mark] += len(text)
        in_link, linked = False, 0

    at = 0
    while found := _TOKEN.match(page, at):
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if text is not None:
            pieces.append(text)
            if in_link:
                linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE and not (tag == "span" and attributes and "=" in attributes):
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not closing
            continue
        if tag in UNREAD:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "span":
            # A named span may be an advert or a notice inside a line.
            names = {word.lower() for found in _NAMES.finditer(attributes) for value in found.groups()[1:] if value for word in _NAME_WORDS.findall(value)}
            if closing or not names & LEFT_OUT_WORDS:
                continue
            end = None if with_spans else _LINE_SPAN.match(page, at)
            if end:
                at = end.end()
                in_spans += 0 if stack[-1][2] else len(end[1])
            continue
        end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        # A text block ends the open one of its kind; a paragraph and the head end at any block.
        if stack[-1][0] in ("p", "head") or (tag in TEXT_BLOCKS and stack[-1][0] == tag):
            stack.pop()
        _, path, left_out, marks = stack[-1]
        words, classes = set(), []
        for name in _NAMES.finditer(attributes):
            value = name[2] or name[3] or name[4] or ""
            own = [word.lower() for word in _NAME_WORDS.findall(value)]
            words.update(own)
            if name[1].lower() == "class":
                classes = own
        if tag in ("body", "main"):
            marks = ()
        if _is_marked(tag, words, path):
            marks = (*marks, len(marked))
            marked.append(0)
        if tag not in TEXT_BLOCKS:
            path = f"{path}/{'.'.join([tag, *classes])}"
        stack.append((tag, path, left_out or tag in LEFT_OUT, marks))
    end_block()
    total = sum(len(block.text) for block, _ in blocks)
    if in_spans > total:
        return text_blocks(page, with_spans=True)
    most = total / 2
    return [block for block, marks in blocks if all(marked[mark] > most for mark in marks)]


def article_path(blocks: list[Block]) -> str:
    """The smallest container that holds all article text of a page.

    Where elements mark the article, short loose text beside them is none of it;
    headings, paragraphs and long text are.
    """
    paths = {block.path for block in blocks}
    if any(map(_in_article, paths)):
        paths = {
            block.path
            for block in blocks
            if block.tag in PROSE_ELEMENTS or len(block.text) >= LONG_BLOCK or _in_article(block.path)
        }
    return "/".join(os.path.commonprefix([path.split("/") for path in paths]))


def _holds(container: str, path: str) -> bool:
    return path == container or path.startswith(f"{container}/") or not container


def _without_template(blocks: list[Block], article: str, template: Collection[str]) -> list[Block]:
    """The blocks outside of ``template`` containers.

    A container around the article loses only its own text.  On a page without text in
    the host's ``article``, the container with most of the text stands for it.
    """
    if not any(_holds(article, block.path) for block in blocks):
        sizes: dict[str, int] = {}
        for block in blocks:
            sizes[block.path] = sizes.get(block.path, 0) + len(block.text) - block.linked
        article = max(sizes, key=sizes.__getitem__, default="")
    beside = [path for path in template if not _holds(path, article)]
    around = {path for path in template if path != article and _holds(path, article)}
    return [
        block for block in blocks if block.path not in around and not any(_holds(path, block.path) for path in beside)
    ]


def main_text(page: str | None, article: str | None = None, template: Collection[str] = ()) -> str:
    """The text of ``page`` without the ``template`` containers of its host."""
    blocks = text_blocks(page or "")
    if article and template:
        blocks = _without_template(blocks, article, template)
    own = article_path(blocks)
    return "\n".join(block.text for block in blocks if _holds(own, block.path))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(first, PAGES_AT_ONCE)


def score_containers(page: str | None) -> list[tuple[str, int, int, int, int, int, int]]:
    """The containers with text of their own on a page.

    Each has its path, a key of its text, a key of the page's text, the characters
    outside and inside of links, its place on the page in thousandths, and 1 if it is
    small beside the largest.
    """
    blocks = text_blocks(page or "")
    total = sum(len(block.text) for block in blocks)
    page_key, before = 0, 0
    # Key of the text, running text, linked text, place.
    found: dict[str, list[int]] = {}
    for block in blocks:
        raw = block.text.encode("utf-8", "surrogatepass")
        page_key = zlib.crc32(raw, page_key)
        own = found.setdefault(block.path, [0, 0, 0, 1000 * before // total])
        own[0] = zlib.crc32(raw, own[0])
        own[1] += len(block.text) - block.linked
        own[2] += block.linked
        before += len(block.text)
    small = LATER_SHARE * max((own[1] for own in found.values()), default=0)
    return [
        (path, key, page_key, prose, linked, place, int(prose < small)) for path, (key, prose, linked, place) in found.items()
    ]


def _column_holds(container: Column, path: Column) -> Column:
    return F.startswith(F.concat(path, F.lit("/")), F.concat(container, F.lit("/")))


def host_templates(pages: DataFrame) -> DataFrame:
    """What the pages (``host``, ``html``) of each ``host`` agree on.

    Returns ``host``, ``article`` (of the paths that are large on most of their pages, the
    one with most text that no other page of the host repeats) and ``template`` (the paths to leave out).
    """
    numbers = ["text", "page", "prose", "linked", "place", "small"]
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), *((name, pa.int64()) for name in numbers)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            hosts, htmls = (column.to_pylist() for column in part.columns)
            rows = [(host, *scores) for host, page in zip(hosts, htmls, strict=True) for scores in score_containers(page)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(own, field.type) for own, field in zip(zip(*rows), schema)], schema=schema)

    texts = (
        pages.select("host", "html")
        .mapInArrow(score, f"host string, path string, {' long, '.join(numbers)} long")
        .groupBy("host", "path", "text")
        .agg(
            F.count("*").alias("pages"),
            (F.min("page") < F.max("page")).alias("repeated"),
            *(F.sum(name).alias(name) for name in ("prose", "linked", "place", "small")),
        )
    )
    containers = texts.groupBy("host", "path").agg(
        F.sum("pages").alias("pages"),
        F.sum(F.when(F.col("repeated"), F.col("pages")).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("repeated"), 0).otherwise(F.col("prose"))).alias("own_prose"),
        F.sum("prose").alias("prose"),
        F.sum("linked").alias("linked"),
        F.sum("small").alias("small"),
        (F.sum("place") / F.sum("pages")).alias("place"),
    )
    of_host = W.partitionBy("host")
    is_small = 2 * F.col("small") > F.col("pages")
    agreed = (
        containers.withColumn("most", F.max("pages").over(of_host))
        .where((F.col("pages") >= AGREEING_PAGES) & (F.col("pages") >= AGREEING_SHARE * F.col("most")))
        .withColumn("best", F.max(F.struct(~is_small, "own_prose", "prose", "path", "place")).over(of_host))
    )
    # An article element around the best container is the article as a whole.
    element = F.regexp_extract("best.path", rf"^(.*/(?:{'|'.join(sorted(ARTICLE_ELEMENTS))})(?:\.[^/]*)?)(?:/.*)?$", 1)
    article = F.when(element != "", element).otherwise(F.col("best.path"))
    follows = (
        (F.col("place") > F.col("best.place"))
        & is_small
        & ~_column_holds(F.col("path"), F.col("article"))
    )
    is_template = ~_column_holds(F.col("article"), F.col("path")) & (
        (2 * F.col("repeated") > F.col("pages")) | (F.col("linked") > F.col("prose")) | follows
    )
    return (
        agreed.withColumn("article", article)
        .groupBy("host", "article")
        .agg(F.sort_array(F.collect_list(F.when(is_template, F.col("path")))).alias("template"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one per line)
    and ``n_chars``.  Null and empty pages, and pages without running text, give
    an empty text; a null url is a host of its own; repeated rows are read each;
    other columns are ignored.
    """
    hosted = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_host(F.col("url")).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            given = (part.column(name).to_pylist() for name in ("html", "article", "template"))
            text = [main_text(page, article, template or ()) for page, article, template in zip(*given, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(text, pa.string())], names=["page_id", "url", "text"]
            )

    # At most one host in PAGES_PER_PART pages is large.
    large = broadcast_if_small(
        hosted.groupBy("host")
        .agg(F.ceil(F.count("*") / F.lit(PAGES_PER_PART)).cast("int").alias("parts"))
        .where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    templates = (
        host_templates(hosted)
        .where(F.size("template") > 0)
        .join(large, "host", "left")
        .select("host", "article", "template", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    )
    return (
        hosted.join(large, "host", "left")
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts).cast("int"))
        .join(templates, ["host", "part"], "left")
        .select("page_id", "url", "html", "article", "template")
        .mapInArrow(extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
