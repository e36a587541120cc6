"""Main text of web pages by deducing the template of each host.

Pages of a host are filled in from a template. Its tokens, the containers and
the repeated texts, occur in the same pattern over the pages: tokens with equal
occurrence vectors form a class. Vectors are kept as fingerprints that combine
page by page, so a host with very many pages is never gathered. Classes that
cover nearly all pages are nested by their paths into the host's template,
which tells the container of the article and the texts around it that repeat on
every page. All that the container holds is the article. Equal pages count once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.scratch import saved

#: Share of a host's pages that a template token occurs on.
COVERED = 0.9
#: Share of the text that the article's container holds at least.
MOST_TEXT = 0.8

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = frozenset(
    "html body div section article main aside nav header footer form ul ol dl table figure blockquote fieldset details dialog menu".split()
)
#: Elements that end the block of text before them.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary legend tbody thead tfoot".split())
#: Elements whose content is no markup; it is passed over.
RAW = frozenset("script style noscript template title textarea iframe svg object".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("nav aside footer form button select label dialog menu head".split())
#: Elements that hold the article whatever their class, id or role says.
INSIDE = frozenset("html body main article".split())
#: Words in class, id and role that name menus, adverts, notices, comments and the like.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs masthead footer comment comments respond disqus replies share sharing social related recommended widget toolbar "
    "pagination pager search complementary contentinfo".split()
)


class Block(NamedTuple):
    """A block of text, its container's path, and whether it is a main heading."""

    path: tuple[str, ...]
    text: str
    heading: bool


def _label(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its classes, and whether it lies outside any article."""
    words = [w.lower() for found in _NAMES.findall(attributes) for w in _PARTS.findall("".join(found))]
    return ".".join([name, *words]), name not in INSIDE and (name in OUTSIDE or not OUTSIDE_NAMES.isdisjoint(words))


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page that may belong to an article, in page order.

    A form, or an element whose class, id or role names it as outside, counts as
    such only if it doesn't hold most of the page's text.
    """
    found: list[tuple[Block, list[int]]] = []
    #: Each open element's name, label, and place in ``held`` if it is named as outside.
    stack: list[tuple[str, str, int | None]] = []
    held: list[float] = []
    pieces: list[str] = []
    light, heading = False, False

    def close() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not light:
            named = [place for *_, place in stack if place is not None]
            for place in named:
                held[place] += len(text)
            found.append((Block(tuple(label for _, label, _ in stack), text, heading), named))

    at = 0
    while tag := _TAG.search(html, at):
        pieces.append(unescape(html[at : tag.start()]))
        at, name = tag.end(), (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS or name in OUTSIDE:
            close()
            label, outside = _label(name, tag[3] or "")
            light, heading = False, name == "h1" and not tag[1]
            if name not in CONTAINERS and name not in OUTSIDE:
                light = outside and not tag[1]
            elif not tag[1]:
                within = any(n == "article" for n, *_ in stack)
                outside = outside or name not in INSIDE and "header" in label.split(".") and not within
                stack.append((name, label, len(held) if outside else None))
                if outside:
                    held.append(float("-inf") if name in OUTSIDE and name != "form" else 0)
            else:
                opened = [i for i, (n, *_) in enumerate(stack) if n == name]
                del stack[opened[-1] if opened else len(stack) :]
    pieces.append(unescape(html[at:]))
    close()
    most = MOST_TEXT * sum(len(block.text) for block, _ in found)
    return [block for block, named in found if all(held[place] >= most for place in named)]


def _mark(*parts: object) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(repr(parts)) - 2**63


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each host's tokens in a batch: pages, occurrences, text and headings within, and the occurrence vector's fingerprint."""
    for batch in batches:
        sums: defaultdict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0])
        for page in batch.to_pylist():
            count, chars, headings = Counter(), Counter(), Counter()
            for block in blocks(page["html"]):
                count[f"={_mark(block.text)} {'/'.join(block.path)}"] += 1
                for depth in range(1, len(block.path) + 1):
                    path = "/".join(block.path[:depth])
                    count[path] = 1
                    chars[path] += len(block.text)
                    headings[path] += block.heading
            count[""] = 1
            for token, n in count.items():
                row = sums[page["host"], token]
                row[0] += 1
                row[1] += n
                row[2] += chars[token]
                row[3] += headings[token]
                row[4] ^= _mark(page["page_id"], n)
        rows = [(*key, *values) for key, values in sums.items()]
        columns = list(zip(*rows, strict=True)) if rows else [()] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if i < 2 else pa.int64()) for i, c in enumerate(columns)],
            ["host", "token", "pages", "n", "chars", "headings", "vector"],
        )


def template(tokens: pd.DataFrame) -> pd.DataFrame:
    """A host's template from its tokens: the path of the article's container, and the texts on every page outside it.

    Classes are taken by size. A container takes the article's place if it lies
    within the one found so far, holds nearly all its text and its headings, and
    occurs with the classes around it.
    """
    constant = tokens["token"].str.startswith("=")
    paths = tokens[~constant & (tokens["token"] != "")]
    sizes = paths.groupby("vector")["token"].transform("size")
    paths = paths.assign(size=sizes, depth=paths["token"].str.count("/")).sort_values(["depth", "size", "token"], ascending=[True, False, True])
    main = None
    for row in paths.itertuples():
        inside = main is None or row.token.startswith(main.token + "/")
        last = "" if main is None else main.token.rpartition("/")[2].partition(".")[0]
        if inside and last != "article" and (main is None or row.chars >= MOST_TEXT * main.chars and row.headings == main.headings):
            main = row
    within, around = set(), set()
    for token in tokens.loc[constant, "token"]:
        text, _, path = token[1:].partition(" ")
        (within if main is None or f"{path}/".startswith(f"{main.token}/") else around).add(int(text))
    texts = sorted(around - within)
    return pd.DataFrame({"host": [tokens["host"].iloc[0]], "main": ["" if main is None else main.token], "repeated": [texts]})


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host of ``pages`` (host, page_id, html): host, main and repeated."""
    different = pages.withColumn("content", F.xxhash64("html")).dropDuplicates(["host", "content"]).drop("content")
    tokens = different.mapInArrow(
        _tokens, "host string, token string, pages long, n long, chars long, headings long, vector long"
    ).groupBy("host", "token").agg(
        *[F.sum(c).alias(c) for c in ("pages", "n", "chars", "headings")], F.bit_xor("vector").alias("vector")
    )
    tokens = saved(tokens, "page-tokens")
    totals = tokens.where("token = ''").select("host", F.col("pages").alias("total"))
    valid = tokens.join(totals, "host").where(F.col("pages") >= COVERED * F.col("total")).drop("total")
    return valid.groupBy("host").applyInPandas(template, "host string, main string, repeated array<long>")


def extracted(html: str, main: str, repeated: frozenset[int]) -> str:
    """The text of a page's blocks in the main container; if it lacks the container, of all blocks but repeated ones."""
    found = blocks(html)
    path = tuple(main.split("/"))
    inside = [b for b in found if b.path[: len(path)] == path]
    return "\n".join(b.text for b in inside or [b for b in found if not repeated or _mark(b.text) not in repeated])


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of each page: page_id, url, text and n_chars.

    ``pages`` needs page_id, url and html; other columns are ignored. Blocks are
    joined by one line break. A null html, or one without an article, gives an
    empty text. Pages without a host in their url share one template.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    known = saved(templates(rows), "templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extracted(r["html"], r["main"] or "", frozenset(r["repeated"] or ())) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return rows.join(known, "host", "left").mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def article_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every page."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet"))
