"""Main text of web pages, by the template that the pages of a host share.

Pages are read as elements, each named by its path of tags and classes. Over all pages of a host, elements that occur
equally often on every page have equal occurrence vectors and form an equivalence class. Classes nest: each fills one
place of another, and together they are the host's template. What the template leaves open are its slots. The slot
with most of the changing text holds the article; slots of links are menus, and lists of entries beside the article's
slot are reader comments or teasers. Tags and names that mark furniture (nav, footer, "sidebar") are honoured as well.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martgraph.llm.frames import stored
from martgraph.sources.tables import table_path

#: Share of a host's pages that have a template's outermost class; the others may be failed or special pages.
SUPPORT = 0.9
#: Share of a host's pages that must have an element of a nested class. It bounds a template by the size of a page.
NESTED_SUPPORT = 0.05
#: On hosts of fewer pages, shared text that makes up most of the pages shows near copies of one page, not a template.
FEW_PAGES = 10
#: Parts into which the pages of every host are dealt when they meet its template.
PARTS = 64

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)
    |<!\w[^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
          "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
          "thead", "tr", "ul"}
#: Elements that can hold one entry of a list of comments or teasers.
_HOLDERS = {"article", "blockquote", "dd", "details", "div", "li", "section", "tr"}
#: Those of them that also lay out a page; without a name, their place among their siblings tells them apart.
_LAYOUT = {"div", "section"}
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "head", "dialog", "menu"}
#: Words in class, id or role names that mark what is not part of an article.
_FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
                    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
                    "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "signup",
                    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that mark furniture around an article, but within one may name its subject.
_OUTER_NAMES = {"search"}


#: What holds for a text because of the elements around it.
ARTICLE, MAIN, HEADER, FURNITURE, OUTER, RECORD = (1 << i for i in range(6))
#: Kinds of tokens that are counted over a host's pages.
PAGE, TEXT, FLOW, HOLDER, FIRST, SECOND, LATER = range(7)


class Block(NamedTuple):
    """A run of text between block-level tags: the slot it stands in, and the marks of the elements around it."""

    slot: int
    text: str
    linked: int
    marks: int


class Open:
    """An element that is not closed yet, with the number of unnamed layout elements seen in it."""

    __slots__ = ("tag", "slot", "marks", "unnamed")

    def __init__(self, tag: str, slot: int, marks: int):
        self.tag, self.slot, self.marks, self.unnamed = tag, slot, marks, 0


class Token(NamedTuple):
    """An element or text of a host, with its sums over all pages."""

    token: int
    parent: int
    kind: int
    pages: int
    vector: int
    once: int
    largest: int
    plain: int
    prose: int


def _key(parent: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode("utf-8", "replace"), parent & (1 << 64) - 1) - (1 << 63)


def _names(attributes: str) -> list[str]:
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x)
    return sorted(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())))


def _marks(tag: str, names: list[str]) -> int:
    marks = {"article": ARTICLE, "main": MAIN, "header": HEADER}.get(tag, 0)
    if tag in _FURNITURE_TAGS:
        marks |= FURNITURE
    if tag not in ("html", "body", "article", "main"):
        marks |= 0 if _FURNITURE_NAMES.isdisjoint(names) else FURNITURE
        marks |= 0 if _OUTER_NAMES.isdisjoint(names) else OUTER
    return marks


def read_blocks(html: str, records: frozenset[int] = frozenset()) -> tuple[list[Block], dict[int, list[int]]]:
    """The text blocks of a page in order, and parent, kind and count of every slot, parents first.

    Unclosed paragraphs, list items and headings end where the next block begins, as browsers read them. Text within
    one of the slots ``records`` is marked as such.
    """
    blocks: list[Block] = []
    slots: dict[int, list[int]] = {}
    stack = [Open("", 0, 0)]
    opened: Counter[str] = Counter()
    words: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            blocks.append(Block(stack[-1].slot, text, linked, stack[-1].marks))
        words.clear()
        linked = 0

    def close(tag: str, within: set[str]) -> None:
        if not opened[tag]:
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                opened.subtract(x.tag for x in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    for match in _TAG.finditer(html):
        piece = unescape(html[at:match.start()])
        words.append(piece)
        if opened["a"]:
            linked += len(piece)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            flush()
        elif tag in ("br", "td", "th"):
            words.append(" ")
        if match[2]:
            close(tag, set())
        elif tag not in _VOID and not match[4].endswith("/"):
            if tag in _BLOCK:
                close("p", _BLOCK - {"p"})
                if tag in ("li", "tr", "dt", "dd"):
                    close(tag, {"ul", "ol", "table", "dl"})
            names, around = _names(match[4]), stack[-1]
            kind, slot = HOLDER if tag in _HOLDERS else FLOW, around.slot
            if tag in _LAYOUT and not names:
                kind = min(FIRST + around.unnamed, LATER)
                around.unnamed += 1
            if tag in _BLOCK or names:
                slot = _key(around.slot, ".".join([tag, *names, str(kind)]))
                slots.setdefault(slot, [around.slot, kind, 0])[2] += 1
            stack.append(Open(tag, slot, around.marks | _marks(tag, names) | (RECORD if slot in records else 0)))
            opened[tag] += 1
    words.append(unescape(re.sub(r"<[^<>]*\Z", "", html[at:])))
    flush()
    return blocks, slots


def article_text(html: str, template: frozenset[int] = frozenset(), records: frozenset[int] = frozenset()) -> str:
    """The page's text without furniture.

    ``template`` has the host's menu slots and template texts, ``records`` the slots of its lists of entries. None of
    them counts inside an article element: articles have lists of their own, and headings that all articles share.
    """
    blocks, _ = read_blocks(html, records)
    for container in (ARTICLE, MAIN):
        own = [x for x in blocks if x.marks & container]
        if own:
            furniture = FURNITURE
            break
    else:
        container, furniture = 0, FURNITURE | OUTER | HEADER | RECORD
        own = [x for x in blocks if x.slot not in template]
    return "\n".join(x.text for x in own if not x.marks & furniture
                     and (container == ARTICLE or _key(x.slot, x.text) not in template))


def page_tokens(html: str) -> dict[int, tuple[int, int, int, int, int]]:
    """Parent, kind, count, plain and prose of the page itself (0), of its slots and of its texts.

    ``prose`` is the number of characters outside links in a slot and all within it; ``plain`` counts only the slot's
    own, less those in links.
    """
    blocks, slots = read_blocks(html)
    if not slots:
        return {}
    plain: Counter[int] = Counter()
    prose: Counter[int] = Counter()
    texts: dict[int, list[int]] = {}
    for block in blocks:
        free = len(block.text) - min(block.linked, len(block.text))
        plain[block.slot] += len(block.text) - 2 * block.linked
        prose[block.slot] += free
        text = texts.setdefault(_key(block.slot, block.text), [block.slot, 0, 0])
        text[1] += 1
        text[2] += free
    for slot in reversed(slots):
        prose[slots[slot][0]] += prose[slot]
    return ({0: (0, PAGE, 1, 0, prose[0])}
            | {key: (parent, TEXT, n, 0, free) for key, (parent, n, free) in texts.items()}
            | {key: (parent, kind, n, plain[key], prose[key]) for key, (parent, kind, n) in slots.items()})


def nested_classes(slots: dict[int, Token]) -> dict[tuple[int, int, int], list[Token]]:
    """The equivalence classes of a host's ``slots``, by the slot in which a class is nested and its vector.

    Slots of one class have equal occurrence vectors and stand in one place of the template: their ways up leave the
    class at the same slot. Classes are listed from the outermost inwards.
    """
    inner = defaultdict(list)
    for x in slots.values():
        inner[x.parent].append(x)
    around: dict[int, int] = {}
    classes = defaultdict(list)
    waiting = inner[0][::-1]
    while waiting:
        x = waiting.pop()
        above = slots.get(x.parent)
        same = above is not None and (above.vector, above.pages) == (x.vector, x.pages)
        around[x.token] = around[x.parent] if same else x.parent
        classes[around[x.token], x.vector, x.pages].append(x)
        waiting += inner[x.token][::-1]
    return classes


def article_slot(page: Token, classes: dict[tuple[int, int, int], list[Token]], texts: list[Token],
                 slots: dict[int, Token]) -> int:
    """The innermost slot, once on nearly every page, that has most of the host's changing text; 0 is the whole page."""
    changing = Counter({0: page.prose} | {key: x.prose for key, x in slots.items()})
    for text in texts:
        at = text.parent
        while at in slots:
            changing[at] -= text.prose
            at = slots[at].parent
        changing[0] -= text.prose
    inner = defaultdict(list)
    for members in classes.values():
        for x in members:
            if x.vector == x.once and x.pages >= SUPPORT * page.pages and 2 * changing[x.token] > changing[0]:
                inner[x.parent].append(x.token)
    slot = 0
    while inner[slot]:
        slot = inner[slot][0]
    return slot


def deduce_template(tokens: list[Token]) -> tuple[list[int], list[int]]:
    """Menu slots and template texts of a host, and the slots of its lists of entries outside the article's slot."""
    page = next(x for x in tokens if x.kind == PAGE)
    shared = [x for x in tokens if x.once != x.pages * x.largest]  # others stand only in copies of one page
    slots = {x.token: x for x in shared if x.kind >= FLOW}
    texts = [x for x in shared if x.kind == TEXT and x.vector == x.once and x.pages >= SUPPORT * page.pages]
    if page.pages < FEW_PAGES and 2 * sum(x.prose for x in texts) > page.prose:
        texts = []
    classes = nested_classes(slots)
    article = article_slot(page, classes, texts, slots)

    kinds = defaultdict(dict)
    for x in slots.values():
        kinds[x.parent][x.kind] = x.vector
    records, within = [], {article}
    for members in classes.values():
        for x in members:
            if x.parent in within:
                within.add(x.token)
                continue
            beside = kinds[x.parent]
            listed = x.vector != x.once or x.kind >= FIRST and (
                LATER in beside or SECOND in beside and beside[FIRST] != beside[SECOND])
            if x.kind >= HOLDER and x.prose and listed:
                records.append(x.token)
    above = set()
    while article in slots:
        above.add(article)
        article = slots[article].parent
    return ([x.token for x in slots.values() if x.plain < 0] + [x.token for x in texts],
            [x for x in records if x not in above])


def host_templates(pages: DataFrame) -> DataFrame:
    """host, template and records (see ``deduce_template``) for ``pages`` (host, html).

    The occurrence vector of a token over all pages of a host is summed up as one number, the sum of each page's
    random code times its count there, so equal vectors give equal sums, and no host is ever gathered in one place.
    Codes follow from the content, so that copies of one page are told from a template. Pages without elements say
    nothing about the template and do not count. Only tokens that many of a host's pages share are brought together,
    at most as many as some of its pages have.
    """
    sums = ("pages", "vector", "once", "plain", "prose")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "token", "parent", "kind", *sums, "largest"]
        for batch in batches:
            rows: dict[tuple[str, int, int, int], list[int]] = {}
            for host, html in zip(*(batch[x].to_pylist() for x in ("host", "html"))):
                code = xxhash.xxh32_intdigest((html or "").encode("utf-8", "replace")) >> 8
                for token, (parent, kind, n, plain, prose) in page_tokens(html or "").items():
                    total = rows.setdefault((host, token, parent, kind), [0] * 6)
                    for k, value in enumerate((1, n * code, code, plain, prose)):
                        total[k] += value
                    total[5] = max(total[5], code)
            if rows:
                columns = list(zip(*[(*key, *value) for key, value in rows.items()]))
                kinds = [pa.string()] + [pa.int64()] * 9
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=names)

    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [deduce_template([Token(**x) for x in tokens.as_py()]) for tokens in batch["tokens"]]
            template, records = ([x[i] for x in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(template, pa.list_(pa.int64())), pa.array(records, pa.list_(pa.int64()))],
                names=["host", "template", "records"])

    counts = (pages.mapInArrow(count, "host string, token long, parent long, kind long, pages long, vector long, "
                                      "once long, plain long, prose long, largest long")
              .groupBy("host", "token", "parent", "kind")
              .agg(*(F.sum(x).alias(x) for x in sums), F.max("largest").alias("largest"))
              .filter((F.col("kind") == PAGE) | (F.col("pages") >= 2)))
    counts = stored(counts, "page_tokens")
    roots = counts.filter(F.col("kind") == PAGE).select("host", F.col("pages").alias("host_pages"))
    return (counts.join(roots, "host").filter(F.col("pages") >= NESTED_SUPPORT * F.col("host_pages"))
            .groupBy("host").agg(F.collect_list(F.struct(*Token._fields)).alias("tokens"))
            .mapInArrow(deduce, "host string, template array<long>, records array<long>"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the article text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by line breaks. Null and empty pages give an empty text. Pages without a url count as one host;
    repeated rows are returned once each.
    """
    host = F.coalesce(F.regexp_extract("url", "^[A-Za-z]+://([^/?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html.as_py() or "", frozenset(template.as_py() or ()), frozenset(records.as_py() or ()))
                     for html, template, records in zip(batch["html"], batch["template"], batch["records"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    parts = F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)"))
    templates = host_templates(pages.select("host", "html")).withColumn("part", parts)
    return (pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)))
            .join(templates, ["host", "part"], "left").select("page_id", "url", "html", "template", "records")
            .mapInArrow(extract, "page_id long, url string, text string"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page of the folder, with its length in characters."""
    texts = page_texts(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
