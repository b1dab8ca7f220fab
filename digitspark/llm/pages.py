"""Main text of web pages by tag-path ratios.

Every text node belongs to the path of tags from the root to its leaf. Content
paths hold much text with punctuation per node; menus, footers and notices
hold little. Both ratios are aggregated per path, smoothed along the page,
fused into one score per node, and cut at a threshold that the page itself sets.
Names of elements and their attributes weigh this score: they decide where the
ratios are close, and every part of the page that reaches the threshold is kept.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.flat_text import chunks
from digitspark.llm.graph import unused_name
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

# HTML elements by their part in a page.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math object canvas xmp noframes".split())
CHROME = frozenset("nav header footer aside menu dialog button select option head audio video".split())
CLOSED_BY = {"p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}

# Words in class, id and role attributes that name parts outside the article.
ASIDE = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|banners?|cookies?|consent|gdpr|notices?|alerts?|popups?|modals?|overlay|"
    r"nav(?:bar|igation)?|menus?|breadcrumbs?|sidebars?|side|widgets?|footers?|masthead|topbar|toolbar|"
    r"share|sharing|social|newsletter|subscri(?:be|ption)|signup|login|search|pagination|pager|tags|copyright|disclaimer)"
)
LAYOUT = r"(?:site|page|main|top|bottom|left|right|box|bar|slot|unit|area|block|section|wrap(?:per)?|container|inner|list|items?|form|buttons?|links?|icons?|text)"
ASIDE_WORD = re.compile(rf"(?<![a-z]){ASIDE}(?![a-z])")
ASIDE_NAME = re.compile(rf"(?<!\S)(?:{LAYOUT}-)*{ASIDE}(?:-(?:{ASIDE}|{LAYOUT}))*(?!\S)")
OTHER_TEXTS = re.compile(r"(?<![a-z])(comments?|disqus|repl(y|ies)|respond|discussion|related|recommended|teasers?)(?![a-z])")
OTHER_ARTICLES = re.compile(rf"{OTHER_TEXTS.pattern}|(?<!\S)(ads?|adverts?|promos?|sponsored)(?!\S)")
ASIDE_ROLES = re.compile(r"navigation|banner|contentinfo|complementary|search|alert|dialog|menu|form")
TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<!--.*?(?:-->|\Z)|<[!?/a-zA-Z][^>]*+>", re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
SPACE = re.compile(r"\s+")

# How much more a path counts inside an <article> or <main> element, and less outside, on pages that have one.
ARTICLE_WEIGHT = 16.0

# How much a path counts in forms, in elements with a name such as "alert-levels" that only contains a word for
# something else, and in elements named as something else altogether.
FORM_WEIGHT, HINTED_WEIGHT, NAMED_WEIGHT = 1 / 64, 1 / 32, 1 / 256

# Part of the page's mean score that a path must reach.
THRESHOLD = 0.25

# Elements that hold running text: a short one between two kept blocks belongs to them.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())


def _weight(tag: str, attributes: str, in_article: bool) -> float:
    """How likely an element is part of the article by its name and attributes: 1 if nothing speaks against it, 0 if it never is."""
    if tag in CHROME:
        return float(tag == "header" and in_article)
    weight = FORM_WEIGHT if tag in ("form", "fieldset") else 1.0
    if not attributes or tag in ("html", "body"):
        return weight
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower().replace("_", "-")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return 0.0
        if name == "role":
            named, hinted = ASIDE_ROLES.fullmatch(value), None
        elif name not in ("class", "id"):
            continue
        elif tag in ("article", "main"):
            named, hinted = OTHER_ARTICLES.search(value), None
        else:
            named, hinted = OTHER_TEXTS.search(value) or ASIDE_NAME.search(value), ASIDE_WORD.search(value)
        weight = min(weight, NAMED_WEIGHT if named else HINTED_WEIGHT if hinted else 1.0)
    return weight


class Element(NamedTuple):
    """An open element with what holds for the text inside it.

    ``part`` is where the innermost form or named element around it starts, ``weight`` the product of the weights of all of them.
    """

    tag: str
    path: str
    part: int
    weight: float
    in_article: bool
    in_link: bool


class Block(NamedTuple):
    """A run of text between block-level tags; ``linked`` counts its characters inside links."""

    text: str
    linked: int
    element: Element


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order, white space and character references resolved."""
    blocks: list[Block] = []
    top = Element("", "", 0, 1.0, False, False)
    stack = [top]
    parts: list[str] = []
    linked = at = 0

    def end_block():
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", unescape("".join(parts))).strip()
            if text:
                blocks.append(Block(text, linked, top))
            parts.clear()
        linked = 0

    while found := TOKEN.search(html, at):
        if found.start() > at:
            parts.append(html[at : found.start()])
            linked += top.in_link * (found.start() - at)
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                end_block()
        elif closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                if tag not in INLINE or stack[depth].part != stack[depth - 1].part:
                    end_block()
                del stack[depth:]
                top = stack[-1]
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            weight = _weight(tag, attributes, top.in_article)
            path = top.path
            if tag not in INLINE or weight < 1:
                end_block()
                while len(stack) > 1 and tag not in INLINE and (stack[-1].tag in INLINE or tag in CLOSED_BY.get(stack[-1].tag, ())):
                    stack.pop()
                path = f"{stack[-1].path}/{tag}{attributes if weight < 1 else ''}"
            around = stack[-1]
            part = at if weight < 1 else around.part
            top = Element(tag, path, part, around.weight * weight, around.in_article or tag in ("article", "main"), around.in_link or tag == "a")
            stack.append(top)
    parts.append(html[at:])
    end_block()
    return blocks


def smooth(values: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Average over each value and its neighbours of the same part with weights 1, 2, 1; the value itself stands in for others."""
    same = parts[1:] == parts[:-1]
    before, after = values.copy(), values.copy()
    before[1:][same] = values[:-1][same]
    after[:-1][same] = values[1:][same]
    return (before + 2 * values + after) / 4


def path_ratios(blocks: list[Block]) -> np.ndarray:
    """One score per block from the length and punctuation per node of its path; blocks that are mostly links add nothing to it."""
    paths: dict[str, list[int]] = {}
    for text, linked, element in blocks:
        total = paths.setdefault(element.path, [0, 0, 0])
        total[0] += 1
        if 2 * linked < len(text):
            total[1] += len(text)
            total[2] += len(PUNCTUATION.findall(text))
    nodes, chars, marks = np.array([paths[b.element.path] for b in blocks], float).T
    parts = np.array([b.element.part for b in blocks])
    own = np.sqrt(chars / nodes * (1 + marks / nodes))
    smoothed = np.sqrt(smooth(chars / nodes, parts) * (1 + smooth(marks / nodes, parts))) * (chars > 0)
    # A heading gains from the text around it, a line of its own such as a contact address does not.
    running = np.array([b.element.tag in TEXT_TAGS or b.element.tag in INLINE for b in blocks])
    return np.where(running, smoothed, np.minimum(own, smoothed))


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by newlines, empty if there is none."""
    blocks = [b for b in text_blocks(html) if b.element.weight]
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    weights = np.array([b.element.weight for b in blocks])
    in_article = np.array([b.element.in_article for b in blocks])
    places = np.where(in_article, ARTICLE_WEIGHT, 1 / ARTICLE_WEIGHT) if in_article.any() else np.ones(len(blocks))
    sizes = np.array([max(0, len(b.text) - 2 * b.linked) for b in blocks]) * np.sqrt(weights) * places
    if not sizes.any():
        return ""
    # A form or named element around the whole article speaks against none of its parts: the middle weight of all text counts as 1.
    order = np.argsort(weights)
    middle = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
    weights = np.minimum(1, weights / weights[order[middle]])
    unlinked = np.array([2 * b.linked < len(b.text) for b in blocks])
    kept = (ratios * weights * places >= THRESHOLD * np.average(ratios, weights=sizes)) & (ratios > 0) & (unlinked | in_article)
    if kept.any():
        first, last = np.flatnonzero(kept)[[0, -1]]
        running = np.array([b.element.tag in TEXT_TAGS for b in blocks]) & unlinked & (weights >= weights[kept].min()) & (places >= places[kept].min())
        kept[first:last] |= running[first:last]
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add text and n_chars to each row from its whole html, in place of columns of these names.

    Null html and pages without an article get an empty text; repeated rows each get theirs.
    """
    ship_package(pages.sparkSession)

    keep = [c for c in pages.columns if c.lower() not in (html_column.lower(), "text", "n_chars")]
    html = unused_name(pages, "html")
    source = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(html_column).alias(html))

    def parse(batches):
        for batch in chunks(batches, html):
            texts = [main_text(page) if page else "" for page in batch.column(html).to_pylist()]
            kept = {name: batch.column(name) for name in keep}
            yield pa.record_batch(kept | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    schema = source.drop(html).schema.add("text", "string").add("n_chars", "long")
    return source.mapInArrow(parse, schema)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
