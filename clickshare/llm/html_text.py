"""Main text of web pages by tree scoring.

A page becomes a tree of elements.  Every block of text earns points for its
length and its commas and passes them to its ancestors, less with distance;
an element's points are discounted by the share of its text inside links.  The
best container is the article.  Sibling elements that score well or read like
prose join it.  Parts that are never article text (menus, forms, adverts,
comments and so on, known by their tag, role or class) are left out beforehand.
Forms and class names can also wrap a whole page, so a part marked by them stays
if it holds the page's heading or article, or more prose than all unmarked parts.

Odd input: NULL and empty pages give an empty text, and so do pages without any
text outside those parts.  Unclosed and stray tags are mended as browsers do.
Repeated rows are extracted one by one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A comment, a declaration or a tag.  A quote opens a quoted value only directly after an equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAME_PART = re.compile(r"[a-z]+")

#: Elements whose content is code, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
#: Which open elements a start tag closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "body", "html", "td", "th", "blockquote"}
#: Elements and roles that never hold article text.
ASIDE_TAGS = {"nav", "footer", "aside", "button", "select", "head", "svg", "object", "canvas", "template",
              "menu", "dialog", "audio", "video"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog",
               "menu", "menubar", "form"}
#: Words in class names and ids that mark such parts.
ASIDE_NAMES = set("ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment "
                  "comments commentlist consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
                  "navigation newsletter notice notification outbrain pager pagination popup promo promotion related "
                  "recommended replies reply respond share sharing sidebar signup skip social sponsor sponsored "
                  "subscribe taboola toolbar widget".split())


#: Of these, the ones that mark discussions, which can be longer than the article and consist of article elements.
DISCUSSION_NAMES = {"comment", "comments", "commentlist", "disqus", "replies", "reply", "respond"}


#: How far up the tree a text block gives points; further up they would be less than a hundredth.
LEVELS = 40


class Element:
    """An element of the page with its own text blocks and scores."""

    __slots__ = ("tag", "parent", "children", "aside", "main", "chars", "linked", "points", "marked", "number", "prose", "holds")

    def __init__(self, tag: str, parent: Element | None, aside: bool, main: bool):
        self.tag, self.parent, self.aside, self.main = tag, parent, aside, main
        self.children: list[Element | str] = []
        self.chars = self.linked = 0
        self.points = 0.0
        self.marked: Element | None = None  # the outermost part around it that is left out only by its name or as a form
        self.number = self.prose = 0
        self.holds: set[str] = set()


def _attributes(source: str) -> dict[str, str]:
    return {name.lower(): html.unescape(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(source)}


def _is_aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if attributes.get("role", "").lower() in ASIDE_ROLES or attributes.get("aria-hidden") == "true":
        return True
    return False


def _aside_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """Words that mark the element as a part beside the article, though it may wrap the article."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
    found = set() if tag in ("html", "body", "article", "main") else ASIDE_NAMES.intersection(_NAME_PART.findall(names))
    return found | {"form"} if tag == "form" else found


def parse_page(source: str) -> Element:
    """The page as a tree whose strings are finished text blocks; parts beside the article are left out."""
    wrappers: set[int] = set()
    while True:
        root, marked = _parse(source, wrappers)
        prose = root.chars - root.linked
        found = {part.number for part, names in marked if part.holds & {"main", "h1"} or names.isdisjoint(DISCUSSION_NAMES)
                 and ("article" in part.holds or part.prose > prose)}
        if not found:
            return root
        wrappers |= found


def _parse(source: str, wrappers: set[int]) -> tuple[Element, list[tuple[Element, set[str]]]]:
    """The tree, and the outermost parts left out by name; elements numbered in ``wrappers`` are not."""
    marked: list[tuple[Element, set[str]]] = []
    elements: list[Element] = []
    number = 0
    root = node = Element("html", None, False, False)
    inline: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(inline)).split())
        inline.clear()
        if text and not node.aside:
            node.children.append(text)
            _score(node, text, min(linked, len(text)))
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        if text and not node.aside:
            inline.append(text)
            linked += len(text) if links else 0
        elif text and node.marked and not links:
            node.marked.prose += len(" ".join(text.split()))

    at, end_of_tags = 0, source.rfind(">") + 1
    while at < end_of_tags and (match := _TOKEN.search(source, at, end_of_tags)):
        say(source[at: match.start()])
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(source)
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag == "br":
            say(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in BLOCKS or tag in ASIDE_TAGS:
            flush()
            links = 0
            if closing:
                found = node
                while found is not root and found.tag != tag:
                    found = found.parent
                node = found.parent if found is not root else node
                continue
            if tag in VOID:
                continue
            ends = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
            found = node
            while found is not root and found.tag not in ends and found.tag not in SCOPES:
                found = found.parent
            while found is not root and found.tag in ends:
                node = found = found.parent
            attributes = _attributes(match[3]) if match[3] else {}
            in_article = node.main or tag in ("article", "main") or attributes.get("role") == "main"
            aside = _is_aside(tag, attributes, in_article)
            child = Element(tag, node, node.aside or aside, in_article)
            number += 1
            child.number = number
            if not aside:
                child.marked = node.marked
                if not child.aside and number not in wrappers and (names := _aside_names(tag, attributes)):
                    child.aside, child.marked = True, child
                    marked.append((child, names))
                if child.marked:
                    child.marked.holds.add("main" if attributes.get("role") == "main" else tag)
            node.children.append(child)
            elements.append(child)
            node = child
    say(source[at:])
    flush()
    for child in reversed(elements):  # inner elements first
        child.parent.chars += child.chars
        child.parent.linked += child.linked
    return root, marked


def _score(node: Element, text: str, linked: int) -> None:
    points = 1 + text.count(",") + min(len(text) / 100, 3)
    share = 1.0
    holder = node.parent if node.tag in ("p", "pre", "h1", "h2", "h3", "h4", "h5", "h6") and node.parent else node
    node.chars += len(text)
    node.linked += linked
    level = 0
    while holder is not None and level < LEVELS:
        holder.points += points * share
        level += 1
        share = 1 / 2 if level == 1 else 1 / (3 * level)
        holder = holder.parent


def _value(node: Element) -> float:
    """Points less the share of linked text."""
    return node.points * (1 - node.linked / max(node.chars, 1))


def _elements(node: Element) -> Iterator[Element]:
    stack = [node]
    while stack:
        top = stack.pop()
        yield top
        stack += [c for c in reversed(top.children) if isinstance(c, Element) and not c.aside]


def _blocks(node: Element) -> Iterator[str]:
    stack: list[Element | str] = [node]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        elif not top.aside:
            stack += reversed(top.children)


def main_text(source: str) -> str:
    """The article of an HTML page as text blocks parted by empty lines."""
    root = parse_page(source)
    best = max(_elements(root), key=_value)
    if not best.chars:
        return ""
    outer = best
    while outer.parent is not None:  # the article element also holds what stands beside the best container
        outer = outer.parent
        if outer.tag in ("article", "main"):
            best = outer
            break
    if best.parent is None or best.tag in ("article", "main", "body"):
        return "\n\n".join(_blocks(best))
    enough = max(10, 0.2 * _value(best))
    kept = []
    for child in best.parent.children:
        if child is best:
            kept.append(child)
        elif isinstance(child, Element) and child.chars:
            density = child.linked / child.chars
            prose = child.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") and density < 0.25
            if prose or _value(child) >= enough and density < 0.5:
                kept.append(child)
    return "\n\n".join(block for child in kept for block in _blocks(child))


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace the HTML column by the main text of each page."""
    kept = [f for f in pages.schema.fields if f.name not in (html_column, text_column)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(html_column)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], texts],
                                             names=[*[f.name for f in kept], text_column])

    return pages.mapInArrow(extract, T.StructType([*kept, T.StructField(text_column, T.StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
