"""The main text of web pages: blocks are labelled as content or boilerplate by a minimum cut.

Every block of text gets a score from where it stands and what it is like. The
score becomes a capacity towards one of two terminals, and blocks that follow
each other or share a parent are tied together. The cheapest cut keeps short
paragraphs with the article around them and cuts menus off. What an element is
called counts against its text, unless the element holds most of the page's prose.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .frames import read_table

# Quotes count only behind an equals sign, and a tag that never ends reaches to the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*>|[^<]+|<", re.S
)
# Elements whose content is never shown as text of the page.
UNSEEN = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "annotation", "annotation-xml", "canvas", "video", "audio"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# An opening tag ends an open element of these kinds that has no closing tag.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT = {"article", "main"}
# Names of text that is never the page's own, however much there is of it.
FOREIGN = re.compile(r"(?<![a-z])(cookies?|consent|gdpr|comments?|comment-?list|disqus|repl(y|ies)|respond|copyright)(?![a-z])")
NAMED_BOILERPLATE = re.compile(
    r"(?<![a-z])(nav|navbar|navigation|menu|masthead|footer|side-?bar|aside|notices?|alert|banner|ads?|advert\w*|promo\w*|sponsor\w*|"
    r"share|sharing|social|related|recommend\w*|newsletter|subscri\w*|sign-?up|log-?in|popup|modal|overlay|"
    r"bread-?crumbs?|widgets?|legal|pagination|pager|tags|toolbar|skip)(?![a-z])"
)
# The header of an article holds its title.
NAMED_HEADER = re.compile(r"(?<![a-z])(?<!entry-)(?<!post-)(?<!article-)(?<!story-)(?<!content-)header(?![a-z])")
# Names that tell what an element has beside or around it, not what it is.
STATE = re.compile(r"(?<!\S)(?:(?:has|with|without|no|fixed|sticky)-\S+|\S+-(?:open|closed|enabled|disabled|accepted|fixed))(?!\S)")
NAMED_CONTENT = re.compile(r"(?<![a-z])(article|content|post|entry|story|main|text|body|prose)(?![a-z])")
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")
MAY_HIDE = re.compile(r"hidden|display", re.I)
UNDISPLAYED = re.compile(r"display\s*:\s*none", re.I)
# Weights that names give; long unlinked text outweighs NAMED, and an article inside makes up for some of either.
NAMED, NAMED_FOREIGN, MADE_UP = -2.5, -6, 1
# Words that make a block prose, and a text long.
PROSE, LONG = 10, 40
# Ties between blocks that follow each other, and between neighbours under one parent.
FOLLOWING, SIBLING = 0.5, 1.5


@dataclass
class Element:
    tag: str
    number: int
    names: str = ""
    above: Element | None = None
    foreign: bool = False
    weight: float = 0
    prose: int = 0


@dataclass
class Block:
    tag: str
    parent: int
    inside: Element
    text: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def weight(self) -> float:
        return self.inside.weight


def _attributes(text: str) -> dict[str, str]:
    """The values of an opening tag's attributes by lower-case name."""
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)}


def _hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true" or bool(UNDISPLAYED.search(attributes.get("style", "")))


def _weight(element: Element, prose: int) -> float:
    """How strongly a block inside an element counts as content, given the elements around it and the words of prose on the page."""
    tag, above = element.tag, element.above.weight
    if tag in BOILERPLATE or tag == "header" and above <= 0:
        return -8
    if above <= -8:
        return above
    if tag == "main":
        return 4
    if tag == "article":
        return 4 if above >= 0 else above + MADE_UP
    names = element.names
    if tag not in ("body", "html") and (names or tag == "form"):
        wraps = element.prose >= LONG and 2 * element.prose > prose
        named = tag == "form" or NAMED_BOILERPLATE.search(names) or above <= 0 and NAMED_HEADER.search(names)
        if element.foreign or named and not wraps:
            return min(above, NAMED_FOREIGN if element.foreign else NAMED)
    return max(above, 2) if above >= 0 and NAMED_CONTENT.search(names) else above


def weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Give every element its weight; those around an element come before it."""
    total = 0
    for block in blocks:
        text = "".join(block.text)
        words = len(text.split())
        if words >= PROSE and 2 * block.linked <= len(text):
            around, element = [], block.inside
            while element.above and not element.foreign:
                around.append(element)
                element = element.above
            if not element.above:
                total += words
                for element in around:
                    element.prose += words
    for element in elements:
        element.weight = _weight(element, total)


def page_blocks(html: str) -> list[Block]:
    """The blocks of visible text in page order."""
    stack, elements = [Element("", 0)], []
    blocks, current, links, at = [], None, 0, 0
    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        tag = token["tag"]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                if current is None:
                    inner = stack[-1]
                    current = Block(inner.tag, stack[-2].number if len(stack) > 1 else 0, inner)
                    blocks.append(current)
                current.text.append(text)
                current.linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        if tag == "br" and current is not None:
            current.text.append(" ")
        if token["close"]:
            if tag in BLOCKS:
                current, links = None, 0
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
            continue
        attributes = _attributes(token["attributes"]) if token["attributes"] and (tag in BLOCKS or MAY_HIDE.search(token["attributes"])) else {}
        if tag in UNSEEN or tag not in EMPTY and attributes and _hidden(attributes):
            if not token["attributes"].endswith("/"):
                at = _after(html, at, tag)
        elif tag in BLOCKS:
            current, links = None, 0
            while len(stack) > 1 and stack[-1].tag in ENDS.get(tag, {"p"}):
                stack.pop()
            if tag not in EMPTY:
                names = " ".join(attributes[a] for a in ("class", "id", "role") if a in attributes).lower().replace("_", "-")
                names = STATE.sub("", names)
                foreign = tag in BOILERPLATE or tag not in ("body", "html", "article", "main") and bool(FOREIGN.search(names))
                stack.append(Element(tag, len(elements) + 1, names, stack[-1], foreign))
                elements.append(stack[-1])
    weigh(elements, blocks)
    return blocks


def _after(html: str, at: int, tag: str) -> int:
    """The place behind the element that has just been opened; an element that never ends reaches to its parent's next tag or the end."""
    depth = 1
    for m in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", re.I).finditer(html, at):
        depth += -1 if m[1] else tag not in ("script", "style")
        if not depth:
            return m.end()
    return at if tag not in ("script", "style") else len(html)


def block_score(block: Block, text: str) -> float:
    """Log odds that a block is content."""
    if block.weight <= -8:
        return block.weight
    words = text.count(" ") + 1
    linked = min(1.0, block.linked / max(1, len(text)))
    heading = block.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    return block.weight - 1 + min(3.0, words / 10) + (block.tag in ("p", "blockquote", "pre", "body", "")) + heading - (6 - block.weight) * linked * (linked > 0.5)


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, when positive scores tie to it, negative ones to the sink, and ties to each other."""
    spare = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    while True:
        came = {i: i for i, s in enumerate(spare) if s > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in came:
                    came[b] = a
                    if spare[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in came for i in range(len(scores))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-spare[end], spare[path[-1]], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
        spare[end] += flow
        spare[path[-1]] -= flow
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str) -> str:
    """The page's content blocks, one to a line, with character references decoded and white space made single spaces."""
    found = [(b, " ".join(unescape("".join(b.text)).split())) for b in page_blocks(html)]
    found = [(b, text) for b, text in found if text]
    ties, last = [(i, i + 1, FOLLOWING) for i in range(len(found) - 1)], {}
    for i, (block, _) in enumerate(found):
        if block.parent in last:
            ties.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    content = minimum_cut([block_score(b, text) for b, text in found], ties)
    return "\n".join(text for (_, text), kept in zip(found, content, strict=True) if kept)


def _extract(batches):
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = [main_text(html or "") for html in part.column("html").to_pylist()]
            kept = [c for c in part.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"]
            )


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, the main ``text`` of the page and its length ``n_chars`` in code points.

    Null and empty pages, and pages without content, have an empty text.
    Repeated rows each keep their own; other columns are ignored.
    """
    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, root, "pages"))
