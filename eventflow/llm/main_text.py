"""Main text of web pages by block rules in two passes.

The markup is cut into blocks.  The first pass judges each block by itself:
by the element it stands in, its share of link text, its length and its share
of stop words.  Blocks that are too short to judge, or long without stop words (a list of results),
stay open; the second pass gives them the label of their nearest decided neighbour, first within their own
part of the page.  Where no block has enough stop words, the page is in another language, and
length and links decide.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import extended, map_batches

#: Shortest block (characters) that is judged by its words.
LONG = 70
#: Most link text and least stop words (as shares) of a block of running text.
LINKS, STOP_WORDS = 0.33, 0.15

#: The commonest function words of English, German, French and Spanish.
STOP_LIST = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von war zu
au aux avec ce dans de des du elle en est et il la le les mais ne pas pour que qui sur un une
al así como con del el ella en es esta la las lo los más no para pero por que se su un una y
""".split())

#: Elements whose text is never shown.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object", "head"}
#: Elements that hold a page's frame and not its article.  A form is one too, unless it holds most of the page's text.
FRAME = {"nav", "footer", "aside", "menu", "dialog", "select", "button", "fieldset"}
#: Names of such parts in a class, id or role.
FRAME_NAMES = re.compile(
    r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side-?bar|footer|masthead"
    r"|site-?header|page-?header|cookies?|consent|notices?|alert|popup|modal|overlay|comments?|comment-[\w-]*|disqus|respond"
    r"|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|widget|complementary|contentinfo"
    r"|navigation)", re.I)
#: What may stand beside such a name; other words, as in "no-sidebar" or "comments-open", make it a state of the page.
PLACES = frozenset("""
site page main top bottom left right side primary secondary global mobile header inner outer wrap wrapper container box bar
list link links item items section area block slot unit text title button buttons icons col column
""".split())
ARTICLE = {"article", "main"}
#: Elements that are never a frame by their name.
WHOLE = ARTICLE | {"html", "body"}
#: Elements that start and end a block; the first group also forms parts of the page.
PARTS = {"div", "section", "article", "main", "header", "body", "ul", "ol", "dl", "table", "figure", "details", "center", "form"} | FRAME
BLOCKS = PARTS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot",
                  "caption", "blockquote", "pre", "address", "figcaption", "summary", "hr", "html", "legend", "option"}

_QUOTED = r"\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)"
# A quotation mark opens a value only right after the equals sign.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                     rf"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:{_QUOTED})?)*)(?:>|\Z)", re.S)
_HREF = re.compile(r"(?:\A|[\s\"'/])href\s*=", re.I)
_ANCHOR = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_NAMED = re.compile(rf"\b(?:class|id|role)\s*=\s*({_QUOTED}|[^\s>]+)", re.I)


@dataclass
class Block:
    """Text between two block borders, and where it stands."""

    framed: bool
    article: bool
    part: int
    form: int = 0  # the part number of the form around it
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@lru_cache(65536)
def _names_frame(name: str) -> bool:
    """Whether one whole class, id or role names a part of the frame."""
    if FRAME_NAMES.fullmatch(name):
        return True
    words = [w for w in re.split("[-_]+", name.lower()) if w]
    frames = [w for w in words if FRAME_NAMES.fullmatch(w)]
    return bool(frames) and all(w in frames or w in PLACES or w.isdigit() for w in words)


def _framed(tag: str, attributes: str) -> bool:
    return tag in FRAME or tag not in WHOLE and any(
        _names_frame(name) for m in _NAMED.finditer(attributes) for name in m[1].strip("\"'").split())


def page_blocks(html: str) -> list[Block]:
    """The page's blocks with text, in order; white space within a block is one space."""
    blocks: list[Block] = []
    open_parts: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]  # tag, framed, article, number, form
    block, at, parts = Block(False, False, 0), 0, 0
    link = closed = False  # within a link, and whether it has an end tag

    def finish() -> None:
        block.text = " ".join("".join(block.pieces).split())
        if block.text:
            blocks.append(block)

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            block.pieces.append(text)
            if link:
                block.linked += len(text.strip())

    while m := _MARKUP.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        closing, tag, attributes = m[1], m[2].lower(), m[3]
        if tag in HIDDEN and not closing and not attributes.endswith("/"):
            if tag == "head":  # may be left open, and its own elements are hidden one by one
                continue
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            link = not closing and bool(_HREF.search(attributes))
            closed = link and bool((following := _ANCHOR.search(html, at)) and following[1])
        elif tag == "br":
            block.pieces.append(" ")
        elif tag in BLOCKS:
            finish()
            link = link and closed  # one without an end tag ends with its block
            if tag in PARTS and closing:
                depth = next((k for k in range(len(open_parts) - 1, 0, -1) if open_parts[k][0] == tag), None)
                if depth is not None:
                    del open_parts[depth:]
            _, framed, article, number, form = open_parts[-1]
            if not closing:
                framed = framed or _framed(tag, attributes) or (tag == "header" and not article)
                if tag in PARTS:
                    parts += 1
                    article, number = article or tag in ARTICLE, parts
                    form = form or (number if tag == "form" else 0)
                    open_parts.append((tag, framed, article, number, form))
            block = Block(framed, article, number, form)
    add(html[at:])
    finish()
    sizes = Counter()
    for b in blocks:
        sizes[b.form] += len(b.text)
    for b in blocks:
        b.framed = b.framed or b.form > 0 and 2 * sizes[b.form] <= sizes.total()
    return blocks


def _runs(block: Block) -> bool:
    """Whether a block has the stop words of running text."""
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_LIST for w in words) >= STOP_WORDS * len(words)


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text; None where it can't be told from the block alone."""
    labels: list[bool | None] = [False if b.framed or b.linked > LINKS * len(b.text) else None for b in blocks]
    long = [i for i, b in enumerate(blocks) if labels[i] is None and len(b.text) >= LONG]
    running = {i for i in long if _runs(blocks[i])}
    for i in long:
        if blocks[i].article or i in running or not running:
            labels[i] = True
    return labels


def main_text(html: str) -> str:
    """The page's main text, one line per block; empty if it has none."""
    blocks = page_blocks(html)
    labels = first_pass(blocks)
    decided = [i for i, label in enumerate(labels) if label is not None and not blocks[i].framed]
    by_part: dict[int, list[int]] = {}
    for i in decided:
        by_part.setdefault(blocks[i].part, []).append(i)

    def inherited(i: int) -> bool:
        if blocks[i].article:
            return True
        near = by_part.get(blocks[i].part) or decided
        # An equally near later block wins: a heading goes with the text it leads.
        return labels[min(near, key=lambda j: (abs(i - j), -j))] if near else True

    return "\n".join(b.text for i, b in enumerate(blocks) if (inherited(i) if labels[i] is None else labels[i]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html) with text, the page's main text, instead of its html.

    A null or empty page, or one without main text, has an empty text.  Cut-off
    markup is read as far as it goes.  Repeated rows give equal texts; all
    other columns stay, but for an earlier one named text.
    """
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(h or "") for h in batch["html"].to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([*(batch[c] for c in rest), texts], [*rest, "text"])

    return map_batches(pages.select(*rest, F.col("html").cast("string").alias("html")), run,
                       extended(pages.select(*rest), "text string"))
