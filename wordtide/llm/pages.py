"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node with a hidden state, content or not.
A node's own evidence (tag, class and id words, length of its text, share of
links) and the state of its parent are tied by potentials learned from
labelled pages.  One pass of messages from the leaves to the root and one back
give the exact probability of each state, so a plain paragraph counts as
content inside an article and as noise inside an advert.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.batches import schema_with
from wordtide.session import read_table

LABELLED_PAGES = os.path.join(os.path.dirname(__file__), "labelled_pages.html")
ROWS_AT_ONCE = 200

# elements that stand in a line of text and never begin a block
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
RAW = frozenset("script style noscript template textarea title iframe svg math object select".split())
# an opening tag closes these elements, up to the nearest one that may hold both
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

# a quote opens a value only right after an equals sign
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(class|id|role|label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Page:
    """Nodes in page order; every parent stands before its children."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    lengths: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page into block nodes and text blocks; unclosed and stray tags are tolerated."""
    page, stack, text = Page(), [0], []
    position, in_link = 0, 0

    def flush() -> None:
        if text:
            block = _SPACE.sub(" ", "".join(text)).strip()
            text.clear()
            if block:
                page.blocks.append((stack[-1], block))

    def add(piece: str) -> None:
        piece = html.unescape(piece) if "&" in piece else piece
        text.append(piece)
        size = len(piece.strip())
        page.lengths[stack[-1]] += size
        if in_link:
            page.linked[stack[-1]] += size

    def close(names: set[str], barriers: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in names:
                del stack[depth:]
                return
            if tag in barriers:
                return

    while match := _TOKEN.search(source, position):
        if match.start() > position:
            add(source[position : match.start()])
        position = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                in_link = 0 if closing else 1
            continue
        flush()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, position)
            position = end.end() if end else len(source)
            continue
        if closing:
            close({tag}, set())
            in_link = 0
        elif tag not in VOID and tag != "html":
            close({"p"}, {"table", "td", "th", "li", "button"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.attributes.append(match[3])
            page.lengths.append(0)
            page.linked.append(0)
            stack.append(len(page.parents) - 1)
    if position < len(source):
        add(source[position:])
    flush()
    return page


def _evidence(tag: str, attributes: str) -> list[str]:
    words = [tag]
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        if name.lower() != "label":
            words += ["." + w for w in _NAME_WORD.findall("".join(values).lower())]
    return words


def _shape(length: int, linked: int) -> str:
    """How long a node's own text is and whether most of it are links."""
    if not length:
        return "#empty"
    return f"#{'links' if 2 * linked > length else 'text'}{min(length // 40, 2)}"


@dataclass
class PageModel:
    """Log odds of each piece of evidence, and P(child state | parent state)."""

    evidence: dict[str, float]
    child: tuple[tuple[float, float], tuple[float, float]]

    def content(self, page: Page) -> list[float]:
        """Probability of being content for every node, by sum-product on the tree."""
        (stay_out, enter), (leave, stay_in) = self.child
        n, odds = len(page.parents), self.evidence
        known: dict[tuple[str, str], float] = {}
        below = []
        for tag, attributes, length, linked in zip(page.tags, page.attributes, page.lengths, page.linked, strict=True):
            key = (tag, attributes)
            if key not in known:
                known[key] = sum(odds.get(word, 0.0) for word in _evidence(tag, attributes))
            below.append(known[key] + odds.get(_shape(length, linked), 0.0))
        # upward: each child sends its parent the log ratio of what it has seen under either state
        for node in range(n - 1, 0, -1):
            ratio = math.exp(max(-30.0, min(30.0, below[node])))
            below[page.parents[node]] += math.log((leave + stay_in * ratio) / (stay_out + enter * ratio))
        # downward: given the parent, a child depends on its own subtree only; the root is never content
        result = [0.0] * n
        for node in range(1, n):
            ratio, above = math.exp(max(-30.0, min(30.0, below[node]))), result[page.parents[node]]
            inside = stay_in * ratio / (leave + stay_in * ratio)
            outside = enter * ratio / (stay_out + enter * ratio)
            result[node] = above * inside + (1 - above) * outside
        return result


def train_pages(sources: list[str]) -> PageModel:
    """Learn the potentials by counting over pages whose elements carry ``label`` marks."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    nodes, steps = [0, 0], [[1.0, 1.0], [1.0, 1.0]]
    for source in sources:
        page, states = parse(source), []
        for node, parent in enumerate(page.parents):
            marks = {n.lower(): "".join(v) for n, *v in _ATTRIBUTE.findall(page.attributes[node])}
            state = {"main": 1, "other": 0}.get(marks.get("label"), states[parent] if node else 0)
            states.append(state)
            if node:
                nodes[state] += 1
                steps[states[parent]][state] += 1
                seen[state].update(_evidence(page.tags[node], page.attributes[node]))
                seen[state][_shape(page.lengths[node], page.linked[node])] += 1
    odds = {
        word: math.log((seen[1][word] + 0.3) / (nodes[1] + 0.6)) - math.log((seen[0][word] + 0.3) / (nodes[0] + 0.6))
        for word in {*seen[0], *seen[1]}
    }
    return PageModel(odds, tuple(tuple(x / sum(row) for x in row) for row in steps))


def labelled_pages(path: str = LABELLED_PAGES) -> list[str]:
    with open(path, encoding="utf-8") as file:
        return re.findall(r"<html>.*?</html>", file.read(), re.DOTALL)


def main_text(source: str, model: PageModel) -> str:
    """Content blocks of a page in order, with an empty line between them."""
    page = parse(source)
    content = model.content(page)
    return "\n\n".join(block for node, block in page.blocks if content[node] > 0.5)


def extract_pages(df: DataFrame, model: PageModel, source: str = "html") -> DataFrame:
    """Replace column ``source`` by ``text`` (empty if there is no content) and ``n_chars``.

    The whole page is read, however long.  A null page has an empty text.
    Other columns stay; those named ``text`` or ``n_chars`` are replaced.
    """
    rest = [name for name in df.columns if name not in (source, "text", "n_chars")]
    names = [*rest, "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [main_text(page or "", model) for page in batch.column(len(rest)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], pa.array(texts, pa.string())], names=names)

    found = df.select(*rest, source).mapInArrow(extract, schema_with(df.select(*rest), text="string"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages, train_pages(labelled_pages()))
