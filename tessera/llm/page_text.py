"""The main text of web pages, found by a tree-structured graphical model.

Every block of a page is a node that is main text or not.  A node's tag, names, text length and links
speak for either; parent and child tend to agree.  Sum-product message passing, up the tree and down
again, gives each node's exact probability.  All potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.page_examples import labelled_pages
from tessera.session import ship_package

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text of the page.
_RAW = ("script", "style", "noscript", "template", "iframe", "svg", "textarea")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text; all others begin a block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What an opening tag closes, if it is open in the same container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_HOLDS = {"ul", "ol", "dl", "table", "select", "html"}


@dataclass
class Node:
    """A block of a page.  ``texts`` are its own runs of text with their place in the page."""

    tag: str
    attributes: str
    parent: int
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0

    def evidence(self) -> list[str]:
        size = sum(len(t) for _, t in self.texts)
        names = {x for m in _NAMES.finditer(self.attributes) for x in re.findall("[a-z]+", m[1].lower())}
        return [f"<{self.tag}>", *(f".{x}" for x in sorted(names)), f"size {min(4, int(math.log(size + 1, 6)))}",
                "links" if size and 2 * self.linked > size else "text" if size else "empty"]


def blocks(page: str) -> list[Node]:
    """The blocks of a page, parents before children; unclosed and stray tags are tolerated."""
    nodes, stack, at, place = [Node("#page", "", -1)], [0], 0, 0
    run: list[str] = []
    link, linked = False, 0

    def flush() -> None:
        nonlocal place, linked
        if text := " ".join("".join(run).split()):
            nodes[stack[-1]].texts.append((place, text))
            nodes[stack[-1]].linked += linked
            place += 1
        run.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        run.append(html.unescape(text))
        linked += len(text) if link else 0

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        closing, tag = match[1], match[2].lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in _INLINE:
            if tag == "a":
                link = not closing
            elif tag == "br":
                run.append(" ")
        elif closing:
            flush()
            link = False
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == tag:
                    del stack[k:]
                    break
        else:
            flush()
            link = False
            closes = _CLOSES.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag in closes:
                    del stack[k:]
                elif nodes[stack[k]].tag in _HOLDS:
                    break
            nodes.append(Node(tag, match[3], stack[-1]))
            if tag not in _VOID:
                stack.append(len(nodes) - 1)
    add(page[at:])
    flush()
    return nodes


class Model:
    """Log potentials: ``own[feature]`` and ``pair[parent state][child state]``, for the states 0 (other) and 1 (main text)."""

    def __init__(self, pages: Iterable[str]):
        """Counts on pages whose elements are marked ``data-main`` or ``data-other``; a mark holds for all within."""
        seen, size, pair = Counter(), [2.0, 2.0], [[1.0, 1.0], [1.0, 1.0]]
        for page in pages:
            nodes, state = blocks(page), []
            for node in nodes:
                above = state[node.parent] if node.parent >= 0 else 0
                state.append(1 if "data-main" in node.attributes else 0 if "data-other" in node.attributes else above)
                pair[above][state[-1]] += node.parent >= 0
                size[state[-1]] += 1
                seen.update((f, state[-1]) for f in node.evidence())
        self.own = {f: tuple(math.log((seen[f, s] + 0.1) / size[s]) for s in (0, 1)) for f, _ in seen}
        self.pair = [[x / sum(row) for x in row] for row in pair]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being main text."""
        up = []
        for node in nodes:
            other, main = (sum(x) for x in zip((0.0, 0.0), *(self.own[f] for f in node.evidence() if f in self.own)))
            top = max(other, main)
            up.append([math.exp(other - top), math.exp(main - top)])
        sent: list = [None] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):  # children first
            message = [row[0] * up[k][0] + row[1] * up[k][1] for row in self.pair]
            sent[k] = message = [x / max(message) for x in message]
            above = up[nodes[k].parent]
            above[0], above[1] = above[0] * message[0], above[1] * message[1]
            scale = max(above)
            above[0], above[1] = above[0] / scale, above[1] / scale
        belief = [[up[0][0], 0.0]]  # the page itself is more than its main text
        for k in range(1, len(nodes)):  # parents first
            above = belief[nodes[k].parent]
            rest = [above[s] / max(sent[k][s], 1e-300) for s in (0, 1)]  # without what the child itself said
            both = [up[k][s] * (rest[0] * self.pair[0][s] + rest[1] * self.pair[1][s]) for s in (0, 1)]
            belief.append([x / sum(both) for x in both])
        return [b[1] / (b[0] + b[1]) for b in belief]

    def text(self, page: str | None) -> str:
        """The main text, one line for each block in page order; empty if there is none."""
        nodes = blocks(page or "")
        return "\n".join(t for _, t in sorted(x for node, p in zip(nodes, self.marginals(nodes)) if p > 0.5 for x in node.texts))


def extract(pages: DataFrame, html_column: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """row (a struct of the other columns of ``pages``) and text, the main text, of every page.

    ``labelled`` pages train the model, see ``Model``; by default those of ``page_examples``.  A page that
    is null, empty or without main text gives an empty text.
    """
    spark = pages.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(Model(labelled or labelled_pages()))
    others = [F.col(f"`{c}`") for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html_column).cast("string").alias("html"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.value.text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
