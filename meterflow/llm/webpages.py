"""Main text of web pages, found with a tree-structured graphical model.

A page's block elements form a tree. Each is main text or not; how likely follows
from its tag, class names, text length and share of links, and from its parent,
since main text lies under main text. Sum-product messages from the leaves up and
from the root down give the exact probability of every block.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled_pages import PAGES

#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr br "
    "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't shown as text.
HIDDEN = frozenset("script style head template noscript svg annotation annotation-xml mphantom object iframe canvas audio video".split())
#: What may stand in a page's head; any other tag ends a head that was left open.
_HEAD = frozenset("title base link meta style script noscript template".split())
#: The page itself. Text right inside of these is a block of its own.
_PAGE = frozenset(("", "html", "body"))
_PAGE_TRAITS = frozenset(("page", "tag html", "tag body"))
#: An opening tag ends an open element of its group, as HTML lets authors leave out the end tag.
_ENDS_ITSELF = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
_CONTAINS = frozenset("ul ol dl table tbody thead select article section div td th body".split())
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Blocks of running text. Right inside the page they say more about themselves than the page does.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
#: Elements whose content is no markup.
_RAW = {t: re.compile(f"</{t}[^>]*>", re.I) for t in ("script", "style", "title", "textarea")}
#: A comment, a declaration, a tag, or a tag that the end of the page cuts off.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_AFTER_VALUES = re.compile(r"""[\s"']""")
_SPACE = re.compile(r"\s+")


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value, such as an address."""
    return attributes.endswith("/") and "=" not in _AFTER_VALUES.split(attributes)[-1]


@dataclass
class Block:
    """A block element: its parent's place, its features and its amount of text."""

    parent: int
    traits: list[str]
    main: bool | None = None
    chars: int = 0
    linked: int = 0
    loose: bool = False  # text or a block of prose right inside the page, outside any container

    def features(self) -> list[str]:
        size = 0 if not self.chars else 1 + sum(self.chars > n for n in (20, 80, 250))
        links = sum(self.linked > self.chars * part for part in (0, 0.5)) if self.chars else 0
        return [*self.traits, f"size {size}", f"links {links}"]


class _Tree:
    """Blocks in page order (parents first), and their runs of text."""

    def __init__(self) -> None:
        self.blocks = [Block(-1, ["page"])]
        self.runs: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._links = 0
        self._hidden: list[str] = []  # open elements whose text isn't shown
        self._parts: list[str] = []

    def feed(self, html: str) -> None:
        at = 0
        while markup := _MARKUP.search(html, at):
            if markup.start() > at:
                self._add_text(html[at : markup.start()])
            at = markup.end()
            if not markup[2]:
                continue
            tag = markup[2].lower()
            if markup[1]:
                self._end_tag(tag)
                continue
            closed = _closes_itself(markup[3])
            self._start_tag(tag, markup[3], closed)
            if tag in _RAW and not closed:
                end = _RAW[tag].search(html, at)
                self._add_text(html[at : end.start() if end else len(html)])
                self._end_tag(tag)
                at = end.end() if end else len(html)
        self._add_text(html[at:])
        self._leave(1)
        self._end_run()

    def _end_run(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        self._parts = []
        if text:
            self.runs.append((self._open[-1][1], text))

    def _leave(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        if depth < len(self._open):
            self._end_run()
            del self._open[depth:]

    def _last(self, tags: Iterable[str], until: frozenset[str] = frozenset()) -> int:
        """Place of the last open element of ``tags`` above any of ``until``, or 0."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                return depth
            if self._open[depth][0] in until:
                return 0
        return 0

    def _start_tag(self, tag: str, attributes: str, closed: bool) -> None:
        self._end_hidden(tag)
        if tag in HIDDEN or (self._hidden and tag == "foreignobject"):
            self._hidden += [] if closed else [tag]
            return
        if self._hidden:
            return
        if tag in INLINE:
            self._links += tag == "a" and not closed
            if tag in ("br", "img"):
                self._parts.append(" ")
            return
        self._links = 0
        self._end_run()
        if self._open[-1][0] == "#text":
            self._leave(len(self._open) - 1)
        if tag in _ENDS_P and (depth := self._last(("p",), _CONTAINS)):
            self._leave(depth)
        if tag in _ENDS_ITSELF and (depth := self._last(_ENDS_ITSELF[tag], _CONTAINS - {"td", "th"})):
            self._leave(depth)
        traits, mark = [f"tag {tag}"], None
        for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
            if name.lower() == "data-main":
                mark = "".join(values)
            else:
                traits += [f"name {n}" for n in _NAME.findall("".join(values).lower())]
        traits = list(dict.fromkeys(traits))
        parent = self._open[-1][1]
        main = self.blocks[parent].main if mark is None else mark == "yes"
        self.blocks.append(Block(parent, traits, main, loose=tag in _PROSE and self._open[-1][0] in _PAGE))
        if tag not in VOID and not closed:
            self._open.append((tag, len(self.blocks) - 1))

    def _end_hidden(self, tag: str) -> None:
        """End hidden elements that were left open and can't contain ``tag``."""
        if tag == "body":
            self._hidden = []
        elif self._hidden == ["head"] and tag not in _HEAD:
            self._hidden = []
        elif self._hidden and self._hidden[-1] == "svg" and tag in _ENDS_P:
            del self._hidden[self._hidden.index("svg") :]

    def _end_tag(self, tag: str) -> None:
        if tag in self._hidden:
            del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag) :]
        elif tag in HIDDEN:
            return
        elif self._hidden:
            return
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and (depth := self._last((tag,))):
            self._leave(depth)

    def _add_text(self, data: str) -> None:
        if self._hidden or not data:
            return
        data = unescape(data)
        if self._open[-1][0] in _PAGE and any(map(str.isalnum, data)):  # signs alone only part other blocks
            parent = self._open[-1][1]
            self.blocks.append(Block(parent, [], self.blocks[parent].main, loose=True))
            self._open.append(("#text", len(self.blocks) - 1))
        self._parts.append(data)
        if length := len(data.strip()):
            block = self.blocks[self._open[-1][1]]
            block.chars += length
            block.linked += length if self._links else 0


def parse(html: str) -> _Tree:
    tree = _Tree()
    tree.feed(html)
    return tree


@dataclass
class ContentModel:
    """Log-odds of features and the chances that a child agrees with its parent."""

    weights: dict[str, float] = field(default_factory=dict)
    child: tuple[tuple[float, float], tuple[float, float]] = ((0.9, 0.1), (0.1, 0.9))  # [parent][child]
    share: float = 0.5  # of blocks that are main text

    def chances(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be main text."""
        # the page tells nothing about loose blocks, which are as likely main text as any block, or as not if there is no other
        share = self.share if any(not b.loose and b.traits[0] not in _PAGE_TRAITS for b in blocks) else 0.5
        loose = ((1 - share, share),) * 2
        own = []
        for b in blocks:
            odds = max(-20.0, min(20.0, sum(self.weights.get(f, 0.0) for f in b.features())))
            own.append([1.0, math.exp(odds)])
        own[0] = [1.0, 1e-9]  # the page as a whole isn't main text
        up = [(1.0, 1.0)] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):  # children come after their parents
            no, yes = own[i]
            child = loose if blocks[i].loose else self.child
            message = child[0][0] * no + child[0][1] * yes, child[1][0] * no + child[1][1] * yes
            total = message[0] + message[1]
            up[i] = message[0] / total, message[1] / total
            above = own[blocks[i].parent]
            above[0] *= up[i][0]
            above[1] *= up[i][1]
            total = above[0] + above[1]
            above[0], above[1] = max(above[0] / total, 1e-300), max(above[1] / total, 1e-300)
        out = [own[0][1] / (own[0][0] + own[0][1])]
        for i in range(1, len(blocks)):
            yes = out[blocks[i].parent]
            child = loose if blocks[i].loose else self.child
            rest = (1 - yes) / up[i][0], yes / up[i][1]  # the parent without what this child told it
            no_ = own[i][0] * (rest[0] * child[0][0] + rest[1] * child[1][0])
            yes_ = own[i][1] * (rest[0] * child[0][1] + rest[1] * child[1][1])
            out.append(yes_ / (no_ + yes_))
        return out


def learn_content_model(pages: Iterable[str] = PAGES) -> ContentModel:
    """Count features and parent-child pairs in pages whose elements are marked with ``data-main``.

    Each page is read with short, usual and long filler, as pages differ more in length than in layout.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    sizes, pairs = [1, 1], [[1, 1], [1, 1]]
    for page, scale in ((p, s) for p in pages for s in (0.2, 1, 5)):
        blocks = parse(re.sub(r"\[(\d+)\]", lambda m, s=scale: "filler " * math.ceil(int(m[1]) * s), page)).blocks
        for b in blocks[1:]:
            counts[bool(b.main)].update(b.features())
            sizes[bool(b.main)] += 1
            pairs[bool(blocks[b.parent].main)][bool(b.main)] += 1
    weights = {
        f: math.log((counts[1][f] + 0.5) / (sizes[1] + 1)) - math.log((counts[0][f] + 0.5) / (sizes[0] + 1))
        for f in counts[0] | counts[1]
    }
    return ContentModel(weights, tuple((a / (a + b), b / (a + b)) for a, b in pairs), sizes[1] / sum(sizes))


def main_text(html: str, model: ContentModel) -> str:
    """The main text's blocks in page order, one a line, with single spaces."""
    tree = parse(html)
    chances = model.chances(tree.blocks)
    return "\n".join(text for block, text in tree.runs if chances[block] > 0.5)


def extract_text(
    pages: DataFrame,
    model: ContentModel | None = None,
    id_col: str = "page_id",
    html_col: str = "html",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The main text of every whole page.

    Returns the id, the columns named in ``keep`` and ``text``, which is empty for null and for a page without
    main text. Text outside any block element is judged by its length and links. Pages may be cut off or badly nested. Repeated
    rows give repeated results.
    """
    model = model or learn_content_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text((h.as_py() or b"").decode("utf-8", "replace"), model) for h in batch.column("html")]
            columns = [batch.column("id"), batch.column("kept"), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["id", "kept", "text"])

    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
        F.col(html_col).cast("binary").alias("html"),
    )
    schema = rows.select("id", "kept").schema.add("text", "string")
    found = rows.mapInArrow(extract, schema)
    return found.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), "text")
