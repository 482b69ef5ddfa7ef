"""The main text of web pages, found by a graphical model over the page's tree.

Every block element and every block of text is a node that either belongs to the
main text or does not. Its tag, names, length and links speak for or against it, and
potentials between parents and children tie the tree together. Messages passed up
and down the tree (sum-product) give each node's exact marginal. The model is a
conditional random field trained on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.llm.labelled_pages import labelled_pages
from armature.llm.words import text_chunks

TRAINING_PAGES = 400
TRAINING_STEPS = 120
#: Features that occur less often in training are left out.
LEAST_SEEN = 10
PAGE_BYTES = 1 << 20

#: Elements whose content is never shown as text.
UNSEEN = frozenset("head script style noscript template svg math iframe object title audio video canvas textarea select datalist".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr output picture map".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends the open elements of the second list, up to the nearest element of the third.
ENDS_OPEN = {
    "li": (["li"], ["ul", "ol", "menu"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]), "td": (["td", "th"], ["tr", "table"]), "th": (["td", "th"], ["tr", "table"]),
}
CELLS = frozenset(["td", "th", "caption", "table"])
PARAGRAPH_LIKE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd tr figure figcaption tbody ul ol dl table".split())
KINDS = 3
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Tree(HTMLParser):
    """The block elements and text blocks of pages, parents first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.kind: list[int] = []
        self.label: list[bool] = []
        self.features: list[list[str]] = []
        self.texts: list[tuple[int, str]] = []

    def read(self, html: str) -> None:
        """Add a page."""
        self.reset()
        self.open: list[tuple[str, int]] = []
        self.unseen: str | None = None
        self.unseen_depth = 0
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        self._add_node(-1, 2, ["tag page"], None)
        self.open.append(("", len(self.parent) - 1))
        self.feed(html)
        self.close()
        self._end_block()

    def _add_node(self, parent: int, kind: int, features: list[str], mark: str | None) -> None:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.kind.append(kind)
        self.label.append(mark == "yes" if mark else parent >= 0 and self.label[parent])
        self.features.append(features)

    def _end_block(self) -> None:
        """Make a node of the text gathered since the last block element began or ended."""
        text = " ".join("".join(self.pieces).split())
        if text:
            inside, parent = self.open[-1]
            links = min(4, int(4 * self.linked / max(1, sum(map(len, self.pieces)))))
            size = len(text).bit_length()
            features = ["text", f"size {size}", f"links {links}", f"text in {inside}"]
            if text[-1] in ".!?…。！？":
                features.append("sentence")
            if "©" in text:
                features.append("copyright")
            self._add_node(parent, 0, features, None)
            self.texts.append((len(self.parent) - 1, text))
        self.pieces, self.linked = [], 0

    def _close(self, tags: Iterable[str], limits: Iterable[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` lies inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._end_block()
                del self.open[i:]
                self.in_link = False
                return
            if self.open[i][0] in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen_depth += 1
            elif self.unseen != "head" or tag != "body":
                return
            else:
                self.unseen = None
        if tag in UNSEEN:
            self.unseen, self.unseen_depth = tag, 1
            return
        if tag == "br":
            self.pieces.append("\n")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        given = dict(attrs)
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", "")
        if tag in INLINE and not hidden and not (tag == "ins" and given.get("class")):
            if tag == "a":
                self.in_link = "href" in given
            return
        self._end_block()
        if tag in ENDS_OPEN:
            self._close(*ENDS_OPEN[tag])
        elif tag not in INLINE:
            self._close(["p"], CELLS)
        features = [f"tag {tag}", *["hidden"] * hidden]
        named = " ".join(given.get(x) or "" for x in ("class", "id", "role", "itemprop"))
        features += {f"name {x.lower()}" for x in NAMES.findall(named[:500])}
        self._add_node(self.open[-1][1], 1 if tag in PARAGRAPH_LIKE else 2, features, given.get("data-content"))
        self.open.append((tag, len(self.parent) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen_depth -= 1
                if not self.unseen_depth:
                    self.unseen = None
        elif tag == "a":
            self.in_link = False
        elif tag not in VOID and tag not in ("html", "body"):
            self._close([tag], () if tag in CELLS or tag in ("tr", "tbody") else CELLS)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data) * self.in_link


class Levels:
    """Nodes of many trees by depth, for passing messages a level at a time."""

    def __init__(self, tree: Tree):
        self.parent, self.kind = np.array(tree.parent, np.int64), np.array(tree.kind, np.int64)
        depth = np.array(tree.depth, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []

    def marginals(self, scores: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each node is content, and the joint chances of each node and its parent.

        ``scores`` holds each node's log-odds alone, and ties[kind, parent, child] the
        potentials between a parent and a child of that kind.
        """
        up = np.zeros((len(scores), 2))
        up[:, 1] = scores
        message = np.zeros_like(up)
        for level in self.levels[:0:-1]:
            joint = ties[self.kind[level]] + up[level][:, None, :]
            message[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            for state in (0, 1):
                # Parents of one level lie near each other, so the sums span few nodes.
                parent = self.parent[level]
                first, last = parent.min(), parent.max() + 1
                up[first:last, state] += np.bincount(parent - first, message[level, state], last - first)
        belief, pairs = up.copy(), np.zeros((len(scores), 2, 2))
        for level in self.levels[1:]:
            parent = self.parent[level]
            joint = (belief[parent] - message[level])[:, :, None] + ties[self.kind[level]] + up[level][:, None, :]
            belief[level] = np.logaddexp(joint[:, 0], joint[:, 1])
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


@dataclass
class PageModel:
    """A weight per feature, and potentials between parents and children."""

    weights: dict[str, float]
    ties: np.ndarray

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: its blocks in order, joined by one space."""
        tree, ends = Tree(), []
        for page in pages:
            tree.read(page)
            ends.append(len(tree.texts))
        scores = np.array([sum(self.weights.get(x, 0.0) for x in own) for own in tree.features])
        content, _ = Levels(tree).marginals(scores, self.ties)
        kept = [text if content[node] >= 0.5 else None for node, text in tree.texts]
        return [" ".join(filter(None, kept[a:b])) for a, b in zip([0, *ends], ends)]


def train(pages: list[str], steps: int = TRAINING_STEPS, decay: float = 1e-4) -> PageModel:
    """Fit the model to pages whose ``data-content`` attributes mark what belongs to the main text.

    A mark of "yes" or "no" holds for everything below its element, up to further marks.
    """
    tree = Tree()
    for page in pages:
        tree.read(page)
    counts = Counter(x for own in tree.features for x in own)
    names = sorted(x for x, n in counts.items() if n >= LEAST_SEEN)
    index = {x: i for i, x in enumerate(names)}
    node, feature = np.array([(i, index[x]) for i, own in enumerate(tree.features) for x in own if x in index]).T
    levels, label = Levels(tree), np.array(tree.label, np.int64)
    child = levels.parent >= 0
    kind, above, own = levels.kind[child], label[levels.parent[child]], label[child]
    wanted = np.zeros((KINDS, 2, 2))
    np.add.at(wanted, (kind, above, own), 1)
    values = np.zeros(len(names) + wanted.size)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = np.bincount(node, values[feature], len(label))
        content, pairs = levels.marginals(scores, values[len(names) :].reshape(wanted.shape))
        expected = np.zeros_like(wanted)
        np.add.at(expected, kind, pairs[child])
        gradient = np.concatenate([np.bincount(feature, (label - content)[node], len(names)), (wanted - expected).ravel()])
        gradient = gradient / len(pages) - decay * values
        # Adaptive moments: steps of like size for frequent and rare features.
        speed = 0.9 * speed + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return PageModel(dict(zip(names, values[: len(names)].tolist())), values[len(names) :].reshape(wanted.shape))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on made-up labelled pages."""
    return train(labelled_pages(TRAINING_PAGES))


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """All columns of ``pages`` but html, with the page's main text as ``text``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, comments
    and all that a browser does not show. Character references are decoded, white
    space within a block becomes one space, and blocks are joined by one space. A
    page that is NULL, empty or without main text has an empty text. Repeated rows
    each get theirs; a column of ``pages`` named text is replaced.
    """
    model = model or default_model()
    others = [x for x in pages.columns if x not in ("html", "text")]
    rows = pages.select(F.struct(*others).alias("page"), "html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, html in text_chunks(batches, "html", PAGE_BYTES):
            texts = model.texts([x.decode("utf-8", "replace") for x in html])
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    schema = rows.select("page", F.lit("").alias("text")).schema
    return rows.mapInArrow(run, schema).select("page.*", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
