"""Main text of web pages, by a graphical model over the page's element tree.

Each block element is a node that is main text or not. Its tag, names and text
speak for one or the other; parents and children tend to agree, and how much so
depends on the child's tag. Messages passed from the leaves to the root and back
(sum-product) give every node its exact probability. Both kinds of potentials
are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.labelled_pages import labelled_pages

# Elements that run within a line of text; every other element is a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style noscript template svg math head title iframe object select textarea button option".split())
# Elements that can stand in a page's head; any other, or text, begins the body.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
# Drawings and formulas, where a closing slash ends an element.
FOREIGN = frozenset(("svg", "math"))
# A start tag of the key ends an open element of the value.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
ENDS |= dict.fromkeys(
    "p div ul ol dl table section article aside nav header footer main form h1 h2 h3 h4 h5 h6 blockquote pre figure "
    "fieldset address details hr".split(),
    {"p"},
)
SCOPES = frozenset("html body table td th ul ol dl div section article aside nav main form".split())
NAME = re.compile(r"[a-z]+").findall


@dataclass
class Tree:
    """Block elements in page order, and the runs of text directly in them."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    marks: list[str | None] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree, self.open, self.run = Tree(), [], []
        self.nodes = [-1]  # the open block elements, innermost last
        self.hidden = self.links = 0
        self._add("html", {})

    def _add(self, tag: str, attributes: dict) -> None:
        tree = self.tree
        tree.parents.append(self.nodes[-1])
        tree.tags.append(tag)
        tree.names.append(f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}")
        tree.marks.append(attributes.get("data-main"))
        tree.letters.append(0)
        tree.linked.append(0)
        self.open.append((tag, len(tree.tags) - 1))
        self.nodes.append(len(tree.tags) - 1)

    def _end_run(self) -> None:
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                self.tree.blocks.append((self.nodes[-1], text))
            self.run = []

    def _close(self, down_to: int) -> None:
        for tag, node in reversed(self.open[down_to:]):
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            if node >= 0:
                self._end_run()
                self.nodes.pop()
        del self.open[down_to:]

    def _leave_head(self) -> None:
        if self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag == "br":
            self.run.append(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        if tag in ENDS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ENDS[tag]:
                    self._close(at)
                    break
                if self.open[at][0] in SCOPES:
                    break
        # What is not shown doesn't part the text around it.
        if tag in INLINE or self.hidden or tag in HIDDEN and tag != "head":
            self.open.append((tag, -1))
        else:
            self._end_run()
            self._add(tag, dict(attrs))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # In HTML the closing slash means nothing, save within drawings and formulas.
        if self.open[-1][0] == tag and any(name in FOREIGN for name, _ in self.open):
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE | HIDDEN and self.open[at][1] >= 0:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._leave_head()
        if not self.hidden:
            self.run.append(data)
            node = self.nodes[-1]
            self.tree.letters[node] += len(data)
            self.tree.linked[node] += len(data) if self.links else 0


def parse_page(html: str) -> Tree:
    """The element tree of a page, however broken its markup."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder._close(1)
    builder._end_run()
    return builder.tree


@lru_cache(maxsize=10_000)
def _evidence(tag: str, names: str, size: int, links: int) -> tuple[str, ...]:
    return (f"tag {tag}", f"size {size}", f"links {links}", *sorted({f"name {name}" for name in NAME(names.lower())}))


def _evidence_of(tree: Tree, node: int) -> tuple[str, ...]:
    """What a node shows of itself: tag, parts of its names, and roughly how much text it has and how much of it is links."""
    letters = tree.letters[node]
    links = round(3 * tree.linked[node] / letters) if letters else -1
    return _evidence(tree.tags[node], tree.names[node], min(letters, 2000).bit_length() // 2, links)


@dataclass(frozen=True)
class ExtractionModel:
    """Log-odds of evidence for main text, and per child tag the chances that it agrees with its parent."""

    weights: dict[str, float]
    agreement: dict[str, np.ndarray]

    @cached_property
    def default(self) -> np.ndarray:
        return self.agreement[""]

    def marginals(self, tree: Tree) -> np.ndarray:
        """Probability of each node being main text, given the whole page."""
        n = len(tree.tags)
        own = [sum(self.weights.get(item, 0.0) for item in _evidence_of(tree, node)) for node in range(n)]
        # Children follow their parents in page order, so one pass back and one forth visit the tree in order.
        below, sent = [[1.0, np.exp(min(30.0, max(-30.0, odds)))] for odds in own], [None] * n
        links = [self.agreement.get(tag, self.default) for tag in tree.tags]
        for node in range(n - 1, 0, -1):
            (no, yes), link, parent = below[node], links[node], tree.parents[node]
            up = link[0][0] * no + link[0][1] * yes, link[1][0] * no + link[1][1] * yes
            total = up[0] + up[1]
            sent[node] = up[0] / total, up[1] / total
            above = below[parent]
            above[0] *= sent[node][0]
            above[1] *= sent[node][1]
            scale = above[0] + above[1]
            above[0], above[1] = max(above[0] / scale, 1e-200), max(above[1] / scale, 1e-200)
        belief = [None] * n
        belief[0] = below[0]
        for node in range(1, n):
            above, up, link = belief[tree.parents[node]], sent[node], links[node]
            no, yes = above[0] / max(up[0], 1e-200), above[1] / max(up[1], 1e-200)
            down = no * link[0][0] + yes * link[1][0], no * link[0][1] + yes * link[1][1]
            no, yes = below[node][0] * down[0], below[node][1] * down[1]
            belief[node] = max(no / (no + yes), 1e-200), max(yes / (no + yes), 1e-200)
        return np.array([yes / (no + yes) for no, yes in belief])

    def extract(self, html: str) -> str:
        """Blocks of main text in page order, with an empty line between them."""
        tree = parse_page(html)
        main = self.marginals(tree) > 0.5
        return "\n\n".join(text for node, text in tree.blocks if main[node])


def _truth(tree: Tree) -> list[int]:
    """Labels of a labelled page: each element's own mark, or else its parent's label."""
    labels: list[int] = []
    for mark, parent in zip(tree.marks, tree.parents, strict=True):
        labels.append(int(mark) if mark is not None else labels[parent] if parent >= 0 else 0)
    return labels


def train_extraction(pages: list[str] | None = None) -> ExtractionModel:
    """Count potentials on labelled pages (see `labelled_pages`), smoothed."""
    seen, links, totals = (Counter(), Counter()), Counter(), Counter()
    for page in labelled_pages() if pages is None else pages:
        tree = parse_page(page)
        labels = _truth(tree)
        for node in range(1, len(labels)):
            parent = labels[tree.parents[node]]
            totals[labels[node]] += 1
            seen[labels[node]].update(_evidence_of(tree, node))
            links.update([(tree.tags[node], parent, labels[node]), ("", parent, labels[node])])
    weights = {
        item: float(np.log((seen[1][item] + 0.5) / (totals[1] + 1)) - np.log((seen[0][item] + 0.5) / (totals[0] + 1)))
        for item in {*seen[0], *seen[1]}
    }
    agreement = {}
    for tag in {tag for tag, _, _ in links}:
        table = np.array([[links[tag, parent, label] + 0.2 for label in (0, 1)] for parent in (0, 1)])
        agreement[tag] = (table / table.sum(axis=1, keepdims=True)).tolist()
    return ExtractionModel(weights, agreement)


def main_text(html: Column, model: ExtractionModel) -> Column:
    """The main text of a page; empty if it has none or is NULL."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(page) for page in pages], dtype=object)

    return extract(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame, model: ExtractionModel | None = None) -> DataFrame:
    """Per page: page_id, url, text and n_chars. Repeated rows give equal texts."""
    model = model or train_extraction()
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
