"""The main text of web pages, found with a tree-structured graphical model.

Every block element of a page is a node that is content, something else, or a
frame around content. Its tag, class, id and role and the length, links and
ending of its text speak for one of them, and so do its parent and children.
Passing messages from the leaves to the root and back gives each node its
probability of being content. All tables are counted from pages in
``labelled_pages/``, where ``data-main`` marks content and ``data-other`` what
is not content inside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is never text of the page.
UNREAD = frozenset("script style title noscript template iframe svg textarea select".split())
#: Elements that start a block of text; others only mark up the text around them.
BLOCKS = frozenset("""html body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
    table thead tbody tfoot tr td th caption pre blockquote figure figcaption form fieldset button label address hr
    details summary dialog menu center""".split())
#: A start tag ends an open element of these names, unless one of the walls stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WALLS = frozenset("ul ol dl table body article section div".split())
PHRASING = frozenset({"button", "label"})
SENTENCE_ENDS = frozenset(".!?:\"'”’»…。")
OTHER, CONTENT, MIXED = range(3)


class Page(NamedTuple):
    """Block elements in page order, parents first, and pieces of text between them."""

    parents: list[int]
    tags: list[tuple[str, str]]
    texts: list[tuple[int, int, str, bool]]  # node, block number, raw text, whether in a link


def parse(html: str) -> Page:
    """Read the block structure of a page; unclosed and stray tags are tolerated."""
    parents, tags, texts = [-1], [("html", "")], []
    path, names = [0], ["html"]
    at = block = 0
    lower, linked = None, False
    while True:
        tag = TAG.search(html, at)
        if (text := html[at:tag.start() if tag else len(html)]) and not text.isspace():
            texts.append((path[-1], block, text, linked))
        elif text:
            texts.append((path[-1], block, " ", linked))
        if not tag:
            return Page(parents, tags, texts)
        at, name = tag.end(), (tag[2] or "").lower()
        if name in UNREAD and not tag[1]:
            lower = lower or html.lower() if html.isascii() else None
            end = lower.find(f"</{name}", at) if lower else -1
            if lower is None:
                found = re.compile(f"</{name}", re.I).search(html, at)
                end = found.start() if found else -1
            at = len(html) if end < 0 else end
        elif name == "br":
            texts.append((path[-1], block, " ", linked))
        elif name == "a":
            linked = not tag[1]
        elif name in BLOCKS:
            block += 1
            if tag[1]:
                if name in names[1:]:
                    k = len(names) - 1 - names[::-1].index(name)
                    del path[k:], names[k:]
                continue
            if names[-1] == "p" and name not in PHRASING:
                path.pop(), names.pop()
            for k in range(len(names) - 1, 0, -1):
                if names[k] in ENDS.get(name, ()):
                    del path[k:], names[k:]
                elif names[k] in WALLS:
                    break
            if name == "html":
                continue
            parents.append(path[-1])
            tags.append((name, tag[3]))
            if name != "hr":
                path.append(len(parents) - 1)
                names.append(name)


@lru_cache(maxsize=100_000)
def clues(name: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of class, id and role."""
    named = " ".join(m.strip("\"'") for m in NAMED.findall(attributes))
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())
    return (f"<{name}>", *dict.fromkeys(words))


def evidence(page: Page) -> Iterator[tuple[str, ...]]:
    """For each node what its tag and the text directly in it tell."""
    size, linked, last = [0] * len(page.parents), [0] * len(page.parents), [""] * len(page.parents)
    for node, _, text, in_link in page.texts:
        if text := text.strip():
            size[node] += len(text)
            linked[node] += len(text) * in_link
            last[node] = text[-1]
    for tag, n, links, end in zip(page.tags, size, linked, last):
        kind = "none" if not n else "links" if 2 * links > n else "short" if n < 25 else "middle" if n < 70 else "long"
        yield (*clues(*tag), f"text {kind}", f"sentence {end in SENTENCE_ENDS}") if n else (*clues(*tag), "text none")


class Model(NamedTuple):
    """Probabilities counted from labelled pages, for the states OTHER, CONTENT and MIXED."""

    root: tuple[float, ...]
    child: tuple[tuple[float, ...], ...]  # by state of the parent, then of the child
    likelihood: dict[str, tuple[float, ...]]  # of a clue, by state


def states(page: Page) -> list[int]:
    """The states that ``data-main`` and ``data-other`` give to the nodes of a labelled page."""
    labels: list[int] = []
    for parent, (_, attributes) in zip(page.parents, page.tags):
        inherited = labels[parent] if parent >= 0 else OTHER
        labels.append(CONTENT if "data-main" in attributes else OTHER if "data-other" in attributes else inherited)
    for i in range(len(labels) - 1, 0, -1):
        if labels[i] != OTHER and labels[page.parents[i]] == OTHER:
            labels[page.parents[i]] = MIXED
    return labels


def train(pages: Iterable[str]) -> Model:
    """Count a model from pages marked with ``data-main`` and ``data-other``."""
    seen: tuple[Counter, ...] = (Counter(), Counter(), Counter())
    nodes, moves, roots = Counter(), Counter(), Counter()
    for html in pages:
        page = parse(html)
        labels = states(page)
        roots[labels[0]] += 1
        for label, parent, told in zip(labels, page.parents, evidence(page)):
            if parent >= 0:
                moves[labels[parent], label] += 1
            nodes[label] += 1
            seen[label].update(told)
    every = (OTHER, CONTENT, MIXED)
    child = tuple(tuple((moves[p, c] + 0.1) / (sum(moves[p, d] for d in every) + 0.3) for c in every) for p in every)
    known = {c: tuple((seen[s][c] + 0.2) / (nodes[s] + 0.4) for s in every) for c in {*seen[0], *seen[1], *seen[2]}}
    return Model(tuple((roots[s] + 0.1) / (sum(roots.values()) + 0.3) for s in every), child, known)


def marginals(page: Page, model: Model) -> list[float]:
    """Each node's probability of being content, given the whole page."""
    n, parents = len(page.parents), page.parents
    (oo, oc, om), (co, cc, cm), (mo, mc, mm) = model.child
    known: dict[tuple[str, ...], tuple[float, float, float]] = {}
    up = []  # evidence from a node and all below it
    for told in evidence(page):
        if told not in known:
            o = c = m = 1.0
            for x, y, z in filter(None, map(model.likelihood.get, told)):
                o, c, m = o * x, c * y, m * z
            known[told] = (o / (o + c + m), c / (o + c + m), m / (o + c + m))
        up.append(known[told])
    sent = [(1.0, 1.0, 1.0)] * n  # what a node tells its parent
    for i in range(n - 1, 0, -1):
        o, c, m = up[i]
        sent[i] = x, y, z = o * oo + c * oc + m * om, o * co + c * cc + m * cm, o * mo + c * mc + m * mm
        o, c, m = up[parents[i]]
        o, c, m = o * x, c * y, m * z
        total = o + c + m
        up[parents[i]] = (o / total, c / total, m / total)
    belief = [(0.0, 0.0, 0.0)] * n
    for i in range(n):
        o, c, m = up[i]
        if i:
            # What the parent knows without this node.
            x, y, z = (b / s for b, s in zip(belief[parents[i]], sent[i]))
            o, c, m = o * (x * oo + y * co + z * mo), c * (x * oc + y * cc + z * mc), m * (x * om + y * cm + z * mm)
        else:
            o, c, m = o * model.root[0], c * model.root[1], m * model.root[2]
        total = o + c + m
        belief[i] = (o / total, c / total, m / total)
    return [b[CONTENT] for b in belief]


def main_text(html: str | None, model: Model) -> str:
    """Blocks of content in page order, white space made single, an empty line between blocks."""
    if not html:
        return ""
    page = parse(html)
    belief = marginals(page, model)
    blocks: dict[int, list[str]] = {}
    for node, block, text, _ in page.texts:
        if belief[node] > 0.5:
            blocks.setdefault(block, []).append(text)
    cleaned = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in cleaned if text)


def default_model() -> Model:
    """The model of the labelled pages that come with the package."""
    folder = resources.files("blotter.llm") / "labelled_pages"
    return train(f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name))


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Pages without content, and null or empty ones, have an empty text. Every
    row is read on its own, also where ids repeat.
    """
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(html, model) for html in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string"))
