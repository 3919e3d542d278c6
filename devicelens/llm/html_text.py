"""Main text of web pages: flat text blocks, judged by a decision tree on their own and their neighbours' shape."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>)", re.S
)
#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title svg math iframe object canvas select textarea button option".split())
#: Elements whose end tag may be missing, with the tags that end them then.
ENDED_BY = {
    "option": r"<(?:option|optgroup|hr)\b|</(?:datalist|optgroup|select)\b",
    "select": r"<(?:select|input|textarea)\b",
    "button": r"<button\b",
}
_END = {name: re.compile(rf"</{name}\s*>" + (f"|(?={ENDED_BY[name]})" if name in ENDED_BY else ""), re.I) for name in UNSEEN}
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold blocks and say what these are for.
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())
SIDE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
SIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo"
    r"|cookies?|dialog|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|recommended|related|search"
    r"|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z])"
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VALUE = re.compile(r"=\s*(?:\"[^\"]*\"?|'[^']*'?|[^\s>]+)")
_HIDDEN_NAME = re.compile(r"(?:^|[\s/])hidden(?:[\s/=]|$)", re.I)
_HIDDEN_VALUE = re.compile(r"(?:^|\s)(?:aria-hidden\s*=\s*[\"']?true|style\s*=\s*(?:\"[^\"]*|'[^']*|\S*)display\s*:\s*none)", re.I)

FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "in_article", "in_side_part")
#: Blocks labelled by hand to train the tree: the features above, then 1 for main text.
LABELLED_BLOCKS = (
    (6, 0.0, 6, 1.0, 80, 0.0, 1, 0, 1),
    (80, 0.0, 6, 0.0, 60, 0.0, 1, 0, 1),
    (1, 0.0, 60, 0.0, 40, 0.0, 1, 0, 1),
    (3, 0.0, 40, 0.0, 9, 0.0, 1, 0, 1),
    (40, 0.4, 3, 0.0, 12, 1.0, 1, 0, 1),
    (12, 1.0, 40, 0.1, 50, 0.0, 1, 0, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (1, 1.0, 5, 0.0, 3, 0.0, 1, 0, 1),
    (5, 0.0, 2, 1.0, 3, 0.0, 1, 0, 1),
    (5, 0.0, 3, 0.0, 4, 0.0, 1, 0, 1),
    (4, 0.0, 4, 0.0, 2, 1.0, 1, 0, 1),
    (3, 1.0, 2, 1.0, 3, 1.0, 1, 0, 0),
    (8, 1.0, 7, 1.0, 9, 1.0, 1, 0, 0),
    (5, 1.0, 6, 1.0, 0, 0.0, 1, 0, 0),
    (4, 1.0, 60, 0.0, 5, 1.0, 1, 0, 0),
    (2, 0.0, 2, 0.0, 1, 0.0, 1, 0, 1),
    (7, 0.5, 3, 0.0, 5, 0.0, 1, 0, 1),
    (9, 0.0, 1, 1.0, 9, 0.0, 1, 0, 1),
    (25, 0.9, 3, 0.0, 6, 0.8, 1, 0, 0),
    (40, 0.9, 50, 0.0, 30, 0.9, 1, 0, 0),
    (4, 0.0, 30, 0.0, 5, 0.0, 1, 0, 1),
    (9, 0.0, 90, 0.0, 8, 0.0, 1, 1, 0),
    (70, 0.0, 90, 0.0, 50, 0.0, 1, 1, 0),
    (2, 1.0, 70, 0.0, 2, 1.0, 1, 1, 0),
    (120, 0.0, 90, 0.0, 110, 0.0, 1, 1, 0),
    (140, 0.1, 9, 0.0, 120, 0.0, 1, 1, 0),
    (110, 0.0, 150, 0.0, 130, 0.0, 0, 1, 0),
    (160, 0.0, 2, 1.0, 115, 0.1, 0, 1, 0),
    (130, 0.9, 2, 1.0, 115, 0.9, 0, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (8, 0.0, 1, 1.0, 6, 0.0, 0, 1, 0),
    (45, 0.0, 1, 1.0, 6, 0.0, 0, 1, 0),
    (60, 0.1, 30, 0.0, 9, 0.5, 0, 1, 0),
    (10, 0.0, 50, 0.0, 0, 0.0, 0, 1, 0),
    (65, 0.0, 7, 0.0, 70, 0.0, 0, 0, 1),
    (30, 0.1, 65, 0.0, 12, 0.0, 0, 0, 1),
    (18, 0.0, 30, 0.1, 2, 1.0, 0, 0, 1),
    (22, 0.0, 2, 1.0, 40, 0.0, 0, 0, 1),
    (6, 0.0, 3, 1.0, 65, 0.0, 0, 0, 1),
    (7, 0.0, 35, 0.0, 28, 0.0, 0, 0, 1),
    (8, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1),
    (9, 0.0, 110, 0.0, 120, 0.0, 0, 0, 1),
    (6, 0.0, 45, 0.0, 3, 1.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 65, 0.0, 0, 0, 0),
    (25, 0.9, 3, 1.0, 20, 0.8, 0, 0, 0),
    (30, 0.8, 40, 0.0, 35, 0.0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (5, 0.0, 3, 0.0, 4, 0.0, 0, 0, 0),
    (3, 0.5, 18, 0.0, 0, 0.0, 0, 0, 0),
)


def grow_tree(x: np.ndarray, y: np.ndarray) -> tuple | float:
    """A decision tree of (feature, threshold, at most, above) that splits by Gini impurity; leaves are shares of ones."""
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None, None)
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if impurity < best[0]:
                best = (impurity, k, cut)
    _, k, cut = best
    if k is None:
        return float(y.mean())
    low = x[:, k] <= cut
    return k, float(cut), grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def is_main(tree: tuple | float, block: tuple) -> bool:
    while isinstance(tree, tuple):
        k, cut, low, high = tree
        tree = low if block[k] <= cut else high
    return tree >= 0.5


@cache
def default_tree() -> tuple | float:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


@dataclass
class Container:
    """An element that holds blocks, and what is known of its content."""

    name: str
    outer: int
    article: bool = False
    side: bool = False
    named: bool = False
    hidden: bool = False
    words: float = 0.0  # outside links, in its own blocks

    def rank(self) -> tuple[bool, bool, float]:
        """Higher for a likelier place of the main text."""
        return self.words > 0 and not (self.side or self.hidden), self.article, self.words


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes hide it; the word may also stand in a title or a class name."""
    return bool(_HIDDEN_VALUE.search(attributes) or _HIDDEN_NAME.search(_VALUE.sub("= ", attributes)))


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Blocks in page order: text, share of its words in links, inside an article, inside a side part.

    Hidden blocks are left out. A name such as "sidebar" makes a container a side part, and so is a form, but not if
    the container holds the main text, as in "has-sidebar" or where a form wraps the whole page.
    """
    blocks: list[tuple[str, float, int]] = []
    containers = [Container("", 0)]
    inside = [0]  # the open ones
    parts: list[str] = []
    linked: list[str] = []
    links = at = 0
    endless: set[str] = set()  # elements that nothing ends from here on

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked.append(text)

    def close() -> None:
        words = "".join(parts).split()
        if words:
            density = min(1.0, len(" ".join(linked).split()) / len(words))
            blocks.append((" ".join(words), density, inside[-1]))
        parts.clear()
        linked.clear()

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        end, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in UNSEEN:
            if not end and not attributes.endswith("/"):
                stop = None if name in endless else _END[name].search(page, at)
                if stop:
                    # Text may follow a button that the next one ends, so only its tag is left out.
                    at = stop.end() if stop.group() or name != "button" else at
                    continue
                endless.add(name)
                if name in ("script", "style"):  # code is no text, but the next tag may lead to some
                    stop = _TAG.search(page, at)
                    at = stop.start() if stop else len(page)
            continue
        if name == "a":
            links = 0 if end else 1
        if name in INLINE:
            continue
        close()
        if name not in CONTAINERS:
            continue
        if end:
            depth = next((i for i in range(len(inside) - 1, 0, -1) if containers[inside[i]].name == name), 0)
            if depth:
                del inside[depth:]
            continue
        outer = containers[inside[-1]]
        names = " ".join(map("".join, _NAMED.findall(attributes))).lower()
        containers.append(
            Container(
                name,
                inside[-1],
                outer.article or name in ("article", "main"),
                outer.side or name in SIDE_ELEMENTS or (name == "header" and not outer.article),
                name == "form" or (name not in ("body", "main") and bool(SIDE_NAMES.search(names))),
                outer.hidden or is_hidden(attributes),
            )
        )
        inside.append(len(containers) - 1)
        links = 0
    add(page[at:])
    close()

    for text, density, at in blocks:
        containers[at].words += (text.count(" ") + 1) * (1 - density)
    fullest = max(range(len(containers)), key=lambda i: containers[i].rank())
    while fullest:
        containers[fullest].named = False
        fullest = containers[fullest].outer
    for container in containers[1:]:  # outer ones come first
        container.named = container.named or containers[container.outer].named
        container.side = container.side or container.named
    found = ((text, density, containers[at]) for text, density, at in blocks)
    return [(text, density, c.article, c.side) for text, density, c in found if not c.hidden]


def main_blocks(page: str, tree: tuple | float) -> list[str]:
    """The blocks of ``page`` that the tree takes for main text."""
    blocks = text_blocks(page)
    shapes = [(0, 0.0), *((text.count(" ") + 1, density) for text, density, *_ in blocks), (0, 0.0)]
    return [
        block[0]
        for i, block in enumerate(blocks)
        if is_main(tree, (*shapes[i + 1], *shapes[i], *shapes[i + 2], *block[2:]))
    ]


def extract_main_text(pages: DataFrame, key: str = "page_id", markup: str = "html", tree: tuple | float | None = None) -> DataFrame:
    """The main text of every page: ``key``, ``text`` and ``blocks``, the kept blocks in page order.

    Character references are decoded, and white space inside a block is one space; ``text`` joins the blocks by one
    space. Null or empty markup, or a page without main text, gives an empty text and no blocks. Comments, scripts,
    form controls and hidden parts are never text; broken markup is read as far as it goes, and of an element
    without an end only the tag is left out. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    tree = default_tree() if tree is None else tree
    rows = pages.select(F.col(key).alias("id"), F.col(markup).alias("html"))

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [main_blocks(page.as_py() or "", tree) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([" ".join(b) for b in blocks], pa.string()), pa.array(blocks, pa.list_(pa.string()))],
                    ["id", "text", "blocks"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string, blocks array<string>"
    return rows.mapInArrow(extract, schema).withColumnRenamed("id", key)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page with its address."""
    pages = read_table(spark, base_dir, "pages")
    # The address rides along as part of the key, so that no join is needed.
    found = extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), key="page")
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
