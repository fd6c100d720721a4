"""Main text of web pages by belief propagation over the element tree.

Each element is either content or not. Its tag, its class and id words, its length and its share of
link text speak for one or the other, and parent and child tend to agree. Messages passed up and then
down the tree give the exact probability of each element. The potentials are counted on pages whose
markup labels itself: those with an article or main element.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lineagekit.llm.store import stored

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody "
             "td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("button datalist head iframe label legend noscript object option select svg template textarea title".split())
RAW = ("script", "style", "textarea", "title", "iframe", "noscript")
# An opening tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# What can stand in head; any other element or text closes it.
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
WITHIN = {"ul", "ol", "dl", "table", "select"}  # such an end does not reach beyond these
MAIN = {"article", "main"}
OUTSIDE = {"nav", "aside", "header", "footer", "menu"}
# Class and id words of parts that are not the article.
PARTS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
            "cookies disqus footer header menu modal nav navbar navigation newsletter notice pagination popup promo "
            "promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
            "subscribe toolbar widget".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S)
CLOSED = re.compile(r"(?:^|[\s\"'])/$")  # after the attributes of a drawing without content
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+|(?<=[a-z])[A-Z][a-z]+")
# Words of class names that tell what a page has or allows, not what an element is.
STATES = set("closed enabled disabled has hide is no off on open show with without".split())


@dataclass
class Page:
    """Elements in page order (parents first) and texts as (element, block number, text)."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    names: list[list[str]] = field(default_factory=lambda: [[]])
    texts: list[tuple[int, int, str]] = field(default_factory=list)
    apart: list[bool] = field(default_factory=lambda: [False])  # by tag or names a part beside the article


def read_page(html: str) -> Page:
    """The element tree of a page; unclosed, crossed and cut tags are repaired as browsers do."""
    page, open_, at, block = Page(), [0], 0, 0
    hidden = 0

    def close(k: int) -> None:
        """End the open elements from place k on."""
        nonlocal hidden
        hidden -= sum(page.tags[e] in HIDDEN for e in open_[k:])
        del open_[k:]

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text.strip() and page.tags[open_[-1]] == "head":
            close(len(open_) - 1)
        if text and not hidden:
            page.texts.append((open_[-1], block, unescape(text)))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        block += tag in BLOCKS
        if found[1]:
            for k in range(len(open_) - 1, 0, -1):
                if page.tags[open_[k]] == tag:
                    close(k)
                    break
                if tag not in BLOCKS | HIDDEN and page.tags[open_[k]] in BLOCKS:
                    break
            continue
        if tag not in HEAD and page.tags[open_[-1]] == "head":
            close(len(open_) - 1)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or tag in ("svg", "math") and CLOSED.search(found[3]):
            if tag == "br" and not hidden:
                page.texts.append((open_[-1], block, " "))
            continue
        ends = ENDS.get(tag, {"p"} if tag in BLOCKS else set())
        for k in range(len(open_) - 1, 0, -1):
            if page.tags[open_[k]] in ends:
                close(k)
                break
            if page.tags[open_[k]] in WITHIN | HIDDEN or (ends == {"p"} and page.tags[open_[k]] in BLOCKS):
                break
        names = [part_name(name) for m in NAMES.finditer(found[3]) for name in (m[1] or m[2] or m[3] or "").split()]
        names = [] if tag in ("html", "body") else [n for n in names if n and (tag not in MAIN or " " not in n)]
        page.parents.append(open_[-1])
        page.tags.append(tag)
        page.names.append(names)
        page.apart.append(tag in OUTSIDE or any(PARTS & set(name.split()) for name in names))
        open_.append(len(page.tags) - 1)
        hidden += tag in HIDDEN
    if "form" in page.tags:
        mark_forms(page)
    return page


def part_name(name: str) -> str:
    """The first and last word of a class name, which say what an element is; nothing for the name of a state."""
    words = [w.lower() for w in WORD.findall(name)]
    return "" if STATES & set(words) else " ".join(dict.fromkeys([*words[:1], *words[-1:]]))


def mark_forms(page: Page) -> None:
    """Set forms apart, but not those that wrap the page: with its article or more than half of its text inside."""
    inside = [tag in MAIN for tag in page.tags]
    chars = [0] * len(page.tags)
    for element, _, text in page.texts:
        chars[element] += len(text.strip())
    for k in range(len(page.tags) - 1, 0, -1):
        chars[page.parents[k]] += chars[k]
        inside[page.parents[k]] |= inside[k]
    for k, tag in enumerate(page.tags):
        if tag == "form":
            page.apart[k] = not inside[k] and 2 * chars[k] <= chars[0]


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element."""
    chars, linked = [0] * len(page.tags), [0] * len(page.tags)
    inside = [False] * len(page.tags)
    for k in range(1, len(page.tags)):
        inside[k] = inside[page.parents[k]] or page.tags[k] == "a"
    for element, _, text in page.texts:
        n = len(text.strip())
        chars[element] += n
        linked[element] += n * inside[element]
    for k in range(len(page.tags) - 1, 0, -1):
        chars[page.parents[k]] += chars[k]
        linked[page.parents[k]] += linked[k]
    sizes = [[f"length {(n.bit_length() + 1) // 2}", f"links {4 * m // n}"] if n else [] for n, m in zip(chars, linked)]
    return [[f"tag {tag}", *sizes[k], *(f"name {n}" for n in {w for name in page.names[k] for w in name.split()})] for k, tag in enumerate(page.tags)]


def within_parts(page: Page) -> list[bool]:
    """Whether each element lies in a part that is set apart, or in content."""
    within = [False] * len(page.tags)
    labels = own_labels(page) or within
    for k in range(1, len(page.tags)):
        parent = page.parents[k]
        within[k] = within[parent] or labels[parent] or page.apart[parent]
    return within


def own_labels(page: Page) -> list[bool] | None:
    """Content or not for each element, if the page marks its article; else None."""
    if not MAIN & set(page.tags):
        return None
    labels = [False] * len(page.tags)
    for k in range(1, len(page.tags)):
        labels[k] = not page.apart[k] and (page.tags[k] in MAIN or labels[page.parents[k]])
    return labels


class TreeModel:
    """Log potentials: of a feature for content against not, and of (parent, child) states.

    Parents that are set apart have states of their own, as nothing in them is content.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]):
        """`counts`: elements not content and content with each feature, and the same for children of
        parents in each state. Known names and tags start with a few counts of their own."""
        no, yes = counts.get("all", (0, 0))
        start = {f"name {n}": (50, 0) for n in PARTS} | {f"tag {t}": (50, 0) for t in OUTSIDE}
        start |= {f"tag {t}": (0, 50) for t in MAIN} | {f"tag {t}": (0, 5) for t in ("p", "h1", "h2")}
        self.weights = {}
        for name in counts.keys() | start.keys():
            a, b = (x + y for x, y in zip(counts.get(name, (0, 0)), start.get(name, (0, 0))))
            self.weights[name] = math.log((b + 1) / (yes + 100)) - math.log((a + 1) / (no + 100))
        given = {"edge 0": (80, 20), "edge 1": (5, 95), "apart 0": (1e4, 1e-2), "apart 1": (1, 1)}
        pairs = {k: [x + y for x, y in zip(counts.get(k, (0, 0)), start)] for k, start in given.items()}
        logs = {k: [math.log(n / sum(pair)) for n in pair] for k, pair in pairs.items()}
        self.edges = [(*logs[f"{kind} 0"], *logs[f"{kind} 1"]) for kind in ("edge", "apart")]

    def potentials(self, page: Page) -> tuple[list[float], list[tuple[float, float, float, float]]]:
        """For each element, what its amount of text and links says, and log probabilities of
        (parent, element) states given its tag and names: no no, no yes, yes no, yes yes.

        Below a parent that is not content, tag and names speak for or against an element; below
        content, only being set apart speaks against it.
        """
        texts, pairs, marked = [], [], bool(MAIN & set(page.tags))
        for k, names in enumerate(features(page)):
            said = {True: 0.0, False: 0.0}
            for name in names:
                said[name.startswith(("length", "links"))] += self.weights.get(name, 0.0)
            # Short texts are common in articles too, so only much text without links counts.
            texts.append(max(0.0, min(1.0, said[True])))
            e00, e01, e10, e11 = self.edges[k > 0 and page.apart[page.parents[k]]]
            apart = 20.0 * page.apart[k]
            # Beside an article that is marked as such, other elements are hardly content.
            beside = 10.0 * (marked and page.tags[k] not in MAIN)
            e01, e11 = e01 + said[False] - apart - beside, e11 - apart
            low, high = _sum(e00, e01), _sum(e10, e11)
            pairs.append((e00 - low, e01 - low, e10 - high, e11 - high))
        return texts, pairs

    def marginals(self, page: Page) -> list[float]:
        """The probability that each element is content: one pass of messages up, one down."""
        odds, pairs = self.potentials(page)
        if len(odds) == 1:
            return [1.0]  # text without any markup
        message = [0.0] * len(odds)
        for k in range(len(odds) - 1, 0, -1):
            e00, e01, e10, e11 = pairs[k]
            message[k] = _sum(e10, e11 + odds[k]) - _sum(e00, e01 + odds[k])
            odds[page.parents[k]] += message[k]
        odds[0] += pairs[0][1] - pairs[0][0]
        for k in range(1, len(odds)):
            e00, e01, e10, e11 = pairs[k]
            above = odds[page.parents[k]] - message[k]
            odds[k] += _sum(e01, e11 + above) - _sum(e00, e10 + above)
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]

    def text(self, html: str) -> str:
        """Blocks of content in page order, one to a line, white space collapsed."""
        page = read_page(html)
        content, blocks = self.marginals(page), {}
        for element, block, text in page.texts:
            if content[element] > 0.5:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def _sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def fit(pages: DataFrame, rarest: int = 100_000) -> TreeModel:
    """A model counted over all pages that mark their article.

    Features stay that at least one in `rarest` elements has, which bounds the model as well.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = read_page(html or "")
                labels = own_labels(page)
                if labels is None:
                    continue
                # Inside a part its own state decides, so only elements outside of parts show features.
                settled = within_parts(page)
                for k, names in enumerate(features(page)):
                    if not settled[k]:
                        seen.update((name, labels[k]) for name in [*names, "all"])
                    if k:
                        kind = "apart" if page.apart[page.parents[k]] else "edge"
                        seen[f"{kind} {int(labels[page.parents[k]])}", labels[k]] += 1
        names = sorted({name for name, _ in seen})
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([seen[n, state] for n in names], pa.int64()) for state in (False, True))], names=["name", "no", "yes"])

    counts = (pages.select("html").mapInArrow(count, "name string, no bigint, yes bigint").groupBy("name")
              .agg(F.sum("no").alias("no"), F.sum("yes").alias("yes")))
    counts = stored(counts, "page-features")
    elements = counts.filter("name = 'all'").agg(F.coalesce(F.sum(F.col("no") + F.col("yes")), F.lit(0))).first()[0]
    counts = counts.filter((F.col("no") + F.col("yes")) * rarest >= elements)
    return TreeModel({r["name"]: (r["no"], r["yes"]) for r in counts.collect()})


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` with text, the main text of html, and n_chars, its code points; html is left out.

    A page without content, a null or an empty one has an empty text. All rows stay; columns named text
    or n_chars are replaced.
    """
    pages = pages.drop("text", "n_chars")
    shared = pages.sparkSession.sparkContext.broadcast(fit(pages))
    at = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(h or "") for h in batch.column("html").to_pylist()]
            kept = [k for k in range(batch.num_columns) if k != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*(batch.schema.names[k] for k in kept), "text", "n_chars"])

    fields = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(run, StructType([*fields, StructField("text", StringType()), StructField("n_chars", LongType())]))
