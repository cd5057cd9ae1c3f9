"""Main text of web pages: boosted trees rate every block of the page, and the ratings are made to agree."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.llm.layouts import ARTICLE, AROUND, Layout
from tilegrade.llm.tables import map_batches

TAG_START = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)|<[!?/]")
#: The rest of a tag up to its end, or up to and with the next quoted value.
TAG_PART = re.compile(r"""[^>"']*+(?:>|("[^"]*"|'[^']*'))""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements without text of the page.
SKIPPED = {"script", "style", "template", "noscript", "title", "textarea", "select", "svg", "iframe", "object"}
#: Those of them whose text holds no tags: only their own end tag ends them.
RAW_TEXT_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "noscript", "title", "textarea", "iframe")}
#: Elements that start a block, by how alike they are used.
BLOCKS = (
    ("p",), ("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"), ("li", "dt", "dd"), ("ul", "ol", "dl", "menu"),
    ("div", "section", "center", "details", "summary", "body"), ("article", "main"), ("nav",), ("header",), ("footer", "address"), ("aside", "dialog"),
    ("form", "fieldset", "legend", "button", "label"), ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"), ("blockquote", "pre"), ("figure", "figcaption"),
    ("#text",),  # a run of text directly in the body
)
KIND = {tag: i for i, tags in enumerate(BLOCKS) for tag in tags}
#: A start tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WORD_GROUPS = [re.compile(rf"(?<![a-z])(?:{'|'.join(words)})s?(?![a-z])", re.I) for _, words in (*AROUND.values(), ARTICLE)]


def tags(source: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash of an end tag, lower-case name and attributes of every tag; comments have no name.

    A tag ends at the first ``>`` outside quotes or, if its quotes leave none, at the first at all. No
    part of the page is searched again and again, however many tags are broken.
    """
    at, last, endless = 0, source.rfind(">"), set()

    def quoted_end(at: int) -> int:
        """Where a tag ends whose attributes start at ``at``, or -1. Places from which there is no end are noted."""
        passed = []
        while at not in endless:
            passed.append(at)
            part = TAG_PART.match(source, at)
            if part is None:
                break
            at = part.end()
            if part[1] is None:
                return at
        endless.update(passed)
        return -1

    while match := TAG_START.search(source, at):
        start, at = match.span()
        closing, tag, rest = match[1] or "", (match[2] or "").lower(), ""
        if match[0] == "<!--":
            at = source.find("-->", at) + 3
            at = len(source) if at == 2 else at
        elif start > last:
            continue
        else:
            named = at
            at = quoted_end(named) if tag else -1
            at = source.index(">", named) + 1 if at < 0 else at
            rest = source[named : at - 1] if tag else ""
        yield start, at, closing, tag, rest
        if tag in RAW_TEXT_END and not closing and not rest.endswith("/"):
            end = RAW_TEXT_END[tag].search(source, at)
            at = end.start() if end else len(source)


class Page:
    """The block elements of a page in order, and the text segments that stand directly in them.

    Each run of text directly in the body counts as a block element of its own.
    """

    def __init__(self, source: str):
        self.kinds, self.parents, self.depths, self.names = [KIND["body"]], [-1], [0], [""]
        self.segments: list[tuple[int, str, int]] = []
        opened, parts, linked, link, at, skip = [("body", 0)], [], 0, False, 0, ""
        open_tags: Counter[str] = Counter()

        def add_node(tag: str, names: str) -> int:
            self.kinds.append(KIND[tag])
            self.parents.append(opened[-1][1])
            self.depths.append(len(opened))
            self.names.append(names)
            return len(self.kinds) - 1

        def close_segment() -> None:
            nonlocal linked
            text = " ".join("".join(parts).split())
            if text:
                self.segments.append((opened[-1][1] or add_node("#text", ""), text, linked))
            parts.clear()
            linked = 0

        for start, end, closing, tag, rest in tags(source):
            if skip:
                if closing and tag == skip:
                    skip, at = "", end
                continue
            if start > at:
                text = html.unescape(source[at:start])
                parts.append(text)
                linked += len(text) if link else 0
            at = end
            if tag in SKIPPED:
                skip = "" if closing or rest.endswith("/") else tag
            elif tag == "a":
                link = not closing
            elif tag == "hr" and len(opened) == 1:
                close_segment()
            elif tag in ("br", "hr", "img", "input"):
                parts.append(" ")
            elif tag in KIND and tag != "body":
                close_segment()
                if closing:
                    while open_tags[tag]:
                        ended = opened.pop()[0]
                        open_tags[ended] -= 1
                        if ended == tag:
                            break
                    continue
                ended = ENDS.get(tag, set()) | {"p"}
                if opened[-1][0] in ended:
                    open_tags[opened.pop()[0]] -= 1
                open_tags[tag] += 1
                opened.append((tag, add_node(tag, " ".join(NAMES.findall(rest)) if "=" in rest else "")))
        if not skip and at < len(source):
            parts.append(html.unescape(source[at:]))
        close_segment()

    def features(self) -> np.ndarray:
        """A row per block element: what it is and is called, its subtree's text, and how it compares with its surroundings."""
        n, parents = len(self.kinds), self.parents
        sums = [[0.0] * 5 for _ in range(n)]
        for node, text, linked in self.segments:
            own = sums[node]
            own[0] += len(text)
            own[1] += min(linked, len(text))
            own[2] += text.count(".") + text.count(",")
            own[3] += 1
        for node in range(n - 1, 0, -1):
            up, own = sums[parents[node]], sums[node]
            own[4] += 1
            for i in range(5):
                up[i] += own[i]
        sums, parents = np.array(sums), np.array(parents)
        chars, links, stops, segments, nodes = sums.T
        above = np.maximum(parents, 0)
        siblings = np.bincount(above[1:], minlength=n)[above]
        kinds, named = np.zeros((n, len(BLOCKS))), np.zeros((n, len(WORD_GROUPS)))
        kinds[np.arange(n), self.kinds] = 1
        for node, name in enumerate(self.names):
            if name:
                named[node] = [bool(group.search(name)) for group in WORD_GROUPS]
        shape = (
            np.log1p(chars), links / np.maximum(chars, 1), stops / np.maximum(chars, 1) * 20, chars / np.maximum(segments, 1) / 100, np.log1p(nodes),
            np.array(self.depths), siblings, chars / np.maximum(chars[above], 1), chars[above] / max(chars[0], 1), (links / np.maximum(chars, 1))[above],
        )
        return np.hstack((kinds, named, kinds[above], named[above], np.stack(shape, 1)))

    def main_text(self, likely: np.ndarray) -> str:
        """The segments of the most likely choice of elements in which none is kept inside a dropped one."""
        chance = np.clip(likely, 1e-6, 1 - 1e-6)
        kept, dropped = np.log(chance).tolist(), np.log(1 - chance).tolist()
        kept[0] = 0.0
        alone = list(dropped)
        for node in range(len(kept) - 1, 0, -1):
            up = self.parents[node]
            kept[up] += max(kept[node], alone[node])
            alone[up] += alone[node]
        keep = [True] * len(kept)
        for node in range(1, len(kept)):
            keep[node] = keep[self.parents[node]] and kept[node] > alone[node]
        return "\n\n".join(text for node, text, _ in self.segments if keep[node])


class BoostedTrees:
    """Gradient-boosted regression trees for a yes-or-no question, on features cut into bins."""

    def __init__(self, cuts: np.ndarray, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.cuts, self.trees = cuts, trees

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, column) for cut, column in zip(self.cuts, features.T, strict=True)]).astype(np.uint8)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """How likely each row's answer is yes."""
        binned, total, rows = self._binned(features), np.zeros(len(features)), np.arange(len(features))
        for feature, bound, value in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(len(value).bit_length() - 1):
                node = 2 * node + 1 + (binned[feature[node], rows] > bound[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, features: np.ndarray, truth: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
        """Add trees that each follow the gradient of the log loss of those before."""
        cuts = np.quantile(features, np.linspace(0, 1, bins)[1:-1], axis=0).T
        model = cls(cuts, [])
        binned, total = model._binned(features), np.zeros(len(truth))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, curve = truth - chance, chance * (1 - chance)
            inner = (1 << depth) - 1
            feature, bound = np.zeros(inner, np.int64), np.full(inner, bins, np.int64)
            node = np.zeros(len(truth), np.int64)
            for place in range(inner):
                rows = np.flatnonzero(node == place)
                if len(rows) > 20:
                    left = np.stack([[np.bincount(column[rows], part[rows], bins) for part in (slope, curve)] for column in binned]).cumsum(2)
                    whole = left[:, :, -1:]
                    gain = (left[:, 0] ** 2 / (left[:, 1] + 1) + (whole - left)[:, 0] ** 2 / ((whole - left)[:, 1] + 1))
                    feature[place], bound[place] = np.unravel_index(int(gain.argmax()), gain.shape)
                node[rows] = 2 * place + 1 + (binned[feature[place], rows] > bound[place])
            leaf = node - inner
            value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
            total += value[leaf]
            model.trees.append((feature, bound, value))
        return model


def fit_page_model(layouts: int = 600) -> BoostedTrees:
    """Trees learnt from that many made-up layouts; the same in every run."""
    made = [Layout(seed) for seed in range(layouts)]
    features = np.concatenate([Page("".join(layout.html)).features()[1:] for layout in made])
    return BoostedTrees.fit(features, np.concatenate([np.array(layout.marks, float) for layout in made]))


def main_texts(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole html and its length ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by an empty line. Every page is worked on alone, without a shuffle. Null
    and empty pages, and pages without an article, have an empty text; repeated rows give repeated
    results, broken markup is read as far as it goes, and other columns are not read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(vars(model or fit_page_model()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BoostedTrees(**shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                read = [Page(source or "") for source in part.column(2).to_pylist()]
                ends = np.cumsum([len(page.kinds) for page in read])
                likely = np.split(model.probability(np.concatenate([page.features() for page in read])), ends[:-1])
                texts = [page.main_text(own) for page, own in zip(read, likely, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), work, "page_id long, url string, text string, n_chars long")
