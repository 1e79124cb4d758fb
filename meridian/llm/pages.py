"""Main text of web pages from a graphical model over the page's element tree.

Every block element is content or not. Its tag, class words, text length and share of links speak for one or the other,
and potentials between parent and child make neighbours agree unless there is reason not to. Messages passed up and
down the tree give each element's exact marginal. The weights are trained on labelled pages.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources import read_table

# Elements inside a line of text; all others are blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements whose text a reader never sees as text.
SILENT = frozenset("button datalist head iframe noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An opening tag also closes an open element of these kinds, up to the container that may hold several.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
PARAGRAPH_LIMITS = {"td", "th", "table", "button", "object", "caption", "html"}


class PageTree(HTMLParser):
    """Block elements in page order with their parents, and the runs of text that each holds directly."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.labels = ["page"], [-1], [()], [0]
        self.texts: list[tuple[int, str]] = []
        self.chars, self.linked = [0], [0]
        self._open, self._run, self._links, self._silent = [0], [], 0, 0
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        self._run = []
        if text:
            self.texts.append((self._open[-1], text))

    def _pop(self, kinds: set[str], limits: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in kinds:
                self._silent -= sum(self.tags[n] in SILENT for n in self._open[depth:])
                del self._open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._run.append(" ")
            return
        self._end_run()
        self._links = 0
        if tag in VOID:
            return
        self._pop({"p"}, PARAGRAPH_LIMITS)
        if tag in CLOSES:
            self._pop(*CLOSES[tag])
        given = dict(attributes)
        words = re.findall("[a-z]+", " ".join(given.get(n) or "" for n in ("class", "id", "role")).lower())
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append(tuple(words))
        label = given.get("data-content")
        self.labels.append(int(label) if label in ("0", "1") else self.labels[parent])
        self.chars.append(0)
        self.linked.append(0)
        self._silent += tag in SILENT

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Browsers take an unknown section as a comment; the parser raises an error."""
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            return self.parse_bogus_comment(start)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        self._end_run()
        self._links = 0
        self._pop({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._run.append(data)
            node = self._open[-1]
            self.chars[node] += len(data)
            self.linked[node] += len(data) * (self._links > 0)

    def features(self, node: int) -> list[str]:
        chars, linked = self.chars[node], self.linked[node]
        return ["always", "tag " + self.tags[node], *("name " + w for w in self.names[node]),
                "chars " + str(min(3, len(str(chars)) if chars else 0)), "links " + str(round(2 * linked / chars) if chars else 0)]


def _either(x: float, y: float) -> float:
    """log(exp(x) + exp(y))"""
    high, low = (x, y) if x > y else (y, x)
    return high + math.log1p(math.exp(low - high))


class ContentModel:
    """Weights of element features, and of the four label pairs (parent, child)."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pairs = [[0.0, 0.0], [0.0, 0.0]]

    def beliefs(self, page: PageTree) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of content for each element: from below, from the rest of the tree above, and what parents hear."""
        (p00, p01), (p10, p11) = self.pairs
        weight = self.weights.get
        below = [sum(weight(f, 0.0) for f in page.features(n)) for n in range(len(page.tags))]
        heard = [0.0] * len(below)
        for n in range(len(below) - 1, 0, -1):
            heard[n] = _either(p10, p11 + below[n]) - _either(p00, p01 + below[n])
            below[page.parents[n]] += heard[n]
        above = [0.0] * len(below)
        for n in range(1, len(below)):
            parent = page.parents[n]
            rest = below[parent] + above[parent] - heard[n]
            above[n] = _either(p01, p11 + rest) - _either(p00, p10 + rest)
        return below, above, heard

    def train(self, pages: Iterable[str], rounds: int = 60, rate: float = 0.5) -> ContentModel:
        """Raise the likelihood of the labels, which pages carry as data-content="1" or "0" on the elements where they change."""
        trees = [PageTree(html) for html in pages]
        squares: dict = defaultdict(lambda: 1e-6)

        def move(key, old: float, slope: float) -> float:
            squares[key] += slope * slope
            return old + rate * slope / math.sqrt(squares[key])

        for _ in range(rounds):
            slopes, pairs = defaultdict(float), [[0.0, 0.0], [0.0, 0.0]]
            for page in trees:
                below, above, heard = self.beliefs(page)
                for n, label in enumerate(page.labels):
                    error = label - 1 / (1 + math.exp(-max(-30.0, min(30.0, below[n] + above[n]))))
                    for feature in page.features(n):
                        slopes[feature] += error
                    if n:
                        parent = page.parents[n]
                        rest = below[parent] + above[parent] - heard[n]
                        scores = {(a, b): a * rest + self.pairs[a][b] + b * below[n] for a in (0, 1) for b in (0, 1)}
                        top = max(scores.values())
                        total = sum(math.exp(s - top) for s in scores.values())
                        pairs[page.labels[parent]][label] += 1
                        for (a, b), s in scores.items():
                            pairs[a][b] -= math.exp(s - top) / total
            for feature, slope in slopes.items():
                self.weights[feature] = move(feature, self.weights[feature], slope / len(trees) - 1e-3 * self.weights[feature])
            for a, b in itertools.product((0, 1), (0, 1)):
                self.pairs[a][b] = move((a, b), self.pairs[a][b], pairs[a][b] / len(trees) - 1e-3 * self.pairs[a][b])
        self.weights = dict(self.weights)
        return self

    def text(self, html: str | None) -> str:
        """Text blocks of the content elements, one to a line."""
        if not html:
            return ""
        page = PageTree(html)
        below, above, _ = self.beliefs(page)
        return "\n".join(text for node, text in page.texts if below[node] + above[node] > 0)


# Parts of the labelled training pages: openings of elements that hold a page's main text, and of elements that don't.
CONTENT = ['<article>', '<main>', '<div class="content">', '<div id="main-content">', '<section class="post">', '<div class="entry">',
           '<div class="article-body">', '<div role="main">', '<article class="story">', '<div class="text">', '<div id="article">']
ASIDE = ('<nav>', '<header>', '<footer>', '<aside>', '<form>', '<menu>', '<dialog>', *(f'<{tag} {kind}="{name}">' for name in (
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "cookie", "consent", "notice", "alert", "popup", "modal",
    "sidebar", "widget", "menu", "nav", "navigation", "navbar", "breadcrumb", "breadcrumbs", "toolbar", "pagination", "header", "footer",
    "copyright", "share", "social", "related", "recommended", "newsletter", "subscribe", "signup", "login", "search", "comments",
    "comment", "reply", "respond", "disqus") for tag, kind in (("div", "class"), ("section", "id"))),
    '<article class="comment">', '<li class="comment">', '<div role="navigation">', '<div role="complementary">')
WRAPPERS = ["", '<div>', '<div class="wrapper">', '<div id="page"><div class="container">', '<div class="row">']


def labelled_pages(count: int = 400, seed: int = 3) -> Iterator[str]:
    """Made-up pages whose elements say whether they are content."""
    pick = random.Random(seed)

    def line(most: int) -> str:
        return " ".join("word" + "s" * pick.randrange(3) for _ in range(pick.randint(1, most))) + pick.choice(["", ".", "!"])

    def blocks(most: int) -> str:
        kinds = ["<p>{}</p>"] * 6 + ["<p>{}", "<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote>{}</blockquote>", "<pre>{}</pre>",
                 "<ul><li>{}</li><li>word</li></ul>", "<ol><li>{}</li></ol>", "<table><tr><td>{}</td><td>word</td></tr></table>",
                 "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>", "<section><p>{}</p></section>", "<p>word <a>{}</a> word</p>"]
        return "".join(pick.choice(kinds).format(line(60)) for _ in range(pick.randint(1, most)))

    def end(start: str) -> str:
        return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", start)))

    def aside() -> str:
        start = pick.choice(ASIDE)
        links = "<ul>" + "".join(f"<li><a>{line(3)}</a></li>" for _ in range(pick.randint(1, 6))) + "</ul>"
        inner = pick.choice([links, f"<p>{line(40)}</p>", line(20), blocks(2), f"<a>{line(4)}</a>", f"<h3>{line(4)}</h3>{links}"])
        return start.replace(">", ' data-content="0">') + inner + end(start)

    for _ in range(count):
        start, wrapper = pick.choice(CONTENT), pick.choice(WRAPPERS)
        inner = blocks(8) + (aside() + blocks(3) if pick.random() < 0.4 else "") + (aside() if pick.random() < 0.3 else "")
        content = start.replace(">", ' data-content="1">') + inner + end(start)
        if pick.random() < 0.1:  # a page without any frame around its text
            content = re.sub(r"<(p|h1|h2)>", r'<\1 data-content="1">', "".join(f"<p>{line(60)}</p>" for _ in range(4)))
        yield ("<html><head><title>word</title></head><body>" + "".join(aside() for _ in range(pick.randint(0, 3))) + wrapper + content
               + "".join(aside() for _ in range(pick.randint(0, 2))) + end(wrapper) + aside() + "</body></html>")


@cache
def default_model() -> ContentModel:
    return ContentModel().train(labelled_pages())


def main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole ``html``; a null or empty page, or one without content, has an empty text.

    The new column replaces another of its name.
    """
    model = model or default_model()
    pages = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c != "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(extract, f"{fields}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
