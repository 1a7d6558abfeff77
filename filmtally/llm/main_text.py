"""Main text of web pages from a tree-structured graphical model.

The elements of a page form a tree.  Each element is content or not; what
speaks for it (tag, class names, length, links, punctuation) and how parents
and children agree are weights learned from labelled pages.  Sum-product
messages pass up from the leaves and down from the root, which gives the exact
probability of every element, and the text of probable elements is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from math import exp
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm.text import map_slices

LABEL = "data-content"  # in labelled pages: "yes" or "no", for an element and all below it
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script|style|template|iframe|textarea|title|svg|select|annotation-xml|annotation"
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    " br img"
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mmultiscripts mprescripts none"
    " mstyle mpadded mphantom menclose merror mtable mtr mtd".split()
)
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu"
    " nav ol p pre section table ul".split()
)
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"  # empty elements
    rf"|<(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # A tag or quote that nothing closes goes on to the end of the page, so no part of a page is read twice.
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role|aria-label|itemprop|data-content)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """Block elements in page order with their parents, and the pieces of text each holds."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents = ["html"], [0]
        self.names: list[list[str]] = [[]]
        self.labels: list[str | None] = [None]
        self.letters, self.linked, self.stops = [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []  # element and text; an empty text ends a block
        self._read(source)

    def _read(self, source: str) -> None:
        stack, links = [0], 0
        for m in TOKENS.finditer(source):
            text = m["text"]
            if text:
                if not text.isspace():
                    text = html.unescape(text) if "&" in text else text
                    at, n = stack[-1], len(text)
                    self.letters[at] += n
                    self.stops[at] += text.count(". ") + text.count(", ") + text.endswith(".")
                    self.linked[at] += n if links else 0
                self.pieces.append((stack[-1], text))
                continue
            tag = m["tag"]
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if m["end"] else 1
                elif tag == "br":
                    self.pieces.append((stack[-1], " "))
                continue
            self.pieces.append((stack[-1], ""))
            links = 0
            if m["end"]:
                for k in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[k]] == tag:
                        del stack[k:]
                        break
                continue
            closed = CLOSES.get(tag, ("p",) if tag in ENDS_PARAGRAPH else ())
            while len(stack) > 1 and self.tags[stack[-1]] in closed:
                stack.pop()
            if tag in VOID or tag in ("html", "head", "body"):
                continue
            self._open(tag, m["attributes"], stack)

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        names, label = [], self.labels[stack[-1]]
        for name, *values in NAMES.findall(attributes) if attributes else ():
            value = "".join(values)
            if name.lower() == LABEL:
                label = value
            else:
                names += [w.lower() for w in WORDS.findall(value)]
        self.parents.append(stack[-1])
        stack.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(names)
        self.labels.append(label)
        for counts in (self.letters, self.linked, self.stops):
            counts.append(0)

    def evidence(self) -> list[list[str]]:
        """What speaks for or against each element; lengths and links count the whole subtree."""
        letters, linked, stops = (list(x) for x in (self.letters, self.linked, self.stops))
        for i in range(len(self.tags) - 1, 0, -1):
            for counts in (letters, linked, stops):
                counts[self.parents[i]] += counts[i]
        out = []
        for i, tag in enumerate(self.tags):
            n = letters[i]
            share = 4 * linked[i] // n if n else -1
            out.append(
                ["any", "tag " + tag, f"in {self.tags[self.parents[i]]} {tag}", f"length {n.bit_length() // 2}", f"links {share}",
                 f"stops {min(3, stops[i].bit_length())}", *("name " + w for w in self.names[i]),
                 *("under " + w for w in self.names[self.parents[i]])]
            )
        return out

    def text(self, chance: list[float], least: float = 0.5) -> str:
        blocks, block = [], []
        for at, piece in [*self.pieces, (0, "")]:
            if piece:
                if chance[at] >= least:
                    block.append(piece)
            elif block:
                joined = " ".join("".join(block).split())
                if joined:
                    blocks.append(joined)
                block = []
        return "\n\n".join(blocks)


class Model:
    """Weights of evidence, and log weights of (parent, child) states."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = [[0.0, 0.0], [0.0, 0.0]]

    def marginals(self, page: Page, evidence: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Probability of content for each element, and the expected number of (parent, child) states."""
        get, n = self.weights.get, len(page.tags)
        (t00, t01), (t10, t11) = ([exp(x) for x in row] for row in self.pairs)
        up = [[1.0, exp(max(-30.0, min(30.0, sum(get(f, 0.0) for f in own))))] for own in evidence]
        to_parent = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            a, b = up[i]
            size = a + b
            a, b = a / size, b / size
            up[i] = [a, b]
            to_parent[i] = message = (t00 * a + t01 * b, t10 * a + t11 * b)
            above = up[page.parents[i]]
            above[0] *= message[0]
            above[1] *= message[1]
            if above[0] + above[1] < 1e-100:
                above[0] *= 1e100
                above[1] *= 1e100
        full = [(1.0, 0.0)] * n  # the root is no content itself
        expected = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            p, q = full[page.parents[i]]
            m, k = to_parent[i]
            p, q = p / m, q / k
            a, b = up[i]
            c00, c01, c10, c11 = p * t00 * a, p * t01 * b, q * t10 * a, q * t11 * b
            size = c00 + c01 + c10 + c11
            full[i] = ((c00 + c10) / size, (c01 + c11) / size)
            for row, pair in zip(expected, ((c00, c01), (c10, c11))):
                row[0] += pair[0] / size
                row[1] += pair[1] / size
        return [b for _, b in full], expected


def learn(pages: Iterable[str], rounds: int = 8) -> Model:
    """Weights that make the labels of ``pages`` likely.

    The labels are ``data-content`` attributes; they hold for all elements below.
    """
    read = [Page(p) for p in pages]
    data = [(p, p.evidence(), [int(x == "yes") for x in p.labels]) for p in read]
    model, speed, pair_speed = Model(), {}, [[1.0, 1.0], [1.0, 1.0]]
    for _ in range(rounds):
        for page, evidence, label in data:
            chance, expected = model.marginals(page, evidence)
            slope: dict[str, float] = {}
            for i in range(1, len(label)):
                miss = label[i] - chance[i]
                if abs(miss) > 1e-4:
                    for f in evidence[i]:
                        slope[f] = slope.get(f, 0.0) + miss
                expected[label[page.parents[i]]][label[i]] -= 1
            for f, g in slope.items():
                speed[f] = speed.get(f, 1.0) + g * g
                model.weights[f] = 0.9995 * model.weights.get(f, 0.0) + 0.3 * g / speed[f] ** 0.5
            for i in (0, 1):
                for j in (0, 1):
                    pair_speed[i][j] += expected[i][j] ** 2
                    model.pairs[i][j] -= 0.3 * expected[i][j] / pair_speed[i][j] ** 0.5
    return model


# Tags and class names that sites commonly give to each part of a page.
PARTS = {
    "menu": ("nav ul div", "nav menu navigation navbar breadcrumb breadcrumbs topbar toolbar pagination"),
    "header": ("header div", "header masthead banner site top branding logo"),
    "footer": ("footer div", "footer copyright bottom legal colophon"),
    "sidebar": ("aside div section", "sidebar widget related rail aside recommended trending popular more"),
    "notice": ("div section aside p", "cookie consent notice alert popup modal newsletter subscribe gdpr message paywall banner"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo promotion banner adsbygoogle"),
    "form": ("form div", "form search login signup contact subscribe"),
    "comments": ("div section ol ul", "comments comment reply replies discussion disqus responses reader feedback thread"),
    "share": ("div ul", "share social sharing follow buttons tags"),
}
ARTICLE = ("article main div section", "article post entry content main body story text page")


def example_pages(n: int = 1200, seed: int = 0) -> list[str]:
    """Labelled pages with made-up words, in the layouts that :data:`PARTS` describes."""
    draw = Random(seed)
    pick = lambda options: draw.choice(options.split())
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(1, 11)))

    def prose(words: int) -> str:
        return " ".join(word() + ("." if draw.random() < 0.08 else "," if draw.random() < 0.06 else "") for _ in range(words)) + "."

    def opened(kind: tuple[str, str], label: str) -> tuple[str, str]:
        tag = pick(kind[0])
        names = " ".join(pick(kind[1]) for _ in range(draw.randrange(1, 3))) if draw.random() < (0.6 if tag not in ("div", "p", "ul", "ol", "section") else 0.95) else ""
        attribute = f' {pick("class class id")}="{names}"' if names else ""
        return f'<{tag}{attribute} {LABEL}="{label}">', f"</{tag}>"

    def part(name: str) -> str:
        start, end = opened(PARTS[name], "no")
        links = "".join(f'<li><a href="/">{prose(draw.randrange(1, 4))}</a></li>' for _ in range(draw.randrange(2, 8)))
        inside = {
            "menu": lambda: links if start.startswith("<ul") else f"<ul>{links}</ul>",
            "header": lambda: f"<a>{word()}</a>" + (f"<h1>{prose(3)}</h1>" if draw.random() < 0.3 else "") + (f"<ul>{links}</ul>" if draw.random() < 0.5 else ""),
            "sidebar": lambda: f"<h3>{prose(2)}</h3>" + (f"<ul>{links}</ul>" if draw.random() < 0.6 else f"<p>{prose(draw.randrange(5, 40))}</p>"),
            "form": lambda: f"<label>{word()}</label><input><button>{word()}</button>" + (f"<p>{prose(draw.randrange(3, 12))}</p>" if draw.random() < 0.5 else ""),
            "comments": lambda: f"<h3>{prose(2)}</h3>" * (draw.random() < 0.5) + "".join(f"<{t}>{prose(draw.randrange(3, 60))}</{t}>" for t in [pick("p div li")] * draw.randrange(1, 6)),
        }
        return start + inside.get(name, lambda: prose(draw.randrange(2, 25)) if draw.random() < 0.6 else f"<p>{prose(draw.randrange(2, 30))}</p>")() + end

    def article() -> str:
        start, end = opened(ARTICLE, "yes")
        longest = draw.choice((2, 6, 12))
        blocks = [f"<{pick('h1 h1 h2')}>{prose(draw.randrange(2, 12))}</h1>"] if draw.random() < 0.85 else []
        for _ in range(draw.randrange(1, longest)):
            kind = draw.random()
            text = prose(draw.randrange(1, 10 * longest))
            blocks.append(
                f"<p>{text}</p>" if kind < 0.8 else f"<h2>{prose(4)}</h2>" if kind < 0.86 else f"<ul><li>{text}</li><li>{prose(9)}</li></ul>" if kind < 0.92
                else f"<blockquote><p>{text}</p></blockquote>" if kind < 0.95 else f"<table><tr><td>{prose(3)}</td></tr></table>" if kind < 0.97 else f"<div>{text}</div>"
            )
            if draw.random() < 0.08:
                blocks.append(part(pick("advert notice sidebar share form")))
        if draw.random() < 0.25:
            blocks.append(part("comments"))
        return start + "".join(blocks) + end

    def page() -> str:
        before = [part(x) for x in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
        after = [part(x) for x in ("share", "comments", "sidebar", "advert", "notice", "form") if draw.random() < 0.35]
        body = "".join([*before, article(), *after, *[part("footer")] * (draw.random() < 0.9)])
        return f'<body>{f"<div class=wrapper>{body}</div>" if draw.random() < 0.4 else body}</body>'

    return [page() for _ in range(n)]


def extract_text(spark: SparkSession, pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url, the main ``text`` of the whole html and its length ``n_chars`` in code points.

    White space inside a block becomes one space; blocks are two line breaks
    apart.  Null and empty pages, and pages without main text, give an empty
    text.  Repeated rows and null ids each get a row; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)
    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for source in part.column("html").to_pylist():
            page = Page(source or "")
            texts.append(page.text(shared.value.marginals(page, page.evidence())[0]))
        return pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )

    columns = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return map_slices(columns, "html", run, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
