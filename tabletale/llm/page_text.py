"""Main text of web pages as the best-scoring contiguous part of their words and tags."""

from __future__ import annotations

import html as entities
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabletale.llm.common import map_texts

#: Labelled pages that the weights are learnt from at most, chosen by a hash of the page.
SAMPLE_PAGES = 400
#: Characters of a labelled page at most.
LONGEST_LABELLED = 1 << 18
EPOCHS = 6
#: A word outside the labelled text counts this often while learning, so that longer noise is held off too.
MARGIN = 4

#: Elements that mark a page's main text.
LANDMARKS = {"article", "main"}
#: Elements whose content is never page text.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title", "math", "audio", "video"}
#: Elements that are no part of an article.
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
_PARTS = (
    "ads?|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead|"
    "comments?|disqus|replies|respond|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|pagination|search"
)
#: Whole names in an element's class, id or role that stand for such parts, as "sidebar", "site-footer" or "comment-list";
#: "with-sidebar" and "article-header" don't.
BESIDE_NAMES = re.compile(
    rf"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|user|reader)[_-])?(?:{_PARTS})"
    rf"(?:[_-](?:{_PARTS}|list|box|bar|area|section|wrapper|container|block|links?|items?|form|thread|unit|slot|inner|\d+))*"
    r"|(?:article|post|entry)[_-](?:comments?|replies|share|sharing|social|related|nav|navigation)",
    re.I,
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold an article's text: they cost little.
PROSE = HEADINGS | {
    "p", "br", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: A piece of a page: tag name (with a slash at its end), or "" and a text; then whether it lies beside
#: the article and whether it lies in the landmark that marks the main text.
Piece = tuple[str, str, bool, bool]


def page_pieces(page: str) -> list[Piece]:
    """The tags and texts of a page in order, without scripts, styles, comments and other hidden parts.

    An element that holds the page's first landmark is not beside the article, whatever its name. Articles mark the
    main text; where there are none, ``main`` does.
    """
    pieces: list[tuple[str, str, bool, int]] = []
    open_tags: list[tuple[str, bool, bool, int]] = []
    beside = landmark = hidden = 0
    seen = False
    at = 0

    def text(end: int) -> None:
        if end > at and not hidden:
            pieces.append(("", page[at:end], beside > 0, landmark))

    for m in _MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in VOID:
            if name in ("br", "hr") and not hidden:
                pieces.append((name, "", beside > 0, landmark))
            continue
        if not m[2]:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else ""
            named = name not in HEADINGS | {"html", "body"} and any(map(BESIDE_NAMES.fullmatch, names.split()))
            apart = name in BESIDE or named
            # An article counts more than a main element around it.
            mark = 0 if apart else {"article": 1 << 16, "main": 1}.get(name, 0)
            if mark and not seen:
                seen = True
                for i, (tag, around, unseen, level) in enumerate(open_tags):
                    if around and tag not in BESIDE:
                        open_tags[i] = (tag, False, unseen, level)
                        beside -= 1
            if apart or name in HIDDEN or mark:
                open_tags.append((name, apart, name in HIDDEN, mark))
                beside += apart
                hidden += name in HIDDEN
                landmark += mark
            elif any(t[0] == name for t in open_tags):
                open_tags.append((name, False, False, 0))
        if not hidden:
            pieces.append((name + "/" * bool(m[2]), "", beside > 0, landmark))
        if m[2]:
            places = [i for i, t in enumerate(open_tags) if t[0] == name]
            if places:
                for _, apart, unseen, mark in open_tags[places[-1] :]:
                    beside -= apart
                    hidden -= unseen
                    landmark -= mark
                del open_tags[places[-1] :]
    text(len(page))
    levels = [level for name, words, apart, level in pieces if not name and not apart and words.strip()]
    least = 1 << 16 if max(levels, default=0) >= 1 << 16 else 1
    return [(name, words, apart, level >= least) for name, words, apart, level in pieces]


class Weights:
    """What a word adds to the score of a region, and what each tag takes away."""

    def __init__(self) -> None:
        self.tags: dict[str, float] = {}
        #: Outside a landmark, on a page that has one.
        self.outside = 1.0

    def tag(self, name: str) -> float:
        return self.tags.get(name, 0.1 if name.rstrip("/") in INLINE | PROSE else 1.0)

    def region(self, pieces: list[Piece], learning: bool = False) -> tuple[int, int]:
        """The best contiguous pieces, from and up to; the first of equally good ones."""
        marked = any(p[3] and not p[0] for p in pieces)
        best, span, score, start = 0.0, (0, 0), 0.0, 0
        for i, (name, text, beside, landmark) in enumerate(pieces):
            if name:
                # A landmark holds nothing but the main text and what lies beside it.
                score -= self.tag("beside " * beside + name) if learning else 0 if beside or landmark else self.tag(name)
            elif not beside or learning:
                weight = 1.0 if landmark or not marked else self.outside
                score += len(text.split()) * (MARGIN if learning and not landmark else weight)
            if score <= 0:
                score, start = 0.0, i + 1
            elif score > best:
                best, span = score, (start, i + 1)
        return span

    def learn(self, pages: list[list[Piece]]) -> None:
        """Fit the weights to pages whose landmarks label their main text (a structured perceptron)."""
        labelled = [p for p in pages if any(x[3] and x[1].strip() for x in p)]
        inside = sum(len(x[1].split()) for p in labelled for x in p if x[3])
        stray = sum(len(x[1].split()) for p in labelled for x in p if not x[3] and not x[2])
        self.outside = 1 / (2 + inside + stray) if labelled else 1.0
        for _ in range(EPOCHS):
            for pieces in labelled:
                name = lambda x: "beside " * x[2] + x[0]
                true = Counter(name(x) for x in pieces if x[3] and x[0] and x[0].rstrip("/") not in LANDMARKS)
                lo, hi = self.region(pieces, learning=True)
                found = Counter(name(x) for x in pieces[lo:hi] if x[0])
                for tag in true | found:
                    if change := found[tag] - true[tag]:
                        self.tags[tag] = max(0.01, self.tag(tag) + 0.5 * change)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the page's best region: blocks joined by a space, white space inside them made one space."""
    if not page:
        return ""
    pieces = page_pieces(page)
    lo, hi = weights.region(pieces)
    marked = any(p[3] and not p[0] for p in pieces[lo:hi])
    parts = []
    for name, text, beside, landmark in pieces[lo:hi]:
        if name:
            if name.rstrip("/") not in INLINE:
                parts.append(" ")
        elif not beside and (landmark or not marked):
            parts.append(entities.unescape(text))
    return " ".join("".join(parts).split())


def learn_weights(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Weights from at most ``sample_pages`` pages that name their main text with ``article`` or ``main``.

    Without such pages, every tag but the inline ones costs one word.
    """
    labelled = pages.select(F.col(html).alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]") & (F.length("page") <= LONGEST_LABELLED))
    weights = Weights()
    weights.learn([page_pieces(r["page"]) for r in labelled.orderBy(F.xxhash64("page")).limit(sample_pages).toLocalIterator()])
    return weights


def extract_text(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Every page as ``row`` (without its html) with the ``text`` of its main region.

    Words score positive and tags negative; the region with the highest sum
    is found in one scan. Menus, headers, footers, asides, forms, adverts,
    notices and comments inside it are left out. Null or empty pages and
    pages without words give an empty text.
    """
    weights = pages.sparkSession.sparkContext.broadcast(learn_weights(pages, html, sample_pages))

    def start():
        return lambda texts: [pa.array([main_text(t.decode() if t else None, weights.value) for t in texts], pa.string())]

    found = map_texts(pages, html, StructType([StructField("text", StringType())]), start)
    return found.select(F.struct(*[F.col(f"row.`{c}`") for c in pages.columns if c != html]).alias("row"), "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    found = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
