"""Main text of web pages: the best-scoring run of words between tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

SAMPLE_PAGES = 500  # labelled pages that weights are learned from
PLAIN = 0.1  # least that a word outside paragraphs and asides adds, so that articles without paragraphs are found
LEAST = 0.25  # most that one word or tag takes away, so that an advert does not cut an article in two

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<name>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*+>.*?(?:</(?P=name)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^"'>])*+)>
    |</?[a-z][^>]*(?:>|\Z)|[^<]+|<""", re.X | re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stay inside a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that name the main content, which makes a page a labelled one.
CONTENT = frozenset(("article", "main"))
#: Elements that may stand in a head; any other ends it, closed or not.
IN_HEAD = frozenset("base basefont bgsound link meta noframes".split())
#: Start tags that end an open element which may lack its closing tag, by kind of that element.
ENDS = (dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul".split(), "p")
        | {"li": "li", "dt": "term", "dd": "term", "td": "cell", "th": "cell", "tr": "row", "thead": "rows", "tbody": "rows", "tfoot": "rows"})
KIND = {"p": "p", "li": "li", "dt": "term", "dd": "term", "td": "cell", "th": "cell", "tr": "row", "thead": "rows", "tbody": "rows", "tfoot": "rows"}
#: Elements inside which a start tag ends nothing that opened outside.
FENCE = {"ul": {"li"}, "ol": {"li"}, "menu": {"li"}, "dl": {"term"}, "table": set(KIND.values()), "td": {"p"}, "th": {"p"}, "caption": {"p"}, "button": {"p"}}
#: Elements and names that mark what is not the article.
ASIDE = frozenset("nav header footer aside form menu dialog button head figure-ad".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices popup modal newsletter subscribe comment comments reply replies disqus sidebar navigation navbar nav menu breadcrumb breadcrumbs pagination share sharing social related recommended footer header masthead login signup search form widget toolbar copyright".split())

#: Words that say where or in what shape an aside stands; a name of several words is an aside's if all others are aside names.
SHAPE_NAMES = frozenset("site page main global top bottom left right primary secondary mobile desktop inner outer wrapper container box block section area panel bar list item items link links button buttons icons menu text post posts article articles content slot unit user leaderboard skyscraper policy".split())
MOST_LOST = 8.0  # most that one stretch of asides takes away, so that a long sidebar does not cut an article in two


class Part(NamedTuple):
    """A tag, or a text run with the place it stands in."""

    tag: str | None  # a name, with / in front where it closes; None for text
    text: str
    place: str  # the outermost telling element around it, "" directly in the page
    labelled: bool  # inside an element that names the main content


def _names(attrs: str) -> list[str]:
    return [n for found in ATTRIBUTE.findall(attrs) for n in "".join(found).lower().split()]


def _aside_name(name: str) -> str:
    """The word that makes a class, id or role an aside's, "" for none: ``cookie-notice`` and ``sidebar-left``, but not ``ad-hoc``."""
    words = [w for w in re.split(r"[\d_-]+", name) if w]
    telling = [w for w in words if w in ASIDE_NAMES]
    return telling[0] if telling and all(w in ASIDE_NAMES or w in SHAPE_NAMES for w in words) else ""


class Element(NamedTuple):
    """An element as it opened; ``parent`` is its place in the list of elements."""

    tag: str
    parent: int
    telling: str  # an aside's tag or name, "" for none
    content: bool  # names the main content
    before: int  # words of the page ahead of it


def _around_content(elements: list[Element], words: list[int], headings: set[int]) -> set[int]:
    """Elements that hold the main content and so are no asides, whatever their names say.

    The main content is the ``article`` or ``main`` inside the fewest asides, the
    longest of several. On a page without one, an aside is taken to hold it if most
    words stand there and the page's heading too, or nearly all words without a heading.
    """
    asides = [0] * len(elements)
    for at, e in enumerate(elements[1:], 1):
        asides[at] = asides[e.parent] + bool(e.telling and not e.content)
    named = [at for at, e in enumerate(elements) if e.content]
    if named:
        main = min(named, key=lambda at: (asides[at], -words[at]))
        around = {at for at in named if asides[at] == asides[main] and 2 * words[at] > words[main]} | {main}
        while main:
            around.add(main)
            main = elements[main].parent
        return around
    least = 0.5 if headings else 0.9
    return {at for at, e in enumerate(elements) if e.telling and words[at] > least * words[0] and (at in headings or not headings)}


def read_parts(page: str) -> Iterator[Part]:
    """Tags and text runs in page order. Closing tags without an open one are skipped over.

    Paragraphs, list items, table cells and the like end where the next one or a
    block begins, as browsers read them.
    """
    elements, words, headings, seen = [Element("", 0, "", False, 0)], [0], set(), 0
    stack, parts = [0], []
    opened = Counter()  # open elements by tag
    endable: list[dict[str, int]] = [{}]  # for each open element, the stack's height below the nearest one of each kind

    def close() -> None:
        at = stack.pop()
        endable.pop()
        opened[elements[at].tag] -= 1
        words[at] = seen - elements[at].before

    for found in TOKEN.finditer(page):
        text, tag = found[0], found["tag"]
        if tag is None:
            if text[0] != "<" or text == "<":
                n = len(text.split())
                if n and elements[stack[-1]].tag == "head":
                    close()
                seen += n
                parts.append((None, text, stack[-1]))
            elif found["name"]:
                parts.append((found["name"].lower(), "", stack[-1]))
            continue
        tag = tag.lower()
        if found["close"]:
            if opened[tag] > 0:
                while elements[stack[-1]].tag != tag:
                    close()
                close()
            parts.append(("/" + tag, "", stack[-1]))
            continue
        if elements[stack[-1]].tag == "head" and tag not in IN_HEAD:
            close()
        if (below := endable[-1].get(ENDS.get(tag))) is not None:
            while len(stack) > below:
                close()
        attrs = found["attrs"]
        if tag not in VOID and not attrs.endswith("/"):
            names = _names(attrs) if "=" in attrs and tag not in ("html", "body") else []
            telling = next(filter(None, map(_aside_name, names)), None)
            content = tag in CONTENT or "main" in names and "role" in attrs.lower()
            if tag == "h1" and not headings:
                headings.update(stack)
            elements.append(Element(tag, stack[-1], tag if tag in ASIDE else f".{telling}" if telling else "", content, seen))
            words.append(0)
            near = endable[-1]
            if tag in FENCE:
                near = {kind: at for kind, at in near.items() if kind not in FENCE[tag]}
            endable.append(near | {KIND[tag]: len(stack)} if tag in KIND else near)
            opened[tag] += 1
            stack.append(len(elements) - 1)
        parts.append((tag, "", stack[-1]))
    while stack:
        close()

    around, places = _around_content(elements, words, headings), [("", False)]
    for at, e in enumerate(elements[1:], 1):
        place, labelled = places[e.parent]
        if at in around:
            place = ""
        elif not place or place == "p":
            place = e.telling or ("p" if e.tag in ("p", "h1") else place)
        elif e.tag == "h1" and labelled and place == "header":  # the article's own title
            place = "p"
        places.append((place, labelled or e.content))
    for tag, text, at in parts:
        yield Part(tag, text, *places[at])


class Weights(NamedTuple):
    """What a word in a place and a tag add to a region's score."""

    words: dict[str, float]
    tags: dict[str, float]

    def word(self, place: str) -> float:
        return self.words.get(place, -1.0 if place and place != "p" else 1.0)


def learn_weights(pages: Iterable[str]) -> Weights:
    """Weights from pages whose markup names the main content.

    A word's weight is the log-odds of standing inside that content, by its place.
    Tags are paid at most nothing: the log-odds of the content holding them, cut at
    zero and less a little, so that a region never grows by tags alone. Without
    labelled pages, places that name an aside count against and all others for.
    """
    words, tags = defaultdict(Counter), defaultdict(Counter)
    for page in pages:
        parts = list(read_parts(page))
        if any(p.labelled for p in parts):
            for part in parts:
                if part.tag is None:
                    words[part.place][part.labelled] += len(part.text.split())
                else:
                    tags[part.tag][part.labelled] += 1

    def odds(seen: Counter) -> float:
        return math.log((seen[True] + 0.5) / (seen[False] + 0.5))

    learned = {place: max(-LEAST, min(4.0, odds(seen))) for place, seen in words.items() if sum(seen.values())}
    for place in learned:  # a notice or comment inside an article is still not its text
        if place and place != "p":
            learned[place] = min(learned[place], -0.5)
    if "" in learned:  # headings, lists, quotes and tables are text wherever the sample had them
        learned[""] = max(learned[""], PLAIN)
    return Weights(learned, {tag: max(-LEAST, min(0.0, odds(seen))) - 0.01 for tag, seen in tags.items()})


def score_parts(parts: list[Part], weights: Weights) -> Iterator[float]:
    """What each part adds to a region. One stretch of asides takes away at most ``MOST_LOST``."""
    lost = 0.0
    for part in parts:
        gain = weights.tags.get(part.tag, -0.01) if part.tag else weights.word(part.place) * len(part.text.split())
        if part.place in ("", "p"):
            lost = 0.0
        else:
            gain = max(gain, -MOST_LOST - lost)
            lost += gain
        yield gain


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, (0, 0) if no sum is positive."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, span = total, (start, at + 1)
    return span


def main_text(page: str | None, weights: Weights) -> str:
    """The article of a page, one line per block.

    A single scan keeps the best sum that ends at each token and so finds the
    contiguous region with the highest score. Asides count against it only up to
    ``MOST_LOST`` for each stretch of them. Where it begins or ends inside an
    element that names the main content, it takes in the rest of that element. Of
    the region, only words in asides are left out. Character references are decoded and white
    space inside a block becomes one space.
    """
    parts = list(read_parts(page or ""))
    start, end = best_region(score_parts(parts, weights))
    while 0 < start < end and parts[start].labelled and parts[start - 1].labelled:
        start -= 1
    while start < end < len(parts) and parts[end - 1].labelled and parts[end].labelled:
        end += 1
    blocks, block = [], []
    for part in parts[start:end]:
        if part.tag is None:
            if part.place in ("", "p"):
                block.append(html.unescape(part.text))
        elif part.tag == "br":
            block.append(" ")
        elif part.tag.lstrip("/") not in INLINE:
            blocks.append(block)
            block = []
    return "\n".join(line for b in (*blocks, block) if (line := " ".join("".join(b).split())))


def sample_labelled(pages: DataFrame, most: int) -> list[str]:
    """Pages that have an ``article`` or ``main``: those with the smallest hashes of their ids.

    The hashes are ranked first, so that only the picked pages are fetched. Where
    ids repeat, up to twice ``most`` are.
    """
    at, named = F.xxhash64("page_id"), F.col("html").rlike(r"(?i)<(article|main)\b")
    ranked = pages.where(named).select(at.alias("at")).orderBy("at").limit(most).collect()
    if not ranked:
        return []
    return [row[0] for row in pages.where((at <= ranked[-1][0]) & named).select("html").head(2 * most)]


def extract_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page.

    Weights are learned from ``sample_pages`` pages whose markup names the main
    content, picked by a hash of the id from the whole table, so that no single
    source decides them; every page is then read whole. A page without an article, or a null one, has an empty text.
    Repeated rows stay repeated. Other columns are not read.
    """
    weights = learn_weights(sample_labelled(pages, sample_pages))

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`extract_pages` of the whole ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
