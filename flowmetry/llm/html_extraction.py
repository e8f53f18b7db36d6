"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags. Each block has its word count and link density, those of its
neighbours, and whether the markup around it names it as menu, notice, advert or the like. A decision tree trained on
a small table of labelled blocks tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowmetry.llm.texts import per_text
from flowmetry.sources.tables import read_table

#: Labelled blocks. place: 2 inside an article or main element, 1 on a page without one, 0 outside it; aside: 1 if
#: markup around the block marks it as no article text; then words and link density of the block, of the one before
#: and the one after, or zeros where these lie outside the block's article; article: the label.
LABELLED_BLOCKS = """
place aside words links before before_links after after_links article
2 0 9 0 4 0 60 0 1
2 0 60 0 9 0 45 0 1
2 0 1 0 60 0 80 0 1
2 0 3 0 0 0 30 0 1
2 0 45 0.1 60 0 1 0 1
2 0 120 0 12 0 0 0 1
2 0 14 0.3 40 0 50 0 1
2 0 2 0 40 0 12 0 1
2 0 1 1 50 0 60 0 1
2 0 8 0 2 1 0 0 1
2 0 30 0.2 0 0 2 1 1
2 0 5 0 6 1 60 0 1
2 0 4 0 12 1 0 0 1
2 0 3 0 30 1 3 0 1
2 0 6 0 3 1 5 0 1
2 0 4 1 4 1 4 1 0
2 0 2 1 3 1 2 1 0
2 0 6 1 5 1 0 0 0
2 1 40 0 60 0 60 0 0
2 1 12 0 60 0 30 0 0
2 1 3 1 60 0 2 1 0
2 1 90 0 30 0 70 0 0
1 0 60 0 8 0 70 0 1
1 0 4 0 3 1 70 0 1
1 0 5 0 0 0 60 0 1
1 0 4 0 0 0 17 0 1
1 0 17 0 17 0 0 0 1
1 0 17 0 4 0 17 0 1
1 0 1 0 19 0 19 0 1
1 0 19 0 1 0 0 0 1
1 0 6 0 1 1 45 0 1
1 0 8 0 3 1 60 0 1
1 0 3 0 60 0 50 0 1
1 0 25 0.1 40 0 30 0 1
1 0 110 0 1 1 6 0.5 1
1 0 5 0 40 0 45 0 1
1 0 14 0 35 0 3 0.5 1
1 0 1 1 1 1 1 1 0
1 0 1 1 2 1 60 0 0
1 0 3 1 2 1 3 1 0
1 0 6 0.8 70 0 0 0 0
1 0 4 0 2 1 3 1 0
1 0 5 0 1 1 0 0 0
1 0 20 0.9 3 1 30 0.9 0
1 1 50 0 70 0 60 0 0
1 1 7 0 60 0 0 0 0
1 1 2 1 0 0 2 1 0
0 0 8 0 60 0 0 0 0
0 0 40 0 3 1 9 0 0
0 0 2 1 1 1 2 1 0
0 0 1 1 2 1 80 0 0
0 0 70 0 50 0 3 1 0
0 1 12 0 2 1 9 0 0
0 1 60 0 50 0 0 0 0
0 1 1 1 1 1 1 1 0
"""

#: Elements whose content is no text of the page.
RAW = "script style title textarea noscript template iframe noembed noframes svg math object canvas".split()
#: Elements that run on inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_ELEMENTS = set("nav footer aside form dialog menu button select".split())
#: Elements that end where one of those named begins, unless an element of the last column lies between.
ENDS_BEFORE = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
               "tr": ({"tr", "td", "th"}, {"table"}), "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"})}
#: Words in class, id or role that mark an element as something beside the article.
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                  "notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar side rail widget widgets menu "
                  "menus nav navbar navigation navigations breadcrumb breadcrumbs footer foot masthead topbar toolbar comment comments disqus "
                  "respond reply replies discussion share sharing social related recommended pagination pager search complementary contentinfo "
                  "dialog form legal copyright".split())
#: Words that say how an element is laid out; a name means what stands before them.
LAYOUT_WORDS = set("area block body bottom box button buttons col column container content group holder icons inner item items left links list middle outer panel "
                   "primary region right row secondary section slot top unit wrap wrapper zone".split())
#: Marks of a page's head; inside an article the same words name its headline.
HEAD_WORDS = {"header", "head", "top"}

_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?/][^>]*+>)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_ENDS = {name: re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE) for name in RAW}


def train(table: str = LABELLED_BLOCKS, depth: int = 8) -> tuple:
    """A decision tree over labelled blocks: (feature, threshold, tree at or below it, tree above it), or a label."""
    rows = np.array([line.split() for line in table.strip().splitlines()[1:]], float)

    def grow(rows: np.ndarray, depth: int) -> tuple | bool:
        labels = rows[:, -1]
        if depth == 0 or labels.min() == labels.max():
            return bool(labels.mean() >= 0.5)
        best = (np.inf, 0, 0.0)
        for feature in range(rows.shape[1] - 1):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                parts = [labels[side] for side in (rows[:, feature] <= threshold, rows[:, feature] > threshold)]
                best = min(best, (sum(len(p) * p.mean() * (1 - p.mean()) for p in parts), feature, float(threshold)))
        if best[0] == np.inf:
            return bool(labels.mean() >= 0.5)
        below = rows[:, best[1]] <= best[2]
        return best[1], best[2], grow(rows[below], depth - 1), grow(rows[~below], depth - 1)

    return grow(rows, depth)


def _marks(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is marked as something beside the article."""
    if name in ASIDE_ELEMENTS or name == "header" and not in_article:
        return True
    words = {_meaning(token) for found in _NAMES.findall(attributes) for token in "".join(found).split()} if "=" in attributes else set()
    return bool(words & ASIDE_WORDS or not in_article and words & HEAD_WORDS) and name not in ("html", "body", "article", "main")


def _meaning(token: str) -> str:
    """The word that names an element: in ``cookie-notice`` the notice, in ``sidebar-wrap`` the sidebar, in ``social-policy`` the policy."""
    words = [w.lower() for w in _NAME_WORDS.findall(token) if len(w) > 1]
    return next((w for w in reversed(words) if w not in LAYOUT_WORDS), words[-1] if words else "")


def _layout(found: list[tuple], mains: list[frozenset[int]], articles: list[frozenset[int]]) -> frozenset[int]:
    """Marked elements that lay out the page instead of standing beside its article.

    They enclose a main element, or all articles and most of the page's words.
    """
    words = Counter()
    for _, n, _, _, marks in found:
        words.update(dict.fromkeys(marks, n))
    most = sum(n for _, n, *_ in found) / 2
    around = frozenset.intersection(*articles) if articles else frozenset()
    return frozenset().union(*mains, (mark for mark in around if words[mark] > most))


def blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """The page's blocks of text in order: text, words, share of them in links, inside an article, marked as an aside."""
    found, parts, links = [], [], 0
    elements: list[tuple[str, bool, frozenset[int]]] = []  # open block elements: name, inside an article, places of those marked as aside
    mains, articles = [], []  # the marks around each main element and each article that is no comment
    paragraph = frozenset()  # the mark of the paragraph that is open
    in_link = False
    at = 0

    def text_until(end: int) -> None:
        nonlocal links
        if end > at:
            piece = page[at:end]
            parts.append(piece)
            if in_link:
                links += len(piece.split())

    def close() -> None:
        nonlocal parts, links
        words = html.unescape("".join(parts)).split()
        if words:
            article, marks = elements[-1][1:] if elements else (False, frozenset())
            found.append((" ".join(words), len(words), min(1.0, links / len(words)), article, marks | paragraph))
        parts, links = [], 0

    while tag := _TAG.search(page, at):
        text_until(tag.start())
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _RAW_ENDS:
            if not tag[1] and not tag[3].endswith("/"):
                end = _RAW_ENDS[name].search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
        else:
            close()
            if name not in VOID:
                marked = name == "p" and not tag[1] and _marks(name, tag[3], bool(elements) and elements[-1][1])
                paragraph = frozenset({at}) if marked else frozenset()
            if name in VOID or name == "p":
                continue
            if tag[1]:
                depth = next((i for i in range(len(elements) - 1, -1, -1) if elements[i][0] == name), None)
                if depth is not None:
                    del elements[depth:]
            else:
                ended, around = ENDS_BEFORE.get(name, ((), ()))
                for depth in range(len(elements) - 1, -1, -1) if ended else ():
                    if elements[depth][0] in around:
                        break
                    if elements[depth][0] in ended:
                        del elements[depth:]
                article, marks = elements[-1][1:] if elements else (False, frozenset())
                if name == "main":
                    mains.append(marks)
                elif name == "article" and "comment" not in tag[3].lower():
                    articles.append(marks)
                article = article or name in ("article", "main")
                elements.append((name, article, marks | {at} if _marks(name, tag[3], article) else marks))
    text_until(len(page))
    close()
    layout = _layout(found, mains, articles)
    return [(*block, not marks <= layout) for *block, marks in found]


_NOTHING = ("", 0, 0.0, False, False)


def main_text(page: str, tree: tuple) -> str:
    """The article's blocks, joined by an empty line."""
    found = blocks(page)
    has_article = any(article and not aside for *_, article, aside in found)
    kept = []
    for i, (text, words, links, article, aside) in enumerate(found):
        beside = found[i - 1] if i else _NOTHING, found[i + 1] if i + 1 < len(found) else _NOTHING
        before, after = ((n, share) if own == article and not marked else (0, 0.0) for _, n, share, own, marked in beside)
        features = (2 if article else 0 if has_article else 1, aside, words, links, *before, *after)
        node = tree
        while not isinstance(node, bool):
            feature, threshold, below, above = node
            node = below if features[feature] <= threshold else above
        if node:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``page`` in column ``into``.

    Null and empty pages, and pages without an article, have an empty text. Whole pages are read, however long;
    repeated pages each get their text. No shuffle.
    """
    tree = train()
    extract = per_text(lambda: lambda raw: (main_text(raw.decode(errors="replace"), tree),), {"text": pa.string()}, "text string")
    return pages.withColumn(into, extract(page)["text"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
