"""The main text of web pages.

A page is cut into flat text blocks.  A decision tree tells content from
boilerplate by a block's number of words and share of linked words, the same of the
blocks before and after it, and what its surrounding elements are meant for.  The
tree is trained on the labelled blocks of ``EXAMPLES``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search
section summary table tbody td tfoot th thead tr ul""".split()) - {"br"}

# Elements whose text is never shown as text, or belongs to forms.
HIDDEN = set("""applet audio button canvas datalist embed iframe math noembed noframes noscript object script select style
svg template textarea title video""".split())
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "search"}
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())

# Words in class, id and role attributes that name what isn't the article.
BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscri\w*|"
    r"signup|login|nav\w*|menu|breadcrumbs?|sidebar|side|footer|foot|masthead|comments?|disqus|repl(y|ies)|respond|related|"
    r"recommend\w*|share|sharing|social|widget|toolbar|pagination|pager|search|complementary|contentinfo)(?![a-z])")
ARTICLE_NAME = re.compile(r"(?<![a-z])(article|post|entry|story|content|main)(-?(body|content|text))?(?![a-z])")
# Names of what holds other articles than the page's own, such as comments and teasers.
OTHER_ARTICLES = re.compile(r"(?<![a-z])(comments?|disqus|repl(y|ies)|respond|related|recommend\w*)(?![a-z])")
# Names that tell how a page is laid out, such as "no-sidebar" or "content-sidebar-wrap", not what an element holds.
LAYOUT_NAME = re.compile(
    r"(?<!\S)((no|non|without|hide|has|with)[-_]\S+|\S+[-_](none|off|disabled)|"
    r"(content|main)([-_]side(bar)?)+([-_]\w+)*|(side(bar)?[-_])+(content|main)([-_]side(bar)?)*[-_](wrap\w*|container|layout))(?!\S)")
SIDE_NAME = re.compile(r"(?<!\S)side(bar)?[-_](left|right)(?!\S)|(?<!\S)(left|right)[-_]side(bar)?(?!\S)")
SPACE = re.compile(r"\s+")
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*$")  # a tag that the page's end cuts off

# Labelled pages: text in a block that starts with "+" is content, with "-" it isn't.
EXAMPLES = """
<nav><a href=#>-Home</a> <a href=#>-News</a></nav><article><h1>+A title</h1><p>+One.</p><p>+This paragraph has some more
words than the one before, and <a href=#>a link</a>.</p></article><footer>-All rights reserved by the owner of this page</footer>
<>
<div><a href=#>-Start</a></div><div><a href=#>-Products and services</a></div><div>+The harbour was rebuilt after the storm, and
most of the old houses along the quay were saved by the town.</div><div>+Work took four years. It was paid for by a public fund
that citizens had set up in the spring.</div><div><a href=#>-Next page</a></div><div>-Imprint</div>
<>
<header><p>-The daily paper for the whole valley</p></header><main><h2>+Rain</h2><p>+It rained.</p><p>+Then the sun came out and
everybody went back to the fields to bring in what was left of the hay.</p></main><aside><p>-Our readers also liked these long
stories about the weather in the valley and on the coast</p></aside>
<>
<div class=ad>-Buy two pairs of shoes today and get the third pair for free in all our shops</div><p>+The committee met on
Monday to discuss the plan, and it adjourned without a vote after six hours of debate.</p><p>+No date was set.</p><div
class=comments><p>-I think that this is the best article that I have read in a very long time, thank you</p></div>
<>
<article><h1>+Bread</h1><div class=ad>-Our ovens are on sale until the end of the month, free delivery to every town in the
country</div><p>+Mix flour, water and salt, and let the dough rest overnight.</p><form><p>-Sign up for our weekly letter and never
miss another recipe from our kitchen</p></form><p>+Bake it.</p><section id=comments><h3>-Comments</h3><p>-Mine was still wet in the middle,
so I gave it another ten minutes and then it was fine, thanks a lot for posting this</p><p>-Nice!</p></section></article>
<>
<div><a href=#>-Our guide to the ten best beaches in the south</a></div><div><a href=#>-Why the old bridge will stay closed until spring</a>
</div><div>+The library opens its new reading room on Friday, with a talk on the history of the building.</div><div>+Entry is free, but
<a href=#>seats are limited</a> and should be booked.</div><div><a href=#>-Five quick dinners for people who come home late</a></div>
<div><a href=#>-What the new tax rules mean for small shops</a></div>
<>
<div class=content-sidebar-wrap><main class=content><h1>+The mill</h1><p>+The mill by the river has been turning since the days
of the first settlers, and it still grinds corn for the village.</p><p>+It is open.</p></main><div class=sidebar><p>-Read more about
the village, its people and its history in our printed guide for visitors</p></div></div>
<>
<div class="content no-sidebar"><div><a href=#>-More news from the harbour</a></div><p>+The ferry will not run next week, since its engine has to be taken out and repaired on land.</p>
<p>+Buses will run instead, and tickets for the ferry are valid on them too.</p></div>
<>
<div class=cookie-notice>-We use cookies to improve your experience on this site and to show you what you like</div><article><p>+Yes.
</p><ul><li>+First item</li><li><a href=#>+Linked item</a></li></ul></article><div><a href=#>-Terms</a></div><div>-Contact us</div>
<>
<article><h1>+Closed</h1><p>+We are closed today.</p></article>
<>
<nav><a href=#>-Home</a></nav><main><h1>+Notes</h1><p>+The meeting was short, and nobody had anything to add to the plan.</p><p>+Thanks!</p></main>
<>
<article><p>+Sold out.</p></article>
"""


def boilerplate_mark(tag: str, names: str) -> int:
    """0 for no boilerplate, 1 for a mark that an article inside lifts, 2 for one that only ``main`` lifts."""
    if tag in BOILERPLATE:
        return 1 if tag == "form" else 2  # some sites put the whole page into a form
    if not BOILERPLATE_NAME.search(names):
        return 0
    names = LAYOUT_NAME.sub(" ", names)
    if any(ARTICLE_NAME.fullmatch(name) for name in names.split()):
        names = SIDE_NAME.sub(" ", names)
    if not BOILERPLATE_NAME.search(names) or ARTICLE_NAME.fullmatch(names.strip()):
        return 0
    return 2 if OTHER_ARTICLES.search(names) else 1


class BlockReader(HTMLParser):
    """Collects ``(text, words, linked words, in boilerplate, in article)`` per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, hidden, boilerplate mark, article
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.links = 0

    def state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, boilerplate, article = self.state()
            self.blocks.append((text, text.count(" ") + 1, self.linked, boilerplate > 0, article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        if tag == "p" and self.open_tags["p"]:
            self.close_element("p")
        hidden, boilerplate, article = self.state()
        names = " ".join((v or "").lower() for k, v in attrs if k in ("class", "id", "role"))
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        inner = tag in ("article", "main")
        if tag == "main" or tag == "article" and not article and boilerplate == 1:
            boilerplate = 0
        if tag not in ("body", "html", "main"):
            boilerplate = max(boilerplate, boilerplate_mark(tag, names), 2 * (tag == "header" and not article))
        self.open.append((tag, hidden, boilerplate, article or inner))
        self.open_tags[tag] += 1
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost ``tag`` and what was left open inside it."""
        for at in range(len(self.open) - 1 if self.open_tags[tag] else -1, -1, -1):
            if self.open[at][0] == tag:
                self.open_tags.subtract(t[0] for t in self.open[at:])
                self.links -= sum(t[0] == "a" for t in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def text_blocks(html: str | None) -> list[tuple[str, int, int, bool, bool]]:
    reader = BlockReader()
    reader.feed(CUT_TAG.sub("", html or ""))
    reader.close()
    reader.end_block()
    return reader.blocks


def features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row per block: in boilerplate, in article, then words and link density
    of the block, of the one before and of the one after."""
    own = np.array([(words, min(linked / words, 1.0)) for _, words, linked, _, _ in blocks]).reshape(-1, 2)
    none = np.zeros((1, 2))
    place = np.array([(b[3], b[4]) for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack((place, own, np.vstack((none, own[:-1]))[:len(own)], np.vstack((own[1:], none))[:len(own)]))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a share of content, or (feature,
    threshold, tree up to the threshold, tree above it)."""
    if depth == 0 or len(np.unique(y)) < 2:
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= cut
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            best = min(best, (impurity, feature, float(cut)))
    _, feature, cut = best
    low = x[:, feature] <= cut
    if low.all() or not low.any():
        return float(y.mean())
    return feature, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def train_tree(examples: str = EXAMPLES):
    rows, labels = [], []
    for page in examples.split("<>"):
        blocks = text_blocks(page)
        rows.append(features(blocks))
        labels += ["+" in text for text, *_ in blocks]
    return grow_tree(np.vstack(rows), np.array(labels, dtype=float))


def main_text(html: str | None, tree) -> str:
    """The content blocks of a page, joined by empty lines."""
    blocks = text_blocks(html)
    kept = []
    for block, row in zip(blocks, features(blocks)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block[0])
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``; null and empty pages have an empty text."""
    tree = train_tree()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, tree) for h in batch], dtype=object)

    return pages.withColumn("text", text(F.col(html))).drop(*({html} - {"text"}))
