"""The main text of web pages, found by composite text density.

For every element of the page's tree, the density is its characters per tag,
scaled down where much of the text stands in links. The element whose children's
densities have the largest sum is the core of the article. The smallest density on
the path from the body to that core is the page's own threshold: every element that
reaches it gives its densest part to the result, so an article in several sections
is found whole.

Elements that say themselves that they are not the article (menus, forms, adverts,
reader comments and so on, by tag, role, class or id) are left out before densities are
computed. Their short, link-free sentences would otherwise look like text. A name that
only has such a word in it, as ``related-work`` has, counts where most of the text is links. A
form around most of the page's text is a frame, as some site builders make them, and stays. The page's
main heading belongs to an article that has none of its own, if it stands before it on the path to the body.

Odd input: a null or empty page, and one without text, give the empty text.
Broken markup is read the way browsers do: an open paragraph ends where the next
block begins, stray end tags are ignored, and the end of the page closes the rest.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("audio button canvas datalist dialog embed head iframe input menu nav noscript object "
                   "option script select style svg template textarea title video aside footer".split())
HIDDEN_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                         "search".split())
#: Classes and ids that mark furniture around an article, alone or with words of layout.
HIDDEN_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box column container inner item items left links list main outer panel posts right "
    "row section site stories top wrap wrapper".split())
HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
#: An element of these tags ends an open one of the second kind, up to the nearest of the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
SPACE = re.compile(r"\s+")


class PageTree(HTMLParser):
    """The page's elements as parallel lists in document order, and its pieces of text with their elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hidden, self.doubtful = ["html"], [-1], [False], [False]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        #: For every tag, where its open elements stand in ``open``.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "body" and self.depths[tag]:
            return
        if tag not in INLINE and tag not in VOID:
            self._end({"p"}, {"table", "td", "th", "button", "object"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag not in INLINE:
            self.pieces.append((self.open[-1], "\n"))
        if tag not in VOID:
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.doubtful.append(False)
            self.hidden.append(self._is_hidden(tag, attrs))
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.pieces.append((self.open[-1], "\n"))
        self._end({tag}, {"td", "th"} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if …]>`` have no text; an unknown kind is no reason to stop."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end(self, tags, scopes):
        """Closes the innermost open element of these tags, unless one of the scopes is open inside it."""
        depth, scope = (max((self.depths[name][-1] for name in names if self.depths[name]), default=0) for names in (tags, scopes))
        if depth > scope:
            for i in self.open[depth:]:
                self.depths[self.tags[i]].pop()
            del self.open[depth:]

    def _is_hidden(self, tag, attrs):
        if tag in HIDDEN:
            return True
        if tag == "header":
            return not (self.depths["article"] or self.depths["main"])
        said = dict(attrs)
        if "hidden" in said or said.get("role") in HIDDEN_ROLES:
            return True
        if tag in ("html", "body", "main", "article", "h1"):
            return False
        # The ids of headings and sections are often made from their titles.
        classes, name = (said.get("class") or "").lower().split(), (said.get("id") or "").lower()
        for one in classes if tag in HEADINGS else [*classes, name]:
            words = set(re.findall("[a-z]+", one))
            if words & HIDDEN_NAMES:
                if words <= HIDDEN_NAMES | LAYOUT_NAMES:
                    return True
                self.doubtful[-1] |= one is not name or tag != "section"
        return False


def text_sizes(tree: PageTree, shown: list[bool]) -> tuple[list[int], list[int]]:
    """Characters of each element's own text, and those of them in links."""
    n = len(tree.tags)
    chars, link_chars, in_link = [0] * n, [0] * n, [False] * n
    for i in range(1, n):
        in_link[i] = in_link[tree.parents[i]] or tree.tags[i] == "a"
    for i, text in tree.pieces:
        if shown[i] and (size := len(SPACE.sub("", text))):
            chars[i] += size
            link_chars[i] += size * in_link[i]
    return chars, link_chars


def hide_lists_of_links(tree: PageTree) -> None:
    """Hides the elements with a doubtful name whose text is mostly links."""
    n = len(tree.tags)
    chars, link_chars = text_sizes(tree, [True] * n)
    for i in range(n - 1, 0, -1):
        chars[tree.parents[i]] += chars[i]
        link_chars[tree.parents[i]] += link_chars[i]
        tree.hidden[i] |= tree.doubtful[i] and 2 * link_chars[i] > chars[i]


def shown_elements(tree: PageTree) -> list[bool]:
    """Which elements may belong to the article: none inside a hidden one.

    A frame named after furniture that still holds the page's article or main element stays.
    """
    n = len(tree.tags)
    if any(tree.doubtful):
        hide_lists_of_links(tree)
    holds = [tag in ("article", "main") and not tree.hidden[i] for i, tag in enumerate(tree.tags)]
    for i in range(n - 1, 0, -1):
        holds[tree.parents[i]] |= holds[i]
    shown = [True] * n
    for i in range(1, n):
        named = tree.hidden[i] and not (holds[i] and tree.tags[i] not in HIDDEN)
        shown[i] = shown[tree.parents[i]] and not named
    if "form" in tree.tags:
        chars = text_sizes(tree, shown)[0]
        for i in range(n - 1, 0, -1):
            chars[tree.parents[i]] += chars[i]
        for i in range(1, n):
            shown[i] &= shown[tree.parents[i]] and (tree.tags[i] != "form" or 2 * chars[i] > chars[0])
    return shown


def densities(tree: PageTree, shown: list[bool]) -> list[float]:
    """The composite text density of every element."""
    n = len(tree.tags)
    chars, link_chars = text_sizes(tree, shown)
    tags = [0] * n
    link_tags = [int(tag == "a" and shown[i]) for i, tag in enumerate(tree.tags)]
    for i in range(n - 1, 0, -1):
        if shown[i]:
            p = tree.parents[i]
            chars[p] += chars[i]
            link_chars[p] += link_chars[i]
            tags[p] += tags[i] + 1
            link_tags[p] += link_tags[i]
    page_share = link_chars[0] / max(chars[0], 1)
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        if not c:
            found.append(0.0)
            continue
        lc, t, lt = max(lc, 1), max(t, 1), max(lt, 1)
        base = math.log(c * lc / max(c - lc, 1) + page_share * c + math.e)
        found.append(c / t * max(math.log(c / lc * t / lt), 0.0) / math.log(max(base, 1.0) + math.e - 1))
    return found


def article_elements(tree: PageTree, shown: list[bool]) -> list[bool]:
    """Which elements belong to the article."""
    n = len(tree.tags)
    density = densities(tree, shown)
    total = [0.0] * n
    for i in range(1, n):
        if shown[i]:
            total[tree.parents[i]] += density[i]
    total = [t or d for t, d in zip(total, density)]
    # The densest part below each element; of equals, the outermost.
    best = list(range(n))
    for i in range(n - 1, 0, -1):
        p = tree.parents[i]
        if shown[i] and total[best[i]] > total[best[p]]:
            best[p] = best[i]
    core = best[0]
    threshold, i = density[core], core
    while i > 0:
        threshold = min(threshold, density[i])
        i = tree.parents[i]
    chosen = [False] * n
    chosen[core] = True
    for i in range(n):
        if shown[i] and density[i] >= threshold > 0:
            chosen[best[i]] = True
    for i in range(1, n):
        chosen[i] = shown[i] and (chosen[i] or chosen[tree.parents[i]])
    if not any(tag == "h1" and chosen[i] for i, tag in enumerate(tree.tags)):
        path, i = set(), core
        while i > 0:
            i = tree.parents[i]
            path.add(i)
        headings = [i for i in range(core) if tree.tags[i] == "h1" and shown[i] and tree.parents[i] in path]
        for i in range(headings[-1] if headings else n, core):
            chosen[i] = shown[i] and (i == headings[-1] or chosen[i] or chosen[tree.parents[i]])
    return chosen


def main_text(html: str | None) -> str:
    """The article's text: white space within blocks as one space, blocks joined by one space."""
    if not html:
        return ""
    tree = PageTree(html)
    chosen = article_elements(tree, shown_elements(tree))
    return SPACE.sub(" ", "".join(text for i, text in tree.pieces if chosen[i] or text == "\n")).strip()


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in pages:
        yield series.map(main_text)


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    return _main_texts.asNondeterministic()(html)
