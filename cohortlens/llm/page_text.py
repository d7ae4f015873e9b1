"""Main text of web pages by scoring the document tree.

Paragraphs pass points for their length and commas to the elements around them:
the parent gets all, each further ancestor half as much.  An element's points
are discounted by its link density.  The best element belongs to the article; if
the page doesn't mark how far that reaches, all text around it is kept with it
except lists of links.  Parts
that are never article text (navigation, footers, adverts, forms, scripts,
comments) are left out wherever they stand.  A form, or an element named like
such a part, that is wrapped around the article itself is no such part.  Ids are
often made from headings, so one with other words in it says nothing.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import with_text_results

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of the article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea dialog menu iframe "
    "object svg canvas audio video".split()
)
# Words in a class, id or role that mark parts around an article; the group holds
# those for parts that have paragraphs or articles of their own.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:(ads?|adverts?|advertisements?|comments?|consent|cookies?|disqus|newsletter|notices?|popup|promo|"
    r"promoted|recommended|related|replies|sponsored|sponsor|subscribe)|banners?|breadcrumbs?|footer|header|masthead|"
    r"menus?|modal|nav|navbar|navigation|pagination|pager|search|share|sharing|sidebar|social|toolbar|widget)"
    r"(?:$|[\s_-])",
    re.I,
)
# Names that tell what stands beside an element, and those page builders give to every block.
NEUTRAL = re.compile(r"(?<!\S)(?:(?:has|with|no|without)[_-]\S+|elementor-widget(?:-container|-wrap)?(?![a-z]))", re.I)
# Words that stand beside those in names of such parts.
BESIDE = frozenset(
    "area articles bar block body bottom box button buttons container content count form group holder icons inner items "
    "left links list main message overlay page panel post posts primary reader right secondary section signup site slot "
    "thread title top unit user view wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXTS = frozenset("p blockquote pre".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre td blockquote li dd div article section h1 h2 h3 h4 h5 h6".split())
# A start tag that ends an open element of these kinds, as browsers read it.
ENDS = {tag: ("p",) for tag in BLOCKS} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
    "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
}
# Elements that such an implied end does not reach beyond.
FENCES = frozenset("table ul ol dl div article section main aside nav footer header body blockquote".split())
MOST_LINKED = 0.25  # share of link text in a block beside the article
SHORTEST = 25  # characters of a paragraph that passes points
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*\Z")


def _names(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> str:
    """The class, id and role names that may mark an element as a part around an article."""
    names = []
    for kind, value in attrs if tag not in HEADINGS else ():
        if not value or kind not in ("class", "id", "role"):
            continue
        for name in value.split():
            words = re.findall(r"[^\W\d_]+", name.lower())
            if inside and "header" in words:
                continue  # an article's own, with its title
            if (kind == "id" or tag in TEXTS) and not all(word in BESIDE or ASIDE.fullmatch(word) for word in words):
                continue
            names.append(name)
    return " ".join(names)


class Element:
    __slots__ = ("tag", "parent", "skipped", "aside", "within", "parts", "score", "length", "linked", "commas")

    def __init__(self, tag: str, parent: Element | None, skipped: bool) -> None:
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.aside: Aside | None = None  # the innermost marked part around the element, or its own
        # Tags of the element and of those around it, one set for as long as no new tag opens.
        around = parent.within if parent else frozenset()
        self.within = around if tag in around else around | {tag}
        self.parts: list[Element | str] = []
        self.score, self.length, self.linked, self.commas = 0.0, 0, 0, 0


class Aside:
    """What a form or marked element holds; ``own`` leaves out marked parts inside it."""

    __slots__ = ("node", "above", "foreign", "own", "length", "told", "articles", "main", "titled")

    def __init__(self, node: Element, above: Aside | None, foreign: bool) -> None:
        self.node, self.above, self.foreign = node, above, foreign
        # Characters outside links; ``told`` are its own inside an article or main element.
        self.own = self.length = self.told = 0
        self.articles, self.main, self.titled = 0, False, False

    def wraps(self, free: int, told: int) -> bool:
        """Whether the article is in here, given the characters outside all marked parts."""
        if self.main or self.titled and self.length > free:
            return True
        if self.foreign:
            return self.articles > 0 == free
        enclosed = not self.node.parent.within.isdisjoint(("article", "main"))
        return self.length > free and (enclosed or not told) or self.articles > 0 == told


class Tree(HTMLParser):
    """Builds elements from markup, closing what authors left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("", None, False)
        self.root.aside = Aside(self.root, None, False)
        self.asides: list[Aside] = []  # outer ones first
        self.title: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self.open
        for ended in ENDS.get(tag, ()):
            at = node
            while at.parent and at.tag != ended and at.tag not in FENCES:
                at = at.parent
            if at.tag == ended:
                node = at.parent
        inside = not node.within.isdisjoint(("article", "main"))
        marks = _names(tag, attrs, inside)
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        skipped = (
            node.skipped
            or hidden
            or tag in SKIPPED
            or (tag == "header" and not inside)
        )
        made = Element(tag, node, skipped)
        made.aside = node.aside
        if not skipped and tag not in ("html", "body", "article", "main"):
            words = ASIDE.findall(NEUTRAL.sub(" ", marks)) if marks else []
            if words or tag == "form":
                made.aside = Aside(made, node.aside, any(words))
                self.asides.append(made.aside)
            if tag == "h1" and not self.title:
                self.title = made
        node.parts.append(made)
        self.open = node if tag in VOID else made

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open.within:
            while self.open.tag != tag:
                self.open = self.open.parent
            self.open = self.open.parent

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.open.parts.append(data)


def _elements(root: Element) -> list[Element]:
    """All elements that count, parents before their children."""
    found = [root]
    for node in found:
        found.extend(part for part in node.parts if isinstance(part, Element) and not part.skipped)
    return found


def _skip_asides(tree: Tree) -> None:
    """Skips forms and marked elements, except those wrapped around the article."""
    if not tree.asides:
        return
    elements = _elements(tree.root)
    for node in elements:
        aside = node.aside
        aside.articles += node.tag == "article"
        aside.main |= node.tag == "main"
        if "a" not in node.within:
            length = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
            aside.own += length
            aside.told += 0 if node.within.isdisjoint(("article", "main")) else length
    if tree.title:
        tree.title.aside.titled = True
    for aside in reversed(tree.asides):
        above = aside.above
        aside.length += aside.own
        above.length += aside.length
        above.articles += aside.articles
        above.main |= aside.main
        above.titled |= aside.titled
    # From the outside in: what a wrapper holds is free for the parts inside it.
    free, told = tree.root.aside.own, tree.root.aside.told
    within: dict[Aside, list[Aside]] = {}
    for aside in tree.asides:
        within.setdefault(aside.above, []).append(aside)
    level = within.get(tree.root.aside, [])
    while level:
        wrappers = []
        for aside in sorted(level, key=lambda aside: -aside.length):
            aside.node.skipped = not aside.wraps(free, told)
            if not aside.node.skipped:
                wrappers.append(aside)
                free += aside.own
        told += sum(aside.told for aside in wrappers)
        level = [inner for aside in wrappers for inner in within.get(aside, [])]


def _score(elements: list[Element]) -> None:
    """Lengths, link densities and the points that paragraphs pass on."""
    for node in reversed(elements):
        own = "".join(part for part in node.parts if isinstance(part, str))
        node.length += len(own.strip())
        node.commas += own.count(",")
        if node.tag == "a":
            node.linked = node.length
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
            node.parent.commas += node.commas
    for node in elements:
        if node.tag not in PARAGRAPHS or any(isinstance(p, Element) and p.tag in BLOCKS for p in node.parts):
            continue
        if node.length < SHORTEST:
            continue
        points = 1 + node.commas + min(node.length / 100, 3)
        above, share = node.parent, 1.0
        while above and share > 0.001:
            above.score += points * share
            above, share = above.parent, share / 2
    for node in elements:
        node.score *= 1 - _density(node)


def _density(node: Element) -> float:
    return node.linked / node.length if node.length else 0.0


def _blocks(parts: list[Element]) -> list[str]:
    """Texts of the blocks in page order, with single spaces."""
    blocks, run = [], []

    def close() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    # An explicit stack: broken pages nest thousands deep.  None ends a block.
    stack: list[Element | str | None] = list(reversed(parts))
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif not part.skipped:
            if part.tag in BLOCKS:
                close()
                stack.append(None)
            stack.extend(reversed(part.parts))
    close()
    return blocks


def _without_links(parts: list[Element | str], best: Element) -> list[Element | str]:
    """The parts without blocks and lines that are mostly links; ``best`` stays."""
    kept: list[Element | str] = []
    for block, group in groupby(parts, lambda part: isinstance(part, Element) and (part is best or part.tag in BLOCKS)):
        together = list(group)
        for unit in [[part] for part in together] if block else [together]:
            shown = [part for part in unit if isinstance(part, str) or not part.skipped]
            length = sum(len(part.strip()) if isinstance(part, str) else part.length for part in shown)
            linked = sum(part.linked for part in shown if isinstance(part, Element))
            if best in unit or linked <= MOST_LINKED * length:
                kept += unit
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as plain text; empty if there is none."""
    if not html:
        return ""
    # A tag that the page breaks off in has no text.
    if UNFINISHED.match(html, at := max(html.rfind("<"), 0)):
        html = html[:at]
    tree = Tree()
    tree.feed(html)
    tree.close()
    _skip_asides(tree)
    elements = _elements(tree.root)
    _score(elements)
    best = max(elements, key=lambda node: node.score)
    if best.parent is None:
        return " ".join(_blocks([tree.root]))
    # A page that marks its article has already said how far it reaches.
    above = best.parent
    while above.parent:
        best = above if above.tag in ("article", "main") else best
        above = above.parent
    if best.tag in ("article", "main"):
        return " ".join(_blocks([best]))
    # Otherwise all that stands beside it, or beside an element around it, belongs to it.
    above = best
    while above.parent:
        above.parent.parts = _without_links(above.parent.parts, above)
        above = above.parent
    return " ".join(_blocks([tree.root]))


def extract(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The ``keep`` columns, the main ``text`` of each page and ``n_chars``, its code points.

    One row per input row.  A null or empty page, or one without text, gives an
    empty text.  Other columns of ``pages`` are ignored, whatever their names.
    """

    def start():
        return lambda rows: [[main_text(row) for row in rows]]

    found = with_text_results(pages, html, "text string", start, keep)
    return found.withColumn("n_chars", F.length("text").cast("long"))
