"""Main text of web pages by scoring the element tree.

Paragraphs earn points for their length and commas and pass them on to the
elements around them, less with every level.  The share of text in links
discounts an element.  The best element is the container of the article; its
neighbours stay too unless they are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import heappop, heappush
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where markup may start, and what may end a tag or hide its end.
MARKUP = re.compile(r"<(?:(!--)|(!\[CDATA\[)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
TAG_STOP = re.compile("[>\"']")
ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
             "output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Their contents are not markup and not text of the page.
RAW = set("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
#: Elements that never belong to an article's text.
APART = RAW | set("nav footer aside button select option menu dialog object canvas audio video head".split())
#: A new one of these ends an open one.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPHS = set("p pre td blockquote li dd div section article main h1 h2 h3 h4 h5 h6 figcaption".split())
#: Words in class, id and role that mark what surrounds an article, or a wrapper of the whole page.
_WORDS = (r"ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|gdpr|header|"
          r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|alert|pager|pagination|popup|promo\w*|"
          r"recommend\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|"
          r"subscribe|subscription|tags?|toolbar|topbar|widgets?|search|contentinfo|complementary|login|legal|copyright")
#: In containers they count as part of a longer name too, as in "site-header".
SURROUNDINGS = re.compile(rf"(?:^|[\s_-])(?:{_WORDS})(?:$|[\s_-])|(?:^|\s)side(?:$|\s)")
#: Headings and paragraphs have such names for their looks: only the whole name counts.
LEAF_SURROUNDINGS = re.compile(rf"(?:^|\s)(?:{_WORDS}|side)(?:$|\s)")
LEAVES = INLINE | set("p h1 h2 h3 h4 h5 h6 pre blockquote li dd dt td th".split())
#: Readers' comments are often marked up as articles of their own.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?:$|[\s_-])")
#: Elements deeper than this are placed beside each other, as browsers do.
MOST_DEPTH = 500
MOST_LINKS = 0.5
#: Share of the best article's score that makes another one beside it part of the story.
LEAST_SIBLING = 0.2
#: Marked elements are searched too while less text than this, and than this share of all, is outside of them.
LEAST_CHARS, LEAST_SHARE = 250, 0.1


class Element:
    __slots__ = ("tag", "parent", "parts", "apart", "marked", "score", "size", "linked", "depth")

    def __init__(self, tag: str, parent: Element | None, apart: bool = False, marked: bool = False):
        self.tag, self.parent, self.apart, self.marked = tag, parent, apart, marked
        self.parts: list = []
        self.depth = parent.depth + 1 if parent else 0
        self.score, self.size, self.linked = 0.0, 0, 0


def _surrounds(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is never part of an article, and whether it is marked as something else."""
    if tag in APART:
        return True, False
    marked = tag == "form"
    if not attributes.strip() or tag in ("html", "body", "main"):
        return False, marked
    surroundings = READERS if tag == "article" else LEAF_SURROUNDINGS if tag in LEAVES else SURROUNDINGS
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, False
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True, False
        if name in ("class", "id", "role") and surroundings.search(value):
            marked = True
    return False, marked


def _tag_end(html: str, at: int) -> int:
    """Place of the ">" that ends a tag, outside of quoted values; -1 if there is none."""
    while stop := TAG_STOP.search(html, at):
        if stop[0] == ">":
            return stop.start()
        at = html.find(stop[0], stop.end()) + 1
        if not at:  # the quote never ends
            return html.find(">", stop.end())
    return -1


def _tokens(html: str):
    """("text", text, ""), ("open", tag, attributes) and ("close", tag, ""), in page order.

    Every character is looked at a fixed number of times.  After the last ">"
    no more tags are looked for, so unclosed ones cost nothing; a "<" that
    starts no markup is text.
    """
    at = start = 0  # text since ``start`` is not handed on yet
    last_tag, last_data = html.rfind(">"), html.rfind("]]>")
    while found := MARKUP.search(html, at):
        at, inner = found.span()
        comment, data, slash, tag = found.groups()
        if comment:
            end = html.find("-->", inner) + 2
            end = end if end > 1 else len(html)  # an unclosed comment hides the rest of the page
        elif at > last_tag:
            break
        elif data and at < last_data:
            end = html.find("]]>", inner) + 2
        else:
            end = _tag_end(html, inner) if tag else html.find(">", inner)
        if end < 0:
            at = inner
            continue
        yield "text", unescape(html[start:at]), ""
        at = start = end + 1
        if data and html[end - 2:end] == "]]":
            yield "text", html[inner:end - 2], ""
        elif tag:
            tag = tag.lower()
            yield "close" if slash else "open", tag, html[inner:end]
            if tag in RAW and not slash:
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = start = closing.end() if closing else len(html)
    yield "text", unescape(html[start:]), ""


def parse(html: str) -> Element:
    """Element tree of a page; unclosed and stray tags are mended as browsers do in simple cases."""
    root = node = Element("html", None)
    opened: Counter = Counter()

    def leave(to: Element) -> Element:
        """Close elements up to, but not including, ``to``."""
        up = node
        while up is not to:
            opened[up.tag] -= 1
            up = up.parent
        return to

    for kind, tag, attributes in _tokens(html):
        if kind == "text":
            if tag:
                node.parts.append(tag)
            continue
        if kind == "close":
            up = node if opened[tag] > 0 else None
            while up is not None and up.tag != tag:
                # a closing inline tag does not reach beyond its block
                up = None if tag in INLINE | {"p"} and up.tag not in INLINE | {"p"} else up.parent
            if up is not None and up.parent is not None:
                node = leave(up.parent)
            continue
        if tag in ("html", "body"):
            continue
        if tag in VOID:
            node.parts.append(" " if tag in ("br", "hr") else "")
            continue
        if tag not in INLINE:
            up = node
            while up.tag in INLINE:
                up = up.parent
            if up.tag == "p":
                node = leave(up.parent)
            ends = {t for t in ENDS.get(tag, ()) if opened[t] > 0}
            up = node
            while ends and up is not None and up.tag not in ("ul", "ol", "dl", "table", "select"):
                if up.tag in ends:
                    node = leave(up.parent)
                up = up.parent
        child = Element(tag, node, *_surrounds(tag, attributes))
        node.parts.append(child)
        if tag not in RAW and child.depth < MOST_DEPTH:
            node = child
            opened[tag] += 1
    return root


def _set_marked_apart(root: Element) -> None:
    """Set marked elements apart, except those that wrap nearly all of the page's text.

    The largest ones are opened until enough text is outside of the others;
    marked elements inside an opened one are judged on their own.
    """
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in node.parts if isinstance(p, Element) and not p.apart]
    sizes: dict[int, int] = {}
    for node in reversed(order):
        sizes[id(node)] = 0 if node.tag == "a" else sum(
            len(p.strip()) if isinstance(p, str) else sizes.get(id(p), 0) for p in node.parts)
    enough = min(LEAST_CHARS, LEAST_SHARE * sizes[id(root)])
    outside, closed, open_ = 0, [], [(root, False)]
    while open_:
        node, linked = open_.pop()
        linked = linked or node.tag == "a"
        for part in node.parts:
            if isinstance(part, str):
                outside += 0 if linked else len(part.strip())
            elif part.marked:
                heappush(closed, (-sizes.get(id(part), 0), id(part), part, linked))
            elif not part.apart:
                open_.append((part, linked))
        if not open_ and outside < enough and closed:
            open_.append(heappop(closed)[2:])
    for _, _, node, _ in closed:
        node.apart = True


def _measure(root: Element) -> list[Element]:
    """Set text sizes, link sizes and scores; returns the elements that may hold the article."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [p for p in node.parts if isinstance(p, Element) and not p.apart and p.tag != "header"]
    for node in reversed(order):
        own = [p for p in node.parts if isinstance(p, str)]
        inner = [p for p in node.parts if isinstance(p, Element) and not p.apart and p.size]
        node.size = sum(len(t.strip()) for t in own) + sum(p.size for p in inner)
        node.linked = node.size if node.tag == "a" else sum(p.linked for p in inner)
        if node.tag in PARAGRAPHS:
            direct = own + [t for p in inner if p.tag in INLINE for t in p.parts if isinstance(t, str)]
            size = sum(len(t.strip()) for t in direct)
            if size >= 25:
                points = 1 + sum(t.count(",") for t in direct) + min(size / 100, 3)
                up, share = node if node.tag != "p" else node.parent, 1.0
                while up is not None and share > 1e-6:
                    up.score += points * share
                    up, share = up.parent, share / 2
    return [n for n in order if n.tag not in INLINE | {"p"}]


def _text(node: Element, inside: bool, out: list[str]) -> None:
    """Append the words of a subtree in page order, blocks set apart by a space."""
    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.apart and (inside or part.tag != "header"):
            if part.tag not in INLINE:
                out.append(" ")
                stack.append(" ")
            stack.extend(reversed(part.parts))


def main_text(html: str) -> str:
    """The article of a page in one line; empty if there is none."""
    root = parse(html)
    _set_marked_apart(root)
    holders = _measure(root)
    if not root.size:
        return ""

    def links(node: Element) -> float:
        return node.linked / max(node.size, 1)

    best = max(holders, key=lambda n: (n.score * (1 - links(n)), n.tag in ("article", "main"), n.size))
    article = best
    while article is not None and article.tag not in ("article", "main"):
        article = article.parent
    out: list[str] = []
    if article is None:
        _text(best, False, out)
    else:
        # A story may be split over several articles beside each other.
        for part in article.parent.parts if article.tag == "article" else [article]:
            if part is article or isinstance(part, Element) and part.tag == "article" and not part.apart \
                    and links(part) < MOST_LINKS and part.score >= LEAST_SIBLING * article.score:
                _text(part, True, out)
    # Without an article element, neighbours on every level up to the page itself stay too.
    before: list[list[str]] = []
    while article is None and best.parent is not None:
        sides: tuple[list[str], list[str]] = [" "], [" "]
        side = 0
        for part in best.parent.parts:
            if part is best:
                side = 1
            elif isinstance(part, str):
                sides[side].append(part)
            elif not part.apart and part.tag != "header" and links(part) < MOST_LINKS:
                _text(part, False, sides[side])
        before.append(sides[0])
        out += sides[1]
        best = best.parent
    return " ".join("".join([t for texts in reversed(before) for t in texts] + out).split())


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page, from its whole html.

    A null or empty page and one without an article have an empty text;
    repeated rows stay; other columns are ignored; an empty table gives an
    empty result.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([main_text(h.as_py()) for h in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts],
                                                 names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInArrow(run, "page_id long, url string, text string"))
