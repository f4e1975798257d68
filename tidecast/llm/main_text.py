"""The main text of web pages, found by composite text density.

Every element gets a density: characters for each tag in it, lowered for text inside links. The densities
of an element's children add up to its sum; the element with the largest sum holds the core of the article.
The lowest density on the way from there up to the body is what other elements need to belong to it: beside
that way, link menus below it are left out, and so are other articles.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
CHROME = frozenset("head title script style noscript template nav aside footer form button select textarea "
                   "iframe svg canvas object dialog menu".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Open elements that a start tag closes.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 "
                           "h5 h6 header hr main menu nav ol p pre section table ul".split())
# Words in class, id or role that mark what surrounds an article.
CHROME_NAMES = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
                         "comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr "
                         "masthead menu modal nav navbar navigation newsletter notice overlay pagination popup promo "
                         "promoted promotion related replies responses search share sharing sidebar signup social "
                         "sponsor sponsored subscribe toolbar widget".split())
# Those that also tell comments from an article's own sections, whose ids are often made from their headings.
COMMENT_NAMES = frozenset("comment comments disqus".split())
HEADED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
NAME_PARTS = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    __slots__ = ("tag", "parent", "children", "chrome", "named", "size", "holds", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, chrome: bool, named: bool = False):
        self.tag, self.parent, self.chrome, self.named = tag, parent, chrome, named
        self.size, self.holds = 0, False
        self.children: list[Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def _is_chrome(tag: str, attributes: list[tuple[str, str | None]], parent: Node) -> bool:
    if tag in CHROME or tag == "header" and not _inside(parent, ("article", "main")):
        return True
    if tag in ("html", "body", "article", "main") and not any(v and "comment" in v for _, v in attributes):
        return False
    for name, value in attributes:
        if name in ("hidden", "aria-hidden") and value != "false":
            return True
        if name == "role" and _has_chrome_name(value):
            return True
    return False


def _has_chrome_name(value: str | None, names: frozenset[str] = CHROME_NAMES) -> bool:
    return bool(value) and not names.isdisjoint(NAME_PARTS.findall(CAMEL.sub(" ", value).lower()))


def _is_named(tag: str, attributes: list[tuple[str, str | None]], parent: Node) -> bool:
    """Whether class or id suggest page furniture; of articles and what ids call their sections, only comments are."""
    if tag in ("html", "body", "main") or tag == "article" and not any(v and "comment" in v for _, v in attributes):
        return False
    own = tag in HEADED and _inside(parent, ("article", "main"))
    return any(name == "class" and _has_chrome_name(value)
               or name == "id" and _has_chrome_name(value, COMMENT_NAMES if own else CHROME_NAMES) for name, value in attributes)


def _inside(node: Node | None, tags: tuple[str, ...]) -> bool:
    while node:
        if node.tag in tags:
            return True
        node = node.parent
    return False


class _Tree(HTMLParser):
    """Builds the tree of elements; forgives missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html", None, False)

    def _close(self, tags: set[str] | frozenset[str], stop: frozenset[str]) -> None:
        node = self.here
        while node.parent and node.tag not in stop:
            if node.tag in tags:
                self.here = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, frozenset({"article", "section", "div", "td", "li", "blockquote", "main", "body"}))
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], frozenset({"ul", "ol", "dl", "table", "select", "article", "main"}))
        if tag == "body":
            while self.here.parent:
                self.here = self.here.parent
        node = Node(tag, self.here, self.here.chrome or _is_chrome(tag, attributes, self.here), _is_named(tag, attributes, self.here))
        self.here.children.append(node)
        if tag not in VOID:
            self.here = node

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        node = self.here
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        if not self.here.chrome:
            self.here.children.append(data)


def _ordered(root: Node) -> list[Node]:
    """Elements of the page that can hold article text, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if not node.chrome:
            found.append(node)
            waiting += [c for c in node.children if isinstance(c, Node)]
    return found


def _set_apart(root: Node) -> None:
    """Mark elements as page furniture by their names, but for those that wrap the article.

    Names such as "has-sidebar" also stand on wrappers: an element with an article or main element in it, or
    with most of the page's text, is left to the densities. Articles inside an article are no reason to stay,
    nor is much text beside the page's article.
    """
    nodes = _ordered(root)
    if not any(node.named for node in nodes):
        return
    for node in reversed(nodes):
        node.size += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.parent:
            node.parent.size += node.size
            node.parent.holds |= node.holds or node.tag in ("article", "main") and not node.named
    for node in nodes:
        if node.named:
            wraps = node.holds and not _inside(node, ("article",))
            most = 2 * node.size > root.size and (not root.holds or _inside(node.parent, ("article", "main")))
            node.chrome = not (wraps or most)


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + 1
            node.parent.link_tags += node.link_tags
    page = nodes[0]
    share = page.link_chars / max(page.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * node.link_chars / plain + share * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * max(math.log(ratio), 0.0) / math.log(base + math.e - 1)
        if node.parent:
            node.parent.total += node.density


def _blocks(node: Node) -> list[str]:
    """Text blocks below ``node`` in page order, white space inside them made single spaces."""
    blocks: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif not item.chrome:
            edge = [] if item.tag in INLINE else [None]
            waiting += [*edge, *reversed(item.children), *edge]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def _is_menu(node: Node, needed: float) -> bool:
    """Whether an element below the threshold consists mainly of several links."""
    return node.density < needed and node.link_tags > 1 and 2 * node.link_chars > node.chars


def _plain(node: Node) -> int:
    return node.chars - node.link_chars


def _articles(path: list[Node], needed: float) -> Node | None:
    """The article or main element on the path from the core to the body, without what does not belong to it.

    Articles that hold less than half of their main element are teasers beside its text. Otherwise neighbouring
    articles belong together, if they are as dense as the way to the core.
    """
    article = next((n for n in reversed(path) if n.tag == "article"), None)
    main = next((n for n in path if n.tag == "main"), None)
    if main and not _inside(main.parent, ("article",)):
        inside = [n for n in _ordered(main) if n.tag == "article" and not _inside(n.parent, ("article",))]
        if 2 * sum(map(_plain, inside)) < _plain(main):
            for teaser in inside:
                teaser.chrome = True
            return main
    if not article:
        return main
    kept = Node("div", None, False)
    kept.children = [c for c in article.parent.children if c is article or isinstance(c, Node) and c.tag == "article"
                     and not c.chrome and c.chars and c.density >= needed] if article.parent else [article]
    return kept


def main_text(html: str) -> str:
    """The article of a page: its text blocks joined by an empty line; empty if the page has none."""
    tree = _Tree()
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and html[last + 1:last + 2].strip(" \t\n0123456789"):
        html = html[:last]  # the page breaks off inside a tag
    tree.feed(html)
    tree.close()
    _set_apart(tree.root)
    nodes = _ordered(tree.root)
    _measure(nodes)
    core = max(nodes, key=lambda n: n.total)
    if not core.chars:
        return ""
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    body = [n for n in path if n.tag != "html"] or path
    needed = min(n.density for n in body)
    if article := _articles(path, needed):
        return "\n\n".join(_blocks(article))
    for node in body:
        for child in node.children:
            if isinstance(child, Node) and child not in body and child.tag not in INLINE and _is_menu(child, needed):
                child.chrome = True
    # The core's outermost container, with those of its neighbours that are as dense as the way to it.
    top = body[-1]
    kept = Node("div", None, False)
    kept.children = [c for c in top.children if isinstance(c, str) or c.tag in INLINE or c in body
                     or c.density >= needed or not c.link_chars]
    return "\n\n".join(_blocks(kept))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, the main text of its whole HTML and that text's length in characters.

    Missing, empty and text-free pages give an empty text. Repeated rows are read one by one; other
    columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")
