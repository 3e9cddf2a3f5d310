"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and its commas. It passes them to its parent and, at
half the weight, to its grandparent; a container's points are discounted by the share of its text
that stands in links. The container with the most points is the article; siblings that score well
or read like prose join it. Menus, forms, notices, adverts, comments and the like are cut before.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import use_small_batches

# Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
# Elements that are never part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
          "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"} | ASIDE
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An open element of these kinds ends where one of the named elements starts, up to the given containers.
ENDS = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
# Class names and ids of what surrounds an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
    r"site-header|page-header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Names that only say what stands next to or inside an element.
STATE = re.compile(r"(?:has|with|without|no|show|hide|is)[_-]", re.I)
# A quote opens a value only right after an equals sign. A tag without an end takes the rest of the page.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
                   |<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>
                   |<(?=/?[a-zA-Z]).*\Z""", re.S | re.X)
DEPTH = 200  # elements nested deeper than this become siblings
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None = None
    cut: bool = False
    depth: int = 0
    children: list[Node | str] = field(default_factory=list)
    points: float = 0.0
    chars: int = 0       # of text below
    link_chars: int = 0


def parse(page: str) -> Node:
    """The page as a tree. Unclosed elements end with their parents; a tag cut off by the page's end is
    no text."""
    root = node = Node("#root")
    at, end = 0, len(page)
    while at < end:
        m = TOKEN.search(page, at)
        if m is None:
            node.children.append(page[at:])
            break
        if m.start() > at:
            node.children.append(page[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            up = node
            while up is not root and up.tag != tag:
                if up.tag in BLOCKS and tag not in BLOCKS:
                    up = root  # an inline end tag closes nothing beyond its block
                else:
                    up = up.parent
            if up is not root:
                node = up.parent
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        node = _open_parent(node, tag)
        names = " ".join(x for found in NAMED.findall(m[3]) for x in found).split() if m[3] else []
        around = tag not in ("html", "body", "article", "main") and any(
            AROUND.search(name) and not STATE.match(name) for name in names)
        child = Node(tag, node, tag in ASIDE or around or bool(m[3] and HIDDEN.search(m[3])), node.depth + 1)
        child.cut |= tag == "header" and not _inside(node, ("article", "main"))
        node.children.append(child)
        if tag not in VOID and not m[3].endswith("/") and node.depth < DEPTH:
            node = child
    return root


def _open_parent(node: Node, tag: str) -> Node:
    """The element that a start tag belongs to, after it has ended what it implicitly ends."""
    up = node
    while up.parent is not None:
        if tag in ENDS.get(up.tag, ()):
            return up.parent
        if up.tag in BLOCKS:
            return node
        up = up.parent
    return node


def _inside(node: Node | None, tags: tuple[str, ...]) -> bool:
    while node is not None:
        if node.tag in tags:
            return True
        node = node.parent
    return False


def _in_order(root: Node) -> list[Node]:
    """All elements that are not cut, parents first."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += [c for c in reversed(node.children) if isinstance(c, Node) and not c.cut]
    return out


def blocks_of(node: Node) -> list[str]:
    """The texts of the blocks below a node, in page order, white space folded."""
    out: list[str] = []
    run: list[str] = []

    def flush() -> None:
        if run and (text := SPACE.sub(" ", html.unescape("".join(run))).strip()):
            out.append(text)
        run.clear()

    todo: list[Node | str | None] = [node]
    while todo:
        item = todo.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            run.append(item)
        elif not item.cut:
            if item.tag in BLOCKS:
                flush()
                todo.append(None)
            elif item.tag == "br":
                run.append(" ")
            todo += reversed(item.children)
    flush()
    return out


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by blank lines, empty if there is none."""
    nodes = _in_order(parse(page or ""))
    for node in reversed(nodes):
        own = sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace())
        below = [c for c in node.children if isinstance(c, Node) and not c.cut]
        node.chars = own + sum(c.chars for c in below)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in below)
    if not nodes[0].chars:
        return ""
    for node in nodes:
        direct = sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace())
        if node.tag in ("p", "pre", "td", "blockquote", "li", "dd") or node.tag == "div" and direct > 80:
            if node.chars and node.parent is not None:
                commas = sum(c.count(",") for c in _texts(node))
                points = 1 + commas + min(3, node.chars / 100)
                holder = node.parent
                holder.points += points
                if holder.parent is not None:
                    holder.parent.points += points / 2
    score = {n: n.points * (1 - n.link_chars / n.chars) for n in nodes if n.chars}
    best = max(score, key=lambda n: (score[n], n.tag in ("article", "main")))
    up = best
    while up.parent is not None and up.tag not in ("article", "main"):
        up = up.parent
    if up.parent is not None:
        best = up  # sections of one article stay together
    elif best.parent is None or best.tag in ("html", "body"):
        return "\n\n".join(blocks_of(best))
    kept = [best] if best.parent is None else [
        c for c in best.parent.children if isinstance(c, Node) and (
            c is best or _belongs(c) and (up is not best or score[c] >= max(3.0, 0.2 * score[best])))]
    return "\n\n".join(b for k in kept for b in blocks_of(k))


def _texts(node: Node) -> list[str]:
    return [c for n in _in_order(node) for c in n.children if isinstance(c, str)]


def _belongs(node: Node) -> bool:
    """Whether a sibling of the best container is part of the article: all are, however short, but for
    those that are mostly links."""
    return not node.cut and node.chars > 0 and node.link_chars < 2 / 3 * node.chars


def article_text(page: Column) -> Column:
    """`main_text` of a column of pages; an empty text for null, empty and textless pages."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    return extract(page)


def extract_articles(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """`pages` with the article's text in column `text`; rows and other columns stay as they are."""
    use_small_batches(pages.sparkSession)
    return pages.withColumn(text, article_text(F.col(html_column)))
