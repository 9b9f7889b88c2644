"""The main text of web pages, found by scoring the tree of each page.

Blocks of text give points for their length and commas, fewer the more of them
is link text. The points go up the tree: all to the element around a block, half
to the next, and so on. The element with most points is the best container; its
siblings stay with it unless they are mostly links, and so does an article around it.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from connwatch.llm.tables import with_computed

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title textarea select option iframe object svg math canvas audio video".split())
RAW = frozenset("script style textarea title iframe noscript".split())
# Parts of a page around its article.
FRAME = frozenset("nav footer aside button menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup td th time tt u var".split())
# Words in class or id that mark parts which aren't article text.
COMMENTS = frozenset("comment comments reply replies respond disqus".split())
ASIDE = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice notices alert popup modal overlay newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs pagination pager footer masthead toolbar share sharing social related recommended widget".split())
# Words that say nothing about what a part is; with any other word, a class such as social-history may name a topic.
PLAIN = frozenset("area bar block box button buttons container content inner item items left links list outer panel right section unit wrap"
                  " wrapper".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
ARTICLE = frozenset(("article", "main"))
# With this share of the page's points, a form or a part marked by its class is no side part; notices and comments can outweigh a short article.
MOST, NEARLY_ALL = 0.5, 0.95
OWN_END = frozenset("li dt dd tr td th option p".split())  # ended by the next one of their kind
CLOSES_P = re.compile(r"(?!p$)(address|article|aside|blockquote|center|details|dialog|dir|div|dl|fieldset|fig\w+|footer|form"
                      r"|h\d|header|hr|main|menu|nav|ol|pre|section|table|ul)$")


class Element:
    """An element of the page: its blocks of text, the points it has, and whether it can be article text.

    ``weak`` is the share of the page's points below which it is a side part; if
    ``unsure``, it is one only if it is mostly links.
    """

    __slots__ = ("name", "parent", "children", "skip", "weak", "unsure", "points", "held", "letters", "linked", "within")

    def __init__(self, name: str, parent: Element | None, skip: bool = False, weak: float = 0.0, unsure: bool = False):
        self.name, self.parent, self.skip, self.weak, self.unsure = name, parent, skip, weak, unsure
        self.children: list[Element | str] = []
        self.points = self.held = 0.0
        self.letters = self.linked = 0
        self.within = parent is not None and (parent.within or parent.name in ARTICLE)

    @property
    def mostly_links(self) -> bool:
        return 2 * self.linked > self.letters


def _marks(name: str, attributes: str, within: bool) -> tuple[bool, float, bool]:
    """Whether an element is left out for its name, role or state, then ``weak`` and ``unsure`` for its class or as a form."""
    if name in HIDDEN or name in FRAME or name == "header" and not within:
        return True, 0.0, False
    if not attributes.strip(" /\n\t\r"):
        return False, MOST if name == "form" else 0.0, False
    values = {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("role", "").lower() in ROLES or re.search(
            r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", ""), re.I):
        return True, 0.0, False
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{values.get('class', '')} {values.get('id', '')}").lower()
    # A class such as has-sidebar tells what else is there.
    words = set(re.split(r"[^a-z]+", re.sub(r"\b(?:has|with|without|no)[-_ ]+[a-z]+", "", names)))
    if name in ARTICLE or name in ("html", "body"):
        return bool(name == "article" and words & COMMENTS), 0.0, False
    page_header = "header" in words and not within and not words & {"article", "content", "entry", "post"}
    if page_header or words & ASIDE:
        # In an article, a class tells a side part if it says nothing else.
        plainly = any(part & ASIDE and part <= ASIDE | PLAIN for part in (set(re.split(r"[^a-z]+", x)) - {""} for x in names.split()))
        return False, NEARLY_ALL, within and not plainly
    return False, MOST if name == "form" else 0.0, False


def _tree(html: str) -> Element:
    """The page's elements, each with its blocks of text in order; unclosed ones end with what is around them."""
    root = here = Element("html", None)
    text: list[str] = []
    linked = link = place = 0

    def end_block() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            here.children.append(block)
            points = (1 + len(block) / 100 + block.count(",") + block.count("،") + block.count("，")) * max(0.0, 1 - linked / len(block))
            here.held += points
            here.letters += len(block)
            here.linked += min(linked, len(block))
            share, above = 1.0, here if here.name in ("div", "section", "body", "html", *ARTICLE) else here.parent or here
            while above is not None and share > 0.1:
                above.points += points * share
                above, share = above.parent, share / 2
        linked = 0

    while token := _TOKEN.search(html, place):
        if place < token.start():
            piece = unescape(html[place:token.start()])
            text.append(piece)
            linked += len(piece) if link else 0
        place = token.end()
        name = (token[2] or "").lower()
        if not name or not token[4]:
            continue  # a comment or declaration, or a tag that the end of the page cuts off
        if name in RAW and not token[1]:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, place)
            place = close.start() if close else len(html)
            html_end = html.find(">", place)
            place = html_end + 1 if close and html_end >= 0 else len(html)
            continue
        if name == "br" or name in ("td", "th"):
            text.append(" ")
        if name == "a":
            link = 0 if token[1] else 1
        if name in VOID and name != "hr":
            continue
        if name in INLINE:
            hides = not token[1] and token[3].strip() and any(_marks(name, token[3], here.within))
            if not hides and not (token[1] and here.name == name):
                continue
        end_block()
        if token[1]:
            above = here
            while above is not None and above.name != name:
                above = above.parent
            if above is not None and above.parent is not None:
                here = above.parent
            continue
        if name in OWN_END or CLOSES_P.match(name):
            ended = name if name in OWN_END else "p"
            above = here
            while above.parent is not None and above.name in (*OWN_END, *INLINE) and above.name != ended:
                above = above.parent
            if above.name == ended and above.parent is not None:
                here = above.parent
        if name in ("html", "body", "hr"):
            continue
        skip, weak, unsure = _marks(name, token[3], here.within or here.name in ARTICLE)
        if name in ARTICLE and not skip:
            above = here
            while above is not None:  # what holds an article is no side part, whatever its class says
                above.weak, above = 0.0, above.parent
        child = Element(name, here, skip, weak, unsure)
        here.children.append(child)
        here = child
    text.append(unescape(html[place:]))
    end_block()
    _keep_large_parts(root)
    return root


def _keep_large_parts(root: Element) -> None:
    """Sum up what each element holds, and take those that hold most of the page for no side parts."""
    order = [root]
    for node in order:
        order.extend(x for x in node.children if isinstance(x, Element) and not x.skip)
    for node in reversed(order[1:]):
        node.parent.held += node.held
        node.parent.letters += node.letters
        node.parent.linked += node.linked
    for node in order:
        if node.weak and (node.held >= node.weak * root.held > 0 or node.unsure and not node.mostly_links):
            node.weak = 0.0


def _blocks(element: Element, found: list[str]) -> list[str]:
    """All blocks under an element in page order, side parts left out."""
    stack: list[Element | str] = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            found.append(node)
        elif not (node.skip or node.weak):
            stack.extend(reversed(node.children))
    return found


def main_text(html: str | None) -> str:
    """The article's blocks of text, joined by an empty line; empty if the page has none."""
    if not html:
        return ""
    root = _tree(html)
    best, stack = root, [root]
    while stack:
        node = stack.pop()
        if node.points > best.points and node is not root or best is root and node.name in ARTICLE:
            best = node
        stack.extend(x for x in node.children if isinstance(x, Element) and not (x.skip or x.weak))
    above = best
    while above is not None:
        if above.name in ARTICLE and (above.name == "article" or best.name != "article"):
            best = above
        above = above.parent
    if best.name == "main" or best.parent is None:
        return "\n\n".join(_blocks(best, []))
    found: list[str] = []
    for node in best.parent.children:
        if isinstance(node, str):
            found.append(node)
        elif node is best or node.points >= 0.2 * best.points or best.name != "article" and not node.mostly_links or re.match(r"p$|h\d$|header$|hgroup$|article$|pre$|blockquote$|[uod]l$|table$|figure$", node.name):
            _blocks(node, found)
    return "\n\n".join(found)


def _texts(pages: pa.Array) -> list[pa.Array]:
    texts = [main_text(html) for html in pages.to_pylist()]
    return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, and the ``text`` of each row's whole ``html`` with its length in code points, ``n_chars``.

    A null or empty page, or one without article text, has an empty text.
    """
    return with_computed(pages, "html", _texts, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())],
                         ["page_id", "url"])
