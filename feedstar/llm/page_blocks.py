"""The block structure of an HTML page.

A page becomes a small tree of block elements and a list of text runs in page
order, each belonging to a block.  Inline tags only pass their text on.  Equal
siblings, such as the paragraphs of an article, share one node, so the tree
shows a page's layout rather than its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S,
)
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SPACE = re.compile(r"[ \t\n\r\x0b\x0c]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font html head i img input ins kbd label link mark meta "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    # Formulas.
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
UNSEEN = frozenset("annotation annotation-xml iframe noembed noframes noscript script style template textarea title".split())
# Inline tags that hold no text.
_EMPTY = frozenset("br img input link meta wbr".split())
_VOID = frozenset("area base col embed hr param source track".split())
# An opening tag ends these open elements when one of them is innermost.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# What these are called depends on the page, and not on what they are for.
_NAMELESS = frozenset("blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
_PAGE_NUMBER = re.compile(r"[0-9]{3}")
# Blocks nested more deeply stand side by side at this depth.
DEEPEST = 60
ARTICLE = frozenset(["article", "main"])
_LEFT_OUT_TAGS = frozenset("aside button datalist dialog fieldset footer form menu nav object select svg".split())
_ADVERTS = frozenset("ad ads adsbygoogle advert advertisement advertising sponsor sponsored".split())
_NEVER_CONTENT = _ADVERTS | frozenset(
    "breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead nav navbar navigation sidebar".split()
)
# Inside an article these can also name a part of it.
_SELDOM_CONTENT = frozenset(
    "banner menu newsletter notice notification popup promo related respond search share sharing social subscribe toolbar widget".split()
)
# These say where a block stands and not what it is.
_PLACES = frozenset(
    "area bar block bottom box container content global group header inner item items left links list main outer page panel post "
    "primary right row secondary section site slot top unit wrap wrapper".split()
)


@dataclass(eq=False)
class Block:
    """A block element, named by its tag and by what its class, id and role say on every page."""

    name: str
    children: list[Block] = field(default_factory=list)


@dataclass
class Page:
    root: Block
    # (block, text, characters of the text inside links)
    runs: list[tuple[Block, str, int]]

    def shape(self) -> tuple:
        """The names in the tree; pages of one shape align with a template in the same way."""

        def of(block: Block) -> tuple:
            return (block.name, *map(of, block.children))

        return of(self.root)


def _named(names: str, words: frozenset[str]) -> bool:
    """Whether a whole name is one of the words, alone or with places: ``top-ad`` is an ad, ``share-price`` no share button."""
    parts = [set(re.split("[_-]+", name)) - _PLACES for name in names.split()]
    return any(p and p <= words for p in parts)


def left_out(name: str, in_article: bool, repeats: bool = True) -> bool:
    """Whether a block's tag, class, id or role says that it is not content.

    Names that can also mean a part of an article only count there if the block ``repeats`` on the host's pages.
    """
    tag, _, names = name.partition(" ")
    if tag in _LEFT_OUT_TAGS or (tag == "header" and not in_article):
        return True
    if not names or tag in ARTICLE or tag == "body":
        return False
    return _named(names, _NEVER_CONTENT | _SELDOM_CONTENT if repeats or not in_article else _NEVER_CONTENT)


def _label(tag: str, attributes: str) -> str:
    """The block's name without parts that belong to one page, such as the number in ``post-123``."""
    if tag in ("article", "body", "main"):
        return tag
    names: list[str] = []
    for kind, value in _NAMES.findall(attributes):
        words = value.strip("\"'").lower().split()
        if kind.lower() != "id":
            names += [w for w in words if not _PAGE_NUMBER.search(w)]
        elif tag not in _NAMELESS:
            names += ["-".join(parts) for w in words if (parts := [p for p in re.split("[_-]+", w) if p.isalpha()])]
    return " ".join([tag, *sorted(names)])


def _is_advert(attributes: str) -> bool:
    return any(_named(value.strip("\"'").lower(), _ADVERTS) for _, value in _NAMES.findall(attributes))


def _holds(around: Block, label: str) -> bool:
    """Whether a very deep block belongs to the one around it: all of a menu does, and what is content in an article."""
    return left_out(around.name, True) or (around.name in ARTICLE and not left_out(label, True))


def parse_page(html: str) -> Page:
    """Parse a page as far as its text and layout need."""
    root = Block("")
    stack: list[tuple[str, Block]] = [("", root)]
    runs: list[tuple[Block, str, int]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    # An inline advert: its tag, how many of these are open, and how deep the block around it is.
    advert, n_open, depth = "", 0, 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(pieces)).strip(" ")
        if text:
            runs.append((stack[-1][1], text, linked))
        pieces.clear()
        linked = 0

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if advert and len(stack) < depth:
            advert = ""
        if text and not advert:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) * in_link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = bool(tag[1] or tag[4]), tag[3] or tag[6] or ""
        if not name:
            continue
        if name in UNSEEN:
            if not closing:
                end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif name in INLINE:
            if name == advert:
                n_open += -1 if closing else 1
                advert = advert if n_open else ""
            elif not advert and not closing and name not in _EMPTY and _is_advert(attributes):
                advert, n_open, depth = name, 1, len(stack)
            in_link = not closing if name == "a" else in_link
            if name == "br":
                pieces.append(" ")
        elif closing:
            flush()
            in_link = False
            open_ = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if open_:
                del stack[open_:]
        else:
            flush()
            in_link = False
            while stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(name, ()):
                stack.pop()
            if name in _VOID:
                continue
            label, parent = _label(name, attributes), stack[-1][1]
            if len(stack) > DEEPEST and _holds(parent, label):
                block = parent
            else:
                parent = stack[min(len(stack), DEEPEST) - 1][1]
                block = next((c for c in parent.children if c.name == label), None)
                if block is None:
                    block = Block(label)
                    parent.children.append(block)
            stack.append((name, block))
    flush()
    return Page(root, runs)
