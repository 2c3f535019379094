"""A lenient HTML parser that splits a page into text blocks and the element subtrees that contain them."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags, grouped by their role in text extraction.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer header form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div ul ol dl table thead tbody tfoot figure fieldset details summary address "
    "center hgroup hr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "template svg canvas object video audio button select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer contentinfo copyright sidebar complementary widget related share "
    "social newsletter subscribe notice cookie cookies consent popup modal dialog comment comments replies".split()
)


@dataclass(slots=True)
class Element:
    """A subtree spanning the blocks from ``first`` to ``end`` (exclusive). ``digest`` hashes its tags and text."""

    tag: str
    first: int
    end: int = 0
    digest: int = 0
    is_furniture: bool = False
    is_unread: bool = False
    in_article: bool = False
    in_main: bool = False
    has_title: bool = False
    has_main: bool = False
    content: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    text: str
    parent: Element
    is_links: bool


class Outline:
    """A parsed page: its text ``blocks`` in document order and its non-empty ``elements`` in post-order."""

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        position = 0
        for match in _MARKUP.finditer(page):
            self._read(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end_tag(match["tag"].lower())
            elif match["tag"]:
                self._start_tag(match["tag"].lower(), match["attributes"])
        self._read(page[position:])
        while self._open:
            self._close()

    def _read(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._text.append(html.unescape(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._end_block()
        elif tag == "br":
            self._read(" ")
        elif tag == "a":
            self._in_link = True
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS
        ):
            return
        parent, (names, is_hidden) = self._open[-1], _describe(raw_attributes)
        names.add(tag)
        # A header inside an article holds its title, so it is not boilerplate. A nested article is a user comment.
        markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
        is_boilerplate = (
            bool(markers - {"header"}) or tag == "article"
            if parent.in_article
            else bool(markers)
        )
        is_ignored = (
            parent.is_unread
            or is_hidden
            or tag in _IGNORED_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        if is_ignored or tag in _BLOCK_TAGS:
            element = Element(
                tag, len(self.blocks), is_furniture=is_boilerplate, is_unread=is_ignored
            )
            element.has_title, element.has_main = (
                tag == "h1",
                tag == "main" or "role=main" in names,
            )
            element.in_article = parent.in_article or tag == "article"
            element.in_main = parent.in_main or element.has_main
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close()

    def _end_block(self) -> None:
        if self._text and not self._open[-1].is_unread:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(text, self._open[-1], 2 * self._link_chars > len(text))
                )
                self._open[-1].content.append(text)
            self._text, self._link_chars = [], 0

    def _close(self) -> None:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._in_link = False
        element.end = len(self.blocks)
        if self._open and element.content:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.content]).encode()
                )
                >> 1
            )
            parent = self._open[-1]
            parent.content.append(str(element.digest))
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main
            self.elements.append(element)


def _describe(raw_attributes: str) -> tuple[set[str], bool]:
    """Parse a start tag's attributes and return its class, id and role keywords and whether it is hidden."""
    if not raw_attributes:
        return set(), False
    attributes = {
        name: "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    names = set(
        re.findall(
            "[a-z]+",
            " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
        )
    )
    names.add(f"role={attributes.get('role')}")
    return names, "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
