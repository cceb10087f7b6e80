"""Parse possibly malformed HTML into text blocks and their root-to-leaf tag paths."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

# Elements that start a new block. All others, including unknown elements, are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section select summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text.
NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg canvas object video audio".split()

# Implied end tags: maps a start tag to (sibling tags it closes, ancestor tags that bound the search).
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_LINK_BLOCK_SHARE = 0.7

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<unshown>{"|".join(NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """A group of elements with the same sequence of tags and ``labels`` (class, id and role) from the root.

    Unlabeled elements that may be layout regions are distinguished by ``place``, their 1-based position.
    """

    parent: "TagPath | None" = field(repr=False)
    tag: str
    labels: str
    place: int = 0
    elements: int = 0

    @property
    def hidden(self) -> bool:
        """Whether the elements are marked as hidden."""
        return "hidden" in self.labels.split()


@dataclass
class Block:
    """Text between two block boundaries, with character references decoded and whitespace collapsed.

    If a block is mostly link text, its path ends in ``a``.
    """

    path: TagPath
    text: str
    linked_chars: int


def read_blocks(
    page: str, needs_own_path: Callable[[str], bool] = lambda _: False
) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths (parents first) and its non-empty blocks in document order.

    An inline element gets its own path if it is hidden or ``needs_own_path`` returns true for its labels.
    """
    parser, position = _BlockParser(needs_own_path), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _BlockParser:
    def __init__(self, needs_own_path: Callable[[str], bool]) -> None:
        self.sets_apart = needs_own_path
        self.path = TagPath(None, "body", "", elements=1)
        self.paths: dict[tuple, TagPath] = {(): self.path}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.depths: Counter[str] = Counter()
        self.places: Counter[TagPath] = Counter()
        self.in_link, self.linked_chars = False, 0

    def add_text(self, raw: str) -> None:
        text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw))
        self.parts.append(text)
        if self.in_link:
            self.linked_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                path = (
                    self._child("a", "")
                    if self.linked_chars >= _LINK_BLOCK_SHARE * len(text)
                    else self.path
                )
                self.blocks.append(Block(path, text, self.linked_chars))
            self.parts, self.linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self.parts.append(" " if tag in ("br", "hr") else "")
        elif tag in BLOCK_TAGS:
            self.close("p")
            self._close_sibling(tag)
            self._enter(tag, _extract_labels(attributes))
        elif tag not in _DOCUMENT_TAGS:
            labels = _extract_labels(attributes)
            if (
                self.depths[tag]
                or labels
                and ("hidden" in labels.split() or self.sets_apart(labels))
            ):
                self._enter(tag, labels)
            if tag == "a":
                self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.depths[tag]:
            self.end_block()
            self.in_link &= tag not in _SIBLINGS and tag not in (
                "nav",
                "ul",
            )  # end any unclosed link in a menu
            while self._leave() != tag:
                pass

    def _close_sibling(self, tag: str) -> None:
        siblings, scope_tags = _SIBLINGS.get(tag, ((), ()))
        if any(self.depths[sibling] for sibling in siblings):
            path = self.path
            while path.tag not in siblings and path.tag not in scope_tags:
                path = path.parent
            if path.tag in siblings:
                self.close(path.tag)

    def _enter(self, tag: str, labels: str) -> None:
        self.end_block()
        self.path = self._child(tag, labels, 0 if labels else self._place(tag))
        self.path.elements += 1
        self.depths[tag] += 1

    def _place(self, tag: str) -> int:
        """Return the column number of a ``td``, the position of a ``div`` in the top two levels, or 0 otherwise."""
        is_top_level = (
            self.path.parent is None
            or self.path.parent.parent is None
            and self.path.tag == "div"
        )
        if tag == "tr":
            self.places[self._child(tag, "")] = 0
        if tag != "td" and not (tag == "div" and is_top_level):
            return 0
        self.places[self.path] += 1
        return self.places[self.path]

    def _child(self, tag: str, labels: str, position: int = 0) -> TagPath:
        key = (self.path, tag, labels, position)
        if key not in self.paths:
            self.paths[key] = TagPath(*key)
        return self.paths[key]

    def _leave(self) -> str:
        tag, self.path = self.path.tag, self.path.parent
        self.depths[tag] -= 1
        return tag


@lru_cache(maxsize=4096)
def _extract_labels(attributes: str) -> str:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = [values.get(name, "") for name in ("class", "id", "role")]
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    ):
        labels.append("hidden")
    return " ".join(" ".join(labels).split())
