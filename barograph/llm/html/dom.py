"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from barograph.llm.html.hints import BOILERPLATE_MASK, is_hidden, infer_roles

TEXT = "#text"
LABEL_ATTRIBUTE = "data-main"

# HTML elements grouped by layout behavior. Any other element is treated as a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IGNORED_TAGS = _VOID_TAGS | _NON_CONTENT_TAGS | {"html", "head", "body"}
_FORM_CONTROL_TAGS = frozenset(("button", "input", "select", "textarea"))
# Open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# No branch can fail once its prefix matches, so even malformed markup is scanned in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A DOM node, stored in document order. Its descendants follow it up to ``end`` (exclusive)."""

    tag: str
    parent: int
    depth: int
    end: int
    labelled_main: bool
    roles: int = 0
    classes: str = ""
    controls: int = 0
    text: str = ""
    inline_tags: int = 0
    link_chars: int = 0
    furniture_chars: int = 0


def parse(page: str) -> list[Node]:
    """Parse any string into nodes, root first. Missing and unmatched end tags are tolerated."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize(page):
        if text:
            builder.add_text(text)
        if is_end_tag and tag not in _BREAK_TAGS:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    return builder.finish()


class _OpenElement(NamedTuple):
    """An open element, the index of its own or enclosing block, and the flags its text inherits."""

    tag: str
    block: int
    link: bool = False
    furniture: bool = False
    hidden: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node("body", 0, 0, 1, False)]
        self._stack = [_OpenElement("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _OpenElement]] = []
        self._inline_tags = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            decoded = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._runs.append((decoded, self._stack[-1]))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            self._nodes[self._stack[-1].block].controls += tag in _FORM_CONTROL_TAGS
        elif tag in _BREAK_TAGS:
            self._end_text()
        else:
            matches = _ATTRIBUTE.findall(raw_attributes)
            attributes = {name.lower(): "".join(value) for name, *value in matches}
            (self._open_inline if tag in _INLINE_TAGS else self._open_block)(
                tag, attributes
            )

    def close(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def finish(self) -> list[Node]:
        while self._stack:
            self._pop()
        return self._nodes

    def _open_inline(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        self._inline_tags += 1
        is_link = parent.link or "href" in attributes
        is_boilerplate = parent.furniture or bool(
            infer_roles(tag, attributes) & BOILERPLATE_MASK
        )
        self._push(
            _OpenElement(
                tag,
                parent.block,
                is_link,
                is_boilerplate,
                parent.hidden or is_hidden(attributes),
            )
        )

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        while self._nodes[self._stack[-1].block].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        parent = self._stack[-1]
        node = self._add_node(tag)
        node.roles, node.classes = infer_roles(tag, attributes), attributes.get(
            "class", ""
        )
        if LABEL_ATTRIBUTE in attributes:
            node.labelled_main = attributes[LABEL_ATTRIBUTE] != "0"
        hidden = parent.hidden or is_hidden(attributes)
        self._push(
            _OpenElement(
                tag, len(self._nodes) - 1, parent.link, parent.furniture, hidden
            )
        )

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.tag not in _INLINE_TAGS:
            self._end_text()
            self._nodes[element.block].end = len(self._nodes)
        self._open_tags[element.tag] -= 1
        return self._stack.pop().tag

    def _add_node(self, tag: str) -> Node:
        parent_index = self._stack[-1].block
        parent = self._nodes[parent_index]
        node = Node(
            tag,
            parent_index,
            parent.depth + 1,
            len(self._nodes) + 1,
            parent.labelled_main,
        )
        self._nodes.append(node)
        return node

    def _end_text(self) -> None:
        if self._runs and (words := "".join(run for run, _ in self._runs).split()):
            node = self._add_node(TEXT)
            node.text, node.inline_tags = " ".join(words), self._inline_tags
            for run, element in self._runs:
                node.link_chars += element.link and len(run.strip())
                node.furniture_chars += element.furniture and len(run.strip())
        self._runs, self._inline_tags = [], 0


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, position):
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        yield page[position : match.start()], is_end_tag, tag, attributes
        position = match.end()
        if tag in _NON_CONTENT_TAGS and not (
            is_end_tag or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                page, position
            ):
                position = end_match.start()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[position:], False, "", ""
