"""Parse HTML into a tree of block-level elements, with one leaf per text block.

Inline markup, scripts, styles and comments are stripped. Missing and unmatched end tags are tolerated.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT = "#text"
# Elements that make up running text, as opposed to layout elements.
FLOW_TAGS = frozenset(
    f"{TEXT} address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td th tr".split()
)
# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = "audio|button|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"
_LINE_BREAKS = frozenset(["br", "hr"])
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_SKIPPED_TAGS})(?=[\s>/]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node:
    """An element, or a text block with its position on the page (``place``) and link text length (``link_chars``).

    ``names`` holds the words in an element's class, id and role. Digits are dropped as they vary between pages.
    """

    __slots__ = ("children", "link_chars", "names", "place", "tag", "text")

    def __init__(
        self,
        tag: str,
        names: tuple[str, ...] = (),
        text: str = "",
        link_chars: int = 0,
        place: int = 0,
    ):
        self.tag = tag
        self.names = names
        self.text = text
        self.link_chars = link_chars
        self.place = place
        self.children: list[Node] = []

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children


def parse_html(html: str) -> Node:
    """Parse a full page into a tree, decoding character references and collapsing whitespace to single spaces."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            builder.add_tag(tag.lower(), attributes, is_end=bool(slash))
    builder.add_text(html[offset:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("body")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._blocks = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def add_tag(self, tag: str, attributes: str, *, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in _LINE_BREAKS:
            self._end_block()
        elif tag in FLOW_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            if is_end:
                self._close(tag)
            else:
                self._start(Node(tag, _extract_names(attributes) if attributes else ()))

    def finish(self) -> Node:
        self._end_block()
        return self._open[0]

    def _start(self, node: Node) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            node.tag, ()
        ):
            self._pop()
        self._open[-1].children.append(node)
        self._open.append(node)
        self._open_tags[node.tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link = False
        if self._open_tags[tag]:
            while self._open[-1].tag != tag:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks += 1
                self._open[-1].children.append(
                    Node(TEXT, (), text, min(self._link_chars, len(text)), self._blocks)
                )
            self._pieces, self._link_chars = [], 0


def _extract_names(attributes: str) -> tuple[str, ...]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = [
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    ]
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        names.append("hidden")
    return tuple(names)
