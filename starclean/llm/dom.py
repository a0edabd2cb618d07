"""Parse HTML, including malformed markup, into a tree of layout elements containing text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Prose elements. Without a class or id they start a block but not a node, so an article stays in one node.
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

# The remaining block-level elements.
_LAYOUT_TAGS = frozenset(
    "address article aside caption center details dialog div fieldset figcaption figure footer form header "
    "hgroup main menu nav section summary table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply responses share sidebar social sponsor sponsored subscribe widget".split()
)

# Tokens that mark a header as part of the article, and qualifiers that only describe nearby content (e.g. "has-sidebar").
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_QUALIFIERS = frozenset("has no with without".split())

# Deeper elements are flattened into the node at this depth, as browsers do.
_MAX_DEPTH = 100

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")


class Block(NamedTuple):
    """A paragraph, heading or line, with its position in the page and the number of characters inside links."""

    position: int
    text: str
    link_chars: int
    is_headline: bool


@dataclass(eq=False, slots=True)
class Node:
    """A layout element. ``names`` holds the tokens of its class, id and role attributes, excluding numbers."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Node | None" = None
    depth: int = 0
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def label(self) -> tuple:
        return self.tag, self.names

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    def readable(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(
                child for child in reversed(node.children) if not child.is_furniture
            )


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_unread: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        self.stack = [_OpenElement("", self.root, False)]
        self.open_tags: Counter = Counter()
        self.pending: list[str] = []
        self.link_chars = self.n_blocks = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1].tag == tag:
                self.handle_endtag(tag)
            self.end_block()
            self._push(
                tag, self._node_for(tag, _tokenize_attrs(attrs)), _is_hidden(attrs)
            )
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._push(
                tag, self.stack[-1].node, tag in _IGNORED_TAGS or _is_hidden(attrs)
            )

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self.stack.pop()
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_unread:
            self.pending.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Node:
        # Flush the remaining input as text, unless the page was truncated inside a tag or comment.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self.end_block()
        return self.root

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            block = Block(
                self.n_blocks,
                text,
                min(self.link_chars, len(text)),
                self.open_tags["h1"] > 0,
            )
            self.stack[-1].node.blocks.append(block)
            self.n_blocks += 1
        self.pending, self.link_chars = [], 0

    def _push(self, tag: str, node: Node, is_ignored: bool) -> None:
        self.stack.append(
            _OpenElement(tag, node, is_ignored or self.stack[-1].is_unread)
        )
        self.open_tags[tag] += 1

    def _node_for(self, tag: str, attr_tokens: tuple[str, ...]) -> Node:
        parent = self.stack[-1].node
        if tag in ("main", "h1"):
            self._acquit(parent, surely=tag == "main")
        if tag in PROSE_TAGS and not attr_tokens or parent.depth == _MAX_DEPTH:
            return parent
        boilerplate_markers = _BOILERPLATE_TAGS.intersection([tag])
        if tag != "main" and _QUALIFIERS.isdisjoint(attr_tokens):
            boilerplate_markers |= _BOILERPLATE_WORDS.intersection(attr_tokens)
        if (
            self.open_tags["article"]
            or self.open_tags["main"]
            or _ARTICLE_WORDS.intersection(attr_tokens)
        ):
            boilerplate_markers -= {"header"}
        parent.children.append(
            Node(
                tag,
                attr_tokens,
                parent,
                parent.depth + 1,
                is_furniture=bool(boilerplate_markers),
            )
        )
        return parent.children[-1]

    def _acquit(self, node: Node, surely: bool) -> None:
        """Clear the boilerplate flag on the article's ancestors, such as a page-wide form or an unclosed advert."""
        for ancestor in node.lineage():
            if (
                surely
                or ancestor.tag == "form"
                or self.open_tags["article"]
                and ancestor.tag not in _BOILERPLATE_TAGS
            ):
                ancestor.is_furniture = False


def _tokenize_attrs(attrs: list) -> tuple[str, ...]:
    values = " ".join(
        value for name, value in attrs if value and name in ("class", "id", "role")
    )
    return (
        tuple(
            word.lower() for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", values))
        )
        if values
        else ()
    )


def _is_hidden(attrs: list) -> bool:
    values = dict(attrs)
    return "hidden" in values or "display:none" in (values.get("style") or "").replace(
        " ", ""
    )


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()
