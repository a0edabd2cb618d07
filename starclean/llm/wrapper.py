"""Wrapper induction: infer the template shared by a set of pages and use it to extract their articles.

Each page is aligned with the current template by simple tree matching (Yang 1991), and its unmatched
nodes are merged into the template (Zhai and Liu 2005). Text that is constant in a slot is boilerplate.
The slot with the most varying text contains the article.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

from starclean.llm.dom import PROSE_TAGS, Block, Node

# Text is constant if it appears in its slot on this fraction of the pages with that slot, and on at least two.
_CONSTANT_TEXT_THRESHOLD = 0.9

# Articles can share lines by chance, so constant body text is dropped only if this many pages have its slot.
_MIN_SUPPORT_PAGES = 6

# A node with more children than this is treated as a list, and its items are matched by label in linear time.
_MAX_ALIGNED_CHILDREN = 48

_LIST_TAGS = {"dl", "ol", "ul"}
_MENU_LINK_DENSITY = 0.8

# Score multipliers for text inside an article or main element, and for a node containing the headline.
_ARTICLE_MARKUP_BONUS = 4
_HEADLINE_BONUS = 2


@dataclass(eq=False)
class Slot:
    """A template node, with statistics on the page content aligned to it."""

    label: tuple
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    link_chars: int = 0
    most_blocks: int = 0

    def record(self, nodes: list[Node]) -> None:
        """Update the statistics with one page's nodes for this slot: a single node or the items of a list."""
        link_chars_by_text = {
            block.text: block.link_chars for node in nodes for block in node.blocks
        }
        self.most_blocks = max(self.most_blocks, *(len(node.blocks) for node in nodes))
        self.pages += 1
        self.texts.update(link_chars_by_text.keys())
        self.link_chars += sum(link_chars_by_text.values())

    @cached_property
    def constants(self) -> set[str]:
        return {
            text
            for text, n_pages in self.texts.items()
            if n_pages >= max(2, _CONSTANT_TEXT_THRESHOLD * self.pages)
        }

    @cached_property
    def chars(self) -> int:
        return sum(len(text) * n_pages for text, n_pages in self.texts.items())

    @cached_property
    def varying_chars(self) -> int:
        return self.chars - sum(len(text) * self.texts[text] for text in self.constants)

    @cached_property
    def content(self) -> float:
        """Average number of varying, non-link characters per page."""
        return max(self.varying_chars - self.link_chars, 0) / max(self.pages, 1)


class Alignment:
    """Mapping from a page's nodes to template slots. The constructor adds missing slots to the template in place."""

    def __init__(self, page: Node, template: Slot):
        self.slots: dict[Node, Slot] = {}
        self._matchings: dict[tuple[Node, Slot], tuple[int, dict[Node, Slot]]] = {}
        self._absorb(page, template)
        self._matchings.clear()

    def _absorb(self, node: Node, slot: Slot) -> None:
        self.slots[node] = slot
        if _is_list(node, slot):
            slots_by_label = {child.label: child for child in slot.children}
            for child in node.children:
                if child.label not in slots_by_label:
                    slot.children.append(
                        slots_by_label.setdefault(child.label, Slot(child.label))
                    )
                self._absorb(child, slots_by_label[child.label])
            return
        matched_slots = self._match(node, slot)[1]
        position = 0
        for child in node.children:
            if child in matched_slots:
                position = slot.children.index(matched_slots[child], position)
            else:
                slot.children.insert(position, Slot(child.label))
            self._absorb(child, slot.children[position])
            position += 1

    def _match(self, node: Node, slot: Slot) -> tuple[int, dict[Node, Slot]]:
        """Return the score and child pairs of the maximum matching that preserves order and ancestry."""
        if not node.children or not slot.children or _is_list(node, slot):
            return _node_score(node, slot), {}
        if (node, slot) not in self._matchings:
            scores = [[0] * (len(slot.children) + 1)]
            for child in node.children:
                prev_row = scores[-1]
                row = [0]
                label = child.label
                for column, child_slot in enumerate(slot.children):
                    match_score = (
                        self._match(child, child_slot)[0]
                        if label == child_slot.label
                        else 0
                    )
                    row.append(
                        max(
                            row[-1],
                            prev_row[column + 1],
                            prev_row[column] + match_score,
                        )
                    )
                scores.append(row)
            self._matchings[node, slot] = scores[-1][-1] + _node_score(
                node, slot
            ), _trace_back(scores, node, slot)
        return self._matchings[node, slot]


def _is_list(node: Node, slot: Slot) -> bool:
    return max(len(node.children), len(slot.children)) > _MAX_ALIGNED_CHILDREN


def _node_score(node: Node, slot: Slot) -> int:
    """Score a matched node, with a small bonus for matching text to break ties between similar nodes."""
    return 3 if node.blocks and node.blocks[0].text in slot.texts else 2


def _trace_back(scores: list[list[int]], node: Node, slot: Slot) -> dict[Node, Slot]:
    matched_slots = {}
    row = len(node.children)
    column = len(slot.children)
    while scores[row][column]:
        if scores[row][column] == scores[row][column - 1]:
            column -= 1
        elif scores[row][column] == scores[row - 1][column]:
            row -= 1
        else:
            row, column = row - 1, column - 1
            matched_slots[node.children[row]] = slot.children[column]
    return matched_slots


def extract_articles(pages: list[Node]) -> list[str]:
    """Extract each page's main text using a template induced from all pages. Duplicate pages are counted once."""
    template = Slot(("body", ()))
    alignments = []
    seen = set()
    for page in pages:
        alignments.append(Alignment(page, template).slots)
        texts = tuple(block.text for node in page.readable() for block in node.blocks)
        nodes_by_slot = defaultdict(list)
        for node, slot in alignments[-1].items():
            nodes_by_slot[slot].append(node)
        for slot, nodes in nodes_by_slot.items():
            if texts not in seen or not slot.pages:
                slot.record(nodes)
        seen.add(texts)
    return [_extract_article(page, slots) for page, slots in zip(pages, alignments)]


def _extract_article(page: Node, slots: dict[Node, Slot]) -> str:
    nodes = list(page.readable())
    content_nodes = {
        child for node in nodes for child in _iter_content_children(node, slots)
    }
    region = _find_main_region(nodes, content_nodes, slots)
    blocks = [
        block
        for node in region.readable()
        for block in _extract_content_blocks(
            node, slots[node], node is region, content_nodes
        )
    ]
    if (
        blocks
        and region.tag != "article"
        and not any(block.is_headline for block in blocks)
    ):
        blocks += _find_headline_and_lead(nodes, slots, region, min(blocks))
    return "\n".join(block.text for block in sorted(blocks))


def _find_headline_and_lead(
    nodes: list[Node], slots: dict[Node, Slot], region: Node, first_block: Block
) -> list[Block]:
    """Return the last varying headline before the main region, plus the lead if their node contains the region."""
    node_by_block = {
        block: node
        for node in nodes
        for block in node.blocks
        if block.text not in slots[node].constants
    }
    headline = max(
        (block for block in node_by_block if block.is_headline and block < first_block),
        default=None,
    )
    if headline is None:
        return []
    if node_by_block[headline] not in region.lineage():
        return [headline]
    return [
        block
        for block in node_by_block[headline].blocks
        if block in node_by_block and headline <= block < first_block
    ]


def _iter_content_children(node: Node, slots: dict[Node, Slot]) -> Iterator[Node]:
    """Yield the children that are part of a node's body text: prose elements and repeated sections or paragraphs."""
    label_counts = Counter(child.label for child in node.children)
    for child in node.children:
        is_single_block_div = (
            not child.children and slots[child].most_blocks == 1 and child.tag == "div"
        )
        is_repeatable = (
            child.tag == "section"
            or child.blocks
            and (child.names or is_single_block_div)
        )
        if (
            child.tag in PROSE_TAGS
            or is_repeatable
            and label_counts[child.label] > 1
            and child.tag != "article"
        ):
            yield child


def _find_main_region(
    nodes: list[Node], content_nodes: set[Node], slots: dict[Node, Slot]
) -> Node:
    """Return the node with the highest content score, or its enclosing ``article`` element.

    A node's score includes its content children. If no text varies, the node with the most text is chosen.
    """
    content_by_region = defaultdict(dict)
    chars_by_region = Counter()
    headline_regions = set()
    for node in nodes:
        region = next(
            ancestor for ancestor in node.lineage() if ancestor not in content_nodes
        )
        content_by_region[region][slots[node]] = slots[node].content
        chars_by_region[region] += sum(
            len(block.text) - block.link_chars for block in node.blocks
        )
        if any(block.is_headline for block in node.blocks):
            headline_regions.add(region)

    def score_region(node: Node) -> tuple[float, float]:
        bonus = (
            _ARTICLE_MARKUP_BONUS
            if any(ancestor.tag in ("article", "main") for ancestor in node.lineage())
            else 1
        )
        bonus *= _HEADLINE_BONUS if node in headline_regions else 1
        return (
            bonus * sum(content_by_region[node].values()),
            bonus * chars_by_region[node],
        )

    best_region = max(content_by_region, key=score_region)
    return next(
        (ancestor for ancestor in best_region.lineage() if ancestor.tag == "article"),
        best_region,
    )


def _extract_content_blocks(
    node: Node, slot: Slot, is_region_root: bool, content_nodes: set[Node]
) -> list[Block]:
    """Return the blocks of a node in the main region, excluding boilerplate and navigation menus."""
    is_body_text = (
        is_region_root
        or node in content_nodes
        or any(block.is_headline for block in node.blocks)
    )
    is_menu = (
        not is_region_root
        and node.tag not in PROSE_TAGS - _LIST_TAGS
        and slot.link_chars > _MENU_LINK_DENSITY * slot.chars
    )
    if is_menu or not is_body_text and not slot.varying_chars:
        return []
    # If most of the article itself is constant, the pages are near-duplicates and the text is not boilerplate.
    if (
        slot.pages < _MIN_SUPPORT_PAGES
        or is_region_root
        and 2 * slot.varying_chars < slot.chars
    ):
        return node.blocks
    return [block for block in node.blocks if block.text not in slot.constants]
