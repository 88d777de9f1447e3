"""Wrapper induction: learn a site's template from its pages and extract each page's main content.

Each page's DOM tree is aligned and merged into a shared tree of slots using simple tree matching
(Yang, 1991). Slots with near-constant text across pages are template. Variable slots in the region with
most of the variable text are content. Ads and menus also vary, so elements that the markup identifies as
boilerplate are removed before alignment.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from reportflow.llm.html_tree import FLOW_TAGS, TEXT, Node

_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
# Class, id and role tokens that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer hidden masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing side sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset(["article", "entry", "post", "story"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Above this count, siblings with the same label are treated as a list and share one slot.
_LIST_SIBLINGS = 8
# Alignment is recursive, so nested elements with the same tag are flattened beyond this depth.
_FLATTEN_DEPTH = 100
MIN_PAGES_FOR_SLOT = 3
MIN_PAGES_FOR_BLOCK = 5
CONSTANT_SHARE = 0.9
LINK_SHARE = 0.8
_REGION_SHARE = 0.7
_TITLED_REGION_SHARE = 0.4


def extract_site_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the content of each page of a site, one line per block. Prunes the trees in place."""
    for page in pages:
        prune_boilerplate(page)
    return [
        "\n".join(text for _, text in sorted(blocks))
        for blocks in _extract_content_blocks(pages)
    ]


def prune_boilerplate(page: Node) -> Node:
    """Remove elements that the markup identifies as boilerplate, in place, and return the page."""
    stats = _compute_subtree_stats(page)
    stack = [(page, 0, False)]
    deep_nodes = []
    while stack:
        node, depth, in_article = stack.pop()
        in_article = in_article or node.tag in ("article", "main")
        node.children = [
            child
            for child in node.children
            if not _is_boilerplate(child, stats[child], stats[page][0], in_article)
        ]
        stack += [
            (child, depth + 1, in_article) for child in node.children if child.children
        ]
        if depth == _FLATTEN_DEPTH:
            deep_nodes.append(node)
    for node in deep_nodes:
        _flatten_nested_tags(node)
    return page


def merge_shapes(shapes: Sequence[str]) -> tuple[str, list[list[int]]]:
    """Merge ``shapes`` into one wrapper. Return its shape and, per input, the new index of each text slot."""
    wrapper, slot_mappings = Slot(("body", ())), []
    for shape_idx, tree in enumerate(map(Slot.of_shape, shapes)):
        leaves = [leaf for leaf, _ in tree.text_slots()]
        for position, leaf in enumerate(leaves):
            leaf.blocks = [(shape_idx, Node(TEXT, place=position))]
        slot_mappings.append([0] * len(leaves))
        wrapper.absorb(tree, match_trees(wrapper, tree)[1])
    for slot_idx, (leaf, _) in enumerate(wrapper.text_slots()):
        for shape_idx, block in leaf.blocks:
            slot_mappings[shape_idx][block.place] = slot_idx
    return wrapper.shape(), slot_mappings


def classify_content_slots(
    shape: str, weights: dict[int, int], has_blanks: bool
) -> Iterator[tuple[int, bool, int | None]]:
    """Yield (slot index, is content, enclosing ``main`` index) for each text slot in ``weights``.

    If the content region has no text, all text counts as content, unless there are blank pages:
    excluding those may still reveal a better region.
    """
    wrapper = Slot.of_shape(shape)
    leaves = [leaf for leaf, _ in wrapper.text_slots()]
    for slot_idx, weight in weights.items():
        leaves[slot_idx].weight, leaves[slot_idx].blocks = weight, [(0, Node(TEXT))]
    wrapper.add_up_weights()
    content_slots = set(_find_content_slots(wrapper)) or set(
        () if has_blanks else leaves
    )
    main_indices = {
        leaf: idx
        for idx, main in enumerate(wrapper.outermost("main"))
        for leaf in main.leaves()
    }
    return (
        (
            slot_idx,
            leaves[slot_idx] in content_slots,
            main_indices.get(leaves[slot_idx]),
        )
        for slot_idx in weights
    )


def _extract_content_blocks(pages: Sequence[Node]) -> list[list[tuple[int, str]]]:
    """Induce a wrapper from all pages and return each page's content blocks as (position, text) pairs."""
    wrapper, unique_pages = Slot(("body", ())), {}
    for page_idx, page in enumerate(pages):
        # Duplicate pages would make an article look like template text, so only the first copy is counted.
        unique_pages.setdefault(
            tuple(node.text for node in page.walk() if node.text), page_idx
        )
        slots = Slot.of([page], page_idx)
        wrapper.absorb(slots, match_trees(wrapper, slots)[1])
    wrapper.judge(frozenset(unique_pages.values()))
    blocks = _group_blocks_by_page(_find_content_slots(wrapper))

    # Pages with variable text only outside the content region use another layout and need their own wrapper.
    unmatched = (
        sorted(_group_blocks_by_page(wrapper.leaves()).keys() - blocks.keys())
        if len(blocks) < len(pages)
        else []
    )
    if len(unmatched) == len(pages):
        blocks = _group_blocks_by_page(wrapper.leaves())
    elif unmatched:
        blocks.update(
            zip(
                unmatched,
                _extract_content_blocks([pages[idx] for idx in unmatched]),
                strict=True,
            )
        )
    return [blocks[idx] for idx in range(len(pages))]


class Slot:
    """A node in the wrapper tree. Leaves hold the (page index, block) pairs aligned with them."""

    __slots__ = ("blocks", "children", "label", "weight")

    def __init__(self, label: tuple[str, tuple[str, ...]]):
        self.label, self.weight = label, 0
        self.children: list[Slot] = []
        self.blocks: list[tuple[int, Node]] = []

    @property
    def tag(self) -> str:
        return self.label[0]

    @classmethod
    def of(cls, nodes: list[Node], page_idx: int) -> "Slot":
        """Build a slot tree from a page's same-label nodes. Repeated paragraphs or list items share a slot."""
        slot = cls((nodes[0].tag, nodes[0].names))
        if slot.tag == TEXT:
            slot.blocks = [(page_idx, node) for node in nodes]
            return slot
        children = [child for node in nodes for child in node.children]
        counts = Counter(
            (child.tag, child.names) for child in children if child.tag not in FLOW_TAGS
        )
        groups = defaultdict(list)
        for position, child in enumerate(children):
            label = child.tag, child.names
            groups[
                (
                    label
                    if child.tag in FLOW_TAGS or counts[label] > _LIST_SIBLINGS
                    else position
                )
            ].append(child)
        slot.children = [cls.of(group, page_idx) for group in groups.values()]
        return slot

    @classmethod
    def of_shape(cls, shape: str) -> "Slot":
        """Deserialize ``shape`` into a tree of empty slots."""

        def build(tag: str, names: list[str], children: list) -> Slot:
            slot = cls((tag, tuple(names)))
            slot.children = [build(*child) for child in children]
            return slot

        return build(*json.loads(shape))

    def shape(self) -> str:
        """Serialize the tree of labels to JSON, without any text."""
        return json.dumps(
            self,
            default=lambda slot: [*slot.label, slot.children],
            separators=(",", ":"),
        )

    def text_slots(self, parent_tag: str = "") -> Iterator[tuple["Slot", str]]:
        """Yield (slot, parent tag) for every text slot in document order, including empty ones."""
        if self.tag == TEXT:
            yield self, parent_tag
        for child in self.children:
            yield from child.text_slots(self.tag)

    def add_up_weights(self) -> int:
        self.weight += sum(child.add_up_weights() for child in self.children)
        return self.weight

    def absorb(self, other: "Slot", alignment: list) -> None:
        """Merge an aligned tree into this one, adding its blocks and inserting its unmatched slots in order."""
        self.blocks += other.blocks
        merged, self_start, other_start = [], 0, 0
        for i, j, child_alignment in alignment:
            self.children[i].absorb(other.children[j], child_alignment)
            merged += [
                *self.children[self_start:i],
                *other.children[other_start:j],
                self.children[i],
            ]
            self_start, other_start = i + 1, j + 1
        self.children = [
            *merged,
            *self.children[self_start:],
            *other.children[other_start:],
        ]

    def judge(self, unique_pages: frozenset[int], parent_tag: str = "") -> None:
        """Drop template and link-heavy blocks, and weight each slot by the length of its variable text."""
        for child in self.children:
            child.judge(unique_pages, self.tag)
            self.weight += child.weight
        if not self.blocks:
            return
        page_texts = {
            (page, block.text) for page, block in self.blocks if page in unique_pages
        }
        doc_freq = Counter(text for _, text in page_texts)
        num_pages = len({page for page, _ in page_texts})
        variable_chars = sum(
            len(text)
            for _, text in page_texts
            if doc_freq[text] <= max(1, num_pages // 2)
        )
        is_constant = num_pages >= MIN_PAGES_FOR_SLOT and variable_chars == 0
        excess_link_chars = sum(
            block.link_chars - LINK_SHARE * len(block.text) for _, block in self.blocks
        )
        if is_constant or (excess_link_chars >= 0 and parent_tag not in HEADINGS):
            self.blocks = []
            return
        template_threshold = max(MIN_PAGES_FOR_BLOCK, CONSTANT_SHARE * num_pages)
        self.blocks = [
            entry
            for entry in self.blocks
            if doc_freq[entry[1].text] < template_threshold
        ]
        self.weight = variable_chars

    def leaves(self) -> Iterator["Slot"]:
        if self.blocks:
            yield self
        for child in self.children:
            yield from child.leaves()

    def outermost(self, tag: str) -> list["Slot"]:
        return (
            [self]
            if self.tag == tag
            else [slot for child in self.children for slot in child.outermost(tag)]
        )


def match_trees(left: Slot, right: Slot) -> tuple[int, list]:
    """Run simple tree matching: pair as many same-label nodes as possible, preserving parents and sibling order.

    Returns the match count and a (left index, right index, child alignment) tuple per matched pair of children.
    Only equal labels can match, so the dynamic programming table is stored sparsely as the best chains so far.
    """
    indices_by_label = defaultdict(list)
    for right_idx, child in enumerate(right.children):
        indices_by_label[child.label].append(right_idx)
    ends, chains = [-1], [(0, None, None)]
    for left_idx, child in enumerate(left.children):
        for right_idx in reversed(indices_by_label.get(child.label, ())):
            size, child_alignment = match_trees(child, right.children[right_idx])
            start = stop = bisect_left(ends, right_idx)
            total = chains[start - 1][0] + size
            if (
                start < len(ends)
                and ends[start] == right_idx
                and chains[start][0] >= total
            ):
                continue
            while stop < len(ends) and chains[stop][0] <= total:
                stop += 1
            ends[start:stop], chains[start:stop] = [right_idx], [
                (total, (left_idx, right_idx, child_alignment), chains[start - 1])
            ]
    alignment, chain = [], chains[-1]
    while chain[1]:
        alignment.append(chain[1])
        chain = chain[2]
    return 1 + chains[-1][0], alignment[::-1]


def _find_content_slots(wrapper: Slot) -> Iterator[Slot]:
    """Return the leaves of ``article`` elements with enough weight, or of the smallest region with most weight."""
    region = max(
        wrapper.outermost("main"), key=lambda slot: slot.weight, default=wrapper
    )
    articles = region.outermost("article")
    max_weight = max((article.weight for article in articles), default=0)
    if articles and max_weight >= (1 - _REGION_SHARE) * region.weight:
        regions = [
            article
            for article in articles
            if article.weight >= (1 - _REGION_SHARE) * max_weight
        ]
    else:
        regions = []
        while dominant_child := _find_dominant_child(region):
            regions += [child for child in region.children if child.tag in HEADINGS]
            region = dominant_child
        regions.append(region)
    return (leaf for slot in regions for leaf in slot.leaves())


def _find_dominant_child(region: Slot) -> Slot | None:
    """Return the dominant child by weight, if any. A uniquely labelled child with the title has a lower threshold."""
    counts = Counter(child.label for child in region.children)
    containers = [child for child in region.children if child.tag not in FLOW_TAGS]
    for child in containers:
        h1_weight = sum(heading.weight for heading in child.outermost("h1"))
        if (
            h1_weight
            and counts[child.label] == 1
            and child.weight - h1_weight > _TITLED_REGION_SHARE * region.weight
        ):
            return child
    return next(
        (child for child in containers if child.weight > _REGION_SHARE * region.weight),
        None,
    )


def _group_blocks_by_page(leaves: Iterator[Slot]) -> dict[int, list[tuple[int, str]]]:
    by_page = defaultdict(list)
    for leaf in leaves:
        for page_idx, block in leaf.blocks:
            by_page[page_idx].append((block.place, block.text))
    return by_page


def _compute_subtree_stats(page: Node) -> dict[Node, tuple[int, set[str]]]:
    """Map each node to the text length and tag set of its subtree, including the node itself."""
    stats = {}
    for node in reversed(list(page.walk())):
        chars, tags = len(node.text), {node.tag}
        for child in node.children:
            chars += stats[child][0]
            tags |= stats[child][1]
        stats[node] = chars, tags
    return stats


def _flatten_nested_tags(root: Node) -> None:
    """Below ``root``, replace each element nested in another of the same tag with its children."""
    stack = [(child, root, frozenset()) for child in reversed(root.children)]
    root.children = []
    while stack:
        node, parent, ancestor_tags = stack.pop()
        children, node.children = node.children, []
        if node.tag not in ancestor_tags:
            parent.children.append(node)
            parent, ancestor_tags = node, ancestor_tags | {node.tag}
        stack += [(child, parent, ancestor_tags) for child in reversed(children)]


def _is_boilerplate(
    node: Node, stats: tuple[int, set[str]], page_chars: int, in_article: bool
) -> bool:
    is_header = node.tag == "header" or "header" in node.names
    is_page_header = (
        is_header and not in_article and _ARTICLE_NAMES.isdisjoint(node.names)
    )
    if (
        not is_page_header
        and node.tag not in _BOILERPLATE_TAGS
        and _BOILERPLATE_NAMES.isdisjoint(node.names)
    ):
        return False
    # Some sites wrap everything in a form, or in an element with a name like "has-sidebar".
    chars, tags = stats
    has_most_text = 2 * chars > page_chars
    return not (
        "main" in tags or ("h1" in tags and (has_most_text or "article" in tags))
    )
