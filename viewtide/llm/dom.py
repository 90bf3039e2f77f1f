"""Parse an HTML page into a tree of layout elements with text blocks, and align two such trees.

A tree is serialized as its ``shape``: one line per node in document order, with its depth, label and hint.
Paragraphs, headings and inline markup are not nodes, so pages built from the same template have similar
shapes regardless of article length.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser
from itertools import islice, product
from typing import NamedTuple

import numpy as np

# HTML tags grouped by role.
_LAYOUT_TAGS = frozenset(
    "article center details div dl fieldset figure main ol section table ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_FLOW_TAGS = frozenset(
    "address blockquote body br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th tr".split()
)
_HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_CLOSED_BY |= {
    "tr": {"tr"},
    "p": (_LAYOUT_TAGS | _BOILERPLATE_TAGS | _FLOW_TAGS) - {"br"},
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time "
    "tt u var".split()
)
# Words in a class, id or role that suggest boilerplate. Such text is not content even if it varies between pages.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored".split()
)
# Words that only describe a position or container, and name prefixes that describe an element's state.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left links list main page posts reader right section site slot top user "
    "widget wrap wrapper".split()
)
_STATE_WORDS = frozenset("category has hide is no show tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Boilerplate hint levels: no match, some class/id/role words match, all match, or a boilerplate tag or hidden element.
PLAIN, HINTED, NAMED, FURNITURE = range(4)


class Block(NamedTuple):
    """A text block. ``prose`` is its non-link character count, and ``heading`` its heading level or 0."""

    node: int
    text: str
    prose: int
    heading: int


class Tree(NamedTuple):
    labels: list[str]
    hints: list[int]
    parents: list[int]
    children: list[list[int]]


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return the page's shape and all its visible text blocks. Malformed HTML is tolerated."""
    parser = _PageParser()
    # Treat marked sections as comments, as browsers do; the parser would reject unknown ones.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return (
        "\n".join(f"{line} {hint}" for line, hint in zip(parser.lines, parser.hints)),
        parser.blocks,
    )


@lru_cache(256)
def tree_of(shape: str) -> Tree:
    tree, path = Tree([], [], [], []), []
    for node, line in enumerate(shape.split("\n")):
        depth, label, hint = line.split(" ")
        path[int(depth) :] = [node]
        tree.labels.append(label)
        tree.hints.append(int(hint))
        tree.parents.append(path[-2] if node else 0)
        tree.children.append([])
        if node:
            tree.children[path[-2]].append(node)
    return tree


@lru_cache(256)
def align(shape: str, seed: str | None) -> list[int | None]:
    """Map each node to a seed node using simple tree matching (Yang, 1991), or to None if it is unmatched."""
    page = tree_of(shape)
    matches = dict(_TreeMatcher().pairs(page, tree_of(seed))) if seed else {}
    return [matches.get(node) for node in range(len(page.labels))]


class _Subtree(NamedTuple):
    label: str
    children: tuple[int, ...]
    size: int


class _TreeMatcher:
    """Finds a maximum matching between trees of any size or depth that preserves labels, parents and sibling order.

    Identical subtrees are interned under one ID and match without a search. Scores are memoized per pair of IDs.
    """

    def __init__(self):
        self._kinds = {}
        self._subtrees = []
        self._scores = {}

    def pairs(self, page: Tree, seed: Tree) -> Iterator[tuple[int, int]]:
        page_subtree_ids = self._classify(page)
        seed_subtree_ids = self._classify(seed)
        stack = (
            [(0, 0)] if self._compare(page_subtree_ids[0], seed_subtree_ids[0]) else []
        )
        while stack:
            page_node, seed_node = stack.pop()
            yield page_node, seed_node
            for page_index, seed_index in self._paired_children(
                page_subtree_ids[page_node], seed_subtree_ids[seed_node]
            ):
                stack.append(
                    (
                        page.children[page_node][page_index],
                        seed.children[seed_node][seed_index],
                    )
                )

    def _classify(self, tree: Tree) -> list[int]:
        subtree_ids = [0] * len(tree.labels)
        for node in reversed(range(len(subtree_ids))):
            children = tuple(subtree_ids[child] for child in tree.children[node])
            subtree_ids[node] = self._kinds.setdefault(
                (tree.labels[node], children), len(self._subtrees)
            )
            if subtree_ids[node] == len(self._subtrees):
                size = 1 + sum(self._subtrees[child].size for child in children)
                self._subtrees.append(_Subtree(tree.labels[node], children, size))
        return subtree_ids

    def _score(self, left_id: int, right_id: int) -> int | None:
        """Return the number of matching nodes in two subtrees, or None if it has not been computed yet."""
        left = self._subtrees[left_id]
        right = self._subtrees[right_id]
        if left.label != right.label:
            return 0
        if left_id == right_id or not left.children or not right.children:
            return min(left.size, right.size)
        return self._scores.get((left_id, right_id))

    def _compare(self, left_id: int, right_id: int) -> int:
        """Compute the score of two subtrees, first scoring every pair it depends on."""
        stack = [(left_id, right_id)]
        while stack:
            if self._score(*stack[-1]) is not None:
                stack.pop()
                continue
            common_prefix, left, right = self._children(*stack[-1])
            if unscored := [
                pair
                for pair in product(set(left), set(right))
                if self._score(*pair) is None
            ]:
                stack += unscored
                continue
            remainder_score = (
                int(deque(self._rows(left, right), 1)[0][-1]) if left and right else 0
            )
            self._scores[stack.pop()] = (
                1
                + sum(self._subtrees[child].size for child in common_prefix)
                + remainder_score
            )
        return self._score(left_id, right_id)

    def _children(self, left_id: int, right_id: int) -> tuple[Sequence[int], ...]:
        """Return the common prefix of two subtrees' children, then the remaining children of each."""
        left = self._subtrees[left_id].children
        right = self._subtrees[right_id].children
        mismatches = (
            i
            for i, (left_child, right_child) in enumerate(zip(left, right))
            if left_child != right_child
        )
        n_common = next(mismatches, min(len(left), len(right)))
        return left[:n_common], left[n_common:], right[n_common:]

    def _rows(
        self, left: Sequence[int], right: Sequence[int], row: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield DP table rows. Entry j of row i is the size of the best matching of ``left[:i]`` with ``right[:j]``."""
        row = np.zeros(len(right) + 1, np.int32) if row is None else row
        yield row
        distinct = {}
        inverse = np.array(
            [distinct.setdefault(right_child, len(distinct)) for right_child in right]
        )
        for left_child in left:
            match_scores = (
                row[:-1]
                + np.array(
                    [self._score(left_child, right_child) for right_child in distinct],
                    np.int32,
                )[inverse]
            )
            row = row.copy()
            np.maximum.accumulate(np.maximum(row[1:], match_scores), out=row[1:])
            yield row

    def _paired_children(
        self, left_id: int, right_id: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of matched children. Ties go to the earliest matching."""
        common_prefix, left, right = self._children(left_id, right_id)
        yield from ((i, i) for i in range(len(common_prefix)))
        if not left or not right:
            return
        # Checkpoint rows at intervals and recompute the rest while backtracking, so wide elements fit in memory.
        step, end = math.isqrt(len(left)), len(right)
        checkpoints = list(islice(self._rows(left, right), 0, len(left), step))
        for start in reversed(range(0, len(left), step)):
            rows = list(
                self._rows(left[start : start + step], right, checkpoints.pop())
            )
            for i in reversed(range(len(rows) - 1)):
                if rows[i + 1][end] > rows[i][end]:
                    end = int(rows[i + 1].searchsorted(rows[i + 1][end])) - 1
                    yield len(common_prefix) + start + i, len(common_prefix) + end


class _OpenElement(NamedTuple):
    """An open element, with the node and depth its text belongs to and the stack index of the innermost block."""

    tag: str
    node: int
    depth: int
    block: int
    heading: int = 0
    is_unseen: bool = False


@lru_cache(1024)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[str, int]:
    """Return an element's label and hint. Boilerplate words are ignored on headings, inline tags, html and body."""
    attr_words = [
        (attr_name, [word.lower() for word in _NAME_WORD_PATTERN.findall(token)])
        for attr_name, value in attrs
        for token in (value or "").split()
    ]
    all_words = [word for _, words in attr_words for word in words]
    label = ".".join([tag, *all_words[:1]])
    if tag in _BOILERPLATE_TAGS or "hidden" in dict(attrs):
        return label, FURNITURE
    if (
        tag in _INLINE_TAGS
        or tag in _HEADING_LEVELS
        or tag in ("html", "body")
        or _BOILERPLATE_WORDS.isdisjoint(all_words)
    ):
        return label, PLAIN
    if _BOILERPLATE_WORDS.issuperset(all_words):
        return label, NAMED
    for attr_name, words in attr_words:
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _STATE_WORDS:
            # An id that also contains other words is most likely a slug of a section heading.
            if attr_name != "id" or _BOILERPLATE_WORDS.issuperset(
                set(words) - _LAYOUT_WORDS
            ):
                return label, HINTED
    return label, PLAIN


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines = ["0 page"]
        self.hints = [PLAIN]
        self.blocks = []
        self._stack = [_OpenElement("", 0, 0, 0)]
        self._open = Counter()
        self._n_unseen = 0
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        label, hint = _classify_element(
            tag,
            tuple(
                attr for attr in attrs if attr[0] in ("class", "id", "role", "hidden")
            ),
        )
        is_hidden = tag in _HIDDEN_TAGS or tag in _INLINE_TAGS and hint == FURNITURE
        is_node = (
            tag not in _VOID_TAGS
            and not is_hidden
            and (hint != PLAIN or tag in _LAYOUT_TAGS or tag == "td")
        )
        is_block = (is_node or tag in _FLOW_TAGS) and not self._n_unseen
        if is_block:
            self.end_block()
            while tag in _CLOSED_BY.get(self._stack[self._stack[-1].block].tag, ()):
                self._close(self._stack[self._stack[-1].block].tag)
        if tag in _VOID_TAGS:
            return
        _, node, depth, block, heading, _ = self._stack[-1]
        if is_node:
            node, depth = len(self.lines), depth + 1
            self.lines.append(f"{depth} {label}")
            self.hints.append(hint)
        if is_block:
            block = len(self._stack)
            heading = _HEADING_LEVELS.get(tag, 0)
        self._stack.append(_OpenElement(tag, node, depth, block, heading, is_hidden))
        self._open[tag] += 1
        self._n_unseen += is_hidden
        if (
            tag == "main"
            or tag == "h1"
            and self._open["article"]
            and not self._open["aside"]
        ):
            # Ancestors of the main content are never boilerplate, regardless of their tags or attributes.
            for element in self._stack:
                self.hints[element.node] = PLAIN

    def handle_endtag(self, tag: str) -> None:
        if tag in _FLOW_TAGS and not self._n_unseen:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._n_unseen:
            self._pieces.append(data)
            self._linked += len(data) if self._open["a"] else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            non_link_chars = max(len(text) - self._linked, 0)
            self.blocks.append(
                Block(
                    self._stack[-1].node, text, non_link_chars, self._stack[-1].heading
                )
            )
        self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].block == len(self._stack) - 1:
                self.end_block()
            closed_tag, *_, was_hidden = self._stack.pop()
            self._open[closed_tag] -= 1
            self._n_unseen -= was_hidden
