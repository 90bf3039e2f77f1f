"""Extract a page's article blocks by aligning the page with its host's wrapper (page template).

Each node is weighted by the mean amount of varying prose in its template slot, falling back to its own prose. The
top-scoring node is the main slot, and the smallest subtree with most of the weight is the article. A class or id is
only a boilerplate hint: it penalizes the slots within the element, but never removes the main slot or its ancestors.
"""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from viewtide.llm.dom import (
    FURNITURE,
    HINTED,
    NAMED,
    PLAIN,
    Block,
    Tree,
    align,
    tree_of,
)

_ARTICLE_SHARE = 0.8
_PROSE_WEIGHTS = {PLAIN: 1.0, HINTED: 1 / 16, NAMED: 1 / 64, FURNITURE: 0.0}
_ARTICLE_TAG_WEIGHT = 16
# Minimum prose for an element with only boilerplate class or id names to qualify as the article.
_NAMED_PROSE_THRESHOLD = 300
_TIMESTAMP_LINE_MAX_LETTERS = 30


class Wrapper(NamedTuple):
    """A host's template: its ``seed`` tree, mean ``varying`` prose per slot, and ``constants`` as (slot, text) pairs."""

    seed: str | None = None
    varying: Mapping[int, float] = {}
    constants: Collection[tuple] = ()


def select_article_blocks(
    shape: str, blocks: Sequence[Block], wrapper: Wrapper = Wrapper()
) -> list[int]:
    """Return the indices of the article's blocks. A block's ``text`` may be any key comparable with the constants."""
    tree = tree_of(shape)
    slots = align(shape, wrapper.seed)
    weights = [
        wrapper.varying.get(slot, node_prose)
        for slot, node_prose in zip(slots, _measure_prose_per_node(tree, blocks))
    ]
    is_boilerplate = _flag_boilerplate_nodes(tree, weights)
    weights = [
        0 if dropped else weight for weight, dropped in zip(weights, is_boilerplate)
    ]
    article_nodes, has_article_tag = _find_article_nodes(tree, weights)

    content_indices = [
        i for i, block in enumerate(blocks) if not is_boilerplate[block.node]
    ]
    constant_indices = {
        i
        for i in content_indices
        if (slots[blocks[i].node], blocks[i].text) in wrapper.constants
    }
    article_indices = [i for i in content_indices if blocks[i].node in article_nodes]
    varying_positions = [
        position
        for position, i in enumerate(article_indices)
        if i not in constant_indices
    ]
    # If most of the article is constant, the host's pages are near-duplicates, so nothing is trimmed as template text.
    if varying_positions and sum(
        blocks[i].prose for i in article_indices if i in constant_indices
    ) < sum(weights[article_nodes.start : article_nodes.stop]):
        start = varying_positions[0]
        while start and blocks[article_indices[start - 1]].heading > 1:
            start -= 1
        article_indices = article_indices[start : varying_positions[-1] + 1]
    headline_indices = [
        i
        for i in content_indices
        if blocks[i].heading == 1 and i not in constant_indices and not has_article_tag
    ]
    return sorted({*article_indices, *headline_indices})


def remove_boilerplate(shape: str, blocks: Sequence[Block]) -> list[Block]:
    """Remove boilerplate blocks based on the page alone, without a host template."""
    is_boilerplate = _flag_boilerplate_nodes(
        tree := tree_of(shape), _measure_prose_per_node(tree, blocks)
    )
    return [block for block in blocks if not is_boilerplate[block.node]]


def compute_content_fingerprint(shape: str, blocks: Sequence[Block]) -> int:
    """Hash a page's text, ignoring boilerplate and short non-heading lines with digits, such as timestamps and counts."""

    def is_timestamp_or_count(text: str) -> bool:
        is_short = (
            len(text) < 2 * _TIMESTAMP_LINE_MAX_LETTERS
            and sum(map(str.isalpha, text)) < _TIMESTAMP_LINE_MAX_LETTERS
        )
        return is_short and any(map(str.isdigit, text))

    content_lines = (
        block.text
        for block in remove_boilerplate(shape, blocks)
        if block.heading or not is_timestamp_or_count(block.text)
    )
    return int.from_bytes(
        hashlib.sha256("\n".join(content_lines).encode()).digest()[:8], signed=True
    )


def _measure_prose_per_node(tree: Tree, blocks: Sequence[Block]) -> list[int]:
    prose = [0] * len(tree.labels)
    for block in blocks:
        prose[block.node] += block.prose
    return prose


def _get_tag_name(tree: Tree, node: int) -> str:
    return tree.labels[node].partition(".")[0]


def _flag_boilerplate_nodes(tree: Tree, weights: Sequence[float]) -> list[bool]:
    """Flag each node within an element that has a boilerplate hint and is not the main slot or one of its ancestors."""
    nodes = range(len(weights))
    multipliers = [1.0] * len(nodes)
    in_content_tag = [False] * len(nodes)
    in_named_boilerplate = [False] * len(nodes)
    for node, parent, hint in zip(nodes, tree.parents, tree.hints):
        multipliers[node] = multipliers[parent] * _PROSE_WEIGHTS[hint]
        in_content_tag[node] = in_content_tag[parent] or _get_tag_name(tree, node) in (
            "article",
            "main",
        )
        in_named_boilerplate[node] = in_named_boilerplate[parent] or hint == NAMED
    requires_content_tag = any(
        in_tag and multiplier == 1
        for in_tag, multiplier in zip(in_content_tag, multipliers)
    )

    def score_node(node: int) -> float:
        if (
            requires_content_tag
            and not in_content_tag[node]
            or in_named_boilerplate[node]
            and weights[node] < _NAMED_PROSE_THRESHOLD
        ):
            return 0
        return (
            weights[node]
            * multipliers[node]
            * (
                _ARTICLE_TAG_WEIGHT
                if in_content_tag[node] and not in_named_boilerplate[node]
                else 1
            )
        )

    node, main_slot_path = max(nodes, key=score_node), set()
    while node:
        main_slot_path.add(node)
        node = tree.parents[node]
    is_boilerplate = [False] * len(nodes)
    for node, parent, hint in zip(nodes, tree.parents, tree.hints):
        is_boilerplate[node] = (
            is_boilerplate[parent] or hint != PLAIN and node not in main_slot_path
        )
    return is_boilerplate


def _find_article_nodes(tree: Tree, weights: Sequence[float]) -> tuple[range, bool]:
    """Return the node range of the article's subtree, and whether it was identified by an <article> tag."""
    subtree_weights = list(weights)
    subtree_ends = list(range(1, len(weights) + 1))
    for node in reversed(range(1, len(weights))):
        parent = tree.parents[node]
        subtree_weights[parent] += subtree_weights[node]
        subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node])
    for node, subtree_weight in enumerate(subtree_weights):
        if (
            2 * subtree_weight > subtree_weights[0]
            and _get_tag_name(tree, node) == "article"
        ):
            return range(node, subtree_ends[node]), True
    article_root = max(
        (
            node
            for node, subtree_weight in enumerate(subtree_weights)
            if subtree_weight > _ARTICLE_SHARE * subtree_weights[0]
        ),
        default=0,
    )
    # Expand to parents with prose of their own: a nested list or box is only part of the article, even if it has most of the weight.
    while article_root and weights[tree.parents[article_root]]:
        article_root = tree.parents[article_root]
    return range(article_root, subtree_ends[article_root]), False
