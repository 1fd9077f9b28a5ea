"""Prune low-importance subtrees from a page layout using node statistics from the site style tree."""

from __future__ import annotations

from dataclasses import dataclass, field

# Decay factor, applied once per style, for the importance a node inherits from its text and children.
_ATTENUATION = 0.9
# A subtree with at least this fraction of a page's informative text is never pruned outright: it is the article
# or one of its ancestors.
_MAIN_CONTENT_SHARE = 1 / 3
# Minimum content score, even for text that never varies, so a host with identical pages still keeps its article.
_MIN_VALUE = 0.05


@dataclass
class Node:
    """A container node and its style tree statistics. `importance`, `size` and `value` cover its whole subtree."""

    node: int
    parent: int
    is_apart: bool
    pages: int
    styles: int
    presentation: float
    content: float
    characters: float
    children: list[Node] = field(default_factory=list)
    importance: float = 0.0
    size: float = 0.0
    value: float = 0.0

    @property
    def own_value(self) -> float:
        """Character count of the node's direct text, weighted by its content score."""
        return self.characters * max(self.content, _MIN_VALUE)


def select_content_nodes(
    nodes: list[Node], threshold: float, trust_markup: bool
) -> list[bool]:
    """Return a mask of the nodes whose direct text should be kept. `nodes` must list parents before children.

    Within the article, the threshold is relative to the article's importance, and nodes missing from most articles
    are not treated as boilerplate. This preserves an article's lists and tables however often it is duplicated.
    """
    for node in reversed(nodes):
        _compute_importance(node)
        if node.parent >= 0 and node.size and not (trust_markup and node.is_apart):
            nodes[node.parent].children.append(node)

    main_cutoff = _MAIN_CONTENT_SHARE * nodes[0].value
    keep_mask = [False] * len(nodes)
    stack: list[tuple[Node, Node | None]] = [(nodes[0], None)]
    while stack:
        node, article = stack.pop()
        min_score = (
            threshold
            if article is None
            else threshold * article.importance * (2 * node.pages > article.pages)
        )
        if node.importance < min_score and node.value < main_cutoff:
            continue
        keep_mask[node.node] = (
            node.content >= min_score or node.own_value >= main_cutoff
        )
        if article is None and node.value >= main_cutoff > max(
            (child.value for child in node.children), default=0
        ):
            article = node
        stack += [(child, article) for child in node.children]
    return keep_mask


def _compute_importance(node: Node) -> None:
    """Combine a node's presentation score with the size-weighted importance of its direct text and children."""
    node.size = node.characters + sum(child.size for child in node.children)
    node.value = node.own_value + sum(child.value for child in node.children)
    if node.size:
        weighted_sum = node.characters * node.content + sum(
            child.size * child.importance for child in node.children
        )
        has_multiple_parts = len(node.children) + bool(node.characters) > 1
        content_weight = _ATTENUATION**node.styles if has_multiple_parts else 1.0
        node.importance = (
            1 - content_weight
        ) * node.presentation + content_weight * weighted_sum / node.size
