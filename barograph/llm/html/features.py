"""DOM node features for the tree models, vectorised over a batch of pages."""

import re
from operator import attrgetter

import numpy as np
import pandas as pd

from barograph.llm.batches import counts_to_offsets, counts_to_parent_indices
from barograph.llm.html.dom import TEXT, Node
from barograph.llm.html.hints import CONTENT, BOILERPLATE_MASK, HEADER, ROLE_BITS

_TAG_GROUPS = {
    "text": (TEXT,),
    "paragraph": ("p",),
    "headline": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "li", "dl", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tr", "td", "th"),
    "quotation": ("blockquote", "pre", "figure", "figcaption"),
    "article": ("article",),
}
_SENTENCE_END = re.compile(r"[.!?。][\"'”’»)]?$")

Features = dict[str, np.ndarray]


class NodeTable:
    """The concatenated nodes of one or more pages, with the tree structure stored as arrays."""

    def __init__(self, pages: list[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        self.index = np.arange(len(self.nodes))
        self.page = counts_to_parent_indices([len(page) for page in pages])
        self.roots = counts_to_offsets([len(page) for page in pages])[:-1]
        self.root = self.roots[self.page]
        self.parent, self.end = (
            self.field("parent") + self.root,
            self.field("end") + self.root,
        )
        self.depth, self.roles = self.field("depth"), self.field("roles")

        codes, tags = pd.factorize(np.array([node.tag for node in self.nodes], object))
        self.is_a = {
            group: np.isin(tags, names)[codes] for group, names in _TAG_GROUPS.items()
        }
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self.own_prose = np.maximum(self.own_chars - self.field("link_chars"), 0)
        self.chars, self.prose = self.in_subtree(self.own_chars), self.in_subtree(
            self.own_prose
        )
        self.blocks = self.in_subtree(self.is_a["text"])

    def field(self, name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), self.nodes), np.int64, len(self.nodes))

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def in_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def best_in_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first highest-scoring node in its page."""
        is_best = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        page_argmax = np.minimum.reduceat(
            np.where(is_best, self.index, len(scores)), self.roots
        )
        return page_argmax[self.page]

    def contains(self, node_indices: np.ndarray) -> np.ndarray:
        return (self.index <= node_indices) & (node_indices < self.end)

    def page_share(self, prose_chars: np.ndarray) -> np.ndarray:
        return _ratio(prose_chars, self.prose[self.root])


def node_features(table: NodeTable) -> np.ndarray:
    """Build the feature matrix, with one row per node."""
    density = _density_features(table)
    wrapper = _outermost_wrapper(table)
    siblings = {
        name: values[wrapper]
        for name, values in _sibling_features(table, density).items()
    }
    local_features = density | siblings
    container = table.parent[wrapper]
    features = {
        **table.is_a,
        **{f"below_{group}": table.on_path(mask) for group, mask in table.is_a.items()},
        **local_features,
        **{
            f"container_{name}": values[container]
            for name, values in local_features.items()
        },
        **_attribute_features(table),
        **_position(table),
    }
    return np.column_stack([values.astype(np.float32) for values in features.values()])


def _outermost_wrapper(table: NodeTable) -> np.ndarray:
    """Find each node's highest ancestor with no additional text, used for its sibling features."""
    wrapper = np.where(
        table.blocks[table.parent] == table.blocks, table.parent, table.index
    )
    for _ in range(int(table.depth.max()).bit_length()):
        wrapper = wrapper[wrapper]
    return wrapper


def _density_features(table: NodeTable) -> Features:
    """Compute text and link density features. Prose means text outside links."""
    tag_counts = table.in_subtree(table.field("inline_tags") + ~table.is_a["text"])
    ends_sentence = np.array(
        [bool(_SENTENCE_END.search(node.text[-2:])) for node in table.nodes]
    )
    return {
        "log_chars": np.log1p(table.chars),
        "log_blocks": np.log1p(table.blocks),
        "log_chars_per_tag": np.log1p(_ratio(table.chars, tag_counts)),
        "link_density": _ratio(table.chars - table.prose, table.chars),
        "closed_block_share": _ratio(table.in_subtree(ends_sentence), table.blocks),
        "paragraph_share": _ratio(
            table.in_subtree(table.is_a["paragraph"]), table.blocks
        ),
        "page_share": table.page_share(table.prose),
        "has_controls": table.in_subtree(table.field("controls")) > 0,
    }


def _attribute_features(table: NodeTable) -> Features:
    """Compute features from the roles inferred from tags and attributes.

    Boilerplate-named wrappers such as ``has-sidebar`` also contain the article, so they are
    counted separately.
    """
    is_boilerplate = table.roles & BOILERPLATE_MASK > 0
    is_content = table.roles & CONTENT > 0
    wraps_article = table.contains(_find_headline(table))
    inline_boilerplate_chars = table.in_subtree(table.field("furniture_chars"))
    return {
        **{f"named_{role}": table.roles & bit > 0 for role, bit in ROLE_BITS.items()},
        "below_furniture": table.on_path(is_boilerplate & ~wraps_article),
        "below_wrapper": table.on_path(is_boilerplate & wraps_article),
        "below_header": table.on_path(table.roles & HEADER > 0),
        "below_content": table.on_path(is_content & ~is_boilerplate),
        "holds_content": table.in_subtree(is_content & ~is_boilerplate) > 0,
        "page_names_content": table.in_subtree(is_content & ~is_boilerplate)[table.root]
        > 0,
        "page_names_furniture": table.in_subtree(is_boilerplate)[table.root] > 0,
        "inline_furniture_share": _ratio(inline_boilerplate_chars, table.chars),
    }


def _sibling_features(table: NodeTable, density: Features) -> Features:
    """Compute features that compare each node with its siblings.

    These help detect comments and teasers, which appear as runs of similar multi-block containers.
    """
    signatures = np.array(
        [f"{node.tag} {node.classes}" for node in table.nodes], object
    )
    group_ids = pd.factorize(
        pd.factorize(signatures)[0] * len(signatures) + table.parent
    )[0]
    group_sizes = np.bincount(group_ids)[group_ids]
    sibling_counts = table.in_children(np.ones(len(signatures)))[table.parent]
    paragraph_counts = table.in_children(table.is_a["paragraph"])[table.parent]

    has_next = table.end < table.end[table.parent]
    next_sibling = np.where(has_next, table.end, -1)
    prev_sibling = np.full(len(signatures), -1)
    prev_sibling[next_sibling[has_next]] = table.index[has_next]
    features = {
        "log_siblings": np.log1p(sibling_counts),
        "look_alike_share": _ratio(group_sizes, sibling_counts),
        "below_repeated_container": table.on_path(
            (group_sizes > 1) & (table.blocks > 1)
        ),
        "paragraph_siblings": _ratio(paragraph_counts, sibling_counts),
        "parent_share": _ratio(table.chars, table.chars[table.parent]),
    }
    for side, neighbour in (("next", next_sibling), ("previous", prev_sibling)):
        for name in ("log_chars", "link_density"):
            features[f"{side}_{name}"] = np.where(
                neighbour >= 0, density[name][neighbour], -1
            )
    return features


def _position(table: NodeTable) -> Features:
    """Compute each node's position in the page and relative to four landmarks: the headline, its
    two nearest containers, and the element with the most prose in its direct child paragraphs.
    """
    headline = _find_headline(table)
    story = _find_container(table, headline)
    frame = _find_container(table, story)
    core = table.best_in_page(table.in_children(table.prose * (table.blocks == 1)))
    landmarks = {"headline": headline, "story": story, "frame": frame, "core": core}

    offsets = counts_to_offsets(table.own_prose)
    features = {
        "depth": table.depth,
        "prose_before": table.page_share(offsets[:-1] - offsets[table.root]),
        "prose_after": table.page_share(
            offsets[table.end[table.root]] - offsets[table.end]
        ),
        "story_blocks": np.minimum(table.blocks[story], 8),
    }
    for name, landmark in landmarks.items():
        is_after = table.index >= table.end[landmark]
        features |= {
            f"holds_{name}": table.contains(landmark),
            f"inside_{name}": (table.index >= landmark) & ~is_after,
            f"after_{name}": is_after,
            f"deeper_than_{name}": table.depth - table.depth[landmark],
            f"steps_from_{name}": table.depth - table.on_path(table.contains(landmark)),
            f"{name}_page_share": table.page_share(table.prose[landmark]),
        }
    return features


def _find_headline(table: NodeTable) -> np.ndarray:
    """Find the heading most likely to be the article title, falling back to the root."""
    is_heading = table.is_a["headline"] | table.is_a["heading"]
    in_content = table.on_path(table.roles & CONTENT > 0) > 0
    in_page_chrome = table.on_path(table.roles & (BOILERPLATE_MASK | HEADER) > 0) > 0
    scores = is_heading * (
        2 + 3 * table.is_a["headline"] + 2 * in_content - 2 * in_page_chrome
    )
    return table.best_in_page(
        scores + (scores > 0) * table.page_share(table.prose[table.parent])
    )


def _find_container(table: NodeTable, descendant: np.ndarray) -> np.ndarray:
    """Find the nearest ancestor of each page's ``descendant`` that has additional text blocks."""
    is_candidate = table.contains(descendant) & (
        table.blocks > table.blocks[descendant]
    )
    return table.best_in_page(is_candidate * table.depth)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
