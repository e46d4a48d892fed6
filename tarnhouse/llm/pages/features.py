"""Language-independent DOM node features for the main text classifier."""

import numpy as np

from tarnhouse.llm.pages.dom import Forest
from tarnhouse.llm.pages.markup import AttributeHint, NodeKind

# Boilerplate text is down-weighted by this factor when locating the densest part of a page.
_BOILERPLATE_WEIGHT = 0.002


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return one feature row per node, covering markup, subtree, siblings, ancestors and position."""
    layout = _Layout(forest)
    columns = [*layout.own(), *layout.siblings(), *layout.ancestors(), *layout.place()]
    return np.stack(columns, axis=1, dtype=np.float32)


def find_article_by_markup(forest: Forest) -> np.ndarray:
    """Return a mask of the non-boilerplate text nodes inside an ``article`` or ``main`` element."""
    layout = _Layout(forest)
    return (
        layout.is_text
        & layout.within(forest.kinds == NodeKind.ARTICLE)
        & ~layout.in_furniture
    )


class _Layout:
    def __init__(self, forest: Forest):
        self.forest = forest
        self.nodes = np.arange(len(forest.parents))
        self.roots = forest.nearest(forest.depths == 0)
        self.is_text = forest.kinds == NodeKind.TEXT
        self.own_chars = np.array([len(text) for text in forest.texts], np.int64)
        self.chars = forest.subtree_sum(self.own_chars)
        self.runs = forest.subtree_sum(self.is_text)
        self.page_share = _safe_ratio(self.chars, self.chars[self.roots])
        self.link_density = _safe_ratio(
            forest.subtree_sum(forest.link_chars), self.chars
        )

        self.is_content = (forest.kinds == NodeKind.ARTICLE) | (
            forest.hints == AttributeHint.CONTENT
        )
        self.is_header = (forest.kinds == NodeKind.HEADER) | (
            forest.hints == AttributeHint.HEADER
        )
        self.is_marked = (forest.kinds == NodeKind.FURNITURE) | (
            forest.hints == AttributeHint.FURNITURE
        )
        # A whole-page wrapper is not boilerplate, even if it is a form or has a class like "has-sidebar".
        wraps_page = self.holds(forest.kinds == NodeKind.TITLE) & (
            self.page_share > 0.5
        )
        is_site_header = self.is_header & ~self.within(self.is_content)
        self.in_furniture = self.within((self.is_marked | is_site_header) & ~wraps_page)

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.subtree_sum(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.forest.nearest(mask)]

    def own(self) -> list[np.ndarray]:
        forest = self.forest
        element = forest.nearest(~self.is_text)
        return [
            forest.kinds,
            forest.kinds[element],
            forest.hints[element],
            forest.depths,
            self.chars,
            self.runs,
            self.page_share,
            self.link_density,
            _safe_ratio(self.chars, forest.ends - self.nodes),
            self.holds(forest.kinds == NodeKind.TITLE),
        ]

    def siblings(self) -> list[np.ndarray]:
        parents = self.forest.parents
        ends = self.forest.ends
        element = self.forest.nearest(~self.is_text)
        has_next = ends < ends[parents]
        next_sibling = np.where(has_next, ends, self.nodes)
        previous_sibling = self.nodes.copy()
        previous_sibling[next_sibling[has_next]] = self.nodes[has_next]
        sibling_count = np.bincount(parents, minlength=len(parents))[parents]
        columns = [
            sibling_count,
            _safe_ratio(self.chars[parents] - self.chars, sibling_count - 1),
            self.link_density[parents],
            self.link_density[previous_sibling],
            self.link_density[next_sibling],
        ]
        return [column[element] for column in columns]

    def ancestors(self) -> list[np.ndarray]:
        is_candidate_text = self.is_text & ~self.in_furniture
        columns = [
            self.in_furniture,
            self.holds(is_candidate_text),
            self.within(self.is_header),
        ]
        for content_mask in (self.is_content, self.forest.kinds == NodeKind.ARTICLE):
            has_content_text = self.holds(is_candidate_text & self.within(content_mask))
            columns.append(
                np.where(has_content_text[self.roots], has_content_text, 0.5)
            )
        return columns

    def place(self) -> list[np.ndarray]:
        """Return each node's position features relative to the page's container with the most prose."""
        forest = self.forest
        containers = forest.nearest(
            np.isin(forest.kinds, (NodeKind.GENERIC, NodeKind.ARTICLE, NodeKind.CELL))
        )
        containers = np.where(
            self.runs[containers] > 1,
            containers,
            forest.nearest(self.runs > 1)[containers],
        )
        weights = np.where(self.in_furniture, _BOILERPLATE_WEIGHT, 1)
        non_link_chars = self.own_chars - forest.link_chars
        prose_scores = np.bincount(
            containers, non_link_chars * weights, len(containers)
        )
        main_container = np.lexsort((-prose_scores, self.roots))[self.roots]
        title = np.lexsort(
            (self.in_furniture, forest.kinds != NodeKind.TITLE, self.roots)
        )[self.roots]
        title_container = forest.nearest(self.runs > self.runs[title])[title]
        return [
            prose_scores[containers] / np.maximum(prose_scores[main_container], 1e-9),
            (self.nodes - self.roots) / (forest.ends[self.roots] - self.roots),
            *(
                self._side_of(node)
                for node in (
                    main_container,
                    forest.parents[main_container],
                    title,
                    title_container,
                )
            ),
        ]

    def _side_of(self, reference_nodes: np.ndarray) -> np.ndarray:
        """Return -1 before the reference node, 1 after it, and 0 for its ancestors and subtree."""
        ends = self.forest.ends
        return (self.nodes >= ends[reference_nodes]).astype(int) - (
            ends <= reference_nodes
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
