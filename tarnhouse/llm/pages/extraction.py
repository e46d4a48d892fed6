"""Training and inference for the model that labels DOM nodes as main text.

The ensemble scores each node independently, so it may reject a sidebar but accept a paragraph
inside it. Decoding picks the most likely labeling in which an element contains main text if and
only if at least one of its children does.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import to_list_array, map_texts, chunk_texts
from tarnhouse.llm.labels import sample_by_hash
from tarnhouse.llm.pages.dom import Forest
from tarnhouse.llm.pages.features import find_article_by_markup, extract_node_features
from tarnhouse.llm.pages.layouts import MAIN, practice_page
from tarnhouse.llm.pages.markup import NodeKind
from tarnhouse.llm.trees import BoostingConfig, Ensemble, fit_ensemble

_EXAMPLES_SCHEMA = "page bigint, node bigint, features array<float>, label boolean"


@dataclass(frozen=True)
class Extractor:
    """A tree ensemble over DOM node features. Model size depends only on the ``BoostingConfig``."""

    ensemble: Ensemble

    def main_text(self, html: Column | str) -> Column:
        """Extract the whole page's main text, one block per line, or "" if it is null or has none.

        Character references are decoded, whitespace within a block is collapsed to one space, and
        a line break ends a block. Malformed markup is parsed on a best-effort basis.
        """

        def extract(pages: pa.Array) -> pa.Array:
            forest = Forest.parse(pages.to_pylist())
            keep_mask = decode(
                forest, self.ensemble.log_odds(extract_node_features(forest))
            )
            return pa.array(forest.page_texts(keep_mask), pa.string())

        return map_texts(extract, "string", html, piece_bytes=512 * 1024)


def fit_extractor(
    pages: DataFrame,
    sample_size: int = 200,
    num_synthetic_pages: int = 1500,
    nodes_per_page: int = 30,
    boosting: BoostingConfig = BoostingConfig(trees=40, depth=6, learning_rate=0.35),
) -> Extractor:
    """Train on up to ``sample_size`` distinct ``html`` pages plus ``num_synthetic_pages`` generated ones.

    Sampled pages are weakly labeled by their ``article`` or ``main`` element, and are skipped if
    they have neither. At most ``nodes_per_page`` nodes of each page are collected to the driver.
    """
    keyed_pages = pages.select(F.xxhash64("html").alias("page"), "html").dropna()
    sampled_keys = sample_by_hash(
        keyed_pages.select("page").distinct(), "page", sample_size
    )
    sampled_pages = keyed_pages.join(sampled_keys, "page").distinct()

    def build_sampled_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["html"])
        ):
            forest = Forest.parse(chunk["html"].to_pylist())
            is_main = find_article_by_markup(forest)
            has_article = forest.subtree_sum(is_main)[forest.depths == 0] > 0
            yield _sample_training_examples(
                forest, chunk["page"], is_main, has_article * nodes_per_page
            )

    def build_synthetic_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seeds in (batch["id"] for batch in batches):
            forest = Forest.parse(map(practice_page, seeds.to_pylist()))
            is_main = np.array([text.startswith(MAIN) for text in forest.texts])
            yield _sample_training_examples(
                forest, seeds, is_main, np.full(len(seeds), nodes_per_page)
            )

    synthetic_examples = pages.sparkSession.range(num_synthetic_pages).mapInArrow(
        build_synthetic_examples, _EXAMPLES_SCHEMA
    )
    examples = (
        sampled_pages.mapInArrow(build_sampled_examples, _EXAMPLES_SCHEMA)
        .union(synthetic_examples)
        .toArrow()
    )
    examples = examples.sort_by([("page", "ascending"), ("node", "ascending")])
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return Extractor(fit_ensemble(features, examples["label"].to_numpy(), boosting))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the sum of ``log_odds``. A tie keeps nothing.

    The bottom-up pass scores each element as its own log-odds plus its children's positive scores,
    or plus the best child's score if none is positive. The top-down pass keeps a node only if its
    parent is kept.
    """
    parents = forest.parents
    order = np.argsort(forest.depths, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(forest.depths))[:-1])
    scores = np.zeros(len(order))
    child_gains = np.zeros(len(order))
    best_child_scores = np.where(forest.kinds == NodeKind.TEXT, 0, -np.inf)
    for depth, nodes in reversed(list(enumerate(levels))):
        scores[nodes] = log_odds[nodes] + np.where(
            child_gains[nodes] > 0, child_gains[nodes], best_child_scores[nodes]
        )
        if depth:
            np.add.at(child_gains, parents[nodes], scores[nodes].clip(min=0))
            np.maximum.at(best_child_scores, parents[nodes], scores[nodes])
    keep_mask = scores > 0
    for nodes in levels[1:]:
        is_best = scores[nodes] == best_child_scores[parents[nodes]]
        keep_mask[nodes] = keep_mask[parents[nodes]] & (keep_mask[nodes] | is_best)
    return keep_mask


def _sample_training_examples(
    forest: Forest, page_keys: pa.Array, is_main: np.ndarray, quotas: np.ndarray
) -> pa.RecordBatch:
    """Sample nodes containing text, up to each page's quota, and return their features and labels."""
    page_indices = forest.page_numbers()
    nonempty_nodes = np.flatnonzero(forest.subtree_sum(forest.kinds == NodeKind.TEXT))
    nodes_by_page = np.split(
        nonempty_nodes,
        np.searchsorted(page_indices[nonempty_nodes], np.arange(1, len(page_keys))),
    )
    nodes = np.concatenate(
        [
            np.random.default_rng(abs(key)).permutation(page_nodes)[:quota]
            for key, page_nodes, quota in zip(
                page_keys.to_pylist(), nodes_by_page, quotas, strict=True
            )
        ]
    )
    features = extract_node_features(forest)[nodes]
    return pa.record_batch(
        {
            "page": page_keys.take(page_indices[nodes]),
            "node": nodes,
            "features": to_list_array(
                features.ravel(), np.full(len(nodes), features.shape[1])
            ),
            "label": forest.subtree_sum(is_main)[nodes] > 0,
        }
    )
