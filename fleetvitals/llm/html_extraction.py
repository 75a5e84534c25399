"""Main-text extraction from web pages using gradient-boosted trees over DOM node features.

The model predicts, for each node, whether its subtree contains main text. Per-node predictions can be inconsistent, so
they are decoded jointly into the most likely selection in which no selected node has a dropped ancestor. The model is
fitted on a bounded sample of labelled pages; extraction is a row-wise map.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if, inline, struct
from pyspark.sql.pandas.types import from_arrow_type

from fleetvitals.llm.attribute_tokens import (
    ElementAttributes,
    TokenModel,
    fit_token_model,
)
from fleetvitals.llm.batches import map_text_batches
from fleetvitals.llm.boosting import BoostedTrees, fit_trees
from fleetvitals.llm.dom import (
    MONOTONE_CONSTRAINTS,
    DomForest,
    compute_node_features,
    parse_pages,
)
from fleetvitals.llm.sampling import bounded_sample
from fleetvitals.runtime import repartition_small_scan, materialize

_ELEMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(ElementAttributes._fields, pa.string()),
        "main": pa.bool_(),
        "container": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Extractor:
    """A fitted extractor: the boosted ``trees`` and the attribute token model (``tokens``) behind some of their features."""

    tokens: TokenModel
    trees: BoostedTrees

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = parse_pages(pages, self.tokens)
        selected = select_main_nodes(
            forest.parent,
            forest.depth,
            self.trees.log_odds(compute_node_features(forest, self.tokens)),
        )
        return _join_selected_text(forest, selected, len(pages))


def fit_extractor(
    labelled_df: DataFrame, sample_pages: int = 2000, nodes_per_page: int = 200
) -> Extractor:
    """Fit an extractor on pages (``html``, ``main_text``). A text node is labelled main if ``main_text`` contains it.

    Uses at most ``sample_pages`` pages and ``nodes_per_page`` nodes per page. Rows with a null are ignored, and a model
    fitted on no data keeps all visible text. Use `layouts.generate_layout_samples` if no labelled pages are available.
    """

    def label_nodes(
        page: dict, token_model: TokenModel | None
    ) -> tuple[DomForest, np.ndarray, np.ndarray]:
        """Return the parsed page, the main-text character count of each subtree, and the sampled node indices."""
        forest = parse_pages([page["html"]], token_model)
        main_text = f" {_collapse_whitespace(page['main_text'])} "
        is_main = np.zeros(len(forest.parent), bool)
        is_main[list(forest.text)] = [
            f" {_collapse_whitespace(text)} " in main_text
            for text in forest.text.values()
        ]
        sampled_nodes = np.linspace(
            0, len(is_main) - 1, min(len(is_main), nodes_per_page), dtype=int
        )
        return forest, forest.below(forest.chars * is_main), sampled_nodes

    def extract_labelled_attributes(page: dict) -> list[tuple]:
        forest, main_chars, sampled_nodes = label_nodes(page, None)
        is_container = (2 * main_chars > main_chars[0]) & (
            3 * main_chars > 2 * forest.below(forest.chars)
        )
        return [
            (*forest.names[forest.named[n]], bool(main_chars[n]), bool(is_container[n]))
            for n in sampled_nodes
            if forest.named[n]
        ]

    def build_training_examples(page: dict) -> bytes:
        forest, main_chars, sampled_nodes = label_nodes(page, token_model)
        return np.column_stack(
            (main_chars > 0, compute_node_features(forest, token_model))
        )[sampled_nodes].tobytes()

    def map_sample(
        func: Callable[[dict], object], return_type: pa.DataType
    ) -> DataFrame:
        def map_batch(pages: pa.Array) -> pa.Array:
            return pa.array([func(page) for page in pages.to_pylist()], return_type)

        return sample_df.select(
            arrow_udf(map_batch, from_arrow_type(return_type))(struct("*")).alias(
                "found"
            )
        )

    sample_df = bounded_sample(
        labelled_df.select("html", "main_text").dropna(), sample_pages, col("html")
    )
    sample_df = repartition_small_scan(materialize(sample_df))
    grouped_elements = (
        map_sample(extract_labelled_attributes, pa.list_(_ELEMENT_TYPE))
        .select(inline("found"))
        .groupBy(*ElementAttributes._fields)
    )
    counts = sorted(
        grouped_elements.agg(
            count("*"), count_if("main"), count_if("container")
        ).collect()
    )
    token_model = fit_token_model(
        [ElementAttributes(*row[:3]) for row in counts],
        np.reshape([row[3:] for row in counts], (-1, 3)),
    )

    num_columns = 1 + compute_node_features(parse_pages([""]), token_model).shape[1]
    serialized_examples = sorted(
        map_sample(build_training_examples, pa.binary()).toArrow()[0].to_pylist()
    )
    examples = np.frombuffer(b"".join(serialized_examples), np.float32).reshape(
        -1, num_columns
    )
    constraints = MONOTONE_CONSTRAINTS + (0,) * (
        num_columns - 1 - len(MONOTONE_CONSTRAINTS)
    )
    trees = fit_trees(
        examples[:, 1:],
        examples[:, 0] > 0,
        constraints,
        trees=100,
        depth=6,
        rate=0.15,
        feature_share=0.6,
    )
    return Extractor(token_model, trees)


def extract_main_text(
    pages_df: DataFrame, model: Extractor, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the main text of each full page, replacing any existing column of that name.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Pages that are null, empty or have no main text yield an empty string. All rows are preserved, including duplicates,
    and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(model.main_texts(html_batch.to_pylist()), pa.string())

    return pages_df.withColumn(
        "text", map_text_batches(extract_batch, html_col, "string")
    )


def select_main_nodes(
    parent: np.ndarray, depth: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes that maximise total log odds, given that a selected node's parent must be selected.

    A bottom-up pass computes the best score of each subtree with its root selected; a top-down pass selects the nodes.
    """
    levels = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )[1:]
    subtree_scores = log_odds.astype(float)
    for level in reversed(levels):
        np.add.at(subtree_scores, parent[level], np.maximum(subtree_scores[level], 0))
    selected = subtree_scores >= 0
    for level in levels:
        selected[level] &= selected[parent[level]]
    return selected


def _join_selected_text(
    forest: DomForest, selected: np.ndarray, num_pages: int
) -> list[str]:
    text_nodes = np.flatnonzero(selected & forest.has("text"))
    block_starts = np.diff(forest.block[text_nodes], prepend=-1) != 0
    fragments_by_page = [[] for _ in range(num_pages)]
    for node, page, is_block_start in zip(
        text_nodes.tolist(), forest.page[text_nodes].tolist(), block_starts.tolist()
    ):
        fragments_by_page[page] += (" " * is_block_start, forest.text[node])
    return [_collapse_whitespace("".join(fragments)) for fragments in fragments_by_page]


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
