"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a graph node whose terminal capacities are the classifier's costs for the two
labels. Edges between adjacent blocks, and between siblings in the element tree, penalize differing
labels. Unlike independent per-block classification, the cut therefore keeps short or link-heavy
lines inside an article and drops long ones surrounded by menus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.matrices import to_matrix
from modelyard.functions.numeric import random_uniform
from modelyard.llm.frames import column, map_texts, with_outputs
from modelyard.llm.html_blocks import CUES, Page
from modelyard.llm.html_features import FEATURES, block_features
from modelyard.llm.kernels import as_strings
from modelyard.llm.min_cut import min_cut_source_side

# Classifier weights fitted on 3,000 synthetic pages with ground-truth main text.
DEFAULT_WEIGHTS = {
    "constant": -2.29,
    "length": 1.24,
    "sentence": -1.68,
    "heading": -0.39,
    "links": -4.74,
    "links_around": -4.09,
    "headline": 4.0,
    "in_story": 3.26,
    "near_story": 4.41,
    "own_article": 0.95,
    "other_article": -1.31,
    "beside_article": -0.2,
    "announced": -8.91,
    "counted": -6.85,
    "landmark": -5.49,
    "form": -3.92,
    "header": -2.98,
    "talk": -6.32,
    "advert": -5.18,
    "frame": -3.1,
    "notice": -4.35,
    "anchor": 4.15,
}

# Penalties for differing labels: a fixed cost for adjacency and a maximum cost for tree proximity.
ADJACENCY_COST, PROXIMITY_COST = 0.1, 0.7

# Precision of the prior centred on the current weights, for ground-truth and weak labels.
LABELLED_PRECISION, GUESSED_PRECISION = 1.0, 400.0

_CAPACITY_UNIT = 100


def smoothness_edges(page: Page) -> Iterator[tuple[int, int, float]]:
    """Yield edges between adjacent blocks, and between siblings separated by nested blocks."""
    last_child = {}
    for idx, block in enumerate(page.blocks):
        if idx:
            yield idx - 1, idx, ADJACENCY_COST + PROXIMITY_COST / max(
                block.steps - 1, 1
            ) ** 2
        parent = page.elements[block.element].parent
        if last_child.get(parent, idx) < idx - 1:
            yield last_child[parent], idx, PROXIMITY_COST / 2
        last_child[parent] = idx


def _infer_weak_label(features: Sequence[float]) -> bool | None:
    """Infer a block's label from semantic markup, or return None if it is ambiguous."""
    by_name = dict(zip(FEATURES, features))
    if by_name["landmark"] > 0.95:
        return False
    penalties = (by_name[name] for name in (*CUES, "links", "announced", "counted"))
    return (
        True
        if min(by_name["own_article"], by_name["in_story"], 1 - max(penalties)) > 0.95
        else None
    )


def labelled_blocks(pages: pa.Array, texts: pa.Array) -> tuple[list, list]:
    """Return block features and labels, using ground-truth text or falling back to markup."""
    examples, labels = [], []
    for page, text in zip(map(Page, as_strings(pages)), texts.to_pylist()):
        content_blocks = set((text or "").split("\n\n"))
        for block, features in zip(page.blocks, block_features(page)):
            label = (
                _infer_weak_label(features)
                if text is None
                else block.text in content_blocks
            )
            if label is not None:
                examples.append([*map(float, features)])
                labels.append(label)
    return examples, labels


def fit_weights(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, precision: float
) -> np.ndarray:
    """Fit a logistic regression regularized towards `prior`, using bounded Newton steps."""
    weights = prior
    for _ in range(40):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features
        gradient = (probs - labels) @ features + precision * (weights - prior)
        step = np.linalg.solve(hessian + precision * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return weights


@dataclass(frozen=True)
class Extractor:
    """Extracts main text using a logistic classifier with `weights` over the block `FEATURES`.

    `smoothness` scales the edge costs; at 0, each block is classified independently.
    """

    weights: tuple[float, ...] = tuple(DEFAULT_WEIGHTS[name] for name in FEATURES)
    smoothness: float = 1.0

    def fit(
        self,
        pages: DataFrame,
        html_column: str = "html",
        text_column: str | None = None,
        sample_pages: int = 1000,
        sample_blocks: int = 20_000,
    ) -> "Extractor":
        """Fit the classifier to the ground-truth text in `text_column`, or adapt it to a crawl.

        Without ground truth, weak labels come from unambiguous semantic markup and the weights
        stay close to their current values. Both modes train on at most `sample_blocks` blocks from
        about `sample_pages` pages, each sampled by hash. If no block is labelled, the extractor is
        returned unchanged.
        """
        columns = column(html_column), (
            column(text_column) if text_column else F.lit(None)
        )
        inputs = pages.select(*(col.cast("string") for col in columns)).toDF(
            "html", "text"
        )
        page_sample = inputs.filter(
            random_uniform(0, "html") * pages.count() < sample_pages
        ).distinct()
        blocks = map_texts(
            page_sample, labelled_blocks, "features array<double>, content boolean"
        )
        sample = (
            blocks.orderBy(F.xxhash64("features", "content"))
            .limit(sample_blocks)
            .toArrow()
        )
        if not len(sample):
            return self
        features = to_matrix(sample["features"])
        labels = np.asarray(sample["content"])
        precision = LABELLED_PRECISION if text_column else GUESSED_PRECISION
        weights = fit_weights(features, labels, np.array(self.weights), precision)
        return replace(self, weights=tuple(weights.round(6).tolist()))

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add each full page's main `text` and `n_chars`, replacing columns with those names.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined in document order with a blank line. Null, empty and boilerplate-only pages produce
        an empty string. Malformed markup is parsed on a best-effort basis, and blocks with tied
        label costs are dropped. Pages are not deduplicated. Empty input produces an empty result.
        """

        def extract_batch(html: pa.Array) -> tuple[list[str], list[int]]:
            texts = [self.main_text(page) for page in as_strings(html)]
            return texts, [len(text) for text in texts]

        html = column(html_column).cast("string")
        return with_outputs(pages, extract_batch, "text string, n_chars long", [html])

    def log_odds(self, page: Page) -> Iterator[float]:
        """Return each block's log-odds of being content (boilerplate cost minus content cost)."""
        return (
            math.sumprod(self.weights, features) for features in block_features(page)
        )

    def main_text(self, html: str) -> str:
        page = Page(html)
        edge_scale = _CAPACITY_UNIT * self.smoothness
        gains = [round(_CAPACITY_UNIT * logit) for logit in self.log_odds(page)]
        edges = (
            (a, b, round(edge_scale * cost)) for a, b, cost in smoothness_edges(page)
        )
        labelled = zip(page.blocks, min_cut_source_side(gains, edges))
        return "\n\n".join(block.text for block, is_content in labelled if is_content)
