"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node's subtree contains main text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a dropped comment section. Each page is therefore decoded jointly,
selecting the most likely labeling in which every kept node has a kept parent.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    CHUNK_BYTES,
    slice_by_size,
    byte_lengths,
    iter_text_chunks,
)
from moodmill.llm.corpus import encode_utf8
from moodmill.llm.dom import DomForest
from moodmill.sources.scratch import materialize, scratch_path

# A leaf's log-odds, or a split as (feature, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | tuple


class MainTextModel:
    """Gradient-boosted trees over `DomForest.features`, stored as plain Python values for scoring on executors."""

    def __init__(self, trees: Sequence[Tree]):
        self.trees = trees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_col: str = "html",
        text_col: str = "text",
        n_trees: int = 20,
        max_depth: int = 6,
    ) -> "MainTextModel":
        """Train on pages labeled with their main text, one block per line. Nulls are treated as empty strings.

        Use `moodmill.llm.page_layouts.generate_pages` if no labeled pages are available.
        """
        examples = pages.select(
            encode_utf8(F.col(html_col)).alias("text"),
            encode_utf8(F.col(text_col)).alias("main_text"),
        )
        labeled_nodes = materialize(
            examples.mapInArrow(_label_nodes, "features array<double>, label double")
        )
        if labeled_nodes.isEmpty():
            raise ValueError("there are no pages to learn from")
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=10,
            seed=0,
        )
        gbt_model = classifier.fit(
            labeled_nodes.withColumn("features", array_to_vector("features"))
        )

        # Saving the model and reading it back is the only public way to access its splits.
        path = scratch_path(pages.sparkSession, "trees")
        gbt_model.save(path)
        tree_nodes = {
            (tree_id, node.id): node
            for tree_id, node in pages.sparkSession.read.parquet(
                f"{path}/data"
            ).collect()
        }

        def build_tree(tree_id: int, weight: float, node_id: int = 0) -> Tree:
            node = tree_nodes[tree_id, node_id]
            if node.leftChild < 0:
                return 2 * weight * node.prediction
            subtrees = (
                build_tree(tree_id, weight, child_id)
                for child_id in (node.leftChild, node.rightChild)
            )
            return (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold[0],
                *subtrees,
            )

        return cls(
            [
                build_tree(tree_id, weight)
                for tree_id, weight in enumerate(gbt_model.treeWeights)
            ]
        )

    def main_text(self, html: Column | str) -> Column:
        """Return a column of each page's main text, one block per line in document order; empty if there is none."""

        @F.arrow_udf("string")
        def extract_batch(pages: pa.Array) -> pa.Array:
            forests = (
                _parse_pages(pages[chunk])
                for chunk in slice_by_size(byte_lengths(pages), CHUNK_BYTES)
            )
            return pa.array(
                [text for forest in forests for text in self.extract(forest)],
                pa.string(),
            )

        return extract_batch(
            encode_utf8(F.col(html) if isinstance(html, str) else html)
        )

    def extract(self, forest: DomForest) -> list[str]:
        features = [values.astype(float) for values in forest.features().values()]
        log_odds = sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(forest.parent)),
        )
        texts = [
            text if is_kept else None
            for text, is_kept in zip(forest.texts, decode_tree(forest.parent, log_odds))
        ]
        return [
            "\n".join(filter(None, texts[start:stop]))
            for start, stop in pairwise(forest.offsets)
        ]


def extract_main_text(
    pages: DataFrame,
    model: MainTextModel,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per page: the ``keep`` columns, the main ``text`` and ``n_chars`` (its length in code points).

    Character references are decoded, and whitespace within a block, including line breaks, is collapsed to one space.
    Null, empty and textless pages produce an empty string. Malformed HTML is parsed on a best-effort basis, with no
    limit on page length or depth. Rows are processed independently, so ids may be duplicated or null. Other columns
    are ignored, and empty input produces empty output. No shuffle is required.
    """
    extracted = pages.select(*keep, model.main_text(html_col).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def decode_tree(parent: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return the keep mask that maximizes total log-odds, subject to every kept node having a kept parent.

    Parents must precede their children, and a root is its own parent.
    """
    parents = parent.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent_node in enumerate(parents):
        keep_mask[node] &= keep_mask[parent_node]
    return keep_mask


def _predict_tree(tree: Tree, features: list[np.ndarray]) -> np.ndarray | float:
    if not isinstance(tree, tuple):
        return tree
    feature, threshold, left, right = tree
    return np.where(
        features[feature] <= threshold,
        _predict_tree(left, features),
        _predict_tree(right, features),
    )


def _parse_pages(pages: pa.Array) -> DomForest:
    return DomForest(page.decode(errors="replace") for page in pages.to_pylist())


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's features and label: whether a text node in its subtree matches a line of the main text."""
    for chunk in iter_text_chunks(batches):
        forest, is_main = _parse_pages(chunk["text"]), []
        for main_text, (start, stop) in zip(
            chunk["main_text"].to_pylist(), pairwise(forest.offsets)
        ):
            unmatched_lines = Counter(main_text.decode(errors="replace").split("\n"))
            for text in forest.texts[start:stop]:
                is_main.append(unmatched_lines[text] > 0)
                unmatched_lines[text] -= 1
        features = np.column_stack(list(forest.features().values())).astype(float)
        offsets = np.arange(0, features.size + 1, features.shape[1], dtype=np.int32)
        labels = (forest.below(np.array(is_main)) > 0).astype(float)
        yield pa.record_batch(
            {
                "features": pa.ListArray.from_arrays(offsets, features.ravel()),
                "label": labels,
            }
        )
