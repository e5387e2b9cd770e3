"""Extract the main text of web pages using gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each node is, or contains, main text. Per-node predictions can
be inconsistent, for example when a long user comment looks like an article but is inside a comment
section. Decoding therefore finds the most likely selection that also includes the ancestors of
every selected node.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickweave.llm import text
from tickweave.llm.boosting import BoostedTrees, fit_trees
from tickweave.llm.dom import Forest, extract_node_features
from tickweave.llm.frames import bounded_sample

BLOCK_SEPARATOR = "\n\n"
_PAGE_BATCH_SIZE = 200


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximizes total log odds. Parents must precede their children."""
    subtree_scores = list(log_odds)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] >= 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected = []
    for parent, score in zip(parents, subtree_scores):
        selected.append(score > 0 and (parent < 0 or selected[parent]))
    return selected


def iter_main_texts(model: BoostedTrees, pages: Sequence[str]) -> Iterator[str]:
    """Yield the main text of each page."""
    for start in range(0, len(pages), _PAGE_BATCH_SIZE):
        forest = Forest(pages[start : start + _PAGE_BATCH_SIZE])
        selected = decode(
            forest.parents, model.log_odds(extract_node_features(forest)).tolist()
        )
        for root in forest.roots:
            blocks = (
                forest.texts[node]
                for node in range(root, forest.ends[root])
                if selected[node]
            )
            yield BLOCK_SEPARATOR.join(filter(None, blocks))


def build_node_training_data(
    pages: Sequence[str], main_texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels. A node is positive if it contains a main text block."""
    forest, is_main = Forest(pages), []
    for root, main_text in zip(forest.roots, main_texts):
        main_blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
        is_main += [
            block in main_blocks for block in forest.texts[root : forest.ends[root]]
        ]
    return extract_node_features(forest), forest.holds(np.array(is_main))


def fit_extractor(
    examples: DataFrame, max_pages: int = 2_000, max_nodes: int = 150_000
) -> BoostedTrees:
    """Train the extractor on up to ``max_nodes`` nodes from up to ``max_pages`` examples.

    ``examples`` must have an ``html`` column and the expected main ``text``. Rows with a null in
    either column are ignored. Raises ``ValueError`` if no examples remain.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.split_batches(batches):
            features, labels = build_node_training_data(
                batch["text"].to_pylist(), batch["main"].to_pylist()
            )
            offsets = len(features) * np.arange(len(labels) + 1)
            packed = text.to_binary_array(features.T.ravel(), offsets)
            yield pa.record_batch({"features": packed, "label": labels})

    pages = examples.select("html", "text").toDF("text", "main").dropna().distinct()
    nodes = (
        bounded_sample(pages, pages.columns, max_pages)
        .repartition(examples.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(featurize, "features binary, label boolean")
        .orderBy(xxhash64("features", "label"))
        .limit(max_nodes)
        .toArrow()
    )
    if not len(nodes):
        raise ValueError("there are no examples to learn from")
    features = np.frombuffer(b"".join(nodes["features"].to_pylist()), np.float32)
    return fit_trees(
        features.reshape(len(nodes), -1).T.copy(), nodes["label"].to_numpy()
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column of the article blocks in ``html``, in order, separated by blank lines.

    - Null or empty HTML, and pages without an article, produce an empty string.
    - Malformed markup is parsed leniently. Pages are never truncated, regardless of size or depth.
    - Each result depends only on the row's HTML, so duplicate rows produce the same text. Nodes
      with a score of exactly zero are dropped.
    - Empty input returns no rows. Other columns are preserved, but an existing ``text`` column is
      overwritten.
    """

    def extract(raw_pages: list[bytes]) -> pa.Array:
        decoded = [raw.decode("utf-8-sig", errors="replace") for raw in raw_pages]
        return pa.array(iter_main_texts(model, decoded), pa.string())

    return pages.withColumn("text", text.map_texts(extract, "string", "html"))
