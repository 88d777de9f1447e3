"""Random forests trained with Spark ML and compiled to SQL expressions for inference."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, xxhash64


@dataclass(frozen=True)
class Forest:
    """One SQL template per tree, evaluating to 0 or 1, with ``{0}`` as the placeholder for the feature struct."""

    trees: tuple[str, ...]

    def vote_sql(self, features_col: str) -> str:
        """Return SQL for the fraction of trees that predict 1 for the struct column ``features_col``."""
        return (
            f"double({' + '.join(self.trees).format(features_col)}) / {len(self.trees)}"
        )


def fit_forest(
    examples: DataFrame, *, trees: int, depth: int, max_examples: int
) -> Forest:
    """Fit a forest on at most ``max_examples`` rows with a numeric ``features`` struct and a boolean ``label``.

    Sampling uses a hash of the whole row, so the same input always produces the same forest.
    """
    feature_names = examples.schema["features"].dataType.names
    sampled = (
        examples.dropna(subset="label")
        .orderBy(xxhash64(*examples.columns))
        .limit(max_examples)
    )
    vector = array_to_vector(
        array(*[col("features")[name].cast("double") for name in feature_names])
    )
    train_df = sampled.select(
        vector.alias("features"), col("label").cast("double")
    ).persist()
    try:
        if train_df.isEmpty():
            raise ValueError("There is no labelled example to learn from.")
        rf = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4", seed=0
        )
        return Forest(
            tuple(
                _tree_to_sql(_parse_tree_nodes(tree.toDebugString), feature_names)
                for tree in rf.fit(train_df).trees
            )
        )
    finally:
        train_df.unpersist()


def _parse_tree_nodes(debug_string: str) -> Iterator[tuple[str, str, str]]:
    """Parse a tree's debug string into preorder nodes: a split's feature and threshold, or a leaf's class."""
    return iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)
    )


def _tree_to_sql(nodes: Iterator[tuple[str, str, str]], names: Sequence[str]) -> str:
    feature, threshold, leaf = next(nodes)
    return (
        leaf
        or f"if({{0}}.{names[int(feature)]} <= {threshold}D, {_tree_to_sql(nodes, names)}, {_tree_to_sql(nodes, names)})"
    )
