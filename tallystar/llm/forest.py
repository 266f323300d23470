"""Fit a random forest with Spark and compile it to a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallystar.sources.storage import create_scratch_folder


def bounded_sample(
    df: DataFrame, max_rows: int, columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` rows, taking those with the lowest seeded hash of ``columns``.

    A limit alone would send ``max_rows`` rows from every task to a single task, so rows whose hash is
    far above the expected cutoff are filtered out first.
    """
    normalized_hash = xxhash64(lit(seed), *columns) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * df.count() <= 2 * max_rows)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> str:
    """Fit a random forest and return SQL over ``feature_cols`` for the probability that ``label`` is 1.

    The expression is plain text, so it can be stored, reviewed and applied wherever Spark SQL runs.
    """
    spark = train_df.sparkSession
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    ).fit(assembled_df)
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    model.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}D"
        condition = f"{feature_cols[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    # With a plain sum, codegen would put all trees in one method, too large for the JVM to compile.
    tree_exprs = ", ".join(node_to_sql(tree_id, 0) for tree_id in range(num_trees))
    return f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {num_trees}"
