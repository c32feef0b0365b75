"""Connected components of a document graph, computed by hooking and pointer jumping.

Uses only aggregations and joins, so a high-degree document is never handled by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.sources.scratch import Materializer


def map_to_parent(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each id in a column with its parent in a forest of `(doc_id, parent)`, if any."""
    parents_df = forest.select(
        F.col("doc_id").alias(column), F.col("parent").alias("above")
    )
    mapped_df = df.join(parents_df, column, "left").withColumn(
        column, F.coalesce("above", column)
    )
    return mapped_df.select(df.columns)


def compress_paths(forest: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each node's parent with its root. Each iteration halves the tree depth."""
    forest = materialize(forest)
    while not forest.join(
        forest.selectExpr("doc_id as parent"), "parent", "left_semi"
    ).isEmpty():
        forest = materialize(map_to_parent(forest, "parent", forest))
    return forest


def merge_components(
    forest: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Merge the trees of a path-compressed forest that are connected by `(doc_id, other)` edges.

    Each iteration hooks every root onto its smallest neighbouring root. The number of trees with
    edges to other trees halves at least once every two iterations.
    """
    root_mapping = forest
    while True:
        root_edges = map_to_parent(
            map_to_parent(edges, "doc_id", root_mapping), "other", root_mapping
        )
        edges = materialize(
            root_edges.filter("doc_id != other")
            .selectExpr(
                "greatest(doc_id, other) as doc_id", "least(doc_id, other) as other"
            )
            .distinct()
        )
        if edges.isEmpty():
            return forest
        root_mapping = compress_paths(
            edges.groupBy("doc_id").agg(F.min("other").alias("parent")), materialize
        )
        forest = materialize(
            map_to_parent(forest, "parent", root_mapping).unionByName(root_mapping)
        )
