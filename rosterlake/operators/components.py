"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of the graph diameter, and no iteration increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.skew import with_group_totals
from rosterlake.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src_col: str, dst_col: str):
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))

    return edges.select(
        F.inline(F.array(make_edge("node", "root"), make_edge("root", "node")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges), ["node"], least=(F.min, F.col("other"))
    )
    return (
        adjacency.filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    adjacency = with_group_totals(edges, ["node"], least=(F.min, F.col("root")))
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return adjacency.select(
        src_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.max(F.col("other") < F.col("node")).alias("has_lesser"),
        )
    )
    return degrees.filter(F.col("has_lesser") & (F.col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the component's minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    a, b = (F.col(name) for name in pairs.columns)
    edges = pairs.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def label_components(
    nodes: DataFrame, id_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum ``id_col`` of each node's connected component as ``output_col``."""
    roots = connected_components(edges).toDF(id_col, output_col)
    return nodes.join(roots, id_col, "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )
