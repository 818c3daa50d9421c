"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from gaugeline.sources.scratch import materialize


def connected_components(graph: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``graph`` is a two-column list of undirected edges. Root nodes get no row of their own. The
    iteration count grows with the logarithm of the node count, not with the graph diameter.
    No step collects an adjacency list, and the edge count never increases.
    """
    columns = graph.columns
    edges = graph.select(
        greatest(*columns).alias("node"), least(*columns).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_all_stars(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize first: a join directly on the aggregation cannot split a skewed key across tasks.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(source.alias("node"), col("least").alias("root"))


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node appears in exactly one edge."""
    by_id = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    node_status = by_id.agg(
        (bool_or(col("role") == "node") & (count("*") > 1)).alias("open")
    )
    return node_status.filter("open").isEmpty()
