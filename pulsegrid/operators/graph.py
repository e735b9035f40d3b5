"""Connected components via the large-star/small-star algorithm (Kiveris et al., ACM SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pulsegrid.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the longest
    path, and no iteration collects a node's neighbours in a single task.
    """
    oriented_edges = _orient_edges(edges)
    while True:
        oriented_edges = materialize(oriented_edges.distinct(), "links")
        if _is_star_forest(oriented_edges):
            return oriented_edges
        oriented_edges = _small_star_step(_large_star_step(oriented_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger id to the smaller id and drop self-loops."""
    id_cols = edges.columns
    oriented = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    return oriented.where(col("node") != col("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .select(source, "least")
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    has_extra_edges = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
