"""Connected components by alternating large-star and small-star passes.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of passes grows logarithmically with the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.folders import create_intermediate_folder


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with the smallest node of its component as ``root``.

    Component roots and isolated nodes have no row of their own.
    """
    spark = edges_df.sparkSession
    oriented_edges_df = edges_df.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    folder = create_intermediate_folder(spark, "components")
    edges_df = folder.materialize(oriented_edges_df.distinct())
    while not _has_converged(edges_df):
        previous_folder = folder
        folder = create_intermediate_folder(spark, "components")
        edges_df = folder.materialize(
            _small_star(folder.materialize(_large_star(edges_df)))
        )
        previous_folder.discard()
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return skew_safe_join(edges_df, min_neighbours_df, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_safe_join(edges_df, _get_min_neighbours(edges_df), ["node"])
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star: no node has two roots, and no root points to another node."""
    endpoints_df = edges_df.select(
        explode_records(
            [{"end": F.col("node"), "roots": 1}, {"end": F.col("root"), "roots": 0}]
        )
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("roots") > 0) & (F.col("edges") > 1)).isEmpty()
