"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows with the logarithm of a component's size rather
than with its diameter. Edges are stored as (high, low) with high > low.
"""

from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import iterate_until

# Spark's Arrow batches hold 10,000 rows, so a task processes up to a million edges at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns. Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    steps = [_large_star, lambda df: _contract_local_edges(_small_star(df))]
    stars = iterate_until(
        _contract_local_edges(oriented_edges.filter("high != low")),
        steps,
        until=_is_star_forest,
    )
    return stars.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges)
    relinked_edges = (
        lookup(edges, min_neighbours, ["high"])
        .filter("low != lowest")
        .select("low", "lowest")
    )
    return min_neighbours.union(relinked_edges).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of range-partitioned edges into stars, saving most iterations."""
    batches_per_chunk = BATCHES_PER_CHUNK

    # Nested so that it is pickled by value when sent to the executors.
    def contract_to_stars(batches):
        batches = iter(batches)
        for first_batch in batches:
            chunk = pa.Table.from_batches(
                chain([first_batch], islice(batches, batches_per_chunk - 1))
            )
            nodes, endpoints = np.unique(
                [column.to_numpy() for column in chunk], return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            is_leaf = nodes[parent] != nodes
            yield pa.record_batch(
                {"high": nodes[is_leaf], "low": nodes[parent][is_leaf]}
            )

    partitioned_edges = edges.distinct().repartitionByRange("low", "high")
    return partitioned_edges.mapInArrow(contract_to_stars, "high bigint, low bigint")
