"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020):
each node merges into the neighbour with the smallest hash. Every iteration removes a constant
fraction of the nodes, so even a long chain takes a logarithmic number of iterations, each on a
smaller graph. A star would contract just as slowly, so in every other iteration a degree-1 node
merges into its neighbour regardless of hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.skew import hot_key_hashes_from_counts, salted_join
from feedflow.storage.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `a` and `b`.

    Returns one row per `node`, with a `label` that identifies its component and is the id of one
    of the component's nodes. Each iteration is checkpointed to shared storage, so losing an
    executor only recomputes part of one iteration.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        label_maps: list[DataFrame] = []
        edges = workspace.step(edges.select("a", "b"))
        while not label_maps or not edges.isEmpty():
            label_maps.append(
                workspace.step(
                    _label_by_min_hash_neighbour(edges, seed=len(label_maps))
                )
            )
            edges = workspace.step(_contract_edges(edges, label_maps[-1]))
        labels = label_maps.pop()
        while len(label_maps) > 1:
            labels = workspace.step(_propagate_labels(label_maps.pop(), labels))
        return workspace.result(
            (_propagate_labels(label_maps[0], labels) if label_maps else labels).select(
                "node", "label"
            )
        )


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the smallest hash among itself and its neighbours."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    adjacency = edges.select(F.inline(both_directions)).toDF("node", "neighbour")
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "neighbour")
    )
    min_neighbours = adjacency.groupBy("node").agg(
        F.min_by("neighbour", neighbour_hash).alias("neighbour"),
        F.count("*").alias("degree"),
    )
    should_merge = (neighbour_hash < node_hash) | (
        (F.col("degree") == 1) & F.lit(seed % 2 == 0)
    )
    label = F.when(should_merge, F.col("neighbour")).otherwise(F.col("node"))
    return min_neighbours.select("node", label.alias("label"), "degree")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    hot_key_hashes = hot_key_hashes_from_counts(labels, ["node"], "degree")
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_labels = labels.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"label_{endpoint}")
        )
        edges = salted_join(
            edges, endpoint_labels, [endpoint], other_endpoint, hot_key_hashes, "inner"
        )
    label_cols = ("label_a", "label_b")
    cross_edges = edges.filter(F.col("label_a") != F.col("label_b"))
    return cross_edges.select(
        F.least(*label_cols).alias("a"), F.greatest(*label_cols).alias("b")
    ).distinct()


def _propagate_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Resolve one iteration's labels to the final labels assigned by later iterations."""
    # Only a high-degree node can be the label of many nodes, so degree identifies the hot keys.
    hot_key_hashes = hot_key_hashes_from_counts(labels, ["node"], "degree")
    final_labels = later_labels.select(
        F.col("node").alias("label"), F.col("label").alias("final")
    )
    joined = salted_join(
        labels, final_labels, ["label"], "node", hot_key_hashes, "left"
    )
    return joined.select("node", F.coalesce("final", "label").alias("label"))
