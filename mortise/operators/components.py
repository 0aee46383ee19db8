"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges. Each node takes the
lowest-ranked root assigned by any task as its leader, and the graph contracts to the edges between
leaders. Ranks are hashes reseeded per iteration, so at least a quarter of the nodes are expected
to be eliminated regardless of partitioning (Bögeholz, Brand and Todor, 2020). The iteration count
is thus logarithmic even for one long chain, and no task needs to hold all the edges of a node.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from mortise.operators.joins import lookup
from mortise.sources.scratch import keeping_only_its_result, materialize

EDGES_IN_MEMORY = 1_000_000

_Batches = Iterator[pd.DataFrame]


def _make_local_root_finder(edges_in_memory: int) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInPandas`` closure. It is pickled by value, so workers don't need mortise."""

    def find_roots(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.DataFrame(
            {
                "node": np.concatenate([edges["a"], edges["b"]]),
                "rank": np.concatenate([edges["a_rank"], edges["b_rank"]]),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values(
            ["rank", "node"], ignore_index=True
        )
        a, b = pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        roots = nodes.iloc[root].reset_index(drop=True)
        return pd.DataFrame(
            {"node": nodes["node"], "root": roots["node"], "rank": roots["rank"]}
        )

    def find_roots_in_chunks(batches: _Batches) -> _Batches:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield find_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_roots(pd.concat(buffer))

    return find_roots_in_chunks


@keeping_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, two columns of non-null node ids.

    Node ids are integers or strings. Each component is labelled with an arbitrary member's id.
    """
    node_type = edges.schema[0].dataType.simpleString()
    leader_mappings = []
    for seed in count():
        ranked_edges = (
            edges.toDF("a", "b")
            .distinct()
            .selectExpr(
                "*", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
            )
        )
        local_roots = materialize(
            ranked_edges.mapInPandas(
                _make_local_root_finder(EDGES_IN_MEMORY),
                f"node {node_type}, root {node_type}, rank bigint",
            )
        )
        leaders = local_roots.groupBy("node").agg(
            expr("min(struct(rank, root)).root AS component"),
            expr("min(root) <> max(root) AS torn"),
        )
        if leaders.where("torn").isEmpty():
            break
        leaders = materialize(leaders.drop("torn"))
        leader_mappings.append(leaders)
        edges = (
            local_roots.where("node <> root")
            .join(leaders.toDF("node", "a"), "node")
            .join(leaders.toDF("root", "b"), "root")
            .where("a <> b")
            .select(least("a", "b"), greatest("a", "b"))
        )

    labels = leaders.drop("torn")
    for mapping in reversed(leader_mappings):
        relabelled = lookup(
            mapping, labels.toDF("component", "merged"), "component", "left"
        )
        labels = relabelled.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def label_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster ``members``, given as ``(id, node)``, by the connected components of ``edges``.

    Returns ``(id, cluster_id, cluster_size)``, where ``cluster_id`` is the cluster's lowest id.
    """
    labelled = materialize(
        lookup(
            members.toDF("id", "node"), connected_components(edges), "node", "left"
        ).select("id", coalesce("component", "node").alias("component"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(labelled, clusters, "component").drop("component")
