"""Connected components of large, dense graphs with integer node ids.

Nodes are hash-partitioned. In each iteration, a partition receives the edges incident to its nodes and contracts them
into a forest of depth two: each node points to the minimum node of its component within its own partition, and only
those leaders point to the root. The root of a huge component thus gets about one edge per partition, not per member.
See Kim, Han and Park, "UniCon: A unified star-operation to efficiently find connected components", 2022.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymood.llm.arrays import run_start_indices
from keymood.session import materialize, replace_materialized

_FOREST_SCHEMA = "node LONG, parent LONG, root LONG, is_own BOOLEAN, moved BOOLEAN"
_PARTITIONS_PER_CORE = 4


def find_component_roots(
    input_edges: DataFrame, links_per_part: int = 500_000
) -> DataFrame:
    """Return each non-root `node` in the graph with its `root`, the minimum node id in its component.

    `input_edges` is a materialized table of `node` and `parent`, with `parent < node`. Parents may have any degree.
    """
    num_partitions = max(
        _PARTITIONS_PER_CORE * input_edges.sparkSession.sparkContext.defaultParallelism,
        input_edges.count() // links_per_part,
    )

    def contract_partitions(edges: DataFrame, target_partitions: Column) -> DataFrame:
        partition_cols = {
            f"{endpoint}_part": F.pmod(F.xxhash64(endpoint), F.lit(num_partitions))
            for endpoint in ("node", "parent")
        }
        routed_df = (
            edges.select("node", "parent")
            .distinct()
            .withColumns(partition_cols)
            .withColumn("part", F.explode(target_partitions))
        )
        return routed_df.groupBy("part").applyInArrow(_contract_edges, _FOREST_SCHEMA)

    # To avoid skew, the first iteration skips the parents' partitions, reducing hub degree before a hub is collected.
    forest = materialize(contract_partitions(input_edges, F.array("node_part")))
    while True:
        forest = replace_materialized(
            forest,
            contract_partitions(
                forest, F.array_distinct(F.array("node_part", "parent_part"))
            ),
        )
        if not forest.filter("moved").count():
            return forest.filter("is_own").select("node", "root")


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the minimum node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract one partition's edges into a forest of depth two with the same connectivity."""
    children = edges["node"].to_numpy()
    old_parents = edges["parent"].to_numpy()
    nodes, roots = find_local_roots(children, old_parents)
    partition_ids = np.empty(len(nodes), np.int64)
    partition_ids[np.searchsorted(nodes, children)] = edges["node_part"].to_numpy()
    partition_ids[np.searchsorted(nodes, old_parents)] = edges["parent_part"].to_numpy()

    order = np.lexsort((partition_ids, roots))
    leaders = np.empty_like(nodes)
    leaders[order] = nodes[order[run_start_indices(roots[order], partition_ids[order])]]
    parents = np.where(nodes == leaders, roots, leaders)

    parent_changed = np.isin(
        nodes, children[parents[np.searchsorted(nodes, children)] != old_parents]
    )
    is_local = partition_ids == edges["part"][0].as_py()
    forest = pa.table(
        {
            "node": nodes,
            "parent": parents,
            "root": roots,
            "is_own": is_local,
            "moved": parent_changed,
        }
    )
    return forest.filter(nodes != roots)
