"""Graph algorithms built on iterative joins, checkpointing each iteration to shared storage."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    lag,
    lit,
    pmod,
    sequence,
)

from deedmill.functions.batches import slice_batches
from deedmill.operators.joins import salt_count, salted_join
from deedmill.workspace import truncate_lineage

# Number of edges a task holds in memory at once.
EDGES_PER_BLOCK = 1_000_000


def node_id(*columns: str) -> Column:
    """Hash `columns` into a 128-bit id. Ids do not preserve the sort order of the values."""
    fields = ", ".join(f"`{name}` AS `{n}`" for n, name in enumerate(columns))
    return expr(f"unhex(md5(to_json(struct({fields}))))")


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each `node` and its `component`, given edges between `node_id` values `a` and `b`.

    Each task contracts blocks of edges into stars centred on their minimum node. Only the centres
    enter the next iteration, linked wherever two stars share a node, so the graph shrinks
    geometrically regardless of its diameter. Edges are never grouped by node: a high-degree node
    is emitted only once per block.
    """

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _group_batches(batches, edges_per_block):
            yield _contract_to_stars(block)

    levels = []
    remaining = edges.select("a", "b")
    by_node = Window.partitionBy("node").orderBy("centre")
    while True:
        # Sort so that a retried task produces the same blocks.
        sorted_edges = remaining.sortWithinPartitions("a", "b")
        level, cross_edge_count = _checkpoint_and_measure(
            sorted_edges.mapInArrow(
                contract_blocks, "node binary, centre binary"
            ).withColumns(
                {
                    "parent": first("centre").over(by_node),
                    "before": lag("centre").over(by_node),
                }
            ),
            "count_if(centre != before)",
        )
        levels.append(level.filter("before IS NULL").select("node", "parent"))
        if not cross_edge_count:
            break
        # Full blocks shrink the graph fastest, and the loop ends once all edges fit in one block.
        remaining = level.filter("centre != before").selectExpr("centre a", "parent b")
        remaining = remaining.distinct().repartition(
            math.ceil(cross_edge_count / edges_per_block)
        )

    labels = levels.pop().withColumnRenamed("parent", "component")
    for level in reversed(levels):
        parent_labels = labels.withColumnRenamed("node", "parent")
        labels = salted_join(
            level, parent_labels, ["parent"], "left", spread_by="node"
        ).select("node", coalesce("component", "parent").alias("component"))
    return labels


def with_components(
    nodes: DataFrame, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per connected component and join them onto each row of `nodes`."""
    labelled = truncate_lineage(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    components = labelled.groupBy("component").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return salted_join(labelled, components, ["component"], "inner", spread_by="node")


def trace_roots(forest: DataFrame) -> DataFrame:
    """Follow `parent` pointers and return `node`, `root`, `depth` and the root's `label`.

    Every non-null parent must exist as a node, and the graph must be acyclic. Pointer jumping
    doubles the distance covered in each iteration, and only unresolved nodes are rewritten.
    """
    resolved_dfs = []
    state = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, 0, 1) AS depth",
        "label",
        "parent IS NULL AS done",
    )
    while True:
        state, unresolved_count = _checkpoint_and_measure(state, "count_if(NOT done)")
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, state)
        if not unresolved_count:
            return all_nodes.drop("done")
        resolved_dfs.append(state.filter("done"))
        ancestors = all_nodes.selectExpr(
            "node AS root", "struct(root, depth, label, done) AS onward"
        )
        state = salted_join(
            state.filter("NOT done"), ancestors, ["root"], "inner", spread_by="node"
        )
        state = state.selectExpr(
            "node",
            "onward.root",
            "depth + onward.depth AS depth",
            "onward.label",
            "onward.done",
        )


def page_rank(members: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return the weighted PageRank `score` of each `node` that has at least one edge.

    Each row of `members` flags whether a `node` `sends`, `receives` or does both in a `group`. A
    group implies an edge from each sender to every receiver other than itself. These edges are
    never materialized: scores are summed per group and propagated to the receivers, minus each
    node's contribution to itself. Dangling nodes distribute their score evenly over all nodes.
    `members` is scanned several times.
    """
    group_sizes = members.groupBy("group").agg(
        count_if("sends").alias("senders"), count_if("receives").alias("receivers")
    )
    state, node_count = _checkpoint_and_measure(
        salted_join(members, group_sizes, ["group"], "inner", spread_by="node")
        .groupBy("node")
        .agg(
            expr("sum(if(sends, receivers - int(receives), 0)) AS links"),
            expr("count_if(sends AND receives) AS own_links"),
            expr("bool_or(receives AND senders > int(sends)) AS linked_to"),
        )
        .filter("links > 0 OR linked_to")
        .selectExpr("node", "links", "own_links", "0D AS received"),
        "count(*)",
    )
    # A score is the rank received over incoming edges plus a uniform share of the remaining mass.
    base_score = 1 / max(node_count, 1)
    with (
        _flow_propagator(
            members.filter("sends"), "node", "group"
        ) as propagate_to_groups,
        _flow_propagator(
            members.filter("receives"), "group", "node"
        ) as propagate_to_nodes,
    ):
        for _ in range(iterations):
            flow = expr(f"if(links > 0, (received + {base_score:.17e}) / links, 0)")
            flows = state.withColumn("flow", flow)
            group_flows = (
                propagate_to_groups(flows)
                .groupBy("group")
                .agg(F.sum("flow").alias("flow"))
            )
            state, total_received = _checkpoint_and_measure(
                flows.withColumn("flow", expr("-own_links * flow"))
                .unionByName(propagate_to_nodes(group_flows), allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("links").alias("links"),
                    F.max("own_links").alias("own_links"),
                    (damping * F.sum("flow")).alias("received"),
                )
                .filter("links IS NOT NULL"),
                "sum(received)",
            )
            base_score = (1 - total_received) / max(node_count, 1)
    return state.select("node", (col("received") + base_score).alias("score"))


@contextmanager
def _flow_propagator(pairs: DataFrame, source: str, target: str) -> Iterator[Callable]:
    """Yield a function that propagates each source's `flow` to all of its targets.

    `pairs` is salted, partitioned by the join key and cached, so each call shuffles only the flows.
    """
    num_salts = salt_count(pairs, [source])
    salted = pairs.select(source, target, pmod(F.hash(target), num_salts).alias("part"))
    cached = salted.repartition(source, "part").persist()

    def propagate(flows: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), num_salts - 1)).alias("part")
        replicated = flows.select(source, "flow", salt).hint("shuffle_hash")
        return cached.join(replicated, [source, "part"]).select(target, "flow")

    try:
        yield propagate
    finally:
        cached.unpersist()


def _checkpoint_and_measure(df: DataFrame, agg_expr: str) -> tuple[DataFrame, float]:
    """Checkpoint `df` and evaluate `agg_expr` in the same pass. The value is 0 for empty input."""
    observation = Observation()
    checkpointed = truncate_lineage(
        df.observe(observation, expr(agg_expr).alias("value"))
    )
    return checkpointed, observation.get["value"] or 0


def _group_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    pending, pending_rows = [], 0
    for batch in slice_batches(batches, target_rows):
        pending.append(batch)
        pending_rows += len(batch)
        if pending_rows >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, pending_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum node of its connected component within this block of edges."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    centres = nodes.take(_min_component_labels(len(nodes), a, b))
    return pa.record_batch({"node": nodes, "centre": centres})


def _min_component_labels(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node index with the minimum index in its component, given the edges `a`, `b`."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels
