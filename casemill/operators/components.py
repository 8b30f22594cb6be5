"""Connected components by randomised contraction.

Each iteration relabels every node with the ID of the lowest-ranked node among itself and its
neighbours, using random ranks, and drops the resulting self-loops. Both chains and stars shrink by a
constant factor, so the number of iterations is logarithmic and their total cost is about twice that of
the first. See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from casemill.operators.skew import join_many_to_one
from casemill.schemas import record
from casemill.session import Saver

# Session config: at or below this edge count, the contracted graph is a few megabytes and is labelled in one task.
REMAINDER_EDGES_CONF = "spark.casemill.remainderEdges"
DEFAULT_REMAINDER_EDGES = 100_000


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node: str):
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("name"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace node IDs in ``columns`` with their component from ``labels``, leaving unmatched nodes unchanged."""
    joined = df
    for column in columns:
        label_lookup = labels.select(
            col("node").alias(column), col("component").alias(f"_{column}")
        )
        joined = join_many_to_one(
            joined, label_lookup, column, "left", spread_by=df.columns, profile=df
        )
    return joined.withColumns(
        {column: coalesce(f"_{column}", column) for column in columns}
    ).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        nodes = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
        ).dictionary_encode()
        a, b = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType
    return edges.coalesce(1).mapInArrow(
        label_components, record(node=node_type, component=node_type)
    )


def connected_components(edges: DataFrame, save: Saver) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an edge ``a``-``b``.

    Two nodes share a component if and only if a path connects them. Each iteration and the result
    are materialized with ``save``, and remain readable only while its tables exist.
    """
    max_remainder_edges = int(
        edges.sparkSession.conf.get(REMAINDER_EDGES_CONF, str(DEFAULT_REMAINDER_EDGES))
    )
    edges = save(_normalize_edges(edges))
    label_history = []
    while edges.count() > max_remainder_edges:
        labels = save(_assign_component_labels(edges, seed=len(label_history)))
        edges = save(_normalize_edges(_relabel_nodes(edges, ["a", "b"], labels)))
        label_history.append(labels)

    components = save(_label_in_single_partition(edges))
    for labels in reversed(label_history):
        components = save(_relabel_nodes(labels, ["component"], components))
    return components
