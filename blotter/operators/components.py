"""Connected components of graphs whose nodes are ``BIGINT`` ids.

Each task first reduces its local edges to partial components. Only the overlaps between these need
distributed processing, which uses randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each iteration removes a constant fraction of the nodes on
average, so the iteration count is logarithmic in the graph's size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import kernels
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

PARTIAL_COMPONENT_SCHEMA = "node BIGINT, piece BIGINT"

# Contraction stops once the remaining edge count is small enough for a single task.
MAX_SINGLE_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with its ``component``, a member node's id.

    The ``BIGINT`` column ``area`` is a partition key that co-locates edges likely to share nodes.
    It does not affect the components, but each area must be of bounded size.
    """
    partitioned = (
        edges.select("area", "a", "b").repartition("area").sortWithinPartitions("area")
    )
    return merge_partial_components(
        partitioned.mapInArrow(kernels.label_components, PARTIAL_COMPONENT_SCHEMA),
        max_task_edges,
    )


def merge_partial_components(
    partial_components: DataFrame, max_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Merge partial components that share a node, and label each ``node`` with its ``component``.

    A partial component (``piece``) is a connected set of nodes, identified by one of their ids. A
    node belongs to at most one partial component for each area in which it occurs.
    """
    memberships = materialize(
        partial_components.groupBy("node").agg(
            F.expr("min(piece) AS piece"), F.expr("collect_set(piece) AS pieces")
        )
    )
    overlaps = memberships.selectExpr("piece AS a", "explode(pieces) AS b")
    return _relabel(
        memberships, "piece", _contract_graph(overlaps, max_task_edges)
    ).selectExpr("node", "piece AS component")


def _contract_graph(edges: DataFrame, max_task_edges: int, depth: int = 0) -> DataFrame:
    """Map every node in ``edges`` to its component label by recursively contracting the graph."""
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= max_task_edges:
        remaining_edges = edges.selectExpr("0L AS area", "a", "b").coalesce(1)
        return materialize(
            remaining_edges.mapInArrow(
                kernels.label_components, PARTIAL_COMPONENT_SCHEMA
            )
        )
    representatives = materialize(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64(neighbour, {depth})) AS leader"))
    )
    contracted_edges = _relabel(
        materialize(_relabel(edges, "a", representatives)), "b", representatives
    )
    component_labels = _contract_graph(contracted_edges, max_task_edges, depth + 1)
    return materialize(
        _relabel(representatives, "leader", component_labels).select("node", "leader")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace ids in ``column`` using the two-column mapping ``labels``, keeping unmatched ids."""
    labelled = join_lookup(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
