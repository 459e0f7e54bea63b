"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration every
node merges into the neighbour with the lowest hash. This removes a constant fraction of the nodes regardless
of topology, so even a long chain needs only a logarithmic number of iterations. Contraction continues
until no edges remain, then labels are propagated back through the merges in reverse order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.skew import find_hot_keys_from_counts, sharded_join
from metrogauge.session import materialize, create_empty_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list with bigint columns ``a`` and ``b``.

    Self-loops are ignored. The label is the ID of an arbitrary node in the component.
    """
    edges_df = _deduplicate_edges(edges_df)
    merge_history = []
    while not edges_df.isEmpty():
        targets_df = materialize(_find_merge_targets(edges_df, len(merge_history)))
        merges_df = targets_df.drop("degree")
        hot_keys_df = find_hot_keys_from_counts(targets_df, ["node"], "degree")
        merge_history.append((merges_df, hot_keys_df))
        edges_df = _deduplicate_edges(_contract_edges(edges_df, merges_df, hot_keys_df))
    if not merge_history:
        return create_empty_df(edges_df.sparkSession, "node bigint, component bigint")

    labels_df = merge_history.pop()[0].withColumnRenamed("target", "component")
    for merges_df, hot_keys_df in reversed(merge_history):
        # Only neighbours merge into a node, so a target with many members was already a hot key in that iteration.
        members_df = merges_df.selectExpr("node AS member", "target AS node")
        joined_df = sharded_join(
            members_df, labels_df, ["node"], ["member"], hot_keys_df, "left"
        )
        labels_df = materialize(
            joined_df.selectExpr(
                "member AS node", "coalesce(component, node) AS component"
            )
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the lowest-hash ``target`` among itself and its neighbours.

    Odd iterations exclude the node itself, which merges all leaves of a star graph in one step.
    """
    directed_df = edges_df.selectExpr(
        "inline(array(struct(a AS node, b AS target), struct(b AS node, a AS target)))"
    )
    if iteration % 2 == 0:
        candidate_sql = f"IF(xxhash64({iteration}, node) < xxhash64({iteration}, target), node, target)"
        directed_df = directed_df.withColumn("target", F.expr(candidate_sql))
    target_sql = f"min_by(target, xxhash64({iteration}, target)) AS target"
    return directed_df.groupBy("node").agg(
        F.expr(target_sql), F.expr("count(*) AS degree")
    )


def _contract_edges(
    edges_df: DataFrame, merges_df: DataFrame, hot_keys_df: DataFrame | None
) -> DataFrame:
    """Replace both endpoints of every edge with their merge targets."""
    keyed_by_a_df = edges_df.selectExpr("a AS node", "b AS other")
    a_mapped_df = sharded_join(
        keyed_by_a_df, merges_df, ["node"], ["other"], hot_keys_df
    )
    keyed_by_b_df = a_mapped_df.selectExpr(
        "other AS node", "node AS other", "target AS a"
    )
    return sharded_join(
        keyed_by_b_df, merges_df, ["node"], ["other"], hot_keys_df
    ).selectExpr("a", "target AS b")
