"""Iterative graph algorithms on DataFrames.

Each iteration checkpoints its state to the shared scratch directory, which truncates the lineage
and limits the cost of a lost executor to one iteration. Only counts are collected to the driver,
to check for convergence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.sql import quoted
from askhouse.operators.joins import (
    SALT_COLUMN,
    Salting,
    lookup_join,
    get_shuffle_partitions,
    union_all,
)
from askhouse.sources.scratch import Scratch, materialize

_MIN_EDGES_PER_TASK = 20_000


def follow_links(nodes: DataFrame, key: str, link_col: str) -> DataFrame:
    """Follow each node's chain of links to its root. ``nodes`` must have one row per key.

    ``outcome`` is ``rooted`` if the path ends at a node with a null link, or ``orphaned`` if it
    ends at a node that links to a missing node. ``root_id`` is that final node and ``depth`` is the
    number of hops to it. A path that enters a cycle has outcome ``loop``, with nulls for both.

    Pointer jumping doubles the length of unresolved paths in each iteration, so a chain of n nodes
    takes about log n iterations. If an iteration resolves no paths, only cycles remain.
    """
    is_pending = F.col("outcome").isNull()
    scratch = Scratch(nodes.sparkSession, "walks")
    # Each path runs from ``node`` to ``target`` in ``depth`` hops, arriving via ``last_node``.
    paths = scratch.save(
        nodes.select(
            F.col(key).alias("node"),
            F.col(key).alias("last_node"),
            F.coalesce(link_col, key).alias("target"),
            F.col(link_col).isNotNull().cast("bigint").alias("depth"),
            F.when(F.col(link_col).isNull(), "rooted").alias("outcome"),
        )
    )
    first_pass, pending_count = scratch.save_and_count(
        _jump_pointers(paths.filter(is_pending), paths), is_pending
    )
    resolved = paths.unionByName(first_pass).filter(~is_pending)
    pending = first_pass.filter(is_pending)
    # Most paths resolve after one hop. The loop needs only pending paths and those they point to.
    targets = pending.select(F.col("target").alias("node")).distinct()
    resolved_targets = scratch.save(resolved.join(targets, "node", "left_semi"))
    resolved_batches, previous_count = [], None
    while pending_count not in (0, previous_count):
        previous_count = pending_count
        extended = _jump_pointers(
            pending, union_all([pending, resolved_targets, *resolved_batches])
        )
        extended, pending_count = scratch.save_and_count(extended, is_pending)
        pending = extended.filter(is_pending)
        resolved_batches.append(extended.filter(~is_pending))
    return union_all([resolved, pending, *resolved_batches]).select(
        F.col("node").alias(key),
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(~is_pending, F.col("target")).alias("root_id"),
        F.when(~is_pending, F.col("depth")).cast("int").alias("depth"),
    )


def _jump_pointers(pending: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each pending path with its target's path.

    If the target is missing, end the path at the previous node and mark it as orphaned.
    """
    target_path = F.struct("last_node", "target", "depth", "outcome").alias("onward")
    lookup = paths.select(F.col("node").alias("target"), target_path)
    return lookup_join(pending, lookup, "target", "left").selectExpr(
        "node",
        "onward.last_node",
        "IF(onward IS NULL, last_node, onward.target) AS target",
        "depth + IF(onward IS NULL, -1, onward.depth) AS depth",
        "IF(onward IS NULL, 'orphaned', onward.outcome) AS outcome",
    )


def cascade_broken_links(
    nodes: DataFrame, key: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return the nodes removed by a cascading delete of nodes that link to a missing node.

    ``nodes`` must have one row per key. ``wave`` is the 1-based round in which a node is removed,
    which equals its distance to a missing node. ``cause`` is the first of ``link_cols`` that is
    broken in that round.

    Each node tracks its shortest known distance (``best``) and the candidate paths that could
    improve it (``leads``). A candidate skips any node that has only one candidate itself, so chains
    halve in each iteration and the number of candidates never grows. Nodes known to be unaffected
    are dropped from the state. Once no path can be compressed, the remaining iterations join and
    write only the nodes that just changed.
    """
    candidates_sql = ", ".join(
        f"struct({quoted(link_col)} AS target, 1L AS steps, {index} AS via)"
        for index, link_col in enumerate(link_cols)
    )
    candidates = F.expr(
        f"filter(array({candidates_sql}), lead -> lead.target IS NOT NULL)"
    )
    spark = nodes.sparkSession
    with Scratch(spark, "cascade") as scratch, Scratch(spark, "distances") as distances:
        existing = scratch.save(
            nodes.select(F.col(key).alias("node"), candidates.alias("leads"))
        )
        referenced = existing.select(F.explode("leads.target").alias("node")).distinct()
        missing = referenced.join(existing, "node", "left_anti")
        initial_states = [
            missing.withColumn("best", F.expr("struct(0L AS steps, 0 AS via)")),
            existing.filter("array_size(leads) > 0"),
        ]
        state, improved = scratch.save_and_count(
            union_all(initial_states), F.col("best").isNotNull()
        )
        progress, shortened = (
            F.struct(F.count_if("improved"), F.count_if("shortened")),
            True,
        )
        while improved and shortened:
            state, (improved, shortened) = scratch.save_and_measure(
                _advance_cascade(state), progress
            )
        if improved:
            state = _propagate_distances(state, scratch, distances)
        removed = state.filter("best.steps > 0").select(
            F.col("node").alias(key),
            F.col("best.steps").cast("int").alias("wave"),
            F.get(F.lit(list(link_cols)), F.col("best.via")).alias("cause"),
        )
        return materialize(removed, "fallen")


def _advance_cascade(state: DataFrame) -> DataFrame:
    """Run one iteration of ``cascade_broken_links``.

    ``leads`` is null for nodes with no candidate paths left. A node is marked ``shortened`` if one
    of its candidates skipped or dropped a target that is not marked for removal.
    """
    state = state.filter("best IS NOT NULL OR leads IS NOT NULL")
    candidates = state.select("node", "best", F.inline("leads"))
    targets = state.selectExpr(
        "node AS target", "best.steps AS steps_ahead", "leads AS leads_ahead"
    )
    extended = lookup_join(candidates, targets, "target", "left").selectExpr(
        "node",
        "best",
        "IF(steps_ahead IS NULL, NULL, struct(steps + steps_ahead AS steps, via)) AS offer",
        """CASE WHEN array_size(leads_ahead) > 1 THEN struct(target, steps, via)
                WHEN array_size(leads_ahead) = 1 THEN struct(
                    leads_ahead[0].target AS target, steps + leads_ahead[0].steps AS steps, via)
           END AS lead""",
        "steps_ahead IS NULL AND coalesce(array_size(leads_ahead), 0) < 2 AS shortened",
    )
    # Keep the shortest candidate per target, unless it already exceeds the best distance.
    prune_sql = """filter(found, (lead, index) -> lead.target != node
        AND NOT (lead.target <=> get(found, index - 1).target)
        AND (best IS NULL OR lead.steps <= best.steps))"""
    updated = (
        extended.groupBy("node")
        .agg(
            F.min("best").alias("earlier"),
            F.min(F.least("best", "offer")).alias("best"),
            F.sort_array(F.collect_list("lead")).alias("found"),
            F.bool_or("shortened").alias("shortened"),
        )
        .withColumn("leads", F.expr(prune_sql))
        .selectExpr(
            "node",
            "best",
            "NOT (best <=> earlier) AS improved",
            "shortened",
            "IF(array_size(leads) > 0, leads, NULL) AS leads",
        )
    )
    return union_all([updated, state.filter("leads IS NULL").select("node", "best")])


def _propagate_distances(
    state: DataFrame, scratch: Scratch, distances: Scratch
) -> DataFrame:
    """Return the final ``best`` distance of each removed ``node``, using ``leads`` as fixed edges.

    Each iteration relaxes the edges into nodes that just changed and appends any improvements to
    ``distances``.
    """
    edges = state.select("node", F.inline("leads"))
    removed = state.filter("best IS NOT NULL").select("node", "best")
    frontier, frontier_size = distances.save_and_count(removed)
    while frontier_size:
        targets = frontier.selectExpr("node AS target", "best.steps AS steps_ahead")
        candidates = scratch.save(
            lookup_join(edges, targets, "target")
            .groupBy("node")
            .agg(F.expr("min(struct(steps + steps_ahead AS steps, via)) AS offer"))
        )
        previous = distances.saved_rows(removed.schema).join(
            candidates, "node", "left_semi"
        )
        frontier, frontier_size = distances.save_and_count(
            union_all([candidates, previous])
            .groupBy("node")
            .agg(F.min("best").alias("earlier"), F.min("offer").alias("offer"))
            .filter("earlier IS NULL OR offer < earlier")
            .selectExpr("node", "offer AS best")
        )
    return (
        distances.saved_rows(removed.schema)
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting those smallest nodes.

    ``edges`` has two columns, in either order. Uses the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014, which never
    increases the edge count and converges in few iterations even for long paths.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    with Scratch(edges.sparkSession, "stars") as scratch:
        edges, total_changes = scratch.save_and_count(
            edges.select(*endpoints).filter("high > low")
        )
        while total_changes:
            total_changes = 0
            for star_op in (_large_star, _small_star):
                updated = (
                    star_op(edges)
                    .groupBy("high", "low")
                    .agg(F.bool_or("moved").alias("moved"))
                )
                edges, change_count = scratch.save_and_count(updated, F.col("moved"))
                total_changes += change_count
        return materialize(
            edges.selectExpr("high AS node", "low AS component"), "components"
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    return lookup_join(
        edges, _min_lower_neighbour(edges, "low"), "low", "left"
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest lower neighbour."""
    return lookup_join(edges, _min_lower_neighbour(edges, "high"), "high").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )


def _min_lower_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank (``rank``) and total ``incoming`` weight of each ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, with one row per pair.
    Dangling nodes (no outgoing edges) distribute their rank evenly over all nodes.

    A node's rank is the sum of its incoming contributions plus a uniform base. Since ranks sum to
    1, the base follows from the total contributions, so an iteration needs one join and one sum.
    """
    spark = edges.sparkSession
    with Scratch(spark, "ranks") as scratch:
        edges, edge_count = scratch.save_and_count(
            edges.withColumnRenamed("source", "node")
        )
        nodes, node_count = scratch.save_and_count(_node_weights(edges))
        num_partitions = min(
            get_shuffle_partitions(spark), 1 + edge_count // _MIN_EDGES_PER_TASK
        )
        salting = Salting.detect(edges, "node")
        damped_weight = damping * F.col("weight") / F.col("outgoing")
        # Partition edges by the join key once, so iterations shuffle only the ranks. Without the
        # merge hint, Spark collects and broadcasts the ranks of all nodes in every iteration.
        links = (
            salting.spread(edges)
            .repartition(num_partitions, "node", SALT_COLUMN)
            .join(salting.replicate(nodes).hint("merge"), ["node", SALT_COLUMN])
            .select("node", SALT_COLUMN, "target", damped_weight.alias("share"))
            .persist()
        )
        incoming_rank = F.coalesce("received", F.lit(0.0))
        received, residual_mass = (
            nodes.select("node", F.lit(0.0).alias("received")),
            1.0,
        )
        try:
            for _ in range(iterations if node_count else 0):
                rank = incoming_rank + residual_mass / node_count
                contributions = (
                    links.join(
                        salting.replicate(received).hint("merge"),
                        ["node", SALT_COLUMN],
                        "left",
                    )
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.sum(rank * F.col("share")).alias("received"))
                )
                received, total = scratch.save_and_measure(
                    contributions, F.sum("received")
                )
                residual_mass = 1 - total
        finally:
            links.unpersist()
        rank = incoming_rank + residual_mass / max(node_count, 1)
        ranked = nodes.join(received.hint("merge"), "node", "left")
        return materialize(
            ranked.select("node", rank.alias("rank"), "incoming"), "page-rank"
        )


def _node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.selectExpr("node", "weight AS outgoing", "0 AS incoming")
    incoming = edges.selectExpr("target AS node", "0 AS outgoing", "weight AS incoming")
    totals = [F.sum(name).alias(name) for name in ("outgoing", "incoming")]
    return outgoing.unionByName(incoming).groupBy("node").agg(*totals)
