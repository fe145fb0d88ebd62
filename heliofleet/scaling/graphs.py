"""Connected components for skewed graphs with very high-degree nodes."""

from pyspark.sql import DataFrame

from heliofleet.functions.columns import alias_exprs
from heliofleet.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_stats,
    scratch_table,
)
from heliofleet.scaling.joins import join_lookup


def group_by_two_shared_events(memberships: DataFrame) -> DataFrame:
    """Return the :func:`connected_components` of members that share two events, without enumerating member pairs.

    ``memberships`` holds distinct ``(member, event)`` strings and is scanned several times. Isolated members are
    omitted. A linear pass finds nearly all edges. An event whose members are then in a single component cannot
    connect anything new, so the exhaustive search that follows covers only the few events that still span components.
    """
    event_sizes = (
        memberships.groupBy("event")
        .agg(*alias_exprs(size="count(*)"))
        .filter("size > 1")
    )
    member_window = "PARTITION BY member ORDER BY size DESC, event"
    candidates = checkpoint(
        join_lookup(memberships, event_sizes, ["event"], "inner", spread_by="member")
        .selectExpr(
            "member",
            "event",
            f"lag(event) OVER ({member_window}) AS previous",
            f"lead(event) OVER ({member_window}) AS next",
        )
        .filter("previous IS NOT NULL OR next IS NOT NULL")
    )
    components = connected_components(
        _build_star_edges(
            candidates.filter("next IS NOT NULL"), ["event", "next"], "member"
        )
    )

    with_components = candidates.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    component_id = "coalesce(component, member)"
    spanning_events = checkpoint_with_stats(
        with_components.groupBy("event")
        .agg(*alias_exprs(spans=f"min({component_id}) < max({component_id})"))
        .filter("spans")
    )
    if spanning_events.n_rows < 2:
        return components
    extra_edges = checkpoint_with_stats(
        _four_cycle_links(
            join_lookup(
                candidates, spanning_events, ["event"], "left_semi", spread_by="member"
            )
        )
    )
    if not extra_edges.n_rows:
        return components
    return connected_components(extra_edges.rows.union(components))


def _build_star_edges(rows: DataFrame, keys: list[str], node: str) -> DataFrame:
    """Build edges ``(a, b)`` from each node to the minimum node with the same key."""
    centres = (
        rows.groupBy(*keys)
        .agg(*alias_exprs(b=f"min({node})", n="count(*)"))
        .filter("n > 1")
    )
    return join_lookup(rows, centres, keys, "inner", spread_by=node).selectExpr(
        f"{node} AS a", "b"
    )


def _four_cycle_links(memberships: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect exactly the members that share two events, directly or transitively.

    Two members and two shared events form a four-cycle. Following Chiba and Nishizeki (*Arboricity and subgraph
    listing algorithms*, 1985), each cycle is found from its highest-degree node by two hops to lower-degree nodes.
    The largest hub, whether an event or a member, is therefore never the intermediate node of a path.
    """
    arcs = memberships.selectExpr(
        "stack(2, 'm' || member, 'e' || event, 'e' || event, 'm' || member) AS (middle, end)"
    )
    degrees = checkpoint_with_stats(
        arcs.groupBy("end").agg(*alias_exprs(degree="count(*)")).filter("degree > 1")
    )
    arcs = join_lookup(arcs, degrees, ["end"], "inner", spread_by="middle")
    arcs = arcs.selectExpr("middle AS end", "end AS middle", "degree AS middle_degree")
    arcs = checkpoint(join_lookup(arcs, degrees, ["end"], "inner", spread_by="middle"))

    first_hops = arcs.filter(
        "degree > middle_degree OR (degree = middle_degree AND end > middle)"
    ).selectExpr("middle", "end AS top", "degree AS top_degree")
    paths = join_lookup(arcs, first_hops, ["middle"], "inner", spread_by="end").filter(
        "degree < top_degree OR (degree = top_degree AND end < top)"
    )
    member_pair_edges = (
        paths.filter("startswith(top, 'm')")
        .groupBy("top", "end")
        .count()
        .filter("count > 1")
    )
    star_edges = _build_star_edges(
        paths.filter("startswith(top, 'e')"), ["top", "end"], "middle"
    )
    return star_edges.union(member_pair_edges.drop("count")).selectExpr(
        "substr(a, 2) AS a", "substr(b, 2) AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (*Connected Components in MapReduce and Beyond*,
    2014) until every component is a star. Long chains converge in a logarithmic number of iterations, and the edge
    count never grows.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        arcs = scratch_table(edges.distinct()).selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = checkpoint_with_stats(
            arcs.groupBy("node").agg(
                *alias_exprs(component="least(node, min(other))", degree="count(*)")
            ),
            unsettled="count_if(component < node AND degree > 1)",
        )
        if not nodes.figures["unsettled"]:
            return nodes.rows.drop("degree")
        large_stars = checkpoint(
            join_lookup(
                arcs.filter("other > node"), nodes, ["node"], "inner", spread_by="other"
            )
            .selectExpr("other AS node", "component AS other")
            .distinct()
        )
        min_neighbours = large_stars.groupBy("node").agg(
            *alias_exprs(lowest="min(other)")
        )
        edges = join_lookup(
            large_stars, min_neighbours, ["node"], "inner", spread_by="other"
        ).selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
