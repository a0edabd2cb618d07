"""Iterative graph algorithms. Each pass runs a few joins and ends with a checkpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starclean.operators.joins import lookup_join
from starclean.operators.remap import remap
from starclean.operators.staging import Staged, stage, union_all

# A simple pass resolves only two nodes of a long ascending chain. After _SIMPLE_PASSES passes, each
# component also resolves its first _MAX_SWEEP_EDGES edges in a sequential sweep.
# A single sweep finishes the search once at most _MAX_SWEEP_EDGES edges remain in total.
_SIMPLE_PASSES = 4
_MAX_SWEEP_EDGES = 1_000


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its smaller id (``earlier``) to its larger id (``later``), dropping self-loops."""
    return (
        edges.toDF("x", "y")
        .filter("x != y")
        .selectExpr("least(x, y) AS earlier", "greatest(x, y) AS later")
    )


def follow_leaders(edges: DataFrame) -> DataFrame:
    """Run greedy leader clustering on an edge list and return each follower's ``id`` and ``leader_id``.

    In ascending id order, a node becomes a leader unless it is adjacent to an earlier leader, in which
    case it follows the smallest such leader. The leaders form the lexicographically first maximal
    independent set, computed in parallel as in Blelloch, Fineman and Shun (2012): nodes with no
    remaining predecessor become leaders, and their followers' outgoing edges are dropped. Followers
    are assigned only at the end, because a later pass may find a smaller leader.
    """
    undecided_edges = stage(_orient_edges(edges))
    undecided_count = undecided_edges.rows
    leader_edges = [undecided_edges.frame.limit(0)]
    components = None
    while undecided_count:
        known_leaders = None
        if undecided_count <= _MAX_SWEEP_EDGES:
            known_leaders = _find_leaders_by_sweep(
                undecided_edges.frame.withColumn("component", lit(0))
            )
        elif len(leader_edges) > _SIMPLE_PASSES:
            components = components or connected_components(undecided_edges.frame)
            seeded_edges = undecided_edges.frame.selectExpr("*", "earlier AS component")
            component_edges = remap(
                seeded_edges, {"component": components}, spread_by=["later"]
            )
            known_leaders = _find_leaders_by_sweep(component_edges).union(
                _find_chain_leaders(undecided_edges.frame)
            )
        flagged_edges = _run_leader_pass(undecided_edges, known_leaders)
        leader_edges.append(flagged_edges.frame.filter("leads").drop("leads"))
        undecided_edges = flagged_edges.narrowed(
            lambda df: df.filter("NOT leads").drop("leads")
        )
        undecided_count = flagged_edges.metrics["undecided"]
    return (
        union_all(leader_edges)
        .groupBy(col("later").alias("id"))
        .agg(F.min("earlier").alias("leader_id"))
    )


def _run_leader_pass(edges: Staged, known_leaders: DataFrame | None) -> Staged:
    """Set ``leads`` on edges that start at a leader, and drop edges that start at a follower."""
    blocked_nodes = edges.frame.selectExpr(
        "later AS earlier", "true AS waits"
    ).distinct()
    if known_leaders is not None:
        blocked_nodes = blocked_nodes.join(known_leaders, "earlier", "left_anti")
    flagged_edges = lookup_join(
        edges.frame, edges.bounding(blocked_nodes), "earlier", spread_by=["later"]
    )
    flagged_edges = flagged_edges.selectExpr(
        "earlier", "later", "waits IS NULL AS leads"
    )
    followers = flagged_edges.filter("leads").selectExpr("later AS earlier").distinct()
    remaining_edges = lookup_join(
        flagged_edges,
        edges.bounding(followers),
        "earlier",
        "left_anti",
        spread_by=["later"],
        census=edges.frame,
    )
    return stage(remaining_edges, undecided=expr("count_if(NOT leads)"))


def _find_leaders_by_sweep(edges: DataFrame) -> DataFrame:
    """Find leaders by scanning each component's first edges, visiting a node's incoming edges before its outgoing ones."""
    row_number = expr(
        "row_number() OVER (PARTITION BY component ORDER BY later, earlier)"
    )
    first_edges = edges.withColumn("place", row_number).filter(
        col("place") <= _MAX_SWEEP_EDGES
    )
    followers_sql = """aggregate(edges, CAST(array() AS array<bigint>),
        (followers, edge) -> if(array_contains(followers, edge.earlier), followers, followers || array(edge.later)))"""
    sorted_edges = first_edges.groupBy("component").agg(
        expr("sort_array(collect_list(struct(later, earlier))) AS edges")
    )
    return sorted_edges.selectExpr(
        f"explode(array_except(edges.earlier, {followers_sql})) AS earlier"
    )


def _find_chain_leaders(edges: DataFrame) -> DataFrame:
    """Find leaders on single-predecessor chains of any length: nodes an even number of hops from a leader."""
    predecessors = edges.groupBy(col("later").alias("old_id")).agg(
        F.min("earlier").alias("new_id"), F.max("earlier")
    )
    chain_links = predecessors.filter(col("new_id") == col("max(earlier)"))
    even_paths = resolve_chains(chain_links).frame.filter("hops % 2 = 0")
    leaders = lookup_join(
        even_paths,
        predecessors.selectExpr("old_id AS final_id"),
        "final_id",
        "left_anti",
        spread_by=["old_id"],
    )
    return leaders.selectExpr("old_id AS earlier")


def resolve_chains(links: DataFrame, within: Sequence[str] = ()) -> Staged:
    """Resolve ``old_id`` to ``new_id`` links transitively, separately for each ``within`` group.

    Returns ``final_id``, ``hops`` and ``cyclic`` for every ``old_id``; the first two are null if the
    path enters a cycle. Pointer jumping doubles the distance covered in each pass, so a chain of n
    links takes about log2(n) passes. If a pass resolves no new paths, only cyclic ones remain.
    """
    paths = stage(
        links.selectExpr(
            *within, "old_id", "new_id AS final_id", "1L AS hops", "false AS ended"
        )
    )
    unresolved_count = paths.rows
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.select(
            *within,
            "old_id AS final_id",
            "final_id AS next_id",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        extended_paths = lookup_join(
            paths.frame, next_paths, [*within, "final_id"], spread_by=["old_id"]
        ).selectExpr(
            *within,
            "old_id",
            "coalesce(next_id, final_id) AS final_id",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = stage(extended_paths, unfinished=expr("count_if(NOT ended)"))
        unresolved_count, previous_count = paths.metrics["unfinished"], unresolved_count
    output_exprs = (
        "if(ended, final_id, NULL) AS final_id",
        "if(ended, int(hops), NULL) AS hops",
        "NOT ended AS cyclic",
    )
    return paths.select(*within, "old_id", *output_exprs)


def connected_components(edges: DataFrame) -> Staged:
    """Map each node (``old_id``) to the smallest node in its component (``new_id``), omitting self-mappings.

    Each pass links nodes to their smallest neighbour and contracts the resulting trees to their roots,
    then repeats on the contracted graph. The number of passes is logarithmic in the component size.
    """

    def find_roots(links: DataFrame) -> Staged:
        return resolve_chains(links).select("old_id", "final_id AS new_id")

    graph = stage(_orient_edges(edges))
    merges = [graph.frame.limit(0).toDF("old_id", "new_id")]
    while graph.rows:
        root_mapping = find_roots(
            graph.frame.groupBy("later").agg(F.min("earlier")).toDF("old_id", "new_id")
        )
        merges.append(root_mapping.frame)
        contracted = remap(
            graph.frame,
            {"earlier": root_mapping, "later": root_mapping},
            spread_by=["earlier", "later"],
        )
        graph = stage(_orient_edges(contracted).distinct())
    return find_roots(union_all(merges))
