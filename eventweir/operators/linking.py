"""Find connected components of users linked by shared session ids.

Uses the alternating large-star and small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with chain length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    Measure,
    GroupWindow,
    transform_and_union,
    group_count,
    group_min,
    split_by_size,
)
from eventweir.sources.scratch import checkpoint_to_scratch

# Placeholder values that clients send when they have no session id.
PLACEHOLDER_SESSION_IDS = ("undefined",)

# Number of salt buckets for each user's edges, used if any user has too many for a single task.
NUM_SALT_BUCKETS = 1024


def _add_user_measures(
    edges: DataFrame,
    user_col: str,
    neighbour_col: str,
    use_salt: bool,
    **measures: Measure,
) -> DataFrame:
    """Annotate each edge with `measures` aggregated over all edges with the same `user_col`."""
    window = GroupWindow(
        [user_col], [neighbour_col], slice_by="salt" if use_salt else None
    )
    edges = edges.withColumn(
        "salt", F.pmod(F.xxhash64(neighbour_col), F.lit(NUM_SALT_BUCKETS))
    )
    return window.annotate(edges, **measures)


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    both_directions = explode_structs(
        named_struct(user=high, neighbour=low), named_struct(user=low, neighbour=high)
    )
    return edges.select(both_directions)


def _large_star(edges: DataFrame, use_salt: bool) -> DataFrame:
    """Link each user's higher-id neighbours to the minimum id among the user and all neighbours."""
    min_id = group_min(F.least("user", "neighbour"))
    annotated = _add_user_measures(
        _symmetrize_links(edges), "user", "neighbour", use_salt, least=min_id
    )
    return annotated.filter("neighbour > user").selectExpr(
        "neighbour as high", "least as low"
    )


def _small_star(edges: DataFrame, use_salt: bool) -> DataFrame:
    """Link each user and their lower-id neighbours to the minimum id among them."""
    annotated = _add_user_measures(
        edges, "high", "low", use_salt, least=group_min(F.col("low"))
    )
    return annotated.selectExpr("if(low = least, high, low) as high", "least as low")


def _check_convergence_and_skew(
    edges: DataFrame, max_group_rows: int
) -> tuple[bool, bool]:
    """Return whether another iteration is needed, and whether skew requires salting.

    The graph has converged once every user linked to a lower id has exactly one edge.
    """
    user_stats = (
        _symmetrize_links(edges)
        .groupBy("user")
        .agg(*alias_columns(links=F.count("*"), least=F.min("neighbour")))
    )
    return user_stats.selectExpr(
        "count_if(least < user and links > 1) > 0",
        f"count_if(links > {max_group_rows}) > 0",
    ).first()


def connected_components(
    edges: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Rewrite `high` > `low` edges so that `low` is the component's minimum id; add `group_size`."""
    while True:
        edges = checkpoint_to_scratch(edges.distinct())
        needs_iteration, use_salt = _check_convergence_and_skew(edges, max_group_rows)
        if not needs_iteration:
            members = _add_user_measures(
                edges, "low", "high", use_salt, others=group_count(F.lit(True))
            )
            return members.selectExpr("high", "low", "others + 1 as group_size")
        edges = _small_star(_large_star(edges, use_salt), use_salt)


def _session_links(visits: DataFrame, window: GroupWindow) -> DataFrame:
    """Link a session's users to its minimum user id, giving the same components as all pairs."""
    sessions = window.annotate(visits, low=group_min(F.col("user_id")))
    return sessions.filter("user_id > low").selectExpr("user_id as high", "low")


def link_users_by_session(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each user with their component's minimum user id (`group_id`) and `group_size`."""
    linkable_events = events.filter(~F.col("session_id").isin(*PLACEHOLDER_SESSION_IDS))
    visits = linkable_events.select("session_id", "user_id").distinct()
    splits = split_by_size(
        visits, ["session_id"], ["user_id"], linkable_events, max_group_rows
    )
    components = connected_components(
        transform_and_union(splits, _session_links), max_group_rows
    )

    linked_users = components.selectExpr(
        "explode(array(high, low)) as user_id", "low", "group_size"
    )
    singletons = events.selectExpr("user_id", "user_id as low", "1L as group_size")
    return (
        singletons.unionByName(linked_users)
        .groupBy("user_id")
        .agg(*alias_columns(group_id=F.min("low"), group_size=F.max("group_size")))
    )
