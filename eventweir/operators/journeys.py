"""Session journey analysis: funnels, step transitions and full paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.operators.sessions import session_events
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupedRows,
    GroupWindow,
    following,
    transform_and_union,
    group_count,
    group_max,
    group_min,
    previous,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, SESSION_KEY
from eventweir.sources.scratch import checkpoint_to_scratch

FUNNEL_STEPS = ("login", "feature_use", "purchase", "logout")


def _first_platform() -> Column:
    return F.min_by("platform", F.struct(*EVENT_ORDER))


def _funnel_depths(events: DataFrame, window: GroupWindow) -> DataFrame:
    """Count the funnel steps each session completes.

    The earliest login and latest logout give the widest interval, so it is enough to compare the
    first feature use after login with the last purchase overall and the last one before logout.
    """
    sort_key = F.struct(*EVENT_ORDER)
    with_bounds = window.annotate(
        events,
        login=group_min(F.when(has_event_name("login"), sort_key)),
        logout=group_max(F.when(has_event_name("logout"), sort_key)),
    )
    first_use = F.min(
        F.when(has_event_name("feature_use") & (sort_key > F.col("login")), sort_key)
    )
    purchase = F.when(has_event_name("purchase"), sort_key)
    depth = (
        F.when(first_use < F.max(F.when(sort_key < F.col("logout"), purchase)), 4)
        .when(first_use < F.max(purchase), 3)
        .when(first_use.isNotNull(), 2)
        .when(F.count("login") > 0, 1)
        .otherwise(0)
    )
    return with_bounds.groupBy(*SESSION_KEY).agg(
        *alias_columns(platform=_first_platform(), depth=depth)
    )


def session_funnel(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count sessions per platform that reach each step: login, feature use, purchase and logout."""
    funnel_events = session_events(events).select(
        *SESSION_KEY, *EVENT_ORDER, "event_name", "platform"
    )
    splits = split_by_size(
        funnel_events, SESSION_KEY, EVENT_ORDER, max_group_rows=max_group_rows
    )
    step_counts = F.array(
        *(F.count_if(F.col("depth") >= n) for n in range(len(FUNNEL_STEPS) + 1))
    )
    sessions = transform_and_union(splits, _funnel_depths)
    platform_counts = sessions.groupBy("platform").agg(step_counts.alias("reached"))

    step_counts = F.col("reached")
    steps = [
        named_struct(
            step_no=step_no,
            step_name=name,
            sessions=step_counts[step_no],
            step_rate=F.try_divide(step_counts[step_no], step_counts[step_no - 1]),
        )
        for step_no, name in enumerate(FUNNEL_STEPS, start=1)
    ]
    return platform_counts.select("platform", explode_structs(*steps))


def _session_steps(
    events: DataFrame, max_group_rows: int
) -> tuple[GroupedRows, GroupedRows | None]:
    """Add `step` (`feature:<name>`, or else the event name) and split the rows by session size."""
    events = session_events(events)
    step = F.coalesce(F.concat(F.lit("feature:"), "feature_name"), "event_name")
    steps = extract_properties(events, "feature_name", only="feature_use").select(
        *SESSION_KEY, *EVENT_ORDER, "platform", step.alias("step")
    )
    return split_by_size(steps, SESSION_KEY, EVENT_ORDER, events, max_group_rows)


def _build_transitions(steps: DataFrame, window: GroupWindow) -> DataFrame:
    step = F.col("step")
    with_adjacent = window.annotate(
        steps, before=previous(step), after=following(F.struct("step", "event_ts"))
    )
    start_edge = F.when(
        F.isnull("before"), named_struct(from_step="start", to_step=step, gap=None)
    )
    outgoing_edge = named_struct(
        from_step=step,
        to_step=F.coalesce("after.step", F.lit("end")),
        gap=(F.unix_micros("after.event_ts") - F.unix_micros("event_ts")) / 1e6,
    )
    return with_adjacent.select(
        "user_id", explode_structs(start_edge, outgoing_edge)
    ).filter("from_step is not null")


def step_transitions(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute step transition counts, probabilities and mean gaps, including `start` and `end`."""
    transitions = transform_and_union(
        _session_steps(events, max_group_rows), _build_transitions
    )
    edges = transitions.groupBy("from_step", "to_step").agg(
        *alias_columns(
            transitions=F.count("*"),
            users=F.count_distinct("user_id"),
            mean_gap_seconds=F.avg("gap"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_step"))
    probability = (F.col("transitions") / outgoing_total).alias("probability")
    return edges.select(
        "from_step", "to_step", "transitions", "users", probability, "mean_gap_seconds"
    )


def _drop_consecutive_duplicates(steps: DataFrame, window: GroupWindow) -> DataFrame:
    with_previous = window.annotate(steps, before=previous(F.col("step")))
    return with_previous.filter("step is distinct from before").drop("before")


def _build_paths(steps: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a `path` per session and `extra_keys`, with its first event's sort key and platform."""
    sorted_steps = F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, "step")))
    path = F.array_join(sorted_steps["step"], ">")
    first_event = F.min(F.struct(*EVENT_ORDER, "platform"))
    paths = steps.groupBy(*SESSION_KEY, *extra_keys).agg(
        *alias_columns(path=path, start=first_event)
    )
    return paths.select(*SESSION_KEY, "path", "start.*")


def _build_long_paths(steps: DataFrame, window: GroupWindow) -> DataFrame:
    """Build paths per slice first, so the per-session aggregation only collects partial paths."""
    return _build_paths(
        _build_paths(steps, window.slice_by).withColumnRenamed("path", "step")
    )


def _rank_top_paths(paths: DataFrame, top: int) -> DataFrame:
    """Rank paths per platform. Sessions with a null path count only toward the platform total."""
    counts = paths.groupingSets(
        [["platform", "path"], ["platform"]], "platform", "path"
    ).agg(
        *alias_columns(
            is_total=F.grouping("path") == 1,
            sessions=F.count("*"),
            users=F.count_distinct("user_id"),
        )
    )
    # Sort the total row first, so the per-task top-N limit before the shuffle does not drop it.
    rank_window = Window.partitionBy("platform").orderBy(
        F.desc("is_total"), F.desc("sessions"), "path"
    )
    return (
        counts.filter("is_total or path is not null")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top + 1)
        .withColumn("share", F.col("sessions") / F.first("sessions").over(rank_window))
        .filter("not is_total")
        .selectExpr(
            "platform", "place - 1 as path_rank", "path", "sessions", "users", "share"
        )
    )


def _with_oversized_paths(
    paths: DataFrame, oversized: GroupedRows, top: int, max_steps: int
) -> DataFrame:
    """Add oversized sessions, building a very long path only if it could rank in the top N.

    A path's frequency is bounded by the number of sessions with the same path length. If that bound
    is below the count of the Nth-ranked short path, the session is counted with a null path.
    """
    annotated = oversized.timeline.annotate(
        _drop_consecutive_duplicates(*oversized),
        length=group_count(F.lit(True)),
        first=group_min(F.struct(*EVENT_ORDER, "platform")),
    )
    steps = checkpoint_to_scratch(
        annotated.withColumn("platform", F.col("first.platform")).drop("first")
    )
    is_long = F.col("length") > max_steps
    short_paths = checkpoint_to_scratch(
        paths.unionByName(_build_paths(steps.filter(~is_long)))
    )

    cutoff_paths = _rank_top_paths(short_paths, top).filter(F.col("path_rank") == top)
    long_sessions = checkpoint_to_scratch(
        steps.filter(is_long)
        .select(*SESSION_KEY, "platform", "length")
        .distinct()
        .withColumn(
            "rivals", F.count("*").over(Window.partitionBy("platform", "length"))
        )
        .join(cutoff_paths.select("platform", "sessions"), "platform", "left")
        .withColumn("contends", F.col("rivals") >= F.zeroifnull("sessions"))
    )
    candidate_steps = steps.join(
        long_sessions.filter("contends"), list(SESSION_KEY), "left_semi"
    )
    pruned_sessions = long_sessions.filter("not contends").select(
        *SESSION_KEY, "platform"
    )
    long_paths = _build_long_paths(candidate_steps, oversized.timeline)
    return short_paths.unionByName(long_paths).unionByName(
        pruned_sessions, allowMissingColumns=True
    )


def top_session_paths(
    events: DataFrame, top: int = 50, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each platform's most common full paths, collapsing consecutive duplicate steps."""
    regular, oversized = _session_steps(events, max_group_rows)
    paths = _build_paths(_drop_consecutive_duplicates(*regular))
    if oversized is not None:
        paths = _with_oversized_paths(paths, oversized, top, max_group_rows)
    return _rank_top_paths(paths, top)
