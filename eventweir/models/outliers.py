"""Unsupervised outlier detection for sessions.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): build a
histogram per feature, then combine the rarity scores of the bins a session falls into.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.operators.sessions import session_events, summarize_sessions
from eventweir.schema import PLATFORMS, SESSION_KEY
from eventweir.sources.scratch import written

# Log-scale binning at this resolution yields at most 128 bins per feature.
BINS_PER_DOUBLING = 2
# With this p-norm, one very rare value outweighs several mildly rare, often correlated ones.
SCORE_NORM = 4


def _build_session_features(events: DataFrame) -> DataFrame:
    """Return session summaries enriched with payload and platform features."""
    parsed_events = extract_properties(session_events(events), "success", "object_id")
    session_stats = parsed_events.groupBy(*SESSION_KEY).agg(
        *alias_columns(
            failed_logins=F.count_if(has_event_name("login") & ~F.col("success")),
            object_uses=F.count_if(
                has_event_name("feature_use") & F.isnotnull("object_id")
            ),
            platforms=sum(
                F.max((F.col("platform") == name).cast("int")) for name in PLATFORMS
            ),
            backwards=F.max(F.when(has_event_name("logout"), F.col("event_ts")))
            < F.min(F.when(has_event_name("login"), F.col("event_ts"))),
        )
    )
    return summarize_sessions(events).join(session_stats, list(SESSION_KEY))


def _bin_features() -> dict[str, Column]:
    event_count = F.col("events")
    duration = F.col("duration_seconds")
    features = {
        "events": event_count,
        "duration": duration,
        "pace": duration / F.greatest(event_count - 1, F.lit(1)),
        "purchases": F.col("purchases"),
        "logins_and_logouts": event_count - F.col("feature_uses") - F.col("purchases"),
        "order": F.col("well_ordered").cast("int"),
        "backwards": F.col("backwards").eqNullSafe(True).cast("int"),
        **{name: F.col(name) for name in ("failed_logins", "object_uses", "platforms")},
    }
    return {
        name: F.floor(F.log2(1 + col) * BINS_PER_DOUBLING)
        for name, col in features.items()
    }


def _fit_rarity_scores(sessions: DataFrame) -> dict[str, Column]:
    """Return a rarity expression per feature: log(largest bin count / session's bin count)."""
    bins = _bin_features()
    unpivoted = sessions.select(*alias_columns(**bins)).unpivot(
        [], None, "trait", "bin"
    )
    histograms = unpivoted.groupBy("trait", "bin").count().collect()

    def build_rarity_score(feature: str) -> Column:
        counts = {
            bin_id: count for name, bin_id, count in histograms if name == feature
        }
        rarities = [math.log(max(counts.values()) / count) for count in counts.values()]
        return F.map_from_arrays(
            F.lit(list(counts)).cast("array<long>"),
            F.lit(rarities).cast("array<double>"),
        )[bins[feature]]

    return {feature: build_rarity_score(feature) for feature in bins}


def detect_unusual_sessions(
    events: DataFrame, contamination: float = 0.01
) -> DataFrame:
    """Return every session with its `score`, top contributing feature and an `unusual` flag.

    A session in the most common bin of every feature scores 0, and each point means e times rarer.
    `contamination` is the approximate maximum fraction of sessions to flag.
    """
    sessions = written(_build_session_features(events))
    rarities = _fit_rarity_scores(sessions)
    score = sum(rarity**SCORE_NORM for rarity in rarities.values()) ** (1 / SCORE_NORM)
    scored = sessions.withColumn("score", score)
    rarest = F.greatest(
        *(named_struct(rarity=value, trait=name) for name, value in rarities.items())
    )
    threshold = scored.agg(F.percentile_approx("score", 1 - contamination)).scalar()
    return scored.select(
        *SESSION_KEY,
        "start_ts",
        "platform",
        "events",
        "duration_seconds",
        "score",
        F.when(F.col("score") > 0, rarest["trait"]).alias("main_reason"),
        (F.col("score") > threshold).alias("unusual"),
    )
