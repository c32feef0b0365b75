"""Feature and object usage reports over the event history."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import features, payloads, sequences
from eventweir.queries.sql_parts import HISTORY_CTE, dates_between, truncate_to_week
from eventweir.schema import PAYLOAD_TYPES
from eventweir.sources.tables import event_history


def extract_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten known payload keys from every event as typed columns."""
    events = payloads.extract_properties(event_history(spark, data_dir))
    return events.select("event_id", "event_name", *PAYLOAD_TYPES)


TYPED_PAYLOADS_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_id, event_name, method, success, feature_name, action, duration_ms, object_type,
       object_id, amount, currency, plan
FROM typed"""


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event, user and object counts and duration statistics per feature and action."""
    return features.feature_usage(event_history(spark, data_dir))


FEATURE_USAGE_SQL = f"""
WITH {HISTORY_CTE}
SELECT feature_name, action, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT object_id) AS objects,
       try_cast(sum(duration_ms) AS BIGINT) AS total_duration_ms,
       avg(duration_ms) AS mean_duration_ms
FROM typed WHERE event_name = 'feature_use' GROUP BY ALL"""


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user adoption metrics for each feature."""
    return features.feature_adoption(event_history(spark, data_dir))


ADOPTION_SQL = f"""
WITH {HISTORY_CTE},
days AS (
    SELECT feature_name, {dates_between("since", "last_date")} AS activity_date
    FROM (SELECT feature_name, min(event_date) AS since,
                 (SELECT max(event_date) FROM history) AS last_date
          FROM uses GROUP BY feature_name))
SELECT feature_name, activity_date,
       count(DISTINCT user_id) FILTER (event_date = activity_date) AS active_users,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (event_date < activity_date)
           AS new_users,
       count(DISTINCT user_id) AS cumulative_users,
       cumulative_users / (SELECT count(DISTINCT h.user_id) FROM history AS h
                           WHERE h.event_date <= activity_date) AS adoption_rate
FROM days JOIN uses USING (feature_name) WHERE event_date <= activity_date
GROUP BY feature_name, activity_date"""


def feature_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for feature pairs that co-occur in a session."""
    return features.feature_affinity(event_history(spark, data_dir))


AFFINITY_SQL = f"""
WITH {HISTORY_CTE},
items AS (
    SELECT *, count(*) OVER (PARTITION BY feature_name) AS holding,
           count(DISTINCT (user_id, session_id)) OVER () AS baskets
    FROM (SELECT DISTINCT user_id, session_id, feature_name FROM uses))
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS sessions,
       sessions / a.baskets AS support, sessions / a.holding AS confidence,
       confidence / (b.holding / a.baskets) AS lift
FROM items AS a JOIN items AS b USING (user_id, session_id)
WHERE a.feature_name <> b.feature_name
GROUP BY feature_a, feature_b, a.baskets, a.holding, b.holding"""


def frequent_feature_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two to five features that occur in at least 1% of sessions."""
    return sequences.frequent_feature_sequences(event_history(spark, data_dir))


def top_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 objects by distinct users for each object type and week."""
    return features.top_objects(event_history(spark, data_dir))


_OBJECTS_CTE = f"""
{HISTORY_CTE},
touched AS (
    SELECT * FROM typed
    WHERE event_name = 'feature_use' AND object_type IS NOT NULL AND object_id IS NOT NULL)"""

TOP_OBJECTS_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT week_start, object_type,
       (row_number() OVER (PARTITION BY week_start, object_type
                           ORDER BY users DESC, events DESC, object_id))::INTEGER AS object_rank,
       object_id, users, events
FROM (SELECT {truncate_to_week("event_date")} AS week_start, object_type, object_id,
             count(DISTINCT user_id) AS users, count(*) AS events
      FROM touched GROUP BY ALL)
QUALIFY object_rank <= 20"""


def object_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each object, based on its latest change."""
    return features.object_current_state(event_history(spark, data_dir))


OBJECT_STATES_SQL = f"""
WITH {_OBJECTS_CTE}
SELECT object_type, object_id, action = 'delete' AS deleted, action AS last_action,
       event_ts AS last_ts, user_id AS last_user_id,
       min(event_ts) FILTER (action = 'create') OVER story AS created_ts,
       count(*) OVER story AS changes, count(DISTINCT user_id) OVER story AS editors
FROM touched WHERE action IN ('create', 'update', 'delete')
WINDOW story AS (PARTITION BY object_type, object_id)
QUALIFY row_number() OVER (story ORDER BY event_ts DESC, event_id DESC) = 1"""
