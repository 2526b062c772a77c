"""DuckDB SQL equivalents of the ``playloom.queries.monitoring`` queries that have exact results."""

from playloom.queries.common_sql import LATEST_EVENTS, LOG_DATE
from playloom.queries.dataset_sql import build_dataset_ctes

PRODUCTION_METRICS = "prod_total_sessions, prod_unique_users, prod_avg_session_length, prod_avg_playratio, prod_skip_rate"


def _build_production_metrics_sql(
    group_expr: str, log_table: str = "feedback_log"
) -> str:
    return f"""(
    SELECT *, len(ratios) AS ratio_count, list_avg(ratios) AS prod_avg_playratio,
        len(list_filter(ratios, lambda r: r <= 0.25)) / nullif(len(ratios), 0) AS prod_skip_rate
    FROM (
        SELECT {group_expr} AS period, count(*) AS prod_total_sessions, count(DISTINCT session_id) AS distinct_sessions,
            count(DISTINCT user_id) AS prod_unique_users, avg(len(prefix_track_ids)) AS prod_avg_session_length,
            list_filter(flatten(list(playratios)), lambda r: NOT isnan(r)) AS ratios
        FROM {log_table} GROUP BY period
    )
)"""


def build_drift_scores_sql(group_expr: str, log_table: str = "feedback_log") -> str:
    """Build the SQL for production metrics and drift scores, grouped by ``group_expr``."""
    return f"""(
    WITH {build_dataset_ctes()}
    SELECT *,
        (SELECT count(*) / greatest(count(DISTINCT session_id), 1) FROM plays SEMI JOIN train USING (session_id))
            AS baseline_length,
        (SELECT count(DISTINCT user_id) FROM train) AS baseline_users
    FROM {_build_production_metrics_sql(group_expr, log_table)}
), LATERAL (
    SELECT abs(prod_avg_session_length - baseline_length) / greatest(baseline_length, 1) AS session_length_drift,
        greatest(prod_unique_users - baseline_users, 0) / greatest(baseline_users, 1) AS new_user_rate,
        (session_length_drift > 0.3 OR new_user_rate > 0.5)::INT AS drift_alert
)"""


MONITOR_DRIFT = f"""
SELECT {PRODUCTION_METRICS}, baseline_length, baseline_users, session_length_drift, new_user_rate, drift_alert
FROM {build_drift_scores_sql("true", "(FROM feedback_log QUALIFY dense_rank() OVER (ORDER BY batch_file DESC) <= 10)")}
"""

BACKFILL_DRIFT_METRICS = f"""
SELECT period AS log_date, metric, metric_value, drift_alert,
    CASE drift_alert WHEN 1 THEN 'DRIFT_DETECTED' END AS alert_tag
FROM (FROM {build_drift_scores_sql(LOG_DATE)})
UNPIVOT (metric_value FOR metric IN ({PRODUCTION_METRICS}, session_length_drift, new_user_rate))
"""

PRODUCTION_BY_SOURCE = f"""
SELECT period AS source_tag, prod_total_sessions, distinct_sessions, prod_unique_users, prod_avg_session_length,
    ratio_count, prod_avg_playratio, prod_skip_rate
FROM {_build_production_metrics_sql("coalesce(source_tag, 'unknown')")}
"""

UNSEEN_USER_RATE = f"""
WITH {build_dataset_ctes()}
SELECT log_date, count(*) AS active_users, count(*) FILTER (trained) AS trained_users,
    count(*) FILTER (known AND NOT trained) AS untrained_users, count(*) FILTER (NOT known) AS new_users,
    count(*) FILTER (NOT trained) / count(*) AS unseen_rate
FROM (
    SELECT DISTINCT {LOG_DATE} AS log_date, user_id,
        user_id IN (SELECT user_id FROM train) AS trained, user_id IN (SELECT user_id FROM plays) AS known
    FROM feedback_log
) GROUP BY log_date
"""

LISTENING_DISTRIBUTION_DRIFT = f"""
WITH {LATEST_EVENTS}, observed(measure, live, x) AS (
    SELECT 'session_length', false, count(*)::DOUBLE FROM plays GROUP BY session_id
    UNION ALL SELECT 'session_length', true, len(prefix_track_ids) FROM latest
    UNION ALL SELECT 'playratio', false, playratio FROM plays
    UNION ALL SELECT 'playratio', true, unnest(playratios) FROM latest
), bins AS (
    SELECT measure, edges, unnest(range(len(edges) + 1))::INT AS bin_no
    FROM (VALUES ('session_length', [2, 5, 10, 20, 50, 100]), ('playratio', [0.25, 0.5, 0.75, 1])) AS t(measure, edges)
), counted AS (
    SELECT measure, bin_no, count(*) FILTER (inside AND NOT live) AS history_count,
        count(*) FILTER (inside AND live) AS live_count
    FROM (
        SELECT *, NOT isnan(x) AND len(list_filter(edges, lambda edge: edge < x)) = bin_no AS inside
        FROM bins LEFT JOIN observed USING (measure)
    ) GROUP BY ALL
), shares AS (
    SELECT *, history_count / greatest(sum(history_count) OVER (PARTITION BY measure), 1) AS history_share,
        live_count / greatest(sum(live_count) OVER (PARTITION BY measure), 1) AS live_share
    FROM counted
)
SELECT *, sum(abs(live_share - history_share)) OVER (PARTITION BY measure) / 2 AS distance FROM shares
"""

TRACK_POPULARITY_DRIFT = f"""
WITH {LATEST_EVENTS}, counted AS (
    SELECT track_id, coalesce(h.n, 0) AS history_plays, coalesce(l.n, 0) AS live_plays
    FROM (SELECT track_id, count(*) AS n FROM plays GROUP BY 1) AS h
    FULL JOIN (
        SELECT track_id, count(*) AS n FROM (SELECT unnest(prefix_track_ids) AS track_id FROM latest) GROUP BY 1
    ) AS l
        USING (track_id)
    WHERE track_id IS NOT NULL
)
SELECT *, history_plays / greatest(sum(history_plays) OVER (), 1) AS history_share,
    live_plays / greatest(sum(live_plays) OVER (), 1) AS live_share, live_share / nullif(history_share, 0) AS lift
FROM counted
"""
