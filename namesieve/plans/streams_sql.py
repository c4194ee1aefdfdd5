"""DuckDB SQL reference queries for the final output of the jobs in `streams`."""

from namesieve.plans.deliveries_sql import (
    COUNTED_FILES,
    CSV_SCAN,
    SCREEN_DELIVERED_FILES,
)
from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    LATEST_UPDATES,
    MATCH_COLUMNS,
    OPEN_UPDATES,
    RECORD_COLUMNS,
    STATUS_EXPR,
    UPDATES,
    cleanse_identity,
    pairs,
    same_identity,
    screened,
)

STREAM_SCREENING = f"""
SELECT update_id, changed_at, {RECORD_COLUMNS}, {MATCH_COLUMNS}, {STATUS_EXPR} AS screening_status
FROM {screened(OPEN_UPDATES)}"""

STREAM_DAILY_HITS = f"""
SELECT changed_at::DATE AS change_date, source_system, count(*) AS screened,
    count(*) FILTER (match_score >= 85) AS hits,
    count(DISTINCT customer_id) FILTER (match_score >= 85) AS hit_customers,
    hits / screened * 100 AS hit_pct
FROM {screened(OPEN_UPDATES)} GROUP BY change_date, source_system"""

STREAM_CUSTOMER_STATUS = f"""
SELECT source_system, customer_id, update_id AS last_update_id, changed_at,
    {STATUS_EXPR} AS screening_status, full_name, dob, nationality, matched_entity_id, match_score
FROM {screened(LATEST_UPDATES)} WHERE change_type <> 'CLOSE'
UNION ALL BY NAME
SELECT source_system, customer_id, update_id AS last_update_id, changed_at,
    'CLOSED' AS screening_status
FROM {LATEST_UPDATES} WHERE change_type = 'CLOSE'"""

STREAM_STATUS_CHANGES = f"""
SELECT update_id, source_system, customer_id, changed_at,
    CASE WHEN previous_entity_id IS NULL THEN 'new_hit' WHEN entity_id IS NULL THEN 'cleared'
        ELSE 'other_entity' END AS transition,
    previous_entity_id, entity_id
FROM (SELECT *, if(change_type = 'CLOSE', NULL, matched_entity_id) AS entity_id,
        lag(entity_id) OVER (PARTITION BY source_system, customer_id ORDER BY changed_at, update_id)
            AS previous_entity_id
    FROM {screened(UPDATES)})
WHERE entity_id IS DISTINCT FROM previous_entity_id"""

STREAM_QUALITY_MONITOR = f"""
SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(6 * back) AS window_start,
    source_system, count(*) AS messages, count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates,
    count(DISTINCT update_id) FILTER (change_type <> 'CLOSE'
        AND (full_name <> '' AND dob <> '' AND nationality <> '') IS NOT TRUE) AS incomplete_updates
FROM {cleanse_identity("feed_updates")}, range(4) t(back)
GROUP BY ALL"""

_PUBLISHED = "(SELECT DISTINCT * FROM watchlist_updates WHERE change_type <> 'DELIST')"

STREAM_WATCHLIST_ALERTS = f"""
SELECT change_id, source_system, customer_id, entity_id, count(*) AS record_count,
    max(pair_score) AS best_score
FROM {CUSTOMERS} c JOIN {pairs(CUSTOMERS, _PUBLISHED)} p ON {same_identity("c", "p")}
WHERE pair_score >= 85 GROUP BY ALL"""

STREAM_DELIVERED_FILES = f"""
SELECT file_name, file_id, f.feed AS source_system, count(match_score) AS accepted,
    count(*) FILTER (status <> 'ok') AS rejected, count(*) FILTER (match_score >= 85) AS hit_count,
    coalesce(sum(match_score), 0)::BIGINT AS score_sum
FROM {COUNTED_FILES} f LEFT JOIN ({CSV_SCAN}) USING (file_id)
LEFT JOIN ({SCREEN_DELIVERED_FILES}) USING (file_id, line_no)
GROUP BY ALL"""
