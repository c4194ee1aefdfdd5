"""DuckDB SQL equivalents of the jobs in `batch`."""

from namesieve.plans.deliveries_sql import CSV_SCAN, DELIVERY_RECONCILIATION
from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    FEED_ROWS,
    FEEDS,
    HITS,
    MATCH_COLUMNS,
    RECORD_COLUMNS,
    REPORT_COLUMNS,
    SCREENED,
    RECON_TIMESTAMP_EXPR,
    STATUS_EXPR,
    cleanse_identity,
    screened,
)

UNIFY_SOURCES = f"SELECT {RECORD_COLUMNS}, address FROM {CUSTOMERS}"

SCREEN_CUSTOMERS = f"SELECT {RECORD_COLUMNS}, address, {MATCH_COLUMNS} FROM {SCREENED}"

RECONCILE_SCREENING = f"SELECT *, {STATUS_EXPR} AS screening_status, {RECON_TIMESTAMP_EXPR} FROM ({SCREEN_CUSTOMERS})"

SCREENING_REPORT = f"SELECT {REPORT_COLUMNS} FROM {SCREENED}"

_CSV_RECORD = rf"""
    array_to_string(list_transform(
        [{RECORD_COLUMNS}, screening_status, matched_entity_name, match_score::VARCHAR, category,
            if(dob_match, 'True', 'False'), if(nationality_match, 'True', 'False'),
            recon_timestamp],
        lambda field: if(regexp_matches(field, '[,"\r\n]'),
            '"' || replace(field, '"', '""') || '"', coalesce(field, ''))), ',') AS csv_record"""

REPORT_CSV_EXPORT = f"""
SELECT 'recon_report_20240201_000000' AS report_name, {_CSV_RECORD} FROM ({SCREENING_REPORT})"""

_FOUR_FEEDS = f"""(SELECT {RECORD_COLUMNS} FROM {FEED_ROWS} WHERE source_system <> 'housing_loan'
    UNION ALL SELECT nullif(customer_id, ''), 'housing_loan', nullif(full_name, ''),
        nullif(dob, ''), nullif(nationality, '') FROM housing_loan
    UNION ALL SELECT customer_id, feed, full_name, dob, nationality FROM ({CSV_SCAN})
    WHERE feed = 'auto_loan' AND status = 'ok'
        AND file_id IN (SELECT file_id FROM ({DELIVERY_RECONCILIATION}) WHERE NOT superseded))"""

CONFIGURED_RUN = f"""
WITH records AS {cleanse_identity(_FOUR_FEEDS)}
SELECT row_number() OVER (ORDER BY list_position({[*FEEDS, "auto_loan"]}, source_system),
        coalesce(customer_id, ''), coalesce(full_name, ''), coalesce(dob, ''),
        coalesce(nationality, ''), csv_record) AS position,
    'compliance/daily/recon_report_20240201_000000' AS object_key, csv_record
FROM (SELECT *, {_CSV_RECORD} FROM (SELECT {REPORT_COLUMNS} FROM {screened("records")}))"""

STAGE_FEEDS = """
WITH cells AS (
    SELECT 'housing_loan' AS table_name, loan_amount AS number,
        [customer_id, full_name, dob, nationality, address] AS texts FROM housing_loan
    UNION ALL SELECT 'student_loan', loan_amount,
        [customer_id, full_name, dob, nationality, university] FROM student_loan
    UNION ALL SELECT 'credit_card', credit_limit,
        [customer_id, full_name, dob, nationality, address] FROM credit_card
    UNION ALL SELECT 'watchlist', entry_no,
        [entity_id, entity_name, dob, nationality, category, listed_date] FROM watchlist)
SELECT table_name, if(table_name = 'auto_loan', 'skipped', 'loaded') AS status,
    count(texts) AS row_count,
    coalesce(sum(len(list_filter(texts, lambda text: coalesce(text, '') = ''))
        + (number IS NULL)::INT), 0)::BIGINT AS null_values,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
FROM unnest(['housing_loan', 'student_loan', 'credit_card', 'auto_loan', 'watchlist']) t(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name"""

_FEED_SIZES = " UNION ALL ".join(
    f"SELECT '{feed}', count(*) FROM {feed}" for feed in FEEDS
)

STAGE_ROW_COUNTS = f"""
WITH feeds(source, row_count) AS ({_FEED_SIZES})
SELECT stage, source, row_count FROM unnest(['loaded', 'ingested']) t(stage), feeds
UNION ALL SELECT 'loaded', 'watchlist', count(*) FROM watchlist
UNION ALL SELECT unnest(['combined', 'screened', 'reported']), 'all', sum(row_count)::BIGINT
    FROM feeds
UNION ALL SELECT 'matched', 'all', count(*) FROM {HITS}"""

STATUS_SUMMARY = f"""
SELECT count(*) AS total, count(*) FILTER (match_score >= 85) AS hits, total - hits AS no_hits,
    hits / nullif(total, 0) * 100 AS hit_pct, no_hits / nullif(total, 0) * 100 AS no_hit_pct
FROM {SCREENED}"""

HITS_BY_SOURCE = f"SELECT source_system, count(*) AS hit_count FROM {HITS} GROUP BY ALL"

HITS_BY_CATEGORY = f"""
SELECT category, count(*) AS hit_count FROM {HITS} WHERE category IS NOT NULL GROUP BY ALL"""
