"""DuckDB SQL equivalents of the jobs in `changes`."""

from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    LATEST_UPDATES,
    MATCH_COLUMNS,
    OPEN_UPDATES,
    RECORD_COLUMNS,
    SCREENED,
    STATUS_EXPR,
    UPDATES,
    parse_iso_date,
    pairs,
    same_identity,
    screened,
    strip,
)

_ENTRY_COLUMNS = (
    "entry_no, entity_id, entity_name, dob, nationality, category, listed_date"
)

MERGE_FEED_UPDATES = f"""
SELECT *, NULL::BIGINT AS last_update_id
FROM {CUSTOMERS} ANTI JOIN feed_updates USING (source_system, customer_id)
UNION ALL
SELECT {RECORD_COLUMNS}, address, amount, update_id FROM {LATEST_UPDATES}
LEFT JOIN (SELECT source_system, customer_id FROM {CUSTOMERS}) USING (source_system, customer_id)
WHERE change_type <> 'CLOSE'"""

MERGE_WATCHLIST_UPDATES = f"""
SELECT {_ENTRY_COLUMNS}, NULL::BIGINT AS last_change_id
FROM watchlist ANTI JOIN watchlist_updates USING (entry_no)
UNION ALL
SELECT {_ENTRY_COLUMNS}, change_id FROM watchlist_updates
QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY published_at DESC, change_id DESC) = 1
    AND change_type <> 'DELIST'"""

CUSTOMER_HISTORY = f"""
WITH states AS (
        SELECT source_system, customer_id, update_id, changed_at,
            change_type = 'CLOSE' AS is_closed, if(is_closed, NULL, full_name) AS full_name,
            if(is_closed, NULL, dob) AS dob, if(is_closed, NULL, nationality) AS nationality
        FROM {UPDATES}),
    starts AS (
        SELECT * FROM states
        QUALIFY (is_closed, full_name, dob, nationality) IS DISTINCT FROM
            lag((is_closed, full_name, dob, nationality)) OVER (
                PARTITION BY source_system, customer_id ORDER BY changed_at, update_id))
SELECT source_system, customer_id, row_number() OVER timeline::INT AS version_no, is_closed,
    full_name, dob, nationality, update_id AS first_update_id, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY source_system, customer_id ORDER BY changed_at, update_id)"""

WATCHLIST_HISTORY = f"""
SELECT {_ENTRY_COLUMNS}, change_id AS list_change_id, published_at AS valid_from,
    lead(published_at) OVER (PARTITION BY entry_no ORDER BY published_at NULLS FIRST, change_id)
        AS valid_to
FROM (FROM watchlist UNION BY NAME FROM watchlist_updates)
QUALIFY change_type IS DISTINCT FROM 'DELIST'
"""

RESCREEN_CHANGED_CUSTOMERS = f"""
WITH merged AS ({MERGE_FEED_UPDATES})
SELECT {RECORD_COLUMNS}, address, {MATCH_COLUMNS}, last_update_id FROM {screened("merged")}"""

RESCREEN_AFTER_LIST_CHANGES = f"""
WITH new_list AS ({MERGE_WATCHLIST_UPDATES}),
    first_run AS (SELECT {RECORD_COLUMNS}, entry_no AS old_entry_no, match_score AS old_score,
        category AS old_category FROM {SCREENED})
SELECT {RECORD_COLUMNS},
    CASE WHEN old_score = 0 THEN 'new_hit' WHEN match_score = 0 THEN 'cleared' ELSE 'changed' END
        AS outcome,
    old_entry_no, old_score, old_category, entry_no AS new_entry_no, match_score AS new_score,
    category AS new_category
FROM {screened("first_run", "new_list")}
WHERE (old_entry_no, old_score, old_category) IS DISTINCT FROM (entry_no, match_score, category)"""


def _customer_results(screened_sql: str) -> str:
    return f"""(SELECT *, {STATUS_EXPR} AS status FROM (
        SELECT source_system, customer_id, max(match_score) AS match_score
        FROM {screened_sql} WHERE customer_id <> '' GROUP BY ALL))"""


REPORT_DIFF = f"""
WITH merged AS ({MERGE_FEED_UPDATES}), new_list AS ({MERGE_WATCHLIST_UPDATES})
SELECT source_system, customer_id, coalesce(o.status, 'ABSENT') AS old_status,
    coalesce(n.status, 'ABSENT') AS new_status, o.match_score AS old_score,
    n.match_score AS new_score
FROM {_customer_results(SCREENED)} o
FULL JOIN {_customer_results(screened("merged", "new_list"))} n USING (source_system, customer_id)
WHERE o.match_score IS DISTINCT FROM n.match_score"""

BACKFILL_REPORTS = f"""
WITH runs AS (SELECT make_date(range, 1, 1) AS run_date FROM range(2021, 2025)),
    p AS (SELECT run_date, full_name, dob, nationality, max(pair_score) AS score
        FROM {pairs(CUSTOMERS)}, runs
        WHERE pair_score >= 85 AND ({parse_iso_date(strip("listed_date"))} > run_date) IS NOT TRUE
        GROUP BY ALL)
SELECT runs.run_date, source_system, count(*) AS row_count, count(score) AS hit_count,
    coalesce(sum(score), 0)::BIGINT AS score_sum
FROM {CUSTOMERS} c CROSS JOIN runs
LEFT JOIN p ON {same_identity("c", "p")} AND p.run_date = runs.run_date
GROUP BY ALL"""

SCREEN_AT_CHANGE_TIME = f"""
WITH updates AS {OPEN_UPDATES},
    forms AS (SELECT {_ENTRY_COLUMNS}, NULL AS list_change_id FROM watchlist
        UNION SELECT {_ENTRY_COLUMNS}, change_id FROM watchlist_updates WHERE change_type <> 'DELIST'),
    winners AS (
        SELECT update_id, p.*
        FROM updates u JOIN {pairs("updates", "forms")} p ON {same_identity("u", "p")}
        WHERE pair_score >= 85 AND list_change_id IS NOT DISTINCT FROM (
            SELECT arg_max(change_id, (published_at, change_id)) FROM watchlist_updates w
            WHERE w.entry_no = p.entry_no AND published_at <= changed_at)
        QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY pair_score DESC, entry_no) = 1)
SELECT update_id, source_system, customer_id, changed_at, entry_no, list_change_id,
    entity_id AS matched_entity_id, category, coalesce(pair_score, 0) AS match_score
FROM updates LEFT JOIN winners USING (update_id)"""
