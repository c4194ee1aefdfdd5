"""DuckDB SQL reference queries for the jobs in `steps`."""

from namesieve.plans.batch_sql import (
    RECONCILE_SCREENING,
    SCREEN_CUSTOMERS,
    SCREENING_REPORT,
    UNIFY_SOURCES,
)
from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    FEED_ROWS,
    HITS,
    MATCH_COLUMNS,
    RECORD_COLUMNS,
    SCORED_REVIEWS,
    RECON_TIMESTAMP_EXPR,
    STATUS_EXPR,
    cleanse_identity,
    name_key,
)

TABLE_REPLACE = UNIFY_SOURCES

SOURCE_TABLE_SCAN = "SELECT * FROM credit_card"

WATCHLIST_SCAN = "SELECT * FROM watchlist ORDER BY entry_no"

REPORT_CSV_SINK = f"""
SELECT * REPLACE (nullif(customer_id, '') AS customer_id, nullif(full_name, '') AS full_name,
    nullif(dob, '') AS dob, nullif(nationality, '') AS nationality,
    nullif(matched_entity_name, '') AS matched_entity_name, nullif(category, '') AS category)
FROM ({SCREENING_REPORT})"""

_NORMALIZED = f"SELECT {RECORD_COLUMNS}, address FROM {FEED_ROWS}"

NORMALIZE_HOUSING_LOAN = f"{_NORMALIZED} WHERE source_system = 'housing_loan'"

NORMALIZE_STUDENT_LOAN = f"{_NORMALIZED} WHERE source_system = 'student_loan'"

NORMALIZE_CREDIT_CARD = f"{_NORMALIZED} WHERE source_system = 'credit_card'"

CLEANSE_IDENTITY = f"SELECT * FROM {cleanse_identity('credit_card')}"

TOKEN_SORT_KEY = f"""
SELECT full_name, {name_key("full_name")} AS name_key, count(*) AS record_count
FROM {CUSTOMERS} GROUP BY full_name"""

NAME_SIMILARITY = (
    f"SELECT review_id, full_name, entity_name, name_score FROM {SCORED_REVIEWS}"
)

DOB_AGREEMENT = f"SELECT review_id, dob, entity_dob, dob_match FROM {SCORED_REVIEWS}"

NATIONALITY_AGREEMENT = f"""
SELECT review_id, nationality, entity_nationality, nationality_match FROM {SCORED_REVIEWS}"""

BOOSTED_SCORE = f"SELECT review_id, name_score, pair_score FROM {SCORED_REVIEWS}"

THRESHOLD_MATCH = f"SELECT {RECORD_COLUMNS}, entry_no, {MATCH_COLUMNS} FROM {HITS}"

MATCHED_ROWS = f"{SCREEN_CUSTOMERS} WHERE matched_entity_id IS NOT NULL"

CLASSIFY_STATUS = (
    f"SELECT *, {STATUS_EXPR} AS screening_status FROM ({SCREEN_CUSTOMERS})"
)

STAMP_RUN = f"SELECT *, {RECON_TIMESTAMP_EXPR} FROM ({UNIFY_SOURCES})"

SPLIT_BY_STATUS = f"""
SELECT *, if(screening_status = 'HIT', 'hits', 'no_hits') AS result_set
FROM ({RECONCILE_SCREENING})"""

REPORT_PROJECTION = SCREENING_REPORT
