"""DuckDB SQL equivalents of the jobs in `deliveries`."""

from namesieve.plans.inputs_sql import FEEDS, REPORT_COLUMNS, cleanse_identity, screened

_HEADER = r"regexp_replace(header_line, '^\x{feff}', '')"
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,"\r\n]*)'


def _field_value(name: str) -> str:
    return f"nullif(fields[list_position(names, {name})], '')"


CSV_SCAN = f"""
WITH split AS (
        SELECT file_id, line_no, feed, string_split({_HEADER}, ',') AS names,
            regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)+') AS well_quoted,
            list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1), lambda field:
                if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM feed_lines JOIN feed_files USING (file_id) WHERE line_text <> ''),
    checked AS (
        SELECT *, {_field_value("if(feed = 'credit_card', 'credit_limit', 'loan_amount')")} AS written,
            CASE WHEN names IS NULL OR NOT well_quoted OR len(names) <> len(fields) THEN 'malformed'
                WHEN written IS NULL THEN 'ok'
                WHEN regexp_full_match(written, '-?[0-9]+')
                    AND try_cast(written AS BIGINT) IS NOT NULL THEN 'ok'
                ELSE 'bad_amount' END AS status
        FROM split)
SELECT file_id, line_no, feed, status, {_field_value("'customer_id'")} AS customer_id,
    {_field_value("'full_name'")} AS full_name, {_field_value("'dob'")} AS dob,
    {_field_value("'nationality'")} AS nationality,
    CASE WHEN feed <> 'student_loan' THEN {_field_value("'address'")}
        WHEN list_contains(names, 'university') THEN {_field_value("'university'")}
        ELSE '' END AS address,
    try_cast(written AS BIGINT) AS amount
FROM checked WHERE status = 'ok'
UNION ALL BY NAME SELECT file_id, line_no, feed, status FROM checked WHERE status <> 'ok'"""

COUNTED_FILES = f"""(SELECT * FROM feed_files WHERE feed IN {FEEDS} QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1)"""

_COUNTED_RECORDS = f"""(SELECT *, feed AS source_system FROM ({CSV_SCAN})
    WHERE status = 'ok' AND file_id IN (SELECT file_id FROM {COUNTED_FILES}))"""

SCREEN_DELIVERED_FILES = f"""
WITH records AS {cleanse_identity(_COUNTED_RECORDS)}
SELECT file_id, line_no, {REPORT_COLUMNS} FROM {screened("records")}"""

DELIVERY_RECONCILIATION = f"""
SELECT file_id, feed, declared_rows, record_count, accepted, record_count - accepted AS rejected,
    accepted_amount,
    CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN record_count < declared_rows THEN 'short'
        WHEN record_count > declared_rows THEN 'over' ELSE 'balanced' END AS status,
    row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) > 1
        AS superseded
FROM (SELECT f.*, count(line_no) AS record_count, count(*) FILTER (status = 'ok') AS accepted,
        coalesce(sum(amount), 0)::BIGINT AS accepted_amount
    FROM feed_files f LEFT JOIN ({CSV_SCAN}) r USING (file_id) GROUP BY ALL)"""

DELIVERY_SCHEMA_DRIFT = f"""
WITH layouts AS (
    SELECT *, if(layout = '', [], string_split(layout, ',')) AS names,
        ['customer_id', 'full_name', 'dob', 'nationality',
            if(feed = 'student_loan', 'university', 'address'),
            if(feed = 'credit_card', 'credit_limit', 'loan_amount')] AS expected
    FROM (SELECT feed, coalesce({_HEADER}, '') AS layout, count(*) AS file_count,
            min(business_date) AS first_date, max(business_date) AS last_date
        FROM feed_files WHERE feed IN {FEEDS} GROUP BY ALL))
SELECT feed, layout,
    array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ',')
        AS missing_columns,
    array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], ',')
        AS extra_columns,
    places <> list_sort(places) AS reordered, file_count, first_date, last_date
FROM (SELECT *, [list_position(names, name) FOR name IN expected IF list_contains(names, name)]
    AS places FROM layouts)"""

DELIVERY_TIMELINESS = """
WITH arrivals AS (
        SELECT feed, business_date, file_name,
            epoch_us(min(delivered_at)) - epoch_us(business_date + INTERVAL 30 HOUR) AS past_due
        FROM feed_files GROUP BY feed, business_date, file_name),
    calendar AS (
        SELECT feed, business_date FROM feed_files
        UNION SELECT feed, day::DATE FROM (SELECT DISTINCT feed FROM feed_files),
            generate_series(DATE '2023-11-01', DATE '2024-01-30', INTERVAL 1 DAY) t(day))
SELECT feed, business_date, count(file_name) AS file_count,
    count(*) FILTER (past_due > 0) AS late_count,
    max(past_due // 1000000) FILTER (past_due > 0) AS max_late_seconds,
    CASE WHEN file_count = 0 THEN 'missing' WHEN late_count > 0 THEN 'late' ELSE 'on_time' END
        AS status
FROM calendar LEFT JOIN arrivals USING (feed, business_date)
GROUP BY feed, business_date"""
