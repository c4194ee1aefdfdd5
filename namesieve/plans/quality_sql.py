"""DuckDB SQL reference queries for the jobs in `quality`."""

from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    FEED_ROWS,
    FEEDS,
    OPEN_UPDATES,
    UPDATES,
    parse_iso_date,
    name_key,
    strip,
    tokens,
)

_PERSON_COLUMNS = ("customer_id", "full_name", "dob", "nationality")
_TEXT_COLUMNS = {
    "housing_loan": (*_PERSON_COLUMNS, "address"),
    "student_loan": (*_PERSON_COLUMNS, "university"),
    "credit_card": (*_PERSON_COLUMNS, "address"),
    "watchlist": (
        "entity_id",
        "entity_name",
        "dob",
        "nationality",
        "category",
        "listed_date",
    ),
}
_AMOUNT_COLUMNS = {
    "housing_loan": "loan_amount",
    "student_loan": "loan_amount",
    "credit_card": "credit_limit",
}
_TABLE_COLUMN_PAIRS = [
    (table, column) for table, columns in _TEXT_COLUMNS.items() for column in columns
]
_PASS_RATIO_EXPR = "passed / nullif(checked, 0) AS ratio"
_KNOWN_COUNTRY = "IN (SELECT country_code FROM country_codes)"


def _union_all(queries: list[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _build_rule_query(source: str, rule: str, relation: str, predicate: str) -> str:
    return f"""SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS checked,
        count(*) FILTER (passes) AS passed, {_PASS_RATIO_EXPR} FROM (SELECT {predicate} AS passes FROM {relation})"""


def _select_non_empty_values(table: str, column: str) -> str:
    return f"(SELECT {strip(f'{column}::VARCHAR')} AS value FROM {table} WHERE value <> '')"


def _is_past_date(expr: str) -> str:
    return f"{parse_iso_date(expr)} BETWEEN DATE '1900-01-02' AND DATE '2024-02-01'"


DQ_COMPLETENESS = _union_all(
    [
        _build_rule_query(table, column, table, f"{strip(f'{column}::VARCHAR')} <> ''")
        for table, column in (*_TABLE_COLUMN_PAIRS, *_AMOUNT_COLUMNS.items())
    ]
)

_HAS_LETTER = r"regexp_matches(value, '\pL')"
_ACCURACY_RULES = [
    *((feed, "name_has_letter", "full_name", _HAS_LETTER) for feed in FEEDS),
    *(
        (feed, "amount_positive", _AMOUNT_COLUMNS[feed], "value::BIGINT > 0")
        for feed in FEEDS
    ),
    *((table, "dob_valid", "dob", _is_past_date("value")) for table in _TEXT_COLUMNS),
    *(
        (table, "nationality_known", "nationality", f"upper(value) {_KNOWN_COUNTRY}")
        for table in _TEXT_COLUMNS
    ),
    ("watchlist", "name_has_letter", "entity_name", _HAS_LETTER),
    ("watchlist", "listed_date_valid", "listed_date", _is_past_date("value")),
    (
        "watchlist",
        "category_known",
        "category",
        "value IN ('PEP', 'Sanctions', 'Adverse Media')",
    ),
]

DQ_ACCURACY = _union_all(
    [
        _build_rule_query(
            table, rule, _select_non_empty_values(table, column), predicate
        )
        for table, rule, column, predicate in _ACCURACY_RULES
    ]
)

_NORMALIZED_CUSTOMERS = f"""(SELECT source_system, customer_id, nullif({name_key("full_name")}, '') AS full_name,
    nullif(dob, '') AS dob, nullif(nationality, '') AS nationality FROM {CUSTOMERS})"""
_CROSS_FEED_PERSONS = f"""(SELECT count(DISTINCT nationality) AS variants FROM {_NORMALIZED_CUSTOMERS}
    WHERE full_name IS NOT NULL AND dob IS NOT NULL
    GROUP BY full_name, dob HAVING count(DISTINCT source_system) > 1)"""


def _select_duplicate_customers(feed: str, column: str) -> str:
    return f"""(SELECT count(DISTINCT {column}) AS variants FROM {_NORMALIZED_CUSTOMERS}
        WHERE source_system = '{feed}' AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING count(*) > 1)"""


DQ_CONSISTENCY = _union_all(
    [
        _build_rule_query(
            feed, column, _select_duplicate_customers(feed, column), "variants <= 1"
        )
        for feed in FEEDS
        for column in ("full_name", "dob", "nationality")
    ]
    + [
        _build_rule_query(
            "all", "nationality_across_feeds", _CROSS_FEED_PERSONS, "variants <= 1"
        )
    ]
)

DQ_TIMELINESS = f"""
WITH received AS (SELECT * FROM {UPDATES} WHERE received_at <= TIMESTAMP '2024-02-01')
SELECT source_system AS source, 'received_within_24h' AS rule, count(*) AS checked,
    count(*) FILTER (received_at <= changed_at + INTERVAL 24 HOUR) AS passed, {_PASS_RATIO_EXPR}
FROM received GROUP BY source_system
UNION ALL
SELECT source_system, 'refreshed_within_30d', count(DISTINCT customer_id) AS checked,
    count(DISTINCT customer_id) FILTER (changed_at >= TIMESTAMP '2024-01-02') AS passed, {_PASS_RATIO_EXPR}
FROM received GROUP BY source_system"""

_METRICS = {
    "completeness": DQ_COMPLETENESS,
    "accuracy": DQ_ACCURACY,
    "consistency": DQ_CONSISTENCY,
    "timeliness": DQ_TIMELINESS,
}
_RULE_COUNTS = _union_all(
    [
        f"SELECT *, '{metric}' AS metric FROM ({query})"
        for metric, query in _METRICS.items()
    ]
)

DQ_DASHBOARD = f"""
SELECT DATE '2024-02-01' AS run_date, *, {_PASS_RATIO_EXPR} FROM (
    SELECT source AS source_system, metric, coalesce(sum(checked), 0)::BIGINT AS checked,
        coalesce(sum(passed), 0)::BIGINT AS passed
    FROM (FROM unnest({list(FEEDS)}) s(source), unnest({list(_METRICS)}) m(metric))
    LEFT JOIN ({_RULE_COUNTS}) USING (source, metric) GROUP BY ALL)"""

DQ_UNIQUENESS = _union_all([f"""WITH ids AS (SELECT count(*) AS records FROM {feed}
            WHERE customer_id IS NOT NULL GROUP BY customer_id)
        SELECT '{feed}' AS source_system, count(*) AS row_count,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows,
            count(*) - count(customer_id) AS null_ids, count(DISTINCT customer_id) AS distinct_ids,
            (SELECT count(*) FROM ids WHERE records > 1) AS repeated_ids,
            (SELECT coalesce(max(records), 0) FROM ids) AS max_rows_per_id
        FROM {feed}""" for feed in FEEDS])

DQ_ROW_QUARANTINE = rf"""
SELECT * FROM (SELECT *, concat_ws(',',
        if({strip("customer_id")} <> '', NULL, 'id'),
        if(regexp_matches(full_name, '\pL'), NULL, 'name'),
        if({_is_past_date("dob")}, NULL, 'dob'),
        if(nationality {_KNOWN_COUNTRY}, NULL, 'nationality'),
        if(amount > 0, NULL, 'amount')) AS reasons
    FROM {CUSTOMERS})
WHERE reasons <> ''"""

DQ_COLUMN_PROFILE = _union_all(
    [f"""WITH top AS (SELECT {column} AS value, count(*) AS records FROM {table}
            WHERE value IS NOT NULL GROUP BY value ORDER BY records DESC, value LIMIT 1)
        SELECT '{table}' AS source, '{column}' AS column_name,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            min(length({column}))::INT AS min_length, max(length({column}))::INT AS max_length,
            avg(length({column})) AS mean_length, (SELECT value FROM top) AS top_value,
            coalesce((SELECT records FROM top), 0) AS top_count
        FROM {table}""" for table, column in _TABLE_COLUMN_PAIRS]
)

DQ_AMOUNT_OUTLIERS = f"""
SELECT source_system, customer_id, amount, q1, q3,
    CASE WHEN amount < q1 - 3 * (q3::HUGEINT - q1) THEN 'low'
        WHEN amount > q3 + 3 * (q3::HUGEINT - q1) THEN 'high' END AS side
FROM {FEED_ROWS} JOIN (
    SELECT source_system, list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM {FEED_ROWS} WHERE amount IS NOT NULL GROUP BY source_system
) USING (source_system)
WHERE side IS NOT NULL"""

DQ_DAILY_ALERTS = f"""
WITH daily AS (
    SELECT source_system, changed_at::DATE AS change_date, field, count(*) AS checked,
        count(*) FILTER (value <> '') AS passed
    FROM {OPEN_UPDATES} UNPIVOT INCLUDE NULLS (value FOR field IN (full_name, dob, nationality))
    GROUP BY ALL)
SELECT d.*, d.passed / d.checked AS ratio, sum(b.passed) / sum(b.checked) AS baseline,
    coalesce(5 * sum(b.passed) * d.checked > (5 * d.passed + d.checked) * sum(b.checked), false)
        AS alert
FROM daily d LEFT JOIN daily b ON d.source_system = b.source_system AND d.field = b.field
    AND d.change_date - b.change_date BETWEEN 1 AND 7
GROUP BY d.source_system, d.change_date, d.field, d.checked, d.passed"""

DQ_NATIONALITY_DRIFT = f"""
WITH counts AS (
        SELECT source_system, date_trunc('month', changed_at)::DATE AS month_start,
            coalesce(nationality, '') AS country, count(*) AS seen
        FROM {OPEN_UPDATES} GROUP BY ALL),
    shares AS (
        SELECT source_system, month_start, sum(seen) OVER period::BIGINT AS updates,
            sum(seen_before) OVER period::BIGINT AS previous_updates,
            count(*) OVER period AS value_count,
            (coalesce(seen, 0) + 1) / (updates + value_count) AS p,
            (coalesce(seen_before, 0) + 1) / (previous_updates + value_count) AS q
        FROM counts FULL JOIN (
            SELECT source_system, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, country,
                seen AS seen_before FROM counts
        ) USING (source_system, month_start, country)
        WINDOW period AS (PARTITION BY source_system, month_start))
SELECT source_system, month_start, updates, previous_updates, value_count,
    sum((p - q) * ln(p / q)) AS psi
FROM shares WHERE updates > 0 AND previous_updates > 0 GROUP BY ALL"""

FREQUENT_NAME_TOKENS = f"""
WITH held AS (SELECT unnest({tokens(name_key("full_name"))}) AS token FROM {CUSTOMERS}),
    listed AS (SELECT unnest({tokens(name_key("entity_name"))}) AS token FROM watchlist)
SELECT token, count(*) AS record_count,
    (SELECT count(*) FROM listed WHERE listed.token = held.token) AS entry_count
FROM held GROUP BY token HAVING count(*) >= 0.002 * (SELECT count(*) FROM {FEED_ROWS})"""
