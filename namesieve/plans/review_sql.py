"""DuckDB SQL reference queries for the jobs in `review`."""

from namesieve.plans.inputs_sql import HITS, RECORD_COLUMNS, SCREENED, strip

_DISTINCT_CUSTOMER_COUNT = (
    "count(DISTINCT (source_system, customer_id)) FILTER (customer_id IS NOT NULL)"
)
_LATEST_VERDICTS = """(
    SELECT source_system, customer_id, entity_id, verdict, review_id, reviewed_at
    FROM match_reviews WHERE verdict IN ('TRUE_MATCH', 'FALSE_POSITIVE')
    QUALIFY row_number() OVER (PARTITION BY source_system, customer_id, entity_id
        ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

ALERT_CASES = f"""
SELECT *, row_number() OVER (ORDER BY match_score DESC, record_count DESC, name_key,
    dob NULLS FIRST, nationality NULLS FIRST) AS queue_position
FROM (SELECT name_key, dob, nationality, matched_entity_id, category, match_score,
        count(*) AS record_count, {_DISTINCT_CUSTOMER_COUNT} AS customer_count,
        string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS sources
    FROM {HITS} GROUP BY ALL)"""

SUPPRESS_CLEARED_HITS = f"""
SELECT {RECORD_COLUMNS}, matched_entity_id, match_score,
    CASE verdict WHEN 'TRUE_MATCH' THEN 'confirmed' WHEN 'FALSE_POSITIVE' THEN 'suppressed'
        ELSE 'open' END AS disposition,
    review_id
FROM {HITS} LEFT JOIN (SELECT *, entity_id AS matched_entity_id FROM {_LATEST_VERDICTS})
    USING (source_system, customer_id, matched_entity_id)"""

MISSED_TRUE_MATCHES = f"""
SELECT source_system, customer_id, entity_id, review_id, reviewed_at,
    if(max(match_score) >= 85, 'other_entity', 'no_hit') AS finding
FROM {_LATEST_VERDICTS} JOIN {SCREENED} USING (source_system, customer_id)
WHERE verdict = 'TRUE_MATCH'
GROUP BY ALL HAVING count(*) FILTER (matched_entity_id = entity_id) = 0"""

DISPUTED_VERDICTS = f"""
SELECT source_system, customer_id, entity_id,
    count(*) FILTER (r.verdict = 'TRUE_MATCH') AS true_matches,
    count(*) FILTER (r.verdict = 'FALSE_POSITIVE') AS false_positives,
    s.verdict AS standing_verdict, s.review_id
FROM match_reviews r JOIN {_LATEST_VERDICTS} s USING (source_system, customer_id, entity_id)
GROUP BY ALL HAVING true_matches > 0 AND false_positives > 0"""

HITS_BY_ENTITY = f"""
SELECT entity_id, entry_count, count(match_score) AS hit_count, {_DISTINCT_CUSTOMER_COUNT} AS customer_count,
    count(DISTINCT source_system) AS source_count, max(match_score) AS max_score
FROM (SELECT entity_id, count(*) AS entry_count FROM watchlist GROUP BY ALL)
LEFT JOIN {HITS} ON entity_id = matched_entity_id
GROUP BY ALL"""

HIT_EXPOSURE = f"""
SELECT ['source_category', 'source', 'category', 'total'][1 + grouping(source_system, category)]
        AS level,
    source_system, category, count(*) AS hit_count, coalesce(sum(amount), 0)::BIGINT AS exposure,
    count(*) - count(amount) AS missing_amounts
FROM {HITS} GROUP BY CUBE (source_system, category)"""

HITS_BY_COUNTRY = f"""
SELECT country_code, country_name, world_region, risk_tier, count(*) AS total,
    count(*) FILTER (match_score >= 85) AS hits, hits / total * 100 AS hit_pct,
    coalesce(sum(amount) FILTER (match_score >= 85), 0)::BIGINT AS hit_exposure
FROM {SCREENED} LEFT JOIN country_codes ON nationality = country_code
GROUP BY country_code, country_name, world_region, risk_tier"""


def _evidence_sql(customer_expr: str, entity_expr: str) -> str:
    missing_count = f"(coalesce({customer_expr}, '') = '')::INT + (coalesce({entity_expr}, '') = '')::INT"
    return f"""CASE {missing_count} WHEN 2 THEN 'both_missing' WHEN 1 THEN 'one_missing'
        ELSE if({customer_expr} = {entity_expr}, 'agree', 'differ') END"""


HIT_EVIDENCE = f"""
SELECT source_system, {_evidence_sql("dob", strip("entity_dob"))} AS dob_evidence,
    {_evidence_sql("nationality", strip("upper(entity_nationality)"))} AS nationality_evidence,
    count(*) AS hit_count, count(*) FILTER (name_score < 85) AS needed_boost,
    avg(match_score) AS mean_score
FROM {HITS} GROUP BY ALL"""

CONFLICTING_OUTCOMES = f"""
SELECT source_system, customer_id, count(*) FILTER (match_score >= 85) AS hit_rows,
    count(*) FILTER (match_score < 85) AS no_hit_rows,
    count(DISTINCT matched_entity_id) AS entity_count,
    first(matched_entity_id ORDER BY match_score DESC, matched_entity_id) AS top_entity_id,
    max(match_score) AS top_score
FROM {SCREENED} WHERE customer_id IS NOT NULL
GROUP BY source_system, customer_id
HAVING (hit_rows > 0 AND no_hit_rows > 0) OR entity_count > 1"""
