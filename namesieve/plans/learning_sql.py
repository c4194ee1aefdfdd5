"""DuckDB reference queries for the jobs in `learning`."""

from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    DECIDED_REVIEWS,
    HITS,
    SCORED_REVIEWS,
    name_key,
    tokens,
)

# Isotonic regression by the max-min formula: among the ranges containing a score, take the minimum
# average for each lower bound, then the maximum of those minimums.
SCORE_CALIBRATION = f"""
WITH observed AS MATERIALIZED (
        SELECT pair_score, count(*) AS review_count, count(*) FILTER (is_match) AS true_matches
        FROM {DECIDED_REVIEWS} WHERE pair_score IS NOT NULL GROUP BY pair_score),
    ranges AS (
        SELECT a.pair_score AS low, b.pair_score AS high,
            sum(o.true_matches) / sum(o.review_count) AS average
        FROM observed a, observed b, observed o
        WHERE o.pair_score BETWEEN a.pair_score AND b.pair_score GROUP BY ALL)
SELECT pair_score, review_count, true_matches, max(least_average) AS probability
FROM (SELECT observed.*, low, min(average) AS least_average
    FROM observed JOIN ranges ON pair_score BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""


def _likelihood(probs: str) -> str:
    return " * ".join(
        f"if(agrees[{i}], {probs}[{i}], 1 - {probs}[{i}])" for i in (1, 2, 3)
    )


def _agreement_rates(weight: str) -> str:
    weighted_count = f"pairs * {weight}"
    rates = (
        f"sum({weighted_count} * agrees[{i}]::INT) / sum({weighted_count})"
        for i in (1, 2, 3)
    )
    return f"[{', '.join(rates)}]"


LINKAGE_WEIGHTS = f"""
WITH RECURSIVE patterns AS MATERIALIZED (
        SELECT [name_score >= 85, dob_match, nationality_match] AS agrees, count(*) AS pairs
        FROM {SCORED_REVIEWS} WHERE name_score IS NOT NULL GROUP BY ALL),
    fit(iteration, m, u, match_share) AS (
        SELECT 0, [0.9, 0.9, 0.9]::DOUBLE[], [0.1, 0.1, 0.1]::DOUBLE[], 0.5::DOUBLE
        UNION ALL
        SELECT iteration + 1, {_agreement_rates("weight")}, {_agreement_rates("(1 - weight)")},
            sum(pairs * weight) / sum(pairs)
        FROM (SELECT *, match_share * {_likelihood("m")} AS if_match,
                if_match / (if_match + (1 - match_share) * {_likelihood("u")}) AS weight
            FROM fit, patterns WHERE iteration < 100)
        GROUP BY iteration)
SELECT unnest(['name', 'dob', 'nationality']) AS field, unnest(m) AS m_probability,
    unnest(u) AS u_probability, match_share
FROM fit WHERE iteration = 100"""

TOKEN_WEIGHTED_SCORES = f"""
WITH names AS (SELECT DISTINCT {name_key("full_name")} AS name FROM {CUSTOMERS} WHERE name <> ''),
    frequencies AS (SELECT token, count(*) AS frequency
        FROM (SELECT unnest({tokens("name")}) AS token FROM names) GROUP BY token),
    matched AS MATERIALIZED (
        SELECT name_key, entry_no, matched_entity_id AS entity_id, entity_key, count(*) AS hit_count
        FROM {HITS} GROUP BY ALL),
    weights AS (
        SELECT name_key, entry_no, token, count(*) AS sides,
            ln(((SELECT count(*) FROM names) + 1) / (coalesce(max(frequency), 0) + 1)) + 1 AS weight
        FROM (SELECT name_key, entry_no,
            unnest({tokens("name_key")} || {tokens("entity_key")}) AS token FROM matched)
        LEFT JOIN frequencies USING (token) GROUP BY name_key, entry_no, token)
SELECT name_key, entry_no, entity_id, hit_count,
    coalesce(sum(weight) FILTER (sides = 2) / sum(weight), 0) AS weighted_score
FROM matched LEFT JOIN weights USING (name_key, entry_no) GROUP BY ALL"""

SPELLING_VARIANTS = f"""
WITH words AS (SELECT is_match, {tokens("name_key")} AS own, {tokens("entity_key")} AS listed
        FROM {DECIDED_REVIEWS}),
    differences AS (
        SELECT is_match, [word FOR word IN own IF NOT list_contains(listed, word)] AS a,
            [word FOR word IN listed IF NOT list_contains(own, word)] AS b
        FROM words WHERE list_has_any(own, listed))
SELECT least(a[1], b[1]) AS token_a, greatest(a[1], b[1]) AS token_b,
    count(*) FILTER (is_match) AS true_matches, count(*) FILTER (NOT is_match) AS false_positives,
    true_matches / count(*) AS confidence
FROM differences WHERE len(a) = 1 AND len(b) = 1
GROUP BY token_a, token_b HAVING true_matches > false_positives"""
