"""DuckDB reference queries for the jobs in `matching`."""

from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    DECIDED_REVIEWS,
    FEED_ROWS,
    MATCH_COLUMNS,
    RECORD_COLUMNS,
    SCORED_REVIEWS,
    SCREENED,
    best,
    name_key,
    pairs,
    same_identity,
    screened,
    strip,
    tokens,
)

_CUSTOMER_RECORD_COLUMNS = (
    "c.customer_id, c.source_system, c.full_name, c.dob, c.nationality"
)
_IDENTITY_JOIN_CONDITION = same_identity("c", "p")

MATCH_KEYS = f"""
SELECT origin, record_id, {name_key("name")} AS name_key, {strip("dob")} AS dob_key,
    upper({strip("nationality")}) AS nationality_key
FROM (SELECT source_system, customer_id, full_name, dob, nationality FROM {FEED_ROWS}
    UNION ALL SELECT 'watchlist', entity_id, entity_name, dob, nationality FROM watchlist
) t(origin, record_id, name, dob, nationality)"""

SCORE_GIVEN_PAIRS = f"""
SELECT review_id, name_score, dob_match, nationality_match, pair_score FROM {SCORED_REVIEWS}"""

SCORE_PAIRS = f"""
SELECT {_CUSTOMER_RECORD_COLUMNS}, entry_no, entity_id, name_score, dob_match, nationality_match, pair_score
FROM {CUSTOMERS} c JOIN {pairs(CUSTOMERS, floor=70)} p ON {_IDENTITY_JOIN_CONDITION}"""

BEST_MATCH = f"""
SELECT c.*, entry_no, entity_id, coalesce(pair_score, 0) AS best_score
FROM (SELECT full_name, dob, nationality, count(*) AS record_count FROM {CUSTOMERS} GROUP BY ALL) c
LEFT JOIN (
    SELECT full_name, dob, nationality, max(pair_score) AS pair_score,
        arg_min(entry_no, (-pair_score, entry_no)) AS entry_no
    FROM {pairs(CUSTOMERS, floor=1)} GROUP BY ALL) p ON {_IDENTITY_JOIN_CONDITION}
LEFT JOIN (SELECT entry_no, entity_id FROM watchlist) USING (entry_no)"""

NEAR_MISSES = f"""
SELECT {_CUSTOMER_RECORD_COLUMNS}, entry_no, entity_id, entity_name, pair_score AS best_score, dob_match,
    nationality_match
FROM {CUSTOMERS} c JOIN {best(pairs(CUSTOMERS, floor=70), 70)} p ON {_IDENTITY_JOIN_CONDITION}
WHERE pair_score < 85"""

TOP_CANDIDATES = f"""
SELECT full_name, dob, nationality,
    row_number() OVER (identity ORDER BY pair_score DESC, entry_no)::INT AS candidate_rank,
    entry_no, entity_id, pair_score
FROM {best(pairs(CUSTOMERS, floor=70), 70, per=", entity_id")}
WINDOW identity AS (PARTITION BY full_name, dob, nationality)
QUALIFY candidate_rank <= 3 AND max(pair_score) OVER identity >= 85"""

_CATEGORISED_WATCHLIST = f"""(SELECT *,
    coalesce(nullif(upper({strip("category")}), ''), 'UNKNOWN') AS list_category FROM watchlist)"""

SCREEN_BY_CATEGORY = f"""
SELECT {_CUSTOMER_RECORD_COLUMNS}, list_category, entry_no, entity_id, pair_score AS match_score
FROM {CUSTOMERS} c
JOIN {best(pairs(CUSTOMERS, _CATEGORISED_WATCHLIST), 85, per=", list_category")} p ON {_IDENTITY_JOIN_CONDITION}"""

SCREEN_EXTENDED_WATCHLIST = f"""
SELECT {RECORD_COLUMNS}, entry_no, {MATCH_COLUMNS} FROM {screened(CUSTOMERS, "extended_watchlist", 95)}
WHERE match_score >= 95"""


def _with_repaired_dates(relation: str) -> str:
    dob = strip("dob")
    formats = ("%d/%m/%Y", "%d.%m.%Y", "%Y%m%d", "%Y-%m-%d %H:%M:%S")
    parsed = [(fmt, f"try_strptime({dob}, '{fmt}')") for fmt in formats]
    date_exprs = [
        f"if(strftime({expr}, '{fmt}') = {dob}, {expr}, NULL)" for fmt, expr in parsed
    ]
    repaired = f"coalesce(strftime(coalesce({', '.join(date_exprs)}), '%Y-%m-%d'), dob)"
    return f"(SELECT * REPLACE ({repaired} AS dob) FROM {relation})"


SCREEN_REPAIRED_DATES = f"""
WITH plain AS (SELECT {RECORD_COLUMNS}, dob AS written, entry_no AS plain_entry_no,
    match_score AS plain_score, dob_match AS plain_dob_match FROM {SCREENED})
SELECT customer_id, source_system, full_name, written AS dob, nationality, plain_entry_no,
    plain_score, plain_dob_match, entry_no AS repaired_entry_no, match_score AS repaired_score,
    dob_match AS repaired_dob_match
FROM {screened(_with_repaired_dates("plain"), _with_repaired_dates("watchlist"))}
WHERE (plain_entry_no, plain_score, plain_dob_match)
    IS DISTINCT FROM (entry_no, match_score, dob_match)"""

SCREEN_PARTIAL_NAMES = f"""
WITH c AS (SELECT {RECORD_COLUMNS}, {tokens(name_key("full_name"))} AS words
        FROM {SCREENED} WHERE match_score < 85),
    e AS (SELECT *, {tokens(name_key("entity_name"))} AS words FROM watchlist)
SELECT {_CUSTOMER_RECORD_COLUMNS}, entry_no, entity_id, entity_name,
    len(list_intersect(c.words, e.words))::INT AS shared_tokens,
    (len(c.words) + len(e.words) - 2 * shared_tokens)::INT AS extra_tokens
FROM c JOIN e ON c.dob = {strip("e.dob")}
WHERE c.dob <> '' AND len(c.words) >= 2 AND len(e.words) >= 2
    AND (list_has_all(c.words, e.words) OR list_has_all(e.words, c.words))"""

_CORE_ENTRIES = """(SELECT entry_no AS core_entry_no, entity_id, entity_name AS full_name, dob,
    nationality FROM watchlist)"""

WATCHLIST_COVERAGE = f"""
SELECT core_entry_no AS entry_no, entity_id, match_score >= 85 AS covered,
    s.entry_no AS extended_entry_no, matched_entity_id AS extended_entity_id, match_score
FROM {screened(_CORE_ENTRIES, "extended_watchlist")} s"""

_SCORE_AT_THRESHOLD = """if((dob_match OR nationality_match) AND name_score >= threshold - 15,
    least(100, name_score + 5), name_score)"""

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT range::INT AS threshold FROM range(70, 101, 5)),
    p AS (SELECT threshold, full_name, dob, nationality, max(name_score) AS best_name_score
        FROM {pairs(CUSTOMERS, floor=65)}, thresholds
        WHERE {_SCORE_AT_THRESHOLD} >= threshold GROUP BY ALL)
SELECT t.threshold, source_system, count(*) AS total, count(best_name_score) AS hits,
    count(*) FILTER (best_name_score < t.threshold) AS boosted_hits, hits / total * 100 AS hit_pct
FROM {CUSTOMERS} c CROSS JOIN thresholds t LEFT JOIN p ON {_IDENTITY_JOIN_CONDITION} AND p.threshold = t.threshold
GROUP BY t.threshold, source_system"""

_PAIRS_BY_BOOST_SETTING = f"""(SELECT * REPLACE (
        if((dob_match AND match_on_dob) OR (nationality_match AND match_on_nationality),
            pair_score, name_score) AS pair_score)
    FROM {pairs(CUSTOMERS)}, switches)"""

BOOST_SWITCH_IMPACT = f"""
WITH switches AS (
        FROM unnest([true, false]) d(match_on_dob), unnest([true, false]) n(match_on_nationality)),
    p AS {best(_PAIRS_BY_BOOST_SETTING, 85, per=", match_on_dob, match_on_nationality")}
SELECT s.*, count(p.entry_no) AS hits, coalesce(sum(pair_score), 0)::BIGINT AS score_sum,
    count(c.entry_no) FILTER (p.entry_no IS NULL) AS lost_hits,
    count(*) FILTER (c.entry_no <> p.entry_no) AS changed_winners
FROM switches s LEFT JOIN {SCREENED} c ON true
LEFT JOIN p ON {_IDENTITY_JOIN_CONDITION} AND p.match_on_dob = s.match_on_dob
    AND p.match_on_nationality = s.match_on_nationality
GROUP BY ALL"""

THRESHOLD_PRECISION = f"""
SELECT threshold, count(*) FILTER (flagged AND is_match) AS true_hits,
    count(*) FILTER (flagged AND NOT is_match) AS false_hits,
    count(*) FILTER (NOT flagged AND is_match) AS missed,
    count(*) FILTER (NOT flagged AND NOT is_match) AS cleared,
    true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
    true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM (SELECT threshold::INT AS threshold, is_match,
        coalesce({_SCORE_AT_THRESHOLD} >= threshold, false) AS flagged
    FROM range(50, 101) t(threshold) LEFT JOIN {DECIDED_REVIEWS} ON true)
GROUP BY threshold"""
