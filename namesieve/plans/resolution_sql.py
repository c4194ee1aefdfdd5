"""DuckDB SQL reference queries for the jobs in `resolution`."""

from namesieve.plans.inputs_sql import (
    CUSTOMERS,
    HITS,
    SCREENED,
    name_key,
    name_score,
    strip,
)

_NODE_ID = "source_system || ':' || customer_id"

_CUSTOMER_IDENTITIES = f"""(SELECT {_NODE_ID} AS node, {name_key("full_name")} AS name, dob, nationality
    FROM {CUSTOMERS} WHERE name <> '' AND dob <> '' AND nationality <> '')"""

DUPLICATE_CUSTOMERS = f"""
WITH identities AS (
    SELECT name, dob, nationality, count(*) AS records FROM {_CUSTOMER_IDENTITIES} GROUP BY ALL)
SELECT * FROM (
    SELECT dob, nationality, a.name AS name_key_a, b.name AS name_key_b,
        {name_score("a.name", "b.name")} AS name_score, a.records AS records_a,
        b.records AS records_b
    FROM identities a JOIN identities b USING (dob, nationality) WHERE a.name < b.name)
WHERE name_score >= 80"""

# Label each node with the smallest node ID in its component. Needs `nodes` (node), `links` (a, b).
_CONNECTED_COMPONENTS_CTES = """
    both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reach(node, origin) AS (
        SELECT node, node FROM nodes
        UNION SELECT b, origin FROM reach JOIN both_ways ON node = a WHERE origin < b),
    clusters AS (SELECT node, min(origin) AS cluster FROM reach GROUP BY node)"""

CUSTOMER_CLUSTERS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT DISTINCT {_NODE_ID} AS node, source_system, customer_id
        FROM {CUSTOMERS} WHERE customer_id IS NOT NULL),
    members AS MATERIALIZED (SELECT DISTINCT * FROM {_CUSTOMER_IDENTITIES} WHERE node IS NOT NULL),
    alike AS (SELECT dob, nationality, name_key_a, name_key_b FROM ({DUPLICATE_CUSTOMERS})
        UNION SELECT dob, nationality, name, name FROM members),
    links AS (SELECT x.node AS a, y.node AS b FROM alike
        JOIN members x USING (dob, nationality) JOIN members y USING (dob, nationality)
        WHERE x.name = name_key_a AND y.name = name_key_b),
    {_CONNECTED_COMPONENTS_CTES}
SELECT source_system, customer_id, cluster AS cluster_id,
    count(*) OVER (PARTITION BY cluster) AS cluster_size,
    count(DISTINCT source_system) OVER (PARTITION BY cluster) AS source_count
FROM nodes JOIN clusters USING (node)"""


def _most_frequent_join_sql(column: str) -> str:
    return f"""LEFT JOIN (SELECT cluster_id, {column} FROM records WHERE {column} <> ''
        GROUP BY cluster_id, {column}
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, {column}) = 1
    ) USING (cluster_id)"""


SINGLE_CUSTOMER_VIEW = f"""
WITH records AS MATERIALIZED (
    FROM {SCREENED} JOIN ({CUSTOMER_CLUSTERS}) USING (source_system, customer_id))
SELECT cluster_id, full_name, dob, nationality, record_count, total_amount, hit_rows, best_score,
    if(hit_rows > 0, 'HIT', 'NO HIT') AS screening_status
FROM (SELECT cluster_id, count(*) AS record_count, coalesce(sum(amount), 0)::BIGINT AS total_amount,
        count(*) FILTER (match_score >= 85) AS hit_rows, max(match_score) AS best_score
    FROM records GROUP BY cluster_id)
{_most_frequent_join_sql("full_name")} {_most_frequent_join_sql("dob")} {_most_frequent_join_sql("nationality")}"""

WATCHLIST_CLUSTERS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT entry_no AS node, entity_id, nullif({name_key("entity_name")}, '') AS name,
            nullif({strip("dob")}, '') AS born
        FROM extended_watchlist),
    links(a, b) AS (
        SELECT x.node, y.node FROM nodes x JOIN nodes y USING (entity_id)
        UNION SELECT x.node, y.node FROM nodes x JOIN nodes y USING (born)
            WHERE {name_score("x.name", "y.name")} >= 80),
    {_CONNECTED_COMPONENTS_CTES}
SELECT node AS entry_no, entity_id, cluster AS cluster_entry_no,
    count(*) OVER (PARTITION BY cluster) AS cluster_size,
    count(DISTINCT entity_id) OVER (PARTITION BY cluster) AS entity_count
FROM nodes JOIN clusters USING (node)"""

HIT_PROXIMITY = rf"""
WITH RECURSIVE ties AS MATERIALIZED (
        SELECT node, [name, dob, nationality] AS tie FROM {_CUSTOMER_IDENTITIES}
        UNION SELECT {_NODE_ID},
            [array_to_string(regexp_extract_all(lower(address), '[\pL\pN]+'), ' ')]
        FROM {CUSTOMERS}
        WHERE source_system <> 'student_loan' AND regexp_matches(address, '[0-9]')),
    neighbours AS MATERIALIZED (
        SELECT DISTINCT x.node AS a, y.node AS b FROM ties x JOIN ties y USING (tie) WHERE a <> b),
    reached(node, hops, seed) USING KEY (node) AS (
        SELECT DISTINCT {_NODE_ID}, 0, {_NODE_ID} FROM {HITS} WHERE customer_id IS NOT NULL
        UNION ALL
        SELECT b, min(hops) + 1, min(seed) FROM reached JOIN neighbours ON node = a
        WHERE b NOT IN (SELECT node FROM recurring.reached) GROUP BY b)
SELECT split_part(node, ':', 1) AS source_system, node[instr(node, ':') + 1:] AS customer_id, hops,
    seed AS nearest_hit
FROM reached"""
