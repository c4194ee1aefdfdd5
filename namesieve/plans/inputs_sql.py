"""DuckDB SQL fragments that the statements of the job results share.

The SQL says plainly what each job returns, on one machine and for small data, so that tests can
compare the two. It expects the input tables as views under their own names.
"""

FEEDS = ("housing_loan", "student_loan", "credit_card")
RECORD_COLUMNS = "customer_id, source_system, full_name, dob, nationality"
MATCH_COLUMNS = "matched_entity_id, matched_entity_name, match_score, category, dob_match, nationality_match"
STATUS_EXPR = "if(match_score >= 85, 'HIT', 'NO HIT')"
RECON_TIMESTAMP_EXPR = "'2024-02-01 00:00:00 UTC' AS recon_timestamp"
REPORT_COLUMNS = f"""{RECORD_COLUMNS}, {STATUS_EXPR} AS screening_status, matched_entity_name, match_score, category,
    dob_match, nationality_match, {RECON_TIMESTAMP_EXPR}"""


def strip(text: str) -> str:
    """The text without white space at either end."""
    space = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def name_key(name: str) -> str:
    """The sorted words of a name."""
    plain = rf"regexp_replace(lower({name}), '[\x80-\xff]', '', 'g')"
    return (
        rf"array_to_string(list_sort(regexp_extract_all({plain}, '[\pL\pN_]+')), ' ')"
    )


def tokens(key: str) -> str:
    """The distinct words of a name key."""
    return f"list_distinct(regexp_extract_all({key}, '[^ ]+'))"


def parse_iso_date(text: str) -> str:
    """The day that the text names if it is exactly a real `yyyy-MM-dd`, else null."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DATE), NULL)"


def same_identity(left: str, right: str) -> str:
    """Whether two rows have the same name, birth date and nationality, nulls being equal."""
    fields = ("full_name", "dob", "nationality")
    return " AND ".join(
        f"{left}.{field} IS NOT DISTINCT FROM {right}.{field}" for field in fields
    )


def cleanse_identity(rows: str) -> str:
    """The rows with their identity fields cleansed."""
    return f"""(SELECT * REPLACE ({strip("full_name")} AS full_name, {strip("dob")} AS dob,
        upper({strip("nationality")}) AS nationality) FROM {rows})"""


def _position_masks(key: str) -> str:
    letters = f"string_split({key}, '')"
    bits = f"list_transform({letters}, lambda y, i: if(x = y, 1::BIGINT << (i - 1), 0))"
    masks = f"list_transform({letters}, lambda x: list_sum({bits})::BIGINT)"
    return f"if(length({key}) <= 60, {masks}, NULL)"


def name_score(a: str, b: str, masks_of_b: str | None = None) -> str:
    """The score of two name keys: by Hunt and Szymanski, or by bit vectors if given masks."""
    places = f"""flatten(list_transform(string_split({a}, ''),
        lambda x: list_filter(range(length({b}), 0, -1), lambda i: {b}[i] = x)))"""
    common = f"""len(list_reduce(list_transform({places}, lambda i: [i]),
        lambda ends, place: list_filter(ends, lambda i: i < place[1]) || place
            || list_filter(ends, lambda i: i >= place[1])[2:],
        []::BIGINT[]))"""
    if masks_of_b:
        ones = f"((1::BIGINT << length({b})) - 1)"
        mask = f"coalesce({masks_of_b}[instr({b}, x)], 0)"
        common = f"""if({masks_of_b} IS NULL, {common}, length({b}) - bit_count(list_reduce(
            list_transform(string_split({a}, ''), lambda x: {mask}),
            lambda v, m: ((v + (v & m)) | (v - (v & m))) & {ones}, {ones})))"""
    total = f"(length({a}) + length({b}))"
    return f"""(CASE WHEN {a} = {b} THEN 100 WHEN length({a}) * length({b}) = 0 THEN 0
        ELSE round_even(100 * (1 - ({total} - 2 * {common}) / {total}), 0) END)::INT"""


def _with_letter_masks(keys: str) -> str:
    """Distinct keys with a bit for each letter that they hold once, and one for twice."""
    return f"""(SELECT key, length(key) AS size, {_position_masks("key")} AS masks,
        list_sum(list_transform(string_split(' abcdefghijklmnopqrstuvwxyz', ''), lambda x, i:
            [0, 1, 3][least(len(string_split(key, x)), 3)]::BIGINT << (2 * i)))::BIGINT AS letters
        FROM (SELECT DISTINCT * FROM ({keys}) t(key) WHERE key IS NOT NULL))"""


def pair_score_columns(threshold: int | str = 85) -> str:
    """The flags and the pair score of a row with a `name_score` and both sides' attributes."""
    return f"""{strip("dob")} IS NOT DISTINCT FROM {strip("entity_dob")} AS dob_match,
        upper({strip("nationality")}) IS NOT DISTINCT FROM upper({strip("entity_nationality")})
            AS nationality_match,
        if((dob_match OR nationality_match) AND name_score >= {threshold} - 15,
            least(100, name_score + 5), name_score) AS pair_score"""


def pairs(
    records: str, entries: str = "watchlist", floor: int = 80, threshold: int = 85
) -> str:
    """Each distinct identity of the records with each entry, from name score `floor` up.

    An edit changes the length by one and at most one letter bit, so distant pairs need no score.
    """
    return f"""(WITH people AS MATERIALIZED (
            SELECT *, {name_key("full_name")} AS name_key
            FROM (SELECT DISTINCT full_name, dob, nationality FROM {records})),
        listed AS MATERIALIZED (
            SELECT * RENAME (dob AS entity_dob, nationality AS entity_nationality),
                {name_key("entity_name")} AS entity_key
            FROM {entries}),
        a AS MATERIALIZED {_with_letter_masks("SELECT name_key FROM people")},
        b AS MATERIALIZED {_with_letter_masks("SELECT entity_key FROM listed")},
        near AS MATERIALIZED (
            SELECT a.key AS name_key, b.key AS entity_key FROM a, b
            WHERE 100 * greatest(abs(a.size - b.size), bit_count(xor(a.letters, b.letters)))
                <= {101 - floor} * (a.size + b.size)),
        scores AS MATERIALIZED (
            SELECT near.*, {name_score("name_key", "entity_key", "masks")} AS name_score
            FROM near JOIN b ON entity_key = key)
        SELECT *, {pair_score_columns(threshold)}
        FROM people JOIN scores USING (name_key) JOIN listed USING (entity_key)
        WHERE name_score >= {floor})"""


def best(scored: str, min_score: int, per: str = "") -> str:
    """Each identity's best pair from `min_score` up."""
    return f"""(SELECT * FROM {scored} WHERE pair_score >= {min_score} QUALIFY row_number() OVER (
        PARTITION BY full_name, dob, nationality {per} ORDER BY pair_score DESC, entry_no) = 1)"""


def screened(records: str, entries: str = "watchlist", threshold: int = 85) -> str:
    """Every record with the six match columns and further details of its winning pair."""
    winners = best(pairs(records, entries, threshold - 5, threshold), threshold)
    return f"""(SELECT r.*, w.entry_no, w.entity_id AS matched_entity_id,
            w.entity_name AS matched_entity_name, coalesce(w.pair_score, 0) AS match_score,
            w.category, coalesce(w.dob_match, false) AS dob_match,
            coalesce(w.nationality_match, false) AS nationality_match,
            w.name_score, w.name_key, w.entity_key, w.entity_dob, w.entity_nationality
        FROM {records} r LEFT JOIN {winners} w ON {same_identity("r", "w")})"""


FEED_ROWS = """(
    SELECT customer_id, 'housing_loan' AS source_system, full_name, dob, nationality, address,
        loan_amount AS amount FROM housing_loan
    UNION ALL SELECT customer_id, 'student_loan', full_name, dob, nationality, university,
        loan_amount FROM student_loan
    UNION ALL SELECT customer_id, 'credit_card', full_name, dob, nationality, address,
        credit_limit FROM credit_card)"""

CUSTOMERS = cleanse_identity(FEED_ROWS)
SCREENED = screened(CUSTOMERS)
HITS = f"(SELECT * FROM {SCREENED} WHERE match_score >= 85)"

UPDATES = cleanse_identity("(SELECT DISTINCT * FROM feed_updates)")
OPEN_UPDATES = f"(SELECT * FROM {UPDATES} WHERE change_type <> 'CLOSE')"
LATEST_UPDATES = f"""(SELECT * FROM {UPDATES} QUALIFY row_number() OVER (
    PARTITION BY source_system, customer_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

SCORED_REVIEWS = f"""(SELECT *, {pair_score_columns()} FROM (
    SELECT *, {name_score("name_key", "entity_key")} AS name_score
    FROM (SELECT *, {name_key("full_name")} AS name_key, {name_key("entity_name")} AS entity_key
        FROM match_reviews)))"""
DECIDED_REVIEWS = f"""(SELECT *, verdict = 'TRUE_MATCH' AS is_match FROM {SCORED_REVIEWS}
    WHERE verdict IN ('TRUE_MATCH', 'FALSE_POSITIVE'))"""
