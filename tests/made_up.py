"""Synthetic test data. All people are fictional, and the data quality issues are intentional."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "flag": pa.bool_(),
}

PERSON_COLUMNS = "full_name dob nationality"
ENTRY_COLUMNS = (
    "entry_no:long entity_id entity_name dob nationality category listed_date"
)
COLUMNS = {
    "housing_loan": f"customer_id {PERSON_COLUMNS} address loan_amount:long",
    "student_loan": f"customer_id {PERSON_COLUMNS} university loan_amount:long",
    "credit_card": f"customer_id {PERSON_COLUMNS} address credit_limit:long",
    "watchlist": ENTRY_COLUMNS,
    "extended_watchlist": ENTRY_COLUMNS,
    "watchlist_updates": f"change_id:long change_type {ENTRY_COLUMNS} published_at:time",
    "feed_updates": f"update_id:long source_system customer_id change_type {PERSON_COLUMNS} address "
    "amount:long changed_at:time received_at:time",
    "feed_files": "file_id:long feed file_name business_date:date delivered_at:time "
    "declared_rows:long header_line",
    "feed_lines": "file_id:long line_no:int line_text",
    "match_reviews": f"review_id:long source_system customer_id {PERSON_COLUMNS} entity_id entity_name "
    "entity_dob entity_nationality reviewed_at:time verdict",
    "country_codes": "country_code country_name world_region risk_tier",
    "applicants": f"applicant_id:long {PERSON_COLUMNS}",
    "script_reviews": "review_id:long applicant_id:long entity_id reviewed_at:time verdict",
    "identity_checks": "check_id:long applicant_id:long checked_at:time outcome",
    "ideograph_readings": "ideograph reading",
}
FEEDS = ("housing_loan", "student_loan", "credit_card")

NAMES = [
    "Tora Lindberg",
    "Lindberg, Tora Mae",
    "Anek Tir-Vorl",
    "Oz Li",
    "José Müller",
    "Jose\u0301 Mu\u0308ller",
    "Ирма Волкова",
    "Νικη Δουκα",
    "\U00020a33䉱 㕒㳀",
    'Bo "Bob" O\'Dunn\\',
    "ana_maria 2nd",
    "Ulla Ulla Ulla Aaaaaaaaab",
    " ".join(
        ["Maximiliana", "Brodavetha", "Quintessa", "Lindenmorl", "Zhukovek", "Thessaly"]
    ),
    " ".join(f"name{letter}part" for letter in "abcdefghijklmnopqrst"),
]
PLACEHOLDER_NAMES = [None, "", " ", "---", "...", "None", "UNKNOWN", "X", "007", "é"]
DOBS = ["1980-02-29", "1975-07-04", "1990-12-31"] * 4 + [
    *(
        None,
        "",
        " ",
        "\u00a01975-07-04\n",
        "1900-01-01",
        "1900-01-02",
        "1981-02-29",
        "1975",
    ),
    *(
        "04/07/1975",
        "1975-7-4",
        "2024-02-01",
        "2024-02-02",
        "١٩٧٥-٠٧-٠٤",
        "1975-07-04 00:00:00",
    ),
]
NATIONALITIES = ["NA", "BS", "GA"] * 3 + [
    None,
    "",
    "\t",
    "na",
    " bs\u3000",
    "BST",
    "ZZ",
]
ADDRESSES = [
    None,
    "",
    "unknown",
    '4\\C "Mill", Quay\r\nNorth',
    "1 Main St.",
    "1 MAIN ST",
    "#9",
]
AMOUNTS = [*range(100, 2000, 100), None, 0, -90_000, 10**15]
CATEGORIES = ["PEP", "Sanctions", "Adverse Media", "pep", " PEP\t", "", None]
LISTED_DATES = [
    "2019",
    "2021-01-01",
    " 2021-01-02 ",
    "2022-06-30",
    "2025-01-01",
    "2023-02-30",
    None,
]
SPARSE_ENTRIES = [
    (None, "1980-02-29", "NA"),
    ("???", None, None),
    ("Quintessa Thessaly", "1975-07-04", "BS"),
    ("Mae Tora", " 1990-12-31", "GA"),
    ("Oz Li the Younger", "1980-02-29", ""),
]
READINGS = [("䉱", "oz"), ("䉱", "li"), ("䉱", ""), ("\U00020a33", "Bo"), ("ab", "c")]
COUNTRIES = [
    ("NA", "Northland", "North", "HIGH"),
    ("BS", "Baseland", None, "LOW"),
    ("GA", "Gateland", "West", None),
    ("QQ", "Quietland", "West", "LOW"),
]


def table(columns, rows):
    """Build an Arrow table. `columns` lists names, with a `:type` suffix on non-string columns."""
    fields = [column.partition(":") for column in columns.split()]
    schema = pa.schema([(name, _TYPES[type_name]) for name, _, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, columns, rows):
    """Build a DataFrame from the same inputs as `table`. Timestamp columns are not supported."""
    return spark.createDataFrame(table(columns, rows))


def make_watchlist_rows(people):
    """Build watchlist rows, numbered from 1, from (name, birth date, nationality) tuples."""
    return [(n, f"E{n}", *person, "PEP", None) for n, person in enumerate(people, 1)]


def write_tables(data_dir, **rows):
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        pq.write_table(table(columns, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def add_typos(rng, name, num_edits):
    """Apply up to `num_edits` random character deletions, insertions or substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *"aelrnо"]) + name[pos + rng.randrange(2) :]
    return name


def generate_edge_case_person(rng):
    """Sample a name, birth date and nationality. Small pools make near matches and ties common."""
    name = add_typos(rng, rng.choice(NAMES), rng.choice([0, 0, 1, 2, 3, 5, 8]))
    name = rng.choice([name, name, name.upper(), f"\t{name}\u00a0", f"{name} Jr"])
    name = rng.choice(PLACEHOLDER_NAMES) if rng.random() < 0.1 else name
    return name, rng.choice(DOBS), rng.choice(NATIONALITIES)


def generate_edge_case_tables(seed=1):
    """Generate small tables with nulls, duplicates, ties, late updates and malformed records."""
    rng = random.Random(seed)

    def make_customer_id():
        return rng.choice(
            ["hot", "hot", "", " ", "a:b", *[f"{rng.randrange(60):03}"] * 6]
        )

    def make_account():
        address = rng.choice([rng.choice(ADDRESSES), f"{rng.randrange(60)} Side Rd"])
        return *generate_edge_case_person(rng), address, rng.choice(AMOUNTS)

    def make_entry(entry_no):
        entity_id = f"E{rng.randrange(18)}"
        return (
            entry_no,
            entity_id,
            *generate_edge_case_person(rng),
            rng.choice(CATEGORIES),
            rng.choice(LISTED_DATES),
        )

    def make_timestamp():
        day_offset = rng.choice([0, 3, 4, 4, 5, 11, 12, 35, 40, 61, 62, 91])
        return datetime(2023, 11, 1) + timedelta(
            days=day_offset, hours=rng.choice([0, 6, 23])
        )

    def make_update(update_id):
        changed_at = make_timestamp()
        delay = timedelta(
            seconds=rng.choice([-5, 0.25, 60, 86_400, 86_400.000001, 900_000])
        )
        change_type = rng.choice(["OPEN", "CHANGE", "CHANGE", "CLOSE", "close"])
        source = rng.choice([*FEEDS, "credit_card", "credit_card", "auto_loan"])
        return (
            update_id,
            source,
            make_customer_id(),
            change_type,
            *make_account(),
            changed_at,
            changed_at + delay,
        )

    def make_match_review(review_id):
        person = generate_edge_case_person(rng)
        similar_pair = (f"{person[0]} An", *person[1:]), (
            f"{person[0]} Ann",
            *generate_edge_case_person(rng)[1:],
        )
        customer, entity = rng.choice(
            [(person, generate_edge_case_person(rng)), similar_pair]
        )
        verdict = rng.choice(
            ["TRUE_MATCH"] * 3 + ["FALSE_POSITIVE"] * 2 + ["true_match", None]
        )
        customer_key = rng.choice(FEEDS), rng.choice(
            [None, make_customer_id(), make_customer_id()]
        )
        return (
            review_id,
            *customer_key,
            *customer,
            f"E{rng.randrange(18)}",
            *entity,
            make_timestamp(),
            verdict,
        )

    def make_script_review(review_id):
        verdict = rng.choice(["TRUE_MATCH", "FALSE_POSITIVE", "ESCALATED", None])
        return (
            review_id,
            rng.randrange(90),
            f"E{rng.randrange(18)}",
            make_timestamp(),
            verdict,
        )

    def make_identity_check(check_id):
        outcome = rng.choice(["GENUINE", "GENUINE", "GARBLED", "garbled", None])
        return check_id, rng.randrange(90), make_timestamp(), outcome

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    def make_feed():
        rows = [
            (rng.choice([None, *[make_customer_id()] * 9]), *make_account())
            for _ in range(120)
        ]
        return with_duplicates([*rows, (None,) * 6])

    change_types = ["ADD", "AMEND", "AMEND", "DELIST"]
    changes = [
        (
            n,
            rng.choice(change_types),
            *make_entry(rng.randrange(1, 32)),
            make_timestamp(),
        )
        for n in range(30)
    ]
    return {
        **{name: make_feed() for name in FEEDS},
        **_generate_edge_case_deliveries(rng),
        "watchlist": [
            *map(make_entry, rng.sample(range(6, 26), 20)),
            *make_watchlist_rows(SPARSE_ENTRIES),
        ],
        "extended_watchlist": [
            (n, f"X{rng.randrange(200)}", *make_entry(n)[2:]) for n in range(90)
        ],
        "watchlist_updates": with_duplicates(changes),
        "feed_updates": with_duplicates([make_update(n) for n in range(240)]),
        "match_reviews": [make_match_review(n) for n in range(300)],
        "country_codes": COUNTRIES,
        "applicants": [(n, *generate_edge_case_person(rng)) for n in range(80)],
        "script_reviews": [make_script_review(n) for n in range(120)],
        "identity_checks": [make_identity_check(n) for n in range(60)],
        "ideograph_readings": READINGS,
    }


def _generate_edge_case_deliveries(rng):
    def format_csv_field(value):
        skip_quotes = not set(value or "") & set(',"\r\n') and rng.random() < 0.7
        return (
            value or "" if skip_quotes else '"' + (value or "").replace('"', '""') + '"'
        )

    def make_csv_record(columns):
        amount = rng.choice(
            ["5", "-7", "007", "120", "", "1.5", "+3", " 4", "٣", "9" * 19, "5\n"]
        )
        values = dict(
            zip(PERSON_COLUMNS.split(), generate_edge_case_person(rng), strict=True)
        )
        values |= {"customer_id": rng.choice(["007", None]), "loan_amount": amount}
        values |= {"credit_limit": rng.choice([amount, "10"])}
        text = ",".join(
            format_csv_field(values.get(name, rng.choice(ADDRESSES)))
            for name in columns
        )
        malformed = [
            "",
            text[:-9],
            f"{text},",
            f"{text}\n",
            f'x"{text}',
            text.replace('"', "", 1),
        ]
        return rng.choice([*malformed, ",".join(columns), *[text] * 20])

    files = []
    lines = [(999, 1, "a line,without,a file")]
    for file_id in range(40):
        feed = rng.choice([*FEEDS, "auto_loan"])
        schema = COLUMNS.get(feed, COLUMNS["housing_loan"]).replace(":long", "").split()
        drifted_schemas = [
            schema[::-1],
            schema[:4] + schema[5:],
            ["x", *schema, "dob", "x", ""],
            schema[:1],
        ]
        columns = rng.choice([*drifted_schemas, *[schema] * 3])
        header = rng.choice(
            [None, "", "\ufeff" + ",".join(columns), *[",".join(columns)] * 7]
        )
        day = rng.choice([date(2023, 10, 31), date(2023, 11, 4), date(2024, 1, 31)])
        due_at = datetime(day.year, day.month, day.day) + timedelta(hours=30)
        delivered_at = due_at + timedelta(seconds=rng.choice([-3600, 0, 0.5, 7200.9]))
        num_rows = rng.choice([0, 5, 12, 20])
        declared_rows = rng.choice([None, num_rows, num_rows, 3])
        files.append(
            (
                file_id,
                feed,
                f"{rng.randrange(25)}.csv",
                day,
                delivered_at,
                declared_rows,
                header,
            )
        )
        lines += [
            (file_id, line_no, make_csv_record(columns))
            for line_no in range(1, num_rows + 1)
        ]
    return {"feed_files": files, "feed_lines": lines}
