"""Verify the report row by row for a sample dataset of thirty customers (test data only)."""

from datetime import datetime

from namesieve.run import run_screening
from namesieve.sources.reports import read_report
from namesieve.sources.staging import Source
from tests.support import collect_rows

FILES = {
    "housing_loan": """customer_id,full_name,dob,nationality
HL001,John Michael Smith,1985-03-15,US
HL002,Maria Garcia Lopez,1990-07-22,MX
HL003,Ahmad Hassan Al-Rashid,1978-11-03,SA
HL004,Elena Petrova,1982-05-18,RU
HL005,James Robert Wilson,1995-01-30,US
HL006,Fatima Al-Zahra,1988-09-12,AE
HL007,Chen Wei Ming,1975-04-25,CN
HL008,Olga Ivanova Kuznetsova,1992-12-08,RU
HL009,Mohammed bin Salman,1985-08-31,SA
HL010,Sarah Jane Thompson,1980-06-14,GB
""",
    "student_loan": """customer_id,full_name,dob,nationality
SL001,David Lee Chang,1998-02-20,US
SL002,Aisha Mohammed Khan,1999-05-11,PK
SL003,Viktor Petrov,1997-08-30,RU
SL004,Ana Sofia Rodriguez,1996-11-15,CO
SL005,Ahmed Hassan Rashid,1978-11-03,SA
SL006,Yuki Tanaka,2000-03-22,JP
SL007,Elena Petrov,1982-05-18,RU
SL008,Omar Abdullahi,1995-07-09,SO
SL009,Li Wei Chen,1998-12-01,CN
SL010,Priya Sharma,1999-09-17,IN
""",
    "credit_card": """customer_id,full_name,dob,nationality
CC001,Robert James Brown,1987-04-10,US
CC002,Fatimah Al Zahra,1988-09-12,AE
CC003,Sergei Ivanov,1991-01-25,RU
CC004,John M Smith,1985-03-15,US
CC005,Mei Lin Wong,1993-06-28,SG
CC006,Mohammed Bin Salman,1985-08-31,SA
CC007,Isabella Martinez,1994-10-05,AR
CC008,Andrei Kuznetsov,1989-02-14,RU
CC009,Sarah Thompson,1980-06-14,GB
CC010,Raj Patel,1986-07-19,IN
""",
    "watchlist": """entity_id,entity_name,dob,nationality,category
WC001,Mohammed bin Salman Al Saud,1985-08-31,SA,PEP
WC002,Elena Petrova,1982-05-18,RU,Sanctions
WC003,Ahmad Hassan Al Rashid,1978-11-03,SA,Adverse Media
WC004,Sergei Ivanov Petrov,1991-01-25,RU,Sanctions
WC005,Fatima Al-Zahra bin Ahmed,1988-09-12,AE,PEP
WC006,John Michael Smith Jr,1985-03-15,US,Adverse Media
WC007,Omar Hassan Abdullahi,1995-07-09,SO,Sanctions
WC008,Li Wei,1975-04-25,CN,PEP
WC009,Viktor Petrov Ivanov,1997-08-30,RU,Adverse Media
WC010,Raj Kumar Patel,1986-07-19,IN,Sanctions
""",
}
HITS = {
    "HL001": ("John Michael Smith Jr", 97, "Adverse Media"),
    "HL003": ("Ahmad Hassan Al Rashid", 100, "Adverse Media"),
    "HL004": ("Elena Petrova", 100, "Sanctions"),
    "HL009": ("Mohammed bin Salman Al Saud", 88, "PEP"),
    "SL005": ("Ahmad Hassan Al Rashid", 93, "Adverse Media"),
    "SL007": ("Elena Petrova", 100, "Sanctions"),
    "SL008": ("Omar Hassan Abdullahi", 85, "Sanctions"),
    "CC006": ("Mohammed bin Salman Al Saud", 88, "PEP"),
}


def test_report_contains_expected_rows_and_hits(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"{name}.csv").write_text(content)
    sources = {name: Source(f"{tmp_path}/{name}.csv") for name in FILES}
    watchlist = sources.pop("watchlist")
    run = run_screening(
        spark, sources, watchlist, f"{tmp_path}/out", run_time=datetime(2024, 2, 1)
    )

    expected = []
    for feed in sources:
        for customer_id, *person in (
            line.split(",") for line in FILES[feed].splitlines()[1:]
        ):
            hit = HITS.get(customer_id)
            outcome = (
                ("HIT", *hit, True, True)
                if hit
                else ("NO HIT", None, 0, None, False, False)
            )
            expected.append(
                (customer_id, feed, *person, *outcome, "2024-02-01 00:00:00 UTC")
            )
    assert sorted(collect_rows(read_report(spark, run.report_path))) == sorted(expected)
    assert collect_rows(run.totals())[0][:3] == (30, 8, 22)
    by_source = {"housing_loan": 4, "student_loan": 3, "credit_card": 1}
    assert dict(collect_rows(run.hits_by_source())) == by_source
    assert dict(collect_rows(run.hits_by_category())) == {
        "Adverse Media": 3,
        "Sanctions": 3,
        "PEP": 2,
    }
