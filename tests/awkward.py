"""Small edge-case input tables with nulls, duplicates, ties, gaps and special characters.

All data, including the corrupt files, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.handmade import build_zip_archive, workbook

SOURCE = "SourceFilePath/SourceFolder"
COLUMNS = [f"Column{number}" for number in range(1, 31)]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "🎁",
    "x, y",
    'say "hi"\\',
    "a\nb",
    "<&>",
]
CODES = [
    None,
    "",
    "7",
    "007",
    " +7 ",
    "7.0",
    "7\n",
    "-0",
    "0",
    "8",
    "9",
    "10",
    "AB",
    "ab",
    "٧",
    "1" * 19,
    "L1",
]
DATES = [
    None,
    "",
    "2024-02-29",
    " 2023-02-29",
    "2024-1-5",
    "0000-01-01",
    "45313",
    " 00001 ",
    "2024-01-05T00",
]
NUMBERS = [
    None,
    "",
    " ",
    "12",
    " -3 ",
    "+4",
    "12 pcs",
    "1.5",
    "0.25",
    "1.",
    "1.234",
    "1e3",
    "5\n",
    "9" * 16,
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    pick = random.Random(11).choice
    return (
        _build_staff_tables(pick)
        | _trips(pick)
        | _build_shop_tables(pick)
        | _build_price_tables()
        | _build_sheet_tables(pick)
        | _build_library_tables(pick)
        | _build_campaign_tables(pick)
    )


def _with_duplicates(rows):
    return rows + rows[::7] + rows[:1] * 5


def _build_staff_tables(pick):
    names = [
        "Ops",
        "Labs",
        "Labs",
        "labs",
        "Labs ",
        None,
        None,
        "Missing Department",
        "Empty",
        "Ops",
        None,
    ]
    salaries = [None, 0, -5, 700, 800, 800, 900, 901, 2**52 + 1]
    employees = [
        (n, pick(TEXTS), pick(salaries), pick([None, 99, 0, 0, *range(8)]))
        for n in range(70)
    ]
    return {
        "departments": list(enumerate(names)),
        "employees": [*employees, (70, "Unpaid", None, 9)],
    }


def _trips(pick):
    users = [(n, "No", role) for n in range(1, 6) for role in ("client", "driver")]
    users += [
        (1, "No", "client"),
        (2, "Yes", "client"),
        (2, "No", "driver"),
        (3, None, "driver"),
    ]
    users += [
        (6, "no", "client"),
        (6, "No", "Driver"),
        (7, "Yes", "driver"),
        (7, "No", None),
        (7, None, "client"),
    ]
    ids = [None, 99, 6, 7, *[1, 1, 2, 3, 4, 5] * 3]
    statuses = [
        None,
        "",
        "completed",
        "completed",
        "cancelled_by_driver",
        "auto_cancelled",
        "Cancelled",
    ]
    days = [
        None,
        date(2013, 9, 24),
        date(2013, 9, 30),
        *[date(2013, 10, d) for d in (1, 3, 4)],
        date(2013, 11, 1),
    ]
    trips = [
        (n, pick(ids), pick(ids), pick([None, 1, 1, 2]), pick(statuses), pick(days))
        for n in range(900)
    ]
    trips += [
        (900, 1, 1, 3, None, date(2013, 10, 2)),
        (901, 1, 1, 1, "", date.min),
        (902, 1, 1, 1, "", date.max),
    ]
    return {"trip_users": users, "trips": _with_duplicates(trips)}


def _build_shop_tables(pick):
    days = [
        None,
        date(2022, 12, 31),
        *[date(2023, 1, d) for d in (1, 2, 31)],
        date(2023, 3, 1),
    ]
    activities = [(pick(days), pick(TEXTS)) for _ in range(90)]
    activities += [
        (date(2023, 2, 1), None),
        (date(2023, 4, 1), ""),
        (date(2023, 4, 2), ""),
    ]
    event_types = [None, "view", "click", "signup", "purchase", "error"]
    props = [None, "{", "{}", '{"k": 1}', '{"k": 2}']
    times = [None, datetime(2024, 1, 1, 23), datetime(2024, 1, 9)]
    values = [None, 0.1, 19.99, math.nan]
    events = [
        (
            n // 2,
            pick(times),
            pick([None, 1, 2, 3]),
            pick(event_types),
            pick(values),
            pick(props),
        )
        for n in range(90)
    ]
    return {
        "shop_customers": _with_duplicates(
            [(pick([None, *range(12)]), pick(TEXTS)) for _ in range(30)]
        ),
        "shop_orders": _with_duplicates(
            [(n, pick([None, 1, 1, 1, 2, 3, 99])) for n in range(30)]
        ),
        "activities": activities,
        "events": _with_duplicates(
            [*events, (99, None, None, "signup", None, '{"k": 3}')]
        ),
    }


def _build_price_tables():
    rng = random.Random(5)
    start = date(2020, 11, 2)
    calendars = {
        "^BENCH": [d for d in range(40, 1100) if d % 7 < 5 and not 400 < d < 470],
        "LONG": range(0, 1300, 3),
        "long": [d for d in range(0, 900, 2) if not 200 < d < 420],
        "FLAT": range(0, 200, 2),
        "A/B & é": range(25),
        "ONCE": [500],
        "YEAR END": range(1440, 1530),
    }
    rows = []
    for symbol, offsets in calendars.items():
        price = 100.0
        for offset in offsets:
            price = (
                price
                if symbol == "FLAT"
                else round(price * (1 + rng.gauss(0, 0.01)), 2)
            )
            day = start + timedelta(offset)
            fetched_at = datetime(day.year, day.month, day.day, 22)
            rows.append((symbol, day, price, fetched_at))
            if symbol != "FLAT" and rng.random() < 0.1:
                revised_price = rng.choice(
                    [
                        None,
                        math.nan,
                        math.inf,
                        0.0,
                        -1.0,
                        price + 1,
                        price - 1,
                        price * 100,
                    ]
                )
                rows.append(
                    (
                        symbol,
                        day,
                        revised_price,
                        fetched_at + timedelta(rng.choice([0, 30])),
                    )
                )
    rows += [
        ("VOID", start, None, datetime(2021, 1, 1)),
        ("LONG", start + timedelta(1), 0.0, datetime(2021, 1, 1)),
    ]
    rng.shuffle(rows)
    return {"daily_prices": _with_duplicates(rows)}


def _build_statement_rows(pick):
    edge_case_names = [
        None,
        "",
        "Review_Note",
        "Cost___Centre",
        "Cost_____Centre",
        "Batch#Ref",
        "Batch\nRef",
        "Colümn🎁",
    ]
    header = pick(
        [
            COLUMNS,
            COLUMNS,
            COLUMNS[:29],
            [*COLUMNS, *edge_case_names],
            [*COLUMNS, *[f"Extra{n}" for n in range(70)]],
            [
                "Column1",
                "Column2",
                "Column4",
                "Column3",
                "Column1",
                None,
                None,
                "Column1",
                "Review Note",
            ],
            ["column1", "Colum2", "Column3", "Column4", "Column31", "Batch Ref"],
            [],
        ]
    )
    rows = [
        pick(
            [["0000007 Stock"], ["8"], ["AB"], ["🎁🎁🎁🎁🎁🎁🎁🎁"], [None, "late"], []]
        ),
        header,
    ]
    for _ in range(pick([0, 1, 6, 14])):
        row = [
            pick(CODES),
            pick(DATES),
            pick(NUMBERS),
            pick(NUMBERS),
            *[pick(TEXTS) for _ in range(34)],
        ]
        rows.append(
            pick([row, row, row, row, row[:3], row[:1], [" "], [], [None, None]])
        )
    return rows + pick(
        [[], [[], ["Total", None, "1", pick(["0", "12.00"])], ["Note"], [], ["More"]]]
    )


def _build_sheet_tables(pick):
    rows = [
        (f"s{n // 2}.xlsx", ["Data", "Data 2"][n % 2], row_idx, cells)
        for n in range(60)
        for row_idx, cells in enumerate(_build_statement_rows(pick))
        if pick(range(14))
    ]
    rows += [
        ("../up/and away.xlsx", "Data", 1, ["Column1"]),
        ("../up/and away.xlsx", "Data", 5, ["\x00\x01\r\n\t _x0041_ ￾"]),
        ("_[1] 100%25 é.xlsx", "Data", 0, ["Only a title"]),
        ("twice.xlsx", "Data", 1, ["Column4", "Column1"]),
        *[("twice.xlsx", "Data", 2 + n, ["1.25", "7", *[None] * n]) for n in range(3)],
        ("headless.xlsx", "Data", 4, ["stray"]),
        ("notes.xlsx", "Notes", 0, ["no data sheet"]),
        *[
            ("kinds.xlsx", "Notes", *row)
            for row in enumerate([[], ["Review#Note", "Topic", "Column1"], ["a", "b"]])
        ],
        *[
            ("kinds.xlsx", "Tie", *row)
            for row in enumerate(
                [[], ["Topic"], [], ["Cost_Centre"], ["c"], [], [], ["d"]]
            )
        ],
    ]
    mappings = [
        ("7", "first", "M7", "08"),
        ("007", "second", "other", None),
        ("8", "0", "FALSE", "9"),
        ("9", "False", "M9", "unlisted"),
        ("10", None, None, None),
        (" 10", "named", "M10", "7"),
        ("AB", "", "", "L1"),
        ("L1", "0.0", "L", "L2"),
        ("L2", "loop", "L", "L1"),
        ("0", "itself", "Z", "-0"),
        (None, "nobody", "N", "7"),
    ]
    return {
        "sheet_rows": rows[::-1],
        "code_mappings": [(n, *mapping) for n, mapping in enumerate(mappings)][::-1],
    }


def _build_library_tables(pick):
    folders = [SOURCE] * 6 + [f"{SOURCE}/Archive", "SourceFilePath/Drafts"]
    names = [f"Report {n}.xlsx" for n in range(14)]
    names += [
        "report.xlsx",
        "_Report [v2] 5%.XLSX",
        ".Report é",
        "a/../Report",
        "Report " + "long" * 70,
    ]
    fields = [
        None,
        {},
        {"MetaDataCode": "M7", "Owner": None},
        {"MetaDataCode": None},
        {"MetaDataCode": "x"},
    ]
    times = [datetime(2024, 3, day) for day in (1, 2, 3)]

    def generate_content():
        valid_xlsx = workbook(
            Notes=[["a", "b"]], Data=_build_statement_rows(pick), Spare=[]
        )
        invalid_files = [
            None,
            b"",
            b"plain text",
            valid_xlsx[:300],
            build_zip_archive({"memo.xml": "<a/>"}),
            workbook(data=[["x"]]),
        ]
        return pick([valid_xlsx] * 18 + [workbook(Data=[]), *invalid_files])

    uploads = [
        (
            n * 3,
            pick(folders),
            pick(names),
            pick(times),
            pick(fields),
            generate_content(),
        )
        for n in range(70)
    ]
    field_names = ["MetaDataCode", "metadatacode", "Owner", 'a "b"']
    updates = [
        (
            n,
            pick(folders),
            pick([*names[:4], "unknown"]),
            pick(field_names),
            pick(TEXTS[:4] + TEXTS),
            pick(times),
        )
        for n in range(160)
    ]
    return {
        "library_files": uploads[35:] + uploads[:35],
        "metadata_updates": _with_duplicates(updates),
    }


def _build_campaign_tables(pick):
    days = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 4, 15),
    ]
    channels = [None, "email", "Email", "video"]
    amounts = [None, 0, -701, 1009, 50_021]
    campaigns = [
        (n, pick(TEXTS), pick(channels), pick(amounts), pick(days), pick(days))
        for n in range(40)
    ]
    start = datetime(2024, 1, 1)
    lookback = timedelta(hours=720)
    epsilon = timedelta(microseconds=1)
    times = [
        None,
        start,
        start + epsilon,
        start + lookback,
        start + lookback + epsilon,
        datetime(2024, 6, 1),
    ]
    event_types = [None, "Click", *["view", "click", "signup", "purchase"] * 2]
    events = [
        (
            n,
            pick([None, 99, 0, 0, 1, 2, 3]),
            pick([None, 1, 1, 1, *range(9)]),
            pick(event_types),
            pick(times),
            pick(amounts),
        )
        for n in range(400)
    ]
    events += [(400 + n, 0, 1, "purchase", start, 2**62) for n in range(3)]
    return {"campaigns": campaigns, "campaign_events": _with_duplicates(events)}
