"""A small dataset covering many edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta

from spendcast import schema
from tests.support import (
    to_csv_bytes,
    make_file_row,
    make_purchase_line,
    make_mapping_row,
)
from tests.workbook_files import build_inline_rows_xml, build_workbook

FIRST_DAY = date(2020, 12, 28)
LAST_DAY = date(2024, 8, 30)
# Months with no bookings.
GAP_MONTHS = {(2022, 5), (2022, 6), (2024, 1)}

PADDING = [
    "",
    "",
    "",
    " ",
    "\t",
    "\r\n",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x0b",
]
INVALID_DATES = [
    None,
    "",
    " ",
    "2023-02-29",
    "2024-13-01",
    "13/1/2024",
    "2/30/2024",
    "2024-1-5",
    "1/5/24",
    "20240105",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "0000-01-01",
    "٢٠٢٤-٠١-٠٥",
    "2024",
]
HOTELS = ["Inn", "inn", "Inn__Bar", "Inn_", "Zoë", "\U0001f3e8", "Ａ", "nan", "", None]
COST_CENTERS = ["Kitchen", "Bar__Kitchen", "_Kitchen", None]
LONG_NAME = 'Tray, "large"\r\n' + "handle with care, " * 150 + "end"
ITEMS = [
    "Rice",
    "CRÈME",
    "twin",
    "gone",
    "unlisted",
    "rice lng",
    "ricé",
    "rise",
    "new thing",
    LONG_NAME,
    "",
    None,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = _make_purchase_lines(rng)
    exams = [_make_exam_row(rng, row_id) for row_id in range(260)]
    for row, level in zip(exams[200:], ["Paid", "paid ", "", "páid", "Paid"]):
        row.update(
            lunch=level,
            gender="other" if level else None,
            test_preparation_course="only in test",
        )
    for row in exams[:200]:
        row["test_preparation_course"] = None
    return {
        "purchase_lines": lines,
        "item_mapping": _make_mapping(),
        "approved_categories": [
            {"category": "Food", "category_id": category_id}
            for category_id in (" 1.0\n", "1", "2", None)
        ],
        "name_fixes": [
            {"wrong_name": wrong_name, "right_name": right_name}
            for wrong_name, right_name in [
                (" RISE", "Ricé"),
                ("rise", "ricé "),
                ("ricé", "rice"),
                ("twin", "a"),
                ("twin", "b"),
                ("gone", None),
                ("", "rice"),
                (None, "rice"),
                ("rice", "Rice"),
                ("unlisted", " "),
            ]
        ],
        "model_routes": _make_routes(),
        "exam_train": exams[:200],
        "exam_test": exams[200:],
        **_files(lines, exams),
    }


def _make_dates(start: date, end: date, step: int = 1) -> list[date]:
    days = (
        start + timedelta(offset) for offset in range(0, (end - start).days + 1, step)
    )
    return [day for day in days if (day.year, day.month) not in GAP_MONTHS]


def _make_purchase_lines(rng: random.Random) -> list[dict]:
    def pad(text):
        return text and rng.choice(PADDING) + text + rng.choice(PADDING)

    def make_line(day, amount, item="rice", hotel="Inn", cost_center="Kitchen"):
        date_str = rng.choice(
            [
                f"{day}",
                f"{day} 23:59:59",
                f"{day.month}/{day.day}/{day.year}",
                f"{day:%m/%d/%Y}",
            ]
        )
        exported_at = datetime.combine(day, time(23, 30)) + timedelta(
            rng.choice([1, 1, 7, 8, 20, 150])
        )
        return make_purchase_line(
            pad(date_str),
            amount,
            pad(item),
            pad(hotel),
            cost_center_name=pad(cost_center),
            stand_name=rng.choice(["NA", '"', "\\", ""]),
            category_id=rng.choice(["1", "1.0", "1.0.0", "2", None]),
            exported_at=rng.choice([exported_at] * 9 + [None]),
        )

    lines = []
    all_dates = _make_dates(FIRST_DAY, LAST_DAY)
    for _ in range(70):
        series_key = rng.choice(ITEMS), rng.choice(HOTELS), rng.choice(COST_CENTERS)
        start = rng.choice([0, rng.randrange(len(all_dates) - 100)])
        date_range = all_dates[start : rng.choice([None, None, start + 400])]
        credit_rate = rng.choice([0, 0.1, 0.6])
        for day in rng.sample(date_range, rng.choice([1, 10, 11, 20, 21, 90])):
            cents = rng.randrange(5000) * (-1 if rng.random() < credit_rate else 1)
            lines.append(
                make_line(day, rng.choice([cents / 100] * 15 + [0, None]), *series_key)
            )

    lines += [
        make_line(day, 2.5, "Water", "Grand Orvanelle", "Central Kitchen")
        for day in all_dates[2:]
    ]
    lines += [
        make_line(day, 3, hotel="One week")
        for day in _make_dates(date(2024, 8, 20), LAST_DAY)
    ]
    lines += [
        make_line(day, 3, hotel="Two weeks")
        for day in _make_dates(date(2024, 8, 18), LAST_DAY)
    ]
    lines += [
        make_line(day, 4, hotel="Late start")
        for day in _make_dates(date(2024, 2, 29), LAST_DAY, 3)
    ]
    lines += [
        make_line(day, -4, hotel="Refunds")
        for day in _make_dates(date(2023, 3, 1), LAST_DAY, 4)
    ]
    lines += [
        make_line(day, 0, hotel="Free")
        for day in _make_dates(date(2021, 3, 1), LAST_DAY, 40)
    ]
    lines += [
        make_line(day, 9, hotel="Comeback")
        for day in _make_dates(date(2021, 11, 1), date(2022, 1, 30), 6) + [LAST_DAY]
    ]
    for hotel, cost_center in (
        ("Inn__Bar", "Kitchen"),
        ("Inn", "Bar__Kitchen"),
        ("Inn_", "Kitchen"),
        ("Inn", "_Kitchen"),
    ):
        lines += [
            make_line(day, 5, hotel=hotel, cost_center=cost_center)
            for day in rng.sample(all_dates[-200:], 15)
        ]
    lines += [
        make_purchase_line(date_str, 7, hotel=hotel)
        for date_str in INVALID_DATES
        for hotel in ("Inn", "Never_dated")
    ]
    lines += [
        make_line(date(2021, 2, 1), "9999999999999999.99", hotel="Keying error")
    ] * 3
    lines += [
        make_line(LAST_DAY, amount, hotel="Late start")
        for amount in (7, 7, 7, -7, -7, 96)
    ]
    lines += [
        make_line(LAST_DAY, 2, item) for item in ("CrÃ¨me", "CRÃ\x88ME\xa0", "ThÃ©")
    ]
    lines += [dict.fromkeys(lines[0])] * 2 + rng.sample(lines, 60)
    rng.shuffle(lines)
    return lines


def _make_mapping() -> list[dict]:
    rows = [
        make_mapping_row("rice", " Rice Long Grain"),
        make_mapping_row("\tRICE ", "rice long grain", "0.0", "1.0"),
        make_mapping_row("rice", "old rice", "1"),
        make_mapping_row("rice long", "rice long grain"),
        make_mapping_row("Crème", None),
        make_mapping_row("twin", "twin a"),
        make_mapping_row("twin", "twin a", category_id="2"),
        make_mapping_row("twin", "twin b", category_id="9"),
        make_mapping_row("gone", "gone", None),
        make_mapping_row("gone", "gone", "00"),
        make_mapping_row("unlisted", "x", category_id=None),
        make_mapping_row(None, "nameless"),
        make_mapping_row(None, "nameless too"),
        make_mapping_row(LONG_NAME, "tray\nlarge"),
        make_mapping_row("new big thing", "thing"),
        make_mapping_row("self", "self"),
        make_mapping_row("to fork", "twin"),
        make_mapping_row("ring a", "ring b"),
        make_mapping_row("ring b", "ring c"),
        make_mapping_row("ring c", "ring a"),
        make_mapping_row("to ring", "ring b"),
        {
            **make_mapping_row("water", "table water"),
            "category_standard": "Waters & Juices",
        },
    ]
    return rows + [
        make_mapping_row(f"step {i * 7 % 41}", f"step {(i + 1) * 7 % 41}")
        for i in range(20)
    ]


def _make_routes() -> list[dict]:
    hotels = ["Inn__Bar", "One week", "Two weeks", "Refunds", "Free", "Keying error"]
    ids = [f"{hotel}__Kitchen__Food__rice long grain" for hotel in hotels]
    ids += [" a___b__c__d\n", "______", "a__b__c", "", None]
    models = [
        "weekly_additive",
        " monthly_additive",
        "zero_inflated",
        "daily_boosted",
        "daily_boosted",
        "Guess",
        None,
    ]
    return [
        {"unique_id": unique_id, "model_name": model}
        for unique_id in ids
        for model in models
    ]


def _make_exam_row(rng: random.Random, row_id: int) -> dict:
    def maybe_invalid(score):
        return rng.choice([score] * 12 + [None, math.nan, math.inf, -math.inf])

    ability = rng.gauss(60, 12)
    return {
        "row_id": row_id,
        "writing_score": maybe_invalid(round(ability + rng.gauss(0, 3), 1)),
        "reading_score": maybe_invalid(0.1),
        "math_score": maybe_invalid(round(ability + rng.gauss(0, 3))),
        "gender": ["b", "a", "a", "b", None][row_id % 5],
        "race_ethnicity": rng.choice(
            ["\U0001d400", "Ａ", "it's", "${x}", "a\\b", "", None]
        ),
        "parental_level_of_education": rng.choice(["only", None]),
        "lunch": rng.choice(["paid", "free", None]),
        "test_preparation_course": rng.choice(["done", None]),
    }


def _files(lines: list[dict], exams: list[dict]) -> dict[str, list[dict]]:
    latin1_rows = [
        row
        for row in lines
        if all(ord(char) < 256 for value in row.values() for char in str(value))
    ]
    export_csv = to_csv_bytes(schema.PURCHASE_LINES, latin1_rows[:60])
    amounts = [
        "1.005",
        "-1.005",
        " +2. ",
        ".5",
        "1e3",
        '"1,000"',
        "NaN",
        "9999999999999999.995",
        "\xa07\xa0",
        "-",
        ".",
    ]
    malformed_csv = (
        "\n\r\nNote,Item name,Gross Amount,Booking Date,Category,CategoryID,Property name,stand_name,"
        "Cost Center Name,Cost center,Item name\n"
        + "".join(
            f'x,rise,{amount},9/1/2024,"NA",1,Inn,None ,Kitchen,7,ignored\r\n\r\n'
            for amount in amounts
        )
        + 'short,"two\r\nlines"\n""\nx,rice,1,2021-02-01,a,b,Inn,d,Kitchen,f,g,surplus,more'
    )

    def make_revision(*rows):
        return to_csv_bytes(schema.ITEM_MAPPING, rows)

    winning_revision = make_revision(
        make_mapping_row("RICE", "basmati"),
        make_mapping_row("rice ", "Basmati"),
        make_mapping_row("rice", "risotto"),
    )
    other_revision = make_revision(
        make_mapping_row("twin", "twin a", "0.0"),
        make_mapping_row("crème", None),
        make_mapping_row("new", "new", None),
    )
    return {
        "purchase_files": [
            make_file_row("a.csv", export_csv),
            make_file_row(" a copy.csv ", export_csv),
            make_file_row("odd.csv", malformed_csv.encode("latin-1")),
            make_file_row("no bytes.csv", b""),
            make_file_row("blank.csv", b"\r\n\n"),
            make_file_row("header only.csv", to_csv_bytes(schema.PURCHASE_LINES, [])),
            make_file_row(
                "renamed.csv",
                export_csv.replace(b"Cost center", b"Cost Center").replace(
                    b"Booking ", b""
                ),
            ),
        ],
        "mapping_files": [
            make_file_row(
                "old.csv",
                make_revision(
                    make_mapping_row("rice", "too old"),
                    make_mapping_row("gone", "back"),
                ),
                day=1,
            ),
            make_file_row(
                "a.csv",
                make_revision(
                    make_mapping_row("rice", "tie lost"),
                    make_mapping_row(None, "nameless", "1"),
                ),
                day=2,
            ),
            make_file_row("b.csv", winning_revision, day=2),
            make_file_row("c.csv", other_revision),
            make_file_row("broken.csv", b"Item_Name\nrice\n", day=9),
        ],
        "category_workbooks": [
            make_file_row(
                "list.xlsx",
                build_workbook(
                    {
                        "category": build_inline_rows_xml(
                            ["CategoryID", "Category"], [" 1.0", "Food"]
                        )
                    }
                ),
            ),
            make_file_row(
                "other.xlsx",
                build_workbook(
                    {
                        "Category": build_inline_rows_xml(
                            ["CategoryID", "Category"], ["9", "Toys"]
                        )
                    }
                ),
            ),
            make_file_row("not a zip.xlsx", b"PK"),
        ],
        "exam_files": [
            make_file_row(
                "train.csv",
                b"\xef\xbb\xbf" + to_csv_bytes(schema.EXAM_TRAIN, exams[:40]),
            ),
            make_file_row(
                "test.csv",
                to_csv_bytes(schema.EXAM_TEST, exams[200:]).replace(
                    b"math_score", b"room"
                ),
            ),
            make_file_row("extra.csv", b"room,seat,note,seat,\n+12,1.,NA,x\n-3, .5\n"),
            make_file_row("header.csv", b"note\n"),
            make_file_row("nothing.csv", b""),
        ],
    }
