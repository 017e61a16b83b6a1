"""A small synthetic loan book dominated by nulls, duplicates, boundary values and malformed data."""

import random
from datetime import date, datetime

from tests.helpers import write_inputs

_MONTHS = [
    200512,
    200601,
    200612,
    200701,
    201702,
    201703,
    201704,
    201705,
    201709,
    201710,
    201803,
    201804,
    201902,
]
_MONTHS += [201907, 201908, 201909, 202001, 202002, 202003, 209912]
_INVALID_MONTHS = [
    None,
    "",
    "201713",
    "201700",
    "2017-3",
    "20173 ",
    " 20173",
    "+20173",
    "2017Q1",
    "２０１７０３",
    "210001",
]
_INVALID_MONTHS += ["189912", "201703\n", "2017031", "2017.3"]
_ORIGINATIONS = [
    date(1900, 1, 1),
    date(2005, 12, 31),
    date(2006, 1, 1),
    date(2016, 12, 31),
    date(2017, 4, 30),
]
_REPORT_DAYS = [
    date(2020, 2, 29),
    *(date(key // 100, key % 100, day) for key in _MONTHS for day in (1, 28)),
]
_LOAD_TIMESTAMPS = [
    datetime(2017, 5, 1),
    datetime(2019, 6, 30, 23, 59, 59),
    datetime(2019, 7, 1),
    datetime(2020, 3, 8, 2, 30),
]
_NUMBERS = [
    "1",
    "1.0",
    " 1.00 ",
    "-1",
    "0",
    "-0.0",
    "9.5",
    "10.2",
    "+.5",
    "5.",
    "1e2",
    "2E-1",
    "0.1",
    "0.2",
    "-0.3",
]
_INVALID_NUMBERS = [
    "",
    "-",
    ".",
    "NaN",
    "Infinity",
    "1e999",
    "1,204.5",
    "98.1p",
    "1d",
    "0x10",
    "\t1",
    "1_0",
    "１",
]

_CHOICES = {
    "loan_snapshot": {
        "loan_id": [7] * 20 + list(range(-3, 37)),
        "close_month": [str(month) for month in _MONTHS] * 3 + _INVALID_MONTHS,
        "orig_date": [None, *_ORIGINATIONS],
        "customer_id": [None, 1, 1, 1, 2, 3, 4, 5, 6],
        "receipt_no": [None, None, 1, 1, 2, 3, 4, 5, 6, 7, 8],
        "portfolio_id": [-1, 0, 0, 2**40],
        "product_class": ["신용"] * 8
        + [None, "신용 ", "담보", "\u1109\u1175\u11ab\u110b\u116d\u11bc"],
        "product_subclass": ["11", "12"] * 4 + [None, "13", "011", "11 "],
        "ppd": [None, -1, 0, 0, 0, 1, 2, 3, 4, 5, 9],
        "balance": [None, -5, 0, 1, 100, 100, 2_500_000, 9_000_000_000],
        "writeoff": [None, -3, 0, 0, 0, 70],
        "loaded_at": _LOAD_TIMESTAMPS,
    },
    "bureau_records": {
        "customer_id": [1, 1, 1, 2, 3, 4, 5, 99],
        "record_date": [None, *_REPORT_DAYS],
        "grade": [None, None, -(2**31), 0, 3, 8, 10, 99],
        "open_loans": [None, 2, 3, 2**31 - 1],
        "overdue_days": [None, -1, 29, 30],
        "subprime_amt": [None, -(2**63), 0, 1, 2**63 - 1],
    },
    "applications": {
        "receipt_no": [1, 1, 2, 3, 4, 5, 6],
        "task_type": ["01", "01", "01", "1", "01 ", "02", None],
        "request_id": [None, 1, 2, 3, 4, 99],
    },
    "credit_info": {"request_id": [1, 1, 2, 3, 4], "grade": [None, 0, 5, 5, 9]},
    "macro_indicators": {
        "obs_month": [
            f"{year}{month:02}" for year in (2007, 2019, 2020) for month in range(1, 13)
        ]
        + _INVALID_MONTHS,
        "item_code1": ["FMB", "MO3AC", "I16E", "fmb", "FMB ", "", None],
        "data_value": _NUMBERS * 2 + _INVALID_NUMBERS + [None],
    },
}
_ROW_COUNTS = {
    "loan_snapshot": 4000,
    "bureau_records": 300,
    "applications": 25,
    "credit_info": 9,
    "macro_indicators": 500,
}


def write_messy_book(folder, seed=0):
    rng = random.Random(seed)
    tables = {
        table: [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(_ROW_COUNTS[table])
        ]
        for table, choices in _CHOICES.items()
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 3)
    tables["segment_history"] = [
        {
            "close_month": month,
            "grade": grade,
            "subprime": flag,
            "balance": rng.choice([0.0, -1.5, 1.5]),
            "n": 2,
        }
        for month in (-1, 0, 20173, 200601, 201703, 201705, 201706, 201713, 202003)
        for grade in rng.sample([None, 0, 3, 8, 99], 2)
        for flag in (0, 1)
    ]
    tables["housing_files"] = [
        {
            "series_name": name,
            "content": newline.join(
                rng.choices(_NUMBERS * 9 + _INVALID_NUMBERS, k=n_lines)
            )
            + newline * n_trailing_newlines,
        }
        for name, n_lines, newline, n_trailing_newlines in [
            ("national", 400, "\n", 1),
            ("_hidden", 300, "\r\n", 0),
            ("서울/강남 100%", 260, "\r\n", 3),
            ("", 229, "\n", 0),
            ("ends early", 228, "\n", 1),
            ("empty", 0, "\n", 0),
        ]
    ]
    write_inputs(folder, **tables)
