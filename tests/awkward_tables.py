"""Small input tables in which nearly every value is an edge case.

All data, including the corrupted text, is synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
SELLER_IDS = [
    None,
    "",
    "  ",
    "S1",
    "s1",
    " S1 ",
    "S2",
    "S2\t",
    "S3",
    "é4",
    "\uff5e",
    "\U0001f697",
]
MODEL_IDS = [
    None,
    "",
    " ",
    "a-b",
    "a-b",
    "a-b",
    "a-c",
    "a-b-c",
    "-x",
    "x-",
    "-",
    "solo",
    "a-b\n",
]
DATE_IDS = [
    None,
    "",
    "DT7",
    "DT007",
    "DT9",
    "DT10",
    "dt11",
    "DT12 ",
    "DT13\n",
    "DT1234567890",
]
NAMES = [
    None,
    "",
    " ",
    "Acme",
    "ACME",
    " acme\xa0",
    "A\t cme",
    'A, "B"',
    "Öl",
    "ö" * 5000,
]
MAKES = [
    None,
    "",
    " ",
    "Vanto",
    " VANTO ",
    "Vnto",
    "Vantoooo",
    "Éco",
    "eco",
    "x",
    "Two",
    "Orphan",
]
DATES = [
    (1, 1, 2022),
    (30, 1, 2022),
    (31, 1, 2022),
    (1, 1, 2023),
    (29, 2, 2023),
    (29, 2, 2024),
    (10, 3, 2024),
    (11, 3, 2024),
    (15, 8, 2024),
    (1, 1, 1900),
    (31, 12, 1899),
    (31, 12, 2100),
    (1, 1, 2101),
    (0, 13, 2022),
    (None, 1, 2022),
    (1, None, None),
    (INT_MAX, INT_MIN, INT_MAX),
]
# 02:30 on this date does not exist in New York because of the DST gap.
DST_TRANSITION = datetime(2024, 3, 10, 2, 30)
TIMES = [
    DST_TRANSITION + timedelta(days=days, microseconds=microseconds)
    for days in (-400, -7, -3, 0, 1)
    for microseconds in (-1, 0, 1)
]
SOURCES = ["pos", "POS", "pos ", "", "o'hare"]

CSV_HEADER = (
    "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,"
    "BranchName,DealerName,Product_Name"
)
VALID_TEXT_FIELDS = [
    "",
    '""',
    "S1",
    '"S1"',
    " S1 ",
    '" "',
    '"a,b"',
    '"a""b"',
    '""""',
    "#\\",
    "é",
]
VALID_NUMERIC_FIELDS = [
    "",
    '""',
    "1",
    '"2"',
    "+3",
    "-0",
    "0" * 30 + "7",
    str(INT_MAX),
    str(INT_MIN),
]
MALFORMED_FIELDS = [
    '"',
    'a"b',
    '"a"b',
    ' "a"',
    "a\nb",
    '"a\r\nb"',
    "1\n",
    ",",
    " 1",
    "1.0",
    "٣",
    "+",
]
MALFORMED_FIELDS += [str(INT_MAX + 1), str(INT_MIN - 1)]

AMOUNT_STRINGS = [
    None,
    "",
    " ",
    "7",
    " 7 ",
    "\t7",
    "7\n",
    "+7",
    "-0.005",
    "1.004",
    "1,234.565",
    "12,34",
]
AMOUNT_STRINGS += [
    "1234,567",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "٣",
    "9" * 16 + ".994",
    "9" * 16 + ".995",
]
COUNT_STRINGS = [
    None,
    "",
    "2",
    "002",
    " -2 ",
    "+2",
    "2.0",
    "two",
    str(INT_MIN),
    str(INT_MAX + 1),
]
DATE_STRINGS = [
    None,
    " ",
    "2024-02-29",
    "2023-02-29",
    " 08/03/2024",
    "8/3/2024",
    "20241301",
]
DATE_STRINGS += [
    "21001231",
    "08-mAR-2024",
    "08-Mrz-2024",
    "1899-12-31",
    "2024-03-08\n",
    "soon",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00Z",
]
TIMESTAMP_STRINGS += [
    "2024-03-10T02:30:00Z",
    "1900-01-01T00:00:00+18:00",
    "2024-03-10T01:00:00-18:01",
]
TIMESTAMP_STRINGS += [
    "2100-12-31T23:59:59-00:30",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
]
TIMESTAMP_STRINGS += [
    "2023-02-29 10:00:00",
    "2024-03-10T02:30:00+05:60",
    "1899-12-31 23:59:59",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, respecting its uniqueness and not-null constraints."""
    rng = Random(seed)
    choice = rng.choice

    def sample_ids(ids: list) -> list:
        distinct_ids = sorted({value for value in ids if value is not None})
        return rng.sample(distinct_ids, len(distinct_ids) * 2 // 3)

    def generate_members(ids: list) -> list[tuple]:
        return list(zip(rng.sample(range(-2, 9), 9), sample_ids(ids)))

    def sample_key() -> int | None:
        return choice([None, None, 1, 1, 1, 2, 2, -1, 5, 9, 10])

    fact_rows = [
        (
            sample_key(),
            sample_key(),
            sample_key(),
            sample_key(),
            choice([None, -5, 0, 70, 2**40]),
            choice([None, 0, -1, 2]),
        )
        for _ in range(400)
    ]
    return {
        "car_sales": _generate_sales(rng),
        "sales_file_lines": _generate_file_lines(rng),
        "partner_feed": _generate_feed_messages(rng),
        "branch_details": [
            (
                branch_id,
                choice([None, "", "Ulm"]),
                choice([None, "N", "S"]),
                choice([None, date(2001, 2, 3)]),
            )
            for branch_id in sample_ids(SELLER_IDS)
        ],
        "dealer_details": [
            (dealer_id, choice([None, "fleet"]), choice(SELLER_IDS))
            for dealer_id in sample_ids(SELLER_IDS)
        ],
        "product_aliases": [
            ("vanto ", "Vanto"),
            ("vanto ", "Vanto"),
            ("ÉCO", "Éco"),
            ("two", "b"),
            ("Two", "B"),
            ("b", "Chained"),
            ("orphan", None),
            (None, "Xy"),
            ("", "Blank"),
        ],
        "load_marks": [
            ("pos", DST_TRANSITION, None),
            ("o'hare", TIMES[0], None),
            ("", None, None),
            ("retired", DST_TRANSITION, DST_TRANSITION),
        ],
        "stored_dim_branch": [
            (*member, choice(NAMES)) for member in generate_members(SELLER_IDS)
        ],
        "stored_dim_dealer": [
            (*member, choice(NAMES)) for member in generate_members(SELLER_IDS)
        ],
        "stored_dim_model": [
            (*member, choice([None, "a", "A"]), choice(NAMES))
            for member in generate_members(MODEL_IDS)
        ],
        "stored_dim_date": [
            (*member, *choice(DATES[:4] + DATES[-3:]))
            for member in generate_members(DATE_IDS)
        ],
        "stored_fact": fact_rows + fact_rows[:30],
    }


def generate_csv_line(rng: Random) -> str:
    """Generate a CSV line that may contain one malformed field and may be truncated."""
    fields = [
        rng.choice(
            VALID_NUMERIC_FIELDS if position in (4, 5, 7, 8, 9) else VALID_TEXT_FIELDS
        )
        for position in range(1, 13)
    ]
    if rng.random() < 0.4:
        fields[rng.randrange(12)] = rng.choice(MALFORMED_FIELDS)
    line = ",".join(fields)
    return line[: rng.randrange(len(line))] if rng.random() < 0.1 else line


def _generate_sales(rng: Random) -> list[tuple]:
    choice = rng.choice
    versions = {}
    for _ in range(600):
        sale_ref = rng.randrange(-20, 280)
        batch_no = choice([-1, 1, 1, 2, 3, 7])
        source = choice(SOURCES if batch_no > 1 else SOURCES[:-1])
        modified_at = choice(TIMES if batch_no > 1 else TIMES[:-4])
        versions[sale_ref, modified_at, batch_no] = (
            sale_ref,
            choice(SELLER_IDS),
            choice([*SELLER_IDS, f"D{rng.randrange(40)}", f"D{rng.randrange(40)}"]),
            choice(MODEL_IDS),
            choice([None, 0, -90, 10, 90, 100, 101, 300, 1000, INT_MAX, INT_MIN]),
            choice([None, 0, -1, 1, 1, 1, 2, 3, INT_MAX]),
            choice(DATE_IDS),
            *choice(DATES),
            choice([*NAMES, f"Shop {rng.randrange(30)}"]),
            choice([*NAMES, f"Firm {rng.randrange(30)}"]),
            choice(MAKES),
            source,
            modified_at,
            batch_no,
        )
    for row in rng.sample(list(versions.values()), 60):
        versions.setdefault((row[0], row[-2], 8), (*row[:-1], 8))
    versions["no ids"] = (999, *[None] * 12, "pos", DST_TRANSITION, 9)
    rows = list(versions.values())
    rows += rng.choices(rows, k=60) + [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng: Random) -> list[tuple]:
    valid_line = "S1,S2,a-b,1,1,DT7,1,1,2022,North,Acme,Vanto"
    lines = [generate_csv_line(rng) for _ in range(400)]
    lines += [
        CSV_HEADER,
        "",
        " ",
        valid_line,
        valid_line,
        f"{valid_line}\r\n{valid_line}",
        f"\ufeff{valid_line}",
        "," * 11,
    ] * 3
    rng.shuffle(lines)
    file_names = ["week 1.csv", "week+1.csv", "007", "", "a/b=c%20é.csv"]
    return [
        (line_no, rng.choice(file_names), line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_feed_messages(rng: Random) -> list[tuple]:
    value_pools = [
        SELLER_IDS,
        SELLER_IDS,
        MODEL_IDS,
        NAMES,
        MAKES,
        AMOUNT_STRINGS,
        COUNT_STRINGS,
        DATE_STRINGS,
    ]
    value_pools += [TIMESTAMP_STRINGS, [None, "\r\n", " two\nlines ", "word " * 4000]]
    messages = [(feed_id, *map(rng.choice, value_pools)) for feed_id in range(400)]
    return messages + messages[:25]
