"""Small test tables with frequent edge cases: nulls, ties, duplicates, malformed text and extreme amounts.

All names and corrupted strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta

DEALERS = [f"{number:03}" for number in range(36)] + ["", " 001", "é"]
PARTS = [f"P{number:02}" for number in range(44)] + ["", "p01", " P02"]
MONTHS = [
    (2022, 12),
    (2023, 1),
    (2023, 2),
    (2023, 9),
    (2023, 12),
    (2024, 1),
    (2024, 2),
    (2024, 9),
    (2024, 11),
]
REGIONS = (
    ["North"] * 8 + ["Far South"] * 3 + ["north ", "", "unknown", "Île/Est=1%", None]
)
NAMES = ["Oak", 'Ash "Jr", Inc.', " Yew\\", "Elm\r\nC\\O Fir", "Érable", "", None]
CATEGORIES = ["Brakes"] * 4 + [
    "brakes ",
    "Engine",
    "ENGINE",
    "Tire Care",
    "Winter TIRES",
    "Attires",
    "",
    " ",
    None,
]
VALUES = ["100"] * 8 + ["50", "25", "0", "0.01", "33.33", "-100", "-50", "1000", None]
UNITS = [1] * 6 + [2, 3, 7, 0, -1, -2, None]
OBJECTIVE_VALUES = [
    "100",
    "100.0",
    " 200 ",
    "160",
    "1e2",
    "250.",
    "111.1111111111111",
    "100.0000000000001",
    "0",
    "-5",
    None,
]
SCORES = ["0.45", "0.55", ".5", "0.5", " 0.9", "0.4500000000001", "0", "1", None]
RAW_CSV_LINES = [
    "001,P01,2025-01-03,10.50,2",
    '"001","P,01","2025-01-03","-0.5","-007"',
    ",,,,",
    '"",P01,"",9999999999999999.99,2147483647',
    " 001,P01 ,2024-02-29,1,1",
    '"a\nb",P01,0001-01-01,1,1',
    "dealernumber,part_number,calendardate,value,units",
    "",
    None,
    "001,P01,2025-01-03,10.50",
    "001,P01,2025-01-03,10.50,2,",
    '0"01,P01,2025-01-03,10.50,2',
    '"0""01",P01,2025-01-03,10.50,2',
    "001,P01,2025-02-29,x,y",
    "001,P01,2025-1-3,1,1",
    "001,P01,0000-01-01,1,1",
    "001,P01,2025-01-03,1.,1",
    "001,P01,2025-01-03,1.234,1",
    "001,P01,2025-01-03,12345678901234567,1",
    "001,P01,2025-01-03,١٢,1",
    "001,P01,2025-01-03,1,2147483648",
    "001,P01,2025-01-03,1,+1",
    "001,P01,2025-01-03,1,1\n",
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(all_rows)
        return all_rows

    def make_objective_row() -> tuple:
        year, month = choice(MONTHS)
        month_key = choice(
            [f"{year}{month:02}"] * 20 + [f"{year}-{month:02}", "202313", None]
        )
        tiers = [
            choice(options)
            for options in (["1", "2", None], ["3", "3.0", "1"], ["6", "4.5", None])
        ]
        return choice([*DEALERS, None]), month_key, choice(OBJECTIVE_VALUES), *tiers

    def make_penetration_row() -> tuple:
        year, month = choice(MONTHS)
        month_text = choice(
            [f"{month:02} {year}"] * 20
            + [f"{month} {year}", f" {month:02}/{year} ", None]
        )
        return (
            choice(["{}"] * 6 + [" {} ", "{}\t"]).format(choice(DEALERS)),
            month_text,
            choice(SCORES),
        )

    def make_dealer_row(dealer: str | None) -> tuple:
        return (
            dealer,
            choice(NAMES),
            choice(REGIONS),
            choice([None] * 9 + ["2023-01-28", "2024-02-10"]),
        )

    def choose_change_type() -> str | None:
        return choice(["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", "hold", None])

    catalog = [
        (
            part,
            choice(CATEGORIES),
            choice(["disc, front", "PISTON", "", None]),
            choice([*PARTS, "Q1", None, None]),
        )
        for part in PARTS[:40] + rng.choices([*PARTS[:40], "", None], k=25)
    ]
    dates = ["2023-01-01", "2023-01-28", "2023-02-10", "2023-12-11", "2024-02-01", None]
    timestamps = [
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00.000001",
        "2024-05-01 12:00:00",
    ]
    return {
        "sales_ledger": _generate_ledger_rows(rng),
        "part_catalog": add_duplicates(catalog),
        "dealer_entity": add_duplicates(
            [
                make_dealer_row(d)
                for d in DEALERS[2:] + rng.choices([*DEALERS, None], k=12)
            ]
        ),
        "dealer_objectives": add_duplicates(
            [make_objective_row() for _ in range(500)]
            + [("003", "201901", "TBD", "1,5", "", "1e15")]
        ),
        "dealer_penetration": add_duplicates(
            [make_penetration_row() for _ in range(600)]
            + [("nobody", "13 2023", "61%"), (None, "01 2023", "")]
        ),
        "sales_extract": add_duplicates(
            [
                (n, f"file{n % 7}.csv", "2025-01-05 10:00:00", line)
                for n, line in enumerate(RAW_CSV_LINES * 3)
            ]
        ),
        "entity_changes": add_duplicates(
            [
                (
                    n,
                    choice(dates),
                    choose_change_type(),
                    *make_dealer_row(choice([*DEALERS[:14], "new", None])),
                )
                for n in range(80)
            ]
        ),
        "objective_revisions": add_duplicates(
            [
                (n, choice(timestamps), choose_change_type(), *make_objective_row())
                for n in range(200)
            ]
        ),
    }


def _generate_ledger_rows(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    for _ in range(3000):
        sale_date = date(*choice(MONTHS), 1) + timedelta(
            days=choice([0, 1, 9, 10, 14, 15, 27, 28, 29, 30])
        )
        received_at = datetime(
            sale_date.year, sale_date.month, sale_date.day
        ) + timedelta(days=choice([0, 0, 1, 11, 15, 41, 100]))
        dealer = "005" if rng.random() < 1 / 3 else choice([*DEALERS, None])
        rows.append(
            (
                dealer,
                choice([*PARTS, None]),
                choice([sale_date] * 40 + [None]),
                choice(VALUES),
                choice(UNITS),
                received_at,
            )
        )
    # Add returns of month-end sales, dated around the 10th of the following month.
    for dealer, part, sale_date, value, _, received_at in rows[:800]:
        if sale_date and sale_date.day > 26 and value == "100":
            return_delay = timedelta(days=choice([4, 10, 11, 12]))
            rows.append(
                (
                    dealer,
                    part,
                    sale_date + return_delay,
                    choice(["-60", "-100", "-150"]),
                    -1,
                    received_at + return_delay,
                )
            )
    # Add extreme amounts, resent uploads, one dealer's rows copied under other dealer numbers, and exact duplicates.
    extreme_values = ("9999999999999999.99", 2147483647, datetime(2023, 1, 20))
    rows += [("007", part, date(2023, 1, 15), *extreme_values) for part in PARTS[:12]]
    rows += [
        (*row[:5], row[5] + timedelta(minutes=5))
        for row in rows
        if row[0] in DEALERS[8:11]
    ]
    rows += [
        (dealer_alias, *row[1:])
        for row in rows
        if row[0] == "011"
        for dealer_alias in ("twin", "11 ")
    ]
    rows += [row for row in rows if row[0] == "005"][:100]
    rng.shuffle(rows)
    return rows
