"""Generate a small synthetic test dataset with deliberately corrupted text.

Values are sampled from small pools so that ties, duplicates, overlaps and nulls are common.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import HEADER, make_arrow_table
from tillhouse.queries import dataset

IDS = [None, None, 0, 0, -3, 63, 64, 65_534, 65_537, 2**63 - 1, -(2**63), *range(1, 30)]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "x",
        "31-02-2023",
        "2023-04-09",
        "9-4-2021",
        "4/9/21",
        " 4/9/2021",
        "2/29/2024",
    ),
    *("2/29/2023", "13/1/2023", "01-01-0000", "1/1/1500", "4/9/2021\n", "٠٤/9/2021"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-3.9",
        ".5",
        "-.5",
        "3.",
        " 7 ",
        "+8",
        "\t7",
        "1e3",
        "NaN",
        ".",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "0.99999999999999999999",
        "1,000",
        "٣",
        "007",
        "7\n",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(year, 1, 2, 23, tzinfo=UTC) for year in (1, 1969, 9999)
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    " toys ",
    "Toys\t",
    "\xa0toys",
    "straße",
    "Éclair",
    "😀",
    "￮",
    "a,b",
]
HEADERS = {
    "plain.csv": HEADER,
    "sub/é + 100%.csv": " , ".join(HEADER.upper().split(",")),
    "_quoted[1].csv": '"' + HEADER.replace(",", '","') + '","Note, if any",Note,Note',
    "moved.csv": "Till,Date,Transaction/Id,Gender,Age,Age/Group,Product Category,Quantity,"
    "Price per Unit,total_amount",
    "short.csv": "Transaction ID,Date,Age  Group",
    "twice.csv": HEADER + ",AGE",
    "blank.csv": "  ",
    "headless.csv": None,
}


def write_dataset(folder: Path, tables: dict[str, list]) -> str:
    """Write each dataset table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in dataset.SCHEMAS.items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, dataset.table_path(str(folder), name))
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    bronze_rows = [
        (*_random_raw_sale(rng), *_random_audit_fields(rng, month=rng.choice([5, 12])))
        for _ in range(40)
    ]
    changes = [_random_change(rng) for _ in range(300)]
    sales = [_random_typed_sale(rng, rng.choice(IDS)) for _ in range(60)]
    sales += [
        _random_typed_sale(rng, transaction_id)
        for transaction_id in range(65_400, 65_600)
    ]
    versions = [_random_version(rng, sale) for sale in rng.choices(sales, k=200)]
    versions += [
        _random_version(rng, _random_typed_sale(rng, sale[0]))
        for sale in rng.choices(sales, k=200)
    ]
    versions += [
        _random_version(rng, _random_typed_sale(rng, transaction_id))
        for transaction_id in range(100, 110)
    ]
    return {
        dataset.INITIAL_LINES: _random_csv_lines(rng, "first"),
        dataset.INCREMENT_LINES: _random_csv_lines(rng, "later"),
        dataset.BRONZE: bronze_rows + bronze_rows[:5],
        dataset.CHANGES: changes + changes[:30],
        dataset.SNAPSHOT: list(dict.fromkeys(sales)),
        dataset.HISTORY: versions + versions[:30],
    }


def _random_value(rng: random.Random, common_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.12 else common_values)


def _random_raw_sale(rng: random.Random) -> tuple:
    return (
        rng.choice(IDS),
        _random_value(rng, ["03-04-2023", "4/3/2023"], EDGE_CASE_DATES),
        _random_value(rng, ["man"], EDGE_CASE_LABELS),
        _random_value(rng, ["30"], EDGE_CASE_NUMBERS),
        _random_value(rng, ["adult"], EDGE_CASE_LABELS),
        _random_value(rng, ["toys", "TOYS", "books", None], EDGE_CASE_LABELS),
        _random_value(rng, ["2"], EDGE_CASE_NUMBERS),
        _random_value(rng, ["499.99", "499", "499", "500"], EDGE_CASE_NUMBERS),
        _random_value(rng, ["1000"], EDGE_CASE_NUMBERS),
    )


def _random_audit_fields(rng: random.Random, month: int) -> tuple:
    ingested_at = datetime(
        2023, month, rng.choice([1, 8, 31]), rng.choice([0, 23]), tzinfo=UTC
    )
    return ingested_at, rng.choice(["a.csv", "b.csv"])


def _random_change(rng: random.Random) -> tuple:
    ingested_at, source_file = _random_audit_fields(rng, month=rng.choice([7, 8]))
    threshold = timedelta(hours=336)
    epsilon = timedelta(microseconds=1)
    delay = rng.choice(
        [
            None,
            -epsilon,
            0 * epsilon,
            threshold / 7,
            threshold,
            threshold + epsilon,
            threshold * 4,
        ]
    )
    exported_at = _random_value(
        rng, [None if delay is None else ingested_at - delay], EDGE_CASE_TIMESTAMPS
    )
    return *_random_raw_sale(rng), ingested_at, source_file, exported_at


def _random_typed_sale(rng: random.Random, transaction_id: int | None) -> tuple:
    edge_case_dates = [
        None,
        date(1999, 12, 31),
        date(2022, 10, 5),
        date(2023, 12, 31),
        date(2024, 2, 29),
    ]
    return (
        transaction_id,
        _random_value(rng, [date(2023, 9, 30), date(2023, 10, 1)], edge_case_dates),
        _random_value(rng, ["MAN"], EDGE_CASE_LABELS),
        _random_value(rng, [30], [1, 999]),
        _random_value(rng, ["ADULT"], EDGE_CASE_LABELS),
        _random_value(rng, ["TOYS", "TOYS", None], EDGE_CASE_LABELS),
        _random_value(rng, [2], [0, 3, 2**31 - 1]),
        _random_value(rng, [100], [99, 499, 500, -(2**31), 2**31 - 1]),
        _random_value(rng, [1000], [0, 200, 201, 999, -(2**31), 2**31 - 1]),
        *_random_audit_fields(rng, month=10),
    )


def _random_version(rng: random.Random, sale: tuple) -> tuple:
    dates = [
        date(2023, 8, 31),
        date(2023, 9, 30),
        date(2023, 10, 30),
        date(2023, 10, 31),
    ]
    end_date = rng.choice([None, None, None, date(2024, 1, 5), *dates])
    return (
        *sale,
        rng.choice(dates),
        end_date,
        _random_value(rng, [end_date is None], [True, False]),
    )


def _random_csv_lines(rng: random.Random, folder: str) -> list[tuple]:
    rows = []
    for filename, header in HEADERS.items():
        lines = [header, *(_random_data_line(rng, header or HEADER) for _ in range(30))]
        numbered_lines = enumerate(lines, start=1)
        rows += [
            (f"{folder}/{filename}", line_no, line)
            for line_no, line in numbered_lines
            if line is not None
        ]
    return rng.sample(rows, len(rows))


def _random_data_line(rng: random.Random, header: str) -> str:
    transaction_id, *fields = _random_raw_sale(rng)
    raw_id = _random_value(
        rng,
        [str(transaction_id), str(rng.randrange(200))],
        ["", "007", " 7 ", "7.0", "9" * 20],
    )
    cells = [(cell or "").replace("\n", "") for cell in (raw_id, *fields)]
    if header.startswith("Till"):
        cells = ["4", cells[1], cells[0], *cells[2:]]
    line = ",".join(
        f'"{cell}"' if "," in cell or rng.random() < 0.2 else cell for cell in cells
    )
    malformed_lines = [
        "",
        "   ",
        header,
        "5,4/3/2023",
        f"{line},more",
        '6,"never, closed',
        '8,"a ""b"""',
    ]
    return _random_value(rng, [line], malformed_lines)
