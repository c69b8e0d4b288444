"""Edge-case datasets sampled from small value pools, so that ties, nulls and extreme values often coincide.

All values, including the corrupted cells, are synthetic.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.sources.datasets import DATASET_TYPES
from tests.builders import VALID_CELLS, make_arrow_table

# The last two sort differently by code point than by UTF-16 code unit.
FILES = ("B.csv", "a (2).csv", "a.csv", "b+%20.csv", "\uff5e.csv", "\U0001f4e6.csv")
TIMESTAMPS = tuple(
    datetime(*parts, tzinfo=UTC)
    for parts in (
        (2024, 3, 12, 23, 59, 59, 999999),
        (2024, 3, 13),
        (2024, 4, 20, 12),
        (1969, 12, 31, 23, 59, 59, 500),
    )
)

TYPED_VALUE_POOLS = {
    "order_date": (
        "2022-12-31",
        "2023-01-01",
        "2023-03-31",
        "2024-02-29",
        "2024-03-05",
        "2024-03-15",
        "2024-04-14",
    ),
    "ship_date": (None, "2022-12-31", "2024-03-05", "2024-03-20", "2024-04-14"),
    "region": ("East", "West", "west", ""),
    "state": (None, "NY", "ny", ""),
    "city": (None, "Albany", "Albany ", "\uff5e", "x" * 100),
    "category": ("Furniture", "Technology"),
    "sub_category": (None, "Lamps", 'say "hi"\n\\'),
    "product_name": (
        "Stool",
        "stool",
        "Stool ",
        "Lamp",
        "Desk",
        "\uff5e",
        "\U0001f4e6",
        "Rug",
        "Mat",
        "Pen",
        "Cup",
    ),
    "quantity": ("1", "1", "2", "3", "2147483647"),
    "unit_price": ("0.00", "0.01", "10.00", "10.00", "30.00", "30.01", "99999999.99"),
    "discount": ("0.00", "0.10", "0.11", "0.30", "1.00"),
    "revenue": ("0.00", "0.00", "10.00", "-10.00", "10.01", "80.00", "9999999999.99"),
    "cost": ("0.00", "0.01", "-0.05", "10.00", "9999999999.99"),
    "profit": ("0.00", "0.01", "10.00", "-10.00", "-9999999999.99"),
    "customer_id": (
        None,
        None,
        "",
        "c1",
        "\uff5e",
        "\U0001f4e6",
        *(f"C{i}" for i in range(30)),
    ),
    "customer_name": (None, "Ada", *(f"Buyer {i}" for i in range(400))),
    "segment": (None, "Consumer", "Corporate", ""),
}

GENERIC_CELLS = (
    None,
    "",
    " ",
    "NA",
    " NA ",
    "nan",
    "\u3000nan\t",
    "#N/A N/A",
    "\u200b",
    "x" * 21,
    "\U0001f4e6" * 50,
    "y" * 256,
)
DATE_CELLS = (
    "2024-02-29",
    "2023-02-29",
    "2024-3-5",
    "20240305",
    "3/5/2024",
    "03/05/2024",
    "13/1/2024",
    "2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "12/31/9999",
    "2024-03-05T23:59:59",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00",
    "2024-03-05T10:00:00Z",
    "2024-03-05 junk",
    "\xa02024-03-05\n",
    "\u0662024-03-05",
    "1/1/0000",
    "00000101",
)
NUMBER_CELLS = (
    "0",
    "-0",
    "-0.004",
    "0.125",
    "1.015",
    "2.9",
    "-2.9",
    "5.",
    ".5",
    ".",
    "+3",
    "007",
    "1e2",
    "1E-2",
    "1e",
    "1e400",
    "inf",
    "-Infinity",
    "+INF",
    "NAN",
    "1d",
    "2f",
    "0x10",
    "1,000",
    "1_000",
    "$5",
    "15%",
    " 4\u2003",
    "\u0664",
    "2147483647",
    "2147483648",
    "9223372036854775807",
    "-9223372036854775808",
    "1" * 30,
    "99999999.99",
    "99999999.995",
    "9999999999.99",
    "9999999999.996",
)
LABEL_CELLS = ("west", " West\x1f", "North", "Home Office", "Office Supplies", "it's")
ABSENT_COLUMN_CASES = (
    [],
    ["cost"],
    ["segment", "revenue", "profit"],
    ["order_id"],
    ["discount", "ship_date"],
    [],
)


def _random_order(rng: random.Random, order_id: str) -> dict:
    return {
        "order_id": order_id,
        **{name: rng.choice(pool) for name, pool in TYPED_VALUE_POOLS.items()},
    }


def _random_cell(rng: random.Random, column: str, num_ids: int) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(GENERIC_CELLS)
    if column == "order_id":
        return rng.choice(("K{}", " K{}\xa0", "k{}")).format(rng.randrange(num_ids))
    if rng.random() > 0.15:
        return VALID_CELLS[column]
    data_type = DATASET_TYPES["stored_orders"][column]
    return rng.choice(
        {"date": DATE_CELLS, "string": LABEL_CELLS}.get(data_type, NUMBER_CELLS)
    )


def _make_corrupted_copy(stored: list[dict]) -> list[dict]:
    """Copy the rows, randomly dropping or duplicating them, changing the order ID, or nulling or resampling a value."""
    rng, corrupted = random.Random(0), []
    for row in stored:
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
            column = rng.choice(list(row))
            mutations = (
                {},
                {},
                {column: None},
                {column: rng.choice(stored)[column]},
                {"order_id": "UNKNOWN"},
            )
            corrupted.append({**row, **rng.choice(mutations), "row_no": len(corrupted)})
    return corrupted


def generate_datasets(rows: int, seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every dataset. ``rows`` is the row count of the orders table."""
    rng = random.Random(seed)
    batch_keys = sorted(
        {
            (rng.randrange(len(FILES)), rng.randrange(rows * 3 // 4, rows * 5 // 4))
            for _ in range(rows)
        }
    )
    staged = [
        {
            **_random_order(rng, f"K{order_num}"),
            "source_file": FILES[file_idx],
            "staged_at": TIMESTAMPS[file_idx % len(TIMESTAMPS)],
        }
        for file_idx, order_num in batch_keys
    ]
    for row in staged[::2]:
        row.update(revenue="10.00", profit="0.00", ship_date=None)
    stored = [
        {
            **_random_order(rng, f"K{i}"),
            "id": 3 * i - 5,
            "created_at": rng.choice(TIMESTAMPS),
        }
        for i in range(rows)
    ]
    return {
        "stored_orders": stored,
        "restored_orders": _make_corrupted_copy(stored),
        "phone_orders": stored,
        "staged_orders": rng.sample(staged + staged[::5], len(staged + staged[::5])),
        "order_feed": [
            {
                "source_file": FILES[i % len(FILES)],
                "row_num": 5 * rows - i + 1,
                "received_at": TIMESTAMPS[i % len(FILES) % len(TIMESTAMPS)],
                "absent_columns": ABSENT_COLUMN_CASES[i % len(FILES)],
                **{
                    column: _random_cell(rng, column, 2 * rows)
                    for column in ORDER_COLUMNS
                },
            }
            for i in range(5 * rows)
        ],
        "product_catalog": [
            {
                "id": 7 * i,
                "product_name": name,
                "category": "Toys",
                "base_cost": cost,
                "created_at": TIMESTAMPS[0],
            }
            for i, (name, cost) in enumerate(
                (("Stool", "5.00"), ("Lamp", "99999999.99"), ("Kite", "0.00"))[:rows]
            )
        ],
        "sales_regions": [
            {"id": i, "region_name": name, "country": "Nowhere"}
            for i, name in enumerate(("west", "East", "South ")[:rows])
        ],
        "etl_runs": [
            {
                "id": rows - i,
                "run_at": rng.choice(TIMESTAMPS),
                "source_file": rng.choice((None, *FILES[:3], "A.csv")),
                "rows_loaded": rng.randrange(100),
                "rows_rejected": rng.randrange(10),
                "status": rng.choice(("success", "error", "error", "Success")),
            }
            for i in range(rows // 20)
        ],
    }


def write_datasets(data_dir: Path, rows: int) -> str:
    """Write the output of ``generate_datasets`` to ``data_dir`` as Parquet files."""
    for name, records in generate_datasets(rows).items():
        pq.write_table(
            make_arrow_table(DATASET_TYPES[name], records), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
