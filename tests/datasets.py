"""Test input tables. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from dishlake import schemas

TABLES = {
    "food_orders": schemas.ORDERS_WITH_DROP_DATE,
    "restaurants": schemas.RESTAURANTS,
    "order_csv_lines": schemas.CSV_LINES,
    "restaurant_csv_lines": schemas.CSV_LINES,
    "order_corrections": schemas.ORDER_CORRECTIONS,
    "restaurant_changes": schemas.RESTAURANT_CHANGES,
    "order_status_events": schemas.STATUS_EVENTS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(18, 2),
}

CITIES = [
    "Pune",
    "Pune",
    "Pune",
    " pune",
    "Goa",
    "Goa",
    "São  Luz",
    "Sa\u0303o Luz",
    "",
    "  ",
    None,
]
STATUSES = ["DELIVERED"] * 8 + [
    "delivered",
    "DELIVERED ",
    "CANCELLED",
    "PLACED",
    "FAILED",
    None,
]
NAMES = [
    "Spice Hut",
    "spice  hut ",
    "Spice Hub",
    "Spic Hut",
    "Wok 😀",
    "Wok \uffee",
    "a",
    "b",
    "",
    None,
]
CUISINES = ["Curry", "Curry", " curry", "Soups, Stews", "", None]
ORDER_VALUES = [
    *map(Decimal, ["10.00", "10.00", "10.00", "0.00", "-10.00", "0.01", "123.45"]),
    None,
]
RESTAURANT_IDS = [1] * 10 + [*range(-1, 14), 2**62, None]
# Boundary values: exactly at, just below and just above the jobs' time thresholds.
OFFSET_SECONDS = [
    0,
    1e-6,
    0.9,
    120,
    120.000001,
    900,
    1799.999999,
    1800,
    1800.000001,
    1801,
    3600,
    3600.000001,
]


def make_arrow_table(schema, rows):
    """Build an Arrow table with the given schema from tuples or dicts. Missing columns are null."""
    rows = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(folder, **rows_by_table):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def make_csv_lines(lines_by_path):
    """Build (path, line number, line) archive rows from a mapping of file paths to lines."""
    return [
        (path, line_number, line)
        for path, lines in lines_by_path.items()
        for line_number, line in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed=7):
    """Generate small tables with nulls, duplicates, ties, hot keys, midnight timestamps and boundary values."""
    rng = random.Random(seed)
    return {
        "food_orders": _with_duplicates(rng, [_random_order(rng) for _ in range(900)]),
        "restaurants": _with_duplicates(
            rng, [_random_restaurant(rng) for _ in range(30)]
        ),
        "order_corrections": _with_duplicates(
            rng, [_random_correction(rng, n) for n in range(120)]
        ),
        "restaurant_changes": _with_duplicates(
            rng, [_random_change(rng, n) for n in range(90)]
        ),
        "order_status_events": _with_duplicates(
            rng, [_random_event(rng) for _ in range(700)]
        ),
        "order_csv_lines": make_csv_lines(_random_csv_files(rng, schemas.ORDERS)),
        "restaurant_csv_lines": make_csv_lines(
            _random_csv_files(rng, schemas.RESTAURANTS)
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_offset(rng):
    return timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _random_timestamp(rng, days_back=(0, 1, 1, 2, 3, 7, 8, 15, 22, 29, 36)):
    """Return a timestamp near midnight or near 02:00, the hour of New York's DST gap on 2026-03-08."""
    day = datetime(2026, 3, 9) - timedelta(days=rng.choice(days_back))
    return day + timedelta(minutes=rng.choice([-30, 105])) + _random_offset(rng)


def _random_order(rng):
    order_ts = _random_timestamp(rng)
    duration = rng.choice(
        [_random_offset(rng)] * 6 + [-_random_offset(rng), timedelta(days=2)]
    )
    return {
        "order_id": rng.choice([rng.randrange(600)] * 20 + [None]),
        "restaurant_id": rng.choice(RESTAURANT_IDS),
        "city": rng.choice(CITIES),
        "status": rng.choice(STATUSES),
        "order_ts": rng.choice([order_ts] * 20 + [None]),
        "delivered_ts": rng.choice(
            [order_ts + duration] * 20
            + [None, datetime(1969, 12, 31, 23, 59, 58, 500_000)]
        ),
        "order_value": rng.choice(ORDER_VALUES),
        "late_delivery": rng.choice(
            [1] * 5 + [0] if order_ts.hour == 2 else [0, 0, 0, 1, 2, -1, None]
        ),
        "customer_id": rng.choice([1, 1, 2, None]),
        "distance_m": rng.choice([0, -5, 800, 4_000, 2**31 - 1, None]),
        "note": rng.choice([None, "", 'ring "twice",\nplease']),
        "drop_date": min(
            order_ts.date() + timedelta(rng.choice([0, 0, 0, -1, 7])), date(2026, 3, 9)
        ),
    }


def _random_restaurant(rng):
    return {
        "restaurant_id": rng.choice([*range(1, 11), *range(20, 32), None]),
        "name": rng.choice(NAMES),
        "cuisine": rng.choice(CUISINES),
        "city": rng.choice(CITIES),
        "address": rng.choice(["1 Quay", "1  QUAY", "2 Row", "3 Lane", " ", None]),
        "licence_no": rng.choice(
            [f"L-{rng.randrange(12)}", f" l-{rng.randrange(12)}", "", None]
        ),
    }


def _random_op(rng):
    return rng.choice(["UPSERT", "UPSERT", "DELETE", "delete"])


def _random_correction(rng, correction_id):
    order = {**_random_order(rng), "order_id": rng.randrange(540, 620)}
    return {
        **order,
        "correction_id": correction_id,
        "corrected_ts": _random_timestamp(rng, [0]),
        "op": _random_op(rng),
    }


def _random_change(rng, change_id):
    return {
        "change_id": change_id,
        "changed_ts": _random_timestamp(rng, [1, 7]),
        "op": _random_op(rng),
        "restaurant_id": rng.choice([1, 1, 1, 2, 3, 4, 12, 13, 99]),
        "name": rng.choice(["Spice Hut", "Spice Hut", None]),
        "cuisine": rng.choice(["Curry", "Curry", None]),
    }


def _random_event(rng):
    order_id = rng.randrange(480, 640)
    event_ts = _random_timestamp(rng, [order_id % 3] * 9 + [0])
    delay = rng.choice(
        [_random_offset(rng)] * 8 + [-timedelta(hours=30), timedelta(days=1)]
    )
    return {
        "event_id": rng.randrange(200),
        "order_id": rng.choice([order_id] * 20 + [None]),
        "restaurant_id": rng.choice([1, None]),
        "city": rng.choice(["Pune", "Pune", None]),
        "status": rng.choice(["PLACED"] * 3 + ["ACCEPTED", "PICKED_UP"] + STATUSES[6:]),
        "event_ts": rng.choice([event_ts] * 20 + [None]),
        "received_ts": event_ts + delay,
    }


_VALID_CELLS = {
    "bigint": ["1", "1", "2", "007", "-3", "9223372036854775807"],
    "int": ["1", "0", "-0", "2147483647"],
    schemas.MONEY: ["10", "10.5", "-0.01", "9999999999999.99"],
    "timestamp_ntz": [
        "2026-03-08 02:30:00",
        "2026-03-08T03:10:00.9",
        "2024-02-29 23:59:59.999999",
    ],
    "string": ["DELIVERED"] * 9
    + ["a, b", 'say "hi"', '"', " pad ", "c:\\dir\\", "#1", "é😀", "\t"],
}
_INVALID_CELLS = {
    "bigint": [" 1", "+1", "1.0", "1e3", "two", "9223372036854775808", "١", "1\u2028"],
    "int": ["2147483648", "true", "1 ", "-"],
    schemas.MONEY: ["1.234", ".5", "5.", "1,5", "NaN", "12345678901234567"],
    "timestamp_ntz": [
        "2026-02-30 10:00:00",
        "2026-03-08",
        "2026-03-08 24:00:00",
        "2026-03-08 10:00:60",
        "2026-03-08 10:00:00Z",
        "2026-03-08 10:00:00.1234567",
        "0000-01-01 00:00:00",
        "08/03/2026 10:00",
    ],
    "string": [""],
}


def _random_csv_files(rng, schema):
    columns = list(schema)
    layouts = {
        "dt=8-3-2026/plain.csv": columns,
        "dt=8-3-2026/re ordered [é]*.csv": columns[::-1],
        "dt=9-3-2026/extra.csv": ["channel", "", *columns, columns[0]],
        "dt=9-3-2026/lacking.csv": [columns[0].upper(), *columns[1:-2]],
    }
    files = {"blank.csv": ["", "  "], "header_only.csv": [",".join(columns)]}
    files |= {
        "only_tabs.csv": ["\t", "\t"],
        "tab_first.csv": ["\t", ",".join(columns), "1,1"],
    }
    for path, layout in layouts.items():
        header = ",".join(_quote(rng, name) for name in layout)
        lines = [
            _random_csv_line(rng, [schema.get(name, "string") for name in layout])
            for _ in range(60)
        ]
        lines += [header, header, "", "   ", "\t", ",", lines[0]]
        rng.shuffle(lines)
        files[path] = [""] * rng.randrange(3) + [header] + lines
    return files


def _random_csv_line(rng, dtypes):
    cells = [
        rng.choice(_INVALID_CELLS[t] + [""] if rng.random() < 0.1 else _VALID_CELLS[t])
        for t in dtypes
    ]
    cells = rng.choice([cells] * 10 + [cells[:-2], [*cells, "surplus"]])
    return ",".join(_quote(rng, cell) for cell in cells)


def _quote(rng, cell):
    if '"' in cell or "," in cell or rng.random() < 0.1:
        return '"' + cell.replace('"', '""') + '"'
    return cell
