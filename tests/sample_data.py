"""Builders for small test input tables. All names, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pigeonhole.functions.mail import ADDRESS_FIELDS
from pigeonhole.plans.mail import DEFAULT_BARCODE, MAILPIECES, PAYLOAD_SCHEMAS
from pigeonhole.sources.datasets import SCHEMAS

START = datetime(2025, 3, 1)
EPOCH = datetime(1970, 1, 1)
LOG_SCHEMA = pa.schema(
    {
        "log_offset": pa.int64(),
        "appended_at": pa.timestamp("us"),
        "payload": pa.string(),
    }
)


def hours(count: float) -> datetime:
    """Return the timestamp `count` hours after `START`."""
    return START + timedelta(hours=count)


def millis(timestamp: datetime) -> int:
    """Convert a timestamp to epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def piece(mailpiece_id: int, imb: str, made: datetime = START, **changes) -> dict:
    """Build a mailpiece source row with statement date `made`."""
    return {
        "mailpiece_id": mailpiece_id,
        "cust_id": 1,
        "name": "Ada Quill",
        "address_line_1": "7 Wren Lane",
        "address_line_2": None,
        "city": "Elmford",
        "state": "QA",
        "zip_code": "01234",
        "imb": imb,
        "statement_gen_date": made,
        "print_sla_date": made + timedelta(days=2),
        "delivery_sla_date": made + timedelta(days=7),
    } | changes


def scan(
    delivery_scan_id: int, imb: str, scan_time: datetime = START, **changes
) -> dict:
    """Build a delivery scan source row."""
    return {
        "delivery_scan_id": delivery_scan_id,
        "imb": imb,
        "scan_datetime": scan_time,
        "scan_zipcode": "47310",
        "delivery_status": "IN_TRANSIT",
        "is_returned": False,
        "is_forwarded": False,
        "forwarded_address": None,
        "return_start_date": None,
        "forward_start_date": None,
    } | changes


def make_insert_request(request_id: int, row: dict) -> dict:
    """Build an insert request for a source row."""
    flags = {name: int(value) for name, value in row.items() if isinstance(value, bool)}
    return row | flags | {"request_id": request_id}


def _with_millis(row: dict) -> dict:
    return {
        name: millis(v) if isinstance(v, datetime) else v for name, v in row.items()
    }


def to_wire_row(row: dict) -> dict:
    """Convert a source row to the log wire format: epoch milliseconds and integer flags."""
    return {
        name: int(v) if isinstance(v, bool) else v
        for name, v in _with_millis(row).items()
    }


def document(parent: dict, children: list[dict] | None, stored: bool = True) -> dict:
    """Build a nested document from source rows, in storage or changelog format."""
    parent_fields = {
        name: parent[name] for name in ("imb", "mailpiece_id", "cust_id", "name")
    }
    timestamps = {name: parent[name] for name in MAILPIECES.times}
    nested_scans = children and [
        _with_millis({name: v for name, v in child.items() if name != "imb"})
        for child in children
    ]
    return {
        **parent_fields,
        "address": {name: parent[name] for name in ADDRESS_FIELDS},
        **(
            {name: ts.date() for name, ts in timestamps.items()}
            if stored
            else _with_millis(timestamps)
        ),
        "scans": nested_scans,
    }


def record(
    log_offset: int, payload: dict | str | None, appended_at: datetime = START
) -> dict:
    """Build a log record. Dict payloads are serialized to JSON; others are used unchanged."""
    serialized = (
        json.dumps(to_wire_row(payload)) if isinstance(payload, dict) else payload
    )
    return {"log_offset": log_offset, "appended_at": appended_at, "payload": serialized}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of the table or log `table_name` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = (
        LOG_SCHEMA
        if table_name in PAYLOAD_SCHEMAS
        else to_arrow_schema(SCHEMAS[table_name])
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a part file to each given table in `folder`. Other missing tables are created empty."""
    for name in (*SCHEMAS, *PAYLOAD_SCHEMAS):
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            part_number = len(list(table_dir.glob("*.parquet")))
            write_rows(
                table_dir / f"part-{part_number}.parquet", name, tables.get(name, [])
            )
    return str(folder)


# Synthetic payloads, deliberately malformed for testing.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "try again later",
    '{"imb":"cut',
    '{"imb":"x"} and more',
    '[{"imb":"x"}]',
    '{"IMB":"x"}',
    "{}",
    '{"imb":"x","statement_gen_date":"1","scan_datetime":"1"}',
    '{"imb":"x","cust_id":true,"is_returned":true}',
    '{"imb":"x","cust_id":1.5,"delivery_scan_id":1.5}',
]

_HOT_BARCODE = "0031090441700000000047310000000"
_BARCODES = [
    DEFAULT_BARCODE,
    _HOT_BARCODE,
    *(
        f"00310904417{serial:09d}{routing}"
        for serial, routing in enumerate(["", "01234"] * 14)
    ),
    *("", "12", "abc", "ABC", "abc ", "٣" * 20),
]
_STREETS = [
    "7 Wren Lane",
    " 7 WREN LANE ",
    "2 Tern Row",
    "9 Lark Way",
    "5 Owl Court",
    "",
    "  ",
]
_STATUSES = [
    *(
        "IN_TRANSIT",
        "IN_TRANSIT",
        "IN_TRANSIT",
        " in_transit",
        "RETURN_IN_TRANSIT",
        "HELD",
        "",
    ),
    *(
        "DELIVERED",
        "delivered ",
        "FORWARD_DELIVERED",
        "RETURN_DELIVERED",
        "UNDELIVERED",
    ),
]
# Cover both sides of the retention cutoff and the as-of time, plus New York's DST gap.
_STATEMENT_TIMES = [
    datetime(2024, 12, 30),
    datetime(2025, 1, 10, 23, 59, 59),
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 15),
    datetime(2025, 4, 24),
    datetime(2025, 4, 29),
]
_SCAN_HOURS = [-500_000, -1, 0, 0.5, 1, 4, 4, 24, 48, 49, 168, 169, 400, 9_000]


def _make_edge_case_pieces(rng: random.Random) -> list[dict]:
    return [
        piece(
            index * 37 - 100,
            imb,
            (
                _STATEMENT_TIMES[4]
                if imb == _HOT_BARCODE
                else rng.choice(_STATEMENT_TIMES)
            ),
            cust_id=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, -7]),
            name=rng.choice(["Ada Quill", "", 'Zoë "Z" \\ 山田\t\x1f😀']),
            address_line_1=rng.choice(_STREETS),
            address_line_2=rng.choice([None, None, "", "Apt 1"]),
            state=rng.choice(["QA", "QA", "qa", "X", ""]),
            zip_code=rng.choice(
                ["01234", "01234", "01234", "01234-5678", "98765432101", "n/a"]
            ),
        )
        for index, imb in enumerate([*_BARCODES, _BARCODES[3]])
    ]


def _make_edge_case_scans(rng: random.Random, pieces: list[dict]) -> list[dict]:
    destinations = [f"{street}, Elmford, QA, 01234" for street in _STREETS[:5]]
    destinations += ["", " ", "a,b", ",,,", "1 Elm, , Rear ,Town,QB , 5"]
    scans = []
    for index in range(450):
        parent = pieces[1] if index % 3 == 0 else rng.choice(pieces[:24] + pieces[30:])
        scan_time = parent["statement_gen_date"] + timedelta(
            hours=rng.choice(_SCAN_HOURS)
        )
        scans.append(
            scan(
                3_000_000_000 + index * 7,
                parent["imb"] + (" " if rng.random() < 0.03 else ""),
                scan_time,
                scan_zipcode=rng.choice(
                    ["47310", "473101234", "11111", "22222", "33333", "1"]
                ),
                delivery_status=rng.choice(_STATUSES[: rng.choice([7, 7, 12])]),
                is_returned=rng.random() < 0.15,
                is_forwarded=rng.random() < 0.1,
                forwarded_address=rng.choice([None] * 20 + destinations),
                return_start_date=rng.choice([None] * 5 + [scan_time]),
                forward_start_date=rng.choice([None] * 5 + [START]),
            )
        )
    return scans


def _make_edge_case_log(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Build a log with dropped and duplicated rows, null or altered fields, and malformed payloads."""
    payloads: list = list(MALFORMED_PAYLOADS)
    for row in rows:
        payloads += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
        field = rng.choice(list(row))
        variants = [
            row | {field: None},
            row | {field: rng.choice(rows)[field]},
            row | {"is_returned": 2, "trace": {"hop": [1]}},
            {
                name.upper() if name == field else name: value
                for name, value in row.items()
            },
        ]
        payloads += rng.sample(variants, rng.choice([0, 0, 1, 2]))
    rng.shuffle(payloads)
    interval = timedelta(days=55) / len(payloads)
    return [
        record(5 + 3 * index, payload, START + interval * (index + rng.randint(-9, 9)))
        for index, payload in enumerate(payloads)
    ]


def _make_edge_case_documents(
    rng: random.Random, pieces: list[dict], scans: list[dict], stored: bool
) -> list[dict]:
    overrides = [
        {"name": "B"},
        {"address": None},
        {"statement_gen_date": None},
        {"scans": [None]},
    ]
    documents = []
    for parent in pieces:
        matched = [row for row in scans if row["imb"] == parent["imb"]]
        children = rng.choice(
            [
                matched,
                matched,
                matched,
                matched[::-1],
                matched[:2],
                matched + matched[:1],
                [],
                None,
            ]
        )
        documents.append(
            document(parent, children, stored) | rng.choice([{}] * 8 + overrides)
        )
    return documents


def _make_edge_case_requests(
    rng: random.Random, rows: list[dict], faults: list[dict]
) -> list[dict]:
    requests = []
    for index, row in enumerate(rows):
        subsecond_offset = timedelta(microseconds=rng.choice([0, 499_999, 500_000]))
        timestamps = {
            name: v + subsecond_offset
            for name, v in row.items()
            if isinstance(v, datetime)
        }
        fault = rng.choice([{}] * 6 + [{rng.choice(list(row)): None}] * 2 + faults)
        requests += [
            make_insert_request(index * 2, row | timestamps | fault)
        ] * rng.choice([1, 1, 1, 3])
    return requests


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with ties, nulls, duplicates and boundary values.

    Scans are skewed: a third of them belong to one barcode.
    """
    rng = random.Random(seed)
    pieces = _make_edge_case_pieces(rng)
    scans = _make_edge_case_scans(rng, pieces)
    deleted_pieces = [
        piece(5_000 + n, f"gone-{n}", ts) for n, ts in enumerate(_STATEMENT_TIMES)
    ]
    new_pieces = [row | {"imb": f"new-{rng.randrange(20)}"} for row in pieces]
    timestamps = [None, START]
    lineitem_choices = {
        "l_linenumber": [None, 1, 2],
        "l_partkey": [None, 5],
        "l_shipdate": timestamps,
    }
    tables = {
        "mailpieces": pieces,
        "delivery_scans": scans,
        "mailpiece_log": _make_edge_case_log(rng, pieces[:31]),
        "scan_log": _make_edge_case_log(rng, [*scans[:400], scan(1, "deleted since")]),
        "document_log": _make_edge_case_log(
            rng,
            _make_edge_case_documents(
                rng, [*pieces[:1], *pieces[18:22]] * 8, scans, False
            ),
        ),
        "stored_documents": _make_edge_case_documents(
            rng, pieces[:20] + deleted_pieces, scans, True
        ),
        "mailpiece_intake": _make_edge_case_requests(
            rng, new_pieces + pieces[:5], [{"state": "QAX"}, {"name": "😀" * 100}]
        ),
        "scan_intake": _make_edge_case_requests(
            rng,
            scans[:60],
            [{"is_returned": -1}, {"imb": "?"}, {"scan_zipcode": "1" * 12}],
        ),
        "orders": [
            {"o_orderkey": n, "o_orderdate": rng.choice(timestamps)} for n in range(5)
        ],
        "lineitem": [
            {"l_orderkey": rng.choice([1, 1, 2, 3, 9])}
            | {name: rng.choice(choices) for name, choices in lineitem_choices.items()}
            for _ in range(40)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
