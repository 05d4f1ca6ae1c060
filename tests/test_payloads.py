"""Test strict payload decoding. All payloads are synthetic and many are intentionally malformed."""

from __future__ import annotations

import json
import random

import pytest

from pigeonhole.plans.mail import PAYLOAD_SCHEMAS
from pigeonhole.sources import payloads
from tests.sample_data import document, piece, record, scan, to_wire_row
from tests.support import make_df, values

DOCUMENT_PAYLOAD_SCHEMA = PAYLOAD_SCHEMAS["document_log"]
CANONICAL_ROWS = {
    "mailpiece_log": to_wire_row(piece(10, "a")),
    "scan_log": to_wire_row(scan(10, "a")),
    "document_log": document(
        piece(10, "a"), [scan(10, "a"), scan(20, "a")], stored=False
    ),
}

INVALID_PAYLOADS = {
    "no_payload": [None],
    "not_an_object": [
        "",
        " ",
        "null",
        "7",
        '"text"',
        '[{"imb":"a"}]',
        '{"imb":"a"',
        '{"imb":"a"}}',
        '{"imb":"a"}]}',
        '{"imb":"a"}],"x":[1',
        '{"imb":"a"},{}],"x":[1',
        '{"imb":"b"}],"closed":true} junk',
        '{"imb":"a"},{"imb":"b"}',
        '{"imb":"a"} {"imb":"b"}',
        '{"imb":"a",}',
        "{'imb':'a'}",
        '{"imb":"a","cust_id":01}',
        '{"imb":"a","cust_id":NaN}',
        '{"imb":"line\nbreak"}',
    ],
    "wrong_type": [
        '{"imb":"a","cust_id":"7"}',
        '{"imb":"a","cust_id":""}',
        '{"imb":"a","cust_id":7.0}',
        '{"imb":"a","cust_id":true}',
        '{"imb":"a","cust_id":[7]}',
        '{"imb":"a","cust_id":9223372036854775808}',
        '{"imb":"a","address":[]}',
        '{"imb":"a","address":""}',
        '{"imb":"a","scans":{}}',
        '{"imb":"a","scans":[7]}',
        '{"imb":"a","scans":[{},{"is_returned":1}]}',
        '{"cust_id":"7"}',
    ],
    "null_key": ["{}", '{"imb":null}', '{"IMB":"a"}', '{"address":{"imb":"a"}}'],
}


def records(spark, raw_payloads):
    rows = [record(offset, payload) for offset, payload in enumerate(raw_payloads)]
    return make_df(
        spark, "log_offset bigint, appended_at timestamp_ntz, payload string", rows
    )


def compact(row: dict) -> str:
    return json.dumps(row, separators=(",", ":"))


@pytest.mark.parametrize("reason", INVALID_PAYLOADS)
def test_invalid_record_is_rejected_with_reason(spark, reason):
    log_df = records(spark, INVALID_PAYLOADS[reason])
    reasons_by_payload = dict(
        values(
            payloads.find_rejected_records(log_df, DOCUMENT_PAYLOAD_SCHEMA, ["imb"]),
            "payload",
            "reason",
        )
    )
    assert reasons_by_payload == dict.fromkeys(INVALID_PAYLOADS[reason], reason)
    assert payloads.usable(log_df, DOCUMENT_PAYLOAD_SCHEMA, ["imb"]).isEmpty()


def test_json_formatting_and_undeclared_fields_are_ignored(spark):
    raw_payloads = [
        ' {\n"cust_id" : 7 ,\t"imb" : "\\u0061"} ',
        '{"imb":"a","cust_id":7,"CUST_ID":"x","malformed":1,"closed":false,"scans":[null]}',
    ]
    log_df = records(spark, raw_payloads)
    assert (
        values(
            payloads.usable(log_df, DOCUMENT_PAYLOAD_SCHEMA, ["imb"]), "imb", "cust_id"
        )
        == [("a", 7)] * 2
    )
    assert payloads.find_rejected_records(
        log_df, DOCUMENT_PAYLOAD_SCHEMA, ["imb"]
    ).isEmpty()


def test_string_field_reads_non_string_values_as_json_text(spark):
    log_df = records(spark, ['{"imb":12}', '{"imb":true}', '{"imb":{"a":[1]}}'])
    assert values(payloads.usable(log_df, DOCUMENT_PAYLOAD_SCHEMA), "imb") == [
        "12",
        "true",
        '{"a":[1]}',
    ]


@pytest.mark.parametrize("name", CANONICAL_ROWS)
def test_every_fuzzed_record_is_either_valid_or_rejected(spark, name):
    canonical = compact(CANONICAL_ROWS[name])
    rng = random.Random(0)
    fragments = [
        "",
        '"',
        "\\",
        "0",
        "-",
        "9" * 10,
        ".5",
        ",",
        "}",
        "]",
        "\n",
        "null",
        "é",
    ]
    raw_payloads = [
        canonical,
        f"{canonical}\n",
        canonical.replace('"imb":"a"', '"imb":null'),
    ]
    for position in range(len(canonical) + 1):
        for fragment in fragments:
            raw_payloads.append(
                canonical[:position]
                + fragment
                + canonical[position + rng.randrange(3) :]
            )
    log_df = records(spark, raw_payloads)
    schema = PAYLOAD_SCHEMAS[name]

    valid_offsets = values(payloads.usable(log_df, schema, ["imb"]), "log_offset")
    rejected_offsets = values(
        payloads.find_rejected_records(log_df, schema, ["imb"]), "log_offset"
    )
    assert sorted(valid_offsets + rejected_offsets) == list(range(len(raw_payloads)))
    assert 0 not in values(
        payloads.find_noncanonical_records(log_df, schema, ["imb"]), "log_offset"
    )

    valid_df = payloads.usable(log_df, schema, ["imb"], keep_payload=True)
    imb_pairs = values(valid_df.select("imb", payloads.peek("imb")))
    assert ("a", "a") in imb_pairs and all(
        peeked in (parsed, payloads.UNKNOWN) for parsed, peeked in imb_pairs
    )


def test_peek_returns_unknown_for_ambiguous_payloads(spark):
    raw_payloads = [
        '{"imb":"a","imb":"b"}',
        '{"address":{"imb":"a"},"imb":"b"}',
        '{"imb":"a","\\u0069mb":"b"}',
        '{"imb":"a\\"b"}',
        '{"imb" : "b"}',
        '{"imb":12}',
        None,
    ]
    assert set(values(records(spark, raw_payloads).select(payloads.peek("imb")))) == {
        (payloads.UNKNOWN,)
    }


def test_long_scan_history_is_canonical_and_fully_parsed(spark):
    scans = [scan(scan_id, "a") for scan_id in range(20_000)]
    log_df = records(spark, [compact(document(piece(1, "a"), scans, stored=False))])
    assert payloads.find_noncanonical_records(log_df, DOCUMENT_PAYLOAD_SCHEMA).isEmpty()
    assert payloads.usable(log_df, DOCUMENT_PAYLOAD_SCHEMA).selectExpr(
        "size(scans)"
    ).first()[0] == len(scans)
