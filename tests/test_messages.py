"""Tests for strict JSON parsing, using synthetic payloads that are mostly invalid by design."""

import json
import random
from datetime import datetime

from pyspark.sql.types import StructType, TimestampNTZType

from tieout.operators.messages import parse_records

RECORD_SCHEMA = (
    StructType().add("name", "string").add("n", "long").add("at", TimestampNTZType())
)

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    '"text"',
    '[{"items":[]}]',
    '{"items":[]',
    '{"items":[],}',
    "{'items':[]}",
    '{"items":[]} x',
    '{"items":[]}]',
    '{"items":[]},1]',
    '{"items":[]},{"items":[]}',
    '{"items":[]}{"items":[]}',
    '{"items":[{"n":NaN}]}',
    '{"items":[{"n":01}]}',
    '{"items":[],"other":"\\x"}',
    '{"items":[],"other":[1 2]}',
    '{"items":[{"name":"line\nbreak"}]}',
]
NO_RECORDS_PAYLOADS = [
    "{}",
    '{"Items":[]}',
    '{"items":null}',
    '{"items":"[]"}',
    '{"items":{}}',
    '{"items":""}',
    '{"items":[""]}',
    '{"items":[{},null]}',
    '{"items":[{},1]}',
    '{"items":["{}"]}',
    '{"items":[[{}]]}',
    '{"inner":{"items":[]}}',
    '{"items":{"items":[]}}',
    '{"items":[1,{"items":[]}]}',
    '{"items":[1,2,[]]}',
    '{"items":[1,"items",[{}]]}',
    '{"items":[[[]],[]]}',
]
BAD_FIELDS = [
    '"n":"1"',
    '"n":""',
    '"n":1.0',
    '"n":1e2',
    '"n":true',
    '"n":[1]',
    '"n":{"a":1,"a":2}',
    '"at":[{"a":1,"a":2}],"n":1',
    '"n":9223372036854775808',
    '"at":1740816300',
    '"at":"2025-03-01"',
    '"at":"2025-03-01 08:05:00"',
    '"at":"2025-03-01T08:05:00Z"',
    '"at":"2025-03-01T08:05:00."',
    '"at":"2025-03-01T08:05:00.1234567"',
    '"at":"2025-03-01T08:05:00\\n"',
    '"at":"2025-02-29T08:05:00"',
    '"at":"2025-03-01T24:00:00"',
    '"at":"2025-03-01T23:59:60"',
]
ACCEPTED_PAYLOADS = {
    '{"mark":[1],"x":1,"x":2,"items":[{"n":1,"n":2,"name":7}]}': [("7", 2, None)],
    ' {\n"other" : {"x":1e999}, "items" : [ ] } ': [],
    '{"items":[{},{"n":null,"at":null,"N":"x"}]}': [(None, None, None)] * 2,
    '{"items":[{"at":"2025-03-09T02:30:00.000001","n":-9223372036854775808,"name":" \\u00e9"}]}': [
        (" é", -(2**63), datetime(2025, 3, 9, 2, 30, 0, 1))
    ],
}


def test_parse_records_assigns_first_matching_status(frame):
    expected = {
        **{payload: ("malformed", None) for payload in MALFORMED_PAYLOADS},
        **{payload: ("no_records", None) for payload in NO_RECORDS_PAYLOADS},
        **{
            '{"items":[{},{' + field + "}]}": ("bad_field", None)
            for field in BAD_FIELDS
        },
        **{
            payload: ("accepted", records)
            for payload, records in ACCEPTED_PAYLOADS.items()
        },
    }
    df = frame("payload string", *[(payload,) for payload in expected]).repartition(2)
    parsed = parse_records(df, "payload", "items", RECORD_SCHEMA).collect()
    assert {row.payload: (row.status, row.records) for row in parsed} == expected


def random_value(rng: random.Random, depth: int):
    type_selector = rng.random()
    if depth and type_selector < 0.35:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if depth and type_selector < 0.8:
        names = rng.sample(["items", "name", "n", "other"], rng.randrange(3))
        return {name: random_value(rng, depth - 1) for name in names}
    return rng.choice([None, True, 1, -(2**63), 2**63, 1.0, "", "1", "items", "]}"])


def reference_status(payload: str) -> str:
    try:
        document = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    items = document.get("items")
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return "no_records"
    numbers = [item["n"] for item in items if item.get("n") is not None]
    all_int64 = all(
        type(number) is int and -(2**63) <= number < 2**63 for number in numbers
    )
    return "accepted" if all_int64 else "bad_field"


def test_fuzzed_payload_statuses_match_python_parser(frame):
    rng, payloads = random.Random(1), set()
    for _ in range(3000):
        items = [random_value(rng, 3) for _ in range(rng.randrange(3))]
        text = json.dumps(
            {"items": items} if rng.random() < 0.6 else random_value(rng, 4)
        )
        index = rng.randrange(len(text))
        payloads |= {
            text,
            text[:index] + rng.choice(["", "]", "}", ","]) + text[index + 1 :],
        }
    df = frame("payload string", *[(payload,) for payload in payloads])
    parsed = parse_records(df, "payload", "items", RECORD_SCHEMA).collect()
    assert [
        row[:2] for row in parsed if row.status != reference_status(row.payload)
    ] == []
