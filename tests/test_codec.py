"""Test decoding and encoding of tracking messages. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

from pyspark.sql.functions import unix_seconds

from cartpulse.operators.codec import decode_messages, encode_messages
from cartpulse.operators.events import EVENT_COLUMNS
from tests.shops import ADD, at, collect_multiset, make_df, collect_tuples

CORRUPT_ROW = (None, None, None, None, True)

# Each case pairs a payload with its expected (epoch seconds, product ID, email, action, is_corrupt).
CASES = [
    (
        b'{"action":"view","productId":4,"email":"Ab ","timestamp":9}',
        (9, 4, "ab ", "view", False),
    ),
    (b' {\n "timestamp" : -1,\t"productId": -5 }\n', (-1, -5, None, None, False)),
    (b"{}", (None, None, None, None, False)),
    (b'{"productId":null,"timestamp":null}', (None, None, None, None, False)),
    (b'{"ProductID":4,"timestamp":9}', (9, None, None, None, False)),
    (b'{"context":{"productId":1},"productId":2}', (None, 2, None, None, False)),
    (b'{"productId":1,"productId":2}', (None, 2, None, None, False)),
    (b'{"unreadable":"x","productId":2}', (None, 2, None, None, False)),
    (b'{"action":"a}b","productId":2}', (None, 2, None, "a}b", False)),
    (b'{"email":7,"action":true}', (None, None, "7", "true", False)),
    (b'{"email":1.10,"action" : 1e2}', (None, None, "1.10", "1e2", False)),
    (
        b'{"action":12345678901234567890.5}',
        (None, None, None, "12345678901234567890.5", False),
    ),
    (b'{"email":-0,"x":{"action":3.0},"action":"2"}', (None, None, "-0", "2", False)),
    (
        b'{"productId":"2","email":"a","x":1,"x":2,"timestamp":9}',
        (9, None, "a", None, True),
    ),
    (b'{"action":{"a":[1]}}', (None, None, None, '{"a":[1]}', False)),
    ('{"email":"ÉVA\\u00c9"}'.encode(), (None, None, "évaé", None, False)),
    (b'{"productId":9223372036854775807}', (None, 2**63 - 1, None, None, False)),
    (b'{"timestamp":2147483648}', (2**31, None, None, None, False)),
    (b'{"timestamp":253402300799}', (253402300799, None, None, None, False)),
    (b'{"timestamp":253402300800}', (None, None, None, None, False)),
    (b'{"timestamp":-30610224000}', (-30610224000, None, None, None, False)),
    (b'{"timestamp":-30610224001}', (None, None, None, None, False)),
    (b'{"timestamp":9223372036854775807}', (None, None, None, None, False)),
    (b'{"productId":9223372036854775808,"timestamp":9}', (9, None, None, None, True)),
    (b'{"productId":"2","email":"a","timestamp":9}', (9, None, "a", None, True)),
    (b'{"productId":2.0,"timestamp":9}', (9, None, None, None, True)),
    (b'{"productId":[1,{"timestamp":3}],"timestamp":9}', (9, None, None, None, True)),
    (
        b'{"timestamp":"2025-01-13T10:40:26Z","productId":2}',
        (None, 2, None, None, True),
    ),
    (None, CORRUPT_ROW),
    (b"", CORRUPT_ROW),
    (b"  ", CORRUPT_ROW),
    (b"null", CORRUPT_ROW),
    (b"7", CORRUPT_ROW),
    (b"not json", CORRUPT_ROW),
    (b'[{"productId":2}]', CORRUPT_ROW),
    (b'{"productId":2,"email":"a', CORRUPT_ROW),
    (b'{"productId":2,', CORRUPT_ROW),
    (b'{"productId":2,}', CORRUPT_ROW),
    (b"{'productId':2}", CORRUPT_ROW),
    (b'{"productId":2,"timestamp":NaN}', CORRUPT_ROW),
    (b'{"productId":2,"email":"\xff"}', CORRUPT_ROW),
    (b'{"productId":2,"email":"a\\q,"timestamp":3}', CORRUPT_ROW),
    (b'{"productId":2,"email":"a\n}"}', CORRUPT_ROW),
    (b'{"productId":2,"email":["a\n"]}', CORRUPT_ROW),
    (b'{"productId":2} trailing', CORRUPT_ROW),
    (b'{"productId":2}{"productId":3}', CORRUPT_ROW),
    (b'{"productId":2},{"productId":3}', CORRUPT_ROW),
    (b'{"productId":2}]', CORRUPT_ROW),
]


def test_decodes_valid_and_malformed_payloads(spark):
    messages_df = make_df(spark, [(payload,) for payload, _ in CASES], "value binary")
    decoded_df = decode_messages(messages_df).withColumn(
        "event_time", unix_seconds("event_time")
    )
    assert {row[0]: row[1:] for row in collect_tuples(decoded_df)} == dict(CASES)


def reference_decode(payload: bytes) -> tuple:
    """Return ``(product_id, is_corrupt)`` using the standard library's strict JSON parser."""
    try:
        fields = json.loads(payload.decode())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (None, True)
    raw_values = [fields.get("productId"), fields.get("timestamp")]
    int64_values = [
        n if type(n) is int and -(2**63) <= n < 2**63 else None for n in raw_values
    ]
    return (int64_values[0], int64_values != raw_values)


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    rng, payloads = random.Random(2), set()
    for _ in range(20_000):
        payload = bytearray(
            b'{"action":"a","productId":47,"email":"b","x":[{}],"timestamp":9}'
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload) + 1)
            random_bytes = rng.choices(
                b"{}[]\",:' \n\\/0.-e\x00\xff", k=rng.randint(0, 2)
            )
            payload[start : start + rng.randint(0, 2)] = random_bytes
        payloads.add(bytes(payload))
    decoded_df = decode_messages(make_df(spark, zip(payloads), "value binary"))
    rows = collect_tuples(decoded_df, "value", "product_id", "is_corrupt")
    assert [row for row in rows if row[1:] != reference_decode(row[0])] == []


def test_filters_do_not_reparse_json(spark, small_shop):
    decoded_df = decode_messages(
        spark.read.parquet(f"{small_shop}/tracking_messages.parquet")
    )
    filtered_df = decoded_df.where(
        "email is not null and product_id > 0 and event_time < broker_time"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_encoding_is_compact_ordered_and_keeps_nulls(spark):
    events = [(at(0.9), 47, None, ADD), (at(), None, 'É "😀"\\\n\x01/', None)]
    expected = [
        {
            "action": action,
            "productId": product_id,
            "email": email,
            "timestamp": int(at().timestamp()),
        }
        for _, product_id, email, action in events
    ]
    assert collect_tuples(encode_messages(make_df(spark, events))) == [
        (json.dumps(fields, ensure_ascii=False, separators=(",", ":")),)
        for fields in expected
    ]


def test_pre_epoch_timestamps_are_floored(spark):
    event_time = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    ((value,),) = collect_tuples(
        encode_messages(make_df(spark, [(event_time, 1, None, ADD)]))
    )
    assert json.loads(value)["timestamp"] == -1


def test_missing_event_time_column_defaults_to_current_time(spark):
    ((value,),) = collect_tuples(
        encode_messages(make_df(spark, [(None, 1, None, ADD)]).drop("event_time"))
    )
    assert (
        abs(json.loads(value)["timestamp"] - datetime.now(timezone.utc).timestamp())
        < 600
    )


def test_encode_decode_round_trip(spark):
    events_df = make_df(
        spark,
        [
            (at(5), -(2**63), "é\t\"'}", "\\"),
            (None, None, None, None),
            (at(), 1, "", ""),
        ]
        * 2,
    )
    assert collect_multiset(
        decode_messages(encode_messages(events_df)), *EVENT_COLUMNS
    ) == collect_multiset(events_df)
