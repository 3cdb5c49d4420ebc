"""Build small shop datasets. All emails, password hashes and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartpulse import schemas

START = datetime(2025, 1, 6, tzinfo=timezone.utc)
ADD, BUY, VIEW = "add_to_cart", "purchase", "view"

_TABLE_SCHEMAS = {
    "tracking_log": schemas.EVENTS,
    "tracking_messages": schemas.MESSAGES,
    "track_requests": schemas.TRACK_REQUESTS,
    "products": schemas.PRODUCTS,
    "shop_users": schemas.SHOP_USERS,
    "product_feed": schemas.PRODUCT_FEED,
    "user_feed": schemas.USER_FEED,
    "signup_feed": schemas.USER_FEED,
    "login_attempts": schemas.LOGIN_ATTEMPTS,
    "privacy_requests": schemas.PRIVACY_REQUESTS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (a Monday, 00:00 UTC)."""
    return START + timedelta(seconds=seconds, **kwargs)


def product(product_id: int, name: str | None = None, price: int = 10) -> tuple:
    """Build a product catalog row."""
    return (product_id, name or f"Product {product_id}", None, price, None)


def message(event_time: datetime | None, product_id, email, action=ADD) -> bytes:
    """Build a well-formed tracking message as JSON bytes."""
    epoch_seconds = None if event_time is None else int(event_time.timestamp())
    fields = {
        "action": action,
        "productId": product_id,
        "email": email,
        "timestamp": epoch_seconds,
    }
    return json.dumps(fields, ensure_ascii=False).encode()


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = schemas.EVENTS
) -> DataFrame:
    """Create a DataFrame from tuples, using the events schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return the rows from :func:`collect_tuples` as a multiset, ignoring row order."""
    return Counter(collect_tuples(df, *columns))


def get_io_bytes(spark: SparkSession) -> np.ndarray:
    """Return the cumulative bytes read and written by the session's Hadoop file systems."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return np.sum(
        [(stats.getBytesRead(), stats.getBytesWritten()) for stats in fs_stats], axis=0
    )


def write_shop(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a shop dataset as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_shop(data_dir: Path, seed: int = 7) -> str:
    """Write a dataset with shopper and product skew, nulls, duplicates, ties and boundary times."""
    rng = random.Random(seed)
    hot_emails = ["showroom.kiosk@velmora.example", "Showroom.Kiosk@velmora.example"]
    regular_emails = [f"shopper{n}@example.com" for n in range(30)]
    edge_case_emails = [
        None,
        None,
        "",
        " ",
        "ÉVA@example.com",
        "éva@example.com",
        "x" * 100,
        "😀" * 101,
    ]
    product_ids = [*range(2, 45), None, 0, -1, 2**63 - 1, -(2**63)]

    def random_email():
        return rng.choice(
            hot_emails if rng.random() < 0.6 else regular_emails + edge_case_emails
        )

    def random_timestamp(days: range):
        offset_seconds = rng.choice(
            [0, 0, 1, 59, 60, 1799.5, 1800, 1800.000001, 1801, 3599.999999]
        )
        return at(
            offset_seconds, days=rng.choice(days), hours=rng.choice([0, 1, 2, 6, 23])
        )

    def random_event(days: range):
        product_id = 1 if rng.random() < 0.6 else rng.choice(product_ids)
        action = rng.choice(
            [ADD] * 9 + [BUY, BUY, VIEW, None, "", "Purchase", 'a "b" \\ \n']
        )
        return (random_timestamp(days), product_id, random_email(), action)

    log = [random_event(range(-45, 9)) for _ in range(9000)]
    log += [
        (event_time, *random_event(range(1))[1:])
        for event_time in [None, at(days=-20095, seconds=-0.5)] * 20
    ]
    log += rng.sample(log, 300) + [
        (None, None, None, None),
        (None, 3, "undated@example.com", ADD),
    ]

    sent_events = [random_event(range(7, 12)) for _ in range(6000)]
    delays = [0, 0, 0, 0.5, 900, 3600, -3600, 3600.000001, -3601, 100_000]
    records = [
        (row[0] + timedelta(seconds=rng.choice(delays)), message(*row))
        for row in sent_events
    ]
    invalid_payloads = [
        None,
        b"",
        b"{}",
        b"[]",
        b"\xff\xfe",
        b'{"productId":"2","email":7}',
        b'{"email":"a',
    ]
    invalid_payloads += [
        message(at(days=5000), 2, regular_emails[0]),
        message(None, 3, "undated@example.com"),
    ]
    records += [
        (random_timestamp(range(7, 12)), payload) for payload in invalid_payloads * 3
    ]
    rng.shuffle(records)

    product_names = [
        "Red Silk Dress",
        "red  red Coat",
        "Écru Silk",
        "écru",
        " ",
        "Blue Coat!",
    ]
    prices = [
        None,
        "",
        "5",
        "5.",
        ".5",
        "+1.005",
        "-1.005",
        " 7 ",
        "\t7",
        "7\n",
        "1e3",
        "NaN",
        ".",
    ]
    prices += ["10.00", "99999999.994", "99999999.995", "-100000000", "9" * 50, "٣"]

    def random_text(max_length: int):
        return rng.choice(
            [None, "", "a", "a", "a", "😀" * max_length, "a" * (max_length + 1)]
        )

    attempts = [
        (n, random_timestamp(range(-46, 10)), random_email()) for n in range(400)
    ]
    request_types = ["erase", "export", "Erase", None]
    return write_shop(
        data_dir,
        tracking_log=log,
        tracking_messages=[
            (3 * offset, *record) for offset, record in enumerate(records)
        ],
        track_requests=rng.choices(sent_events, k=3000)
        + [random_event(range(12, 13)) for _ in range(100)],
        products=[
            product(n, rng.choice(product_names), n % 7 * 5 - 5)
            for n in [*range(40), 90, 91]
        ],
        shop_users=[
            (email, "hash")
            for email in hot_emails
            + regular_emails[5:]
            + edge_case_emails[4:6]
            + ["idle@a.b"]
        ],
        product_feed=[
            (
                line,
                rng.choice(product_ids),
                random_text(30),
                random_text(5000),
                rng.choice(prices),
                random_text(255),
            )
            for line in range(500)
        ],
        user_feed=[(line, random_email(), random_text(255)) for line in range(300)],
        login_attempts=attempts + attempts[:40],
        privacy_requests=[
            (n, at(), random_email(), rng.choice(request_types)) for n in range(80)
        ],
        signup_feed=[(line, random_email(), random_text(255)) for line in range(150)],
    )
