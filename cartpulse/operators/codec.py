"""Converts between tracking messages and typed events. Every step supports batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    current_timestamp,
    explode,
    from_json,
    get,
    inline,
    instr,
    json_array_length,
    lit,
    regexp_extract_all,
    struct,
    timestamp_seconds,
    to_json,
    translate,
    try_parse_json,
    try_validate_utf8,
    unix_seconds,
    when,
)

from cartpulse.functions.text import normalize_email

# The fields of a tracking message, in the order in which the web server writes them.
WIRE_SCHEMA = "action string, productId bigint, email string, timestamp bigint"

# The first second of the year 1000 and the last of the year 9999: the range of a SQL DATETIME.
_EPOCH_SECONDS_RANGE = (-30_610_224_000, 253_402_300_799)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add ``payload`` by decoding ``value`` as UTF-8; null if the bytes are invalid."""
    return messages.withColumn(
        "payload", try_validate_utf8(col("value").cast("string"))
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that only whitespace follows the first JSON value in ``text``.

    Spark's parsers ignore trailing content, so the text is wrapped in an array. Trailing content
    then either breaks the array or closes it early, in which case a sentinel element is not counted.
    """
    length = json_array_length(concat(lit("["), text, lit("]")))
    length_with_sentinel = json_array_length(concat(lit("["), text, lit(",0]")))
    return (length == 1) & (length_with_sentinel == 2)


def _has_strict_tokens(text: Column) -> Column:
    """Check that the strings and numbers in the first JSON value are well formed.

    Objects are rewritten as arrays because ``try_parse_json`` rejects duplicate keys.
    """
    return try_parse_json(translate(text, "{}:", "[],")).isNotNull()


def _raw_text_field(message: Column, key: str, payload: Column) -> Column:
    """Extract a string field, preserving numeric literals that the parser would normalize."""
    value = message[key]
    literals = regexp_extract_all(payload, lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    # The key may be duplicated or appear in a nested object, so match the literal by value.
    position = array_position(
        literals.try_cast("array<double>"), value.try_cast("double")
    )
    may_be_number = value.between("-", ":")
    return coalesce(
        when(may_be_number, get(literals, (position - 1).cast("int"))), value
    )


def with_message_fields(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with the parsed message fields and an ``is_corrupt`` flag.

    A field of the wrong type becomes null and marks the message as corrupt. A payload that is not
    a JSON object is also marked as corrupt, with all fields null.
    """
    payload = col("payload")
    message = col("message")
    parsed = from_json(
        payload, f"{WIRE_SCHEMA}, unreadable string", _STRICT_JSON_OPTIONS
    )
    # The generator blocks predicate pushdown, so each message is parsed only once.
    parsed_df = payloads.withColumn("message", explode(array(parsed)))

    parsed_ok = message.isNotNull() & message["unreadable"].isNull()
    # Fast path: a typical message parses cleanly and ends at its first closing brace. Only the rest
    # are revalidated, because ``from_json`` can return partial results for malformed JSON.
    is_fast_path = parsed_ok & (instr(payload, "}") == F.length(payload))
    has_valid_prefix = parsed_ok | _has_strict_tokens(payload)
    is_object = is_fast_path | (has_valid_prefix & _is_single_json_value(payload))
    fields = struct(
        message["timestamp"].alias("epoch_seconds"),
        message["productId"].alias("product_id"),
        normalize_email(_raw_text_field(message, "email", payload)).alias("email"),
        _raw_text_field(message, "action", payload).alias("action"),
        (~parsed_ok).alias("is_corrupt"),
    )
    flattened_df = parsed_df.select("*", inline(array(when(is_object, fields))))
    return flattened_df.drop("payload", "message").fillna({"is_corrupt": True})


def with_time_from_epoch(df: DataFrame) -> DataFrame:
    """Replace ``epoch_seconds`` with ``event_time``; null outside the years 1000 to 9999."""
    seconds = col("epoch_seconds")
    event_time = timestamp_seconds(
        when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    )
    return df.withColumn("event_time", event_time).drop("epoch_seconds")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded event columns and ``is_corrupt``. Never fails on malformed messages."""
    events = with_time_from_epoch(with_message_fields(with_payload_text(messages)))
    return events.select(
        *messages.columns, "event_time", "product_id", "email", "action", "is_corrupt"
    )


def with_epoch_from_time(events: DataFrame) -> DataFrame:
    """Add ``epoch_seconds``, rounded down. Uses the current time if there is no time column."""
    event_time = (
        col("event_time") if "event_time" in events.columns else current_timestamp()
    )
    return events.withColumn("epoch_seconds", unix_seconds(event_time))


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON ``value``, including null fields, without validation."""
    message = struct(
        "action",
        col("product_id").alias("productId"),
        "email",
        col("epoch_seconds").alias("timestamp"),
    )
    value = to_json(message, {"ignoreNullFields": "false"})
    return with_epoch_from_time(events).select(value.alias("value"))
