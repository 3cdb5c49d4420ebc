"""Abandoned cart alerts for additions with no matching purchase within the wait period."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros

from cartpulse.functions.times import DAY, HOUR, MICROS_PER_SECOND, seconds_between
from cartpulse.operators.events import filter_not_null, is_addition, is_purchase
from cartpulse.operators.joins import SkewedKey
from cartpulse.operators.timelines import aggregate_with_nearest_match
from cartpulse.registry import job
from cartpulse.sources.folders import (
    FolderTable,
    Manifest,
    PublishedFolder,
    sort_by_key_hash,
    filter_by_keys,
)
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource
from cartpulse.streaming.timeliness import TOLERANCE_SECONDS, is_timely

ALERTS_SCHEMA = "email string, product_id bigint, added_at timestamp"
PENDING_SCHEMA = (
    "email string, product_id bigint, event_time timestamp, added boolean, bought boolean, "
    "key_hash int"
)

_CART_LINE_KEY = ["email", "product_id"]
_MICROS_PER_HOUR = HOUR * MICROS_PER_SECOND


def _is_before(epoch_micros: int) -> Column:
    return col("event_time") < timestamp_micros(lit(epoch_micros))


class PendingCarts(PublishedFolder):
    """State store for cart additions and purchases at or after the watermark (``horizon``).

    Earlier events are finalized. New rows are appended, then compacted and evicted by hour. Part
    names encode their hour range, so a part is only scanned for additions once they start expiring.
    """

    def read(self, before: int | None = None) -> DataFrame:
        """Read pending rows, optionally only those earlier than ``before`` (epoch microseconds)."""
        state = self.manifest()
        names = (
            n
            for n in state.parts
            if before is None or _parse_hour_range(n)[0] <= _hour(before)
        )
        df = self._read(map(state.parts.get, names), PENDING_SCHEMA)
        if "horizon" in state.properties:
            df = df.where(~_is_before(state.properties["horizon"]))
        return df if before is None else df.where(_is_before(before))

    def advance(
        self, base: Manifest, new_df: DataFrame, watermark: int, batch: Batch
    ) -> None:
        """Advance the watermark, evict expired parts and append the unexpired new rows."""
        parts = {
            name: base.parts[name]
            for name in base.parts
            if _parse_hour_range(name)[1] >= _hour(watermark)
        }
        new_df = new_df.where(~_is_before(watermark))
        event_micros = unix_micros("event_time")
        min_micros, max_micros = new_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is not None:
            self._merge_hours(parts, _hour(max_micros))
            self._add(parts, new_df, _hour(min_micros), _hour(max_micros))
        self._publish(base, parts, batch, {"horizon": watermark})

    def _merge_hours(self, parts: dict[str, str], current_hour: int) -> None:
        names_by_hour = defaultdict(list)
        for name in parts:
            names_by_hour[_parse_hour_range(name)[1]].append(name)
        for hour, names in names_by_hour.items():
            if len(names) >= (2 if hour < current_hour - 1 else self.merge_at):
                df = self._read(map(parts.pop, names), PENDING_SCHEMA)
                self._add(parts, df, min(map(_parse_hour_range, names))[0], hour)

    def _add(
        self, parts: dict[str, str], df: DataFrame, first_hour: int, last_hour: int
    ) -> None:
        part = self._write(sort_by_key_hash(df, _CART_LINE_KEY), PENDING_SCHEMA)
        parts[f"{first_hour} {last_hour} {part}"] = part


def _hour(epoch_micros: int) -> int:
    return epoch_micros // _MICROS_PER_HOUR


def _parse_hour_range(part_name: str) -> tuple[int, int]:
    first_hour, last_hour, _ = part_name.split()
    return int(first_hour), int(last_hour)


class CartAbandonmentDetector:
    """Evaluates each cart addition once, when its wait period expires in broker time.

    Each micro-batch stores its rows and looks up purchases only for newly expired additions, each
    of which is matched to its next purchase. A stream-stream join would instead compare every
    addition with every purchase for a hot (shopper, product) key in a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait_seconds: int = DAY
    ) -> None:
        self.alerts = FolderTable(spark, f"{folder}/abandoned_carts", ALERTS_SCHEMA)
        self.pending = PendingCarts(spark, f"{folder}/pending_carts")
        self._wait_seconds = wait_seconds

    def output(self, events: DataFrame) -> Output:
        """Build the output. All events advance the watermark, but only on-time ones are tracked."""
        flagged_df = events.select(
            *_CART_LINE_KEY,
            "event_time",
            (is_timely() & is_addition()).alias("added"),
            (is_timely() & is_purchase()).alias("bought"),
            "broker_time",
        )
        return Output("abandoned_carts", flagged_df, self._advance)

    def _advance(self, df: DataFrame, batch: Batch) -> None:
        state = self.pending.manifest()
        max_broker_micros = df.agg(F.max(unix_micros("broker_time"))).first()[0]
        if state.includes(batch) or max_broker_micros is None:
            return
        # The last qualifying purchase may itself arrive up to TOLERANCE_SECONDS late.
        watermark = (
            max_broker_micros
            - (self._wait_seconds + TOLERANCE_SECONDS) * MICROS_PER_SECOND
        )
        watermark = max(watermark, state.properties.get("horizon", watermark))
        new_df = (
            filter_not_null(df, *_CART_LINE_KEY)
            .where("added OR bought")
            .drop("broker_time")
        )

        def union_new(state_df: DataFrame) -> DataFrame:
            return new_df.unionByName(state_df.drop("key_hash"))

        expired = (
            union_new(self.pending.read(before=watermark))
            .where("added")
            .where(_is_before(watermark))
        )
        expired, expired_count = materialize_with_count(expired)
        if expired_count:
            state_df = filter_by_keys(
                self.pending.read(), expired.select(*_CART_LINE_KEY).distinct()
            )
            events = self._without_bought_additions(
                expired.union(union_new(state_df).where("bought"))
            )
            abandoned = events.where("added").withColumnRenamed(
                "event_time", "added_at"
            )
            # A failure after this write is safe: the alerts table skips the replayed batch.
            self.alerts.append(materialize(abandoned), batch)
        self.pending.advance(state, new_df, watermark, batch)

    def _without_bought_additions(self, events: DataFrame) -> DataFrame:
        """Return one row per cart line and event time, clearing ``added`` if purchased in time."""
        flags = [bool_or(name).alias(name) for name in ("added", "bought")]
        is_hot = SkewedKey(events, _CART_LINE_KEY).is_hot
        matched = aggregate_with_nearest_match(
            events, _CART_LINE_KEY, flags, col("bought"), is_hot, look_ahead=True
        )
        gap_seconds = seconds_between("event_time", "nearest_time")
        is_abandoned = col("added") & (
            gap_seconds.isNull() | (gap_seconds > self._wait_seconds)
        )
        return matched.withColumn("added", is_abandoned).drop("nearest_time")


@job
def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    wait_seconds: int = DAY,
) -> DataFrame:
    """Emit an alert for each cart addition not purchased within the wait period (default 1 day)."""
    output_path = resolve_output_folder(spark, output_dir)
    detector = CartAbandonmentDetector(spark, output_path, wait_seconds)
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(detector.output(run.events()))
    return detector.alerts.read()
