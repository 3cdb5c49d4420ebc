"""Test streaming jobs for crash recovery, independence from batch boundaries and state eviction."""

from __future__ import annotations

import inspect
import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from threading import Thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, md5

from cartpulse import schemas
from cartpulse.plans.loading import get_accounts_table, insert_new_accounts
from cartpulse.plans.messages import publish_requests
from cartpulse.registry import get_all_jobs, load_equivalent_sql
from cartpulse.sources.event_log import EventLog, RejectedEvents
from cartpulse.sources.folders import FolderTable, PublishedFolder
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from cartpulse.streaming.abandonment import (
    CartAbandonmentDetector,
    stream_abandoned_carts,
)
from cartpulse.streaming.health import stream_message_health
from cartpulse.streaming.log_care import reprocess_rejected_events
from cartpulse.streaming.runs import IncompleteRunError, Output, StreamRun, StreamSource
from cartpulse.streaming.tracking import (
    TrackingTargets,
    route_events_by_account,
    build_log_output,
    publish_popularity,
    run_tracking_job,
    track,
)
from cartpulse.streaming.visits import SESSIONS_SCHEMA, stream_sessions
from cartpulse.streaming.windows import (
    stream_hourly_popularity,
    stream_sliding_trending,
)
from tests.shops import (
    ADD,
    BUY,
    make_arrow_table,
    at,
    collect_multiset,
    get_io_bytes,
    make_df,
    message,
    product,
    collect_tuples,
    write_shop,
)
from tests.sql_comparison import assert_matches_sql

STREAMING_JOBS = [
    job
    for job in get_all_jobs().values()
    if "source" in inspect.signature(job).parameters and load_equivalent_sql(job)
]
FINAL_PAGE_FILTER = "moment = 'after'"


@pytest.fixture
def run_one_by_one(spark, tmp_path):
    """Run a job over ``(broker_time, value)`` records, one record per micro-batch."""

    def run_job(job, records):
        messages = [(offset, *record) for offset, record in enumerate(records)]
        data_dir = write_shop(
            tmp_path / "shop", tracking_messages=messages, products=[product(1)]
        )
        return job(
            spark, data_dir, str(tmp_path), StreamSource(replay_batches=len(records))
        )

    return run_job


def make_on_time_record(event_time, *fields):
    return (event_time, message(event_time, *fields))


def write_records(path, first_offset, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [(offset, *record) for offset, record in enumerate(records, first_offset)]
    pq.write_table(make_arrow_table(rows, schemas.MESSAGES), path)


def read_state_store(spark, tmp_path, query_name: str):
    return spark.read.format("statestore").load(
        str(tmp_path / "checkpoints" / query_name)
    )


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restart_after_post_write_crash_is_idempotent(
    spark, small_shop, tmp_path, monkeypatch, job
):
    original_publish = PublishedFolder._publish
    call_counter = count(1)

    def publish_then_crash(*args):
        original_publish(*args)
        if next(call_counter) == 4:
            raise RuntimeError("crash")

    monkeypatch.setattr(PublishedFolder, "_publish", publish_then_crash)
    job_args = (spark, small_shop, str(tmp_path), StreamSource(replay_batches=4))
    with pytest.raises(StreamingQueryException, match="crash"):
        job(*job_args)
    assert spark.streams.active == []
    resumed_df = job(*job_args)
    expected_sql = load_equivalent_sql(job)
    if "moment" in resumed_df.columns:
        # Compare only the final page: a resumed run's first page already includes pre-crash batches.
        resumed_df = resumed_df.where(FINAL_PAGE_FILTER)
        expected_sql = f"FROM ({expected_sql}) WHERE {FINAL_PAGE_FILTER}"
    assert_matches_sql(resumed_df, small_shop, expected_sql)

    count_before_rerun = next(call_counter)
    rerun_df = job(*job_args)
    if job.__name__ == "maintain_event_log":
        assert_matches_sql(rerun_df, small_shop, expected_sql)
    else:
        assert (
            next(call_counter) == count_before_rerun + 1
        ), "a finished job wrote again"


def test_replay_delivers_all_records_in_broker_order(spark, small_shop, tmp_path):
    shop, batches = ShopData(spark, small_shop), []
    run = StreamSource(replay_batches=5).open(shop, str(tmp_path))
    broker_times_df = run.events().select("broker_time")
    run.feed(
        Output(
            "times",
            broker_times_df,
            lambda batch_df, _: batches.append(sorted(collect_tuples(batch_df))),
        )
    )
    assert len(batches) == 5
    assert sum(batches, []) == sorted(
        collect_tuples(shop.tracking_messages, "broker_time")
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_rerun_counts_newly_archived_records(spark, tmp_path, files):
    archive_dir = tmp_path / "a shop" / "tracking_messages.parquet"
    records = [make_on_time_record(at(), 1, None)] * 10

    def run_and_get_count():
        source = StreamSource(replay_batches=1)
        return publish_popularity(
            spark, str(archive_dir.parent), str(tmp_path), source
        ).first()[-1]

    for file_index in range(files):
        write_records(archive_dir / f"{file_index}.parquet", 100 * file_index, records)
    assert run_and_get_count() == 10 * files
    write_records(archive_dir / "new.parquet", 900, records)
    write_records(
        archive_dir / "0.parquet",
        0,
        [*records, make_on_time_record(at(days=-30), 1, None)],
    )
    assert run_and_get_count() == 10 * files + 11
    state_partitions = (tmp_path / "checkpoints/counts/state/0").glob("[0-9]*")
    assert len(list(state_partitions)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_out_of_order_record_fails_run_unless_within_allowed_drift(spark, tmp_path):
    for file_index, hour in enumerate([9, 10, 0]):
        path = tmp_path / "topic" / f"{file_index}.parquet"
        write_records(path, file_index, [make_on_time_record(at(hours=hour), 1, None)])
        os.utime(path, (1000 + file_index, 1000 + file_index))
    source = StreamSource(FolderTopic(str(tmp_path / "topic"), files_per_batch=1))
    with pytest.raises(IncompleteRunError, match="drift_seconds"):
        stream_hourly_popularity(spark, "", f"{tmp_path}/strict", source)
    drift_tolerant_df = stream_hourly_popularity(
        spark, "", f"{tmp_path}/patient", source, 10 * 3600
    )
    assert collect_tuples(drift_tolerant_df, "event_count") == [(1,)] * 3


def test_interrupted_catch_up_raises_incomplete_run_error(spark, tmp_path):
    def stop_query(batch_df, batch):
        (query,) = spark.streams.active
        Thread(target=query.stop).start()
        wait_until(lambda: not query.isActive)

    for file_index in range(3):
        write_records(
            tmp_path / "topic" / f"{file_index}.parquet",
            file_index,
            [make_on_time_record(at(), 1, None)],
        )
    run = StreamRun(
        spark, FolderTopic(f"{tmp_path}/topic", 1), f"{tmp_path}/checkpoints"
    )
    with pytest.raises(IncompleteRunError, match="stopped"):
        run.feed(Output("stopped", run.events(), stop_query))


def test_logs_reprocessed_and_new_events_for_account_loaded_mid_run(spark, tmp_path):
    data_dir = write_shop(tmp_path)
    ann_record = make_on_time_record(at(), 1, "Ann")
    targets = TrackingTargets.in_folder(spark, data_dir)
    accounts = get_accounts_table(spark, data_dir)
    write_records(
        tmp_path / "topic/0.parquet",
        0,
        [ann_record, ann_record, make_on_time_record(at(), 1, "ghost")],
    )
    write_records(tmp_path / "later.parquet", 3, [ann_record])
    run = StreamRun(
        spark, FolderTopic(f"{data_dir}/topic"), f"{data_dir}/checkpoints", "0 seconds"
    )
    with run.running(
        build_log_output(run.events(), targets, ShopData(spark, data_dir))
    ) as (query,):
        query.processAllAvailable()
        feed_rows = [(1, "ANN", ""), (2, "ghost", None)]
        insert_new_accounts(make_df(spark, feed_rows, schemas.USER_FEED), accounts)
        reprocess_rejected_events(targets.rejects, accounts.read(), targets.log)
        (tmp_path / "later.parquet").rename(tmp_path / "topic/1.parquet")
        query.processAllAvailable()
    logged_events = collect_multiset(targets.log.read_marked(), "email", "readmitted")
    assert logged_events == {("ann", True): 2, ("ann", False): 1}
    assert collect_tuples(targets.rejects.read(), "email") == [("ghost",)]


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_reprocessing_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, writes
):
    log = EventLog(spark, str(tmp_path))
    rejects = RejectedEvents(spark, str(tmp_path))
    rejects.append(make_df(spark, [(at(), 1, email, ADD) for email in "aabc"]))
    original_publish = PublishedFolder._publish
    call_counter = count(1)

    def publish_then_crash(*args):
        original_publish(*args)
        if next(call_counter) == writes:
            raise RuntimeError("crash")

    monkeypatch.setattr(PublishedFolder, "_publish", publish_then_crash)
    with pytest.raises(RuntimeError, match="crash"):
        reprocess_rejected_events(
            rejects, make_df(spark, zip("a"), "email string"), log
        )
    reprocess_rejected_events(rejects, make_df(spark, zip("aAb"), "email string"), log)
    assert collect_multiset(log.read(), "email") == {("a",): 2, ("b",): 1}
    assert collect_tuples(rejects.read(), "email") == [("c",)]


def test_replayed_batch_keeps_original_routing_after_accounts_change(spark, tmp_path):
    shop = ShopData(spark, write_shop(tmp_path, shop_users=[("new", "")]))
    targets = TrackingTargets.in_folder(spark, shop.data_dir)
    rejected_event = (at(), 1, "new", ADD)
    targets.rejects.append(make_df(spark, [rejected_event]), Batch("stream"))
    batch_df = make_df(spark, [rejected_event, (at(), 2, None, ADD)])
    route_events_by_account(
        batch_df, Batch("stream"), shop, targets.log, targets.rejects
    )
    assert collect_tuples(targets.log.read(), "product_id") == [(2,)]


def test_single_message_avoids_full_scan_and_rewrite_of_pending_carts(spark, tmp_path):
    detector = CartAbandonmentDetector(spark, str(tmp_path))

    def process_batch(batch_id, event_time, shopper_count):
        fields = {
            "product_id": 1,
            "action": ADD,
            "event_time": event_time,
            "broker_time": event_time,
        }
        events_df = spark.range(0, shopper_count, numPartitions=1).select(
            md5(concat(lit(f"{batch_id}-"), "id")).alias("email"),
            *(lit(value).alias(name) for name, value in fields.items()),
        )
        output = detector.output(
            events_df.withColumn("product_id", col("product_id").cast("long"))
        )
        output.handle(output.rows, Batch("stream", batch_id))

    process_batch(0, at(), 1)
    process_batch(1, at(hours=5), 400_000)
    state_bytes = detector.pending.path.size()
    io_before = get_io_bytes(spark)
    process_batch(2, at(hours=26), 1)
    bytes_read, bytes_written = get_io_bytes(spark) - io_before
    assert bytes_read < state_bytes / 10 and bytes_written < state_bytes / 100
    assert collect_tuples(detector.alerts.read(), "added_at") == [(at(),)]
    assert len(detector.pending.manifest().parts) == 2


def test_live_job_consumes_new_records_and_exits_when_any_query_stops(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    requests_df = make_df(spark, [(at(), 1, None, ADD)] * 2, schemas.TRACK_REQUESTS)
    publish_requests(requests_df, topic)
    targets = TrackingTargets.in_folder(spark, str(tmp_path))
    run = StreamRun(spark, topic, str(tmp_path / "checkpoints"), "100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(track, run, targets)
        try:
            wait_until(lambda: collect_tuples(targets.counts.read()) == [(1, 1, 2)])
            publish_requests(requests_df, topic)
            wait_until(lambda: collect_tuples(targets.counts.read()) == [(1, 1, 4)])
        finally:
            spark.streams.active[0].stop()
        future.result(timeout=120)
    assert spark.streams.active == []
    assert topic.read(spark).select("msg_offset").distinct().count() == 4


def test_console_tap_prints_decoded_events(run_one_by_one, capsys):
    run_one_by_one(run_tracking_job, [make_on_time_record(at(), 1, "Seen@example.com")])
    assert "seen@example.com" in capsys.readouterr().out


def test_table_tap_writes_all_events(spark, small_shop, tmp_path):
    run_tracking_job(
        spark, small_shop, str(tmp_path), StreamSource(replay_batches=1), tap="table"
    )
    tap_table = FolderTable(spark, f"{tmp_path}/tapped_events", schemas.EVENTS)
    assert (
        tap_table.read().count()
        == ShopData(spark, small_shop).tracking_messages.count()
    )


def test_evicts_closed_hourly_windows_and_quarantines_late_and_future_records(
    spark, tmp_path, run_one_by_one
):
    late_message = message(at(), 1, None)
    future_message = message(at(days=900), 1, None)
    records = [
        (at(3599), message(at(7199), 1, None)),
        (at(3600), message(at(), 1, None)),
        (at(3601), late_message),
        (at(3602), future_message),
        make_on_time_record(at(hours=9), 1, None),
    ]
    hourly_counts = sorted(
        collect_tuples(run_one_by_one(stream_hourly_popularity, records))
    )
    assert hourly_counts == [(at(hours=hour), 1, 1) for hour in (0, 1, 9)]
    state_df = read_state_store(spark, tmp_path, "hourly_counts")
    assert collect_tuples(state_df, "key.window.start") == [(at(hours=9),)]
    quarantined_df = FolderTable(
        spark, str(tmp_path / "untimely"), schemas.MESSAGES
    ).read()
    assert sorted(collect_tuples(quarantined_df, "msg_offset", "value")) == [
        (2, late_message),
        (3, future_message),
    ]


def test_evicts_closed_sliding_windows_from_state(spark, tmp_path, run_one_by_one):
    records = [
        make_on_time_record(at(), 1, None),
        make_on_time_record(at(days=3), 1, None),
    ]
    assert run_one_by_one(stream_sliding_trending, records).count() == 8
    assert read_state_store(spark, tmp_path, "sliding_counts").count() == 4


def test_late_event_merges_two_sessions(spark, tmp_path, run_one_by_one):
    records = [
        make_on_time_record(at(), 1, "a"),
        make_on_time_record(at(3600), 1, "a", BUY),
        (at(5400), message(at(1800), 1, "A")),
        make_on_time_record(at(5401), 1, "a"),
        make_on_time_record(at(days=1), 1, "b"),
    ]
    closed_sessions = [
        ("a", at(), at(3600), 3, 2, 1),
        ("a", at(5401), at(5401), 1, 1, 0),
    ]
    open_session = ("b", at(days=1), at(days=1), 1, 1, 0)
    assert sorted(collect_tuples(run_one_by_one(stream_sessions, records))) == [
        *closed_sessions,
        open_session,
    ]
    assert (
        sorted(
            collect_tuples(
                FolderTable(spark, f"{tmp_path}/sessions", SESSIONS_SCHEMA).read()
            )
        )
        == closed_sessions
    )
    assert collect_tuples(
        read_state_store(spark, tmp_path, "sessions"), "key.email"
    ) == [("b",)]


def test_cart_abandonment_timeout_boundaries(spark, tmp_path, run_one_by_one):
    records = [
        make_on_time_record(at(-1), 1, "too slow"),
        make_on_time_record(at(), 1, "just in time"),
        make_on_time_record(at(5), 1, "overtaken", BUY),
        make_on_time_record(at(10), 1, "undecided"),
        (at(3605), message(at(5), 1, "overtaken")),
        make_on_time_record(at(days=1), 1, "too slow", BUY),
        (at(hours=25), message(at(days=1), 1, "just in time", BUY)),
        (at(10, hours=25), None),
    ]
    assert collect_tuples(run_one_by_one(stream_abandoned_carts, records)) == [
        ("too slow", 1, at(-1))
    ]
    pending_df = CartAbandonmentDetector(spark, str(tmp_path)).pending.read()
    recent_purchases = [("just in time", False), ("too slow", False)]
    assert sorted(collect_tuples(pending_df, "email", "added")) == [
        *recent_purchases,
        ("undecided", True),
    ]


def test_quarantines_corrupt_records_with_raw_payload(spark, tmp_path, run_one_by_one):
    # The corrupt payload is synthetic test data.
    run_one_by_one(
        stream_message_health,
        [make_on_time_record(at(), 1, None), (at(1), b"\xff\x00")],
    )
    quarantine_table = FolderTable(spark, str(tmp_path / "corrupt"), schemas.MESSAGES)
    assert collect_tuples(quarantine_table.read()) == [(1, at(1), b"\xff\x00")]


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic("broker.example:9092", "tracking", {"maxOffsetsPerTrigger": "9"})
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "tracking",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.sink_options()["topic"] == "tracking"
    kafka_df = make_df(
        spark, [(b"{}", 7, at())], "value binary, offset bigint, timestamp timestamp"
    )
    kafka_df = kafka_df.withColumns({"key": lit(None), "partition": lit(3)})
    assert collect_tuples(from_kafka_records(kafka_df)) == [(7, at(), b"{}", 3)]
