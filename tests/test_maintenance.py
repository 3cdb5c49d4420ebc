"""Test the output and idempotency of the loading, maintenance and privacy jobs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from cartpulse.operators.codec import decode_messages
from cartpulse.operators.events import EVENT_COLUMNS
from cartpulse.plans import history, loading, privacy, steps, storefront, upkeep
from cartpulse.plans.counts import IncrementalCounts, rebuild_popularity
from cartpulse.plans.messages import resend_lost_requests
from cartpulse.sources.event_log import EventLog, RejectedEvents
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.topics import FolderTopic
from tests.shops import (
    ADD,
    at,
    collect_multiset,
    make_df,
    message,
    product,
    collect_tuples,
    write_shop,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_every_product_row_is_loaded_or_rejected_with_reasons(spark, tmp_path, output):
    feed = [
        (1, 7, "x" * 31, None, "49,90"),
        (2, 7, "é" * 30, None, " 19.995 "),
        (3, 7, "Later", None, "1"),
        (4, None, None, None, "99999999.995"),
    ]
    loaded_df = loading.load_products(
        spark, write_shop(tmp_path, product_feed=feed), output
    )
    assert collect_tuples(loaded_df) == [product(7, "é" * 30, 20)]
    rejected_df = FolderTable(
        spark, f"{output}/rejected_products", loading.REJECTED_PRODUCTS_SCHEMA
    ).read()
    assert dict(collect_tuples(rejected_df, "line_id", "reasons")) == {
        1: ["name:too_long", "price:not_a_number"],
        3: ["product_id:duplicate_key"],
        4: ["product_id:null_key", "name:null", "price:out_of_range"],
    }


def test_password_hashes_are_excluded_from_all_outputs(spark, tmp_path, output):
    # The hashes are dummy test values.
    feed = [(1, "A@b.c", None), (2, "a@B.c", "made-up"), (3, "a@b.c", "made-up")]
    loaded_df = loading.load_users(spark, write_shop(tmp_path, user_feed=feed), output)
    assert collect_tuples(loaded_df) == [("a@b.c", 2)]
    files = tmp_path.glob("output/*/*/*.parquet")
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert sorted(row["line_id"] for row in written_rows) == [1, 2, 3]
    assert "made-up" not in str(written_rows)


def test_catalog_upsert_is_idempotent(spark, tmp_path, output):
    feed = [
        (1, 1, "Superseded", None, "1"),
        (2, 1, "Renamed", None, "10"),
        (3, 2, "No price"),
        (4, 3, "New", None, "1"),
    ]
    data_dir = write_shop(
        tmp_path, product_feed=feed, products=[product(1), product(2)]
    )
    first_run, second_run = (
        sorted(collect_tuples(loading.upsert_catalog(spark, data_dir, output)))
        for _ in "12"
    )
    assert [row[-1] for row in first_run] == ["updated", "unchanged", "inserted"]
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]
    rejected_df = FolderTable(
        spark, f"{output}/rejected_updates", loading.REJECTED_PRODUCTS_SCHEMA
    ).read()
    assert collect_tuples(rejected_df, "line_id", "reasons") == [(3, ["price:null"])]


def test_rebuild_overwrites_previous_counts(spark, small_shop, tmp_path, output):
    rebuild_popularity(spark, small_shop, output)
    data_dir = write_shop(tmp_path, tracking_log=[(at(), 5, None, ADD)])
    assert collect_tuples(rebuild_popularity(spark, data_dir, output)) == [(1, 5, 1)]


def test_incremental_counts_are_idempotent_across_runs_in_any_order(spark, output):
    def make_events(*product_ids):
        return make_df(spark, zip(product_ids), "product_id bigint")

    for order in ("ba", "ab"):
        counts = IncrementalCounts(spark, output)
        counts.start_from(make_events(1, 1, None))
        for name in order:
            counts.merge(
                name, make_events(1, 2) if name == "a" else make_events(None, 2)
            )
    assert collect_multiset(counts.read()) == Counter(
        [(1, 2, 1, 3), (2, 0, 2, 2), (None, 1, 1, 2)]
    )


def test_lost_requests_are_resent_once(spark, tmp_path, output):
    data_dir = write_shop(
        tmp_path,
        track_requests=[(at(0.7), 1, "A", ADD)] * 3 + [(at(), None, None, None)],
        tracking_messages=[(0, at(), message(at(), 1, "a"))],
    )
    topic = FolderTopic(output)
    assert resend_lost_requests(spark, data_dir, topic).count() == 2
    assert resend_lost_requests(spark, data_dir, topic).count() == 0
    sent_events = collect_multiset(decode_messages(topic.read(spark)), *EVENT_COLUMNS)
    assert sent_events == {(at(), 1, "a", ADD): 2, (at(), None, None, None): 1}


def test_compacted_files_are_partitioned_by_day_and_sorted_by_email(
    spark, awkward_shop, tmp_path, output
):
    upkeep.compact_event_log(spark, awkward_shop, output)
    files = list(tmp_path.glob("output/tracking_log/*/*/*.parquet"))
    assert len(files) > 50
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        (day,) = {time and time.date() for time in columns["event_time"]}
        assert day is None or file.parent.name == f"event_day={day}"
        assert columns["email"] == sorted(
            columns["email"], key=lambda e: (e is not None, e)
        )


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    rows = [(at(), 1, "a", ADD), (None, 2, None, ADD), (at(days=1), 3, "a", ADD)]
    shop = ShopData(spark, write_shop(tmp_path, tracking_log=rows))
    monday = at().date()
    table = shop.published_log
    upkeep.compact(shop, table)
    original_files = sorted(table.read_days([monday, None]).inputFiles())
    assert len(original_files) == 2

    late_rows = [(at(days=1), 4, "b", ADD), (at(days=2), 4, "b", ADD)]
    table.append(make_df(spark, late_rows), Batch("stream"))
    for _ in range(2):
        upkeep.compact(shop, table)
        assert sorted(table.read_days([monday, None]).inputFiles()) == original_files
        assert collect_multiset(shop.tracking_log) == Counter(rows + late_rows)
    assert collect_multiset(table.read_days([at(days=1).date()])) == Counter(
        [rows[2], late_rows[0]]
    )


def test_rewrite_never_silently_drops_unread_events(spark, tmp_path):
    shop = ShopData(spark, str(tmp_path))
    event_df = make_df(spark, [(at(), 1, "a", ADD)])
    event_df.write.parquet(shop.path("tracking_log"))
    stale_snapshot = shop.history_to_rewrite()
    shop.published_log.append(event_df, Batch("stream"))
    with pytest.raises(RuntimeError, match="changed since it was read"):
        shop.published_log.rewrite(stale_snapshot)

    shop.published_log.rewrite(shop.history_to_rewrite())
    assert shop.tracking_log.count() == 2
    event_df.write.parquet(shop.path("tracking_log"), mode="append")
    with pytest.raises(ValueError, match="has grown"):
        shop.history()


def test_compacted_log_lookup_uses_predicate_pushdown(spark, tmp_path, capsys):
    log = [(at(), 1, "Ann", ADD), (at(), 2, "bob", ADD)]
    data_dir = write_shop(tmp_path, tracking_log=log, products=[product(1), product(2)])
    upkeep.compact_event_log(spark, data_dir, data_dir)
    for job in (history.events_for_user, storefront.recent_products, steps.latest_k):
        result_df = job(spark, data_dir, "ANN")
        result_df.explain()
        assert "EqualTo(email,ann)" in capsys.readouterr().out
        assert collect_tuples(result_df, "product_id") == [(1,)]


def test_compaction_that_alters_rows_is_not_published(
    spark, tmp_path, output, monkeypatch
):
    shop = ShopData(spark, write_shop(tmp_path, tracking_log=[(at(), 1, "a", ADD)]))
    table = EventLog(spark, output)
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, *args, **kwargs: original_write(df.replace(1, 2), *args, **kwargs),
    )
    with pytest.raises(upkeep.CompactionError):
        upkeep.compact(shop, table)
    assert not table.exists()


def test_repeated_expiration_preserves_total_counts(spark, small_shop, output):
    initial_counts = collect_multiset(
        upkeep.expire_old_events(spark, small_shop, output)
    )
    assert (
        collect_multiset(upkeep.expire_old_events(spark, small_shop, output))
        == initial_counts
    )

    def expire_in_place(cutoff):
        return collect_multiset(upkeep.expire_old_events(spark, output, output, cutoff))

    assert expire_in_place(date(2024, 12, 1)) == initial_counts
    updated_counts = expire_in_place(date(2025, 1, 1))
    assert updated_counts != initial_counts
    assert {row[0]: row[3] for row in updated_counts} == {
        row[0]: row[3] for row in initial_counts
    }


def test_erasure_is_case_insensitive_and_report_omits_emails(spark, tmp_path, output):
    # The password hashes are dummy test values.
    data_dir = write_shop(
        tmp_path,
        tracking_log=[
            (at(), 1, email, ADD) for email in ("ÉVA", "éva", "éva ", "Bob", None)
        ],
        shop_users=[("Éva", "made-up"), ("éva", "made-up"), ("Bob", "made-up")],
        privacy_requests=[
            (1, at(), "éVa", "erase"),
            (2, at(), None, "erase"),
            (3, at(), "bob"),
        ],
    )
    for output_dir in (output, data_dir, data_dir):
        log_df = privacy.erase_user_data(spark, data_dir, output_dir)
        assert collect_multiset(log_df, "email") == {
            (None,): 3,
            ("éva ",): 1,
            ("Bob",): 1,
        }
        assert collect_tuples(ShopData(spark, output_dir).shop_users, "email") == [
            ("Bob",)
        ]
        report_df = privacy.get_erasure_reports_table(spark, output_dir).read()
        assert sorted(collect_tuples(report_df)) == [(1, at(), 2), (2, at(), 0)]


def test_jobs_do_not_read_erased_or_expired_history(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        tracking_log=[(at(), 1, "Erased", ADD), (at(days=-99), 1, "expired", ADD)],
        privacy_requests=[(1, at(), "erased", "erase")],
        products=[product(1)],
    )
    batch_df = make_df(spark, [(at(), 1, "erased", ADD), (at(), 1, "stays", ADD)])
    EventLog(spark, data_dir).append(batch_df, Batch("stream"))
    RejectedEvents(spark, data_dir).append(batch_df)
    for job in (
        privacy.erase_user_data,
        upkeep.expire_old_events,
        upkeep.compact_event_log,
    ):
        job(spark, data_dir, f"file://{data_dir}/")
    EventLog(spark, data_dir).append(batch_df, Batch("stream"))

    assert collect_tuples(history.last_interactions(spark, data_dir), "email") == [
        ("stays",)
    ]
    assert collect_tuples(history.events_for_user(spark, data_dir, "erased")) == []
    assert collect_multiset(RejectedEvents(spark, data_dir).read(), "email") == {
        (None,): 1,
        ("stays",): 1,
    }
    assert collect_tuples(
        storefront.trending_products(spark, data_dir), "event_count"
    ) == [(4,)]


def test_target_log_with_appended_events_is_not_overwritten(spark, small_shop, output):
    EventLog(spark, output).append(
        make_df(spark, [(at(), 1, None, ADD)]), Batch("stream")
    )
    with pytest.raises(ValueError, match="events of its own"):
        upkeep.compact_event_log(spark, small_shop, output)


def test_export_writes_json_rows_grouped_by_requester(spark, awkward_shop, tmp_path):
    export_df = privacy.export_user_data(spark, awkward_shop, str(tmp_path))
    files = sorted(tmp_path.glob("export/data-*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(records) == export_df.count() > 0
    for _, user_records in groupby(records, key=lambda record: record["email"]):
        sequence_numbers = [record["seq"] for record in user_records]
        assert sequence_numbers == list(range(1, len(sequence_numbers) + 1))
