"""Test that the CLI parses options into job arguments and runs jobs."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from cartpulse.cli import build_parser, build_job_arguments, main
from cartpulse.registry import get_all_jobs
from cartpulse.sources.topics import FolderTopic
from tests.shops import ADD, at, collect_multiset, write_shop

PARSER = build_parser()


def parse_job_arguments(command: str) -> dict:
    return build_job_arguments(PARSER.parse_args(command.split()))


def test_jobs_use_defaults_when_options_are_omitted():
    for name, job in get_all_jobs().items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        assert parse_job_arguments(f"{name} data") == {
            p.name: p.default for p in parameters
        }
        assert name in PARSER.format_help()


def test_option_types_are_inferred_from_defaults():
    parsed = parse_job_arguments(
        "decayed_popularity data --as-of 2025-02-01 --half-life-days 0.5"
    )
    assert parsed == {"as_of": date(2025, 2, 1), "half_life_days": 0.5}
    assert parse_job_arguments("publish_events data --topic out") == {
        "topic": FolderTopic("out")
    }
    with pytest.raises(SystemExit):
        parse_job_arguments("trending_products data --k many")


def test_result_is_printed_or_saved(spark, small_shop, tmp_path, capsys):
    main(["trending_products", small_shop])
    assert "event_count" in capsys.readouterr().out
    main(["trending_products", small_shop, "--k", "5", "--save", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_jobs_run_end_to_end_with_shared_data_dir(spark, tmp_path):
    # The password hash is a dummy test value.
    data_dir = write_shop(
        tmp_path / "shop",
        product_feed=[(1, 1, "Coat", None, "10"), (2, 2, "Dress", None, "20")],
        user_feed=[(1, "A@example.com", "made-up")],
        tracking_log=[(at(), 1, None, ADD)],
        track_requests=[(at(), 2, "a@example.com", ADD)] * 2
        + [(at(), 1, "no.account", ADD)],
    )
    topic = str(tmp_path / "topic")
    result_path = str(tmp_path / "top")
    main(["load_products", data_dir, "--output-dir", data_dir])
    main(["load_users", data_dir, "--output-dir", data_dir])
    main(["publish_events", data_dir, "--topic", topic])
    main(["run_tracking_job", data_dir, "--topic", topic, "--output-dir", data_dir])
    main(["trending_products", data_dir, "--save", result_path])
    assert collect_multiset(spark.read.parquet(result_path), "name", "event_count") == {
        ("Dress", 2): 1,
        ("Coat", 1): 1,
    }
