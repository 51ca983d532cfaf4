"""Tests that the CLI exposes every job with its job-specific options."""

import os
from datetime import date, timedelta

import pytest

from moodmix.cli import build_parser, main
from moodmix.jobs import JOBS
from moodmix.plans.loading import USERS
from moodmix.sources.store import Store, Table
from moodmix.streaming.weather import LIVE_BOARD
from tests.support import run_sql, collect_sorted_tuples


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    horizon_args = parse_args(
        ["forecast_horizon", "--input", "in", "--as-of", "2025-01-02", "--days", "3"]
    )
    assert (horizon_args.as_of, horizon_args.days) == (date(2025, 1, 2), 3)
    visits_args = parse_args(["stream_app_visits", "--input", "in", "--every", "1.5"])
    assert visits_args.every == timedelta(seconds=1.5)
    mood_args = parse_args(
        ["apply_mood_table", "--input", "in", "--moods", '{"Neutral": "pop"}']
    )
    assert mood_args.moods == {"Neutral": "pop"}


def test_results_are_written_to_output_dir(spark, awkward_dir, output_dir, capsys):
    path_args = ["--input", awkward_dir, "--output", output_dir]
    main(["tracks_in_market", *path_args, "--market", "LI"])
    main(["identify_users", *path_args])
    store = Store(spark, output_dir)
    expected = run_sql("SELECT track_id FROM tracks WHERE 'LI' IN markets", awkward_dir)
    assert collect_sorted_tuples(
        store.read(Table("tracks_in_market")), "track_id"
    ) == collect_sorted_tuples(expected)
    assert store.has(USERS) and "display_name" in capsys.readouterr().out


def test_paths_can_be_relative_and_contain_spaces(spark, awkward_dir, tmp_path):
    input_dir, output_dir = map(os.path.relpath, (awkward_dir, tmp_path / "live board"))
    main(["stream_live_weather", "--input", input_dir, "--output", f"{output_dir}/"])
    assert LIVE_BOARD.read(Store(spark, output_dir)).count() == 6
