"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.builders import MARKETS, fill, make_referral
from tests.support import collect_sorted_rows
from tidebook import cli
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_parameters_are_parsed_as_typed_options():
    options = cli.build_parser().parse_args(
        "maker_depth_by_minute raw --symbols A B --day 2022-09-07".split()
    )
    assert (options.symbols, options.accounts, options.day) == (
        ["A", "B"],
        None,
        date(2022, 9, 7),
    )


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["merge_trade_day", "raw", "--output", "trades"])


def test_result_can_be_filtered_and_saved(spark, lake, tmp_path):
    lake.land("markets", MARKETS)
    lake.land("perp_fills", [fill(1, "2022-03-01"), fill(2, "2022-03-09 23:00")])
    output_dir = str(tmp_path / "saved")
    options = [
        "--as-of",
        "2022-03-10T08:00",
        "--where",
        "account = 'm'",
        "--save-to",
        output_dir,
    ]
    cli.main(["volume_by_account", lake.folder, *options])
    layout = Layout("saved", "account string, trades_count bigint")
    assert collect_sorted_rows(Publication(spark, output_dir, layout).read()) == [
        ("m", 1)
    ]


def test_streaming_job_runs_and_prints_output_table(lake, tmp_path, capsys):
    lake.land("referral_events", [make_referral("some-referrer", "x")])
    cli.main(
        [
            "stream_referral_edges",
            lake.folder,
            "--output",
            str(tmp_path / "out"),
            "--files-per-batch",
            "1",
        ]
    )
    assert "some-referrer" in capsys.readouterr().out
