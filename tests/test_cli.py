"""Tests for the command-line interface."""

import pytest

from tallyard import cli
from tests.building import payment, record
from tests.comparing import collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_options_override_nested_settings_and_result_is_saved(
    spark, data, out, tmp_path
):
    data.land("shop_log", [record("payments", 1, payment(amount=20.0))])
    save_path = str(tmp_path / "saved")
    cli.main(
        [
            "shop",
            "fraud-alert-stream",
            data.path,
            "--out-dir",
            out,
            "--very-large",
            "19.5",
            "--save",
            save_path,
        ]
    )
    assert collect_rows(spark.read.parquet(save_path), "severity") == [("MEDIUM",)]


def test_report_prints_all_rows_when_limit_is_none(data, capsys):
    data.land("payment_events", [payment(n, amount=1e6) for n in range(5)])
    cli.main(["shop", "recent-alerts", data.path, "--count", "none"])
    assert capsys.readouterr().out.count("alert-p1") == 5


@pytest.mark.parametrize("domain", cli.DOMAINS)
def test_help_lists_every_command(domain, capsys):
    with pytest.raises(SystemExit):
        cli.main([domain, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_commands(domain))
