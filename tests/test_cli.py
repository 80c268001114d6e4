from __future__ import annotations

from datetime import time

import pytest

from holdfast import cli
from holdfast.campaign.policy import ContactPolicy
from tests.support import assert_matches_statement, parse_ts


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_runs_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "payment_type_summary",
                "--input-dir",
                awkward_dir,
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_statement(
        spark.read.parquet(output_path), "payment_type_summary", awkward_dir
    )


def test_failure_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["payment_type_summary", "--input-dir", str(tmp_path)]) == 1
    assert "there is no table at" in capsys.readouterr().err


def test_loads_settings_from_json_file(tmp_path):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text('{"daily_cap_high": 5, "window_end": "18:30"}')
    arguments = [
        "governed_dispatch",
        "--input-dir",
        "in",
        "--run-at",
        "2026-06-01T15:00",
        "--policy",
        f"@{policy_path}",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert options.policy == ContactPolicy(daily_cap_high=5, window_end=time(18, 30))
    assert options.run_at == parse_ts("2026-06-01 15:00")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["daily_dispatch"], "required: --run-date"),
        (["coupon_issue"], "required: --secret"),
        (["contact_policy_audit", "--policy", '{"cap": 1}'], "unknown setting 'cap'"),
        (
            ["conversion_detection", "--windows", '{"low_days": -1}'],
            "cannot be negative",
        ),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--input-dir", "in"])
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.COMMANDS)
