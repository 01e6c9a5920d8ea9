"""Test the command-line interface."""

import os
import subprocess
import sys
from datetime import date

import pytest

from wardtally.cli import build_parser, main
from wardtally.jobs import get_all_jobs
from wardtally.sinks.reports import get_report_table


def test_runs_report_and_saves_result(spark, small_dir, out_dir, capsys):
    options = [
        "--services",
        "surgery",
        "emergency",
        "--variant",
        "matched",
        "--show",
        "2",
    ]
    save_path = f"{out_dir}/result"
    command = [
        "all_services_report",
        "--data",
        small_dir,
        "--out",
        out_dir,
        "--save",
        save_path,
    ]
    assert main([*command, *options]) == 0
    assert "category_pct_of_total" in capsys.readouterr().out
    report_table = get_report_table(spark, out_dir)
    assert report_table.parts() == {"surgery", "emergency"}
    assert (
        spark.read.parquet(save_path).count()
        == report_table.read().filter("variant = 'matched'").count()
    )


@pytest.mark.usefixtures("spark")
def test_invalid_argument_prints_error_and_exits_nonzero(small_dir, out_dir, capsys):
    assert (
        main(
            ["category_report", "--data", small_dir, "--out", out_dir, "--service", "x"]
        )
        == 1
    )
    assert "Unknown service 'x'" in capsys.readouterr().err


def test_infers_option_types_from_job_signature():
    options = build_parser().parse_args(
        ["delivery_gaps", "--first-month", "2023-02-01"]
    )
    assert (options.first_month, options.last_month) == (
        date(2023, 2, 1),
        date(2024, 12, 1),
    )


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_spark_submit_conf_overrides_defaults():
    script = """if True:
        from wardtally.session import build_session
        settings = build_session("local[1]").conf
        assert settings.get("spark.sql.adaptive.enabled") == "false"
        assert settings.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    """
    submit_args = "--conf spark.sql.adaptive.enabled=false --conf spark.ui.enabled=false pyspark-shell"
    python_path = os.pathsep.join(sys.path)
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args, "PYTHONPATH": python_path}
    subprocess.run([sys.executable, "-c", script], env=env, check=True, timeout=300)
