"""Tests for the command-line interface."""

import pytest

from holdfast import cli
from tests.comparison import assert_rows_equal
from tests.samples import make_scores, write_tables


def test_options_are_passed_to_job(spark, tmp_path):
    input_dir = write_tables(tmp_path, risk_scores=make_scores("m", [(0.5, 1)] * 4))
    output_path = str(tmp_path / "result")
    options = ["--campaign-budget", "0.5", "--campaign-margin", "200.5"]
    assert (
        cli.main(["profit_summary", input_dir, "--save-as", output_path, *options]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("k_at_max", "max_profit"), [(2, 30.1)]
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_logs_error_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert cli.main(["clean_customers", str(tmp_path)]) == 1
    assert "subscribers not found" in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
