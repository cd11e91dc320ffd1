from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.jobs import JOBS
from tests.support import (
    make_order_line,
    collect_sorted_rows,
    write_files,
    write_raw_tables,
)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_subcommand_with_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert (
        exc_info.value.code == 0 and JOBS[name].__doc__[:30] in capsys.readouterr().out
    )


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_exit_code_reflects_check_results(spark, tmp_path):
    assert (
        main(
            [
                "check_report",
                write_raw_tables(tmp_path, sales_2015=[make_order_line()]),
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "check_report",
                write_raw_tables(
                    tmp_path, sales_2015=[make_order_line(), make_order_line()]
                ),
            ],
            spark,
        )
        == 1
    )


def test_failed_build_returns_exit_code_1(spark, tmp_path):
    assert main(["build_silver", str(tmp_path), "--select", "dim_date"], spark) == 1


def test_csv_to_sql_end_to_end_with_named_databases(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"Co_Calendar.csv": b"CalendarDate\n2016-05-01\n"}
    )
    output_path = str(tmp_path / "result")
    commands = [
        ["ingest_directory", input_dir, "--database", "cli_bronze", "--prefix", "Co_"],
        [
            "build_silver",
            "cli_bronze",
            "--database",
            "cli_silver",
            "--select",
            "dim_date",
        ],
        [
            "sql",
            "cli_silver",
            "SELECT month_name FROM dim_date",
            "--output",
            output_path,
        ],
    ]
    assert [main(command, spark) for command in commands] == [0, 0, 0]
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("May",)]


def test_options_are_parsed_to_job_parameter_types(spark, tmp_path):
    order_lines = [
        make_order_line(product_key=n, unit_price=n * 1.0) for n in (1, 2, 3)
    ]
    source = write_raw_tables(tmp_path / "raw", sales_2015=order_lines)
    output_path = str(tmp_path / "result")
    options = ["--by", "product_key", "--where", '{"customer_key": 1}', "--k", "2"]
    assert main(["top_totals", source, *options, "--output", output_path], spark) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "product_key") == [
        (2,),
        (3,),
    ]
    assert main(["stream_fact_append", source, "--max-files", "1"], spark) == 0
