"""End-to-end CLI tests for a single shop's first nightly loads."""

import pytest

from nightload.cli import main
from tests.support import assert_rows, make_df, manifest


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, *args: str, **paths: str) -> None:
        main(
            [
                command,
                *args,
                *(f"--{name}={tmp_path / path}" for name, path in paths.items()),
            ]
        )

    return run_command


def test_setup_extract_sync_and_report(spark, tmp_path, run):
    services_df = make_df(
        spark, "service_id STRING, timezone STRING", ("a", "America/Mexico_City")
    )
    services_df.write.parquet(str(tmp_path / "settings" / "services.parquet"))
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop" / "SALES.csv").write_text(
        "DATE,AMOUNT\n2024-01-01,1\n2024-01-19,20\n2024-01-19,20\n2024-01-22,300\n"
    )
    lookback_entry = {"table": "SALES", "filter": "date >= DATE() - 5", "comment1": "5"}
    (tmp_path / "manifest.json").write_text(manifest(lookback_entry))
    (tmp_path / "tables.json").write_text(
        '[{"name": "SALES", "date_columns": ["DATE"]}]'
    )

    run("setup", settings="settings", warehouse="dw")
    run("calendar", "--first-day=2024-01-01", "--last-day=2024-12-31", warehouse="dw")
    source_paths = {"manifest": "manifest.json", "source": "shop"}
    schema_arg = "--columns=sales=date DATE, amount INT"
    run(
        "extract",
        "--kind=csv",
        schema_arg,
        "--as-of=2024-01-22",
        **source_paths,
        landing="tonight",
    )
    id_args = "--service-id=a", "--sync-id=1"
    run(
        "submit",
        *id_args,
        "--at=2024-01-23T03:30:00",
        extract="tonight",
        landing="landing",
    )
    report_arg = "--report=business_dates=nightload.reports.sales:business_date_report"
    run("sync", report_arg, landing="landing", warehouse="dw", tables="tables.json")
    query = """SELECT service_date(service_id) today, sync_date(service_id) loaded, amount
                  FROM sales WHERE date = relative_date(service_id, 'yesterday', NULL)"""
    run("sql", f"--text={query}", warehouse="dw", output="answer")

    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert_rows(result_df, *[("2024-01-22", "2024-01-22", 20)] * 2)
    assert_rows(spark.table("business_dates"), ("a", "2024-01-22", "2024-01-22"))

    run("balance", "--table=sales", "--buckets=2", warehouse="dw", history="landing")
    repair_args = (
        "--table=sales",
        "--key=DATE",
        "--date-column=DATE",
        "--only-service=a",
    )
    run(
        "repair",
        "--kind=csv",
        schema_arg,
        *repair_args,
        source="shop",
        landing="resent",
        warehouse="dw",
    )
    run("relayout", "--table=sales", warehouse="dw", tables="tables.json")
    sales_df = spark.read.parquet(str(tmp_path / "dw" / "sales.parquet"))
    assert_rows(sales_df.select("amount"), (1,), (20,), (20,), (300,))
    run("load-run", *id_args, landing="landing", warehouse="dw", output="loaded")
    assert_rows(
        spark.read.parquet(str(tmp_path / "loaded")), ("a", 1, "already applied")
    )
    run("status", warehouse="dw", output="status")
    assert_rows(
        spark.read.parquet(str(tmp_path / "status")), ("a", 2, 1, 1, 1, 0, None)
    )


def test_csv_upserts_preserve_exact_values_across_an_empty_load(tmp_path, store, run):
    (tmp_path / "shop").mkdir()
    (tmp_path / "manifest.json").write_text(manifest({"table": "PRICES"}))
    (tmp_path / "keys.json").write_text('[{"table": "PRICES", "primaryKey": ["CODE"]}]')
    run("setup", settings="none", warehouse="warehouse")
    run("set-zone", "--service-id=a", "--zone=UTC", warehouse="warehouse")
    for sync_id, lines in enumerate(
        ["007,1\n7,1234567890123456.78\n", "", "007,2.50\n"], start=1
    ):
        (tmp_path / "shop" / "PRICES.csv").write_text(f"CODE,PRICE\n{lines}")
        source_paths = {
            "manifest": "manifest.json",
            "keys": "keys.json",
            "source": "shop",
        }
        run("extract", "--kind=csv", **source_paths, landing="tonight")
        submit_args = "--service-id=a", f"--sync-id={sync_id}", "--at=2024-01-23"
        run("submit", *submit_args, extract="tonight", landing="landing")
        run("sync", landing="landing", warehouse="warehouse")
    assert_rows(
        store.read("prices"),
        ("a", 1, "7", "1234567890123456.78"),
        ("a", 3, "007", "2.50"),
    )


def test_runs_predefined_query_by_name(spark, data_dir, capsys):
    main(["query", "--name=estimates.edit_lag_quantiles", f"--data={data_dir}"])
    assert "p99_days" in capsys.readouterr().out
