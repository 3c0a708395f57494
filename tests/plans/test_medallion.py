"""End-to-end tests for the medallion pipeline, using the Python API and the CLI."""

from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from tests.helpers import HEADER, at, to_multiset, export_line, write_csv
from tillhouse.cli import main
from tillhouse.plans.medallion import (
    JobFailedError,
    Run,
    Warehouse,
    run_jobs,
    run_medallion,
)
from tillhouse.queries.catalog import QUERIES
from tillhouse.sales import ID
from tillhouse.session import run_concurrently


@pytest.fixture
def initial(tmp_path):
    return write_csv(tmp_path / "initial.csv", *map(export_line, [1, 2, 3, ""]))


@pytest.fixture
def increment(tmp_path):
    """Write an incremental export that updates sale 2, voids sale 3 and inserts sale 4."""
    lines = [
        export_line(2, quantity="3", total_amount="75"),
        export_line(3, quantity="0"),
        export_line(4, product_category="Art", sale_date="1/2/2023", age="19"),
    ]
    return write_csv(tmp_path / "increment.csv", *lines)


def collect_comparable_tables(warehouse):
    """Collect table rows, excluding surrogate keys and columns based on the processing date."""
    return [
        to_multiset(warehouse.bronze.read()),
        to_multiset(
            warehouse.silver.read().drop("processing_date", "days_since_purchase")
        ),
        to_multiset(warehouse.history.read()),
        to_multiset(
            warehouse.star.described_facts().drop(
                "customer_key", "product_key", "date_key"
            )
        ),
    ]


def test_incremental_runs_match_full_rebuilds(spark, tmp_path, initial, increment):
    def run_three_days(incremental):
        base = str(tmp_path / str(incremental))
        warehouse = run_medallion(
            spark, initial, None, base, at(1), incremental=incremental
        )
        Run(warehouse, initial, increment, at(2)).jobs()["merge"]()
        warehouse.compact()
        late_path = write_csv(
            tmp_path / f"{incremental} in" / "late.csv", *map(export_line, [5, ""])
        )
        return run_medallion(
            spark, initial, late_path, base, at(3), incremental=incremental
        )

    full, incremental = run_concurrently(
        spark, lambda: run_three_days(False), lambda: run_three_days(True)
    )
    assert collect_comparable_tables(incremental) == collect_comparable_tables(full)

    def get_first_sale_value(table, column):
        return table.read().filter(f"{ID} = 1").first()[column]

    assert [
        get_first_sale_value(w.silver, "processing_date").day
        for w in (full, incremental)
    ] == [3, 1]
    assert [
        get_first_sale_value(w.star.fact, "product_key") for w in (full, incremental)
    ] == [2, 1]


def test_incremental_run_rebuilds_after_untracked_change(
    spark, tmp_path, initial, increment
):
    base = str(tmp_path / "warehouse")
    bronze = run_medallion(spark, initial, None, base, at(1)).bronze
    bronze.overwrite(bronze.read().filter(f"{ID} > 1"))
    warehouse = run_medallion(spark, initial, increment, base, at(2), incremental=True)
    assert to_multiset(warehouse.star.fact.read(), ID, "quantity") == Counter(
        [(2, 3), (4, 1)]
    )


def test_run_retries_failed_job_and_aborts_when_retries_are_exhausted():
    flaky = Mock(side_effect=[OSError(), None])
    failing = Mock(side_effect=OSError())
    downstream = Mock()
    with pytest.raises(JobFailedError) as exc_info:
        run_jobs({"flaky": flaky, "broken": failing, "later": downstream})
    assert exc_info.value.job == "broken" and isinstance(
        exc_info.value.__cause__, OSError
    )
    assert [job.call_count for job in (flaky, failing, downstream)] == [2, 2, 0]


def test_cli_resumes_run_and_queries_warehouse(
    spark, tmp_path, initial, increment, capsys
):
    base = str(tmp_path / "warehouse")
    run_args = ["run", "--initial", initial, "--increment", increment, "--base", base]
    run_args += ["--run-time", "2024-01-01"]
    assert main([*run_args, "--jobs", "load", "merge", "silver"]) == 0
    assert list(Warehouse.at(spark, base).read()) == ["bronze", "silver"]

    assert main(run_args) == main(run_args) == 0
    warehouse = Warehouse.at(spark, base)
    tables = warehouse.bronze, warehouse.silver, warehouse.history, warehouse.star.fact
    assert [table.version() for table in tables] == [2, 1, 1, 1]

    assert main(["compact", "--base", base]) == 0
    assert (
        main(["sql", "SELECT sum(total_amount) FROM fact_sales", "--base", base]) == 0
    )
    assert "|150 " in capsys.readouterr().out
    assert main(["show", "--base", base]) == 0
    assert set(warehouse.read()) <= set(capsys.readouterr().out.splitlines())


def test_strict_run_fails_on_invalid_header_and_writes_nothing(spark, tmp_path, caplog):
    exports = tmp_path / "exports"
    base = str(tmp_path / "warehouse")
    write_csv(exports / "good.csv", export_line(1))
    write_csv(exports / "bad.csv", export_line(2), header=HEADER.replace(",Gender", ""))
    assert main(["run", "--initial", str(exports), "--base", base, "--strict"]) == 1
    assert "Refused bad.csv: missing columns ['gender']" in caplog.text
    assert "Job 'load' failed" in caplog.text
    assert Warehouse.at(spark, base).read() == {}


def test_iso_dates_are_parsed_only_when_enabled(spark, tmp_path):
    lines = export_line(1, sale_date="2023-03-04"), export_line(
        2, sale_date="04-03-2023"
    )
    exports = write_csv(tmp_path / "a.csv", *lines)
    base = str(tmp_path / "warehouse")
    silver = Warehouse.at(spark, base).silver
    run_args = ["run", "--initial", exports, "--base", base, "--jobs", "load", "silver"]
    assert main(run_args) == 0
    assert to_multiset(silver.read(), "sale_date") == {
        (date(2023, 3, 4),): 1,
        (None,): 1,
    }
    assert main([*run_args, "--iso-dates"]) == 0
    assert to_multiset(silver.read(), "sale_date") == {(date(2023, 3, 4),): 2}


def test_type_inference_parses_iso_dates_only_in_all_iso_files(spark, tmp_path):
    exports = tmp_path / "exports"
    base = str(tmp_path / "warehouse")
    iso_date = "2023-05-06"
    write_csv(exports / "iso.csv", export_line(1, sale_date=iso_date))
    write_csv(exports / "mixed.csv", export_line(2, sale_date=iso_date), export_line(3))
    run_args = [
        "run",
        "--initial",
        str(exports),
        "--base",
        base,
        "--jobs",
        "load",
        "silver",
    ]
    assert main([*run_args, "--infer-types"]) == 0
    warehouse = Warehouse.at(spark, base)
    dates = dict(warehouse.silver.read().select(ID, "sale_date").collect())
    assert dates == {1: date(2023, 5, 6), 2: None, 3: date(2023, 3, 4)}
    assert to_multiset(warehouse.file_types.read(), "types.sale_date") == {
        ("date",): 1,
        ("string",): 1,
    }


def test_run_aborts_when_initial_export_is_fully_rejected(spark, tmp_path, increment):
    initial = write_csv(tmp_path / "a.csv", export_line(1), header="Transaction ID")
    with pytest.raises(JobFailedError, match="load"):
        run_medallion(
            spark, initial, increment, str(tmp_path / "warehouse"), at(1), retries=0
        )
    assert Warehouse.at(spark, str(tmp_path / "warehouse")).read() == {}


def test_cli_lists_and_runs_named_queries(spark, tmp_path, small_data, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "price_band_mix", "--data", small_data]) == 0
    assert "bulk_share" in capsys.readouterr().out
    output = str(tmp_path / "mix")
    assert (
        main(["query", "price_band_mix", "--data", small_data, "--output", output]) == 0
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        QUERIES["price_band_mix"](spark, small_data)
    )
