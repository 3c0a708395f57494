"""Tests for reading CSV exports. The malformed lines and headers are synthetic."""

import gzip
from collections import Counter
from datetime import date

import pytest

from tests.helpers import HEADER, to_multiset, export_line, make_df, write_csv
from tillhouse.plans.silver import build_silver
from tillhouse.sales import ID, SOURCE
from tillhouse.session import temporary_settings
from tillhouse.sources.exports import first_existing_path, read_delivery
from tillhouse.sources.inferred_types import apply_file_types, file_types
from tillhouse.sources.line_archive import LINE_SCHEMA, unpack_archive


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    header = '"Note, if any",' + reverse_fields(HEADER).upper().replace(
        " ", "/"
    ).replace(",", " , ")
    write_csv(tmp_path / "a.csv", export_line(1))
    write_csv(
        tmp_path / "shop 2" / "b+é%.csv",
        "x," + reverse_fields(export_line(1)),
        header=header,
    )
    df = read_delivery(spark, str(tmp_path)).rows
    assert to_multiset(df, SOURCE) == {("a.csv",): 1, ("shop 2/b+é%.csv",): 1}
    expected = (1, "3/4/2023", "Female", "26", "Young", "Beauty", "1", "25", "25")
    assert to_multiset(df.drop(SOURCE)) == {expected: 2}


def test_malformed_lines_are_parsed_permissively(spark, tmp_path):
    expected_by_line = {
        export_line(" 007 ", product_category='" Rugs, Mats"'): (
            7,
            " Rugs, Mats",
            "25",
        ),
        export_line(8, product_category='""') + ",surplus": (8, None, "25"),
        export_line("n/a", total_amount=""): (None, "Beauty", None),
        "9,3/4/2023": (9, None, None),
        "\t": (None, None, None),
        export_line(10) + "," * 21_000: (10, "Beauty", "25"),
        export_line(11, gender='"F"') + "," * 21_000: (11, "Beauty", "25"),
        HEADER: (None, "Product Category", "Total Amount"),
    }
    path = write_csv(tmp_path / "a.csv", "", "   ", *expected_by_line)
    df = read_delivery(spark, path).rows
    assert to_multiset(df, ID, "product_category", "total_amount") == Counter(
        expected_by_line.values()
    )
    assert set(to_multiset(df, SOURCE)) == {("a.csv",)}


def test_rejected_files_are_reported_with_all_header_errors(spark, tmp_path):
    write_csv(tmp_path / "good.csv", export_line(1))
    write_csv(
        tmp_path / "short.csv",
        export_line(2),
        header=HEADER.replace("Date,Gender,", ""),
    )
    write_csv(tmp_path / "twice.csv", export_line(3), header=f"{HEADER},AGE")
    delivery = read_delivery(spark, str(tmp_path))
    assert to_multiset(delivery.rows, ID) == {(1,): 1}
    assert sorted(map(tuple, delivery.refused.collect())) == [
        ("short.csv", ["date", "gender"], [], "bad header"),
        ("twice.csv", [], ["age"], "bad header"),
    ]


def test_hidden_and_empty_files_are_reported_as_rejected(spark, tmp_path):
    for name in ("good.csv", "_shop.csv", ".staging/a.csv"):
        write_csv(tmp_path / name, export_line(1))
    for name in ("empty.csv", "_SUCCESS"):
        (tmp_path / name).touch()
    delivery = read_delivery(spark, str(tmp_path))
    assert to_multiset(delivery.rows, SOURCE) == {("good.csv",): 1}
    assert {
        row[0]: (len(row[1]), row.reason) for row in delivery.refused.collect()
    } == {
        "_shop.csv": (9, "hidden name"),
        ".staging/a.csv": (9, "hidden name"),
        "empty.csv": (9, "empty file"),
    }


def test_file_validation_reads_only_the_header(spark, tmp_path):
    compressed = gzip.compress(
        "\n".join([HEADER, *map(export_line, range(200_000))]).encode()
    )
    (tmp_path / "cut off.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert to_multiset(read_delivery(spark, str(tmp_path)).files, "accepted") == {
        (True,): 1
    }


def test_only_first_line_of_each_small_file_is_treated_as_header(spark, tmp_path):
    for sale_id in range(30):
        write_csv(tmp_path / f"{sale_id}.csv", export_line(sale_id), HEADER)
    actual = to_multiset(read_delivery(spark, str(tmp_path)).rows, ID)
    assert actual == {(None,): 30, **{(sale_id,): 1 for sale_id in range(30)}}


def test_handles_bom_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"\ufeff{HEADER}\r\n{export_line(1)}\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{export_line(2)}".encode())
    )
    df = read_delivery(spark, str(tmp_path)).rows
    assert to_multiset(df, ID, "total_amount") == {(1, "25"): 1, (2, "25"): 1}


def test_large_file_is_split_across_partitions(spark, tmp_path):
    path = write_csv(tmp_path / "large.csv", *map(export_line, range(2000)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_delivery(spark, path).rows
        assert len(to_multiset(df.selectExpr("spark_partition_id()"))) > 5
        assert to_multiset(df, ID) == Counter((sale_id,) for sale_id in range(2000))


def test_empty_folder_returns_no_rows(spark, tmp_path):
    delivery = read_delivery(spark, str(tmp_path))
    assert delivery.rows.isEmpty() and delivery.refused.isEmpty()


def test_archived_export_is_restored_from_part_files(spark, tmp_path):
    name = "_shop=1/long export.csv"
    lines = [
        (name, 1, HEADER),
        *((name, line_no, export_line(line_no)) for line_no in range(2, 50)),
    ]
    archive_df = make_df(spark, lines[::-1], LINE_SCHEMA)
    folder = unpack_archive(archive_df, str(tmp_path / "out"), lines_per_part=10)
    df = read_delivery(spark, folder).rows
    assert len(list(tmp_path.rglob("*.txt"))) == 5
    assert to_multiset(df, SOURCE, ID) == Counter(
        (name, line_no) for line_no in range(2, 50)
    )


def test_first_existing_path_skips_missing_paths(spark, tmp_path):
    missing_path = str(tmp_path / "absent")
    existing_path = str(tmp_path)
    assert first_existing_path(spark, [missing_path, existing_path]) == existing_path
    with pytest.raises(FileNotFoundError, match="absent"):
        first_existing_path(spark, [missing_path])


def test_each_file_is_cleaned_using_its_own_inferred_schema(spark, tmp_path):
    well_typed = {
        "sale_date": "2023-04-09",
        "price_per_unit": "499.99",
        "total_amount": "1e3",
    }
    edge_case_lines = export_line(2, sale_date="", total_amount="3e9"), export_line(
        3, **well_typed, age="NaN"
    )
    write_csv(tmp_path / "tidy.csv", export_line(1, **well_typed), *edge_case_lines)
    write_csv(
        tmp_path / "mixed.csv",
        export_line(4, **well_typed),
        export_line(5, total_amount="x"),
    )
    write_csv(tmp_path / "bare.csv")
    write_csv(tmp_path / "short.csv", "1,26", header=HEADER.replace("Date,Gender,", ""))
    delivery = read_delivery(spark, str(tmp_path))
    types_df = file_types(delivery)
    assert set(
        to_multiset(types_df, SOURCE, "reason", "types.sale_date", "types.total_amount")
    ) == {
        ("tidy.csv", None, "date", "double"),
        ("mixed.csv", None, "string", "string"),
        ("bare.csv", None, "string", "string"),
        ("short.csv", "bad header", None, None),
    }
    silver = build_silver(apply_file_types(delivery.rows, types_df), date(2023, 4, 10))
    assert set(
        to_multiset(silver, ID, "sale_date", "price_per_unit", "total_amount")
    ) == {
        (1, date(2023, 4, 9), 499, 1000),
        (2, None, 25, 0),
        (4, None, 499, 0),
        (5, date(2023, 3, 4), 25, 0),
    }
