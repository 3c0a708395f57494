"""Tests for archiving expired sales and exporting the star schema for external tools."""

from collections import Counter
from datetime import date

import pytest

from tests.helpers import to_multiset, make_df, make_sale
from tillhouse.plans.extract import (
    compute_control_totals,
    read_control_totals,
    read_extract,
    write_extract,
)
from tillhouse.plans.retention import Layer, archive_expired, dated_typed
from tillhouse.plans.star import Star
from tillhouse.sales import ID, ID_RANGE, TYPED_SCHEMA, classification_columns
from tillhouse.session import temporary_settings

OLD, CUTOFF = date(2022, 12, 31), date(2023, 1, 1)


def make_dated_sales(spark, rows):
    return make_df(
        spark, [make_sale(key, sale_date=day) for key, day in rows], TYPED_SCHEMA
    )


@pytest.mark.parametrize("written_meanwhile", [[], [(1, None)]])
def test_interrupted_archival_resumes_without_data_loss_or_duplicates(
    spark, new_table, monkeypatch, written_meanwhile
):
    retained = {
        "a": [(2, OLD), (3, None), (None, CUTOFF), (None, None)],
        "b": [(2, CUTOFF)],
    }
    expired = {"a": [(1, OLD), (1, OLD), (0, OLD), (None, OLD)], "b": [(1, None)]}
    layers = {}
    for name in retained:
        layers[name] = Layer(
            new_table(name, (ID_RANGE,)), new_table(f"old {name}"), dated_typed
        )
        layers[name].table.create(
            make_dated_sales(spark, retained[name] + expired[name])
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(layers["b"].table, "rewrite", None)
        archive_expired(layers, new_table("expired"), CUTOFF)
    if written_meanwhile:
        layers["b"].table.append(make_dated_sales(spark, written_meanwhile))
        expired["b"] += written_meanwhile
    archive_expired(layers, new_table("expired"), CUTOFF)
    for name, layer in layers.items():
        assert to_multiset(layer.table.read(), ID, "sale_date") == Counter(
            retained[name]
        )
        assert to_multiset(layer.archive.read(), ID, "sale_date") == Counter(
            expired[name]
        )


def test_archival_avoids_shuffling_sales_with_many_expired_ids(
    spark, new_table, written_plans
):
    retained = [
        (1, OLD),
        (1, CUTOFF),
        (1, None),
        (2, None),
        (3, CUTOFF),
        (3, None),
        (None, None),
    ]
    expired = [
        (0, OLD),
        (0, None),
        (None, OLD),
        *((key, OLD) for key in range(10, 10_000)),
    ]
    layer = Layer(new_table("sales", (ID_RANGE,)), new_table("old_sales"), dated_typed)
    layer.table.create(make_dated_sales(spark, retained + expired))
    written_plans.clear()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        archive_expired({"sales": layer}, new_table("expired"), CUTOFF)

    assert to_multiset(layer.table.read(), ID, "sale_date") == Counter(retained)
    assert to_multiset(layer.archive.read(), ID, "sale_date") == Counter(expired)
    sales_plans = [
        plan for path, plan in written_plans.items() if "sales/write=" in path
    ]
    assert len(sales_plans) == 2 and not any(
        "Exchange hashpartitioning" in plan for plan in sales_plans
    )


def test_extract_round_trips_special_characters(spark, tmp_path):
    labels = [
        None,
        "",
        " ",
        '""',
        '"',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "a\r",
    ]
    labels += ["\tx ", "#x", "é😀", "null", "\x00", "\ufeffx", "\n", "long " * 2000]
    rows = [make_sale(n, product_category=label) for n, label in enumerate(labels)]
    sales_df = make_df(spark, [*rows, make_sale(None, sale_date=None)], TYPED_SCHEMA)
    star = Star(spark, str(tmp_path / "star")).rebuild(
        sales_df.withColumns(classification_columns())
    )
    write_extract(star, path := str(tmp_path / "extract"))

    extract_df = read_extract(spark, path)
    columns = (ID, "sale_date", "product_category")
    assert to_multiset(extract_df, *columns) == to_multiset(sales_df, *columns)
    totals = Counter([("2023-03", len(rows), 25 * len(rows)), ("undated", 1, 25)])
    assert (
        to_multiset(read_control_totals(spark, path))
        == to_multiset(compute_control_totals(extract_df))
        == totals
    )
    (march_file,) = (tmp_path / "extract/sales/sale_month=2023-03").glob("*.csv")
    assert b',2023-03-04,FEMALE,26,YOUNG,"a""b",' in march_file.read_bytes()
