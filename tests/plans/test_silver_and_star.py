"""Tests for silver and the star schema, using synthetic dirty rows and hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import at, to_multiset, make_df, raw_sale, make_sale
from tillhouse.plans.bronze import merge_backlog
from tillhouse.plans.silver import build_silver, rebuild_silver, refresh_silver
from tillhouse.plans.star import FACT, PRODUCT, Star, extend_dimension
from tillhouse.quality.integrity import check_referential_integrity
from tillhouse.quality.raw import rejected_rows
from tillhouse.sales import (
    CHANGE_SCHEMA,
    ID,
    RAW_SCHEMA,
    TYPED_SCHEMA,
    classification_columns,
)
from tillhouse.sources.schemas import SchemaMismatch

NEW_YEAR = date(2024, 1, 1)
KEYS = (ID, "customer_key", "product_key", "date_key")
DIRTY_ROWS = [
    (1, "03-04-2023", " male ", "30", "Adult", "beauty", "1", "99", "99"),
    (1, "4/3/2023", "MALE", "30", "ADULT", "BEAUTY", "1", "99", "99"),
    (2, "3/4/2023", "Female", "26", "Young", "Beauty", "10", "100", "1000"),
    (3, "12/31/2023", "Female", "26", "Young", "Clothing", "2", "499.99", "999.98"),
    (4, "1/5/2024", None, "40", "Adult", "Clothing", "1", "500", None),
    (5, "31-02-2023", "Male", "30", "Adult", None, "1", "25", "-25"),
    (6, "3/4/2023", "Male", "0", "Adult", "Beauty", "1", "25", "25"),
    (7, "3/4/2023", "Male", "abc", "Adult", "Beauty", "1", "25", "25"),
    (8, "3/4/2023", "Male", "30", "Adult", "Beauty", None, "25", "25"),
    (9, "3/4/2023", "Male", "30", "Adult", "Beauty", "1", "0.99", "0.99"),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, [(*row, at(1), "shop.csv") for row in DIRTY_ROWS], RAW_SCHEMA)


@pytest.fixture
def star(spark, tmp_path):
    return Star(spark, str(tmp_path / "gold"))


def make_category_sales(spark, categories: dict):
    rows = [
        make_sale(key, product_category=category)
        for key, category in categories.items()
    ]
    return make_df(spark, rows, TYPED_SCHEMA).withColumns(classification_columns())


def test_dirty_rows_are_normalized_deduplicated_or_dropped(raw):
    columns = (
        ID,
        "sale_date",
        "gender",
        "total_amount",
        *classification_columns(),
        "days_since_purchase",
    )
    assert to_multiset(build_silver(raw, NEW_YEAR), *columns) == Counter(
        [
            (1, date(2023, 4, 3), "MALE", 99, "LOW", "REGULAR_PURCHASE", 273),
            (2, date(2023, 3, 4), "FEMALE", 1000, "MEDIUM", "BULK_PURCHASE", 303),
            (3, date(2023, 12, 31), "FEMALE", 999, "MEDIUM", "REGULAR_PURCHASE", 1),
            (4, date(2024, 1, 5), None, 0, "HIGH", "REGULAR_PURCHASE", -4),
            (5, None, "MALE", -25, "LOW", "REGULAR_PURCHASE", None),
        ]
    )


def test_dropped_rows_are_reported_with_rejection_reasons(raw):
    assert dict(rejected_rows(raw).select(ID, "reasons").collect()) == {
        6: ["age:not_positive"],
        7: ["age:unreadable"],
        8: ["quantity:missing"],
        9: ["price_per_unit:not_positive"],
    }


def test_incremental_silver_refresh_matches_full_rebuild(spark, new_table, raw):
    bronze = new_table("bronze")
    silver = new_table("silver")
    bronze.create(raw)
    rebuild_silver(silver, bronze.read(), NEW_YEAR)
    voided = [raw_sale(key, day=3, quantity="0") for key in (2, 7, 20)]
    valid = [raw_sale(key, day=2) for key in (1, 2, 6, 21)]
    changes = make_df(spark, voided + valid, CHANGE_SCHEMA)

    actions = dict(
        refresh_silver(silver, changes, NEW_YEAR).select(ID, "action").collect()
    )
    assert actions == {1: "update", 2: "delete", 6: "insert", 21: "insert"}
    merge_backlog(bronze, changes)
    assert to_multiset(silver.read()) == to_multiset(
        build_silver(bronze.read(), NEW_YEAR)
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_dimension_members_with_nulls_sort_first_and_require_null_safe_join(
    raw, star, null_safe
):
    tables = star.rebuild(build_silver(raw, NEW_YEAR), null_safe=null_safe).read()
    null_member_key = 1 if null_safe else None
    expected = [
        (1, 3, 2, 3),
        (2, 2, 3, 2),
        (3, 2, 5, 4),
        (4, null_member_key, 4, 5),
        (5, 3, null_member_key, null_member_key),
    ]
    assert to_multiset(tables[FACT], *KEYS) == Counter(expected)
    assert [df.count() for df in tables.values()] == [3, 5, 5, 5]


def test_extend_dimension_preserves_surrogate_keys(spark, new_table):
    table = new_table()
    extend_dimension(table, PRODUCT, make_category_sales(spark, {1: "TOYS", 2: None}))
    for _ in range(2):
        dimension_df = extend_dimension(
            table, PRODUCT, make_category_sales(spark, {1: "RUGS", 2: "", 3: None})
        )
        actual = to_multiset(dimension_df, "product_key", "product_category")
        assert actual == Counter(enumerate([None, "TOYS", "", "RUGS"], start=1))


def test_refresh_replaces_stale_facts_and_preserves_surrogate_keys(spark, star):
    star.rebuild(
        make_category_sales(spark, {1: "TOYS", 2: "TOYS", 3: "TOYS", None: "TOYS"}),
        null_safe=True,
    )
    stale_ids_df = make_df(spark, [(2,), (2,), (3,), (4,), (None,)], f"{ID} bigint")
    star.refresh(
        stale_ids_df, make_category_sales(spark, {2: "BOOKS", 4: None, None: "TOYS"})
    )
    assert to_multiset(star.fact.read(), ID, "product_key") == Counter(
        [(1, 1), (2, 3), (4, 2), (None, 1)]
    )


def test_keys_stay_consistent_when_rebuild_fails_on_fact_write(spark, star):
    star.rebuild(make_category_sales(spark, {1: "TOYS"}))
    failing_expr = F.raise_error("The fact is lost").cast("bigint")
    with pytest.raises(PySparkException):
        star.rebuild(
            make_category_sales(spark, {1: "BOOKS"})
            .repartition(2)
            .withColumn(ID, failing_expr)
        )
    assert to_multiset(star.dimensions[PRODUCT].read(), "product_category") == {
        ("BOOKS",): 1
    }
    assert to_multiset(star.described_facts(), ID, "product_category") == {
        (1, "TOYS"): 1
    }

    new_sales_df = make_category_sales(spark, {2: "RUGS"})
    denormalized_df = star.refresh(new_sales_df, new_sales_df).described_facts()
    assert to_multiset(denormalized_df, ID, "product_category") == Counter(
        [(1, "TOYS"), (2, "RUGS")]
    )


def test_facts_with_missing_dimension_member_count_as_orphans(spark, star):
    tables = star.rebuild(
        make_category_sales(spark, {1: "TOYS", 2: "TOYS", 3: "BOOKS", 4: None})
    ).read()
    tables["dim_product"] = tables["dim_product"].filter(
        "NOT product_category <=> 'TOYS'"
    )
    assert ("product", 2, 1, 1, 2, 1, 25) in to_multiset(
        check_referential_integrity(tables)
    )


def test_rebuild_overwrites_all_tables_but_rejects_schema_changes(spark, star):
    star.rebuild(make_category_sales(spark, {1: "TOYS"})).rebuild(
        make_category_sales(spark, {2: "RUGS"})
    )
    with pytest.raises(SchemaMismatch, match="age is string, not int"):
        star.rebuild(
            make_category_sales(spark, {3: "PENS"}).withColumn("age", F.lit("young"))
        )
    assert to_multiset(
        star.described_facts(), ID, "product_key", "product_category"
    ) == {(2, 1, "RUGS"): 1}
