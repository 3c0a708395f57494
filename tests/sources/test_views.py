"""Tests for SQL queries over named tables and for table previews."""

from tests.helpers import to_multiset, make_df, raw_sale, make_sale
from tillhouse.queries.dataset import BRONZE, SNAPSHOT
from tillhouse.queries.storage import table_preview
from tillhouse.sources import views


def test_sql_resolves_tables_by_name(spark):
    query = """
        WITH large AS (SELECT * FROM sales WHERE id > 2)
        SELECT sum(id) FROM large JOIN shops USING (id)
    """
    assert to_multiset(
        views.sql(spark, query, sales=spark.range(9), shops=spark.range(5))
    ) == {(7,): 1}


def test_ordered_preview_returns_first_rows_and_schema(spark):
    df = make_df(
        spark, [(3, "c"), (1, "a"), (None, None), (2, "b")], "id int, label string"
    )
    rows = views.preview(df.repartition(3), order_by=["id"]).collect()
    assert [(row.row_no, row.label) for row in rows] == [(1, None), (2, "a"), (3, "b")]
    assert (rows[0].column_names, rows[0].column_types) == (
        ["id", "label"],
        ["int", "string"],
    )


def test_preview_does_not_exceed_table_row_count(spark, dataset_of):
    tables = {BRONZE: [raw_sale(n) for n in range(9)], SNAPSHOT: [make_sale(None)]}
    preview_df = table_preview(spark, dataset_of(tables))
    expected = [(BRONZE, 1), (BRONZE, 2), (BRONZE, 3), (SNAPSHOT, 1)]
    assert to_multiset(preview_df, "table_name", "row_no") == dict.fromkeys(expected, 1)
    assert len(to_multiset(preview_df, "transaction_id")) == 4
