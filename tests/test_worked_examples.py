"""Tests for reports and audits against hand-calculated results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from tests.awkward_data import write_dataset
from tests.helpers import HEADER, at, raw_sale, make_sale
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.dataset import BRONZE, CHANGES, HISTORY, INITIAL_LINES, SNAPSHOT


def day(month, day_of_month=1, year=2023):
    return date(year, month, day_of_month)


def make_priced_sale(
    transaction_id, sale_date, category, quantity, price, total, **overrides
):
    measures = {"quantity": quantity, "price_per_unit": price, "total_amount": total}
    return make_sale(
        transaction_id,
        sale_date=sale_date,
        product_category=category,
        **measures,
        **overrides
    )


def version(transaction_id, start, end, total, **overrides):
    validity = {"start_date": start, "end_date": end, "is_active": end is None}
    return make_sale(
        transaction_id, sale_date=day(9), total_amount=total, **validity, **overrides
    )


SALES = {
    SNAPSHOT: [
        make_priced_sale(1, day(12, 30, 2022), "A", 2, 100, 200),
        make_priced_sale(2, day(1), "A", 2, 500, 1000),
        make_priced_sale(None, day(1), "B", 4, 499, 1999, gender="MALE"),
        make_priced_sale(4, day(1, 2), "B", 1, 99, -99),
        make_priced_sale(5, None, None, 1, 50, 100),
    ]
}
VERSIONS = {
    HISTORY: [
        version(1, day(9, 28), day(9, 30), 10),
        version(1, day(9, 30), day(10, 2), 30, quantity=3),
        version(1, day(10, 2), None, 30, quantity=3, product_category=None),
        version(2, day(9, 30), day(9, 30), 999),
        version(3, day(10), None, 5),
    ],
    SNAPSHOT: [
        make_sale(1, sale_date=day(9), quantity=3, total_amount=30, age=27),
        make_sale(2, sale_date=day(9)),
        make_sale(4, sale_date=None),
        make_sale(4, sale_date=None, age=30),
    ],
}
SUSPICIOUS_SALES = {
    SNAPSHOT: [
        *(make_sale(key) for key in (1, 6, 11, 17)),
        make_sale(18, sale_date=day(1, 1, 1970), price_per_unit=26),
        make_sale(19, sale_date=None, price_per_unit=29),
        make_sale(None, sale_date=day(1, 2, 2024), price_per_unit=30),
        make_sale(20, price_per_unit=21),
    ]
}
RAW = {
    BRONZE: [
        raw_sale(1),
        raw_sale(1, sale_date="04-03-2023", gender=" female"),
        raw_sale(2, sale_date="2023-03-04", total_amount="7.9"),
        raw_sale(3, sale_date=None, age=None, quantity="", price_per_unit="0.99"),
        raw_sale(7, sale_date="1/13/2032"),
    ],
    CHANGES: [
        raw_sale(7, day=2, sale_date="1/13/2032"),
        raw_sale(9, day=2, quantity="2"),
        raw_sale(9, day=2, quantity=" 2"),
        raw_sale(9, day=2, quantity="2"),
        raw_sale(9, day=20, quantity="3", product_category="Toys", exported_at=at(1)),
        raw_sale(None, day=20, exported_at=None),
    ],
}
LINES = {
    INITIAL_LINES: [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(
            [HEADER, '1,"x,y"', " ", HEADER, "," * 9, "," * 8], 1
        )
    ]
    + [("b.csv", 1, HEADER.replace("Gender", " Till/No "))]
}

# Query name -> (input tables, result columns to check, row filter, expected rows).
EXAMPLES = {
    "revenue_cube": (
        SALES,
        "rolled_up year sale_count units revenue average_amount",
        "rolled_up >= 14",
        [
            (15, None, 5, 10, 3200, 640.0),
            (14, None, 1, 1, 100, 100.0),
            (14, 2022, 1, 2, 200, 200.0),
            (14, 2023, 3, 7, 2900, 2900 / 3),
        ],
    ),
    "daily_revenue_calendar": (
        SALES,
        "sale_count revenue revenue_7_days revenue_year_to_date",
        "true",
        [
            (1, 200, 200, 200),
            (0, 0, 200, 200),
            (2, 2999, 3199, 2999),
            (1, -99, 3100, 2900),
        ],
    ),
    "monthly_category_growth": (
        SALES,
        "product_category revenue previous_month_revenue month_growth year_growth",
        "true",
        [
            ("A", 200, None, None, None),
            ("A", 1000, 200, 4.0, None),
            ("B", 1900, None, None, None),
        ],
    ),
    "price_band_mix": (
        SALES,
        "product_category low_revenue medium_revenue high_revenue bulk_revenue bulk_share",
        "true",
        [
            ("A", 0, 200, 1000, 1000, 0.5),
            ("B", -99, 1999, 0, 1999, 0.5),
            (None, 100, 0, 0, 0, 0.0),
        ],
    ),
    "top_categories_per_segment": (
        SALES,
        "gender place product_category revenue lift",
        "true",
        [
            ("FEMALE", 1, "A", 1200, 4 / 3),
            ("FEMALE", 2, "B", -99, 2 / 3),
            ("MALE", 1, "B", 1999, 2.0),
        ],
    ),
    "largest_sales_per_day": (
        SALES,
        "place transaction_id total_amount bulk_sales",
        "true",
        [(1, None, 1999, 2), (2, 2, 1000, 2)],
    ),
    "category_abc_classes": (
        SALES,
        "place product_category price_category cumulative_share abc_class",
        "true",
        [
            (1, "B", "MEDIUM", 1999 / 3299, "A"),
            (2, "A", "HIGH", 2999 / 3299, "A"),
            (3, "A", "MEDIUM", 3199 / 3299, "B"),
            (4, None, "LOW", 1.0, "C"),
        ],
    ),
    "customer_rfm_scores": (
        SALES,
        "gender recency_days sale_count revenue recency_score frequency_score monetary_score",
        "true",
        [("FEMALE", 364, 3, 1101, 3, 3, 1), ("MALE", 365, 1, 1999, 1, 1, 3)],
    ),
    "total_amount_audit": (
        SALES,
        "transaction_id expected_amount difference finding",
        "true",
        [
            (None, 1996, 3, "cut_cents"),
            (4, 99, -198, "negative_total"),
            (5, 50, 50, "overcharged"),
        ],
    ),
    "history_as_of": (VERSIONS, "transaction_id total_amount", "true", [(1, 30)]),
    "history_point_in_time_join": (
        VERSIONS,
        "transaction_id check_date version_start recorded_amount later_change",
        "transaction_id < 4",
        [(1, day(10), day(9, 30), 30, 0), (2, day(10), None, None, None)],
    ),
    "history_change_log": (
        VERSIONS,
        "version_no days_since_previous changed_columns quantity_change amount_change",
        "true",
        [
            (2, 2, ["quantity", "total_amount"], 2, 20),
            (3, 2, ["product_category"], 0, 0),
        ],
    ),
    "history_daily_totals": (
        VERSIONS,
        "run_date opened closed valid_versions revenue_on_record",
        "true",
        [
            (day(9, 28), 1, 0, 1, 10),
            (day(9, 29), 0, 0, 1, 10),
            (day(9, 30), 2, 2, 1, 30),
            (day(10, 1), 1, 0, 2, 35),
            (day(10, 2), 1, 1, 2, 35),
        ],
    ),
    "revenue_restatement": (
        VERSIONS,
        "report_date sale_count revenue restated_by",
        "month(report_date) IN (1, 9, 10)",
        [(day(1, 31), 0, 0, None), (day(9, 30), 1, 30, 30), (day(10, 31), 2, 35, 5)],
    ),
    "history_snapshot_drift": (
        VERSIONS,
        "transaction_id status differing_columns",
        "true",
        [
            (1, "missed_change", ["age", "product_category"]),
            (2, "new", []),
            (3, "vanished", []),
            (4, "ambiguous", []),
        ],
    ),
    "price_outliers": (
        SUSPICIOUS_SALES,
        "price_per_unit lower_quartile upper_quartile side",
        "true",
        [(21, 25, 26, "low"), (30, 25, 26, "high")],
    ),
    "double_entry_suspects": (
        SUSPICIOUS_SALES,
        "transaction_id first_id group_size",
        "true",
        [(1, 1, 3), (6, 1, 3), (11, 1, 3)],
    ),
    "sale_date_repair": (
        SUSPICIOUS_SALES,
        "transaction_id donor_id repaired_date",
        "true",
        [(18, 17, day(3, 4)), (19, 17, day(3, 4)), (None, None, None)],
    ),
    "silver_quarantine": (
        RAW,
        "transaction_id reasons",
        "true",
        [(3, ["age:missing", "quantity:unreadable", "price_per_unit:not_positive"])],
    ),
    "bronze_column_profile": (
        RAW,
        "field_name null_values blank_values unreadable_values distinct_raw distinct_clean",
        "field_name IN ('sale_date', 'gender', 'quantity')",
        [
            ("sale_date", 1, 0, 1, 4, 2),
            ("gender", 0, 0, 0, 2, 1),
            ("quantity", 0, 1, 1, 2, 1),
        ],
    ),
    "date_format_audit": (
        RAW,
        "day_first month_first iso_dates missing unreadable ambiguous after_load",
        "true",
        [(1, 2, 1, 1, 0, 2, 1)],
    ),
    "layer_reconciliation": (
        RAW,
        "bronze_rows rejected_rows duplicate_rows silver_rows revenue fully_keyed_revenue",
        "true",
        [(5, 1, 1, 3, 57, 50)],
    ),
    "dedupe_cleaned_rows": (
        RAW,
        "quantity copies spellings first_ingested",
        "transaction_id = 9",
        [(2, 3, 2, at(2)), (3, 1, 1, at(20))],
    ),
    "batch_key_dedupe": (
        RAW,
        "copies variants",
        "transaction_id = 9",
        [(3, 2), (1, 1)],
    ),
    "merge_batch_metrics": (
        RAW,
        "received dropped inserted updated unchanged table_rows",
        "true",
        [(4, 2, 1, 0, 1, 6), (2, 0, 1, 1, 0, 7)],
    ),
    "merge_field_changes": (
        RAW,
        "transaction_id field_name old_value new_value",
        "true",
        [(9, "product_category", "Beauty", "Toys"), (9, "quantity", " 2", "3")],
    ),
    "late_arrival_report": (
        RAW,
        "row_count untimed_rows early_rows late_rows max_delay_hours stale_rows",
        "true",
        [(4, 0, 0, 0, 0, 0), (2, 1, 0, 1, (at(20) - at(1)) // timedelta(hours=1), 1)],
    ),
    "transaction_id_gaps": (
        RAW,
        "first_missing last_missing missing_count",
        "true",
        [(4, 6, 3), (8, 8, 1)],
    ),
    "batch_distribution_drift": (
        RAW,
        "field_name batch_rows baseline_rows distance",
        "distance > 0",
        [
            ("quantity", 4, 4, 0.75),
            ("total_amount", 4, 4, 0.25),
            ("product_category", 2, 4, 0.5),
            ("quantity", 2, 4, 0.5),
            ("total_amount", 2, 4, 0.25),
        ],
    ),
    "history_bitemporal": (
        RAW,
        "quantity valid_from valid_to known_from known_to",
        "transaction_id = 9",
        [(2, at(2), None, at(2), None), (3, at(1), at(2), at(20), None)],
    ),
    "csv_header_check": (
        LINES,
        "file_name missing_columns extra_columns accepted data_lines",
        "true",
        [("a.csv", [], [], True, 4), ("b.csv", ["gender"], ["till_no"], False, 0)],
    ),
    "csv_malformed_lines": (
        LINES,
        "line_no problem field_count expected_fields",
        "true",
        [
            (2, "too_few_fields", 2, 9),
            (4, "repeated_header", 9, 9),
            (5, "too_many_fields", 10, 9),
        ],
    ),
}


def normalize_rows(rows):
    rounded = (
        [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
    )
    return sorted(rounded, key=lambda row: list(map(str, row)))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, as small jobs leave cores idle."""

    def run_example(name, data_dir):
        tables, columns, condition, _ = EXAMPLES[name]
        result_df = QUERIES[name](spark, write_dataset(data_dir, tables)).filter(
            condition
        )
        return [
            row.values()
            for row in result_df.select(*columns.split()).toArrow().to_pylist()
        ]

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(EXAMPLES[name][-1])
