"""Pieces of DuckDB SQL that the statements in this package share.

They spell the rules out anew rather than import them, so that a mistake in the jobs is not
repeated in the statements that check them.
"""

from collections.abc import Sequence

FIELDS = "sale_date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount"
FIELD_NAMES = FIELDS.split(", ")
COLUMNS = f"transaction_id, {FIELDS}, ingestion_timestamp, source_file"
TIEBREAK_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in [*FIELD_NAMES, "source_file"]
)

CLASSIFICATION_COLUMNS = """
    CASE WHEN price_per_unit >= 500 THEN 'HIGH' WHEN price_per_unit >= 100 THEN 'MEDIUM'
        ELSE 'LOW' END AS price_category,
    if(total_amount >= 1000, 'BULK_PURCHASE', 'REGULAR_PURCHASE') AS purchase_type"""
CLASSIFIED_SALES = f"(SELECT *, {CLASSIFICATION_COLUMNS} FROM txn_snapshot)"
IS_VALID = "coalesce(age > 0 AND quantity > 0 AND price_per_unit > 0, false)"


def utc_day(instant: str) -> str:
    """The UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def valid_on(day: str) -> str:
    """Whether a version is valid on a day."""
    return f"(start_date <= {day} AND (end_date IS NULL OR end_date > {day}))"


def sum_or_zero(value: str, condition: str = "true") -> str:
    """A 64-bit sum that is 0 if empty."""
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT"


def sale_fields_struct(alias: str) -> str:
    """The sale fields of a row as one value."""
    return f"row({', '.join(f'{alias}.{name}' for name in FIELD_NAMES)})"


def changed_columns(old: str, new: str, names: list[str]) -> str:
    """The list of the columns in which two rows differ."""
    tests = ", ".join(
        f"if({old}.{n} IS DISTINCT FROM {new}.{n}, '{n}', NULL)" for n in names
    )
    return f"[n FOR n IN [{tests}] IF n IS NOT NULL]"


def tracked_change(old: str, new: str) -> str:
    """Whether two rows differ in goods or money, with both values present."""
    return f"coalesce({' OR '.join(f'{old}.{n} <> {new}.{n}' for n in FIELD_NAMES[4:])}, false)"


def parse_date(text: str, shape: str, layout: str) -> str:
    """A real date that has a shape and a `strptime` layout."""
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '%0000%'
        THEN try_strptime({text}, '{layout}')::DATE END"""


def parse_iso_date(text: str) -> str:
    """A real date written yyyy-MM-dd."""
    return parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


DAY_FIRST = parse_date("sale_date", r"\d\d-\d\d-\d{4}", "%d-%m-%Y")
MONTH_FIRST = parse_date("sale_date", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")


def convert_field(name: str) -> str:
    """The converted value of a raw sale field."""
    if name == "sale_date":
        return f"coalesce({DAY_FIRST}, {MONTH_FIRST})"
    if name in ("gender", "age_group", "product_category"):
        return f"upper(replace(trim({name}, ' '), 'ß', 'SS'))"
    whole_part = rf"regexp_replace({name}, '^ *([+-]?)(\d*).*', '\10\2')"
    return rf"""CASE WHEN regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast({whole_part} AS INT) END"""


def convert_rows(raw: str) -> str:
    """Raw rows with typed sale fields and 0 for missing measures."""
    values = {name: convert_field(name) for name in FIELD_NAMES}
    values |= {name: f"coalesce({convert_field(name)}, 0)" for name in FIELD_NAMES[-3:]}
    return f"(SELECT * REPLACE ({', '.join(f'{v} AS {n}' for n, v in values.items())}) FROM {raw})"


def silver(bronze: str, day: str = "2024-01-01") -> str:
    """The clean table for raw rows."""
    return f"""(SELECT DISTINCT *, {CLASSIFICATION_COLUMNS}, DATE '{day}' AS processing_date,
        (DATE '{day}' - sale_date)::INT AS days_since_purchase
        FROM {convert_rows(bronze)} WHERE {IS_VALID})"""


def dedupe_batches(rows: str) -> str:
    """One raw row per batch and id."""
    return f"""(SELECT {COLUMNS} FROM {rows} QUALIFY row_number() OVER (
        PARTITION BY ingestion_timestamp, transaction_id ORDER BY {TIEBREAK_ORDER}) = 1)"""


DEDUPED_CHANGES = dedupe_batches("txn_changes")
LATEST_CHANGES = f"""(SELECT * FROM {DEDUPED_CHANGES} WHERE transaction_id IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY transaction_id))"""


def upsert(target: str, source: str) -> str:
    """A table after an upsert by id."""
    return f"""(SELECT t.* FROM {target} t ANTI JOIN {source} s USING (transaction_id)
        UNION ALL SELECT s.* FROM {source} s LEFT JOIN {target} t USING (transaction_id))"""


CELLS = """list_transform(
    regexp_extract_all(',' || line_text, ',((?:"[^"]*(?:"|$)|[^",])*)', 1),
    lambda cell: CASE WHEN cell LIKE '"%'
        THEN replace(regexp_replace(cell[2:], '"$', ''), '""', '"') ELSE cell END)"""
HEADER_NAMES = rf"""list_transform({CELLS}, lambda cell:
    translate(lower(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' /', '__'))"""
REQUIRED_COLUMNS = ["transaction_id", "date", *FIELD_NAMES[1:]]
HAS_VALID_HEADER = f"list_sort([n FOR n IN names IF list_contains({REQUIRED_COLUMNS}, n)]) = {sorted(REQUIRED_COLUMNS)}"
IS_NONBLANK_LINE = "trim(line_text, ' ') <> ''"


def parse_csv_lines(lines: str) -> str:
    """The data lines of the accepted files, as id, sale fields and source file."""
    key, *cells = (
        f"nullif(cells[list_position(names, '{name}')], '')"
        for name in REQUIRED_COLUMNS
    )
    fields = ", ".join(
        f"{cell} AS {name}" for cell, name in zip(cells, FIELD_NAMES, strict=True)
    )
    return rf"""(SELECT CASE WHEN regexp_full_match({key}, ' *[+-]?\d+ *')
            THEN try_cast({key} AS BIGINT) END AS transaction_id, {fields}, file_name AS source_file
        FROM (SELECT file_name, {CELLS} AS cells FROM {lines} WHERE line_no > 1 AND {IS_NONBLANK_LINE})
        JOIN (SELECT file_name, {HEADER_NAMES} AS names FROM {lines} WHERE line_no = 1)
        USING (file_name) WHERE {HAS_VALID_HEADER})"""


def csv_batch(lines: str, day: str) -> str:
    """A delivery as one batch that arrived at midnight UTC."""
    stamp = f"TIMESTAMPTZ '{day} 00:00:00+00'"
    return dedupe_batches(
        f"(SELECT *, {stamp} AS ingestion_timestamp FROM {parse_csv_lines(lines)})"
    )


def open_versions(rows: str, day: str = "2024-01-01") -> str:
    """Rows as active versions."""
    return f"""(SELECT *, DATE '{day}' AS start_date, NULL::DATE AS end_date, true AS is_active
        FROM {rows})"""


def apply_snapshot(history: str, snapshot: str, day: str) -> str:
    """History after a snapshot, tracking goods and money."""
    return f"""(WITH usable AS (
            SELECT * FROM {snapshot}
            QUALIFY transaction_id IS NULL OR count(*) OVER (PARTITION BY transaction_id) = 1
        ), judged AS (
            SELECT h.*, h.is_active AND {tracked_change("h", "s")} AS closes
            FROM {history} h LEFT JOIN usable s USING (transaction_id)
        ), {close_and_open_versions(day)})"""


def close_and_open_versions(day: str) -> str:
    """The end of a WITH clause: close the `judged` versions and open the `usable` rows."""
    fresh = "(FROM usable ANTI JOIN (FROM kept WHERE is_active) USING (transaction_id))"
    return f"""kept AS (
            SELECT * EXCLUDE (closes) REPLACE (
                CASE WHEN closes THEN DATE '{day}' ELSE end_date END AS end_date,
                is_active AND NOT closes AS is_active)
            FROM judged
        ) SELECT * FROM kept UNION ALL SELECT * FROM {open_versions(fresh, day)}"""


def dimension(key: str, order: str, loads: Sequence[str] = (CLASSIFIED_SALES,)) -> str:
    """Distinct members, numbered by the first of `loads` that has them, then by attributes."""
    nulls_first = order.replace(",", " NULLS FIRST,") + " NULLS FIRST"
    sales = " UNION ALL ".join(
        f"SELECT {order}, {n} AS n FROM {s}" for n, s in enumerate(loads)
    )
    return f"""(SELECT (row_number() OVER (ORDER BY min(n), {nulls_first}))::INT AS {key}, {order}
        FROM ({sales}) GROUP BY {order})"""


ATTRIBUTES = (
    "c.gender, c.age, c.age_group, p.product_category, p.price_category, d.sale_date"
)


def facts(sales: str, *members_of: str, equals: str = "=", also: str = "") -> str:
    """Sales `s` with the keys of dimensions `c`, `p` and `d`, which are built from `members_of`."""
    return f"""SELECT transaction_id, customer_key, product_key, date_key,
            quantity, price_per_unit, total_amount, {also}
        FROM {sales} s
        LEFT JOIN {dimension("customer_key", "gender, age_group, age", members_of)} c
            ON s.gender {equals} c.gender AND s.age {equals} c.age
            AND s.age_group {equals} c.age_group
        LEFT JOIN {dimension("product_key", "product_category, price_category", members_of)} p
            ON s.product_category {equals} p.product_category
            AND s.price_category {equals} p.price_category
        LEFT JOIN {dimension("date_key", "sale_date", members_of)} d
            ON s.sale_date {equals} d.sale_date"""
