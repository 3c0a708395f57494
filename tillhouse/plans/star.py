"""The star schema: customer, product and date dimensions, and the sales fact table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import calendar_parts
from tillhouse.operators.dimensions import Dimension, build_dimension_members
from tillhouse.operators.joins import lookup
from tillhouse.plans.tables import ranged_table, replace_keys
from tillhouse.sales import BUYER_COLUMNS, ID, MEASURE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources import views
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import CommitMetadata, Table

# Sales have no customer or product id, so buyer attributes and categories serve as natural keys.
CUSTOMER = Dimension("customer", BUYER_COLUMNS, order_by=("gender", "age_group", "age"))
PRODUCT = Dimension("product", ("product_category", "price_category"))
DATE = Dimension("date", ("sale_date",), derived=partial(calendar_parts, "sale_date"))
DIMENSIONS = (CUSTOMER, PRODUCT, DATE)

FACT = "fact_sales"
FACT_COLUMNS = (ID, *(dimension.key for dimension in DIMENSIONS), *MEASURE_COLUMNS)

_DIMENSION_VERSIONS = "dimension_versions"
_NULL_SAFE = "null_safe"


def with_dimension_keys(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame], null_safe: bool = False
) -> DataFrame:
    """Add each dimension's surrogate key to the sales."""
    keyed_df = sales
    for dimension, members_df in dimensions.items():
        keyed_df = dimension.lookup_key(keyed_df, members_df, null_safe, origin=sales)
    return keyed_df


@scratch_scope()
def rebuild_dimension(
    table: Table, dimension: Dimension, sales: DataFrame
) -> DataFrame:
    """Overwrite and return a dimension table, keeping its schema but reassigning surrogate keys."""
    table.overwrite(dimension.build(sales))
    return table.read()


@scratch_scope()
def extend_dimension(table: Table, dimension: Dimension, sales: DataFrame) -> DataFrame:
    """Append new members to a dimension table and return it. Existing members keep their keys."""
    if not table.exists():
        return rebuild_dimension(table, dimension, sales)
    table.append(dimension.additions(table.read(), sales))
    return table.read()


class Star:
    """The four star schema tables under one base path."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.dimensions = {
            dim: Table(spark, f"{base_path}/{dim.table_name}") for dim in DIMENSIONS
        }
        self.fact = ranged_table(spark, f"{base_path}/{FACT}")

    def rebuild_dimensions(self, sales: DataFrame) -> dict[Dimension, DataFrame]:
        """Overwrite the three dimension tables and return their new contents."""
        return self._update_dimensions(rebuild_dimension, sales)

    def rebuild(
        self,
        sales: DataFrame,
        *,
        null_safe: bool = False,
        notes: CommitMetadata | None = None,
    ) -> "Star":
        """Rebuild all four tables from cleaned sales, with one fact row per sale.

        A sale with a null attribute gets a null key for that dimension, unless `null_safe` is set.
        """
        facts_df = with_dimension_keys(sales, self.rebuild_dimensions(sales), null_safe)
        notes = {**self._with_dimension_versions(notes), _NULL_SAFE: null_safe}
        self.fact.overwrite(facts_df.select(*FACT_COLUMNS), notes=notes)
        return self

    @scratch_scope()
    def refresh(
        self,
        outdated_df: DataFrame,
        sales: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> "Star":
        """Replace the facts for the ids in `outdated_df` with facts built from `sales`.

        Null counts as an id. Dimensions are only appended to, so all other facts are unaffected.
        """
        ids_df = materialize(outdated_df.select(ID).distinct())
        sales = materialize(sales)
        dimensions = self._update_dimensions(self._extend_dimension, sales)
        facts_df = with_dimension_keys(sales, dimensions, self.fact.note(_NULL_SAFE))
        notes = self._with_dimension_versions(notes)
        replace_keys(self.fact, ids_df, facts_df.select(*FACT_COLUMNS), [ID], notes)
        return self

    def read(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name.

        Dimensions are read at the versions recorded with the fact table, so keys stay consistent
        even while a rebuild is in progress or after one has failed.
        """
        facts_df = self.fact.read()
        versions = self.fact.note(_DIMENSION_VERSIONS)
        dimensions = {
            dim.table_name: table.read(versions[dim.name])
            for dim, table in self.dimensions.items()
        }
        return {**dimensions, FACT: facts_df}

    def described_facts(self) -> DataFrame:
        """Return the facts denormalized with their dimension attributes."""
        tables = self.read()
        facts_df = tables[FACT]
        for dim in DIMENSIONS:
            members_df = tables[dim.table_name].select(dim.key, *dim.attributes)
            facts_df = lookup(facts_df, members_df, [dim.key], origin=tables[FACT])
        return facts_df

    def sql(self, query: str) -> DataFrame:
        """Run SQL over `fact_sales`, `dim_customer`, `dim_product` and `dim_date`."""
        return views.sql(self.spark, query, **self.read())

    def _update_dimensions(
        self,
        update_fn: Callable[[Table, Dimension, DataFrame], DataFrame],
        sales: DataFrame,
    ) -> dict[Dimension, DataFrame]:
        dim_members = zip(
            DIMENSIONS, build_dimension_members(DIMENSIONS, sales), strict=True
        )
        updates = [
            partial(update_fn, self.dimensions[dim], dim, members_df)
            for dim, members_df in dim_members
        ]
        return dict(
            zip(DIMENSIONS, run_concurrently(self.spark, *updates), strict=True)
        )

    def _extend_dimension(
        self, table: Table, dimension: Dimension, sales: DataFrame
    ) -> DataFrame:
        """Extend the dimension version the fact table references, discarding any failed rebuild."""
        referenced_version = self.fact.note(_DIMENSION_VERSIONS)[dimension.name]
        if table.version() != referenced_version:
            table.overwrite(table.read(referenced_version))
        return extend_dimension(table, dimension, sales)

    def _with_dimension_versions(self, notes: CommitMetadata | None) -> CommitMetadata:
        versions = {dim.name: table.version() for dim, table in self.dimensions.items()}
        return {**(notes or {}), _DIMENSION_VERSIONS: versions}
