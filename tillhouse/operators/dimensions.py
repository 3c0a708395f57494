"""Star schema dimensions: distinct members, surrogate keys and key lookup."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct combinations of `attributes`.

    Null counts as a value. Surrogate keys are assigned in `order_by` order, ascending with nulls
    first. `order_by` must include every attribute and defaults to `attributes`. `derived` returns
    additional columns to compute for each member.
    """

    name: str
    attributes: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def table_name(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct members in `df`."""
        return df.select(*self.attributes).distinct()

    def build(self, df: DataFrame) -> DataFrame:
        """Build the dimension table from `df`, with surrogate keys starting at 1."""
        return self._keyed(self.members(df), after=0)

    def additions(self, dim_df: DataFrame, df: DataFrame) -> DataFrame:
        """Return the members of `df` missing from `dim_df`, with keys following its maximum key."""
        new_members = join_on(
            self.members(df), dim_df, self.attributes, "left_anti", null_safe=True
        )
        return self._keyed(
            new_members, after=dim_df.agg(F.max(self.key)).first()[0] or 0
        )

    def lookup_key(
        self,
        df: DataFrame,
        dim_df: DataFrame,
        null_safe: bool = False,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Add each row's surrogate key. Null attributes match only if `null_safe` is set.

        See `lookup` for `origin`.
        """
        key_mapping = dim_df.select(self.key, *self.attributes)
        return lookup(
            df, key_mapping, self.attributes, null_safe=null_safe, origin=origin
        )

    def _keyed(self, members: DataFrame, after: int) -> DataFrame:
        numbered = with_row_number(members, self.order_by or self.attributes, self.key)
        surrogate_key = (F.col(self.key) + after).cast("int")
        return numbered.withColumns({self.key: surrogate_key, **self.derived()})


def build_dimension_members(
    dimensions: Sequence[Dimension], df: DataFrame
) -> list[DataFrame]:
    """Compute and materialize the members of every dimension in one pass over `df`."""
    grouping_sets = [dimension.attributes for dimension in dimensions]
    columns = list(dict.fromkeys(name for attrs in grouping_sets for name in attrs))
    members = materialize(
        df.groupingSets(grouping_sets, *columns).agg(F.grouping_id().alias("_set"))
    )

    def grouping_id(attrs: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(columns[::-1]) if name not in attrs
        )

    return [
        members.filter(F.col("_set") == grouping_id(attrs)).select(*attrs)
        for attrs in grouping_sets
    ]
