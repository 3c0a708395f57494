"""Streams that incrementally update the gold layer between full rebuilds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dimensions import Dimension
from tillhouse.plans.history import replay_batches
from tillhouse.plans.silver import valid_sales
from tillhouse.plans.star import FACT_COLUMNS, with_dimension_keys
from tillhouse.sales import BATCH, ID, SALE_FIELDS, classification_columns
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import MicroBatch, Runner


def track_history(changes: DataFrame, history: Table, runner: Runner) -> StreamingQuery:
    """Clean incoming batches and maintain their SCD Type 2 history.

    Batches must arrive complete and oldest first, so publish each by renaming its directory and
    do not limit files per trigger. The stream fails on an out-of-order batch.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(history):
            replay_batches(history, batch.rows, batch.receipt)

    return runner.for_each_batch(changes, process_batch)


def append_facts(
    changes: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    facts: Table,
    runner: Runner,
) -> StreamingQuery:
    """Append every valid incoming sale to `facts`, with keys from static dimensions.

    Keys are looked up per micro-batch because a join on the stream could not salt skewed keys.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(facts):
            keyed_df = with_dimension_keys(batch.rows, dimensions)
            facts.append(keyed_df.select(*FACT_COLUMNS, BATCH), batch.receipt)

    sales_df = valid_sales(changes.select(ID, *SALE_FIELDS, BATCH)).withColumns(
        classification_columns()
    )
    return runner.for_each_batch(sales_df, process_batch)
