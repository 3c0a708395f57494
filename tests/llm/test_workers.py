import pyarrow as pa
from pyspark.sql import functions as F

from tillhouse.llm.workers import BATCH_BYTES, split_batches, prepare_workers


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts_df = spark.range(100, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "bytes long").collect())[0]
        < 2 * BATCH_BYTES
    )


def test_split_batches_keeps_oversized_values_intact():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "de", "fg", "h"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches([batch], "text", limit=4)
    ]
    assert chunks == [["ab", None, "c" * 50], ["", "de", "fg"], ["h"]]
