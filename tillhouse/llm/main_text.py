"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages that are adjacent in a host's URL order usually share a template. Their lines are aligned by
longest common subsequence, and the shared lines are removed as boilerplate.

Diffing alone has two failure modes, which markup corrects where available. It misses ads and
comments that vary between pages, so elements marked up as boilerplate are dropped during parsing.
Two articles may also share a paragraph, so prose inside article markup is never removed.

Pages are parsed once. Only their line hashes are sorted and paired, in range partitions, so a crawl
can be arbitrarily skewed towards one host.
"""

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.expressions import url_host, url_path, url_query
from tillhouse.llm.html_lines import extract_candidate_lines
from tillhouse.llm.workers import to_list_array, split_batches, map_column
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import last_before, next_value, with_window_columns
from tillhouse.sources.scratch import materialize

# Skip a neighbour as a duplicate if diffing would leave less than this fraction of the page's text.
MIN_OWN_SHARE = 0.05

_LINE_SCHEMA = (
    "lines array<string>, hashes array<long>, sizes array<int>, vouched array<boolean>"
)
_LINES_PER_BATCH = 50_000


def extract_main_text(
    pages: DataFrame, min_unique_ratio: float = MIN_OWN_SHARE
) -> DataFrame:
    """Extract the main text of each row of `pages` (`page_id`, `url`, `html`), one block per line.

    Returns `page_id`, `url`, `text`, `n_shared` (lines aligned with the neighbour) and `n_deleted`,
    one row per input row, including duplicates and null ids. Null or empty HTML gives an empty
    string, and HTML is never truncated. Other columns are ignored; an empty input returns no rows.

    The neighbour is the previous or next distinct URL on the same host, whichever shares the longer
    prefix with the page's path. Ties go to the previous URL, and if the first choice is a duplicate
    the other is used. A URL with several pages is represented by the one with the smallest array of
    line hashes. A page with no host or no such neighbour is filtered by its markup alone.
    """
    page_lines = map_column(
        pages.select("page_id", "url", "html"), "html", _split_into_lines, _LINE_SCHEMA
    )
    parsed = materialize(
        page_lines.withColumn("row", F.monotonically_increasing_id()), "zstd"
    )
    url = F.col("url")
    page_hashes = parsed.select(
        *("row", "hashes", "sizes", "vouched"),
        url_host(url).alias("host"),
        F.concat(url_path(url), url_query(url)).alias("address"),
    ).filter("host <> '' AND size(hashes) > 0")
    paired = lookup(
        page_hashes,
        materialize(_find_neighbours(page_hashes)),
        ["host", "address"],
        "inner",
    )
    diffs = paired.drop("host").mapInArrow(
        lambda batches: _diff_with_neighbours(batches, min_unique_ratio),
        "row long, n_shared int, deleted array<int>",
    )
    deleted_indices = F.coalesce("deleted", F.array())
    keep_indices = F.array_except(F.transform("lines", lambda _, i: i), deleted_indices)
    return lookup(parsed, materialize(diffs), ["row"]).select(
        *("page_id", "url"),
        F.array_join(
            F.transform(keep_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        F.size(deleted_indices).alias("n_deleted"),
    )


def _split_into_lines(pages: pa.Array) -> list[pa.Array]:
    lines_by_page = [extract_candidate_lines(page) for page in pages.to_pylist()]
    lines = [line for page_lines in lines_by_page for line in page_lines]
    hashes = [
        xxhash.xxh3_64_intdigest(f"{tag} {text}".encode()) >> 1
        for text, tag, _ in lines
    ]
    columns = (
        pa.array([line.text for line in lines], pa.string()),
        pa.array(hashes, pa.int64()),
        pa.array([len(line.text) for line in lines], pa.int32()),
        pa.array([line.vouched for line in lines], pa.bool_()),
    )
    return [to_list_array(column, list(map(len, lines_by_page))) for column in columns]


def _find_neighbours(page_hashes: DataFrame) -> DataFrame:
    """Return the previous and next same-host pages as `neighbours`, per `host` and `address`."""
    distinct_urls = page_hashes.groupBy("host", "address").agg(
        F.min("hashes").alias("hashes")
    )
    page = F.struct("host", "address", "hashes")
    window_cols = {"previous": last_before(page), "next": next_value(page)}
    same_host = F.filter(
        F.array(*window_cols), lambda other: other["host"] == F.col("host")
    )
    neighbours = F.transform(same_host, lambda other: other.dropFields("host")).alias(
        "neighbours"
    )
    return with_window_columns(distinct_urls, ["host", "address"], window_cols).select(
        "host", "address", neighbours
    )


def _diff_with_neighbours(
    batches: Iterator[pa.RecordBatch], min_unique_ratio: float
) -> Iterator[pa.RecordBatch]:
    """Yield the shared line count and line indices to delete for each page with shared lines."""
    schema = pa.schema(
        {"row": pa.int64(), "n_shared": pa.int32(), "deleted": pa.list_(pa.int32())}
    )
    for batch in split_batches(batches, "hashes", _LINES_PER_BATCH):
        diffs = []
        for page in batch.to_pylist():
            if shared := _find_shared_lines(page, min_unique_ratio):
                deleted = [i for i in shared if not page["vouched"][i]]
                diffs.append(
                    {"row": page["row"], "n_shared": len(shared), "deleted": deleted}
                )
        yield pa.RecordBatch.from_pylist(diffs, schema)


def _find_shared_lines(page: dict, min_unique_ratio: float) -> list[int]:
    """Return the indices of the lines a page shares with its nearest non-duplicate neighbour."""

    def url_distance(other: dict) -> int:
        return -len(commonprefix([page["address"], other["address"]]))

    line_lengths = page["sizes"]
    for neighbour in sorted(page["neighbours"], key=url_distance):
        shared = longest_common_subsequence(page["hashes"], neighbour["hashes"])
        if sum(line_lengths[i] for i in shared) < sum(line_lengths) * (
            1 - min_unique_ratio
        ):
            return shared
    return []
