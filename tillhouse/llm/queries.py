"""Queries that apply each corpus operator to a full table in a dataset directory.

The directory contains `documents` (`doc_id`, `text`, `lang`), `benchmark` (`item_id`, `text`),
`pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`) as `<name>.parquet`.
Large operator outputs are summarized as counts and checksums. The `*_SQL` constants are
brute-force reference queries for DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import round_trip
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.expressions import WORD_PATTERN
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.sharding import read_shards, record_size, write_shards
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from tillhouse.llm.vector_search import quantize, top_k
from tillhouse.queries.dataset import table_path
from tillhouse.sources.scratch import scratch_folder

END_ID = 2
SHARDS = 8

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _concat_distinct(values: Column) -> Column:
    """Sort the distinct values as strings and join them with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, which would inflate model scores."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_concat_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words
  FROM documents),
items AS (
  SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words, least(len(words), 10) AS n
  FROM benchmark WHERE n > 0),
windows AS (
  SELECT item_id, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
  FROM items),
runs AS (
  SELECT row, n, unnest(range(1, len(words) - n + 2)) AS start,
         unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
  FROM docs, (SELECT DISTINCT n FROM items)),
hits AS (
  SELECT row, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
  FROM runs JOIN windows USING (run)),
totals AS (
  SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
         string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.row IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals ON docs.row = totals.row
"""


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read the files back and summarize them."""
    path = scratch_folder(spark, "tokens")
    write_token_files(read(spark, data_dir, "documents"), path, END_ID)
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the licenses each document names or quotes. Base matches are family names."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    scanned = scan_licenses(read(spark, data_dir, "documents"))
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scanned.withColumn("base", family_matches).select(
        *("doc_id", "n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_distinct(F.col("base.label")).alias("base_labels"),
        _concat_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their 4-word shingles, with a Jaccard similarity threshold of 85%."""
    clusters = cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, percent=85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
  SELECT row_number() OVER () AS row, doc_id,
         list_distinct([array_to_string(words[i:i + 3], ' ')
                        FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)]) AS set
  FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
        FROM documents)),
held AS (SELECT row, len(set) AS size, unnest(set) AS shingle FROM docs),
links AS MATERIALIZED (
  SELECT a.row AS source, b.row AS target FROM held a JOIN held b USING (shingle)
  GROUP BY a.row, b.row, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached (row, id) AS (
  SELECT row, doc_id FROM docs
  UNION SELECT target, id FROM reached JOIN links ON source = reached.row)
SELECT doc_id, len(set) AS n_shingles, min(id) AS component_id
FROM docs JOIN reached USING (row) GROUP BY row, doc_id, len(set)
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of nearly equal byte size, and list their contents."""
    path = scratch_folder(spark, "shards")
    write_shards(read(spark, data_dir, "documents"), path, SHARDS)
    return read_shards(spark, path).select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on `URL_RULES`, falling back to its host's links."""
    return filter_urls(
        read(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with site boilerplate removed."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared", "n_deleted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five embeddings by inner product for every fiftieth id.

    Embeddings are first quantized in steps of 1/256.
    """
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS row, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
  FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
  SELECT q.row, q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs."""
    return round_trip(read(spark, data_dir, "documents"), packed=True).select(
        *("doc_id", "n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are held out of training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read(spark, data_dir, "documents").select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")
