"""Detect license statements with a positional inverted index of rare words.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and the rarest
words of each template are indexed with their offsets. Each document word found in the index votes
for the position where the template would start. When enough postings agree on a start position,
the passage there is checked for the template's key phrases.

The corpus is scanned once. That scan records the template words in each document and retains only
the texts containing all keywords of at least one template, since no others can pass verification.
Only the passages around a rare word are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import literal_df, tokenize_with_row_ids, tokenize_words
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.sources.scratch import materialize

# Index up to this many of each template's rarest words. Two must agree on the start position.
INDEXED_WORDS = 6
_MIN_VOTES = 2

# Words with an IDF below this fraction of the template's highest IDF are too common to index.
_RARE_SHARE = 0.5

# Maximum number of words a modified notice may extend past either end of its template.
MAX_DRIFT_WORDS = 8

MIN_SCORE = 0.6


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find the license statements in each document.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `n_words` and
    `matches`, sorted by position. Each match has a `start` (zero-based word offset), a `template`
    index, a `label` and a `score`: the IDF-weighted fraction of template words present, at least
    `min_score`. Templates without key phrases match wherever their words appear consecutively,
    regardless of the weights, and score 1.

    Null and empty texts have no words and no matches. Texts are never truncated.
    Other columns are ignored, and an empty input returns no rows.
    """
    templates_df = _tokenize_templates(docs.sparkSession, templates)
    documents = materialize(_prefilter_documents(docs, templates_df))
    idf_weights = materialize(_compute_idf_weights(documents, templates_df))
    votes = materialize(_match_postings(documents, _build_inverted_index(idf_weights)))
    matches = _verify_candidates(_find_candidate_starts(votes), idf_weights).filter(
        F.col("score") >= min_score
    )
    match = F.struct("start", "template", "label", "score")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return documents.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the tokenized templates as a DataFrame.

    The size of every broadcast table in this module is bounded by the templates, not the corpus.
    """
    rows = (
        {
            "template": template_idx,
            "label": template.label,
            "wording": template.wording,
            "phrases": template.key_phrases or [template.wording],
            "drift": MAX_DRIFT_WORDS if template.key_phrases else 0,
        }
        for template_idx, template in enumerate(templates)
    )
    schema = "template: int, label: string, wording: string, phrases: array<string>, drift: int"
    return literal_df(spark, rows, schema).withColumns(
        {
            "wording": tokenize_words(F.col("wording")),
            "phrases": F.transform(
                "phrases", lambda phrase: _pad_with_spaces(tokenize_words(phrase))
            ),
        }
    )


def _pad_with_spaces(words: Column) -> Column:
    """Join words with spaces and pad both ends, so substring searches match only whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _prefilter_documents(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each document's `row`, `doc_id`, `n_words` and the template words `present` in it.

    The space-joined `words` column is null unless the document has all keywords of some template.
    """
    vocabulary = templates_df.agg(
        F.array_distinct(F.flatten(F.collect_list("wording")))
    ).scalar()
    phrase_words = F.array_intersect(
        "wording", F.split(F.array_join("phrases", ""), " ")
    )
    keyword_sets = templates_df.agg(F.collect_set(phrase_words)).scalar()

    def contains_all(keywords: Column) -> Column:
        return F.forall(keywords, lambda word: F.array_contains("present", word))

    return (
        tokenize_with_row_ids(docs)
        .withColumns(
            {
                "present": F.array_intersect("words", vocabulary),
                "key_words": keyword_sets,
            }
        )
        .select(
            *("row", "doc_id", "present"),
            F.size("words").cast("long").alias("n_words"),
            F.when(
                F.exists("key_words", contains_all), F.array_join("words", " ")
            ).alias("words"),
        )
    )


def _compute_idf_weights(documents: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return one row per template `word`, with its `offset` and its `idf` over all documents."""
    exploded = templates_df.select("*", F.posexplode("wording").alias("offset", "word"))
    counts = (
        documents.select(F.explode("present").alias("word")).groupBy("word").count()
    )
    idf = F.log((documents.count() + 2) / (F.coalesce("count", F.lit(0)) + 1))
    return (
        exploded.join(F.broadcast(counts), "word", "left")
        .withColumn("idf", idf)
        .drop("count")
    )


def _build_inverted_index(idf_weights: DataFrame) -> DataFrame:
    """Map each rare `word` to its postings: the templates and offsets where it occurs."""
    window = Window.partitionBy("template")
    rank = F.row_number().over(window.orderBy(F.desc("idf"), "offset"))
    is_rare = (rank <= INDEXED_WORDS) & (
        F.col("idf") >= F.max("idf").over(window) * _RARE_SHARE
    )
    posting = F.struct(
        "template", "offset", "needed", "drift", F.size("wording").alias("length")
    )
    return (
        idf_weights.withColumn("is_rare", is_rare)
        .filter("is_rare")
        .withColumn("needed", F.least(F.count("*").over(window), F.lit(_MIN_VOTES)))
        .groupBy("word")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _match_postings(documents: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Join document words to the index, returning one row per word occurrence and posting."""
    start = F.col("place") - F.col("posting.offset")
    passage_start = F.greatest(start - F.col("posting.drift"), F.lit(0))
    passage_end = start + F.col("posting.length") + F.col("posting.drift")
    return (
        documents.filter(F.isnotnull("words"))
        .select("row", F.split("words", " ").alias("words"))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .join(F.broadcast(inverted_index), "word")
        .withColumn("posting", F.explode("postings"))
        .select(
            *("row", "posting.template", "posting.needed"),
            start.cast("long").alias("start"),
            F.slice("words", passage_start + 1, passage_end - passage_start).alias(
                "passage"
            ),
        )
    )


def _find_candidate_starts(votes: DataFrame) -> DataFrame:
    """Intersect postings by relative position, keeping the start positions with enough votes."""
    return (
        votes.groupBy("row", "template", "start", "needed", "passage")
        .count()
        .filter("count >= needed")
    )


def _verify_candidates(candidates: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Keep the candidates that contain all key phrases, and add their `label` and `score`."""
    template_details = idf_weights.groupBy("template", "label", "phrases").agg(
        F.sort_array(F.collect_list(F.struct("word", "idf"))).alias("weights")
    )

    def sum_idf(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight["idf"])

    matched = F.filter(
        "weights", lambda weight: F.array_contains("passage", weight["word"])
    )
    return (
        candidates.join(F.broadcast(template_details), "template")
        .filter(
            F.forall(
                "phrases",
                lambda phrase: _pad_with_spaces(F.col("passage")).contains(phrase),
            )
        )
        .withColumn("score", sum_idf(matched) / sum_idf(F.col("weights")))
        .withColumn("start", F.greatest("start", F.lit(0)))
    )
