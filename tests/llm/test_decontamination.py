from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    to_multiset,
    random_words,
    table,
    split_words,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination, winnow

BENCHMARK_ITEM = random_words(1, 30)


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_positions)
        ), tuple(sorted(matched_item_ids))


def collect_contamination(spark, docs, items, **options):
    result_df = find_contamination(
        table(spark, docs), table(spark, items, BENCHMARK_SCHEMA), **options
    )
    for doc_id, n_words, n_matched, spans, item_ids in result_df.collect():
        assert all(a.last + 1 < b.first for a, b in zip(spans, spans[1:]))
        matched_positions = tuple(
            pos for first, last in spans for pos in range(first, last + 1)
        )
        yield doc_id, n_words, n_matched, matched_positions, tuple(item_ids)


@pytest.mark.parametrize("broadcast_fingerprints", [10**6, 0])
def test_matches_brute_force_for_edge_case_documents_and_items(
    spark, broadcast_fingerprints
):
    items = [
        (1, " ".join(BENCHMARK_ITEM)),
        (1, " ".join(BENCHMARK_ITEM)),
        (2, " ".join(BENCHMARK_ITEM[5:20])),
    ]
    items += [(3, None), (4, "?"), (None, "no id"), (5, "Élan")]
    items += [(10 + n, " ".join(random_words(n, n))) for n in range(2, 12)]
    docs = [
        (
            n,
            " ".join(
                random_words(n + 50, n)
                + BENCHMARK_ITEM[n : n + 10]
                + random_words(90, 3)
            ),
        )
        for n in range(21)
    ]
    docs += [
        (30 + n, "-".join(random_words(99, n) + random_words(n, n)).upper())
        for n in range(2, 12)
    ]
    docs += [
        (50, " ".join(BENCHMARK_ITEM[:9])),
        (51, None),
        (52, ""),
        (None, "NO, id"),
        (53, "élan"),
    ]
    docs += [
        (54, "ÉLAN"),
        (54, "ÉLAN"),
        (54, "other"),
        (55, " ".join(random_words(77, 60_000) + BENCHMARK_ITEM)),
    ]
    actual = collect_contamination(
        spark, docs, items, broadcast_fingerprints=broadcast_fingerprints
    )
    assert Counter(actual) == Counter(brute_force_contamination(docs, items))


def test_matches_brute_force_for_repetitive_text_with_hash_ties(spark):
    items = [(n, " ".join(random_words(n, 14, vocabulary=2))) for n in range(6)] + [
        (6, "w0 " * 12)
    ]
    docs = [
        (n, " ".join(random_words(100 + n, 80, vocabulary=2))) for n in range(60)
    ] + [(60, "w0 " * 40)]
    assert Counter(collect_contamination(spark, docs, items)) == Counter(
        brute_force_contamination(docs, items)
    )


def test_empty_tables(spark):
    assert list(collect_contamination(spark, [(1, "a b")], [])) == [(1, 2, 0, (), ())]
    assert list(collect_contamination(spark, [], [(1, "a b")])) == []


def test_winnowing_selects_under_a_third_of_ngrams(spark):
    fingerprints = winnow(
        F.split(F.lit(" ".join(random_words(3, 3000))), " "), guarantee=10, gram=5
    )
    assert 3000 / 6 < spark.range(1).select(F.size(fingerprints)).first()[0] < 3000 / 3


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, as_if_large):
    leaked_text = " ".join(BENCHMARK_ITEM[3:13])
    clean_docs = [(1, "clean"), (None, "clean"), (2, None), (2, None)]
    docs_df = table(spark, [*clean_docs, (1, leaked_text), (None, leaked_text)])
    result_df = drop_contaminated(
        docs_df, table(spark, [(1, " ".join(BENCHMARK_ITEM))], BENCHMARK_SCHEMA)
    )
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset(table(spark, clean_docs))
