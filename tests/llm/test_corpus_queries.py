"""Tests for the named corpus queries and the pipeline, using sample data and synthetic cases."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    WORD_BPE,
    make_arrow_table,
    to_multiset,
    library,
    library_ids,
)
from tests.llm.test_language import random_sentence
from tests.llm.test_licenses import find_license_name_positions
from tillhouse.llm import queries


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    result_df = query(spark, small_data)
    assert result_df.columns == expected.columns and to_multiset(result_df) == Counter(
        expected.fetchall()
    )


def test_token_digests_match_reference_tokenizer(spark, small_data):
    ids_by_doc = {
        row["doc_id"]: library_ids(row["text"])
        for row in read_parquet_rows(small_data, "documents")
    }
    offsets = dict(
        zip(
            sorted(ids_by_doc),
            accumulate(
                (len(ids_by_doc[doc_id]) + 1 for doc_id in sorted(ids_by_doc)),
                initial=0,
            ),
        )
    )
    assert to_multiset(queries.token_store(spark, small_data)) == Counter(
        (doc_id, offsets[doc_id], len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2])))
        for doc_id, ids in ids_by_doc.items()
    )
    decoded = {
        doc_id: library(WORD_BPE).decode(ids, False).encode()
        for doc_id, ids in ids_by_doc.items()
    }
    assert to_multiset(queries.bpe_round_trip(spark, small_data)) == Counter(
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(decoded[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    )


def test_license_statements_count_family_name_matches(spark, small_data):
    actual = {
        row.doc_id: row
        for row in queries.license_statements(spark, small_data).collect()
    }
    for document in read_parquet_rows(small_data, "documents"):
        row, labels_by_position = actual[document["doc_id"]], dict(
            find_license_name_positions(document["text"])
        )
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert (row.n_base, row.first_word, row.last_word) == (
            len(labels_by_position),
            *bounds,
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_position.values())))
        assert (
            set(labels_by_position.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_shards_contain_every_document(spark, small_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(small_data, "documents")
    }
    actual = queries.balanced_shards(spark, small_data).collect()
    assert {row.shard for row in actual} == set(range(8))
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )


def test_every_page_has_url_verdict_and_extracted_article_text(spark, small_data):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_parquet_rows(small_data, "pages")
    result_df = queries.page_main_text(spark, small_data).select(
        "page_id", "text", "n_chars"
    )
    assert to_multiset(result_df) == Counter(
        (p["page_id"], extract_article_text(p), len(extract_article_text(p)))
        for p in pages
    )
    assert queries.url_verdicts(spark, small_data).dropna(
        subset="verdict"
    ).count() == len(pages)


def test_language_predictions_are_accurate_on_held_out_documents(spark, small_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small_data, "documents")
    }
    held_out = (
        queries.language_predictions(spark, small_data).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.95


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_every_stage(spark, tmp_path, is_empty):
    benchmark_text = random_sentence("l0", -1)
    clean_docs = [
        (n, random_sentence(f"l{n % 2}", n, 80), f"l{n % 2}", "extra")
        for n in range(20)
    ]
    clean_docs.append((None, random_sentence("l1", 99, 30_000), None, None))
    rejected_texts = [
        None,
        "",
        "12 34",
        clean_docs[0][1],
        f"{clean_docs[1][1]} ta",
        f"{random_sentence('l0', 50)} {benchmark_text}",
    ]
    docs = [
        *clean_docs,
        clean_docs[2],
        *((100 + n, text, "l0", None) for n, text in enumerate(rejected_texts)),
    ]
    if is_empty:
        clean_docs = docs = []
    schema = "doc_id long, text string, lang string, document string"
    pq.write_table(make_arrow_table(docs, schema), tmp_path / "documents.parquet")
    pq.write_table(
        make_arrow_table([(1, benchmark_text)], BENCHMARK_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *library_ids(text)) for doc_id, text, _, _ in clean_docs
    )
