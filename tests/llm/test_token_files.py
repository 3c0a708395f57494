import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from tests.helpers import LARGE_DATA_CONF
from tests.llm.corpus import library_ids, table
from tillhouse.llm.token_files import (
    read_format,
    read_index,
    read_token_files,
    write_token_files,
)
from tillhouse.session import temporary_settings

PHRASES = [
    f"The shop in town {n} opens early and closes late on Sundays." for n in range(40)
]
DOCS = [
    (n * 7 % 600, " ".join(random.Random(n).choices(PHRASES, k=3))) for n in range(600)
]
DOCS += [
    (None, "no id"),
    (-1, None),
    (5, ""),
    (700, "x"),
    (700, "x"),
    (701, "long text " * 50_000),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "a store [1]")
    with temporary_settings(spark, LARGE_DATA_CONF):
        write_token_files(table(spark, DOCS), path, end_id=2)
    return path


def test_round_trips_all_documents_in_id_order(spark, store):
    rows = sorted(read_token_files(spark, store).collect(), key=lambda row: row.start)
    expected = Counter((doc_id, (*library_ids(text), 2)) for doc_id, text in DOCS)
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted(
        n for n, _ in DOCS if n is not None
    ) + [None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list(Path(store, "frames").glob("*.bin"))) > 1


def test_reads_only_selected_documents_and_ignores_orphan_files(spark, store):
    Path(store, "frames", "0000000000-of-a-failed-task.bin").write_bytes(
        b"made-up rubbish"
    )
    selected_df = read_index(spark, store).filter("doc_id IN (14, 16, 599)")
    actual = {
        row.doc_id: row.ids
        for row in read_token_files(spark, store, selected_df).collect()
    }
    assert actual == {
        n: library_ids(text) + [2] for n, text in DOCS if n in (14, 16, 599)
    }


def test_dictionary_improves_short_document_compression_and_is_validated(spark, store):
    codec = read_format(spark, store)
    entry = read_index(spark, store).filter("doc_id = 14").first()
    (ids,) = codec.read(entry.file, entry.offset, [entry.n_bytes])
    assert ids.dtype == np.uint16 and entry.n_bytes < len(
        zstandard.compress(ids.tobytes())
    )
    with pytest.raises(ValueError, match="another dictionary"):
        replace(codec, dictionary=b"").read(entry.file, entry.offset, [entry.n_bytes])


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_corpus_too_small_for_dictionary_training(spark, tmp_path, docs):
    write_token_files(table(spark, docs), str(tmp_path), end_id=70_000)
    rows = read_token_files(spark, str(tmp_path)).collect()
    assert [row.ids for row in rows] == [[70_000]] * len(docs)
