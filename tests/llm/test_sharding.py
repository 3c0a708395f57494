from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import random_words, table
from tillhouse.llm.sharding import read_shards, write_shards


@pytest.fixture
def sharded(spark, tmp_path):
    def write_and_verify_shards(docs, num_shards, **options):
        path = str(tmp_path / "shards [1]")
        write_shards(table(spark, docs), path, num_shards, **options)
        rows = read_shards(spark, path).collect()
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
        assert all(row.part == row.key == row.record == "extra" for row in rows)
        by_shard = defaultdict(list)
        for row in rows:
            by_shard[row.shard].append(row)
        for shard_rows in by_shard.values():
            assert sorted(row.slot for row in shard_rows) == list(
                range(len(shard_rows))
            )
        assert set(by_shard) <= set(range(num_shards))
        return by_shard

    return write_and_verify_shards


def size(rows):
    return sum(len((row.text or "").encode()) + 1 for row in rows)


def test_splits_hot_duplicates_and_colocates_other_duplicates(sharded):
    docs = [(n, " ".join(random_words(n // 3, 1 + n // 3 % 20))) for n in range(1500)]
    docs += [(2000 + n, "é" * 35) for n in range(1500)] + [(7, "r" * 70)] * 1500
    docs += [(None, None), (None, ""), (1, None)]
    by_shard = sharded(docs, 8, tolerance=0.05, part_bytes=15_000)
    mean_bytes = sum(map(size, by_shard.values())) / 8
    assert all(
        abs(size(by_shard[shard]) - mean_bytes) <= 0.05 * mean_bytes
        for shard in range(8)
    )
    shards_per_text = Counter(
        text for rows in by_shard.values() for text in {row.text for row in rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {
        "é" * 35,
        "r" * 70,
    }


def test_document_larger_than_a_shard_is_not_split(sharded):
    by_shard = sharded([(1, "x" * 500_000), (2, "a"), (3, "b")], 4)
    assert max(map(size, by_shard.values())) == 500_001


def test_empty_input_produces_no_shards(sharded):
    assert sharded([], 4) == {}
