import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.corpus import to_multiset, lowercase_ascii, random_words, table
from tillhouse.llm import group_matrix
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tillhouse.llm.shingles import count_private_shingles
from tillhouse.operators.joins import lookup


def make_shingles(text, width):
    words = re.findall("[^ \t-\r]+", lowercase_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(docs, width, threshold_pct):
    shingle_sets = [make_shingles(text, width) for _, text in docs]
    clusters = [{index} for index in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and j not in clusters[i]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    for (doc_id, _), shingles, members in zip(docs, shingle_sets, clusters):
        ids = {docs[index][0] for index in members} - {None}
        yield doc_id, len(shingles), min(ids, default=None)


def apply_random_edits(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [f"e{seed}x{i}"] * rng.randrange(2)
    return edited


def make_mixed_corpus():
    passage = random_words(1, 60)
    chain = random_words(2, 400)
    texts = [apply_random_edits(random_words(3, 120), n, n % 7) for n in range(120)]
    texts += [
        apply_random_edits(random_words(10 + n // 4, 20 + 3 * (n // 4)), n, n % 4)
        for n in range(160)
    ]
    texts += [chain[start : start + 100] for start in range(0, 120, 6)]
    texts += [passage + random_words(200 + n, n // 2) for n in range(40)]
    texts += [random_words(300 + n, 30, vocabulary=2) for n in range(40)]
    texts += [random_words(4, length) for length in (19, 20, 23, 27)]
    docs = [(n * 37 % 1000, " ".join(text)) for n, text in enumerate(texts)]
    docs += [
        (2000, None),
        (2001, ""),
        (2002, " \t"),
        (2003, "A  b"),
        (2004, "a\x0bB"),
        (2005, "a"),
    ]
    docs += [
        (2006, "É"),
        (2007, "é"),
        (None, "a b"),
        (None, "no id"),
        (2008, "x"),
        (2008, "x"),
    ]
    long_doc = random_words(5, 30_000)
    return [
        *docs,
        (2008, "a"),
        (2009, " ".join(long_doc)),
        (2010, " ".join(long_doc[:2000] + long_doc)),
    ]


@pytest.mark.parametrize(
    "width, percent, options",
    [(4, 85, {}), (5, 80, {"crowd": 10**6, "block_tokens": 512})],
)
def test_clusters_match_brute_force(spark, width, percent, options):
    docs = make_mixed_corpus()
    clusters_df = cluster_near_duplicates(table(spark, docs), width, percent, **options)
    actual = to_multiset(clusters_df.select("doc_id", "n_shingles", "component_id"))
    assert actual == Counter(brute_force_clusters(docs, width, percent))


def test_large_groups_compared_in_blocks_match_brute_force(spark, as_if_large):
    docs = [
        (n, " ".join(apply_random_edits(random_words(3, 150)[n % 5 * 9 :], n, n % 3)))
        for n in range(150)
    ]
    clusters_df = cluster_near_duplicates(
        table(spark, docs), 4, 85, crowd=3, block_tokens=512
    )
    actual = to_multiset(clusters_df.select("doc_id", "n_shingles", "component_id"))
    assert actual == Counter(brute_force_clusters(docs, 4, 85))


def collect_components(spark, minhashed_sets):
    """Cluster (MinHash value, token set) pairs and return each component's sorted input indices."""
    rows = [
        (n, sorted(tokens), len(tokens), [minhash], 0)
        for n, (minhash, tokens) in enumerate(minhashed_sets)
    ]
    schema = (
        "node long, tokens array<long>, size long, signature array<long>, private long"
    )
    members = {}
    for node, component in group_matrix.find_similarity_components(
        table(spark, rows, schema), 80
    ).collect():
        members.setdefault(component, []).append(node)
    return sorted(map(sorted, members.values()))


def test_large_group_neighbors_are_not_looked_up_per_member(spark, monkeypatch):
    match_counts = []

    def lookup_spy(left_df, right_df, keys, *args, **kwargs):
        joined_df = lookup(left_df, right_df, keys, *args, **kwargs)
        if "size_class" in keys:
            match_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(group_matrix, "lookup", lookup_spy)
    large_group = [(-1, {*range(40), 1000 + n}) for n in range(400)]
    neighbors = [
        (-2 - n, {*range(40), *range(2000 + 10 * n, 2010 + 10 * n)}) for n in range(100)
    ]
    expected = [list(range(400)), *([n] for n in range(400, 500))]
    assert collect_components(spark, large_group + neighbors) == expected
    assert match_counts and sum(match_counts) <= 10 * len(large_group + neighbors)


def test_large_group_links_to_smaller_and_larger_sets_and_groups(spark):
    minhashed_sets, expected = [], []
    for case_index, (set_size, num_copies) in enumerate(
        product((79, 80, 125, 126), (1, 35, 40, 45))
    ):
        first_node = len(minhashed_sets)
        start = 1000 * case_index
        minhashed_sets += [(-1 - start, range(start, start + 100))] * 40
        minhashed_sets += [(-2 - start, range(start, start + set_size))] * num_copies
        nodes = list(range(first_node, len(minhashed_sets)))
        expected += [nodes] if set_size in (80, 125) else [nodes[:40], nodes[40:]]
    assert collect_components(spark, minhashed_sets) == expected


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    docs = list(enumerate(text for _, text in make_mixed_corpus()))
    shingle_sets = {
        n: make_shingles(text, 5)
        for text, n in {text: n for n, text in docs[::-1]}.items()
    }
    expected = Counter(
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    )
    pairs_df = find_similar_pairs(table(spark, docs)).select(
        "doc_id", "other_doc_id", "jaccard"
    )
    assert to_multiset(pairs_df) == expected


def test_counts_private_shingles_across_batches_and_buckets(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    docs = [
        (rng.getrandbits(64) - 2**63, rng.sample(hashes, n % 30)) for n in range(60)
    ]
    doc_freq = Counter(shingle for _, shingles in docs for shingle in shingles)
    expected = Counter(
        owner
        for owner, shingles in docs
        for shingle in shingles
        if doc_freq[shingle] == 1
    )
    df = table(spark, docs + docs[:20], "owner long, shingles array<long>")
    assert (
        dict(count_private_shingles(df, total=900, bucket_shingles=100).collect())
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text = " ".join(random_words(1, 80))
    other_text = " ".join(random_words(2, 80))
    expected = [
        (1, text),
        (1, "same id"),
        (None, other_text),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicates = [
        (1, text),
        (2, text),
        (None, text),
        (3, f"{text} more"),
        (None, other_text),
    ]
    docs_df = table(spark, duplicates + expected)
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns and to_multiset(result) == to_multiset(
        table(spark, expected)
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        cluster_near_duplicates(table(spark, []), percent=0)
