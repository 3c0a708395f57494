"""Brute-force checks of spelling groups and connected components. Misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tests.helpers import to_multiset, make_df, make_sale
from tillhouse.operators.components import component_roots
from tillhouse.queries.audits import category_spelling_groups
from tillhouse.queries.dataset import SNAPSHOT


def one_edit_apart(a: str, b: str) -> bool:
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_mismatch is None:
        return abs(len(a) - len(b)) == 1
    a, b = a[first_mismatch:], b[first_mismatch:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_groups_match_brute_force(spark, dataset_of, labels):
    rng = random.Random(0)
    counts = {label: rng.randrange(1, 4) for label in labels}
    candidates = [label for label in counts if len(label) >= 4]
    groups = reference_components(
        counts, [p for p in combinations(candidates, 2) if one_edit_apart(*p)]
    )
    expected = Counter(
        (label, counts[label], min(group, key=lambda x: (-counts[x], x)), len(group))
        for label, group in groups.items()
    )
    sales = [
        make_sale(None, product_category=label)
        for label in [None, *Counter(counts).elements()]
    ]
    assert (
        to_multiset(category_spelling_groups(spark, dataset_of({SNAPSHOT: sales})))
        == expected
    )


def test_short_and_edge_case_labels_match_brute_force(spark, dataset_of):
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices("AB:😀1", k=rng.randrange(3, 7))) for _ in range(250)
    ]
    edge_cases = [
        "",
        " ",
        "TOY",
        "TOYS",
        "TOYS\t",
        "TOSY",
        "toys",
        "CAFÉ",
        "CAFE",
        "AAAA",
        "AAAAAA",
    ]
    assert_groups_match_brute_force(spark, dataset_of, random_words + edge_cases)


def test_compares_long_labels_without_truncation(spark, dataset_of, as_if_large):
    rng = random.Random(2)
    labels = []
    for length in (63, 64, 65, 128, 700):
        base_label = "".join(rng.choices("ABCDEFG", k=length))
        for pos in {0, 1, 62, 63, 64, length - 1, length}:
            prefix = base_label[:pos]
            suffix = base_label[pos:]
            variants = (
                prefix + "X" + suffix,
                prefix + suffix[1:],
                prefix + "Y" + suffix[1:],
            )
            labels += [base_label, *variants, prefix + "QZ" + suffix + "W"]
    assert_groups_match_brute_force(spark, dataset_of, labels)


def test_component_root_is_min_node_for_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 400)
    star_edges = [(nodes[200], leaf) for leaf in nodes[201:390]]
    edges = [*pairwise(nodes[:200]), *star_edges, *star_edges, (nodes[395], nodes[395])]
    components = reference_components(nodes, edges)
    expected = Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        to_multiset(component_roots(make_df(spark, edges, "a bigint, b bigint")))
        == expected
    )
