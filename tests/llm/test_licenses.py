import math
import random
from collections import Counter

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpus import random_words, table, split_words
from tillhouse.llm.license_templates import FAMILY_NAMES, LicenseTemplate
from tillhouse.llm.licenses import scan_licenses
from tillhouse.sources.scratch import materialize


def find_license_name_positions(text):
    words = split_words(text)
    patterns = [
        (split_words(template.wording), template.label) for template in FAMILY_NAMES
    ]
    return tuple(
        (start, label)
        for start in range(len(words))
        for pattern, label in patterns
        if words[start : start + len(pattern)] == pattern
    )


def test_finds_every_license_name_as_consecutive_words(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public",
        "License,",
        "apache",
        "cc",
        "-by-",
        "MIT",
        "x",
        "mité",
    ]
    docs = [(doc_id, " ".join(rng.choices(fragments, k=60))) for doc_id in range(150)]
    docs += [(200, None), (201, ""), (None, "cc by"), (202, "by cc"), (202, "by cc")]
    docs += [
        (203, "public license"),
        (204, " ".join(random_words(1, 60_000)) + " MIT\nLicense"),
    ]
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in scan_licenses(table(spark, docs), FAMILY_NAMES).collect()
    )
    assert actual == Counter(
        (doc_id, len(split_words(text)), find_license_name_positions(text))
        for doc_id, text in docs
    )


def test_fuzzy_matches_require_key_phrases(spark):
    mit_notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    )
    docs = [
        (1, f"Some words first. {mit_notice}"),
        (2, mit_notice.replace("any person", "every kind human being")),
        (3, mit_notice.replace("free of charge", "for a small charge")),
        (4, "Permission is hereby granted to park here free of charge."),
        (5, "// SPDX-License-Identifier: GPL-3.0-only"),
        (6, "Licensed under CC BY-NC 4.0."),
        *(
            (10 + n, "this is a plain text of words to read and to keep")
            for n in range(40)
        ),
    ]
    matches_by_doc = {
        row.doc_id: row.matches for row in scan_licenses(table(spark, docs)).collect()
    }
    labels = {
        doc_id: {match.label for match in matches}
        for doc_id, matches in matches_by_doc.items()
        if matches
    }
    assert labels == {1: {"mit"}, 2: {"mit"}, 5: {"gpl-3.0"}, 6: {"cc-by", "cc-by-nc"}}
    assert [(match.start, match.score) for match in matches_by_doc[1]] == [(3, 1.0)]
    assert all(0.6 <= match.score < 1 for match in matches_by_doc[2])


def test_text_column_is_scanned_once(spark, written_plans):
    docs_df = materialize(table(spark, [(1, "MIT License"), (2, "plain words")]))
    written_plans.clear()
    result_df = scan_licenses(docs_df)
    assert (
        sum(
            "text:string" in plan
            for plan in [*written_plans.values(), get_physical_plan(result_df)]
        )
        == 1
    )
    assert {row.doc_id: len(row.matches) for row in result_df.collect()} == {1: 1, 2: 0}


def test_non_candidate_documents_contribute_to_idf_weights(spark):
    # The second key phrase is not in the template text, so it must appear near the match.
    template = LicenseTemplate("own", "red green blue", ("red green", "nearby"))
    docs = [
        (1, "Nearby: red green"),
        (2, "red green blue"),
        *[(3, "blue")] * 2,
        (None, None),
    ]
    actual = scan_licenses(table(spark, docs), [template]).collect()
    rare_idf = math.log(7 / 3)
    common_idf = math.log(7 / 4)
    matches = [
        (row.doc_id, match.start, match.score)
        for row in actual
        for match in row.matches
    ]
    assert matches == [
        (1, 1, pytest.approx(2 * rare_idf / (2 * rare_idf + common_idf)))
    ]
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in docs
    )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
