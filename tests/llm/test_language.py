import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, table
from tillhouse.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Ten synthetic languages, too many for a one-byte bitmask. All use the same alphabet.
SYLLABLES = {
    f"l{n}": ["".join(rng.choices("aeioubdgklmnrst", k=3)) for _ in range(25)]
    for n in range(10)
    for rng in [random.Random(n)]
}


def random_sentence(lang, seed, length=25):
    rng = random.Random(f"{lang} {seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_sentence(lang, n), lang) for lang in SYLLABLES for n in range(40)
    ]
    rows += [(n, random_sentence("l0", n), "l0") for n in range(40, 300)]
    rows += [
        (1, random_sentence("l1", 0), "l2"),
        (2, None, "lost"),
        (3, "no label", None),
        (4, "", "l3"),
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), sample_documents=30)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (n, random_sentence(lang, n, 8).upper(), lang)
        for lang in SYLLABLES
        for n in range(500, 520)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in predictions
    )
    assert len(predictions) == len(rows) and set(model.languages) == set(SYLLABLES)


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        f"{random_sentence('l4', 0, 20_000)} {random_sentence('l5', 0, 40_000)}"
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301", "und"),
        ("中", "l0"),
        (mixed_text, "l5"),
    ] * 2
    docs_df = table(spark, [(None, text) for text, _ in cases])
    predictions = (
        identify_languages(docs_df, model)
        .select("text", "lang_pred", "score")
        .collect()
    )
    assert Counter(row[:2] for row in predictions) == Counter(cases)
    assert all(row.score == 0 for row in predictions if row.text != mixed_text)


def test_batch_scores_match_individual_scores(model):
    texts = [
        random_sentence("l1", 1, 12_000),
        "",
        "a",
        random_sentence("l2", 1),
        "?",
        random_sentence("l3", 1, 12_000),
    ]
    individual_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    assert model.predict(pa.array(texts))[1].tolist() == individual_scores


def test_bloom_filter_false_positives_do_not_inflate_score():
    random_hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 600_000)
    saturated_model = LanguageModel.of({"noise": random_hashes})
    unseen_text = "".join(
        random.Random(0).choices([chr(0x4E00 + n) for n in range(9000)], k=30_000)
    )
    assert saturated_model.false_positive_rates[0] > 0.5
    assert saturated_model.predict(pa.array([unseen_text]))[1][0] < 0.05


def test_filter_drops_texts_with_no_known_language(spark, model):
    clean_docs = [(1, random_sentence("l7", 900)), (None, random_sentence("l8", 900))]
    docs_df = table(spark, [*clean_docs, (2, "qwxz yjpf zzxq"), (3, "123"), (4, None)])
    assert to_multiset(filter_by_language_score(docs_df, model, 0.3)) == to_multiset(
        table(spark, clean_docs)
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(1, "words"), (2, "123")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, empty_model, 0.3).collect()
    ] == [1]
    assert identify_languages(table(spark, []), empty_model).collect() == []
