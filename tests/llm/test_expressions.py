from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm.corpus import to_multiset, lowercase_ascii, table, split_words
from tillhouse.llm.expressions import ascii_lower, tokenize_words


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        None,
        "",
        " ",
        "É",
        "AÉz",
        "AÉz",
        "İIKK Σ\nZ😀A",
        "".join(characters[:128]),
    ]
    texts += [
        "".join(characters),
        "Q".join(characters[:2000]),
        "É".join(characters[:128]),
    ]
    text_col = F.col("text")
    actual = (
        table(spark, enumerate(texts))
        .select(ascii_lower(text_col), tokenize_words(text_col))
        .collect()
    )
    expected = Counter(
        (text and lowercase_ascii(text), tuple(split_words(text))) for text in texts
    )
    assert (
        Counter((lowercased, tuple(words)) for lowercased, words in actual) == expected
    )


def test_ascii_lower_matches_translate_for_invalid_utf8(spark):
    # Synthetic byte sequences that are deliberately invalid UTF-8.
    invalid_rows = [
        (b"A\xc3\x89\xffB",),
        (b"\xc3\x89\xe2\x82Z Y",),
        (b"\xed\xa0\x80Q\xc3\x89\xf0\x9f",),
    ]
    docs_df = table(spark, invalid_rows, "text binary")
    text_col = F.col("text").cast("string")
    expected = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    assert to_multiset(docs_df.select(F.hex(ascii_lower(text_col)))) == to_multiset(
        docs_df.select(F.hex(expected))
    )


def test_tokenize_words_avoids_translate_and_negated_ranges(spark):
    plan = get_physical_plan(
        spark.range(1).select(tokenize_words(F.col("id").cast("string")).alias("words"))
    )
    assert "translate(" not in plan and r"[^\x00" not in plan
