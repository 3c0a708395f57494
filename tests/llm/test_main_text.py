from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import PAGE_SCHEMA, to_multiset, table
from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.html_lines import extract_candidate_lines
from tillhouse.llm.main_text import extract_main_text


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        ("plain < text", ["plain < text"]),
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p>e", ["a bc &lt; é", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        ("<header>h</header><nav>n</nav><div>x</div><aside>s</aside><footer>f", ["x"]),
        (
            '<p class="ad">buy<p>x<div id="cookieBar">ok</div><form>mail</form>y',
            ["x", "y"],
        ),
        ('<div class="has-sidebar shadow">x<span hidden>no</span></div>', ["x"]),
        (
            "<div>out</div><article><header><h1>t</h1>by me</header><p>x</article>",
            ["t", "x"],
        ),
        (
            '<article>x</article><div id="comments"><article>first!</article></div>',
            ["x"],
        ),
        ("<form><div>label</div><article>x<form>mail</form></article></form>", ["x"]),
        ('<ul><li><a href="/">home</a><li>see <a href="/">this</a></ul>', ["see this"]),
        ('<article><p><a href="/">a source</a></p></article>', ["a source"]),
        ("<article><b><p>x</b>y</p></div></article><p>z", ["xy"]),
        (
            "<div>ad</div><div><h1>t</h1><p>the story</div><div><p>hi</div>",
            ["t", "the story"],
        ),
        ("<td><h1>t</h1>the story</td><td><article>hi</article>", ["t", "the story"]),
        (
            "<div><h1>t</h1><p>by</p></div><div>the story</div>",
            ["t", "by", "the story"],
        ),
        (
            "<article><div><h1>t</h1><p>the story</div>ends</article>",
            ["t", "the story", "ends"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("x" + "<a " * 50_000, ["x"]),
        ("<div>" * 50_000 + "x" + "</i>" * 50_000, ["x"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_splits_html_into_lines_and_removes_boilerplate(html, expected):
    assert [line.text for line in extract_candidate_lines(html)] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a> </a> <b> </b> <nav> < > x &".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(line.text for line in extract_candidate_lines("".join(fragments)))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


def get_actual_and_expected(spark, cases):
    pages_df = table(spark, [(None, url, html) for url, html, _ in cases], PAGE_SCHEMA)
    actual = to_multiset(extract_main_text(pages_df).select("url", "text"))
    return actual, Counter((url, text) for url, _, text in cases)


def make_unmarked_page(section, story):
    return f"<div>Welcome to {section}</div><p>{story}</p><p>More of {section} every day</p>"


def test_removes_section_templates_across_partitions(spark, as_if_large):
    cases = [
        (f"http://a.org/{section}/{n}", make_unmarked_page(section, story), story)
        for section in ("news", "sport", "travel")
        for n in range(15)
        for story in [f"Story {n} about {section}"]
    ]
    actual, expected = get_actual_and_expected(spark, cases)
    assert actual == expected


def test_preserves_text_of_duplicates_single_page_hosts_and_article_tags(spark):
    full_text = "Welcome to x\nalone\nMore of x every day"
    long_text = " ".join(["long"] * 200_000)
    article = "<article><p>{}</p><p>A quoted line</p><div>Print this</div></article>"
    cases = [
        ("http://a.org/1", make_unmarked_page("x", "the first"), "the first"),
        ("http://a.org/1", make_unmarked_page("x", "the first"), "the first"),
        ("http://a.org/2", make_unmarked_page("x", "the second"), "the second"),
        ("http://a.org/2?utm=1", make_unmarked_page("x", "the second"), "the second"),
        ("http://a.org/3", make_unmarked_page("x", long_text), long_text),
        ("http://a.org/4", None, ""),
        ("http://a.org/5", "", ""),
        ("http://b.org/1", make_unmarked_page("x", "alone"), full_text),
        (None, make_unmarked_page("x", "alone"), full_text),
        ("http://c.org/1", article.format("one story"), "one story\nA quoted line"),
        ("http://c.org/2", article.format("another"), "another\nA quoted line"),
    ]
    actual, expected = get_actual_and_expected(spark, cases)
    assert actual == expected


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()
