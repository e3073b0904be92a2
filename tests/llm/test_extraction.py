"""Tests for main-text extraction on pages with known article text. All sites and pages are synthetic."""

import functools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.alignment import find_lcs_indices
from tallyard.llm.extraction import extract_main_text
from tallyard.llm.html_lines import FURNITURE, extract_text_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def run_extraction(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return collect_rows(extract_main_text(with_conflicting_columns(pages_df)))


def make_unmarked_page(section, *paragraphs):
    lines = [
        "Welcome",
        f"All about {section}",
        *paragraphs,
        "Write to us",
        f"More {section}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    @functools.cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = find_lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


def test_aligns_long_nearly_identical_pages_efficiently():
    left = list(range(500_000))
    right = [*left[:1000], 1001, 1000, *left[1002:]]
    assert set(left) - set(find_lcs_indices(left, right)) in ({1000}, {1001})


def test_article_line_matching_footer_is_not_aligned_with_template():
    assert find_lcs_indices([1, 7, 2, 8, 2], [1, 9, 2]) == [0, 4]


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;lt; <b>b</b>c&nbsp;\n d&#233; 1 < 2<br>e<P CLASS='x>y'>f",
            ["a &lt; bc dé 1 < 2", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>s</style><!-- <p>c --><p>a<script>cut',
            ["a"],
        ),
        (
            "<nav>n</nav><div class='top ad'><div>x</div>y</div><p hidden>h<p>a<button>b</button><form>f</form>",
            ["a"],
        ),
        (
            "<header>h</header>o<article><header><h1>t</h1></header><p><b>a<p>b<aside>s</aside></article>o",
            list("tab"),
        ),
        (
            "<main><div class=has-sidebar>a</div><div id=comments><article>c</article></div></main>o",
            ["a"],
        ),
        (
            "<ul><li><a href=/>home</a><li>see <a href='/x'>this</a></ul></div></p>z<a href='cut",
            ["see this", "z"],
        ),
        ("<div><a>home</a> | <a>about</a></div><form><main><p>a</main></form>", ["a"]),
        (
            "<article><h1>t</h1><p>a</article><article><p>a much longer teaser</article>",
            ["t", "a"],
        ),
        (
            "<div>ad</div><div><div><h1>t</h1>by</div><p>the story</div><div><p>a remark</div>",
            ["t", "by", "the story"],
        ),
        (
            "<main><section><h1>t</h1><p>first part</section><section><p>b</section></main>",
            ["t", "first part", "b"],
        ),
        (
            "<a>skip</a><form><nav>n</nav><article><h1>t</h1><p>story<div class=ad>x</div></article>f",
            ["t", "story"],
        ),
        (
            "<div class='page sidebar-left'><article class=comments-open><h1>t</h1><p>a</article>s</div>",
            ["t", "a"],
        ),
        (
            "<p>the whole story<div class=sidebar><article><h1>t</h1><p>teaser</article></div>",
            ["the whole story"],
        ),
        ("<div class=cookie><h1>Your choices</h1><p>We use cookies.</div>", []),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
    ],
)
def test_extracts_text_using_markup_only(page, expected):
    assert [
        text for text, role in extract_text_lines(page) if role != FURNITURE
    ] == expected


def test_parses_deeply_nested_malformed_html_in_linear_time():
    assert (
        len(
            extract_text_lines(
                "<div><i>x" * 30_000 + "</b>" * 30_000 + "<a b='" * 30_000
            )
        )
        == 30_000
    )


def test_infers_template_from_nearest_url_without_semantic_markup(
    spark, many_partitions
):
    pages, expected = [], []
    for page_id in range(90):
        host = ("big", "big", f"small{page_id % 4}")[page_id % 3]
        section = ("news", "sport")[page_id // 45]
        article = [" ".join(prose(page_id * 10 + n, 25).split()) for n in range(3)] + [
            "Welcome"
        ] * (page_id == 7)
        article += ["A line that two neighbours happen to share."] * (
            page_id in (12, 13)
        )
        pages.append(
            (
                page_id,
                f"https://{host}.example/{section}/{page_id}#top",
                make_unmarked_page(section, *article),
            )
        )
        expected.append((*pages[-1][:2], "\n".join(article)))
    assert_same_rows(run_extraction(spark, pages), expected)


def test_handles_duplicates_shared_quotes_and_edge_cases(spark):
    def make_article(body):
        return f"<article><p>{body}</p><p>Quoted twice.</p><div>Print this page</div></article>"

    story = "A story told under two addresses."
    full_text = "Welcome\nAll about x\nalone\nWrite to us\nMore x"
    cases = [
        (1, "http://a.example/1", make_unmarked_page("x", "First."), "First."),
        (2, "http://a.example/2", make_unmarked_page("x", story), story),
        (2, "http://a.example/2", make_unmarked_page("x", story), story),
        (None, "http://A.example/2?print", make_unmarked_page("x", story), story),
        (None, "http://a.example/3", make_unmarked_page("x", "Last."), "Last."),
        (
            5,
            "http://b.example/1",
            make_article("One thing."),
            "One thing.\nQuoted twice.",
        ),
        (
            6,
            "http://b.example/2",
            make_article("Another thing."),
            "Another thing.\nQuoted twice.",
        ),
        (7, "http://c.example/", make_unmarked_page("x", "alone"), full_text),
        (8, None, make_unmarked_page("x", "alone"), full_text),
        (9, "http://d.example/1", None, ""),
        (10, "http://d.example/2", "", ""),
        (11, "no url", "<p>long line" * 20_000, "\n".join(["long line"] * 20_000)),
    ]
    assert_same_rows(
        run_extraction(spark, [case[:3] for case in cases]),
        [(*case[:2], case[3]) for case in cases],
    )


def test_consecutive_duplicates_and_short_articles_align_with_nearest_distinct_page(
    spark,
):
    first, story, last = (" ".join(prose(seed, 200).split()) for seed in range(3))
    sites = {
        "copies": [first, *[story] * 5, last],
        "briefs": [first, *(f"Brief {n}." for n in range(5)), last],
    }
    cases = [
        (
            page_id,
            f"http://{host}.example/{page_id}",
            make_unmarked_page("things" * 30, article),
            article,
        )
        for host, articles in sites.items()
        for page_id, article in enumerate(articles)
    ]
    assert_same_rows(
        run_extraction(spark, [case[:3] for case in cases]),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_input(spark):
    assert run_extraction(spark, []) == []
