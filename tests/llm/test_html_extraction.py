import html
import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tickwright.llm import jobs
from tickwright.llm.html_extraction import (
    lcs_mask,
    extract_main_text,
    extract_main_lines,
)
from tickwright.llm.html_lines import parse_page_lines

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page templates whose markup does not distinguish the article from boilerplate.
TEMPLATES = {
    "flat": "<p>Welcome to {host}</p><p>We use cookies.</p>{article}<p>All rights reserved</p>",
    "nested": "<div><div>Home</div><div>Offers of {host}</div></div><div>{article}</div>"
    "<div><p>Subscribe to our letter, which comes every week.</p></div>",
}
MARKUP = [
    *'<>/&; "=!-',
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<script>",
    "<!--",
    "<![",
    "&#",
    "<a",
]


def extract_without_neighbours(page):
    return " ".join(
        line.text for line in extract_main_lines(parse_page_lines(page), [])[0]
    )


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for value in left:
        prev_row = list(row)
        for j, candidate in enumerate(right):
            row[j + 1] = max(
                row[j], prev_row[j + 1], prev_row[j] + (value == candidate)
            )
    lcs = np.array(left)[lcs_mask(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(lcs) == row[-1] and all(value in right_iter for value in lcs)


@given(
    st.lists(st.sampled_from(MARKUP) | st.text(max_size=3), max_size=25).map("".join)
)
def test_arbitrary_input_yields_whitespace_normalized_text(page):
    assert extract_without_neighbours(page) == " ".join(
        extract_without_neighbours(page).split()
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;\n <b>c</b>d<br>e<p>f", "a&b <p> é cd e f"),
        (
            '<title>t</title><script>var t="</p>x"</script><style>p{}</style><!-- c -->a',
            "a",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            '<div>x</div><article><p>a</p><div class="userComments"><p>c</div><p>b</article>',
            "a b",
        ),
        (
            "<article><header><h1>a</h1><p>by x</p></header><p><a href=/>b</a></p></article>",
            "a b",
        ),
        (
            '<div class="has-sidebar"><p>a</p><p hidden>h</p><div id="cookie-bar">c</div></div>',
            "a",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/>Shop</a></ul><p>see <a href=/>it</a>",
            "see it",
        ),
        ('<p>a <span class="ad">buy <span>it</span> now</span> b</p>', "a b"),
        (
            "<div><p>the article</div><div><div><p>c1</div><div><p>c2</div></div>",
            "the article",
        ),
        (
            "<div><p>the first</div><div><p>two</div><div><p>three</div>",
            "the first two three",
        ),
        pytest.param(
            f"<![<>a&#{'0' * 5000}98;&#{'9' * 5000};", "ab\ufffd", id="damaged"
        ),
        ('<p>a<div class="cut', "a"),
        ("<p>a<!-- cut <p>off", "a"),
        (
            "<form><main><article><p>a</p><article>c</article></article></main><p>f</form>",
            "a",
        ),
        (
            '<p>the whole article</p><div class="post-date">May</div>',
            "the whole article May",
        ),
        (
            "<div>buy</div><div><p>the article</p>ends</div><div>bye</div>",
            "the article ends",
        ),
    ],
)
def test_page_without_neighbours_uses_markup_heuristics(page, text):
    assert extract_without_neighbours(page) == text


@pytest.mark.parametrize(
    "opening", ["<main>", '<div role="main">', '<div class="post">', "<div>"]
)
@pytest.mark.parametrize(
    "ending",
    [
        "<section><p>two</p></section><section><p>three</p></section>",
        "<section><div><p>two</div></section><section><div><p>three</div></section>",
        "<table><tr><td>two</td></tr><tr><td>three</td></tr></table>",
    ],
)
def test_article_keeps_trailing_sections_and_tables(opening, ending):
    assert (
        extract_without_neighbours(f"{opening}<p>a long intro</p>{ending}")
        == "a long intro two three"
    )


@pytest.mark.parametrize("opening", ["<main>", '<div class="post">'])
def test_explicit_article_keeps_trailing_blocks_with_same_structure(opening):
    page = f"{opening}<p>a long intro</p><div><p>two</div><div><p>three</div>"
    assert extract_without_neighbours(page) == "a long intro two three"


def test_removes_teasers_with_article_like_class_names():
    teasers = '<div class="post-teaser"><p>t1</div><div class="post-teaser"><p>t2</div>'
    assert (
        extract_without_neighbours(f"<div><p>all of the long article</div>{teasers}")
        == "all of the long article"
    )


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<div>", "<li><ul>", "<i></b>", "<a b='"]
)
def test_repeated_unclosed_markup_parses_quickly(unit):
    start_time = time.process_time()
    assert extract_without_neighbours("<b><p>text" + unit * 50_000) == "text"
    assert time.process_time() - start_time < 10


def test_removes_unmarked_boilerplate_shared_with_neighbours(spark, as_if_large):
    rng, rows, expected = Random(5), [], {}

    def add_page(url, page, expected_text):
        expected[len(rows)] = expected_text
        rows.append((len(rows), url, page))

    for name, template in TEMPLATES.items():
        for page_num in range(60):
            blocks = [
                corpus.prose(rng, 9),
                "A sentence in every article.",
                f"End {page_num}.",
            ]
            blocks += (
                [f"line {n % 7}" for n in range(30_000)] + [f"{page_num}"]
                if page_num < 2
                else []
            )
            page = template.format(
                host=name, article="".join(f"<p>{b}</p>" for b in blocks)
            )
            for query in ("", "?copy")[: 1 + (page_num == 30)]:
                add_page(
                    f"http://{name}.example/{page_num:03}{query}",
                    page,
                    " ".join(blocks),
                )
    for section, page_num in ("a", 1), ("a", 2), ("b", 1), ("b", 2):
        text = f"text {section}{page_num}"
        add_page(
            f"http://two.example/{section}/{page_num}",
            f"<p>About {section}<p>{text}",
            text,
        )
    add_page(
        "http://lonely.example/",
        "<p>We use cookies.</p><p>own</p>",
        "We use cookies. own",
    )
    add_page(None, "<p>same</p><p>one</p>", "same one")
    add_page(None, "<p>same</p><p>two</p>", "same two")
    add_page("http://flat.example/010x", None, "")
    add_page("http://flat.example/020x", "", "")

    pages = spark.createDataFrame(
        [*rows, rows[5], (None, "http://x/", "no id")], PAGES_SCHEMA
    )
    actual = collect_by_id(
        extract_main_text(corpus.with_conflicting_columns(pages)), "page_id"
    )
    assert {page_id: row["text"] for page_id, row in actual.items()} == expected
    assert actual[5]["n_shared_lines"] == 3
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in corpus.read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = {
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
    assert (
        collect_by_id(
            jobs.page_texts(spark, sample_dir).drop("n_shared_lines"), "page_id"
        )
        == expected
    )
