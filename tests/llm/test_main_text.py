"""Tests for main-text extraction across page layouts. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.html_tokens import tokenize
from riskloom.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from riskloom.llm.tables import read_table
from tests.comparing import assert_same_rows, collect_expr, create_table
from tests.llm.made_up import generate_text, read_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 150)
LINKS = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in generate_text(4, 8).split()
)
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><div class='cookie-notice'><p>{NOISE}</p></div><main><article><h1>Title</h1>"
        f"<div class=share><a>Share</a></div><p>{FIRST}</p><aside><p>{NOISE}</p></aside><p>{SECOND}</p>"
        f"<form><label>Mail</label><input></form><p>End.</p></article><section id=comments><article><p>{NOISE}</p>"
        f"</article></section></main><footer>{NOISE}</footer>"
    ),
    "unnamed comments": (
        f"<div><p>{SECOND}</div><article><header><h1>Title</h1></header><p>{FIRST}<div class='ad-slot'><div><div>Buy"
        f"</div></div></div><ul><li>{SECOND}<li>End.</ul></article><div><div><p>{NOISE}</div></div>"
    ),
    "divisions": (
        f"<body class='has-sidebar'><div><div>Welcome back</div><div><ul>{LINKS}</ul></div></div><div><div><h2>Title"
        f"</h2><p>{FIRST}<p>{SECOND}<p>End.</div></div><div><div><div>All rights reserved</div></div></div>"
    ),
    "broken": (
        f"<![weird]><TITLE>Tab</TITLE><style>p{{}}</style></b><P>Title</P><!-- <p>{NOISE}</p> --><p><b>{FIRST}<br>"
        f"<script>x = '</p>{NOISE}'</script><p hidden>{NOISE}</p><p>\n {SECOND} \t<p>E<i>n</i>d.<a href='cut off"
    ),
    "all in a form": (
        f"<a href='#top'>Skip</a><form><nav><ul>{LINKS}</ul></nav><div><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End.</div>"
        f"<div class=sidebar><p>{NOISE}</div></form>"
    ),
    "all in a widget": (
        f"<div class='widget blog'><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End.</div>"
        f"<div class=sidebar><div class=widget><p>{NOISE}</div></div>"
    ),
    "wrapped with its sidebar": (
        f"<div class='content-sidebar-wrap'><article><h1>Title</h1><p>{FIRST}<form><p>{NOISE}</form><p>{SECOND}<p>End."
        f"</article><div class=sidebar><p>{NOISE}</div></div>"
    ),
    "topics as classes": (
        f"<p>Welcome<article class='post tag-cookies category-social'><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End."
        f"</article><article class='comment'><p>{NOISE}</article>"
    ),
}


@pytest.fixture(scope="module")
def weights(spark, small_dir) -> TokenWeights:
    return fit_token_weights(label_by_markup(read_table(spark, small_dir, "pages")))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(weights, layout):
    assert weights.main_text(LAYOUTS[layout]) == f"Title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
    for token in tokenize(LAYOUTS[layout]):
        assert weights.score(token) < 0 if token.tag else weights.score(token) >= 0


@pytest.mark.parametrize(
    "page",
    [
        "<form><h1>Sign in</h1><label>Name</label><input></form>",
        f"<div class=sidebar><h3>About</h3><p>{NOISE}</div>",
        f"<form><section id=comments><article><h1>Reply</h1><p>{NOISE}</article></section></form>",
        f"<article></article><div class=sidebar><article><p>{NOISE}</article></div>",
    ],
    ids=["form", "sidebar", "comments", "empty article"],
)
def test_boilerplate_only_page_returns_empty_text(weights, page):
    assert weights.main_text(page) == ""


def test_decodes_html_entities_and_handles_deeply_nested_long_pages(weights):
    assert (
        weights.main_text("<p>a&amp;b &lt;p&gt; &#233;&#xE9; x<br>y 1 < 2")
        == "a&b <p> éé x y 1 < 2"
    )
    assert weights.main_text("<div>" * 20_000 + f"<p>{FIRST}" * 3_000) == "\n\n".join(
        [FIRST] * 3_000
    )


def test_fitted_weights_exclude_text_labelled_as_boilerplate(spark):
    page = f"<p>{FIRST}</p><div><blockquote>{SECOND}</blockquote></div>"
    fitted_weights = fit_token_weights(
        create_table(
            spark,
            [(page, FIRST)] * 50 + [(None, None)],
            "html string, main_text string",
        )
    )
    assert TokenWeights().main_text(page) == f"{FIRST}\n\n{SECOND}"
    assert fitted_weights.main_text(page) == FIRST


def test_job_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = []
    for page in read_rows(corpus_dir, "pages"):
        article = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page["html"] or "")
        )
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(jobs.page_main_text(spark, corpus_dir), expected)


def test_handles_unlabelled_pages_duplicates_and_empty_input(spark):
    pages_df = create_table(
        spark,
        [("<p>Hi</p>", 1), ("<p>Hi</p>", 1), (None, None)],
        "html string, text int",
    )
    fitted_weights = fit_token_weights(label_by_markup(pages_df))
    assert sorted(
        collect_expr(extract_main_text(pages_df, fitted_weights), "text")
    ) == ["", "Hi", "Hi"]
    assert extract_main_text(pages_df.limit(0), fitted_weights).count() == 0
