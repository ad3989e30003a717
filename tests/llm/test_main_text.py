"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.html_blocks import extract_text_blocks
from starsift.llm.labelled_pages import generate_labelled_pages
from starsift.llm.main_text import extract_main_text, train_block_tree
from tests.building import table
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.building import read_column_by_key, random_text, with_conflicting_columns

TITLE = "Tea & <cake> for two"
PARAGRAPHS = [random_text(60, 1), "Short.", random_text(25, 2), random_text(90, 3)]
TEMPLATE_VALUES = {
    "title": html.escape(TITLE),
    "body": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "sections": "".join(
        f"<section><div><p>{paragraph}</p></div></section>" for paragraph in PARAGRAPHS
    ),
    "lines": "<br><br>".join(PARAGRAPHS),
    "links": "".join(f'<li><a href="/{i}">{random_text(2, i)}</a>' for i in range(5)),
    "blurb": random_text(30, 4),
    "remark": random_text(70, 5),
}
PAGE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{blurb}</aside><footer>Filed under tea</footer></article><section id="comments">
        <article><p>{remark}</p></article></section><form><p>{blurb}</p></form></main><footer>{blurb}</footer>""",
    "named": """<div class="cookieBanner">{blurb}</div><div class="page has-sidebar"><ul id="menu">{links}</ul>
        <div class="post"><h1 class="post-header">{title}</h1><div class="ad-slot">{blurb}</div>{body}</div>
        <div class="comment"><p>{remark}</p></div><div class="sidebar"><p>{remark}</p></div></div>""",
    "unnamed": """<div class="k1"><ul>{links}</ul></div><div class="k2">{blurb} <a href="/ok">OK</a></div>
        <div class="k3"><h1>{title}</h1>{body}</div><div class="k4"><h3>Your say</h3><div><a href="/u">Ann</a>
        <p>{remark}</p></div></div><div class="k5"><ul>{links}</ul><p>{blurb}</p></div>""",
    "sections": """<article class="has-comments tag-social"><header><h1>{title}</h1></header>{sections}</article>
        <section><article><b>Ann</b><p>{remark}</p></article><article><b>Bob</b><p>{blurb}</p></article></section>""",
    "title apart": """<nav>{links}</nav><div><h1>{title}</h1><div class="entry-content">{body}</div></div>{blurb}""",
    "bare": "<h1>{title}</h1>{body}",
    "table in a form": """<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{lines}<td><h4>More</h4>
        <ul>{links}</ul></table><p>{blurb}</form>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<P>a\n <B>b</b>c&nbsp;&lt;&#233;&#x1F600;&amp;amp;<br/>d<p>e",
            ["a bc <é😀&amp;", "d", "e"],
        ),
        (
            '<script>x = "</p>"</script><style>p {}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        ('<a title="1 > 0" href=/>x</a> 1 < 2 <3', ["x 1 < 2 <3"]),
        (
            '<div hidden><p>no</div><p style="display: none">no</p><svg><text>no</text></svg>yes',
            ["yes"],
        ),
        (
            "</div></p><b>one<p>two</b> three</h3><script>never closed",
            ["one", "two three"],
        ),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000 + "<a " * 20_000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=["text", "code", "brackets", "hidden", "broken", "deep", "numbers"],
)
def test_extracts_text_blocks(markup, texts):
    assert [block[0] for block in extract_text_blocks(markup)] == texts


def test_word_count_and_link_density():
    assert [
        block[1:4]
        for block in extract_text_blocks('<h2>ab <a href="/">cd ef</a> gh</h2>x')
    ] == [(4, 0.5, 2), (1, 0, 0)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> </h2> <b> </b> </a> <td> </body> <br> w".split()
        )
    )
)
def test_arbitrary_tag_nesting_preserves_text(parts):
    assert "".join(
        block[0] for block in extract_text_blocks("".join(parts))
    ) == "w" * parts.count("w")


def test_tree_generalizes_to_unseen_layouts(spark, tree):
    pages = table(
        spark,
        "name string, html string",
        [
            (name, template.format(**TEMPLATE_VALUES))
            for name, template in PAGE_TEMPLATES.items()
        ],
    )
    expected = [(name, "\n".join([TITLE, *PARAGRAPHS])) for name in PAGE_TEMPLATES]
    assert_same_rows(extract_main_text(pages, tree).select("name", "text"), expected)


def test_precision_and_recall_on_held_out_pages(spark, tree):
    held_out = generate_labelled_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "wanted"
    )
    rows = extract_main_text(held_out, tree).collect()
    word_counts = Counter(word for row in rows for word in row.text.split())
    assert word_counts["article"] > 0.97 * word_counts.total()
    assert word_counts["article"] > 0.97 * sum(len(row.wanted.split()) for row in rows)


def test_tree_fits_training_labels(spark):
    rows = [
        (f'<p>{random_text(20, i)}</p><p><a href="/">link {i}</a></p>', f"link {i}")
        for i in range(30)
    ]
    labelled = table(spark, "html string, text string", [*rows, (None, None)])
    assert_same_rows(
        extract_main_text(labelled, train_block_tree(labelled)), [*rows, (None, "")]
    )
    assert train_block_tree(labelled.limit(0)) is True


def test_extracts_edge_case_pages_without_shuffle(spark, tree):
    paragraphs = [random_text(50, seed) for seed in range(5000)]
    rows = [(None, ""), (None, ""), ("", ""), ("<nav>menu</nav>", "")]
    rows.append(("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)))
    pages = with_conflicting_columns(
        table(spark, "html string, wanted string", rows), "text", "blocks", "row"
    )
    extracted = extract_main_text(pages, tree)
    assert extracted.columns == pages.columns and "Exchange" not in get_executed_plan(
        extracted
    )
    assert_same_rows(extracted.select("html", "text"), rows)
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_query_extracts_article_text(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    texts = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_key(
            data_dir, "pages", "page_id", "html"
        ).items()
    }
    assert_same_rows(
        queries.page_texts(spark, data_dir).drop("url"),
        [(page_id, text, len(text)) for page_id, text in texts.items()],
    )
