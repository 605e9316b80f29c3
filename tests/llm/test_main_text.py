"""Tests for main text extraction. All pages, articles and reader comments are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siptally.llm.main_text import extract_main_text, fit_block_weights, label_blocks
from siptally.llm.min_cut import minimum_cut
from siptally.llm.queries import page_texts
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows, physical_plan, table_rows
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns

FIRST_PARAGRAPH = "The harbour froze in January, and for six weeks no boat could leave the town at all."
SECOND_PARAGRAPH = "When the thaw came, the fishermen found that the pier had moved by nearly two metres."
COMMENT_TEXT = (
    "I have lived there for thirty years and never seen anything like it, believe me. "
    * 3
)
ARTICLE_HTML = f"<h1>A hard winter</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody left.</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/x>Contact</a></ul>"
COMMENT_HTML = f"<div class=d><div>Kim, 3 March</div><p>{COMMENT_TEXT}</p></div>"
ARTICLE_BLOCKS = ["A hard winter", FIRST_PARAGRAPH, "Nobody left.", SECOND_PARAGRAPH]

PAGES = {
    "landmarks": f"""<header><h1>The Gazette</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_TEXT}</aside><footer>Filed under weather</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>""",
    "class names": f"""<body class="has-sidebar"><div class=cookieBanner><p>{COMMENT_TEXT}</p></div>
        <div class="content-sidebar-wrap"><div class="post-body">{ARTICLE_HTML}<div class=ad>{FIRST_PARAGRAPH}</div>
        </div><div class=sidebar><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "no hints": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div>
        <div><div><p>© The Gazette. All rights reserved.</p></div></div>""",
    "tables": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a> 2014</table>",
    "form around all": f"""<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>
        <form><p>Tell us what you think.</p><textarea>{COMMENT_TEXT}</textarea></form>""",
    "unclosed tags": f"""<head><title>x</title><script>var a = "</p><p>b";</script><article>
        <header><h1>A hard winter</h1><p>By our staff</p></header><p><b>{FIRST_PARAGRAPH}<br><p>Nobody
        <!-- <p>no --><i>left</i>.<p hidden>{COMMENT_TEXT}<p>{SECOND_PARAGRAPH}</b>{MENU_HTML}</article><div cla""",
    "unmarked comments": f"""<div class=a>{MENU_HTML}</div><div class=b>{ARTICLE_HTML}</div>
        <div class=c>{COMMENT_HTML * 6}</div><div class=e>We use cookies. {FIRST_PARAGRAPH}</div>""",
    "article in parts": f"""<div class=part><h1>A hard winter</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div><a href=/buy>Buy warm boots today, and get a second pair free.</a></div>
        <div class=part><p>Nobody left.</p><p>{SECOND_PARAGRAPH}</p></div><div>{MENU_HTML}</div>""",
}

# Layouts with misleading class or tag names, or with boilerplate hints on non-block elements.
MISLEADING_PAGES = {
    "subject classes": f"""<header><h1>The Gazette</h1></header>
        <div class="post tag-social category-legal">{ARTICLE_HTML}</div><aside>{COMMENT_TEXT}</aside>""",
    "state classes": f"""<div class="page has-sidebar layout--with-ads noComments">
        <div class=entry-content>{ARTICLE_HTML}</div></div><div class=sidebar><p>{COMMENT_TEXT}</p></div>""",
    "short story, long thread": f"""<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article></div>
        <div class=comments>{COMMENT_HTML * 9}</div>""",
    "teaser with a headline": f"""<div class=entry-content>{ARTICLE_HTML}</div>
        <aside><article><h1>Elsewhere</h1><p>{COMMENT_TEXT}</p></article></aside>""",
    "inline adverts": f"""<article><h1>A hard winter</h1><p>{FIRST_PARAGRAPH}</p>
        <ins class=adsbygoogle>{COMMENT_TEXT}</ins> <span class=ad><span>Buy</span> boots.</span>
        <p>Nobody left.<span class=sr-only>Opens a new tab</span></p><p>{SECOND_PARAGRAPH}</p></article>""",
    "custom elements": f"""<cookie-banner>{COMMENT_TEXT}</cookie-banner><article><h1>A hard winter</h1>
        <p>{FIRST_PARAGRAPH}</p><amp-ad><p>{COMMENT_TEXT}</amp-ad><p>Nobody <side-note>left</side-note>.</p>
        <p>{SECOND_PARAGRAPH}</p><user-comments><p>{COMMENT_TEXT}</p></user-comments></article>""",
}


def extract_content_blocks(page, **options):
    return [text for text, is_content in label_blocks(page, **options) if is_content]


@given(st.data(), st.lists(st.integers(-9, 9), min_size=2, max_size=7))
@settings(deadline=None, max_examples=300)
def test_minimum_cut_finds_optimal_labelling(data, gains):
    node_strategy = st.integers(0, len(gains) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 6)), max_size=12
        )
    )

    def score_labels(labels):
        cut_cost = sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_cost, -sum(labels)

    best_score = max(map(score_labels, product([False, True], repeat=len(gains))))
    assert score_labels(minimum_cut(gains, edges)) == best_score


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_content_blocks(PAGES[layout]) == ARTICLE_BLOCKS


@pytest.mark.parametrize("layout", MISLEADING_PAGES)
def test_extracts_article_despite_misleading_markup(layout):
    assert extract_content_blocks(MISLEADING_PAGES[layout]) == ARTICLE_BLOCKS


def test_keeps_article_blocks_with_boilerplate_like_names():
    page = f"""<article>{ARTICLE_HTML}<h2 id=related-work>Related work</h2>
        <table><tr class=header><th>Year<tr><td>1963</table>
        <pre><span class=comment># thaw</span> melt()</pre>
        <section id=legal-background><h2>Legal background</h2><p>{FIRST_PARAGRAPH}</p></section>
        <section id=reader-comments><h2>Reader comments</h2><p>{COMMENT_TEXT}</p></section></article>"""
    extra_blocks = [
        "Related work",
        "Year",
        "1963",
        "# thaw melt()",
        "Legal background",
        FIRST_PARAGRAPH,
    ]
    assert extract_content_blocks(page) == ARTICLE_BLOCKS + extra_blocks


@pytest.mark.parametrize(
    "wanted", [ARTICLE_BLOCKS, ARTICLE_BLOCKS[1:]], ids=["headline", "no headline"]
)
def test_fitted_weights_generalise_to_unseen_layouts(spark, wanted):
    pages = list(PAGES.values())
    training_rows = [(page, "\n\n".join(wanted)) for page in pages[:4]] + [
        (None, ""),
        ("<p>x", None),
    ]
    weights = fit_block_weights(
        create_local_table(spark, training_rows, "html string, text string")
    )
    assert [extract_content_blocks(page, weights=weights) for page in pages[4:]] == [
        wanted
    ] * len(pages[4:])


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p><a href=/map>See the map</a></p><p>{SECOND_PARAGRAPH}</p></div>"
    assert extract_content_blocks(page, smoothness=0) == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]
    assert extract_content_blocks(page) == [
        FIRST_PARAGRAPH,
        "See the map",
        SECOND_PARAGRAPH,
    ]


def test_handles_html_entities_whitespace_and_line_breaks():
    page = (
        "<article><p> a&amp;b &lt;i&gt;&#x41;\n\t c&nbsp;d<br>e<br> <br>f</p></article>"
    )
    assert extract_content_blocks(page) == ["a&b <i>A c d e", "f"]
    assert extract_content_blocks(f"<article><p>a&#{'9' * 5_000};b") == ["a\ufffdb"]


@given(
    st.lists(
        st.sampled_from(
            "< > </ p a b li h1 td svg html ![ !-- &# x <p> </p> <b>".split()
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_parses_arbitrary_markup(fragments):
    assert all(
        text == text.strip() != "" for text, _ in label_blocks("".join(fragments))
    )


TAGS = [
    "<i class=ad>",
    *"<i> </i> <x-ad> </x-ad> <b> </b> <p> </p> <li> <h1> <svg> </svg>".split(),
]


@given(st.lists(st.sampled_from([*TAGS, "x"]), max_size=30))
@settings(deadline=None, max_examples=500)
def test_misnested_boilerplate_is_closed_with_its_parent(fragments):
    page = f"<aside>{''.join(fragments)}</aside><article>{ARTICLE_HTML}</article>"
    assert extract_content_blocks(page) == ARTICLE_BLOCKS


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", b)).split() for b in article.split("<p>")
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, sample_dir)
    assert_rows(result, expected)
    assert "Exchange" not in physical_plan(result)


def test_edge_case_rows_and_empty_table(spark):
    long_page = "<div>" * 5_000 + f"<p>{FIRST_PARAGRAPH}" * 5_000
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        long_page,
    ]
    pages_df = create_local_table(
        spark, [(None, page) for page in pages], "page_id bigint, html string"
    )
    rows = extract_main_text(with_conflicting_columns(pages_df, "text")).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH] * 5_000),
    ]
    assert (
        preserves_conflicting_columns(rows)
        and extract_main_text(pages_df.limit(0)).collect() == []
    )
