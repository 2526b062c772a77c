"""Tests for HTML main text extraction. The inline pages are synthetic test data."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from playloom.llm.corpus import SCHEMAS, read_corpus_table
from playloom.llm.html_extraction import Training, extract_main_text, fit_extractor
from playloom.llm.html_features import Forest
from playloom.llm.html_layouts import LABEL_TOKEN, generate_synthetic_page
from playloom.llm.html_tree import parse_page, text_of
from playloom.llm.queries import page_main_texts
from playloom.sources.tables import create_small_table
from tests.helpers import assert_rows, data_dir, read_stored_rows
from tests.llm.samples import with_conflicting_columns
from tests.llm.unseen_pages import UNSEEN_PAGES

FIRST_PARAGRAPH = "The council met on Monday to decide on the new bridge, which has been planned for more than ten years now."
SECOND_PARAGRAPH = "Work is to begin in spring. Until then the ferry will run twice an hour, and tickets will cost no more."
ARTICLE_HTML = f"<h1>Bridge &amp; ferry</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
ARTICLE_TEXT = f"Bridge & ferry {FIRST_PARAGRAPH} Next {SECOND_PARAGRAPH} More soon."
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/'>{name}</a>"
        for name in ("Home", "Local news", "Sport", "Contact")
    )
    + "</ul>"
)
COMMENT_TEXT = "I have crossed this river every day for twenty years, and I do not believe a word of what they say."

LAYOUTS = {
    "semantic": f"<header><h1><a>Gazette</a></h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT * 9}</article></section></main><aside><p>{COMMENT_TEXT}</aside>"
    "<footer>All ours</footer>",
    "classes": f"<div class=cookieNotice>{COMMENT_TEXT}</div><div id=menu>{LINKS}</div><div class='post has-sidebar'>{ARTICLE_HTML}"
    f"<div class=ad-slot>{COMMENT_TEXT}</div></div><div class=comment-list><p>{COMMENT_TEXT}</div><div id=footer>Imprint</div>",
    "bare": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS}</div></div><div>&copy; Gazette</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Copyright Gazette</table>",
    "inside": f"<article>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside><form><p>Your mail<input><button>Go</button></form>"
    f"<p hidden>{COMMENT_TEXT}</p><script>a('<p>')</script><div class=comments><p>{COMMENT_TEXT}</div></article>",
    "all in a form": f"<form><nav>{LINKS}</nav><div id=content>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "article only": ARTICLE_HTML,
}

# Articles whose HTML attributes contain keywords that usually indicate boilerplate.
TOPIC_MARKUP_PAGES = [
    f'<article>{ARTICLE_HTML}<section id="binary-search"><h2>Binary search</h2><p>{COMMENT_TEXT}</p></section></article>',
    f'<article>{ARTICLE_HTML}<section id="related-work"><h2>Related work</h2><p>{COMMENT_TEXT}</p></section></article>',
    f'<article>{ARTICLE_HTML}<h2 id="social-impact">Social impact</h2><p>{COMMENT_TEXT}</p></article>',
    f'<article>{ARTICLE_HTML}<p>Prices of <a aria-label="Share price of Acme">Acme</a> rose</p></article>',
    f'<article class="post category-advertising"><h2>Bridge and ferry</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>',
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(read_corpus_table(spark, data_dir("sf0.001"), "pages"))


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a<b>b</b>c<br>d<p>e</p>f", "abc d e f"),
        (
            "<title>t</title><style>p{}</style><!-- <p>c --><p> x &lt;\n\ty&#x1F3B5; &nbsp;z",
            "x < y🎵  z",
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul></div></b><td>d<td>e", "a b c d e"),
        ("<b><p>a</b>b</p><![if x]><p style='display: none'>c<p>d", "ab d"),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, "deep"),
    ],
    ids=range(5),
)
def test_parser_extracts_visible_text(markup, text):
    assert text_of(parse_page(markup)) == text


@pytest.mark.parametrize(
    "digits, character",
    [("9" * 5000, "\ufffd"), ("0" * 5000 + "65", "A")],
    ids=range(2),
)
def test_decodes_character_references_of_any_length(digits, character):
    assert (
        text_of(parse_page(f"<p title='&#{digits};'>a &#{digits}; b"))
        == f"a {character} b"
    )


@pytest.mark.parametrize(
    "ending",
    ["<b", "</p", "<a href='/x", "<!-- a note <p>to self", "<?php", "<script>go()"],
)
def test_drops_truncated_markup(ending):
    assert text_of(parse_page(f"<p>a {ending}")) == "a"


@pytest.mark.parametrize(
    "ending, text", [("AT&T", "AT&T"), ("a &amp", "a &"), ("1 <", "1 <")]
)
def test_preserves_truncated_text(ending, text):
    assert text_of(parse_page(f"<p>{ending}")) == text


@pytest.mark.parametrize("opening", ["<!--", "<a ", "<a b='", "<?", "</"])
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert text_of(parse_page("<p>a" + opening * 100_000)) == "a"
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("tag", ["title", "textarea", "noembed", "noframes"])
def test_ignores_markup_inside_raw_text_elements(tag):
    assert text_of(parse_page(f"<div><{tag}></div>a<!--</{tag}>b</div><p>c")) == "b c"


def test_new_link_implicitly_closes_unclosed_link():
    assert sum(
        node.link_chars for node in parse_page("<p><a>one<a>two</a> and plain text")
    ) == len("onetwo")


def test_preserves_syntax_highlighted_code(extractor):
    code = "<pre><code>go() <span class='token comment'># cross the river</span></code></pre>"
    assert len(parse_page(code)) == 2
    assert extractor.main_texts([f"<article>{ARTICLE_HTML}{code}</article>"]) == [
        f"{ARTICLE_TEXT} go() # cross the river"
    ]


def test_fuzzed_markup_yields_whitespace_normalized_text(extractor):
    rng = random.Random(0)
    fragments = [
        *re.split("(?=[<>= ])", "".join(LAYOUTS.values())),
        *"<!-- --> <![ ]]> <? &# &#x & ' \" / \x00".split(),
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1000)]
    assert all(text == " ".join(text.split()) for text in extractor.main_texts(pages))


def test_decode_selects_highest_scoring_rooted_subtree():
    forest = Forest([parse_page("<div><p>a<p>b</div><div>c<ul><li>d<li>e</ul></div>")])
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=9))
        if mask[forest.parent[mask]].all()
    ]
    for scores in np.random.default_rng(0).normal(size=(50, 9)):
        assert (
            forest.decode(scores).tolist()
            == max(valid_masks, key=lambda mask: scores[mask].sum()).tolist()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    "frame",
    ["<main>{}</main>", f"<nav>{LINKS}</nav><main>{{}}</main><footer>Imprint</footer>"],
)
@pytest.mark.parametrize(
    "article", TOPIC_MARKUP_PAGES, ids=range(len(TOPIC_MARKUP_PAGES))
)
def test_preserves_content_with_boilerplate_keywords_in_attributes(
    extractor, article, frame
):
    assert extractor.main_texts([frame.format(article)]) == [
        text_of(parse_page(article))
    ]


def test_accuracy_on_site_builder_layouts(extractor):
    exact_matches = [
        actual == expected
        for actual, expected in zip(
            extractor.main_texts(list(UNSEEN_PAGES)), UNSEEN_PAGES.values()
        )
    ]
    assert np.mean(exact_matches) >= 0.75


def article_of(page):
    return " ".join(
        html.unescape(
            re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def test_page_main_texts_query_handles_edge_case_pages(spark):
    rows = read_stored_rows(data_dir("odd"), "pages")
    texts = (article_of(row["html"]) if row["html"] else "" for row in rows)
    expected = [
        (row["page_id"], row["url"], text, len(text)) for row, text in zip(rows, texts)
    ]
    assert_rows(page_main_texts(spark, data_dir("odd")), expected)


@pytest.mark.parametrize("disguised, least", [(False, 1.0), (True, 0.95)])
def test_accuracy_on_held_out_pages(extractor, disguised, least):
    pages = [row["html"] for row in read_stored_rows(data_dir("sf0.1"), "pages")][1000:]
    expected_texts = list(map(article_of, pages))
    if disguised:
        pages = [
            re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
            for page in pages
        ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extractor.main_texts(pages), expected_texts)
            ]
        )
        >= least
    )


def test_accuracy_on_held_out_synthetic_layouts(extractor):
    pages = [generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 300)]
    labelled_blocks = (
        re.findall(f'<(\\w+) itemprop="{LABEL_TOKEN}".*?>(.*?)</\\1>', page)
        for page in pages
    )
    expected_texts = [
        " ".join(re.sub("<.*?>", "", " ".join(text for _, text in blocks)).split())
        for blocks in labelled_blocks
    ]
    pages = [page.replace(f'itemprop="{LABEL_TOKEN}"', "") for page in pages]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extractor.main_texts(pages), expected_texts)
            ]
        )
        >= 0.85
    )


def test_handles_edge_case_rows(spark, extractor):
    long_page = f"<nav>{LINKS}</nav><article><h1>Long</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (long_page, "Long" + f" {FIRST_PARAGRAPH}" * 20_000),
    ]
    cases += [(ARTICLE_HTML, ARTICLE_TEXT)] * 2
    pages_df = with_conflicting_columns(
        create_small_table(
            spark, [(None, None, page) for page, _ in cases], SCHEMAS["pages"]
        )
    )
    extracted_df = extract_main_text(
        pages_df.withColumn("text", pages_df.page_id), extractor
    )
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert_rows(extracted_df.select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0), extractor).count() == 0


def test_fit_extractor_supports_label_column_and_empty_input(spark):
    rows = [
        (
            n,
            None,
            f"<h2>Quote {n}</h2><article><p>{FIRST_PARAGRAPH}</article>",
            f"Quote {n}",
        )
        for n in range(20)
    ]
    pages_df = create_small_table(spark, rows, f"{SCHEMAS['pages']}, wanted string")
    model = fit_extractor(
        pages_df, Training(composed_pages=0, trees=1, depth=3), answers="wanted"
    )
    assert model.main_texts([rows[0][2]]) == ["Quote 0"]
    assert (
        len(
            fit_extractor(
                pages_df.limit(0), Training(composed_pages=20, trees=1, depth=2)
            ).trees.leaves
        )
        == 1
    )
