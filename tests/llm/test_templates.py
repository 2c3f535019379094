"""Tests for main text extraction on pages with known article text. The pages and their comments are synthetic."""

import html
import re
from random import Random

import pytest

from tailback.llm import queries, templates
from tailback.llm.templates import extract_main_text
from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import prose, with_clashing_columns


def run_extraction(spark, pages):
    pages_df = make_df(
        spark, "page_id long, url string, html string", pages
    ).repartition(3)
    return extract_main_text(with_clashing_columns(pages_df)).select("page_id", "text")


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_removes_unlabelled_boilerplate_by_per_host_frequency(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(templates, "_MAX_BROADCAST_SUBTREES", broadcast_limit)
    rng = Random(0)
    slogans = [prose(rng, 6) for _ in range(4)]
    quote = prose(rng, 10)
    duplicate_article = [prose(rng, 50)]

    def render_page(page_id, paragraphs):
        body = "".join(f"<p>{text}" for text in [*paragraphs, "Thanks for reading"])
        return f"<div><div>{slogans[page_id % 4]}</div></div><div>{body}</div><div>Imprint</div>"

    articles = [
        [prose(rng, 40), *([quote] if page_id % 3 == 0 else [])]
        for page_id in range(30)
    ] + [duplicate_article] * 20
    urls = ["https://News.example:8080/a", "http://user@news.example?page=2"]
    pages = [
        (page_id, urls[page_id % 2], render_page(page_id, paragraphs))
        for page_id, paragraphs in enumerate(articles)
    ]
    expected = [
        (page_id, "\n\n".join(paragraphs))
        for page_id, paragraphs in enumerate(articles)
    ]
    for page_id, url in [
        (100, "https://other.example/"),
        (104, None),
        (108, "no host"),
        (None, None),
    ]:
        pages.append((page_id, url, render_page(0, [f"Story {page_id}"])))
        expected.append(
            (
                page_id,
                f"{slogans[0]}\n\nStory {page_id}\n\nThanks for reading\n\nImprint",
            )
        )
    assert_same_rows(
        run_extraction(spark, [*pages, pages[0]]), [*expected, expected[0]]
    )


def test_html_parsing_matches_browser_behaviour(spark):
    cases = {
        None: "",
        "": "",
        "plain < text &amp;amp; more": "plain < text &amp; more",
        "<title>T</title><style>p{}</style><SCRIPT>s='</p>'</SCRIPT ><!-- <p>no --><p> a\n<b>b</b>c<br>d": "a bc d",
        "<p title='a > b'>&eacute;&#233;&#xE9;<p>two<ul><li>x<li>y</ul>": "ééé\n\ntwo\n\nx\n\ny",
        "<header>Site</header><nav>Menu</nav><p>Text<aside>More</aside><form>Mail</form><footer>©</footer>": "Text",
        '<div class="cookie-notice">OK?</div><p>Text <span class=ad><span>Buy</span> it</span>goes on': "Text goes on",
        "<p hidden>a<p style='display: none'>b<p>c<button>Go</button><svg><path/><text>d</text></svg>": "c",
        "<div>Teaser</div><article><header><h1>Title</h1></header><p>Text</p><article>First!</article>"
        '<footer>Tags</footer></article><section id="comments"><article>Nice</article></section>': "Title\n\nText",
        '<body class="nav-open"><form><div class="with-sidebar"><h1>Title</h1><p>Text</div></form>': "Title\n\nText",
        "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>this</a> page": "See this page",
        "</div></p><p>cut off in a <a href='x": "cut off in a",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        "<article>" + "<p>word</p>" * 50_000: "\n\n".join(["word"] * 50_000),
    }
    pages = [
        (page_id, f"https://site{page_id}.example/", page)
        for page_id, page in enumerate(cases)
    ]
    assert_same_rows(run_extraction(spark, pages), enumerate(cases.values()))


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_rows(queries.read_corpus_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        queries.main_texts(spark, data_dir).drop("n_template_blocks"), expected
    )
