"""Tests for main text extraction from pages with known content. Pages defined here are synthetic."""

import html
import random
import re
import time
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from creaseline.llm import queries
from creaseline.llm.corpus import Corpus
from creaseline.llm.extraction import (
    extract_main_text,
    count_pages_sharing_ngram,
    build_suffix_array,
)
from creaseline.llm.markup import extract_text_blocks
from tests.compare import assert_same_rows
from tests.llm.texts import prose, add_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def assert_extracted(spark, cases: list[tuple], **options) -> None:
    """Assert that extraction returns the expected text for each (url, html, text) case."""
    pages = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    actual = extract_main_text(
        add_conflicting_columns(pages, "text", "host", "blocks"), **options
    )
    assert_same_rows(actual, [(n, url, text) for n, (url, _, text) in enumerate(cases)])


def make_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(codes):
    expected = sorted(range(len(codes)), key=lambda start: codes[start:])
    assert build_suffix_array(np.array(codes, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("01", max_size=12), min_size=1, max_size=5))
def test_ngrams_are_counted_once_per_page(pages):
    tokens = np.array([int(digit) for page in pages for digit in page], np.uint64)
    page_indices = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    actual = count_pages_sharing_ngram(tokens, page_indices, np.arange(len(pages)), 3)
    ngrams = [page[start : start + 3] for page in pages for start in range(len(page))]
    expected = [
        sum(len(ngram) == 3 and ngram in page for page in pages) for ngram in ngrams
    ]
    assert np.maximum(actual, 1).tolist() == [max(count, 1) for count in expected]


def article(page: str) -> str:
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, large_dir):
    pages = Corpus(spark, large_dir).pages.collect()
    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, large_dir), expected)


def test_removes_sample_boilerplate_using_repetition_only(spark, large_dir):
    pages = Corpus(spark, large_dir).pages
    obfuscated_html = regexp_replace(
        "html", r"""(</?|")(a|ad|article|footer|nav)\b""", "$1x$2x"
    )
    rows = (
        extract_main_text(pages.withColumn("html", obfuscated_html))
        .join(pages, "page_id")
        .collect()
    )
    assert all(article(row.html) in row.text for row in rows)
    # Menus and adverts are sampled from a pool, so they may never repeat on a small host.
    page_counts = Counter(urlparse(row.url).hostname for row in rows)
    large_host_rows = [
        row for row in rows if page_counts[urlparse(row.url).hostname] >= 50
    ]
    assert len(large_host_rows) > 500
    assert all(row.text == article(row.html) for row in large_host_rows)


@pytest.mark.parametrize("group_pages", [256, 40], ids=["whole host", "host in groups"])
def test_detects_host_template_without_semantic_markup(spark, group_pages):
    def make_page(n, lines):
        return (
            f"<div><div>Home</div><div>World news</div><div>Sport</div></div><table><td>"
            f"{prose(('offer', n % 2), 9)}</table><div class=k1>{make_html_paragraphs(lines)}"
            f"<p>Tell a friend about this story</div><div>{prose('rights', 12)} page {n}</div>"
        )

    articles = [[prose(n, 8), prose(-n - 1, 60)] for n in range(100)]
    articles += [articles[0], [prose("own", 50), articles[1][1]]]
    cases = [
        (f"https://WWW.a.example/{n}", make_page(n, lines), "\n".join(lines))
        for n, lines in enumerate(articles)
    ]
    other_host_case = (
        "http://b.example:80/",
        make_html_paragraphs([prose("rights", 12)]),
        prose("rights", 12),
    )
    assert_extracted(spark, [*cases, other_host_case], group_pages=group_pages)


@pytest.mark.parametrize(
    "group_pages", [1000, 10], ids=["whole host", "host in groups"]
)
def test_detects_text_shared_by_two_pages_regardless_of_grouping(spark, group_pages):
    def make_case(host, n):
        teaser = f"{prose(('teaser', n // 2), 20)} seen {n} times"
        page = f"<div class=left><p>{prose((host, n), 60)}</div><div class=right>{teaser}</div>"
        return f"https://{host}.example/{n}", page, teaser

    shared_teaser_cases = [
        (*make_case("a", n)[:2], prose(("a", n), 60)) for n in range(200)
    ]
    # On this host, each teaser appears in only one article, but the article is duplicated.
    unique_teaser_cases = [
        (*make_case("b", n)[:2], f"{prose(('b', n), 60)}\n{make_case('b', n)[2]}")
        for n in range(0, 100, 2)
    ]
    assert_extracted(
        spark, shared_teaser_cases + 3 * unique_teaser_cases, group_pages=group_pages
    )


def test_detects_template_despite_duplicate_pages(spark):
    def make_case(n, visit=0):
        article_html = make_html_paragraphs([prose(n, 60), prose("notice", 12)])
        page = f"<article>{article_html}</article><footer>Visit {visit}</footer>"
        return f"https://a.example/{n}", page, prose(n, 60)

    cases = [make_case(n) for n in range(20)] + [
        make_case(0, visit) for visit in range(300)
    ]
    assert_extracted(spark, cases, group_pages=16)


@pytest.mark.parametrize("group_pages", [256, 8], ids=["whole host", "host in groups"])
def test_template_threshold_uses_distinct_pages_per_host(spark, group_pages):
    def make_case(notice_count, n):
        lines = [prose(n, 60), prose("notice", 12)][: 1 + (n < notice_count)]
        text = lines[0] if notice_count == 40 else "\n".join(lines)
        return (
            f"https://{notice_count}.example/{n}",
            f"<article>{make_html_paragraphs(lines)}</article>",
            text,
        )

    page_numbers = [*range(50), *[0, 1, 49] * 10]
    cases = [
        make_case(notice_count, n) for notice_count in (39, 40) for n in page_numbers
    ]
    assert_extracted(spark, cases, group_pages=group_pages)


def test_extracted_text_is_independent_of_page_grouping(spark):
    def make_page(host, n, visit):
        rng = random.Random(f"{host} {n}")
        blocks = [
            f"<div class={name}>{prose((name, rng.randrange(pool_size)), rng.choice([2, 9, 30]))}"
            for name, pool_size in [
                ("one", 1),
                ("few", 3),
                ("some", 50),
                ("many", 90),
                ("own", 999),
            ]
            if rng.random() < 0.85
        ]
        tag = ["div", "main", "article", "section"][(host + (visit % 7 == 0)) % 4]
        menu = f"<nav>{prose(('many', visit), 9)}</nav>"
        return f"{menu}<{tag}>{'</div>'.join(blocks)}</{tag}>" if n else None

    rows = [
        (
            100 * host + visit,
            f"https://{host}.example/",
            make_page(host, visit % 40, visit),
        )
        for host in range(8)
        for visit in range(60)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    expected = [tuple(row) for row in extract_main_text(pages).collect()]
    assert_same_rows(extract_main_text(pages, group_pages=2), expected)
    assert_same_rows(extract_main_text(pages, group_bytes=8000), expected)


@pytest.mark.parametrize("group_pages", [256, 8], ids=["whole host", "host in groups"])
def test_removes_rotating_adverts_from_main_content(spark, group_pages):
    def make_case(host, wrapper, n):
        paragraphs = [prose(n, 80), prose("quotation", 12)][: 1 + (n < 3)]
        fact_box = prose(("fact", max(n, 11)), 10)
        reprint = [prose("reprint", 500)] * (n in (5, 6))
        advert = prose(("offer", n % 2 if n else "seen once"), 15)
        page = (
            f"<{wrapper}>{make_html_paragraphs(paragraphs)}<div class=facts>{fact_box}</div>"
            f"<div class=wire>{make_html_paragraphs(reprint)}</div><div class=slot>{advert}</div>"
        )
        return (
            f"https://{host}.example/{n}",
            page,
            "\n".join([*paragraphs, fact_box, *reprint]),
        )

    wrappers = enumerate(["main", "article", "div id=main-column"])
    cases = [
        make_case(host, wrapper, n) for host, wrapper in wrappers for n in range(30)
    ]
    assert_extracted(spark, cases, group_pages=group_pages)


def test_pages_are_parsed_and_shuffled_once(sample):
    (texts := extract_main_text(sample.pages, group_pages=5)).collect()
    plan = (
        texts._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ArrowEvalPython") == 1


def get_shuffle_bytes(plan) -> int:
    """Sum the shuffle bytes written by an executed physical plan, counting each exchange once."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_bytes(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_bytes(plan.plan())
    child_bytes = sum(
        get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    if node_type != "ShuffleExchangeExec":
        return child_bytes
    return child_bytes + plan.metrics().apply("shuffleBytesWritten").value()


def test_groups_do_not_shuffle_full_hashes_of_unique_ngrams(spark):
    rows = [(n, f"https://a.example/{n}", prose(n, 2000)) for n in range(100)]
    texts = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), group_pages=10)
    assert sorted(map(tuple, texts.collect())) == rows
    # Full hashes alone would take eight bytes per word.
    assert (
        1 < get_shuffle_bytes(texts._jdf.queryExecution().executedPlan()) / 200_000 < 8
    )


def test_uses_markup_for_single_page_hosts(spark):
    page = """<!DOCTYPE html><title>Site</title><script>x = "<p>no</p>"</script>
        <body class="has-sidebar"><header>Site</header><nav><a href="/?a>b">Menu</a></nav>
        <div id=cookie-notice>Accept</div><main><ARTICLE><header><h1>Fish &amp; chips</h1></header>
        <!-- <p>old</p> --><p>Very <b>go</b>od,&nbsp;\n caf&#233;<br>1 < 2 &lt;b&gt;<p hidden>No
        <div class="ad wide">Buy</div><ul><li>Salt<li>Vinegar</ul></span><form>Sign up</form>
        <section class="comments"><article>First!</article></section></article></main>
        <aside>More</aside><div>Unmarked small print</div><footer>Legal"""
    text = "Fish & chips\nVery good, café\n1 < 2 <b>\nSalt\nVinegar"
    page_in_form = '<form class="sidebar-left"><main>Story</main>Log in</form>'
    page_with_links = "<div><a href=/a>One</a> &middot; <a href=/b>Two</a></div><p>See <a href=/c>this</a>"
    cases = [(page, text), (page_in_form, "Story"), (page_with_links, "See this")]
    assert_extracted(
        spark, [(f"https://{n}.example/", *case) for n, case in enumerate(cases)]
    )


def test_handles_edge_case_pages(spark):
    long_article = [prose(n, 100) for n in range(2000)]
    duplicate_text = prose("copied", 30)
    cases = [
        ("https://d.example/1", make_html_paragraphs([duplicate_text]), duplicate_text)
    ] * 7 + [
        ("https://e.example/", None, ""),
        ("https://e.example/", "<html><script>never closed", ""),
        (
            "https://f.example/",
            make_html_paragraphs(long_article),
            "\n".join(long_article),
        ),
        (None, duplicate_text, duplicate_text),
        (None, f"<p>{duplicate_text}<p>more", f"{duplicate_text}\nmore"),
        ("", "", ""),
    ]
    assert_extracted(spark, cases)
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    "part", ["<div>", "<a b='", "<!--", "</p><i", "<script ", "&#11", "1"]
)
def test_parses_malformed_markup_in_linear_time(part):
    start_time = time.process_time()
    extract_text_blocks("&#" + part * 100_000)
    assert time.process_time() - start_time < 5
