"""Tests for HTML main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopweave.llm import arrays, queries
from shopweave.llm.html_blocks import parse_blocks
from shopweave.llm.html_extraction import extract_main_text
from shopweave.llm.html_repeats import find_repeated_suffixes
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import apply_random_edits, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, PAGE_SCHEMA, rows), **options)
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def to_html_paragraphs(article):
    return "".join(f"<p>{line}</p>" for line in article.split("\n"))


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, -1]), max_size=60), st.integers(1, 7)
)
def test_suffix_array_groups_equal_substrings_in_sorted_order(tokens, depth):
    ngram_offsets = defaultdict(set)
    for offset in range(len(tokens) - depth + 1):
        if -1 not in tokens[offset : offset + depth]:
            ngram_offsets[tuple(tokens[offset : offset + depth])].add(offset)
    suffixes, group_sizes = find_repeated_suffixes(np.array(tokens, np.int64), depth)
    actual = [set(group) for group in np.split(suffixes, np.cumsum(group_sizes))[:-1]]
    assert actual == [
        offsets for _, offsets in sorted(ngram_offsets.items()) if len(offsets) > 1
    ]


@pytest.mark.parametrize("shard_bytes", [100, 3_000, 30_000, 1 << 20])
def test_detects_repeated_boilerplate_without_semantic_markup(
    spark, chance, shard_bytes
):
    slogan, promo, disclaimer, quote = (prose(chance, 20) for _ in range(4))
    articles = [
        "\n".join(
            [prose(chance, 40), prose(chance, 3) if n % 3 else quote, prose(chance, 60)]
        )
        for n in range(80)
    ]
    articles += [articles[1]] * 10 + [
        apply_random_edits(chance, articles[2], 1) for _ in range(10)
    ]
    pages = [
        (
            f"http://site.example/{n}",
            f"<div><div>{slogan}</div></div><div>{to_html_paragraphs(article)}<p>{promo}</p></div>"
            f"<div><p>{disclaimer} page {n}</p></div>",
        )
        for n, article in enumerate(articles)
    ]
    other_host_pages = [("http://other.example/", f"<div><div>{slogan}</div></div>")]
    assert extract_texts(spark, pages + other_host_pages, shard_bytes=shard_bytes) == [
        *articles,
        slogan,
    ]


@pytest.mark.parametrize("shard_bytes", [100, 5_000, 1 << 20])
def test_detects_boilerplate_from_two_pages_unless_they_are_duplicates(
    spark, chance, shard_bytes
):
    notice = prose(chance, 20)
    lead = prose(chance, 20)
    articles = [f"{prose(chance, 60)}\n{prose(chance, 60)}" for _ in range(60)]
    bodies = [f"<div>{to_html_paragraphs(article)}</div>" for article in articles]
    for n, intro in enumerate([f"{notice} one", f"{notice} two", lead]):
        bodies[n] = f"<h1>Title {n}</h1><div><div>{intro}</div></div>{bodies[n]}"
    expected = [f"Title {n}\n{articles[n]}" for n in (0, 1)]
    expected += [f"Title 2\n{lead}\n{articles[2]}", *articles[3:]]
    pages = [
        (f"http://site.example/{n}", body)
        for n, body in enumerate([*bodies, bodies[2]])
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == [
        *expected,
        expected[2],
    ]


@pytest.mark.parametrize("shard_bytes", [100, 5_000, 1 << 20])
def test_near_duplicates_keep_all_sections_for_any_shard_size(
    spark, chance, shard_bytes
):
    slogan = prose(chance, 20)
    articles = [
        [f"Title {n}", *(prose(chance, size) for size in (25, 90, 40))]
        for n in range(30)
    ]
    articles += [
        [*parts[:2], apply_random_edits(chance, parts[2], 1), parts[3]]
        for parts in articles[:10]
    ]
    pages = [
        (
            f"http://site.example/{n}",
            f"<main><h1>{title}</h1><div><div>{slogan}</div></div><div><p>{lead}</p></div>"
            f"<section><p>{first}</p></section><section><p>{second}</p></section></main>",
        )
        for n, (title, lead, first, second) in enumerate(articles)
    ]
    texts = extract_texts(spark, pages, shard_bytes=shard_bytes)
    intact_count = sum(
        text == "\n".join(parts) for text, parts in zip(texts, articles, strict=True)
    )
    assert intact_count == len(articles)


def test_quote_filling_one_shard_is_not_treated_as_boilerplate(spark, chance):
    quote = prose(chance, 30)
    endings = [quote if n % 2 else prose(chance, 30) for n in range(300)]
    articles = [f"{prose(chance, 50)}\n{ending}" for ending in endings]
    pages = [
        (f"http://site.example/{n}", to_html_paragraphs(text))
        for n, text in enumerate(articles)
    ]
    assert extract_texts(spark, pages, shard_bytes=4_000) == articles


@pytest.mark.parametrize("shard_bytes", [100, 1 << 20])
def test_removes_boilerplate_div_and_keeps_article_paragraphs(
    spark, chance, shard_bytes
):
    promo = prose(chance, 12)
    credit = prose(chance, 12)
    articles = [f"{prose(chance, 50)}\n{credit}" for _ in range(8)]
    pages = [
        (
            f"http://site.example/{n}",
            f"<article>{to_html_paragraphs(article)}<div>{promo}</div></article>",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == articles


def test_extracts_standalone_pages_using_markup(spark, chance):
    long_text = prose(chance, 200_000)
    expected = {
        """<title>T</title><script>"</p>x"</script><header><h1>Site</h1></header><nav>Home</nav>
        <div id="cookie-notice">Agree</div><div class="wrap has-sidebar"><article>
        <header><h1>A &amp;\n B</h1></header><p>o<b>n</b>e&nbsp;&#233;<br>more<p>two <!-- note -->
        <div class="adSlot">Buy</div><ul><li>x<li><a href="/">y</a></ul><form>Mail</form>
        <p hidden>secret</p><section id="comments"><article>First!</article></section></article>
        <aside>More</aside></div><p>Stray</p><footer>End""": "A & B\none é more\ntwo\nx\ny",
        "<form><h1>Title</h1><p>All in a form</p></form>": "Title\nAll in a form",
        "<div><a href=a>One</a> | <a href=b>Two</a></div><table><td>a<td>b</table>": "a\nb",
        """<div class=a>Offer</div><div class=b><h1>Title</h1></div>
        <div class=c><p>The first section</p></div><h2>Next</h2><div class=c><p>The second</p></div>
        <div class=d><p>Nice post</p></div>""": "Title\nThe first section\nNext\nThe second",
        "<pre>x <span class=comment># y</span></pre>": "x # y",
        "</div>1 < 2 <![odd]><p>cut <b>off": "1 < 2\ncut off",
        "<P TITLE='a>b'>a<svg/>b<SCRIPT src='s'/>c<Style>q</STYLE >d<!-->e<b": "abcde",
        "<p>kept<script>never <p>closed": "kept",
        "<p>start" + '<a b="' * 50_000: "start",
        f"<p>&#{'0' * 5000}65;&#{'1' * 5000};": "A\ufffd",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    for url in (None, "http://site.example/"):
        assert extract_texts(spark, [(url, page) for page in expected]) == list(
            expected.values()
        )


def test_word_hash_uses_all_bytes_and_is_independent_of_batch():
    words = [
        "a" * size + suffix for size in range(40) for suffix in ("", "\0", "b", "é")
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = arrays.hash_strings(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == [arrays.hash_strings(pa.array([word]))[0] for word in words]


def test_normalizes_all_whitespace_to_single_space():
    spaces = ["  ", *filter(str.isspace, map(chr, range(0x110000)))]
    blocks = parse_blocks("".join(f"<p>{space}a{space}b{space}" for space in spaces))
    assert [block.text for block in blocks] == ["a b"] * len(spaces)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, None, None), (1, "s://a", "<p>text"), (1, "s://a", "<p>text")]
    assert collect_sorted_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    ) == [
        (None, ""),
        (1, "text"),
        (1, "text"),
    ]
    assert extract_texts(spark, []) == []
    minimal_pages = [
        ("s://a", None),
        ("s://a", ""),
        ("s://a", "<p>"),
        ("s://a", "word"),
    ]
    assert extract_texts(spark, minimal_pages, shard_bytes=1) == ["", "", "", "word"]


def test_extracts_article_text_from_sample_pages(spark):
    input_dir = data_dir("sf0.1")
    expected = []
    for page_id, page in collect_sorted_rows(
        queries.read_table(spark, input_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(filter(None, lines))
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, input_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
