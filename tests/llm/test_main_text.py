"""Tests for main text extraction on synthetic sites and the sample pages."""

import html
import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import main_text
from casemill.llm.host_shares import save_shards
from casemill.llm.html_blocks import Page
from casemill.llm.main_text import extract_main_text, extract_host_texts
from casemill.llm.outlines import Outline, Tokens
from casemill.llm.queries import main_text_of_pages
from casemill.llm.suffix_array import count_sharing_pages, build_suffix_array
from tests.llm.corpus import generate_text, track_max_group_sizes, with_clashing_columns
from tests.support import create_df, read_table_rows, tuples, measure_job_metrics


def generate_line(seed: int, word_count: int = 30) -> str:
    return " ".join(generate_text(seed, word_count).split())


def generate_article(page_id: int) -> list[str]:
    return [
        generate_line(10 * page_id, 6),
        *(generate_line(10 * page_id + part) for part in (1, 2, 3)),
    ]


def unlabelled_page(page_id: int) -> str:
    """Build a page with no semantic container tags or descriptive class names."""
    title, first, *rest = generate_article(page_id)
    return f"""<html><body>
        <div class=k1><div>The Daily Example</div><div>Home</div><div>World</div></div>
        <div class=k2>We keep small files on your device to remember your choices.</div>
        <div class=k3><h1>{title}</h1><div class=k4>Filed by our staff on day {page_id}</div><p>{first}</p>
            <div class=k5>Story continues below</div>{"".join(f"<p>{text}</p>" for text in rest)}</div>
        <div class=k6><h3>What readers say</h3><div class=k7><p>{generate_line(10 * page_id + 4)}</p></div></div>
        <div class=k8><a href=/next>{generate_line(10 * page_id + 5, 8)}</a></div>
        <div class=k9>All rights reserved by the Daily Example.</div></body></html>"""


def semantic_page(*blocks: str) -> str:
    return (
        "<nav>Home</nav><article>"
        + "".join(f"<p>{block}</p>" for block in blocks)
        + "</article>"
    )


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_sorts_all_suffixes(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=14), max_size=5), st.integers(1, 5)
)
def test_count_sharing_pages_matches_brute_force(pages, length):
    pages_by_ngram = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - length + 1):
            pages_by_ngram[tuple(page[start : start + length])].add(page_id)
    expected = [
        max(
            1,
            *(
                len(pages_by_ngram[tuple(page[start : start + length])])
                for start in range(max(0, pos - length + 1), pos + 1)
            ),
        )
        for page in pages
        for pos in range(len(page))
    ]
    page_ids = np.array(
        [page_id for page_id, page in enumerate(pages) for _ in page], int
    )
    assert (
        count_sharing_pages(np.array(sum(pages, []), int), page_ids, length).tolist()
        == expected
    )


@pytest.mark.parametrize("page_count", [2, 30])
def test_detects_unlabelled_boilerplate_from_repetition(page_count):
    page_ids = range(page_count)
    assert extract_host_texts([unlabelled_page(n) for n in page_ids]) == [
        "\n".join(generate_article(n)) for n in page_ids
    ]
    assert (
        "Story continues below"
        in extract_host_texts([unlabelled_page(0)] * page_count)[0]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div><div><h1>{title}</h1>{paragraphs}</div>{comments}</div><div>{legal}</div>",
        "<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1>{breaks}<tr><td class=n>{comments}</table>{legal}",
        "{menu}<div class=a>{teaser}</div><div class=b><h1>{title}</h1>{divisions}<h3>Your views</h3>{comments}</div>",
        "<div class=a>{menu}</div><h1>{title}</h1><div class=b>{sections}</div>{comments}<p>{legal}",
        "<article><h1>{title}</h1>{paragraphs}<ul><li><a href=/more>{teaser}</a></ul></article>{comments}",
    ],
)
def test_removes_unique_comments_and_teasers_even_when_longer_than_article(layout):
    pages, expected = [], []
    for page_id in range(12):
        title, *body = (
            generate_article(page_id) if page_id else ["Short", "Just one line."]
        )
        comments = "".join(
            f"<div class=c><p>{generate_line(900 + 3 * page_id + n, 40)}</p></div>"
            for n in range(3)
        )
        parts = {
            "menu": "<a href=/>Home</a> | <a href=/w>World</a>",
            "legal": "Nothing on this site may be copied without our written consent.",
            "teaser": generate_line(700 + page_id, 9),
            "comments": f"<div class=t>{comments}</div>",
            "paragraphs": f"<p>{body[0]}</p><ul>"
            + "".join(f"<li>{text}" for text in body[1:])
            + "</ul>",
            "breaks": "<br><br>".join(body),
            "divisions": "".join(f"<div>{text}</div>" for text in body),
            "sections": "<div>Advertisement</div>".join(
                f"<section><p>{text}</p></section>" for text in body
            ),
        }
        pages.append(layout.format(title=title, **parts))
        expected.append("\n".join([title, *body]))
    assert extract_host_texts(pages) == expected


def test_removes_article_text_only_when_repeated_on_nearly_all_pages():
    donation_notice = "Support our work with a small gift every month of the year."
    quotation = generate_line(999, 60)
    blocks = [[generate_line(n), *[quotation] * (n < 4)] for n in range(10)]
    pages = [
        semantic_page(f"{body} {donation_notice}", *quotes, donation_notice)
        for body, *quotes in blocks
    ]
    assert extract_host_texts(pages) == [
        "\n".join(page_blocks) for page_blocks in blocks
    ]


def test_removes_rotating_ads_that_each_appear_on_few_pages():
    pages = [
        semantic_page(
            generate_line(n),
            f"</p><div class=k1>{generate_line(100 + n % 6, 12)}</div>",
            generate_line(50 + n),
        )
        for n in range(18)
    ]
    assert extract_host_texts(pages) == [
        f"{generate_line(n)}\n{generate_line(50 + n)}" for n in range(18)
    ]


def test_keeps_article_duplicated_on_every_page():
    pages = [
        semantic_page(generate_line(1)) + f"<footer>Visitor {n}</footer>"
        for n in range(6)
    ]
    assert extract_host_texts(pages) == [generate_line(1)] * 6


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  words", "just words"),
        (
            "<title>T</title><style>p{}</style><script>var t='</p><p>x'</script><!-- <p>c -->a",
            "a",
        ),
        (
            "<p>a &amp;&#32;&#x3C;b&gt;\n\t&eacute;&nbsp;<b>un</b><i>split</i><p>b<br>c",
            "a & <b> é unsplit\nb\nc",
        ),
        (
            "<article><ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nc\nd\ne\nf",
        ),
        (
            "<p>x<article><header><h1>T</h1>By A</header><p>a<button>Like</button><article>reply</article>",
            "T\na",
        ),
        (
            "<article><h1>T</h1><p class=cookieNotice>n<p>a<form>f</form><div id=comments><p>c</div></article>",
            "T\na",
        ),
        (
            "<form><div class=has-sidebar><main><p>a</p><aside>s</aside></main></div></form><p>x",
            "a",
        ),
        (
            f"<form><div class=menu>m</div><h1>T</h1><p>{generate_line(1, 50)}</form>",
            f"T\n{generate_line(1, 50)}",
        ),
        (
            "<nav>never closed<article><h1>T</h1><p>a</article><article><h2>Teaser</h2></article>",
            "T\na",
        ),
        (
            "<article><p hidden>h<p>a <i style='display: none'>h</i><pre><span class=comment>#</span></pre>",
            "a\n#",
        ),
        ("<nav>Home</nav><article></article><footer>End</footer>", ""),
        ("</p></b><![if x]><b><p>a</b> b</p>", "a b"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deeply nested"),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_host_texts([page]) == [text]


TAGS = "a b p li td tr h1 div nav main article script svg br".split()
FRAGMENTS = [*"<>&![ x", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_normalizes_whitespace_for_arbitrary_markup(pages):
    for text in extract_host_texts(["".join(page) for page in pages]):
        assert not text or all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


class ReferencePageParser(Page):
    parse_starttag = HTMLParser.parse_starttag


TAG_PARTS = [
    "<p",
    "<div",
    "<a",
    "<title",
    "<P",
    ">",
    "/>",
    '"',
    " hidden",
    ' class="ad"',
    ' class=""',
    ' href="&lt;"',
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, *TAG_PARTS, '<div class="k 1" id="nav">', '<a href="/a=b/">']
        )
    )
)
def test_start_tag_parsing_matches_stdlib_parser(parts):
    def summarize_page(page: Page) -> tuple:
        return page.items, [
            (block.link_share, block.element.path, block.element.furniture)
            for block in page.blocks
        ]

    assert summarize_page(Page("".join(parts))) == summarize_page(
        ReferencePageParser("".join(parts))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é\0", max_size=60), max_size=5))
def test_tokens_round_trip_and_word_hashes_do_not_collide(texts):
    pages = [Outline.of(f"<p>{text}" if text else "") for text in texts]
    tokens = Tokens.restored(*Tokens.of(pages).compact())
    assert tokens.items() == [page.items for page in pages]
    words = [word for page in pages for item in page.items for word in item.split()]
    hashes = tokens.runs(1)[2].tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_splits_skewed_host_and_preserves_edge_case_rows(spark, as_if_large):
    rows = [
        (
            n,
            f"https://Big.example:{n}/{n}",
            unlabelled_page(n),
            "\n".join(generate_article(n)),
        )
        for n in range(200)
    ]
    rows += [
        (None, "https://small.example/", semantic_page("no id"), "no id"),
        (200, None, semantic_page("no host"), "no host"),
        (201, "https://big.example/", None, ""),
        *[(202, "not a url", semantic_page("twice"), "twice")] * 2,
        (
            203,
            "https://small.example/long",
            semantic_page(generate_line(1, 100_000)),
            generate_line(1, 100_000),
        ),
    ]
    pages_df = create_df(
        spark, "page_id long, url string, html string, text string", rows
    )
    result_df = extract_main_text(with_clashing_columns(pages_df), group_bytes=40_000)
    assert tuples(result_df) == tuples(pages_df, "page_id", "url", "text")


def test_splits_captures_with_same_url_and_null_ids(spark, monkeypatch):
    max_group_sizes = track_max_group_sizes(monkeypatch, main_text)
    rows = [
        (None, "https://news.example/", semantic_page(generate_line(n)))
        for n in range(300)
    ]
    result_df = extract_main_text(
        create_df(spark, "page_id long, url string, html string", rows),
        group_bytes=1000,
    )
    assert (
        tuples(result_df, "text") == sorted((generate_line(n),) for n in range(300))
        and max(max_group_sizes) < 60
    )


def extract_site_texts(spark, sites: list[list[str]], group_bytes: int) -> list[str]:
    pages = [
        (f"https://site{site_id}.example/", page)
        for site_id, site in enumerate(sites)
        for page in site
    ]
    pages_df = create_df(
        spark,
        "page_id long, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    return [
        row["text"]
        for row in sorted(extract_main_text(pages_df, group_bytes).collect())
    ]


@pytest.mark.parametrize("group_bytes", [5000, 2**40])
def test_removes_large_ad_pool_regardless_of_sharding(spark, group_bytes):
    ads = [f"</p><div class=k1>{generate_line(2000 + n, 12)}</div>" for n in range(50)]
    pages = [
        semantic_page(generate_line(n), ads[n % 50], generate_line(1000 + n))
        for n in range(200)
    ]
    assert extract_site_texts(spark, [pages], group_bytes) == [
        f"{generate_line(n)}\n{generate_line(1000 + n)}" for n in range(200)
    ]


@pytest.mark.parametrize("group_bytes", [1, 3000])
def test_sharded_extraction_matches_unsharded(spark, as_if_large, group_bytes):
    def build_two_div_page(
        page_id: int, first_word_count: int, second_word_count: int
    ) -> str:
        sizes = enumerate((first_word_count, second_word_count), 4 * page_id)
        div_contents = [
            f"<p>{generate_line(seed, word_count)}<p>{generate_line(seed + 2)}"
            for seed, word_count in sizes
        ]
        return "<nav>Home</nav><div class=a>{}</div><div class=b>{}</div>".format(
            *div_contents
        )

    sites = [
        # A passage exactly at the repetition threshold, then one page below it unless duplicates are counted.
        [
            semantic_page(generate_line(n), *[generate_line(999)] * (n < 45))
            for n in range(60)
        ],
        [
            semantic_page(generate_line(n % 60), *[generate_line(999)] * (n % 60 < 44))
            + f"<!-- {n} -->"
            for n in range(100)
        ],
        # The div with more words across the host is the smaller one on most pages.
        [build_two_div_page(n, 40, 900 if n < 4 else 10) for n in range(60)],
        # The DOM path with the most words has repeated text but is absent from most pages.
        [
            semantic_page(
                generate_line(n, 9),
                f"</p><div class=k1>{generate_line(500 + n % 5, 12)}</div>",
            )
            for n in range(50)
        ]
        + [f"<p>{generate_line(7, 900)}</p><footer>{n}</footer>" for n in range(2)],
        # Identical items that the markup labels as boilerplate on only some pages.
        [
            f"<article><p>{generate_line(1)}<div id={name}>{generate_line(2)}</div>"
            for name in ("comments", "more", "comments")
        ],
        ["", "few words", "<nav>Home</nav>"],
        ["<nav>Home</nav>", "<nav>Away</nav>"],
    ]
    assert extract_site_texts(spark, sites, group_bytes) == [
        text for site in sites for text in extract_host_texts(site)
    ]


def test_sharded_host_shuffles_far_less_than_input_size(spark):
    site = [semantic_page(generate_line(n, 2000)) for n in range(120)]
    texts = []
    metrics = measure_job_metrics(
        spark, lambda: texts.extend(extract_site_texts(spark, [site], 200_000))
    )
    assert texts == [generate_line(n, 2000) for n in range(120)]
    assert metrics.bytes_shuffled < 0.4 * sum(map(len, site))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_shard_size_is_bounded_for_identical_rows(spark):
    rows = [("news.example", 30, 1, "https://news.example/", [], "x" * 100)] * 300
    pages_df = create_df(
        spark,
        "host string, shares long, page_id long, url string, folders array<string>, html string",
        rows,
    )
    sizes = [
        len(shard["identities"]) for shard in save_shards(pages_df, 1000).collect()
    ]
    assert sum(sizes) == 300 and max(sizes) <= 10


@pytest.mark.parametrize("group_bytes", [3000, 2**40])
def test_removes_section_or_language_specific_boilerplate(spark, group_bytes):
    def build_section(
        seed: int,
        url_template: str,
        page_count: int,
        notice_count: int,
        expect_notice: bool,
        prefix: str = "",
    ) -> list[tuple]:
        blocks = [
            [
                generate_line(seed + n),
                *[generate_line(seed + 99, 12)] * (n < notice_count),
            ]
            for n in range(page_count)
        ]
        texts = [
            "\n".join(page_blocks if expect_notice else page_blocks[:1])
            for page_blocks in blocks
        ]
        return [
            (url_template.format(n), prefix + semantic_page(*blocks[n]), texts[n])
            for n in range(page_count)
        ]

    pages = [
        *build_section(100, "news/sport/{}", 40, 40, expect_notice=False),
        *build_section(200, "shop/{}/item.html", 12, 9, expect_notice=False),
        *build_section(300, "{}", 8, 8, expect_notice=False, prefix="<html lang=fr>"),
        *build_section(400, "news/arts/{}", 12, 8, expect_notice=True),
        # Duplicate pages count once in each section they appear in.
        *build_section(500, "serial/{}", 7, 7, expect_notice=True) * 2,
        *build_section(600, "blog/{}", 8, 8, expect_notice=False),
        *build_section(600, "print/{}", 8, 8, expect_notice=False),
        *(
            (
                f"story/{n}",
                semantic_page(generate_line(7, 90), generate_line(n + 10)),
                f"{generate_line(7, 90)}\n{generate_line(n + 10)}",
            )
            for n in range(9)
        ),
    ]
    rows = [
        (n, f"https://news.example/{path}", page)
        for n, (path, page, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        create_df(spark, "page_id long, url string, html string", rows), group_bytes
    )
    assert [row["text"] for row in sorted(result_df.collect())] == [
        text for *_, text in pages
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.sub(
            "</?b>",
            "",
            page["html"].partition("<article>")[2].partition("</article>")[0],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert tuples(main_text_of_pages(spark, sample_dir)) == sorted(expected)
