"""All pages, hosts and reader comments here are made up for the tests."""

import html
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridegauge.llm import jobs
from ridegauge.llm.main_text import (
    select_consensus_paths,
    extract_main_text,
    extract_host,
)
from ridegauge.llm.page_outline import Outline
from tests.llm.corpus import generate_text

ONE = generate_text(30, "one")
TWO = generate_text(30, "two")
NOISE = generate_text(200, "noise")
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\n{TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Somewhere else</a>" * 5 + "</ul>"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        </main><aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id=cookieNotice>{NOISE}</div>
        <div class="post tag-social">{BODY}<div class="ad-slot">{NOISE}</div></div>
        <div class='right_sidebar'>{NOISE}</div>""",
    "reader comments": f"""<article>{BODY}<section id="comments"><article><p>{NOISE}</p></article>
        <form><label>Name</label><textarea><p>{NOISE}</textarea></form></section></article>""",
    "sections": f"""<article><header><h1>Title</h1></header><section><div><p>{ONE}</div></section>
        <section>{TWO}</section><div>{LINKS}</div><footer>Filed under</footer></article>""",
    "headline apart": f"<div><h1>Title</h1></div><div><div><p>{ONE}<p>{TWO}</div></div>",
    "no names": f"<div><p>Welcome</div><div>{BODY}</div><div><p>All rights reserved</div>",
    "post header": f"<div><div class=post-header><h1>Title</h1></div><p>{ONE}<p>{TWO}</div>",
    "form around all": f"<form><div class='sidebar-wrap'><div role=main>{BODY}</div></div></form>",
    "table": f"<TABLE><TR><TD>{LINKS}<TD class=text>{BODY}<TR><TD>Imprint</TABLE>",
    "unclosed advert": f"<div class=ad>Buy now<article>{BODY}</article>",
    "hidden": f"""<div>{BODY}<p hidden>{NOISE}<p style="display: none">{NOISE}</div>
        <template><main>{NOISE}</main></template><div role=dialog>{NOISE}</div>""",
    "not markup": f"""<title>x<p>y</title><script>a = "</p><article>{NOISE}"</script>
        <!-- <p>{NOISE} --><?xml x?><style>p > a {{}}</style><script src=x />
        <div title="a > b" x='"'>{BODY}</div><p""",
}


def extract_page_text(markup: str) -> str:
    outline = Outline(markup)
    best = next(outline.candidates(), None)
    return outline.text_of(outline.at(best.path()), notices={0}) if best else ""


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def make_blog_page(page_id: int, article_words: int, comment_words: int) -> str:
    """Build a page with no markup hints to distinguish the article from the comments below it."""
    article = generate_text(article_words, page_id)
    comments = generate_text(comment_words, -page_id)
    return f"<div class='w p{page_id}'><div class=x{page_id}><p>{article}</div><div class=y><p>{comments}"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a\n\tb<br>c <b>d</b>e<p>&nbsp;<p>f", "a b c de\n\nf"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &am 1 < 2",
            "<p> &amp; ééé &am 1 < 2",
        ),
        (
            "<p>a <button>Share</button>b <span class=ad><span>c</span>d</span>e",
            "a b e",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<hr>e<p><a href=x>f</a>",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        ("<p>a</span></div> b<p>a b", "a b\n\na b"),
        ("<p>kept <button>never closed", "kept"),
        (
            "<h2 id=share-prices>a</h2><pre>b <span class=comment>c</span></pre>",
            "a\n\nb c",
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="long references"
        ),
        ("bare text", "bare text"),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOISE}</footer>", ""),
    ],
)
def test_decodes_entities_and_normalizes_block_whitespace(markup, text):
    assert extract_page_text(markup) == text


def test_malformed_markup_is_parsed_in_linear_time():
    for fragment in "<div>|<article><h1>|<!--|<a b='|<script>|</p>|<|<i hidden>".split(
        "|"
    ):
        start_time = time.process_time()
        extract_page_text(f"{fragment}x" * 50_000)
        assert time.process_time() - start_time < 5
    rng = random.Random(1)
    tags = [tag for page in LAYOUTS.values() for tag in re.findall("<[^>]*>", page)]
    for _ in range(2000):
        extract_page_text(
            "".join(rng.choices([*tags, "<button>", "</button>", *"abcdefghij"], k=40))
        )


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_host_consensus_overrides_outlier_page(request, session):
    typical_rows = [
        (n, f"https://blog.example.org/{n}", make_blog_page(n, 80, 10))
        for n in range(1, 21)
    ]
    outlier_page = make_blog_page(21, 12, 300)
    news_ids = (23, 24, 25)
    rows = [
        *typical_rows,
        (21, "HTTP://me@WWW.Blog.example.org:80?page=21", outlier_page),
        (22, "https://other.example.org/21", outlier_page),
        *(
            (n, f"https://blog.example.org/{n}", f"{LAYOUTS['landmarks']}<div>{n}")
            for n in news_ids
        ),
        (26, "https://blog.example.org/26", LAYOUTS["table"]),
    ]
    pages_df = make_pages_df(request.getfixturevalue(session), rows)
    consensus_df = select_consensus_paths(pages_df)
    paths = [["div.w", "div.x#"], ["main", "article"]]
    assert consensus_df.collect() == [("blog.example.org", paths, [])]
    actual = {
        row.page_id: row for row in extract_main_text(pages_df, consensus_df).collect()
    }
    assert {
        page_id: (row.text, row.by_consensus) for page_id, row in actual.items()
    } == {
        **{page_id: (generate_text(80, page_id), True) for page_id in range(1, 21)},
        21: (generate_text(12, 21), True),
        22: (generate_text(300, -21), False),
        **dict.fromkeys(news_ids, (TEXT, True)),
        26: (TEXT, False),
    }
    assert actual[21].path == "body > div.w > div.x#"


def test_consensus_is_not_biased_by_long_notices_or_duplicate_pages(spark):
    notice = f"<div class=z><p>{NOISE}</div>"
    rows = [
        (page_id, "a.example", notice + make_blog_page(page_id, 40, 5))
        for page_id in range(1, 6)
    ]
    rows += [
        (page_id, "a.example", notice + make_blog_page(6, 40, 90))
        for page_id in range(6, 50)
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert [row.text for row in actual] == [
        generate_text(40, min(page_id, 6)) for page_id, *_ in rows
    ]


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_removes_notices_repeated_in_most_articles_of_a_host(request, session):
    appeal = generate_text(9, "plea")
    terms = generate_text(6, "terms")
    remark = generate_text(5, "remark")
    notice_html = (
        f"<div class=k7><h3>Dear reader</h3><p>{appeal}</div><p class=q>{terms}"
    )

    def make_page(seed: int, extra_html: str) -> str:
        body = f"<section><h2>What we know so far</h2><div><p>{generate_text(60, seed)}</div></section>"
        return f"<article><p class=label>Summary{body}{extra_html}<p>{remark}</article>"

    def make_text(seed: int, *extra_blocks: str) -> str:
        return "\n\n".join(
            [
                "Summary",
                "What we know so far",
                generate_text(60, seed),
                *extra_blocks,
                remark,
            ]
        )

    notice_texts = "Dear reader", appeal, terms
    cases = [
        *(("most.example", make_page(n, notice_html), make_text(n)) for n in range(3)),
        ("most.example", make_page(3, f"<p class=q>{ONE}"), make_text(3, ONE)),
        *(
            ("half.example", make_page(n, notice_html), make_text(n, *notice_texts))
            for n in range(3)
        ),
        *(("half.example", make_page(n, ""), make_text(n)) for n in range(3, 6)),
        *(
            (
                "copies.example",
                make_page(n % 2, notice_html),
                make_text(n % 2, *notice_texts),
            )
            for n in range(6)
        ),
        *(
            ("near.example", f"<article><div>{ONE}</div>{n}", f"{ONE}\n\n{n}")
            for n in range(4)
        ),
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)]
    result_df = extract_main_text(make_pages_df(request.getfixturevalue(session), rows))
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        text for *_, text in cases
    ]


def test_extract_host_handles_edge_case_urls(spark):
    urls = ["//a.example/x", "a.example/x://y", "http://[::1]:80/", "/path", "", None]
    hosts_df = make_pages_df(spark, [(1, url, "") for url in urls]).select(
        extract_host(F.col("url"))
    )
    assert [host for (host,) in hosts_df.collect()] == [
        "a.example",
        "a.example",
        "[::1]",
        *[None] * 3,
    ]


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
    long_page = "<article>" + "<p>é🙂" * 100_000
    rows = [
        (1, None, BODY),
        (2, "x", None),
        (3, "x", ""),
        *[(None, "x", BODY)] * 2,
        (4, "x", long_page),
    ]
    conflicting_cols = {
        name: F.lit("mine") for name in "host paths votes Text path a.b".split()
    }
    actual = extract_main_text(
        make_pages_df(spark, rows).withColumns(conflicting_cols)
    ).collect()
    texts = TEXT, "", "", TEXT, TEXT, "\n\n".join(["é🙂"] * 100_000)
    assert [(row.page_id, row.text, row.n_chars) for row in actual] == [
        (page_id, text, len(text)) for (page_id, *_), text in zip(rows, texts)
    ]
    assert {
        row[name] for row in actual for name in ("host", "paths", "votes", "a.b")
    } == {"mine"}


def test_sample_page_texts_match_article_elements(spark, data_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: row.text for row in jobs.page_texts(spark, data_dir).collect()
    }
    assert actual == {page["page_id"]: extract_article(page["html"]) for page in pages}
