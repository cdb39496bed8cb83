"""Test malformed HTML parsing, repeated n-gram detection and article extraction on synthetic sites."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.llm import html_extraction, queries
from ampatlas.llm.corpus import read_corpus_table
from ampatlas.llm.html_blocks import read_blocks
from tests.helpers import by_key, column, make_df, rows_of
from tests.llm.made_up import generate_text


def make_article(seed: int) -> list[str]:
    return [
        f"Title {seed}",
        *(" ".join(generate_text(10 * seed + part, 40).split()) for part in range(3)),
        f"End {seed}.",
    ]


def make_non_semantic_page(
    seed: int, slogan: str = "The very best of the north"
) -> str:
    """Build a page of plain divs, with no markup distinguishing content from boilerplate."""
    body = "".join(f"<div>{line}</div>" for line in make_article(seed))
    return (
        f"<div><div>{slogan}</div><div>Start</div><div>Archive</div></div>"
        f"<div>{body}<div>Pass this on to a friend</div></div>"
        f"<div>Offer number {seed % 4} ends very soon</div><div>All rights are kept by the owners, page {seed}</div>"
    )


def run_extraction(spark, pages: list[tuple[str, str]], **options) -> list[list[str]]:
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    texts = column(
        html_extraction.extract_main_text(pages_df, **options), "page_id", "text"
    )
    return [texts[n].splitlines() for n in range(len(pages))]


def reference_extraction(pages: list[str], length: int = 6) -> list[list[str]]:
    """Return each page's content blocks for a host without semantic markup, using brute-force n-gram counts."""
    parsed = [
        [
            (text, (path, *text.split(" "), path), container)
            for text, path, _, container, *_ in read_blocks(p)
        ]
        for p in pages
    ]
    streams = [sum((tokens for _, tokens, _ in page), ()) for page in parsed]
    distinct = set(filter(None, streams))
    doc_freq = Counter(
        ngram
        for s in distinct
        for ngram in {s[i : i + length] for i in range(len(s) - length + 1)}
    )
    results = []
    for page, stream in zip(parsed, streams, strict=True):
        token_freqs = np.ones(len(stream))
        for i in range(len(stream) - length + 1):
            token_freqs[i : i + length] = np.maximum(
                token_freqs[i : i + length], doc_freq[stream[i : i + length]]
            )
        block_freqs, content_scores = (
            np.split(token_freqs, np.cumsum([len(tokens) for _, tokens, _ in page])),
            Counter(),
        )
        for (text, _, container), freqs in zip(page, block_freqs):
            content_scores[container] += len(text) * np.mean(1 / freqs)
        thresholds = dict.fromkeys(content_scores, 2) | {
            container: max(3, len(distinct) / 2)
            for container, _ in content_scores.most_common(1)
        }
        results.append(
            [
                text
                for (text, _, container), freqs in zip(page, block_freqs)
                if sum(freqs >= thresholds[container]) < 0.8 * len(freqs)
            ]
        )
    return results


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a <B>b</B>c\n\t d<p>e &amp;lt; &#233;&eacute;<br>f",
            ["a bc d", "e &lt; éé", "f"],
        ),
        (
            "<title>t</title><script>var s = '</p><p>x';</script><style>p{}</style>a<!-- <p>b --> c",
            ["a c"],
        ),
        ("""<a title="1 > 0" href='x>y'>a</a> 1 < 2 <3""", ["a 1 < 2 <3"]),
        (
            "<div>a<div hidden>b</div>c<span class='ad'>d</span></i></div></div>e<!-- open",
            ["a", "c", "e"],
        ),
        (
            "<svg><title/><text>x</text></svg><ul><li>a<li>b</ul><script>never closed <p>c",
            ["a", "b"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=range(7),
)
def test_read_blocks_handles_malformed_markup(page, expected):
    assert [block[0] for block in read_blocks(page)] == expected


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 7))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, differs = html_extraction.suffix_array(np.array(tokens), depth)
    prefixes = [tokens[i : i + depth] for i in order]
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )
    assert differs.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("shard_bytes", [10**9, 3000])
def test_detects_boilerplate_by_repetition_regardless_of_shard_size(
    any_session, shard_bytes
):
    rare_block = "<div>A greeting that just two of the pages have</div>"
    pages = [
        (
            f"https://North.example:80/{seed}",
            make_non_semantic_page(seed) + rare_block * (seed in (7, 90)),
        )
        for seed in range(120)
    ]
    assert run_extraction(any_session, pages, shard_bytes=shard_bytes) == [
        make_article(seed) for seed in range(120)
    ]


@pytest.mark.parametrize("shard_bytes", [10**9, 2500])
def test_extraction_matches_reference_on_random_sites(spark, shard_bytes):
    rng = random.Random(2)
    shared_phrases = [generate_text(seed, rng.randint(1, 14)) for seed in range(90)]

    def make_line() -> str:
        unique_text = generate_text(
            rng.randrange(10**9), rng.choice([0, 0, 0, 1, 2, 25]), "south"
        )
        return f"<div>{rng.choices(shared_phrases, [1 / rank for rank in range(1, 91)])[0]} {unique_text}</div>"

    def make_site(size: int) -> list[str]:
        containers = (
            ["".join(make_line() for _ in range(rng.randint(1, 4))) for _ in range(3)]
            for _ in range(size)
        )
        pages = [
            "".join(f"<div>{container}</div>" for container in page)
            for page in containers
        ]
        return [*pages, *pages[:1] * 5, ""]

    sites = {f"//host{size}.example/": make_site(size) for size in (1, 4, 45)}
    pages = [(url, page) for url, htmls in sites.items() for page in htmls]
    expected = [
        text for htmls in sites.values() for text in reference_extraction(htmls)
    ]
    assert (
        0.2
        < sum(map(len, expected)) / sum(len(read_blocks(page)) for _, page in pages)
        < 0.8
    )
    assert run_extraction(spark, pages, shard_bytes=shard_bytes) == expected


@pytest.mark.parametrize("shard_bytes", [10**9, 300])
def test_removes_only_near_universal_lines_from_article_elements(spark, shard_bytes):
    texts = [
        make_article(seed) + ["A popular quotation"] * (seed < 15) for seed in range(20)
    ]
    raw_texts = [text + ["Share this"] * (seed < 16) for seed, text in enumerate(texts)]
    pages = [
        ("//a.example/", f"<article><p>{'<p>'.join(text)}</article>")
        for text in raw_texts + raw_texts[:1] * 30
    ]
    assert (
        run_extraction(spark, pages, shard_bytes=shard_bytes) == texts + texts[:1] * 30
    )


@pytest.mark.parametrize("shard_bytes", [10**9, 9000, 1000])
def test_removes_body_boilerplate_per_template(spark, shard_bytes):
    share_prompt = "Pass this story on to all of your friends"
    templates = [
        f"<nav><ul><li>News</ul></nav><article>{{body}}<p>{share_prompt}</article>",
        '<div class="sport post-{seed}"><article>{body}<p>Buy boots</article></div>',
        '<div class="food post-{seed}"><article>{body}<p>Our pots and pans last for a lifetime</article></div>',
        '<main class="{slug}">{body}<p>Print this page</main><footer>The owners</footer>',
    ]
    # The first template's line also appears on 11 of the second template's 15 pages, below the removal threshold.
    texts = [
        make_article(seed) + [share_prompt] * (seed % 4 == 1 and seed < 44)
        for seed in range(60)
    ]
    pages = [
        (
            "//a.example/",
            templates[seed % 4].format(
                body="<p>" + "<p>".join(text), seed=seed, slug="x" * seed
            ),
        )
        for seed, text in enumerate(texts)
    ]
    assert (
        run_extraction(spark, pages + pages[:8], shard_bytes=shard_bytes)
        == texts + texts[:8]
    )


@pytest.mark.parametrize("shard_bytes", [10**9, 4000])
def test_removes_body_notices_with_varying_dates_or_names(spark, shard_bytes):
    def make_page(seed: int, text: list[str]) -> str:
        notices = [
            f"Last updated on 2024-05-{seed + 1:02} by the editors",
            f"Send your corrections to writer{seed}",
        ]
        return f"<article><p>{'<p>'.join(text + notices)}</article>"

    pages = [
        ("//a.example/", make_page(seed, make_article(seed))) for seed in range(20)
    ]
    reprints = [
        ("//b.example/", make_page(seed, make_article(0))) for seed in range(20)
    ]
    texts = run_extraction(spark, pages + reprints, shard_bytes=shard_bytes)
    assert texts[:20] == [make_article(seed) for seed in range(20)]
    assert all(text[:5] == make_article(0) for text in texts[20:])


@pytest.mark.parametrize("line, passes", [("", 2), ("<p>Share this", 3)])
def test_parses_pages_once_and_recounts_only_hosts_with_candidate_body_boilerplate(
    spark, monkeypatch, line, passes
):
    pages_parsed = spark.sparkContext.accumulator(0)
    rows_read = spark.sparkContext.accumulator(0)
    original_apply = html_extraction._ShardedPages.apply

    def counting_apply(shards, function, *args, **kwargs):
        return original_apply(
            shards,
            lambda rows, side_input: rows_read.add(len(rows))
            or function(rows, side_input),
            *args,
            **kwargs,
        )

    monkeypatch.setattr(html_extraction._ShardedPages, "apply", counting_apply)
    monkeypatch.setattr(
        html_extraction,
        "read_blocks",
        lambda page: pages_parsed.add(1) or read_blocks(page),
    )
    texts = [make_article(seed) for seed in range(80)]
    bodies = [f"<article><p>{'<p>'.join(text)}" for text in texts]
    pages = [("//a.example/", body + line) for body in bodies[:40]] + [
        ("//b.example/", body) for body in bodies[40:]
    ]
    assert run_extraction(spark, pages, shard_bytes=20_000) == texts
    assert (pages_parsed.value, rows_read.value) == (80, 40 * passes + 40 * 2)


def test_large_host_shards_are_balanced_across_partitions(spark):
    pages = spark.range(9600).selectExpr(
        "id AS page_id", "'//a.example/' AS url", "'' AS html"
    )
    shards = html_extraction._parse_and_shard(pages, shard_bytes=3000)
    assignments = shards.pages.selectExpr(
        "spark_partition_id() AS task", "shard"
    ).distinct()
    shard_counts = Counter(row.task for row in assignments.collect())
    assert (
        shard_counts.total() == 320
        and max(shard_counts.values()) <= html_extraction.SHARDS_PER_TASK
    )


def test_boilerplate_is_detected_per_host(spark):
    texts = run_extraction(
        spark,
        [
            (f"http://host{seed}.example/", make_non_semantic_page(seed))
            for seed in range(5)
        ],
    )
    assert all("Archive" in text for text in texts)


def test_preserves_republished_articles(spark):
    pages = [
        ("//a.example/", make_non_semantic_page(seed)) for seed in [*range(10), 0]
    ] + [("//a.example/", make_non_semantic_page(1, "New"))]
    reprints = [
        (
            "//b.example/",
            f"<p>Day {n}</p><article><p>{make_article(5)[1]}</p></article>",
        )
        for n in range(20)
    ]
    texts = run_extraction(spark, pages + reprints)
    assert (
        texts[0] == texts[10] == make_article(0)
        and texts[1] == make_article(1)
        and texts[11] == ["New", *make_article(1)]
    )
    assert texts[12:] == [[make_article(5)[1]]] * 20


def test_detects_boilerplate_from_markup_without_repetition(spark):
    boilerplate = """<header>Logo</header><div id="cookie-notice">We bake</div><div class="SideBar">More</div>
        <form>Mail <input></form><section class="comments"><article><p>First!</p></article></section>
        <footer>©</footer>"""
    semantic_page = f"""<body class="has-sidebar">{boilerplate}<p>Stray</p><main><article><header><h1>Title</h1></header>
        <p>Text with <a href="/">a long link in it</a></p><div class="ad-slot">Buy</div><p>Ok</article></main>"""
    plain_page = f"<ul><li><a href=/a/>Home</a></ul><h1>Title</h1><p class=advert>Buy<p>Text</p>{boilerplate}"
    pages = [
        ("http://a.example", semantic_page),
        ("http://b.example", plain_page),
        ("http://c.example", boilerplate),
    ]
    assert run_extraction(spark, pages) == [
        ["Title", "Text with a long link in it", "Ok"],
        ["Title", "Text"],
        [],
    ]


def test_preserves_content_with_boilerplate_like_ids_and_classes(spark):
    body = """<article><header><h1>Title</h1></header><h2 id="related-work">Earlier</h2>
        <pre>x <span class="comment"># why</span></pre><div id="comments">Nice</div></article>"""
    pages = [
        (
            "http://a.example",
            f'<div class="sidebar"><article>Teaser</article></div>{body}',
        ),
        (
            "http://b.example",
            f'Skip<form><div class="page sidebar-left"><nav>Home</nav>{body}</div></form>',
        ),
    ]
    assert run_extraction(spark, pages) == [["Title", "Earlier", "x # why"]] * 2


def test_preserves_main_content_across_layouts(spark):
    body = f"<p>{'</p><p>'.join(make_article(1))}</p>"
    comment = f'<div class="user-comment">{generate_text(2, 900)}</div>'
    teaser = '<article><h3><a href="/next">Next</a></h3><p>A few words from another story</p></article>'
    layouts = [
        f"<main>{body}</main>{teaser}",
        f"{teaser}<div>{body}</div>",
        f"<main>{body}{teaser}</main>",
        f'<p>Stray</p><article class="post comments-open">{body}</article>',
        f'<div class="content-sidebar-wrap">{body}<div class="sidebar">More</div></div>',
        f'<form><div class="page sidebar-left"><nav>Home</nav>{body}</div><form>Mail <input></form></form>',
        f'<article><section id="related-work"><div id="binary-search">{body}</div></section></article>',
        f"<aside>{generate_text(3, 900)}</aside><article>{body}</article>",
    ]
    price = '<article>It costs <span class="share-price">41 euros</span>.<p class="share-buttons">Share</article>'
    pages = [
        (f"//host{i}.example", layout + comment)
        for i, layout in enumerate([*layouts, price])
    ]
    assert run_extraction(spark, pages) == [make_article(1)] * len(layouts) + [
        ["It costs 41 euros."]
    ]


def test_prefers_short_article_over_long_boilerplate(spark):
    terms = f"<div><p>{generate_text(1, 400)}</p></div>"
    pages = [
        ("//a.example/", f"<article><p>{make_article(seed)[1]}</p></article>{terms}")
        for seed in range(12)
    ]
    assert run_extraction(spark, pages) == [
        [make_article(seed)[1]] for seed in range(12)
    ]


def test_main_texts(spark, small_dir):
    results = by_key(queries.main_texts(spark, small_dir), "page_id")
    for page in rows_of(read_corpus_table(spark, small_dir, "pages")):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(part.replace("<b>", "")).split()) for part in parts
        ]
        text = "\n".join(filter(None, lines))
        row = results[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
