import html
import re

from motionfeed.llm.queries import page_texts
from motionfeed.llm.templates import TemplateRules, extract_main_text
from tests.llm.corpora import random_text, rows_by_id, sample_rows

PAGE_SCHEMA = (
    "page_id long, url string, html string, text string, host string, recurring string"
)


def extract_texts(spark, pages, **rules):
    rows = [
        (page_id, url, page, "clash", "clash", "clash")
        for page_id, (url, page) in enumerate(pages)
    ]
    results = rows_by_id(
        extract_main_text(
            spark.createDataFrame(rows, PAGE_SCHEMA), TemplateRules(**rules)
        ),
        "page_id",
    )
    return [results[page_id]["text"] for page_id in range(len(pages))]


def non_semantic_html(menu_id, body):
    return f'<div id="m{menu_id}"><div>Home</div><div>Shop</div></div><div>{body}</div><div>Open daily</div>'


def test_removes_recurring_subtrees_per_host(spark):
    bodies = [random_text(i, 30) for i in range(8)]
    urls = (
        ["https://Big.example/a"] * 3
        + ["http://big.example"] * 3
        + ["https://small.example/", None]
    )
    pages = [
        (url, non_semantic_html(i, body))
        for i, (url, body) in enumerate(zip(urls, bodies))
    ]
    expected = bodies[:6] + [f"Home Shop {body} Open daily" for body in bodies[6:]]
    assert extract_texts(spark, pages, use_markup=False) == expected


def test_removes_sitewide_boilerplate_but_keeps_shared_article_content(spark):
    bodies = [random_text(max(i, 6), 30) for i in range(20)]
    quotes = ["A line that some articles quote." * (i % 3 == 0) for i in range(20)]
    articles = [
        f"<article><p>{body}<p>{quote}<p>Follow us!</article>"
        for body, quote in zip(bodies, quotes)
    ]
    pages = [
        ("https://news.example/", non_semantic_html(0, article)) for article in articles
    ]
    pages += [("https://mirror.example/", f"<p>{bodies[0]}</p>")] * 6
    expected = [
        f"{body} {quote}".strip() for body, quote in zip(bodies, quotes)
    ] + bodies[:6]
    assert extract_texts(spark, pages) == expected


def test_removes_section_boilerplate_on_large_host(spark):
    bodies = [random_text(i, 30) for i in range(1000)]
    boilerplate = "<div><h3>Gardening</h3><p>Tips every week</p></div>"
    quote = "A line that some articles quote."
    extras = [f"<p>{quote}</p>{boilerplate}" * (i < 15) for i in range(1000)]
    pages = [
        ("https://big.example/", f"<article><p>{body}</p>{extra}</article>")
        for body, extra in zip(bodies, extras)
    ]
    pages.append(("https://other.example/", pages[0][1]))
    expected = [f"{body} {quote}" for body in bodies[:15]] + bodies[15:]
    assert extract_texts(spark, pages) == [
        *expected,
        f"{expected[0]} Gardening Tips every week",
    ]


def test_preserves_paragraphs_shared_by_article_versions_on_large_host(spark):
    articles = [(f"v{i}", random_text(max(i, 14), 60)) for i in range(1000)]
    layout = "<div>Seen {0} times today</div><article><h1>{0}</h1><p>{1}</p></article>"
    pages = [("https://big.example/", layout.format(*article)) for article in articles]
    assert extract_texts(spark, pages) == [" ".join(article) for article in articles]


def test_extracts_main_text_using_markup_on_single_page_hosts(spark):
    body = random_text(1, 40)
    long_text = random_text(2, 100_000)
    # The malformed HTML is synthetic test data.
    cases = {
        None: "",
        "": "",
        "1 < 2 &amp;&amp; 3&gt;2 &#x41;&#66; &amp;lt;": "1 < 2 && 3>2 AB &lt;",
        f"&#{'9' * 5000};": "\ufffd",
        "<p>un<b>bro</b>ken<br>line \n break<p>next<ul><li>a<li>b</ul>": "unbroken line break next a b",
        '<title>T</title><script>x="</p>"</script><style>p{}</style><!-- c --><p title="a>b">text<!-- open': "text",
        "<header>H</header><nav>N</nav><p>text</p><aside>A</aside><form>F</form><footer>F</footer>": "text",
        '<p>text</p><div class="cookie-notice">C</div><p hidden>H</p><div role=navigation>N</div>': "text",
        '<article><header><h1>Title</h1></header><p>text</p><div id="comments"><p>C</p></div></article>': "Title text",
        f'<article>short</article><section class="comments"><article>{body}</article></section>': "short",
        f'<form><div class="sidebar-layout"><h1>Title</h1><p>{body}</p></div></form>': f"Title {body}",
        f"<div><h1>Title</h1><div>{body}</div></div><div><p>A reader writes</p></div>": f"Title {body}",
        f'<div><a href="/">Home</a> <a href="/x">More</a></div><p>{body}</p>': body,
        "<div>" * 5000 + "deep": "deep",
        '<script>x="</scripture>code"</script >text': "text",
        "text<script>" + "</script " * 200_000: "text",
        f"<main><p>{long_text}</p></main>": long_text,
    }
    pages = [(f"https://host{i}.example/", page) for i, page in enumerate(cases)]
    assert extract_texts(spark, pages) == list(cases.values())


def test_query_returns_article_text_for_each_page(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    pages = sample_rows(large_data_dir, "pages")
    results = rows_by_id(page_texts(spark, large_data_dir), "page_id")
    assert len(results) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (
            results[page["page_id"]]["text"],
            results[page["page_id"]]["n_chars"],
        ) == (expected, len(expected))
    assert any(row["n_template_chars"] for row in results.values())


def test_preserves_row_count_and_handles_empty_input(spark):
    pages = spark.createDataFrame(
        [(None, None, "<p>text", None, None, None)] * 2, PAGE_SCHEMA
    )
    assert [row.text for row in extract_main_text(pages).collect()] == ["text"] * 2
    assert extract_main_text(pages.limit(0)).collect() == []
