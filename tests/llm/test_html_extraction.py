"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import random
from collections import Counter, defaultdict

import pytest

from pulsegrid.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    page_tokens,
)
from tests.llm.corpus import generate_text


def make_pages(spark, html_docs, host="site{}.example.com"):
    rows = [
        (n, f"https://{host.format(n)}/{n}", html) for n, html in enumerate(html_docs)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(pages_df):
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def make_non_semantic_page(seed, blocks):
    """Build a page whose tags and class names do not distinguish content from boilerplate."""
    headline, lead, *paragraphs = blocks
    comments = (
        f"<div class=k8><p>{generate_text(seed + n, 25)}</div>" for n in range(500, 503)
    )
    return f"""
        <div class=k1><a href=/a>Home</a> <a href=/{seed}>{generate_text(seed + 100, 2)}</a></div>
        {"<div class=k2><p>We value your privacy.</p></div>" * (seed % 2)}
        <div class=k3><h1>{headline}</h1>
          <div class=story-{seed}><p>{lead}<p>Like what you read? Join us.</p>
            {"".join(f"<p>{block}</p>" for block in paragraphs)}
            <ul><li><a href=/x>{generate_text(seed + 200, 6)}</a><li><a href=/y>More</a></ul>
          </div>
          <div class=q>{"".join(comments)}</div>
        </div>
        <div class=z><p>{generate_text(seed + 300, 30)}</p></div>
        <div class=w><p>{generate_text(400, 400)}</p></div>"""


def test_template_separates_articles_from_boilerplate_including_short_articles(spark):
    articles = [
        [generate_text(n, 5), generate_text(n + 20, 60), generate_text(n + 40, 70)]
        for n in range(9)
    ]
    articles.append(["Brief", "Only a few words."])
    for article in articles[:4]:
        article.append("A line that several of the articles happen to quote.")
    html_docs = [
        make_non_semantic_page(seed, blocks) for seed, blocks in enumerate(articles)
    ]
    expected = ["\n".join(blocks) for blocks in articles]
    assert extract_texts(make_pages(spark, html_docs, "news.example.com")) == expected
    assert infer_templates(make_pages(spark, html_docs)).isEmpty()
    assert not set(extract_texts(make_pages(spark, html_docs))) & set(expected)


def test_infers_template_for_each_layout_of_large_host(spark):
    layouts = "a" * 60 + "b" * 10 + "c" * 10 + "d" * 10 + "e" * 4
    articles = [
        [generate_text(n, 5), generate_text(n + 1000, 60), generate_text(n + 2000, 70)]
        for n in range(94)
    ]
    html_docs = [
        f"<div id=app><div class=page><div class={layout}>{make_non_semantic_page(n, articles[n])}"
        for n, layout in enumerate(layouts)
    ]
    expected = ["\n".join(blocks) for blocks in articles]
    assert extract_texts(make_pages(spark, html_docs, "news.example.com")) == expected


def test_duplicate_articles_with_table_are_not_treated_as_layout(spark):
    articles = [[generate_text(n, 5), generate_text(n + 1000, 130)] for n in range(20)]
    articles += [
        ["Results", f"{generate_text(3000, 130)}<table><tr><td>One to nil</table>"]
    ] * 4
    html_docs = [
        make_non_semantic_page(seed, blocks) for seed, blocks in enumerate(articles)
    ]
    actual = extract_texts(make_pages(spark, html_docs, "news.example.com"))
    assert actual[20:] == [f"Results\n{generate_text(3000, 130)}\nOne to nil"] * 4


def test_duplicate_articles_are_not_treated_as_template(spark):
    html_docs = [
        f"<nav>Menu</nav><div><p>{generate_text(0)}<p>Version {n // 3}</div>"
        for n in range(6)
    ]
    actual = extract_texts(make_pages(spark, html_docs, "mirror.example.com"))
    assert actual == [f"{generate_text(0)}\nVersion {n // 3}" for n in range(6)]


def test_single_page_hosts_fall_back_to_markup_heuristics(spark):
    long_text = generate_text(0, 200)
    cases = {
        "<p>a &amp;amp; b&#33; <b>bo</b>ld\n\t x &lt;i&gt; 1 < 2": "a &amp; b! bold x <i> 1 < 2",
        '<title>T</title><script>w("</p><p>x")</script><!-- <p>y --><p title="a>b">z': "z",
        f"<header>{long_text}</header><article><header><h1>H</h1></header><p>A<br>B<ul><li>C<li>D</ul>"
        f"<div class='box ad'>{long_text}</div><table><tr><td>E<td>F</table><form>{long_text}</form>"
        f"<p hidden>x<p><a href=/>G</a> <button>Share</button></article>"
        f"<section id=comments><article>{long_text}</article></section>": "H\nA\nB\nC\nD\nE\nF\nG",
        f"<form><div class=has-sidebar><main><h1>H</h1><h2 id=related-work>R</h2></main>"
        f"<aside>{long_text}</aside></div></form>": "H\nR",
        f"<table><tr><td><a href=/>{long_text}</a><td>One<br>Two words<td>Ad</table>": "One\nTwo words",
        "<div>" * 5000 + "deep" + "</span></p>" * 5000: "deep",
        "<nav>only furniture": "",
        "<div id=comments><div class=comment><p>Only a remark": "",
        f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;&#x{'f' * 5000};": "a\ufffdbA\ufffd",
        "<p>cut off <a href='": "cut off",
    }
    assert extract_texts(make_pages(spark, cases)) == list(cases.values())


# Maps HTML with misleading classes and ids to its expected text. Placeholder values vary per page.
MISLEADING_MARKUP_CASES = {
    "<div class='layout with-sidebar'><article><h2>{0}</h2><p>{1}": "{0}\n{1}",
    "<div class=has-sidebar><article><h1>{0}</h1><p>{1}</article></div><footer><h1>{2}": "{0}\n{1}",
    "<h1>{0}</h1><article class='post tag-social-policy'><p>{1}": "{0}\n{1}",
    "<article><p>{1}<section id=related-work><h2>Related work</h2><p>{2}": "{1}\nRelated work\n{2}",
    "<p>{1} closed at <span class=share-price>42 dollars</span>.": "{1} closed at 42 dollars.",
    "<pre><code>{1} <span class=hljs-comment># {0}</span></code></pre>": "{1} # {0}",
    "<div class='widget Blog'><div class=post-body><h3>{0}</h3><p>{1}": "{0}\n{1}",
    "<div class=sidebar-grid><div class=story><p>{1}</div><div class=sidebar><p>{2}<p>{2}": "{1}",
    "<div class=story><p>{1}<div class=ad-leaderboard>{0}</div><div class=related-posts>{0}</div>"
    "</div><div id=comments><article><p>{2}<p>{2}": "{1}",
}


@pytest.mark.parametrize("n_pages", [1, 2, 20])
def test_misleading_classes_and_ids_do_not_remove_article_text(spark, n_pages):
    rows, expected = [], []
    for site, (html, article) in enumerate(MISLEADING_MARKUP_CASES.items()):
        for n in range(n_pages):
            parts = (
                generate_text(n, 5),
                generate_text(n + 100, 60),
                generate_text(n + 200, 50),
            )
            rows.append(
                (len(rows), f"https://site{site}.example.com/{n}", html.format(*parts))
            )
            expected.append((article.format(*parts), n_pages > 1))
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert [
        (row.text, row.has_template) for row in sorted(extracted_df.collect())
    ] == expected


def test_infers_template_from_two_pages(spark):
    articles = [
        [generate_text(n, 5), generate_text(n + 20, 60), generate_text(n + 40, 70)]
        for n in range(2)
    ]
    html_docs = [
        make_non_semantic_page(seed, blocks) for seed, blocks in enumerate(articles)
    ]
    expected = ["\n".join(blocks) for blocks in articles]
    assert extract_texts(make_pages(spark, html_docs, "news.example.com")) == expected


def test_equivalence_classes_match_occurrence_vector_reference(spark):
    rng, html_docs = random.Random(0), []
    for n in range(30):
        # Cover constant, optional, reordered, repeated, commonly quoted and rare elements.
        shuffled = rng.sample(["<h3>one</h3>", "<h4>two</h4>", "<h5>three</h5>"], 3)
        parts = [
            f"<h1>Site</h1><p>{generate_text(n, 9)}</p>",
            "<h2>Offer</h2>" * (n % 2),
        ]
        parts += [
            *shuffled * (n % 3 > 0),
            "<ul><li>Item</ul>" * (n % 4),
            "<p>Quote" * (n < 20),
        ]
        html_docs.append("".join([*parts, "<pre>Rare</pre>" * (n < 3)]))
    tokenised_pages = [
        {token: rest for token, *rest in page_tokens(html)[1]} for html in html_docs
    ]
    equivalence_classes = defaultdict(set)
    for token in set().union(*tokenised_pages):
        equivalence_classes[
            tuple(page.get(token, [0])[0] for page in tokenised_pages)
        ].add(token)

    def is_valid_class(tokens):
        pages = [page for page in tokenised_pages if tokens <= page.keys()]
        ordering_counts = Counter(
            tuple(sorted(tokens, key=lambda t: (page[t][1], t))) for page in pages
        )
        has_markup = any(pages[0][token][2] for token in tokens)
        return (
            has_markup
            and len(pages) >= 0.3 * 30
            and 2 * max(ordering_counts.values()) > len(pages)
        )

    (template,) = infer_templates(
        make_pages(spark, html_docs, "shop.example.com")
    ).collect()
    valid_classes = list(filter(is_valid_class, equivalence_classes.values()))
    assert len(valid_classes) == 4 and set(template.tokens) == set().union(
        *valid_classes
    )
