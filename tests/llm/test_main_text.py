"""Main-text extraction tests: min-cut against brute force, HTML parsing, and full pages."""

from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletrace.llm.html_blocks import parse_page
from tabletrace.llm.main_text import (
    DEFAULT_WEIGHTS,
    select_content_blocks,
    extract_main_text,
    fit_block_weights,
)
from tabletrace.llm.min_cut import solve_min_cut
from tests.llm.corpora import generate_prose, table, add_conflicting_columns
from tests.llm.web_pages import RandomPage

MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_prose(0, 7).split()
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header><p>{0}</p><div class="ad-slot">{x}</div><p>{1}<p>{2}</p>
        <footer>{y}</footer></article><section id="comments"><article><p>{long}</p></article>
        </section></main><aside><p>{y}</p></aside><form><label>{x}</label></form>""",
    "named": """<body class="has-sidebar"><div id="cookieNotice"><p>{x}</p></div>
        <div class="page with-sidebar"><div class="topMenu">{menu}</div><div class="post">
        <h1 id="the-cookie-menu">{title}</h1><div class="entry-content"><p>{0}</p><p>{1}</p>
        <p style="display: none">{x}</p><p>{2}</p></div><ol class="commentlist">
        <li><div class="content">{long}</div></ol></div><div class="sidebar">{y}</div></div>""",
    "unmarked": """<div><div>{x}</div><ul>{menu}</ul></div><div><div class="c7"><h1>{title}</h1>
        <div>{0}</div><div>{1}</div><ul>{menu}</ul><div>{2}</div></div>
        <div><h3>Others</h3><p>{y}</p><ul>{menu}</ul></div></div>
        <div><div><b>ann</b><p>{y}</p></div><div><b>bo</b><p>{x}</p></div></div>
        <div>&copy; {x}</div>""",
    "long comments": """<div><div><h1>{title}</h1><p>{0}</p><p>{1}</p><div><a href="/">{x}</a></div>
        <p>{2}</p></div><div><div><div><a href="/">ann</a></div><p>{long}</p></div>
        <div><div>bo, 3 May</div><p>{long}</p></div></div></div>""",
    "table": """<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{0}<br><br>{1}<br><br>{2}
        <tr><td colspan=2>&copy; {y}</table></form>""",
    "split": """<nav>{menu}</nav><article><h1>{title}</h1><section><p>{0}</p></section>
        <aside>{y}</aside><section><h2>{1}</h2><blockquote>{2}</blockquote></section>
        <article><p>{y}</p></article></article><div>{x}</div>""",
    "lead": """<nav>{menu}</nav><main><h1>{title}</h1><p>{0}</p><div class="content"><p>{1}</p>
        <p>{2}</p></div></main><footer>{x}</footer>""",
    "lesser title": """<div id="header"><h1>Site</h1>{menu}</div><div class="post"><h2>{title}</h2>
        <div class="entry"><p>{0}<p>{1}<p>{2}</div></div><div id="footer">{x}</div>""",
    "columns": """<nav>{menu}</nav><div class="sidebar-right"><div class="content"><h2>{title}</h2>
        <p>{0}<p>{1}<p>{2}</div><div class="sidebar">{y}</div></div>""",
    "one form": "<form><ul>{menu}</ul><div><h2>{title}</h2><p>{0}<p>{1}<p>{2}</div></form>",
    "open for comments": """<div class="post comments-open"><h1>{title}</h1><p>{0}<p>{1}<p>{2}</div>
        <div class=comments data-url=/a/>{long}</div>""",
    "headed comments": """<article><h1>{title}</h1><p>{0}<p>{1}<p>{2}<section><h3>2 Comments</h3>
        <p>{y}</p><p>{long}</p></section></article>""",
    "unclosed advert": """<div class="ad">{x}<article><h1>{title}</h1><p>{0}<p>{1}<p>{2}</article>
        <div class="comments">{long}</div></div><footer>{long}{long}</footer>""",
    "misnested": """<b><a name="top"><article><h1>{title}</h1><p>{0}</b></p><p>{1}</a></p><p>{2}</p>
        </article><footer>{x}</footer>""",
    "behind a dialog": """<div aria-hidden="true"><article><h1>{title}</h1><p>{0}<p>{1}<p>{2}</p>
        <div aria-hidden="true">{x}</div></article></div><div role="dialog">{long}</div>""",
    "code": """<article><h1>{title}</h1><p>{0}<span class="ad">{x}</span></p>
        <pre><span class="comment">{1}</span></pre><p>{2}</p></article>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. The second paragraph is very short."""
    title, *paragraphs = (
        generate_prose(10 * seed + n, size) for n, size in enumerate((5, 70, 2, 40))
    )
    fillers = {
        "x": generate_prose(-seed, 14),
        "y": generate_prose(-seed - 99, 30),
        "long": generate_prose(seed + 999, 300),
    }
    body = LAYOUTS[layout].format(*paragraphs, title=title, menu=MENU_HTML, **fillers)
    head = (
        "<!DOCTYPE html><head><title>Site</title><script>a = '</p>' < 1</script></head>"
    )
    return head + body, "\n".join([title, *paragraphs])


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        scores = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(scores)), 2), rng.randint(0, 6)) for _ in range(10)
        ]

        def compute_cost(labels, scores=scores, edges=edges):
            unary_cost = sum(
                abs(s)
                for s, label in zip(scores, labels, strict=True)
                if label != (s > 0)
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        optimal_labels = min(
            product([False, True], repeat=len(scores)), key=compute_cost
        )
        assert compute_cost(solve_min_cut(scores, edges)) == compute_cost(
            optimal_labels
        )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e", ["a bc d", "e"]),
        (
            "&amp;lt; &eacute;&#233;&#xE9; 1 < 2 &#" + "9" * 5000 + ";",
            ["&lt; ééé 1 < 2 �"],
        ),
        ("<p title='a>b'>x<!-- <p>no --></p><STYLE>p{}</style>y<!-- open", ["x", "y"]),
        (
            "a<svg><text>no</text></svg><select><option>no</select><span hidden>no</span>b",
            ["ab"],
        ),
        ("</div></b>a<script>never closed", ["a"]),
    ],
)
def test_markup_is_split_into_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <li> <div> </div> <b> </b> <td> x < &".split()
        )
    )
)
def test_block_selection_handles_arbitrary_markup(fragments):
    parsed = parse_page(" ".join(fragments))
    assert set(select_content_blocks(parsed)) <= {block.text for block in parsed.blocks}


def test_link_block_is_selected_only_between_content_blocks():
    link = '<p><a href="/">See this</a></p>'
    text = f"<p>{generate_prose(1, 60)}</p>"
    assert "See this" in select_content_blocks(
        parse_page(f"<div>{text}{link}{text}</div>")
    )
    assert "See this" not in select_content_blocks(
        parse_page(f"<div>{text}{text}{link}</div>")
    )


def test_weights_fitted_on_semantic_html_generalize_to_all_layouts(spark):
    train_df = table(
        spark, [(page("semantic", seed)[0],) for seed in range(20)], "html STRING"
    )
    weights = fit_block_weights(train_df)
    assert weights != DEFAULT_WEIGHTS
    pages = [(name, *page(name, seed)) for name in LAYOUTS for seed in range(50, 55)]
    test_df = table(spark, pages, "layout STRING, html STRING, article STRING")
    for row in extract_main_text(test_df, weights).collect():
        assert (row.text, row.n_chars) == (row.article, len(row.article)), row.layout


def test_long_section_does_not_exclude_lead_or_sibling_sections():
    lines = [
        "Title",
        f"{generate_prose(1, 20)}.",
        "First",
        generate_prose(2, 300),
        "Second",
        generate_prose(3, 30),
    ]
    article = (
        "<h1>{}</h1><p>{}</p><div><h2>{}</h2><p>{}</div><div><h2>{}</h2><p>{}</div>"
    )
    source = f"<ul>{MENU_HTML}</ul><div>{article.format(*lines)}</div><p>{generate_prose(4, 20)}"
    assert select_content_blocks(parse_page(source)) == lines


def test_prefers_short_titled_article_over_long_non_semantic_text():
    source = f"<article><h1>Title</h1><p>Brief.</p></article><div>{f'<p>{generate_prose(1, 300)}' * 9}</div>"
    assert select_content_blocks(parse_page(source)) == ["Title", "Brief."]


@pytest.mark.parametrize(
    ("marking", "least_share"),
    [("both", 1), ("names", 1), ("tags", 0.98), ("nothing", 0.9)],
)
def test_exact_match_rate_on_held_out_random_pages(spark, marking, least_share):
    train_rows = [(RandomPage(seed, "names").html,) for seed in range(60)]
    weights = fit_block_weights(table(spark, train_rows, "html STRING"))
    test_pages = [RandomPage(seed, marking) for seed in range(5000, 5200)]
    is_exact = [
        select_content_blocks(parse_page(sample.html), weights) == sample.lines
        for sample in test_pages
    ]
    assert sum(is_exact) >= least_share * len(test_pages)


def test_handles_null_blank_deeply_nested_and_duplicate_pages_and_empty_input(spark):
    line = generate_prose(1, 20)
    sources = [
        None,
        "",
        "<nav>only a menu</nav>",
        f"<article>{f'<div>{line}' * 5000}",
        line,
        line,
    ]
    pages_df = table(
        spark, [(None, source) for source in sources], "page_id BIGINT, html STRING"
    )
    pages_df = add_conflicting_columns(pages_df, "text", "n_chars", "examples")
    extracted_df = extract_main_text(pages_df, fit_block_weights(pages_df))
    assert [row.text for row in extracted_df.collect()] == [
        *[""] * 3,
        "\n".join([line] * 5000),
        line,
        line,
    ]
    assert fit_block_weights(pages_df.limit(0)) == DEFAULT_WEIGHTS
    assert extract_main_text(pages_df.limit(0)).count() == 0
