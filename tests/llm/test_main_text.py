"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, generate_text, table
from tillhouse.llm.main_text import extract_main_text, main_text

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))

# In each layout, {title} and {body} are the article and everything else is boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{short}</p></header><nav><ul>{menu}</ul></nav><main>
        <article><header><h1>{title}</h1></header>{body}<footer>{short}</footer></article>
        <section id="comments"><article><p>{long}</p></article></section></main>
        <aside><p>{long}</p></aside><form><label>{short}</label><button>Go</button></form>""",
    "named boxes": """<div class="cookie-notice">{long}</div><div class="page has-sidebar">
        <div class="menu"><ul>{menu}</ul></div><div class="post"><div class="entry-header">
        <h1>{title}</h1></div><div class="entry">{body}<div class="adSlot">{short}</div></div></div>
        <div class="sidebar"><p>{long}</p></div></div><div id="footer">{short}</div>""",
    "random names": """<div class="q1"><ul>{menu}</ul></div><div class="zz"><p>{short}</p></div>
        <div class="k"><div class="xa"><h1>{title}</h1>{body}</div><div class="xb"><h3>Readers</h3>
        <div class="xc"><p>{long}</p></div><div class="xc"><p>{long}</p></div></div></div>""",
    "no names": """<div><ul>{menu}</ul></div><div><p>{short}</p></div><div><h1>{title}</h1>{body}
        </div><div><div><p>{long}</p></div></div><div><p>{short}</p></div>""",
    "table": """<table><tr><td colspan=2>{short}<tr><td><ul>{menu}</ul><td><h2>{title}</h2>{body}
        <td><p>{short}</table>""",
    "site header in a wrapper": """<div id="w"><header><h1>Site</h1><p>{long}</p></header>
        <ul>{menu}</ul><h1>{title}</h1>{body}<div>{short}</div></div>""",
    "many unnamed comments": """<h1>{title}</h1><div class="t">{body}</div><div class="u"><ol>
        <li><p>{long}</p><li><p>{long}</p><li><p>{long}</p><li><p>{long}</p></ol></div>""",
    "one form": """<form action="a>b"><div class="nav"><ul>{menu}</ul></div><div id="c">
        <h1>{title}</h1>{body}</div><p hidden>{long}</p></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(5))
def test_extracts_full_article_without_boilerplate(layout, seed):
    rng = Random(seed)
    first, *others = (
        generate_text(rng, rng.randint(20, 90)) for _ in range(rng.randint(3, 8))
    )
    body = f'<p>{first} <a href="/x">See</a> al<b>so</b></p><h2>Part two</h2>'
    body += "<ul><li>One<li>Two</ul>"
    body += (
        "".join(f"<p>{text}" for text in others)
        + "<blockquote><p>The end.</blockquote>"
    )
    boilerplate = {
        "short": generate_text(rng, 12),
        "long": generate_text(rng, 70),
        "menu": MENU,
    }
    html = LAYOUTS[layout].format(title="A title", body=body, **boilerplate)
    article = " ".join(
        ["A title", first, "See also Part two One Two", *others, "The end."]
    )
    assert main_text(f"<head><title>T</title></head><body>{html}") == " ".join(
        article.split()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&#x1F600;\t\n c<br>d",
            "a &amp; b <p> é😀 c d",
        ),
        ('<script>s = "<p>no</p>"</script><!-- <p>no --><P>Yes</P><style>p{}', "Yes"),
        ("</div></p>1 < 2, plain", "1 < 2, plain"),
        (
            '<p>Seen <i style="display: none">no <i>no</i> no</i>too<a href="x',
            "Seen too",
        ),
        (
            "<article><div>One, two.</div><div>Three.</div></article>",
            "One, two. Three.",
        ),
        ("<header><h1>Site</h1><p>A long motto, indeed.</p></header><p>Hi.</p>", "Hi."),
        (f"<ul>{MENU}</ul><footer>All rights reserved.</footer>", ""),
    ],
)
def test_extracts_visible_text_from_edge_case_html(html, text):
    assert main_text(html) == text


FRAGMENTS = '< > </ = " x . <p> </p> <h1> <h2> <li> <td> <div> </div> <header> <article> <nav> <svg> </a>' " <main> <!-- &#0; <br/>".split() + [
    " ",
    "<a href=x>",
    "<b hidden>",
    "<div class=header>",
]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_returns_one_row_per_input_row(spark):
    nested_html = "<div>" * 30_000 + "<p>word, word.</p>" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, nested_html),
        (None, "<p>Same</p>"),
        (None, "<p>Same</p>"),
    ]
    pages = add_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text"
    )
    full_text = " ".join(["word, word."] * 30_000)
    expected = [(None, "Same"), (None, "Same"), (1, ""), (2, ""), (3, full_text)]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).collect() == []
