"""Tests for main text extraction on synthetic pages, including deliberately malformed HTML."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, random_text
from tillhouse.llm.main_text import composite_density, extract, extract_main_text

PARAGRAPHS = [random_text(1, 60), "Short.", random_text(2, 90), random_text(3, 45)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{index}">{random_text(index, 3)}</a>' for index in range(8)
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b> <a href=#>reply</a><p>{random_text(seed, 25)}</p></div>"
    for seed in range(10, 13)
)
SIDEBAR = f"<div><h3>More</h3>{LINKS}<p>{random_text(8, 20)}</p></div>"
ADVERT = '<div><a href="/offer"><img src="offer.png">Buy now</a></div>'
HEAD = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a="</p>"</script></head><body>'
HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a href> </a> <li> <td> <svg> <!-- <![ &# ; x 9".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="cookie-notice">{random_text(4, 300)}</div>
        <main><article><header><h1>Title</h1></header><div>{BODY}<div class="adSlot">Buy</div></div>
        <form><label>Mail</label><input></form><footer>Tags</footer></article>
        <section id="comments"><article>{random_text(5, 900)}</article></section></main><aside>{random_text(6, 200)}</aside>""",
    "unnamed": f"""<div>{LINKS}</div><div>{random_text(4, 12)}</div><div><div><h1>Title</h1><div>{BODY}</div></div>
        <div><h3>More</h3>{LINKS}</div><div>{COMMENTS}</div></div><div>{random_text(7, 6)}</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h2>Title</h2>{'<br><br>'.join(PARAGRAPHS)}<tr><td>{random_text(7, 5)}</table>",
    "sections": f"""{LINKS}<div><h1>Title</h1><div class="part"><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>
        <div>{LINKS}</div><div class="part"><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>""",
    "wrapped": f"""<form><div class="has-sidebar"><div id="menu">Home</div><div><h1>Title</h1>{BODY}
        <p hidden>no</p><div style="display: none">no</div><!-- no --><noscript>no</noscript></div></div></form>""",
    "named header": f"""<div class="site-header"><h2>Site</h2></div><div class="post"><div class="post-header">
        <h1>Title</h1></div><div class="post-body">{BODY}</div></div>{SIDEBAR}""",
    "split by an advert": f"""<div><h1>Title</h1><div class="lead"><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>{ADVERT}
        <div class="rest"><p>{PARAGRAPHS[2]}</p>{ADVERT}<p>{PARAGRAPHS[3]}</div></div>{SIDEBAR}""",
    "flat": f"<div><p>{random_text(4, 20)}</p><button>OK</button></div><h1>Title</h1>{BODY}{SIDEBAR}",
    "site name as title": f"<div><h1>Site</h1><p>{random_text(4, 8)}</p></div><div><h2>Title</h2>{BODY}</div>{SIDEBAR}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract(HEAD + LAYOUTS[layout]).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(("tag", "words"), [("article", 5), ("div", 30)])
def test_prefers_short_article_under_title_to_denser_comments(tag, words):
    page = f"<div><{tag}><h1>Title</h1><p>{random_text(1, words)}</p></{tag}><div>{COMMENTS * 5}</div></div>"
    assert extract(HEAD + page).split("\n") == ["Title", random_text(1, words)]


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = """<article><h1> Fish &amp; chips&#33; </h1><p><b>A &lt;b&gt;\n\t&eacute;<i>t</i>&#xE9;<br><p>
        See <a href="/x">this</a> </b>too<![odd]><ul><li>one<li>two</ul>end</article><footer>&copy;"""
    assert extract(page) == "Fish & chips!\nA <b> été\nSee this too\none\ntwo\nend"


def test_density_is_characters_per_tag_adjusted_for_links():
    log_base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.1)
        == composite_density(0, 0, 0, 0, 0.0)
        == 0
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extract_main_text_handles_null_empty_deeply_nested_and_long_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "bare text": "bare text",
        f"<p>&#{'9' * 5_000};": "\N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + "deep": "deep",
        BODY * 2_000: "\n".join(PARAGRAPHS * 2_000),
    }
    docs = documents(spark, [(None, page) for page in expected_by_page] * 2)
    assert_rows_equal(
        docs.select(extract_main_text("text")),
        [(text,) for text in expected_by_page.values()] * 2,
    )
    assert not documents(spark, []).select(extract_main_text("text")).collect()
