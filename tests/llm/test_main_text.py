"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re

import pytest

from isohyet.llm import jobs
from isohyet.llm.main_text import extract_article, main_text
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support.frames import create_dataframe, collect_sorted_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 150)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(12))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <aside><p>{NOISE}</p></aside></main><footer><p>{NOISE}</p></footer>""",
    "named": f"""<div id="cookie-notice"><p>{NOISE}</p></div><div class="layout has-sidebar">
        <div class="postBody">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div></div>""",
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><p>All rights reserved.</p></div>",
    "table": f"""<table><tr><td>{LINKS}<td><b>Title</b><br>{FIRST}<br><br>Yes.<br>{SECOND}
        <tr><td>Last changed in May</table>""",
    "long_comments": f"""<article>{BODY}<section id="comments"><article class="comment-body"><p>{NOISE}<p>{NOISE}
        </article></section></article>""",
    "clutter_inside": f"""<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><p>Yes.
        <script>document.write("<p>no</p>")</script><form><p>Sign up<input></form><p hidden>{NOISE}</p>
        <span style="display: none">no</span><p>{SECOND}<!-- no --></p>{LINKS}</article>""",
    "sections": f"""<article><h1>Title</h1><div><section><div><p>{FIRST}</p></div></section>
        <section><p>Yes.</p></section></div><section><p>{SECOND}</p></section></article><p>Elsewhere</p>""",
    "split": f"""<div><h1>Title</h1><div class="part"><p>{FIRST}</p></div><div class="topbanner2">{NOISE}</div>
        <div class="part"><p>Yes.</p></div><div><p>{SECOND}</p></div></div>""",
    "form_around_all": f'<form><div class="menu">{LINKS}</div><div id="content">{BODY}</div></form>',
    "only_divs": f"<div><div>Title</div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div><div>Ad</div>",
    "loose_notices": f'<p>We moved.</p><div class="story">{BODY}</div><p>© 2024</p>',
    "misnested": f'<font><div><a name="top"><h1>Ti</font>tle</h1><b><p>{FIRST}</b><p>Yes.<p>{SECOND}</div>',
    "bare": f"<head><title>Site</title><style>p {{}}</style>{BODY}",
    "deep": "<div><span>" * 20_000 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == [
        "Title",
        FIRST,
        "Yes.",
        SECOND,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><h2><a href="/">Linked title</a></h2><p> a&amp;lt;b &#233;&#xE9;&eacute;&nbsp;\n\t1 < 2
        <i>in</i>line <a title='>'>link</a></p><ul><li>one<li>two</ul><pre>x\n  y</pre><table><td>3<td>4</table>"""
    expected = [
        "Linked title",
        "a&lt;b ééé 1 < 2 inline link",
        "one",
        "two",
        "x y",
        "3",
        "4",
    ]
    assert extract_article(page).split("\n") == expected


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain  text": "plain text",
        f"<nav>{NOISE}</nav>{LINKS}": "",
        "</div></p><![oops]><p>cut <b": "cut",
        "<div><div><p>tie</div></div><hr><section><p>tie</section>": "tie\ntie",
        f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;": "\ufffdA",
        "<ul><li>x" * 30_000: "\n".join("x" * 30_000),
        f"<p>{FIRST}" * 5_000: "\n".join([FIRST] * 5_000),
    }
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, "page_id bigint, html string", list(enumerate([*cases, None]))
        )
    )
    assert collect_sorted_rows(pages_df.select("page_id", main_text("html"))) == list(
        enumerate([*cases.values(), ""])
    )


def test_job_extracts_article_element_text(spark, data_dir):
    expected = []
    for page_id, url, page in sorted(
        read_table_rows(data_dir, "pages", "page_id", "url", "html")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.extract_main_text(spark, data_dir)) == expected
