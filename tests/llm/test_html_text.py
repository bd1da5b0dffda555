import html
import re

import pytest

from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.queries import page_texts
from tests.llm.layouts import STYLES, make_article_page
from tests.llm.support import documents, generate_prose, read_sample_rows

# All pages here are synthetic test data.
A, B, C = (generate_prose(seed, 60) for seed in range(3))
CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only a frame": (
        "<nav><a href=/>Home</a></nav><footer>Contact, and more.</footer>",
        "",
    ),
    "no markup": ("Just text.", "Just text."),
    "references and white space": (
        "<p> Fish\n&amp;\tchips&nbsp;&#233;&lt;b&gt;<br>a <i>w</i>ord </p>",
        "Fish & chips é<b> a word",
    ),
    "scripts and comments": (
        f'<title>T</title><script>s="</p>"</script><style>p{{}}</style><!-- <p>no</p> --><p>{A}',
        A,
    ),
    "semantic frame": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1>By us</header>"
        f"<p>{A}</p><aside>{C}</aside><h2>Part</h2><ul><li>one<li>two</ul><p>{B}</p></article>"
        f"<section id=comments><article><p>{C}</p></article></section></main><form>Mail?</form>",
        f"Title\n{A}\nPart\none\ntwo\n{B}",
    ),
    "nothing but paths to go by": (
        "<div class=k><a href=1>Home</a> <a href=2>News</a></div><div class=l>We count hits.</div>"
        f"<div class=m><h2>Title</h2><p>{A}</p><p>Short</p><p>{B}</p></div>"
        "<div class=n><div><p>Nice one, thanks!</p></div><div><p>I disagree.</p></div></div>"
        "<div class=o>Made in 2020</div>",
        f"Title\n{A}\nShort\n{B}",
    ),
    "an unnamed box inside the article": (
        f"<article><h1>Title</h1><div><p>{A}</p><div class=x>Buy now!</div><p>{B}</p>"
        "<table><tr><td>1<td>2</table></div></article>",
        f"Title\n{A}\n{B}\n1\n2",
    ),
    "unnamed comments that outweigh the article": (
        f"<div><h1>Title</h1><p>{A}</p></div><div>"
        + f"<div><b>Kim</b><p>{B}</p></div>" * 30,
        f"Title\n{A}",
    ),
    "an article in a series of boxes": (
        f"<div class=row><h1>Title</h1><p>{A}</p><p>{B}</p></div><div class=row><p>{C}</p></div>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "an article in sections": (
        f"<section><h1>Title</h1><p>{A}</p><p>{B}</p></section><section><p>{C}</p></section>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "a lead beside the headline": (
        f"<div><div class=a><h1>Title</h1><p>{A}</p></div>"
        f"<div class=b><p>{B}<p>{C}<p>{B}<p>{C}</div></div><div><p>{A}</p></div>",
        f"Title\n{A}\n{B}\n{C}\n{B}\n{C}",
    ),
    "a headline in a box of its own": (
        f"<div><div class=a><h1>Title</h1></div><div class=b><p>{A}<p>{B}</div></div><p>{C}",
        f"Title\n{A}\n{B}",
    ),
    "a table for a layout": (
        f"<table><tr><td class=a>Home<td class=b><p>{A}<p>{B}<tr><td class=c>Imprint</table>",
        f"{A}\n{B}",
    ),
    "a wrapper named like a frame": (
        f'<form><div class="has-sidebar"><h1>Title</h1><p>{A}</p><div class=sidebar>{B}</div>',
        f"Title\n{A}",
    ),
    "an advert longer than the article": (
        f'<div class="ad">{A}</div><article><h1>Hi.</h1><p><b>Ho.<br></article>',
        "Hi.\nHo.",
    ),
    "hidden text": (
        f'<div><p>{A}</p><p hidden>x</p><p style="display: none">y</p></div>',
        A,
    ),
    "broken markup": (f"</b></div><![junk[ x ]]><p>{A}<a href='", A),
    "deep nesting": ("<div>" * 5000 + f"<script>no</script>{A}", A),
    "very long": (f"<p>{A}</p>" * 3000, "\n".join([A] * 3000)),
}


def test_extracts_expected_text_from_handwritten_cases(spark):
    case_names = [*CASES, *CASES]
    pages_df = documents(spark, [CASES[name][0] for name in case_names])
    for doc_id, text in pages_df.select("doc_id", extract_main_text("text")).collect():
        assert text == CASES[case_names[doc_id]][1], case_names[doc_id]


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_is_at_least_90_percent_per_layout(spark, style):
    pages, articles = zip(
        *(make_article_page(style, seed) for seed in range(1000, 1200))
    )
    extracted = (
        documents(spark, pages).select("doc_id", extract_main_text("text")).collect()
    )
    assert sum(text == articles[doc_id] for doc_id, text in extracted) >= 0.9 * len(
        pages
    )


def test_extracts_article_blocks_from_sample_pages(spark, odd_data):
    def extract_article(page):
        inner_html = re.search(
            "<article>(.*)</article>", page or "<article></article>", re.S
        )[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )

    pages = read_sample_rows(odd_data, "pages")
    expected = {
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    }
    assert set(map(tuple, page_texts(spark, odd_data).collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(extract_main_text("text")).collect() == []
