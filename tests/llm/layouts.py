"""Synthetic web pages in various layouts, each paired with its expected article text."""

import random
import string

STYLES = ("semantic", "named", "unnamed", "bare", "table")
SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "story": "article",
    "comments": "section",
}
BLOCK_MARKUP = {"p": "<p>{}</p>", "h2": "<h2>{}</h2>", "li": "<ul><li>{}</ul>"}


def make_article_page(style: str, seed: int) -> tuple[str, str]:
    """Return (HTML, article text), using semantic tags or descriptive, opaque or no class names."""
    rng = random.Random(seed)
    opaque_classes = {}

    def make_words(min_count, max_count):
        lengths = (rng.randint(2, 9) for _ in range(rng.randint(min_count, max_count)))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
        )

    def make_sentences(min_count, max_count):
        clause_counts = (
            rng.randint(1, 2) for _ in range(rng.randint(min_count, max_count))
        )
        return " ".join(
            ", ".join(make_words(4, 9) for _ in range(n)) + "." for n in clause_counts
        )

    def wrap(role, *children):
        tag = SEMANTIC_TAGS.get(role, "div") if style == "semantic" else "div"
        css_class = (
            role
            if style == "named"
            else opaque_classes.setdefault(role, f"c{len(opaque_classes)}")
        )
        return f"<{tag}{'' if style == 'bare' else f' class={css_class}'}>{''.join(children)}</{tag}>"

    def make_links():
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{make_words(1, 5)}</a>" for _ in range(5))
            + "</ul>"
        )

    def make_comment():
        return wrap(
            "comment",
            wrap("author", make_words(1, 3)),
            f"<p>{make_sentences(1, 5)}</p>",
        )

    blocks = [("p", make_sentences(2, 6))]
    for _ in range(rng.randint(0, 7)):
        blocks += rng.choice(
            [[], [], [("h2", make_words(2, 5))], [("li", make_words(2, 6))] * 2]
        )
        blocks.append(("p", make_sentences(1, 6)))
    html_blocks = [BLOCK_MARKUP[tag].format(text) for tag, text in blocks]
    html_blocks.insert(
        rng.randint(1, len(html_blocks)), wrap("advert", make_sentences(1, 1))
    )
    body = wrap("body", *html_blocks) if rng.random() < 0.5 else "".join(html_blocks)
    title = make_words(3, 8)

    story = wrap("story", f"<h1>{title}</h1>", body)
    story += wrap(
        "comments",
        "<h3>Replies</h3>",
        *(make_comment() for _ in range(rng.randint(0, 9))),
    )
    sidebar = wrap(
        "sidebar",
        f"<h3>{make_words(1, 2)}</h3><p>{make_sentences(1, 3)}</p>",
        make_links(),
    )
    table_layout = f"<table><tr><td>{sidebar}<td>{story}</table>"
    sections = [
        wrap("header", make_words(1, 3), wrap("menu", make_links())),
        wrap("notice", f"<p>{make_sentences(1, 2)}</p><button>Agree</button>"),
        table_layout if style == "table" else wrap("page", story, sidebar),
        wrap("footer", f"<p>{make_sentences(1, 2)}</p>", make_links()),
    ]
    return f"<body>{''.join(sections)}</body>", "\n".join(
        [title, *(text for _, text in blocks)]
    )
