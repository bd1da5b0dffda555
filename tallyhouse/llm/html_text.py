"""Main-content extraction from web pages using tag-path ratios.

Text nodes with the same tag path from the root serve the same role in a page. Text length and
punctuation count are summed per path; body text has high per-node ratios of both. The two ratios
are smoothed over neighboring nodes with similar paths and combined into one score, and paths that
score close to the page's maximum are classified as content. Headings, lists and short paragraphs
score low, so they are included if they share a container with content and have none of their own.

Sidebars and reader comments are also prose, and their markup may not identify them. Paths are
therefore scored per ring (ranked DOM distance from the headline), and only rings up to that of the
highest-scoring path are considered content.

All statistics are computed per page, so extraction needs no shuffle.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from math import exp

import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.texts import TextBatch, map_texts

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | {"p"}
NESTED_TEXT_TAGS = frozenset("blockquote dd dl dt li ol pre ul".split())
STRUCTURAL_TAGS = frozenset(
    "caption figcaption figure header section table tbody td th thead tr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Elements that are implicitly closed by a start tag from the same group.
SIBLING_GROUPS = {
    "li": "li",
    "dd": "dd",
    "dt": "dd",
    "td": "td",
    "th": "td",
    "tr": "tr",
}

# Keywords in an element's class, id or role that mark it as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？；：।؟،]")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

SMOOTHING_RADIUS = 2
MAX_LINK_DENSITY = 0.8
MAX_BYLINE_LENGTH = 80
# Decay factor applied to a path's score for each ring away from the headline.
RING_WEIGHT = 0.7
# As in browsers, content nested deeper than this is attached to the deepest allowed ancestor.
MAX_DEPTH = 512

TagPath = tuple[str, ...]


def extract_main_text(html: Column | str, threshold: float = 0.6) -> Column:
    """Extract the article text from each full HTML page, one block per line in document order.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to one space. A path is content if it scores at least ``threshold`` times the page's best score.
    Null pages and pages without an article return an empty string. Malformed markup is parsed
    leniently. Pages are processed independently, so ties and duplicate rows have no effect.
    """

    def extract_batch(pages: TextBatch) -> pa.Array:
        return pa.array(
            [_extract_article(page, threshold) for page in pages.strings.to_pylist()],
            "string",
        )

    return map_texts(extract_batch, "string", html)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    path: TagPath
    classes: str = ""
    unseen: bool = False
    marked_as_frame: bool = False
    in_link: bool = False
    in_article: bool = False
    length: int = 0
    holds: set[str] = field(default_factory=set)

    def lineage(self) -> list["_Element"]:
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors

    def series(self) -> object:
        """Return a grouping key shared only by sibling sections or same-class sibling elements."""
        is_groupable = self.classes or self.tag == "section"
        return (self.parent, self.tag, self.classes) if is_groupable else self


@dataclass
class _TextBlock:
    element: _Element
    text: str
    link_share: float
    ring: int = 0
    opens_post: bool = False


class _Page(HTMLParser):
    """Parser that collects a page's visible text into ``blocks``, each tied to its element."""

    def __init__(self, html: str):
        super().__init__()
        self.root = self.open = _Element("", None, ())
        self.blocks: list[_TextBlock] = []
        self._pieces: list[str] = []
        self._linked = 0
        self.feed(html.removeprefix("\ufeff"))
        if not self.rawdata.startswith(
            "<"
        ):  # Avoid flushing unterminated markup as text.
            self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in VOID_TAGS or tag == "head":
            return
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and not self.open.unseen:
            self._end_block()
            self._close_implied(tag)
        if len(self.open.path) < MAX_DEPTH or (
            tag in NON_TEXT_TAGS and not self.open.unseen
        ):
            self.open = self._child(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        element = self.open
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            block_element = self._holder()
            if len(block_element.path) >= len(element.path):
                self._end_block()
            self.open = element.parent

    def handle_data(self, data: str) -> None:
        if not self.open.unseen:
            self._pieces.append(data)
            self._linked += self.open.in_link * sum(map(str.isalnum, data))

    def _child(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self.open
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        tokens = [token.lower() for token in NAME_TOKEN_PATTERN.findall(attr_text)]
        has_keyword = tag not in (
            "html",
            "body",
            "main",
        ) and not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        return _Element(
            tag,
            parent,
            (*parent.path, tag if tag in TEXT_TAGS else ".".join([tag, *tokens[:1]])),
            classes=attrs.get("class") or "",
            unseen=parent.unseen
            or is_hidden
            or tag in NON_TEXT_TAGS
            or (has_keyword and tag in INLINE_TAGS),
            marked_as_frame=has_keyword or tag in BOILERPLATE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            in_article=parent.in_article or tag in ARTICLE_TAGS,
        )

    def _holder(self) -> _Element:
        """Return the innermost open element that is visible and block-level."""
        element = self.open
        while element.tag in INLINE_TAGS or element.unseen:
            element = element.parent
        return element

    def _close_implied(self, tag: str) -> None:
        """Close any open paragraph, list item, cell or row that ``tag`` implicitly ends."""
        groups_to_close = {SIBLING_GROUPS.get(tag), "td" if tag == "tr" else None} - {
            None
        }
        while (element := self._holder()).tag in TEXT_TAGS or SIBLING_GROUPS.get(
            element.tag
        ) in groups_to_close:
            self.open = element.parent

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block_element = self._holder()
            link_density = self._linked and self._linked / sum(map(str.isalnum, text))
            self.blocks.append(_TextBlock(block_element, text, link_density))
            descendant_tags = set()
            for element in block_element.lineage():
                element.length += len(text)
                element.holds |= descendant_tags
                descendant_tags |= {element.tag} & {"h1", "main"}
        self._pieces, self._linked = [], 0


def _extract_article(html: str, threshold: float) -> str:
    page = _Page(html)
    blocks = [
        block for block in page.blocks if not _is_boilerplate(block, page.root.length)
    ]
    blocks = [block for block in blocks if block.element.in_article] or blocks
    _assign_rings(blocks)
    _mark_post_starts(blocks)
    content = _select_content_elements(
        [block for block in blocks if block.link_share <= MAX_LINK_DENSITY], threshold
    )
    containers = {
        container for element in content for container in _find_containers(element)
    }
    headline_containers = {
        container.parent for container in containers if "h1" not in container.holds
    }
    passthrough_tags = TEXT_TAGS | NESTED_TEXT_TAGS | INLINE_TAGS | STRUCTURAL_TAGS

    def is_article_block(block: _TextBlock) -> bool:
        element = block.element
        if element.tag == "h1" and (
            element.in_article or _is_headline_of(element, headline_containers)
        ):
            return True
        while element.tag in passthrough_tags and element not in containers:
            element = element.parent
        return element in containers and block.link_share <= MAX_LINK_DENSITY

    return "\n".join(block.text for block in blocks if is_article_block(block))


def _is_headline_of(headline: _Element, containers: set[_Element]) -> bool:
    """Return whether the headline's parent or grandparent is in ``containers``.

    The grandparent only counts if it does not contain all of the page's text.
    """
    parent, *ancestors = headline.parent.lineage()
    return parent in containers or any(
        x in containers and x.length < ancestors[-1].length for x in ancestors[:1]
    )


def _is_boilerplate(block: _TextBlock, page_length: int) -> bool:
    """Return whether a block is inside a menu, ad or similar. Article wrappers are exempt."""
    for element in block.element.lineage():
        if element.marked_as_frame:
            is_title = block.element.tag == "h1" and element.parent.in_article
            has_most_content = (
                "h1" in element.holds and 2 * element.length > page_length
            )
            wraps_article = "main" in element.holds or (
                has_most_content and element.tag != "header"
            )
            if not (is_title or wraps_article):
                return True
    return False


def _select_content_elements(
    blocks: list[_TextBlock], threshold: float
) -> set[_Element]:
    """Return the elements within the article's rings whose paths meet the score threshold."""
    keys = [(block.ring, block.element.path) for block in blocks]
    scores = _score_paths(blocks, keys)
    body_keys = [
        (ring, path) for ring, path in scores if HEADING_TAGS.isdisjoint(path[-1:])
    ]
    max_ring, _ = max(body_keys, key=scores.get, default=(0, ()))
    candidate_scores = {
        (ring, path): scores[ring, path] for ring, path in scores if ring <= max_ring
    }
    min_score = threshold * max(candidate_scores.values(), default=0)
    return {
        block.element
        for key, block in zip(keys, blocks)
        if candidate_scores.get(key, -1) >= min_score
    }


def _assign_rings(blocks: list[_TextBlock]) -> None:
    """Set each block's ring: the number of text-bearing ancestors of the nearest ``h1`` it is outside.

    An ``article`` element counts as one level, as does a group of siblings sharing a ``series``
    key. If there is no headline, all blocks are in the same ring.
    """
    distance_by_group = {}
    for headline in (block.element for block in blocks if block.element.tag == "h1"):
        ancestors = headline.parent.lineage()
        article_level = next(
            (level for level, node in enumerate(ancestors) if node.tag == "article"), 0
        )
        for level, node in enumerate(ancestors):
            distance_by_group[node.series()] = min(
                max(level - article_level, 0),
                distance_by_group.get(node.series(), level),
            )

    def get_headline_distance(element: _Element) -> int:
        return next(
            (
                distance_by_group[node.series()]
                for node in element.lineage()
                if node.series() in distance_by_group
            ),
            0,
        )

    distances = [get_headline_distance(block.element) for block in blocks]
    body_distances = {
        distance
        for distance, block in zip(distances, blocks)
        if block.element.tag not in HEADING_TAGS
    }
    for distance, block in zip(distances, blocks):
        block.ring = sum(body_distance < distance for body_distance in body_distances)


def _score_paths(
    blocks: list[_TextBlock], keys: list[tuple[int, TagPath]]
) -> dict[tuple, float]:
    """Score each (ring, path) by the geometric mean of both smoothed ratios and length per post."""
    node_counts = Counter(keys)
    text_lengths = Counter()
    punct_counts = Counter()
    post_counts = Counter()
    for key, block in zip(keys, blocks):
        text_lengths[key] += len(block.text) * (1 - block.link_share)
        punct_counts[key] += len(PUNCTUATION.findall(block.text))
        post_counts[key] += block.opens_post

    scores = defaultdict(float)
    for i, key in enumerate(keys):
        total_weight = text_ratio = punct_ratio = 0.0
        window_start = max(i - SMOOTHING_RADIUS, 0)
        for j, neighbor in enumerate(
            keys[window_start : i + SMOOTHING_RADIUS + 1], window_start
        ):
            weight = exp(-((j - i) ** 2) / 2 - _path_distance(key[1], neighbor[1]))
            total_weight += weight
            text_ratio += weight * text_lengths[neighbor] / node_counts[neighbor]
            punct_ratio += weight * punct_counts[neighbor] / node_counts[neighbor]
        post_length = text_lengths[key] / max(post_counts[key], 1)
        combined_score = (
            text_ratio
            / total_weight
            * (punct_ratio / total_weight + 0.25)
            * post_length
        ) ** (1 / 3)
        scores[key] += combined_score / node_counts[key] * RING_WEIGHT ** blocks[i].ring
    return scores


def _mark_post_starts(blocks: list[_TextBlock]) -> None:
    """Flag blocks that follow a byline: a short non-heading line starting their shared container."""
    seen = set()
    for byline, block in pairwise(blocks):
        new_ancestors = set(
            takewhile(lambda node: node not in seen, byline.element.lineage())
        )
        seen |= new_ancestors
        block.opens_post = (
            len(byline.text) <= MAX_BYLINE_LENGTH
            and byline.element.tag not in HEADING_TAGS
            and not new_ancestors.isdisjoint(block.element.lineage())
        )


def _path_distance(path: TagPath, other: TagPath) -> int:
    """Return the tree distance between two tag paths via their lowest common ancestor."""
    if path == other:
        return 0
    mismatches = (
        i for i, (tag, other_tag) in enumerate(zip(path, other)) if tag != other_tag
    )
    return len(path) + len(other) - 2 * next(mismatches, min(len(path), len(other)))


def _find_containers(element: _Element) -> list[_Element]:
    """Return a content node's nearest container and any enclosing ``article`` elements."""
    text_tags = TEXT_TAGS | NESTED_TEXT_TAGS | INLINE_TAGS
    nearest, *ancestors = (
        node for node in element.lineage() if node.tag not in text_tags
    )
    return [nearest, *(node for node in ancestors if node.tag == "article")]
