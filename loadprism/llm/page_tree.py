"""Parse an HTML page into a tree of block nodes with the counts needed to compute text density."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories.
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | _word_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")

#: Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

#: Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe"
)
#: Keywords that mark a header as part of the article, as in ``post-header``.
_ARTICLE_WORDS = _word_set("article content entry post story")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

#: Matches character references that are far out of range and may exceed Python's digit limit for int conversion.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text run with its inline markup. Counts include all descendants."""

    tag: str
    parent: Node | None
    #: Text fragments of a text run, with ``None`` marking a line break. The field is ``None`` for block elements.
    parts: list[str | None] | None = None
    #: Whether the markup identifies this node as boilerplate, such as a menu or an ad.
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _OpenElement(NamedTuple):
    """An open element, its nearest block (possibly itself), and the flags inherited by its text."""

    tag: str
    block: Node
    in_link: bool = False
    is_unseen: bool = False


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    # Ignore a heading's id, which usually just repeats its text.
    checked_attrs = {"class", "role"} if tag in HEADINGS else {"class", "id", "role"}
    attr_text = " ".join(
        attributes[name] or "" for name in attributes.keys() & checked_attrs
    )
    words = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text)))
    markers = {tag} & _BOILERPLATE_TAGS | words & _BOILERPLATE_WORDS
    # An article's header contains its headline, so it is not boilerplate.
    return bool(
        markers - {"header"} if in_article or words & _ARTICLE_WORDS else markers
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self.open = [_OpenElement("body", self.nodes[0])]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def _run(self) -> Node:
        block = self.open[-1].block
        last_node = self.nodes[-1]
        if last_node.parts is None or last_node.parent is not block:
            self.nodes.append(
                last_node := Node("", block, parts=[], in_article=block.in_article)
            )
        return last_node

    def _close(self, tag: str) -> None:
        for _ in range(len(self.open) - self.depths[tag][-1]):
            self.depths[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self.open[-1].is_unseen:
                self._run().parts.append(None)
            return
        while tag in _BLOCK_TAGS and not self.open[-1].is_unseen:
            if (
                open_tag := self.open[-1].block.tag
            ) != "p" and open_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self._close(open_tag)
        _, block, in_link, is_hidden = self.open[-1]
        attributes = dict(attrs)
        is_hidden |= tag in _IGNORED_TAGS or "hidden" in attributes
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        is_boilerplate = block.tag != "pre" and _is_boilerplate(
            tag, attributes, block.in_article
        )
        if tag in _BLOCK_TAGS:
            in_article = block.in_article or tag in ("article", "main")
            block = Node(
                tag, block, None, is_boilerplate, in_article, has_headline=tag == "h1"
            )
            self.nodes.append(block)
        elif not (is_hidden := is_hidden or is_boilerplate):
            text_run = self._run()
            text_run.tags += 1
            text_run.links += "href" in attributes
        self.depths[tag].append(len(self.open))
        self.open.append(
            _OpenElement(tag, block, in_link or "href" in attributes, is_hidden)
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element. Unmatched end tags are ignored, and inline ones never close a visible block."""
        if self.depths[tag]:
            element = self.open[self.depths[tag][-1]]
            if (
                tag in _BLOCK_TAGS
                or element.is_unseen
                or element.block is self.open[-1].block
            ):
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            text_run, n_chars = self._run(), len(data.strip())
            text_run.parts.append(data)
            text_run.chars += n_chars
            text_run.link_chars += n_chars * self.open[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on it."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Counts are populated for text runs only."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    # Input left in the parser's buffer is either text or markup truncated at the end of the page. Flush only text.
    if not re.match(r"<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    return builder.nodes
