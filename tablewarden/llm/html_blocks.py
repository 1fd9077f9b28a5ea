"""Parse an HTML page into a layout tree of containers and the text blocks they contain.

Paragraphs, headings and list items are treated as content of their enclosing container rather than as layout nodes,
so pages that share a template have the same layout regardless of article length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML elements grouped by role. All other elements are treated as inline.
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset figure footer form header main menu nav".split()
)
_CONTAINER_TAGS |= {"ol", "section", "table", "ul"}
_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre".split()
)
_BLOCK_TAGS |= set("summary tbody td tfoot th thead tr".split())
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style".split()
)
_NON_CONTENT_TAGS |= set("svg template textarea title video".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, and keywords in a class, id or role, that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "comment comments complementary contentinfo dialog disqus replies respond".split()
)
# Keywords that suggest boilerplate but also appear on full-page wrappers, such as `has-sidebar`.
_POSSIBLE_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related search share "
    "sidebar social sponsor sponsored subscribe".split()
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A container is treated as a menu if its link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.7
# Trust `article` elements to mark the main content if they hold more than this fraction of the page's text.
_ARTICLE_TEXT_RATIO = 0.25


@dataclass
class Container:
    """A layout tree node. Nodes of the same kind in the same position have the same `path` hash across pages."""

    path: int
    parent: int
    is_apart: bool = False
    is_doubtful: bool = False
    has_article: bool = False
    in_article: bool = False
    characters: int = 0
    link_characters: int = 0
    children: Counter[str] = field(default_factory=Counter)

    @property
    def style(self) -> int:
        """An order-sensitive hash of the node's child signatures and their counts."""
        return signed_hash(repr(list(self.children.items())))


def signed_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def parse_page(html: str) -> tuple[list[Container], list[tuple[int, str]]]:
    """Return the containers, parents first, and the (container index, text) blocks in document order."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    _mark_boilerplate(parser.containers)
    return parser.containers, parser.blocks


def _mark_boilerplate(containers: list[Container]) -> None:
    """Flag boilerplate that can only be detected from page-level statistics, preserving article wrappers."""
    article_chars = [node.characters * node.in_article for node in containers]
    for index, node in reversed(list(enumerate(containers))[1:]):
        if not node.is_apart:
            parent = containers[node.parent]
            parent.characters += node.characters
            parent.link_characters += node.link_characters
            parent.has_article |= node.has_article
            article_chars[node.parent] += article_chars[index]
    root = containers[0]
    trust_article_tags = article_chars[0] > _ARTICLE_TEXT_RATIO * root.characters
    for node in containers[1:]:
        wraps_page = node.has_article and 2 * node.characters > root.characters
        outside_article = not (node.in_article or node.has_article)
        is_menu = (
            node.link_characters > _MENU_LINK_DENSITY * node.characters
            and not node.children
        )
        node.is_apart |= (node.is_doubtful and not wraps_page) or (
            outside_article and (trust_article_tags or is_menu)
        )


class _BlockParser(HTMLParser):
    """An HTML parser that tolerates unclosed and unmatched tags and runs in linear time at any nesting depth."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.containers = [Container(path=0, parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        self._text: list[str] = []
        # Stack of open elements as (tag, container index). The index is None for hidden or non-content elements.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        is_inline = tag not in _BLOCK_TAGS and tag not in _CONTAINER_TAGS
        if not is_inline:
            self._end_implied(
                ("p",), ("button", "noscript", "object", "template", "table")
            )
            if tag in _IMPLIED_END_TAGS:
                self._end_implied(*_IMPLIED_END_TAGS[tag])
            self._end_block()
        if tag in _VOID_TAGS or (
            tag == "a" and all(name != "href" for name, _ in attrs)
        ):
            self.handle_data(" " if tag == "br" else "")
            return
        container_index = self._open[-1][1]
        attributes = {name: value or "" for name, value in attrs}
        if (
            container_index is None
            or tag in _NON_CONTENT_TAGS
            or _is_hidden(attributes)
        ):
            container_index = None
        elif not is_inline:
            names = (
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            keywords = {word.lower() for word in _NAME_WORDS.findall(names)}
            if (
                tag in _CONTAINER_TAGS
                or "class" in attributes
                or (keywords and not tag.startswith("h"))
            ):
                container_index = self._add_container(container_index, tag, keywords)
            self.containers[container_index].has_article |= tag in (
                "article",
                "main",
                "h1",
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, container_index))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost((tag,))
        if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
        elif depth and depth < len(self._open) - 1 and self._open[depth][1] is not None:
            # Close only the misnested inline element and leave its descendants open.
            self._open[self._depths[tag].pop()] = ("", self._open[depth][1])
            return
        if depth:
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if (container_index := self._open[-1][1]) is not None:
            self._text.append(data)
            if self._depths.get("a"):
                self.containers[container_index].link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do, because the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_to(1)
        self._end_block()

    def _add_container(self, parent_index: int, tag: str, keywords: set[str]) -> int:
        signature = " ".join((tag, *sorted(keywords)))
        parent = self.containers[parent_index]
        parent.children[signature] += 1
        path_hash = signed_hash(
            f"{parent.path} {signature} {parent.children[signature]}"
        )
        if parent.in_article:
            # A header inside an article holds the headline, so it is not site boilerplate.
            tag = "div" if tag == "header" else tag
            keywords = keywords - {"header"}
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_WORDS
        )
        maybe_boilerplate = tag == "form" or not keywords.isdisjoint(
            _POSSIBLE_BOILERPLATE_WORDS
        )
        in_article = parent.in_article or tag == "article"
        self.containers.append(
            Container(
                path_hash,
                parent_index,
                is_boilerplate,
                maybe_boilerplate,
                in_article=in_article,
            )
        )
        return len(self.containers) - 1

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is open."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end_implied(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open[-1][0]
            if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
                self._end_block()
            self._open.pop()
            if tag:
                self._depths[tag].pop()

    def _end_block(self) -> None:
        container_index = self._open[-1][1]
        if self._text and container_index is not None:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((container_index, text))
                self.containers[container_index].characters += len(text)
            self._text.clear()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
