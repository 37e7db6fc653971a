"""Parse an HTML page into an outline: a tree of block elements with text blocks as its leaves.

The parser is lenient and runs in linear time. It infers optional end tags, ignores unmatched end
tags, and keeps the available text of a truncated page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

TEXT_NODE = "#text"

# Text block elements. Siblings with the same label are merged into a single node.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset(
    "div section article main nav aside header footer form fieldset dialog ul ol dl menu "
    "figure details address center hgroup".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | TABLE_TAGS | _CONTAINER_TAGS
_BREAK_TAGS = frozenset(["br", "hr"])

# Elements whose content is not rendered as text. Unclosed raw text elements run to end of input.
_RAW_TEXT_TAGS = frozenset(["script", "style", "textarea"])
_SKIPPED_TAGS = _RAW_TEXT_TAGS | set(
    "title noscript template svg iframe object video audio select button".split()
)
_SELF_NESTING_TAGS = frozenset(["template", "svg", "object"])

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_TAG_TAIL_PATTERN = r"(?![^\s/>])[^>]*+>?"
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Keywords that identify ads. Like hidden elements, ads are excluded from their enclosing block.
ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_AD_OR_HIDDEN_WORDS = ADVERT_WORDS | {"[hidden]"}
_AD_OR_HIDDEN_HINT_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_AD_OR_HIDDEN_EXEMPT_TAGS = _VOID_TAGS | _BREAK_TAGS | _SKIPPED_TAGS | {"html", "body"}


class Outline:
    """The block tree of a page. Parents are numbered before their children, with the root as 0.

    Each node has a parent, a label such as ``div #top post`` (tag, role, id and classes), an index
    among siblings with the same label, and its children in document order. ``blocks`` lists each
    ``TEXT_NODE``'s texts in document order, with entities decoded and whitespace collapsed.
    """

    def __init__(self, html: str):
        self.nodes: list[tuple[int, str, int]] = [(-1, "body", 0)]
        self.children: list[list[int]] = [[]]
        self.blocks: list[tuple[int, str, float]] = []
        self._numbers: dict[tuple[int, str, int], int] = {}
        self._open: list[tuple[str, int, dict[str, int]]] = [("", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, in_link = 0, False
        self._insert: list[str] = []
        for text, is_end_tag, tag, attributes in _tokens(html):
            if text and not self._insert:
                self._pieces.append(_safe_unescape(text) if "&" in text else text)
                self._linked += in_link and len(text.strip())
            if self._insert or attributes and tag not in _BLOCK_TAGS:
                self._follow_insert(tag, is_end_tag, attributes)
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in _BLOCK_TAGS and is_end_tag:
                self._end_block()
                self._close(tag)
                in_link = False
            elif tag in _BLOCK_TAGS:
                self._end_block()
                self._begin(tag, attributes)
            elif tag in _BREAK_TAGS:
                self._end_block()
        self._end_block()

    def _follow_insert(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Track an inline ad or hidden element until its end tag or the next block boundary."""
        if tag in _BLOCK_TAGS:
            self._insert.clear()
        elif is_end_tag:
            if self._insert[-1:] == [tag]:
                self._insert.pop()
        elif (
            tag == self._insert[-1]
            if self._insert
            else _is_ad_or_hidden(tag, attributes)
        ):
            self._insert.append(tag)

    def _begin(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._open[-1][0])
        label = _build_label(tag, attributes) if attributes else tag
        siblings = self._open[-1][2]
        siblings[label] = index = (
            0 if tag in TEXT_BLOCK_TAGS else siblings.get(label, -1) + 1
        )
        self._open.append((tag, self._child(label, index), {}))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _child(self, label: str, sibling_index: int) -> int:
        parent = self._open[-1][1]
        node_id = self._numbers.setdefault(
            (parent, label, sibling_index), len(self.nodes)
        )
        if node_id == len(self.nodes):
            self.nodes.append((parent, label, sibling_index))
            self.children.append([])
        self.children[parent].append(node_id)
        return node_id

    def _end_block(self) -> None:
        """Flush the buffered text as a block, recording its link density."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (
                        self._child(TEXT_NODE, 0),
                        text,
                        min(self._linked / len(text), 1.0),
                    )
                )
            self._pieces, self._linked = [], 0


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each run of visible text and the next tag as (text, is_end_tag, tag, attributes)."""
    pos = 0
    unclosed_tags = set()
    balanced_tags = set(_SELF_NESTING_TAGS)
    while markup := _MARKUP_PATTERN.search(html, pos):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[pos : markup.start()], bool(slash), tag, attributes
        pos = markup.end()
        if tag in _SKIPPED_TAGS and not slash and tag not in unclosed_tags:
            if attributes.endswith("/") and tag not in _RAW_TEXT_TAGS:
                continue
            if tag in balanced_tags and (end_tag := _find_end_tag(html, tag, pos)):
                pos = end_tag.end()
                continue
            balanced_tags.discard(tag)
            if end_tag := re.compile(
                f"</{tag}{_TAG_TAIL_PATTERN}", re.IGNORECASE
            ).search(html, pos):
                pos = end_tag.end()
            elif tag in _RAW_TEXT_TAGS:
                return
            else:
                unclosed_tags.add(tag)
    yield html[pos:], False, "", ""


def _find_end_tag(html: str, tag: str, pos: int) -> re.Match | None:
    """Find the end tag of the element open at ``pos``, skipping nested elements of the same tag."""
    depth = 1
    for match in re.compile(f"<(/?){tag}{_TAG_TAIL_PATTERN}", re.IGNORECASE).finditer(
        html, pos
    ):
        if match[1]:
            depth -= 1
        elif not match[0].endswith("/>"):
            depth += 1
        if not depth:
            return match
    return None


def _safe_unescape(text: str) -> str:
    """Decode HTML entities. Plain ``unescape`` fails on decimal references with thousands of digits."""
    if "&#" in text:
        text = re.sub(r"&#\d{8,};?", "\ufffd", re.sub(r"&#0+(?=\d)", "&#", text))
    return unescape(text)


def _is_ad_or_hidden(tag: str, attributes: str) -> bool:
    if (
        tag in _AD_OR_HIDDEN_EXEMPT_TAGS
        or attributes.endswith("/")
        or not _AD_OR_HIDDEN_HINT_PATTERN.search(attributes)
    ):
        return False
    return not _AD_OR_HIDDEN_WORDS.isdisjoint(
        re.split("[-_ #]+", _build_label(tag, attributes))
    )


def _build_label(tag: str, attributes: str) -> str:
    """Join the tag, role, id and classes, stripping digits so names match across a site's pages."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element_id = "#" + "-".join(values["id"].split()) if "id" in values else ""
    names = " ".join([values.get("role", ""), element_id, values.get("class", "")])
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names += " [hidden]"
    return " ".join([tag, *re.sub(r"\d+", "", names).split()])
