"""Parse possibly malformed HTML into a well-nested tree of block elements and text nodes."""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cache
from typing import NamedTuple

from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# HTML element categories: prose blocks, other blocks, void elements (no end tag), raw text elements (content is not
# parsed as markup), and boilerplate (not part of an article).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside center details dialog div fieldset footer form header hgroup main menu nav section summary
    table td th tr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: group for group in ({"dd", "dt"}, {"td", "th"}, HEADING_TAGS) for tag in group
}

# Keywords that indicate boilerplate in class names, ids and ARIA roles.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words after these qualifiers describe an element's features or topic, not its role: ``has-sidebar``,
# ``tag-social-media``.
_QUALIFIERS = set("category has no tag topic with without".split())
# Symbols used as the link text of heading permalinks.
_PERMALINK_SIGNS = {"#", "§", "¶", "🔗"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# Text in deeper elements is attached to the ancestor at this depth. Browsers also limit nesting depth.
_MAX_DEPTH = 48


class MarkupHint(StrEnum):
    """Content or boilerplate classification based on an element's tag and attributes."""

    NONE = ""
    CONTENT = "content"
    # Looks like boilerplate but may also wrap an article: ``form``, ``class="sidebar-layout"``.
    DOUBTFUL = "doubtful"
    CHROME = "chrome"


class Label(NamedTuple):
    tag: str
    # The first class or id token, used to distinguish the element from its siblings.
    name: str = ""
    cue: str = MarkupHint.NONE


class Text(NamedTuple):
    # Index of this text node in document order.
    place: int
    text: str
    link_chars: int


@dataclass
class Element:
    label: Label
    children: list["Element | Text"] = field(default_factory=list)
    attributes: str = ""


class _OpenElement(NamedTuple):
    tag: str
    # The element itself, or the enclosing block for an inline element.
    block: Element
    depth: int = 0
    is_muted: bool = False
    is_link: bool = False


class BlockParser:
    """Parse HTML pages into block trees, dropping inline markup, scripts, styles, controls and hidden spans."""

    def __init__(self) -> None:
        self._label = cache(_label)

    def read(self, page: str) -> Element:
        """Parse a page into a tree. Text nodes are unescaped, trimmed and non-empty, with whitespace collapsed."""
        root = Element(Label("body"))
        self._open, self._tags, self._headed = [_OpenElement("", root)], Counter(), []
        self._pieces, self._link_chars, self._texts = [], 0, 0
        # Boilerplate ancestors of the element marked as main content. None until such an element is found.
        self._covers: list[Element] | None = None
        position = 0
        while markup := _MARKUP.search(page, position):
            self._add(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
                position = end_match.start() if end_match else len(page)
            elif tag in ("br", "hr"):
                self._finish_text()
            elif tag not in _VOID_TAGS and tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add(page[position:])
        self._finish_text()
        self._forget_anchors()
        for ancestor in self._covers or ():
            ancestor.label = ancestor.label._replace(cue=MarkupHint.DOUBTFUL)
        return root

    def _note_content(self) -> None:
        """Record the boilerplate ancestors of the first main content element, unless another one has none.

        Such an ancestor may be an unclosed ad element, a widget-based layout, or a page hidden behind a dialog.
        """
        if self._covers != []:
            ancestors = [self._open[0].block]
            while ancestors[-1] is not self._open[-1].block:
                ancestors.append(ancestors[-1].children[-1])
            boilerplate_ancestors = [
                block for block in ancestors if block.label.cue == MarkupHint.CHROME
            ]
            if self._covers is None or not boilerplate_ancestors:
                self._covers = boilerplate_ancestors

    def _forget_anchors(self) -> None:
        """Relabel sections to ignore ids derived from their headings, as found in generated documentation.

        These ids describe the topic and may contain boilerplate keywords such as "menu" or "cookies". Relabelling runs
        only from the first to the last section whose id does not affect its hint, so actual menus before that range
        and comments after it keep their labels.
        """
        anchored_sections = [
            (
                section,
                self._label(
                    section.label.tag, section.attributes, in_article, uses_id=False
                ),
            )
            for section, in_article in self._headed
            if _is_named_after_heading(section)
        ]
        same_hint_indices = [
            i
            for i, (section, label) in enumerate(anchored_sections)
            if section.label.cue == label.cue
        ]
        if len(same_hint_indices) > 1:
            for section, label in anchored_sections[
                same_hint_indices[0] : same_hint_indices[-1] + 1
            ]:
                section.label = label

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while (
                current_tag := self._open[-1].block.label.tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(current_tag)
        elif attributes.endswith("/") and tag != "a":
            return
        in_article = self._tags["article"] + self._tags["main"] > 0
        label = Label(tag) if tag == "a" else self._label(tag, attributes, in_article)
        _, block, depth, skip_text, is_link = self._open[-1]
        # Comments and teasers also use <article>, but rarely contain an <h1>.
        if (tag == "h1" and self._tags["article"]) or (
            label.cue == MarkupHint.CONTENT and tag != "article"
        ):
            self._note_content()
        if tag in _BLOCK_TAGS and depth < _MAX_DEPTH:
            if tag in HEADING_TAGS and block.attributes and not block.children:
                self._headed.append((block, in_article))
            block.children.append(Element(label, attributes=attributes))
            block, depth = block.children[-1], depth + 1
        elif label.cue == MarkupHint.CHROME:
            # Keep spans inside <pre> and <code>, where syntax highlighters use the class "comment".
            skip_text = (
                skip_text
                or tag in _BOILERPLATE_TAGS
                or not (self._tags["pre"] or self._tags["code"])
            )
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(_OpenElement(tag, block, depth, skip_text, is_link))
        self._tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        if tag in _BLOCK_TAGS:
            self._finish_text()
        remaining = self._tags[tag] - 1
        while 0 <= remaining < self._tags[tag]:
            self._tags[self._open.pop().tag] -= 1

    def _add(self, raw_text: str) -> None:
        if raw_text and not (parent := self._open[-1]).is_muted:
            fragment = (
                html.unescape(_OVERLONG_CHAR_REF.sub("&#0;", raw_text))
                if "&" in raw_text
                else raw_text
            )
            if not (
                parent.is_link
                and parent.block.label.tag in HEADING_TAGS
                and fragment.strip() in _PERMALINK_SIGNS
            ):
                self._pieces.append(fragment)
                self._link_chars += len(fragment) * parent.is_link

    def _finish_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].block.children.append(
                Text(self._texts, text, min(self._link_chars, len(text)))
            )
            self._texts += 1
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_named_after_heading(section: Element) -> bool:
    """Check whether the element's id is a prefix of its opening heading, ignoring case and non-letters."""
    heading = "".join(
        child.text for child in section.children[0].children if isinstance(child, Text)
    )
    anchor, title = (
        "".join(filter(str.isalpha, text))
        for text in (_parse_attributes(section.attributes).get("id", ""), heading)
    )
    return bool(anchor) and title.lower().startswith(anchor.lower())


def _label(tag: str, attributes: str, in_article: bool, uses_id: bool = True) -> Label:
    attrs = _parse_attributes(attributes)
    # Ignore heading ids, which repeat the heading text rather than describe its role in the layout.
    keys = (
        ("class", "id", "role")
        if uses_id and tag not in HEADING_TAGS
        else ("class", "role")
    )
    tokens = " ".join(attrs.get(key, "") for key in keys).split()
    names = [
        words
        for token in tokens
        if (words := [word.lower() for word in _WORD.findall(token)])
    ]
    words = {
        word
        for name in names
        for word in itertools.takewhile(lambda part: part not in _QUALIFIERS, name)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    is_article_body = "articleBody" in attrs.get("itemprop", "").split()
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or any(_BOILERPLATE_NAMES.issuperset(name) for name in names)
    ):
        hint = MarkupHint.CHROME
    elif tag in ("article", "main") or attrs.get("role") == "main" or is_article_body:
        hint = MarkupHint.CONTENT
    elif (
        tag == "form"
        or words & _BOILERPLATE_NAMES
        or ("header" in (tag, *words) and not in_article)
    ):
        hint = MarkupHint.DOUBTFUL
    else:
        hint = MarkupHint.NONE
    return Label(tag, "-".join(names[0]) if names else "", hint)
