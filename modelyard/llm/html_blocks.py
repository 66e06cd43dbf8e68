"""Parse a web page into text blocks and record their positions in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements continue the current text block. All others are block boundaries.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
# Elements without content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object picture script select style svg template "
    "textarea title video".split()
)
# Elements with optional end tags, and the start tags that close them. Any block closes a `p`.
IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tags, ARIA roles and class or id keywords that suggest boilerplate, grouped by cue type. An
# `anchor` is such a keyword in an id that appears to name a document section.
CUES = ("landmark", "form", "header", "talk", "advert", "frame", "notice", "anchor")
CUE_TAGS = dict.fromkeys("aside dialog footer menu nav".split(), "landmark")
CUE_TAGS |= {"form": "form", "header": "header"}
LANDMARK_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
CUE_WORDS = {
    "talk": "comment comments disqus replies reply",
    "advert": "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
    "frame": "breadcrumb breadcrumbs footer masthead menu nav navbar navigation pager pagination "
    "sidebar toolbar topbar widget",
    "notice": "banner consent cookie cookies copyright disclaimer login modal newsletter notice "
    "popup related share sharing signup social subscribe",
    "header": "header",
}

# Subheadings that introduce comments, adverts or links to other pages, in English, German, French
# and Spanish. The whole heading must match, ignoring numbers and punctuation.
BOILERPLATE_HEADINGS = frozenset(
    "comments, reader comments, leave a comment, leave a reply, advertisement, sponsored content, "
    "related articles, related posts, related stories, share this, you may also like, "
    "kommentare, leserkommentare, anzeige, ähnliche artikel, "
    "commentaires, laisser un commentaire, publicité, articles similaires, à lire aussi, "
    "comentarios, deja un comentario, publicidad, artículos relacionados".split(", ")
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_CUE_PATTERNS = {
    cue: re.compile(
        "|".join(rf"\b{word}" + r"\b" * (len(word) < 6) for word in words.split())
    )
    for cue, words in CUE_WORDS.items()
}
_LETTERS = re.compile(r"[^\W\d_]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass
class Element:
    """A block-level element with an optional `role` (`main`, `article` or `body`) and `cue`."""

    tag: str
    attributes: dict[str, str]
    role: str
    cue: str
    parent: int
    depth: int


@dataclass
class Block:
    """Text directly inside an `element`, at a tree distance of `steps` from the previous block.

    `furniture` flags boilerplate: inline cues cover all the text, or a boilerplate heading applies.
    """

    text: str
    link_share: float
    element: int
    steps: int
    furniture: bool


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies to the text inside it."""

    tag: str = ""
    element: int = 0
    in_link: bool = False
    in_furniture: bool = False
    unseen: bool = False


def _normalize_text(text: str) -> str:
    return " ".join(_LETTERS.findall(text.lower()))


def _get_role(tag: str, attributes: dict[str, str]) -> str:
    for role in ("main", "article"):
        if role in (tag, attributes.get("role")):
            return role
    return "body" if attributes.get("itemprop") == "articleBody" else ""


def _get_cue_from_names(names: str) -> str:
    """Return the first cue matching the class names or id. Long keywords also match as prefixes."""
    words = " ".join(_NAME_WORD.findall(_STATE_NAME.sub("", names))).lower()
    return next(
        (cue for cue, pattern in _CUE_PATTERNS.items() if pattern.search(words)), ""
    )


def _get_cue(tag: str, attributes: dict[str, str]) -> str:
    if tag in ("html", "body") or not attributes:
        return CUE_TAGS.get(tag, "")
    if attributes.get("role") in LANDMARK_ROLES:
        return "landmark"
    if cue := CUE_TAGS.get(tag) or _get_cue_from_names(attributes.get("class", "")):
        return cue
    cue = _get_cue_from_names(attributes.get("id", ""))
    is_anchor = (
        tag == "section" and cue in ("frame", "notice") and attributes["id"].isalpha()
    )
    return "anchor" if is_anchor else cue


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


class Page(HTMLParser):
    """A parsed page, with `blocks` in document order and `elements` listed after their parents."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", {}, "", "", 0, 0)]
        self.blocks = []
        self._open = [_OpenTag()]
        self._open_count = Counter()
        self._pieces = []
        self._linked = 0
        self._all_furniture = True
        self._shallowest = 0
        self._announcer: Element | None = None
        # Unlike browsers, HTMLParser doesn't read `<![...>` as a comment or accept numeric
        # character references of arbitrary length.
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
        # Leftover input that starts like a tag is truncated markup, so don't flush it as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = tag in IGNORED_TAGS
        if not is_ignored and tag not in INLINE_TAGS:
            while (
                open_tag := self._holder()
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
        _, element, in_link, in_boilerplate, is_hidden = self._open[-1]
        if tag in INLINE_TAGS:
            in_boilerplate = in_boilerplate or bool(_get_cue(tag, attributes))
        elif not (is_hidden or is_ignored):
            self._end_block()
            depth = self.elements[element].depth + 1
            role_and_cue = _get_role(tag, attributes), _get_cue(tag, attributes)
            self.elements.append(
                Element(tag, attributes, *role_and_cue, element, depth)
            )
            element = len(self.elements) - 1
            in_boilerplate = False
        in_link = in_link or tag == "a" and "href" in attributes
        is_hidden = is_hidden or is_ignored or _is_hidden(attributes)
        self._open.append(_OpenTag(tag, element, in_link, in_boilerplate, is_hidden))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_count[tag] else tag
        while closed_tag != tag:
            parent = self._open[-2].element
            if parent != self._open[-1].element:
                self._end_block()
                self._shallowest = min(self._shallowest, self.elements[parent].depth)
            closed_tag = self._open.pop().tag
            self._open_count[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        state = self._open[-1]
        if not state.unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if state.in_link else 0
            self._all_furniture &= state.in_furniture or data.isspace()

    def _holder(self) -> str:
        return self.elements[self._open[-1].element].tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            depth = self.elements[element].depth
            previous_depth = (
                self.elements[self.blocks[-1].element].depth if self.blocks else 0
            )
            tree_distance = previous_depth + depth - 2 * self._shallowest
            link_density = min(self._linked / len(text), 1.0)
            is_boilerplate = self._is_furniture(text)
            self.blocks.append(
                Block(text, link_density, element, tree_distance, is_boilerplate)
            )
            self._shallowest = depth
        self._pieces, self._linked, self._all_furniture = [], 0, True

    def _is_furniture(self, text: str) -> bool:
        """Check if the current block is boilerplate. A heading's scope ends with its parent."""
        if self._announcer and self._shallowest < self._announcer.depth - 1:
            self._announcer = None
        element = self.elements[self._open[-1].element]
        if element.tag in HEADING_TAGS:
            self._read_heading(element, _normalize_text(text))
            return bool(self._announcer)
        return bool(self._announcer) or self._all_furniture and element.tag != "pre"

    def _read_heading(self, heading: Element, heading_text: str) -> None:
        previous = self._announcer
        if (
            previous is None
            or heading.parent == previous.parent
            and heading.tag <= previous.tag
        ):
            self._announcer = heading if heading_text in BOILERPLATE_HEADINGS else None
        if heading.tag == "h1":
            self._announcer = None
        # An id that matches its heading text, such as "related-work", is only an anchor.
        for element in (heading, self.elements[heading.parent]):
            if (
                element.cue
                and _normalize_text(element.attributes.get("id", "")) == heading_text
            ):
                element.cue = (
                    _get_cue(element.tag, element.attributes | {"id": ""}) or "anchor"
                )
