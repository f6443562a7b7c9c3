"""Tokenize HTML pages into elements and text blocks for template inference.

An element is identified by its path of tags and class names, and a block by its parent element and text. Unnamed
containers are identified by their order among siblings. Malformed markup is handled much as browsers handle it:
unclosed elements are closed with their parent, and unmatched end tags are ignored.

Tags and names that suggest boilerplate do not remove tokens. They set a *hint*, which the template may override.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav object ol p pre section select summary svg "
    "table tbody td template tfoot th thead tr ul audio canvas video".split()
)
# Elements that contain part of an article but never the whole article.
CONTENT_PART_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 header li ol p pre ul".split()
)
# Non-semantic containers, and inline elements that have an end tag.
POSITIONAL_TAGS = frozenset("div section table td tr".split())
INLINE_TAGS = frozenset("a b em font i ins label small span strong sup".split())
# Controls and media, whose content is not body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Tags, and keywords in roles and class names, that suggest boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
# Neutral words that may accompany those keywords. A name with any other word, like "social-impact", is not flagged.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content entry form global "
    "icons inline inner item items left links list main media page panel post posts primary reader right secondary "
    "section signup site slot top unit user widget wrap wrapper".split()
)
# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

ROOT_TOKEN = 0

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#\d{30,};?")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)


class Token(NamedTuple):
    """A single occurrence of an element (``tag`` is set) or a text block (``text`` is set)."""

    token: int
    parent: int
    tag: str | None
    text: str | None
    end: int
    """Exclusive end index of this token's subtree in the page's token list."""
    weight: int
    """Number of non-link characters in a block, or in all blocks within an element."""
    hinted_at: int | None = None
    """Index of the innermost element flagged as likely boilerplate, among this token and its ancestors."""
    kin: int = 1
    """Number of siblings, including this one, that are distinguished only by their order."""


class _OpenElement(NamedTuple):
    tag: str
    token: int
    place: int
    hinted_at: int | None
    is_unseen: bool
    in_article: bool
    weight_before: int
    nameless: defaultdict[str, list[int]]


def tokenize_page(html: str) -> list[Token]:
    """The tokens of a page in order. Only controls, hidden elements, inline adverts and lists of links are left out."""
    tokenizer, offset = _PageTokenizer(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            tokenizer.add_text(html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("br", "hr"):
            tokenizer.end_block()
        elif tag not in BLOCK_TAGS:
            tokenizer.pass_inline(tag, bool(is_end_tag), attributes)
        elif is_end_tag:
            tokenizer.close(tag)
        elif not (tag == "svg" and attributes.endswith("/")):
            tokenizer.open(tag, attributes)
    tokenizer.add_text(html[offset:])
    return _clear_false_boilerplate_hints(tokenizer.finish())


class _PageTokenizer:
    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._path = [
            _OpenElement("", ROOT_TOKEN, -1, None, False, False, 0, defaultdict(list))
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._skipped: list[str] = []
        self._in_link = False
        self._link_characters = 0
        self._weight = 0

    def add_text(self, raw_text: str) -> None:
        if not self._path[-1].is_unseen and not self._skipped:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._link_characters += len(text.strip()) if self._in_link else 0

    def pass_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Handle an inline tag. Inline elements never contain the article, so skip hidden or boilerplate ones."""
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if tag in self._skipped[:1]:
            self._skipped[-1:] = [] if is_end_tag else [tag, tag]
        elif (
            tag in INLINE_TAGS
            and not (is_end_tag or self._skipped)
            and any(_parse_attributes(attributes)[1:])
        ):
            self._skipped = [tag]

    def end_block(self) -> None:
        if not self._pieces:
            return
        element = self._path[-1]
        text = " ".join("".join(self._pieces).split())
        weight = max(len(text) - self._link_characters, 0)
        self._pieces, self._link_characters = [], 0
        is_menu = (
            3 * weight < len(text)
            and not element.in_article
            and element.tag not in ("p", "h1", "h2", "h3")
        )
        if text and not is_menu:
            token = _hash_token(f" {text}", element.token)
            end = len(self._tokens) + 1
            self._tokens.append(
                Token(token, element.token, None, text, end, weight, element.hinted_at)
            )
            self._weight += weight

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._path[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            self._leave()
        parent, position, self._skipped = self._path[-1], len(self._tokens), []
        name, is_boilerplate, is_hidden = _parse_attributes(attributes)
        is_boilerplate = (
            is_boilerplate
            or tag in BOILERPLATE_TAGS
            or tag == "header"
            and not parent.in_article
        )
        is_excluded = parent.is_unseen or is_hidden or tag in NON_TEXT_TAGS
        if not name and not is_excluded and tag in POSITIONAL_TAGS:
            parent.nameless[tag].append(position)
            name = f" {len(parent.nameless[tag])}"
        token = _hash_token(f"{tag}.{name}", parent.token)
        hinted_at = position if is_boilerplate else parent.hinted_at
        in_article = parent.in_article or tag in ("article", "main")
        element = _OpenElement(
            tag,
            token,
            position,
            hinted_at,
            is_excluded,
            in_article,
            self._weight,
            defaultdict(list),
        )
        self._path.append(element)
        self._open_tags[tag] += 1
        if not is_excluded:
            self._tokens.append(Token(token, parent.token, tag, None, 0, 0))

    def close(self, tag: str) -> None:
        if self._open_tags[tag] or tag == "p":
            self.end_block()
        while self._open_tags[tag] and self._leave() != tag:
            pass

    def finish(self) -> list[Token]:
        self.end_block()
        while self._path:
            self._leave()
        return self._tokens

    def _leave(self) -> str:
        element, tokens = self._path.pop(), self._tokens
        self._open_tags[element.tag] -= 1
        self._in_link, self._skipped = False, []
        if self._path and not element.is_unseen:
            weight = self._weight - element.weight_before
            tokens[element.place] = Token(
                *tokens[element.place][:4], len(tokens), weight, element.hinted_at
            )
        for positions in element.nameless.values():
            for position in positions:
                tokens[position] = tokens[position]._replace(kin=len(positions))
        return element.tag


def _clear_false_boilerplate_hints(tokens: list[Token]) -> list[Token]:
    """Clear the boilerplate hint from elements that appear to contain the article, regardless of their names.

    An element qualifies if it contains the first ``main``, or if it contains the first ``article`` or ``h1`` and has
    more text than all unhinted blocks combined. On pages without these landmarks, a form or an element hinted by name
    qualifies if it has more than twice that much text.
    """
    landmarks, weight_by_hint = {}, Counter()
    for position, token in enumerate(tokens):
        if token.text:
            weight_by_hint[token.hinted_at] += token.weight
        elif token.tag in ("main", "article", "h1"):
            landmarks.setdefault(token.tag, position)
    hinted_elements = [
        token for position, token in enumerate(tokens) if token.hinted_at == position
    ]
    unhinted_weight = weight_by_hint[None]
    cleared = set()
    for token in sorted(hinted_elements, key=lambda element: -element.weight):
        contained_tags = {
            tag
            for tag, position in landmarks.items()
            if token.hinted_at <= position < token.end
        }
        is_wrapper = (
            not landmarks
            and token.tag not in BOILERPLATE_TAGS - {"form"}
            and token.weight > 2 * unhinted_weight
        )
        if (
            "main" in contained_tags
            or contained_tags
            and token.weight > unhinted_weight
            or is_wrapper
        ):
            cleared.add(token.hinted_at)
            unhinted_weight += weight_by_hint[token.hinted_at]
    return [
        token._replace(hinted_at=None) if token.hinted_at in cleared else token
        for token in tokens
    ]


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's identifying name, whether its names suggest boilerplate, and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False, False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    keyword_sets = (set(re.findall("[a-z]+", name)) - LAYOUT_WORDS for name in names)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = _SERIAL_NUMBER.sub("", names[0]) if names else ""
    return (
        name,
        any(keywords and keywords <= BOILERPLATE_NAMES for keywords in keyword_sets),
        is_hidden,
    )


def _hash_token(name: str, parent: int) -> int:
    return xxh64_intdigest(name.encode(), parent) >> 1
