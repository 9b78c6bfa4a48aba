"""Parse an HTML page into text blocks. Class names and ids annotate blocks but never cause text to be removed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_SCHEMA = (
    "struct<text: string, words: int, link_density: double, heading: int, placement: int, hint: int, "
    "namesake_words: int, namesake_link_density: double, namesake_share: double>"
)

# HTML tags grouped by layout and rendering behavior.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that distinguish main content from boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
NOTICE_WORDS = frozenset(
    "consent cookie cookies copyright disclaimer gdpr login modal newsletter notice popup signup subscribe".split()
)
PAGE_PART_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation pager pagination recommended "
    "related share sharing sidebar social toolbar topbar trending".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | NOTICE_WORDS | PAGE_PART_WORDS
AMBIGUOUS_WORDS = frozenset("alert widget".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inline inner item left links list posts right section site slot text "
    "thread top unit wrap wrapper".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
HINT_ATTRIBUTES = ("class", "role", "itemprop")
STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*|\bcomments-(?:open|closed)"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMENTS = "(?:comments?|kommentare?|commentaires?|comentarios?|comentários?|comment[oi]|reacties?)"
COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:\d+ |reader |user |leser)?{COMMENTS}(?: \(\d+\))?|\d+ (?:repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
UNFINISHED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
MIN_CONTENT_SHARE = 0.25
MIN_PROSE_WORDS = 20
MAX_PROSE_LINK_DENSITY = 0.5
# Maximum number of marked ancestors tracked per element. Article detection only considers blocks with fewer.
MAX_MARKED_ANCESTORS = 4


class Placement(IntEnum):
    """A block's location: in a boilerplate element (by tag or role), or outside or inside the main content."""

    FURNITURE = 0
    BESIDE = 1
    UNMARKED = 2
    INSIDE = 3


class Hint(IntEnum):
    """The block type suggested by the class names and ids of its enclosing elements."""

    NONE = 0
    VAGUE = 1
    FURNITURE = 2
    COMMENTS = 3


class Block(NamedTuple):
    """A text block. ``name`` holds the class names and id from which ``hint`` was derived."""

    text: str
    words: int
    link_density: float
    heading: bool
    placement: Placement
    hint: Hint
    name: str


class _Element(NamedTuple):
    """An open element and its inherited state. ``content`` is 2 in an article and 1 under a weaker content marker.

    ``marks`` holds the serial numbers of the ancestors, including itself, that look like boilerplate or comments.
    """

    tag: str = ""
    block: str = ""
    unread: bool = False
    link: bool = False
    furniture: bool = False
    content: int = 0
    hint: Hint = Hint.NONE
    name: str = ""
    serial: int = 0
    marks: tuple[int, ...] = ()


class _RawBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def text_blocks(html: str) -> list[tuple]:
    """Return the visible text blocks in page order as ``BLOCK_SCHEMA`` tuples. Malformed markup is tolerated."""
    html = LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff"))
    parser = _parse_html(html, ())
    if wrappers := _find_wrappers(parser.blocks, parser.certain):
        parser = _parse_html(html, wrappers)
    level = _select_content_level(parser.blocks)
    return with_name_group_stats(
        [
            Block(
                *fields,
                element.block in HEADING_TAGS,
                _classify_placement(element, level),
                element.hint,
                element.name,
            )
            for *fields, element in parser.blocks
        ]
    )


def with_name_group_stats(blocks: Sequence[Block]) -> list[tuple]:
    """Return a page's blocks as ``BLOCK_SCHEMA`` tuples, adding statistics aggregated by ``name``.

    The statistics are each group's maximum word count, link density and share of the page's prose. They distinguish
    a real ad from a section or article wrapper that merely has an ad-like name.
    """
    word_counts = defaultdict(list)
    prose_words = Counter()
    for block in blocks:
        if block.placement != Placement.FURNITURE:
            word_counts[block.name].append(block.words)
            prose_words[block.name] += block.words * (1 - block.link_density)
    comment_names = {block.name for block in blocks if block.hint == Hint.COMMENTS}
    total_prose = (
        sum(count for name, count in prose_words.items() if name not in comment_names)
        or 1
    )
    group_stats = {
        name: (
            max(counts),
            1 - prose_words[name] / sum(counts),
            prose_words[name] / total_prose,
        )
        for name, counts in word_counts.items()
        if name and name not in comment_names
    }
    return [
        (*block[:3], *map(int, block[3:6]), *group_stats.get(block.name, (0, 0.0, 0.0)))
        for block in blocks
    ]


def classify_name(name: str) -> Hint:
    """Return the strongest hint in a string of class names and an optional ``#id``.

    A keyword combined with unknown words, as in "related-work", is classified as ``VAGUE``.
    """
    hints = [Hint.NONE]
    for token in STATE_CLASS_PATTERN.sub("", name).split():
        words = _tokenize_name(token)
        is_recognized = (
            not words
            - BOILERPLATE_WORDS
            - AMBIGUOUS_WORDS
            - COMMENT_WORDS
            - LAYOUT_WORDS
        )
        is_recognized |= len(words) == 2 and words <= ADVERT_WORDS | CONTENT_WORDS
        if words & COMMENT_WORDS:
            hints.append(
                Hint.COMMENTS
                if is_recognized or not token.startswith("#")
                else Hint.VAGUE
            )
        elif words & BOILERPLATE_WORDS or words & AMBIGUOUS_WORDS:
            hints.append(
                Hint.FURNITURE
                if is_recognized and words & BOILERPLATE_WORDS
                else Hint.VAGUE
            )
    return max(hints)


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in NAME_WORD_PATTERN.findall(name)}


def _parse_html(html: str, wrappers: tuple[int, ...]) -> _BlockParser:
    parser = _BlockParser(wrappers)
    parser.feed(html)
    parser.close()
    return parser


def _find_wrappers(
    blocks: list[_RawBlock], definite_boilerplate: set[int]
) -> tuple[int, ...]:
    """Return the serial numbers of marked elements that wrap the article, if no content is found outside marked ones.

    A wrapper contains a heading followed by prose, plus an ``h1``, a content marker or nested boilerplate.
    """
    word_counts = Counter()
    marks_with_heading = set()
    article_marks = []
    wrapper_candidates = set()
    for text, words, link_density, element in blocks:
        marks, is_heading = element.marks, element.block in HEADING_TAGS
        wrapper_candidates.add(marks[:-1])
        if link_density >= MAX_PROSE_LINK_DENSITY:
            continue
        if not marks and (is_heading or element.content or words >= MIN_PROSE_WORDS):
            return ()
        word_counts[marks] += words
        if element.content or element.block == "h1":
            wrapper_candidates.add(marks)
        if is_heading and not COMMENTS_HEADING_PATTERN.fullmatch(text.rstrip(": ")):
            marks_with_heading.add(marks)
        elif (
            marks in marks_with_heading
            and words >= MIN_PROSE_WORDS
            and len(marks) < MAX_MARKED_ANCESTORS
            and definite_boilerplate.isdisjoint(marks)
        ):
            article_marks.append(marks)
    return max(
        (marks for marks in article_marks if marks in wrapper_candidates),
        key=word_counts.get,
        default=(),
    )


def _select_content_level(blocks: list[_RawBlock]) -> int:
    """Return the highest content level that covers the headline or more than ``MIN_CONTENT_SHARE`` of the prose.

    An ``article`` tag alone is not enough, because teasers use it too.
    """
    candidates = [
        block
        for block in blocks
        if not block.element.furniture and block.element.hint <= Hint.VAGUE
    ]

    def count_prose_words(level: int) -> float:
        return sum(
            block.words * (1 - block.link_density)
            for block in candidates
            if block.element.content >= level
        )

    headline_level = max(
        (block.element.content for block in candidates if block.element.block == "h1"),
        default=0,
    )
    return next(
        level
        for level in (2, 1, 0)
        if level == headline_level
        or count_prose_words(level) > MIN_CONTENT_SHARE * count_prose_words(0)
    )


def _classify_placement(element: _Element, content_level: int) -> Placement:
    if element.furniture:
        return Placement.FURNITURE
    if not content_level:
        return Placement.UNMARKED
    return Placement.INSIDE if element.content >= content_level else Placement.BESIDE


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: tuple[int, ...]):
        HTMLParser.__init__(self)
        # Serial numbers of wrappers (whose boilerplate markers are ignored) and of elements that cannot be wrappers.
        self.wrappers = wrappers
        self.certain = set()
        self.serial = 0
        self.blocks: list[_RawBlock] = []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.pieces = []
        self.linked_chars = 0
        self.after_break = False
        self.seen_headline = False
        self.seen_prose = False
        # The current block's text element with the weakest hint, and the tag and depth of the active comments heading.
        self.plainest: _Element | None = None
        self.comments_under: tuple[str, int] | None = None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br" and self.after_break:
            self._end_block()
        if tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].block, ()):
            self.handle_endtag(self.open[-1].block)
        if tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        if tag not in VOID_TAGS:
            self._unmark_wrappers(tag)
            self.serial += 1
            element, is_definite_boilerplate = _create_child_element(
                self.open[-1],
                tag,
                dict(attrs),
                self.serial,
                self.serial in self.wrappers,
            )
            if is_definite_boilerplate:
                self.certain.add(self.serial)
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        while self.open_tags[tag]:
            if self.open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if self.comments_under and len(self.open) < self.comments_under[1]:
                self.comments_under = None
            if closed.tag == tag:
                # Only a form or a boilerplate element with a missing end tag can wrap the rest of the page.
                if tag in BOILERPLATE_TAGS and tag != "form" or tag == "header":
                    self.certain.add(closed.serial)
                break

    def handle_data(self, data):
        if not self.open[-1].unread:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            if data.strip() and (
                self.plainest is None or self.open[-1].hint < self.plainest.hint
            ):
                self.plainest = self.open[-1]
            if self.open[-1].link:
                self.linked_chars += len("".join(data.split()))

    def parse_marked_section(self, start, report=True):
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self):
        if not UNFINISHED_MARKUP_PATTERN.match(self.rawdata):
            HTMLParser.close(self)
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            n_chars = len(text) - len(words) + 1
            element = self.plainest
            if element.block in HEADING_TAGS:
                self._follow_headings(element.block, text)
            if self.comments_under:
                element = element._replace(hint=Hint.COMMENTS, name="comments")
            # Estimate one word per 12 characters for writing systems that don't use spaces.
            self.blocks.append(
                _RawBlock(
                    text,
                    max(len(words), n_chars // 12),
                    self.linked_chars / n_chars,
                    element,
                )
            )
            self.seen_prose |= (
                len(words) >= MIN_PROSE_WORDS
                and not element.furniture
                and element.hint <= Hint.VAGUE
            )
        self.pieces, self.linked_chars, self.plainest = [], 0, None

    def _follow_headings(self, tag: str, heading: str) -> None:
        """Track the comments section, which starts at a heading such as "12 comments".

        The section ends at the next heading of equal or higher rank, or when the enclosing element closes.
        """
        if self.comments_under and tag <= self.comments_under[0]:
            self.comments_under = None
        is_comments_heading = (
            tag != "h1"
            and not self.linked_chars
            and COMMENTS_HEADING_PATTERN.fullmatch(heading.rstrip(": "))
        )
        if is_comments_heading and self.seen_prose and not self.comments_under:
            self.comments_under = tag, sum(
                element.block != tag for element in self.open
            )

    def _unmark_wrappers(self, tag: str) -> None:
        """Clear boilerplate markers on ancestors of ``main`` or the article headline, regardless of their names."""
        open_tags = self.open_tags
        is_headline = (
            tag == "h1"
            and not self.seen_headline
            and (open_tags["article"] or open_tags["form"] > open_tags["header"])
        )
        if is_headline or tag == "main" and not self.seen_headline:
            self.seen_headline = bool(is_headline)
            is_marked = self.open[-1].furniture or self.open[-1].hint
            if is_marked and not any(
                self.open_tags[name] for name in BOILERPLATE_TAGS - {"form"}
            ):
                self.open = [
                    element._replace(furniture=False, hint=Hint.NONE, name="", marks=())
                    for element in self.open
                ]


def _create_child_element(
    parent: _Element, tag: str, attrs: dict, serial: int, is_wrapper: bool
) -> tuple[_Element, bool]:
    """Return the child element and whether its role or name makes it definite boilerplate, never a wrapper."""
    name = ""
    words = frozenset()
    hint = Hint.NONE
    is_hidden = False
    if attrs and tag not in ("html", "body"):
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        # Ignore ids on or inside headings (they repeat the heading text) and classes in code (syntax highlighting).
        id_token = (
            attrs.get("id")
            and HEADING_TAGS.isdisjoint((tag, parent.block))
            and f"#{attrs['id']}"
        )
        if parent.block != "pre" and (
            name := " ".join(filter(None, [*map(attrs.get, HINT_ATTRIBUTES), id_token]))
        ):
            words = _tokenize_name(STATE_CLASS_PATTERN.sub("", name))
            hint = classify_name(name)
    has_content_name = not words.isdisjoint(CONTENT_WORDS)
    is_outside_content = not parent.content and not has_content_name
    if is_outside_content and "header" in words:
        hint = max(hint, Hint.FURNITURE)
    has_boilerplate_role = attrs.get("role") in BOILERPLATE_ROLES
    is_boilerplate = tag in BLOCK_TAGS and (
        tag in BOILERPLATE_TAGS
        or tag == "header"
        and is_outside_content
        or has_boilerplate_role
    )
    if is_wrapper:
        is_boilerplate, hint = False, Hint.NONE
    is_marked = is_boilerplate or hint > Hint.VAGUE
    is_definite_boilerplate = is_marked and (
        has_boilerplate_role
        or len(words) == 1
        and not is_boilerplate
        or not words.isdisjoint(NOTICE_WORDS)
    )
    is_definite_boilerplate |= (
        is_marked and not has_content_name and not words.isdisjoint(ADVERT_WORDS)
    )
    content_level = (
        2
        if tag == "article"
        else int(tag == "main" or tag in BLOCK_TAGS and has_content_name and not hint)
    )
    if hint < parent.hint:
        hint, name = parent.hint, parent.name
    if hint == Hint.NONE or content_level and hint == Hint.VAGUE:
        hint, name = Hint.NONE, ""
    element = _Element(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        parent.unread or is_hidden or tag in SKIPPED_TAGS,
        parent.link or tag == "a" and "href" in attrs,
        parent.furniture or is_boilerplate,
        max(parent.content, content_level),
        hint,
        name,
        serial,
        (*parent.marks, serial)[:MAX_MARKED_ANCESTORS] if is_marked else parent.marks,
    )
    return element, is_definite_boilerplate
