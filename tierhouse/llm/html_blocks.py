"""Parse HTML into leaf text blocks and build content and structural features for each block."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierhouse.llm.arrays import PackedTexts, span_hashes
from tierhouse.llm.html_tokens import END, START, tokenize

UNKNOWN = -1

_HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
).split() + _HEADING_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {"li": "li", "dd": "dd dt", "dt": "dd dt"}
_IMPLIED_END_TAGS |= {"td": "td th", "th": "td th", "tr": "td th tr"}

# Bit flags for semantic cues derived from tags, roles, and the words in classes and ids.
_ARTICLE, _MAIN, _HEADER, _FORM, _CHROME = (1 << bit for bit in range(5))
_MAIN_WORDS = "article content entry main post story".split()
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply responses search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
).split()
_CUES = {"header": _HEADER, "form": _FORM}
_CUES |= dict.fromkeys(_MAIN_WORDS, _MAIN) | dict.fromkeys(_BOILERPLATE_WORDS, _CHROME)

_CUE_BITS = 5
_NAME_BITS = 32
_WORD_BUCKETS = 48
_MEASURES = 13
_CUE_MASK = (1 << _CUE_BITS) - 1
_TAG_BIT = {
    tag: 1 << _CUE_BITS + _NAME_BITS + index for index, tag in enumerate(_BLOCK_TAGS)
}
_PATH_BYTES = math.ceil((_CUE_BITS + _NAME_BITS + 2 * len(_BLOCK_TAGS)) / 8)
# Cues are much stronger signals than hashed names; scaling the inputs gives the model that prior.
_PATH_SCALE = np.ones(8 * _PATH_BYTES, np.float32)
_PATH_SCALE[: _CUE_BITS + _NAME_BITS] = [4.0] * _CUE_BITS + [0.3] * _NAME_BITS
NUM_FEATURES = 8 * _PATH_BYTES + _WORD_BUCKETS + _MEASURES

_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe an element's context or topic.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class _Element:
    """A block element in the parsed HTML tree.

    ``path`` is a bitmask of the cues, hashed names and tags from the root to this element. Start
    tags are numbered in document order, and this element's subtree spans ``number`` to ``last``.
    """

    tag: str
    path: int
    depth: int
    parent: _Element | None
    number: int = 0
    last: float = math.inf
    prose: int = 0
    blocks: int = 0
    titled: bool = False

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass
class Block:
    """Text between block tags. ``climb`` counts block elements closed since the previous block."""

    text: str
    element: _Element
    link_share: float
    climb: int


def leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().parse(html or "")
    wrapper_ids = _find_content_wrappers(blocks)
    return _BlockParser(wrapper_ids).parse(html) if wrapper_ids else blocks


def _find_content_wrappers(blocks: Sequence[Block]) -> set[int]:
    """Find apparent boilerplate (forms, "sidebar-left") wrapping the title and most of the text."""
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    element = titles[-1] if titles else None
    wrapper_ids = set()
    while element and element.path & (_CHROME | _FORM):
        wrapper_ids.add(element.number)
        outermost, element = element, element.parent
    if not wrapper_ids:
        return wrapper_ids
    wrapped = (block for block in blocks if outermost.holds(block.element))
    has_most_text = sum(len(block.text) for block in wrapped) > 0.6 * sum(
        len(block.text) for block in blocks
    )
    return wrapper_ids if has_most_text else set()


def infer_markup_labels(blocks: Sequence[Block]) -> list[int]:
    """Label each block from its markup: 1 for main content, 0 for boilerplate, or ``UNKNOWN``."""

    def is_boilerplate(block: Block) -> bool:
        path = block.element.path
        is_title = path & _MAIN and block.element.tag in _HEADING_TAGS
        return bool(path & (_CHROME | _FORM) or path & _HEADER and not is_title)

    def get_content_level(block: Block) -> int:
        return block.element.path & (_ARTICLE | _MAIN)

    max_level = max(
        (get_content_level(block) for block in blocks if not is_boilerplate(block)),
        default=0,
    )

    def infer_label(block: Block) -> int:
        if is_boilerplate(block):
            return 0
        if max_level and get_content_level(block) == max_level:
            return 1 if block.link_share < 0.8 else UNKNOWN
        return (
            0
            if max_level and not get_content_level(block) and block.element.tag != "h1"
            else UNKNOWN
        )

    return list(map(infer_label, blocks))


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature vector per block: tag path, hashed bag of words and numeric features."""
    blocks = [block for page in pages for block in page]
    paths = b"".join(
        (element.path | _TAG_BIT.get(element.tag, 0) << len(_BLOCK_TAGS)).to_bytes(
            _PATH_BYTES
        )
        for element in (block.element for block in blocks)
    )
    paths = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, 8 * _PATH_BYTES)
    paths = paths[:, ::-1] * _PATH_SCALE

    texts = PackedTexts.of(
        pa.array([block.text for block in blocks], pa.string())
    ).lower()
    words = texts.words()
    word_counts = np.diff(words.offsets)
    buckets = (
        span_hashes(texts.data, words.starts, words.ends) % _WORD_BUCKETS
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + buckets
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)

    numeric = np.reshape(
        [row for page in pages for row in _numeric_features(page)], (-1, _MEASURES)
    )
    return np.hstack(
        [paths, bucket_counts / np.maximum(word_counts, 1)[:, None], numeric],
        dtype=np.float32,
    )


def _find_article_element(page: Sequence[Block]) -> _Element | None:
    """Return the lowest common ancestor of a title and the first body text that follows it.

    If there are several candidates, choose the one with the most non-link text.
    """
    text_lengths, title = Counter(), None
    candidates: list[_Element] = []
    for block in page:
        element = block.element
        if element.path & (_CHROME | _FORM):
            continue
        if element.tag == "h1":
            title = element
        elif title and not element.path & _HEADER and element.tag not in _HEADING_TAGS:
            while not title.holds(element):
                title = title.parent
            candidates.append(title)
            title = None
        if candidates and candidates[-1].holds(element):
            text_lengths[len(candidates) - 1] += len(block.text) * (
                1 - block.link_share
            )
    return candidates[text_lengths.most_common(1)[0][0]] if candidates else None


def _numeric_features(page: Sequence[Block]):
    article = _find_article_element(page)
    has_article_tag = any(
        block.element.path & (_ARTICLE | _CHROME) == _ARTICLE for block in page
    )
    max_prose_length = (
        max((block.element.parent.prose for block in page), default=0) or 1
    )
    for prev_block, block in zip([*page[:1], *page], page):
        text = block.text
        element = block.element
        parent = block.element.parent
        yield (
            min(math.log(len(text)) / 4, 2) - 1,
            3 * block.link_share,
            text[-1] in ".!?。",
            "©" in text,
            min(block.climb, 4) / 2,
            max(-4, min(element.depth - prev_block.element.depth, 4)) / 2,
            parent is prev_block.element.parent,
            parent.prose / max_prose_length,
            min(math.log(parent.blocks) / 2, 2),
            parent.titled,
            bool(parent.parent and parent.parent.titled),
            (2 if article.holds(element) else -2) if article else 0,
            3 * (has_article_tag and not element.path & _ARTICLE),
        )


class _BlockParser:
    """Split HTML into text blocks, tolerating unclosed and unmatched tags.

    An inline element starts a new block only if it is boilerplate.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()):
        self._not_chrome = wrapper_ids
        self._blocks: list[Block] = []
        self._block = _Element("", 0, 0, _Element("", 0, 0, None))
        self._stack: list[tuple[str, _Element]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._unread = self._climb = self._tags = 0

    def parse(self, html: str) -> list[Block]:
        for token_type, value, attributes in tokenize(html):
            if token_type == START:
                self._start(value, attributes)
            elif token_type == END:
                self._end(value)
            else:
                self._read(value)
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: Mapping[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._read(" ")
            return
        if tag in _TAG_BIT:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, "").split())
            while self._block.tag in tags_to_close and not self._unread:
                self._end(self._block.tag)
        elif tag == "a":
            self._end(tag)
        self._tags += 1
        path = _extend_path(self._block.path, tag, attributes)
        if self._tags in self._not_chrome:
            path &= ~(_CHROME | _FORM)
        self._stack.append((tag, self._block))
        self._open[tag] += 1
        self._unread += tag in _SKIPPED_TAGS
        if not self._unread and (tag in _TAG_BIT or path & ~self._block.path & _CHROME):
            self._end_block()
            self._block = _Element(
                tag, path, self._block.depth + 1, self._block, self._tags
            )

    def _end(self, tag: str) -> None:
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, outer_block = self._stack.pop()
            self._open[closed_tag] -= 1
            self._unread -= closed_tag in _SKIPPED_TAGS
            if outer_block is not self._block:
                self._end_block()
                self._block.last, self._block = self._tags, outer_block
                self._climb += 1

    def _read(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_length = min(self._linked, len(text))
            parent = self._block.parent
            self._blocks.append(
                Block(text, self._block, link_length / len(text), self._climb)
            )
            parent.prose += len(text) - link_length
            parent.blocks += 1
            parent.titled |= self._block.tag == "h1"
            self._climb = 0
        self._pieces, self._linked = [], 0


def _extend_path(parent_path: int, tag: str, attributes: Mapping[str, str]) -> int:
    """Compute an element's path bitmask from its parent's path and its own tag and attributes."""
    flags = _TAG_BIT.get(tag, 0) | _CUES.get(tag, 0) | (tag == "article") * _ARTICLE
    if tag in ("html", "body"):
        return parent_path | flags
    if tag == "main" or attributes.get("role") == "main":
        return parent_path & ~_CUE_MASK | flags | _MAIN
    for name, value in attributes.items():
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _NAME.findall(_MODIFIER.sub("", value))):
                flags |= (
                    _CUES.get(word, 0)
                    | 1 << _CUE_BITS + zlib.crc32(word.encode()) % _NAME_BITS
                )
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            flags |= _CHROME
    # Clear the inherited form flag on articles, since some sites wrap the whole page in one form.
    return (parent_path & ~_FORM if flags & _ARTICLE else parent_path) | flags
