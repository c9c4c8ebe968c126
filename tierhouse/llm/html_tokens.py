"""Tokenize HTML into tags and text in linear time, even when the input is malformed.

As in a browser, an unclosed tag, comment or script extends to the end of the page, so no input is
rescanned. The standard library's parser instead retries after each unclosed construct, which lets a
single page stall a task for hours. It also raises on some declarations and character references.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/\Z""")
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits, which already exceeds the largest code point. Thousands of digits
# would hit Python's integer string conversion limit.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

Token = tuple[int, str, dict[str, str]]


def tokenize(html: str) -> Iterator[Token]:
    """Yield (token type, lowercase tag name or decoded text, attributes) for each token."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield _text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, raw_attributes = markup.groups()
        if closing_slash:
            yield END, tag.lower(), {}
        elif tag:
            tag, attributes = tag.lower(), _ATTRIBUTE.findall(raw_attributes)
            yield START, tag, {
                name.lower(): value.strip("\"'") for name, value in attributes
            }
            if _SELF_CLOSING.search(raw_attributes[-2:]):
                yield END, tag, {}
            elif tag in _END_OF_RAW_TEXT:
                end_match = _END_OF_RAW_TEXT[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield _text(html[pos:])


def _text(raw: str) -> Token:
    return (
        TEXT,
        unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw,
        {},
    )
