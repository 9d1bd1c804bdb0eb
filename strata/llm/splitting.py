"""Cut texts where byte-level BPE always cuts, so that parts can be encoded once and remembered.

No match of the split pattern holds white space after another character.  A
text can therefore be cut before any space or newline that follows a
non-space character, and the parts' tokens put together are the text's tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

from strata.llm.texts import Memo

# The split pattern that the public byte-level rank files are used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MATCHES = regex.compile(SPLIT_PATTERN)
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# Where not every space and newline is a place to cut.
_SPACE_RUN = re.compile(r"\s[ \n]")


def next_cut(text: str, at: int) -> int:
    """The first place from ``at`` on where the text can be cut; its end if there is none."""
    found = _CUT.search(text, at)
    return found.start() if found else len(text)


def matches_of(part: str) -> list[str]:
    """The split pattern's matches in a part; plain words need no regular expression."""
    word = part[1:] if part[:1] == " " else part
    if word.isalpha():
        return [part]
    if word[-1:] in (".", ",") and word[:-1].isalpha():
        return [part[:-1], part[-1]]
    return _MATCHES.findall(part)


class PartwiseEncoder:
    """Encodes a text as joined bytes: ``encode_match`` gives those of one split-pattern match."""

    def __init__(self, encode_match: Callable[[str], bytes]):
        self.encode_match = encode_match
        self.known = Memo(self._encode, limit=600_000)

    def _encode(self, part: str) -> bytes:
        matches = matches_of(part)
        if len(matches) == 1:
            return self.encode_match(part)
        return b"".join(map(self.known.__getitem__, matches))

    def __call__(self, text: str) -> bytes:
        if "\0" in text or _SPACE_RUN.search(text):
            parts = _CUT.split(text)
        else:
            parts = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
        return b"".join(map(self.known.__getitem__, parts))
