"""Cut texts where byte-level tokenizers cut them too, so that each part can be tokenized alone."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A single space between two characters that are no white space always begins a new token.
_CUT = re.compile(r"(?<=\S) (?=\S)")

# Characters of a long text that are split at a time.
SPAN = 1 << 20


def pieces(text: str) -> Iterator[list[str]]:
    """The text in order, as lists of parts; all parts but the text's first have lost the space before them.

    Each list comes from a bounded span of the text, so a very long text is
    never held in parts as a whole."""
    begin = 0
    while True:
        cut = _CUT.search(text, begin + SPAN) if len(text) - begin > SPAN else None
        yield _CUT.split(text[begin:cut.start() if cut else len(text)])
        if not cut:
            return
        begin = cut.end()
