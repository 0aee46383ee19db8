"""Regex-based detection of secrets with known formats."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A secret's location in its text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


# Maps each kind to a regex that captures the secret and to the secret's minimum length. The rules
# match values assigned to credential keywords, AWS access keys and long hexadecimal strings.
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

SECRET_KINDS = tuple(_RULES)


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's matches, ordered by kind and position and non-overlapping within a kind.

    An assignment's span covers only its value, or starts at the keyword with ``whole_matches``.
    """
    group = 0 if whole_matches else 1
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in _RULES.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ):
            matches = re.finditer(pattern, decode_text_at(texts, row), re.ASCII)
            spans[row] += [
                Span(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_len
            ]
    return spans


def decode_text_at(texts: pa.Array, row: int) -> str:
    """Decode the non-null text at ``row``, replacing invalid UTF-8 with U+FFFD."""
    return str(texts[row].as_buffer(), "utf-8", "replace")
