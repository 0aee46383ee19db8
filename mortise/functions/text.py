"""Case and accent folding, and tokenisation of text into search terms."""

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    upper,
    when,
)

# Words too common to search for.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "at",
    "for",
    "from",
    "in",
    "is",
    "of",
    "on",
    "the",
    "to",
    "with",
)

# Plural suffixes and their replacements, applied in this order (based on Harman, 1991).
PLURAL_RULES = ((r"([^ae])ies$", "$1y"), (r"([^us])s$", "$1"))

_ACCENT_CODE_POINT_RANGE = range(0x80, 0x20000)


@cache
def _build_accent_table() -> tuple[str, str]:
    """Map each character that decomposes into a base plus combining marks to its base character."""
    accented, unaccented = [], []
    for character in filter(
        unicodedata.decomposition, map(chr, _ACCENT_CODE_POINT_RANGE)
    ):
        decomposed = unicodedata.normalize("NFD", character)
        bases = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if len(bases) == 1 and len(decomposed) > 1:
            accented.append(character)
            unaccented.append(bases[0])
    return "".join(accented), "".join(unaccented)


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def strip_accents(text: Column) -> Column:
    """Remove the combining marks of the canonical decomposition, with a fast path for ASCII."""
    stripped = regexp_replace(translate(text, *_build_accent_table()), r"\p{M}+", "")
    return when(_is_ascii(text), text).otherwise(stripped)


def fold_case_and_accents(text: Column) -> Column:
    """Convert text to uppercase and strip accents, preserving whitespace."""
    return upper(strip_accents(text))


def match_enum_member(text: Column, members: Sequence[str]) -> Column:
    """Return the uppercase enum member matching ``text``, ignoring case and accents, or null."""
    folded = fold_case_and_accents(text)
    return when(text.isin(*members), text).when(folded.isin(*members), folded)


def singular(word: Column) -> Column:
    """Strip the plural suffix from a lowercase word."""
    stripped = word
    for pattern, replacement in PLURAL_RULES:
        stripped = regexp_replace(stripped, pattern, replacement)
    return when(word.endswith("s"), stripped).otherwise(word)


def words(text: Column) -> Column:
    """Split text into lowercase, unaccented alphanumeric tokens. Null yields an empty array."""
    text = coalesce(text, lit(""))
    ascii_tokens = regexp_extract_all(lower(text), lit("[a-z0-9]+"), 0)
    # Tokenise non-ASCII text before stripping accents, so only accented tokens need folding.
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"), 0)
    return when(_is_ascii(text), ascii_tokens).otherwise(
        transform(tokens, strip_accents)
    )


def search_terms(text: Column) -> Column:
    """Return singularised tokens with stop words removed, preserving order and duplicates."""
    return transform(
        F.filter(words(text), lambda word: ~word.isin(*STOP_WORDS)), singular
    )
