"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from mortise.llm.pieces import find_tokens
from mortise.llm.ragged import Ragged, lengths_to_offsets

TOKEN_DTYPE = np.dtype([("value", "<u8"), ("kind", "u1")])

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice""".split()
)
# Units of currency, length, mass, volume, time, speed and data. Unit names also match in the plural.
_UNIT_SIGNS = """$ € £ ¥ % ° usd eur gbp mm cm m km ft mg g kg lb lbs oz ml l ms min hr mph kph
    kb mb gb"""
_UNIT_NAMES = """dollar cent euro pound yen percent degree millimeter millimetre centimeter
    centimetre meter metre kilometer kilometre inch inches foot feet yard mile acre gram kilogram
    ounce ton tonne milliliter millilitre liter litre gallon quart pint cup second minute hour day
    week month year watt volt joule calorie byte"""
_UNITS = frozenset(
    [
        *_UNIT_SIGNS.split(),
        *(name + suffix for name in _UNIT_NAMES.split() for suffix in ("", "s")),
    ]
)
# English words that often start a sentence, so capitalization does not make them names.
_SENTENCE_STARTERS = frozenset(
    """a after all an and answer are as assume at before but by calculate can compute consider
    determine did do does during each every find for from given he her his how i if in is it its
    let my no now of on or our question she since so solve some suppose that the their then there
    these they this to was we were what when where which while who why will with write
    you""".split()
)
# Scripts without spaces between words are tokenized per character.
_IDEOGRAPHS = r"\u3040-\u30ff\u3400-\u9fff"
_OPERATORS = "+-−*×/÷^=<>"
# Delimiters that end a name, so the words on either side are never merged.
_BREAK_CHARS = '.,;:!?()"\n'
_TOKEN_PATTERN = "|".join(
    [
        r"\d+(?:[.,:/]\d+)*",
        rf"[^\W\d_{_IDEOGRAPHS}]+",
        r"(?<![^\W\d])-|-(?![^\W\d])",
        f"[{_IDEOGRAPHS}$€£¥%°{re.escape(_OPERATORS.replace('-', '') + _BREAK_CHARS)}]",
    ]
)

# Vectorized set membership test: maps an array of hashes to a boolean mask.
HashFilter = Callable[[np.ndarray], np.ndarray]


class TokenKind(IntEnum):
    """Token categories. Templates use only the first four, of which all but ``WORD`` are placeholders."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3
    UNKNOWN_WORD = 4
    OPERATOR = 5
    BREAK = 6


_TEMPLATE_KIND_LOOKUP = np.array(
    [*range(TokenKind.UNKNOWN_WORD), TokenKind.NAME, TokenKind.WORD], np.uint8
)
_KIND_BY_TOKEN = {
    **dict.fromkeys(_SENTENCE_STARTERS, TokenKind.WORD.value),
    **dict.fromkeys(_UNITS, TokenKind.UNIT.value),
    **dict.fromkeys(_NUMBER_WORDS, TokenKind.NUMBER.value),
    **dict.fromkeys(_OPERATORS, TokenKind.OPERATOR.value),
    **dict.fromkeys(_BREAK_CHARS, TokenKind.BREAK.value),
}
_NOT_LISTED = -1


@dataclass(frozen=True)
class SymbolSequences:
    """Texts encoded as ``symbols`` for matching, each with the hash and kind of its source tokens.

    ``firsts`` and ``lasts`` hold each symbol's first and last token index within the batch, and
    ``text_starts`` holds the token offset of each text.
    """

    literal: bool
    symbols: Ragged
    values: np.ndarray
    kinds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    text_starts: np.ndarray


def _hash_and_classify_tokens(
    tokens: list[str], known: HashFilter | None
) -> np.ndarray:
    """Hash and classify tokens without context, so a passage is encoded the same wherever it appears."""
    casefolded = list(map(str.casefold, tokens))
    kinds = np.fromiter(
        map(_KIND_BY_TOKEN.get, casefolded, repeat(_NOT_LISTED)), np.int8
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, casefolded)), np.uint64)
    indices_to_infer = np.flatnonzero(
        (kinds == _NOT_LISTED) & ~np.fromiter(map(str.islower, tokens), bool)
    )
    kinds[indices_to_infer] = [
        _infer_token_kind(tokens[i]) for i in indices_to_infer.tolist()
    ]
    kinds[kinds == _NOT_LISTED] = TokenKind.WORD
    if known:
        kinds[(kinds == TokenKind.WORD) & ~known(hashes)] = TokenKind.UNKNOWN_WORD
    return np.rec.fromarrays([hashes, kinds], TOKEN_DTYPE)


def _infer_token_kind(token: str) -> TokenKind:
    if token[0].isdigit():
        return TokenKind.NUMBER
    return TokenKind.WORD if token in (token.upper(), token.lower()) else TokenKind.NAME


def _tokenize_with_breaks(texts: pa.Array, known: HashFilter | None) -> Ragged:
    normalize = partial(unicodedata.normalize, "NFKC")
    return find_tokens(
        texts,
        normalize,
        _TOKEN_PATTERN,
        partial(_hash_and_classify_tokens, known=known),
        TOKEN_DTYPE,
    )


def extract_template_tokens(texts: pa.Array) -> Ragged:
    """Return the kind and case-insensitive hash of every token in each text.

    Punctuation, whitespace and null texts produce no tokens.
    """
    tokens = _tokenize_with_breaks(texts, None)
    non_break_mask = tokens.values["kind"] != TokenKind.BREAK
    return Ragged(
        tokens.values[non_break_mask],
        lengths_to_offsets(non_break_mask)[tokens.offsets],
    )


def hash_plain_words(texts: pa.Array) -> Ragged:
    """Return each text's word hashes, excluding numbers, units and names."""
    tokens = extract_template_tokens(texts)
    word_mask = tokens.values["kind"] == TokenKind.WORD
    return Ragged(
        tokens.values["value"][word_mask], lengths_to_offsets(word_mask)[tokens.offsets]
    )


def build_literal_and_template_sequences(
    texts: pa.Array, known: HashFilter
) -> tuple[SymbolSequences, SymbolSequences]:
    """Encode texts as literal and template sequences, both ignoring case and punctuation.

    Templates keep arithmetic operators and collapse consecutive capitalized words into one name.
    Any word that is not ``known`` is also treated as a name, which detects names in lowercase text.
    """
    tokens = _tokenize_with_breaks(texts, known)
    token_indices = np.flatnonzero(tokens.values["kind"] != TokenKind.BREAK)
    hashes = tokens.values["value"][token_indices]
    kinds = tokens.values["kind"][token_indices]
    text_starts = np.searchsorted(token_indices, tokens.offsets)

    word_indices = np.flatnonzero(kinds != TokenKind.OPERATOR)
    symbols = Ragged(hashes[word_indices], np.searchsorted(word_indices, text_starts))
    literal = SymbolSequences(
        True,
        symbols,
        symbols.values,
        kinds[word_indices],
        word_indices,
        word_indices,
        text_starts,
    )

    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = (
        (kinds[1:] != TokenKind.NAME)
        | (kinds[:-1] != TokenKind.NAME)
        | (np.diff(token_indices) > 1)
    )
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    hashes = np.add.reduceat(hashes, bounds[:-1])
    kinds = _TEMPLATE_KIND_LOOKUP[kinds[bounds[:-1]]]
    symbols = Ragged(
        np.where(kinds == TokenKind.WORD, hashes, kinds),
        np.searchsorted(bounds, text_starts),
    )
    return literal, SymbolSequences(
        False, symbols, hashes, kinds, bounds[:-1], bounds[1:] - 1, text_starts
    )
