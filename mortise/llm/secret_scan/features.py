"""Tokenisation and feature extraction for the secret tagger.

A token is an alphanumeric run or any other single non-whitespace character. Features are hashed
to 16 bits, and those that depend only on one word are computed once per distinct word.
"""

import re
import struct
import zlib
from bisect import bisect
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from mortise.llm.pieces import PieceConverter
from mortise.llm.ragged import Ragged, lengths_to_offsets, ranges
from mortise.llm.workers import once_per_step

N_FEATURES = 2**16

_TOKEN_FEATURES = ("shape", "texture", "cue", "setting")
_RECORD_DTYPE = np.dtype(
    [
        ("gap", "<u4"),
        ("length", "<u4"),
        ("new_line", "?"),
        *((name, "<u2") for name in _TOKEN_FEATURES),
    ]
)
_PACK_RECORD = struct.Struct("<II?4H").pack
_CONTEXT_FEATURES = [
    *(("cue", offset) for offset in (-5, -4, -3, -2, -1, 1, 2)),
    *(("shape", offset) for offset in (-2, -1, 1, 2)),
]

# Keywords that indicate a credential or a non-secret value, and provider token prefixes.
_CUE_WORDS = {
    "credential": """apikey auth authorization basic bearer credential credentials key pass
        passphrase passwd password pwd secret token""",
    "identifier": "build checksum commit digest etag hash id md5 ref sha sha1 sha256 uuid version",
    "issuer": "gho ghp ghs glpat hf npm pk rk sk xoxb xoxp",
    "nothing": "env environ false nil none null true",
}
_CUE_BY_WORD = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}
_KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "eyJ")

_GAP_AND_TOKEN_PATTERN = re.compile(r"(\s*)([^\W_]+|\S)")
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]{2}")
_LENGTH_BUCKETS = (2, 4, 6, 8, 12, 16, 20, 32)


@cache
def _hash_feature(*parts: object) -> int:
    return zlib.crc32(repr(parts).encode()) % N_FEATURES


def _classify_charset(token: str) -> str:
    case = (
        "a"
        if token.islower()
        else "A" if token.isupper() else "Aa" if token.istitle() else "aA"
    )
    if token.isalpha() or not token.isascii():
        return case if token.isascii() else "foreign"
    if token.isdigit():
        return "digits"
    return f"{case}0" if token.strip("0123456789abcdefABCDEF") else "hex"


def _extract_token_features(token: str) -> tuple[int, int, int]:
    if not token.isalnum():
        symbol = token if token.isascii() else "other"
        return (
            _hash_feature("shape", symbol),
            _hash_feature("texture"),
            _hash_feature("cue", symbol),
        )
    charset = _classify_charset(token)
    length_bucket = bisect(_LENGTH_BUCKETS, len(token))
    # Random strings switch between digits and letter cases far more often than words and names do.
    n_subwords = (
        0 if charset in ("a", "foreign") else len(_SUBWORD_PATTERN.findall(token))
    )
    subword_feature = _hash_feature(
        "texture", min(n_subwords, 8), min(6 * n_subwords // len(token), 3)
    )
    cue = (
        "issuer" if token.startswith(_KEY_PREFIXES) else _CUE_BY_WORD.get(token.lower())
    )
    return (
        _hash_feature("shape", charset, length_bucket),
        subword_feature,
        _hash_feature("cue", cue),
    )


def _encode_token_records(piece: str) -> bytes:
    word_shape = bisect(_LENGTH_BUCKETS, len(piece.strip())) // 2, min(
        len(_MIXED_CHARS_PATTERN.findall(piece)), 3
    )

    def encode_record(
        match: tuple[str, str], is_first: bool = False, is_last: bool = False
    ) -> bytes:
        gap, token = match
        word_context = _hash_feature(
            "setting", bool(gap) or is_first, is_last, word_shape
        )
        return _PACK_RECORD(
            len(gap),
            len(token),
            "\n" in gap,
            *_extract_token_features(token),
            word_context,
        )

    tokens = _GAP_AND_TOKEN_PATTERN.findall(piece.rstrip())
    if len(tokens) < 2:
        return encode_record(tokens[0], True, True) if tokens else b""
    # Deduplicate before encoding: text without spaces is one long piece of mostly repeated tokens.
    record_by_token = {match: encode_record(match) for match in set(tokens[1:-1])}
    inner_records = map(record_by_token.get, tokens[1:-1])
    return b"".join(
        [
            encode_record(tokens[0], is_first=True),
            *inner_records,
            encode_record(tokens[-1], is_last=True),
        ]
    )


@once_per_step
def _get_piece_converter() -> PieceConverter:
    return PieceConverter.one_by_one(_encode_token_records, _RECORD_DTYPE)


def _extract_file_features(records: Ragged) -> np.ndarray:
    """Return a feature per file that distinguishes prose from config and code.

    It is based on assignment frequency, line length and the presence of credential keywords.
    """

    def token_fraction(mask: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            records.owner_of(np.flatnonzero(mask)), minlength=len(records)
        )
        return counts / np.maximum(records.lengths, 1)

    cues = records.values["cue"]
    has_assignments = (
        token_fraction(
            (cues == _hash_feature("cue", "=")) | (cues == _hash_feature("cue", ":"))
        )
        > 0.05
    )
    has_short_lines = token_fraction(records.values["new_line"]) > 0.07
    has_credential_cue = token_fraction(cues == _hash_feature("cue", "credential")) > 0
    file_flags = zip(
        has_assignments.tolist(), has_short_lines.tolist(), has_credential_cue.tolist()
    )
    return np.array([_hash_feature("file", *flags) for flags in file_flags], np.uint16)


def _extract_quoting_features(cues: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Flag tokens inside a quoted string that is assigned to a credential keyword."""

    def has_cue(indices: np.ndarray, *names: str) -> np.ndarray:
        return np.isin(cues[indices], [_hash_feature("cue", name) for name in names])

    features = np.full(len(cues), _hash_feature("quoted", False), np.uint16)
    line_offsets = np.flatnonzero(line_starts)
    for quote in "\"'":
        quote_indices = np.flatnonzero(cues == _hash_feature("cue", quote))
        opening = quote_indices[:-1]
        closing = quote_indices[1:]
        key_indices = np.where(
            has_cue(opening - 2, "credential"), opening - 2, np.maximum(opening - 3, -1)
        )
        same_line = np.searchsorted(
            line_offsets, key_indices, "right"
        ) == np.searchsorted(line_offsets, closing, "right")
        is_assigned = (
            same_line
            & has_cue(opening - 1, *":=>")
            & has_cue(key_indices, "credential")
        )
        features[
            ranges(opening[is_assigned] + 1, (closing - opening - 1)[is_assigned])
        ] = _hash_feature("quoted", True)
    return features


@dataclass(frozen=True)
class Tokens:
    """Token records for a batch of texts."""

    records: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise whole texts."""
        return cls(_get_piece_converter()(texts))

    def line_starts(self) -> np.ndarray:
        """Return a boolean mask marking the first token of each line."""
        starts = np.append(self.records.values["new_line"], True)
        starts[self.records.offsets] = True
        return starts[:-1]

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        lengths = self.records.values["length"]
        ends = lengths_to_offsets(self.records.values["gap"] + lengths)
        ends = ends[1:] - np.repeat(
            ends[self.records.offsets[:-1]], self.records.lengths
        )
        return ends - lengths, ends

    def features(self) -> list[np.ndarray]:
        """Return token, context and file-level feature columns, each with one value per token."""
        records = self.records
        token_features = {
            name: np.ascontiguousarray(records.values[name]) for name in _TOKEN_FEATURES
        }
        columns = [
            *token_features.values(),
            np.repeat(_extract_file_features(records), records.lengths),
        ]
        columns.append(
            _extract_quoting_features(token_features["cue"], self.line_starts())
        )
        for name, offset in _CONTEXT_FEATURES:
            neighbours = np.roll(token_features[name], -offset)
            edge_indices = np.add.outer(
                records.offsets, np.arange(*sorted((0, -offset)))
            ).ravel()
            neighbours[
                edge_indices[(edge_indices >= 0) & (edge_indices < len(neighbours))]
            ] = 0
            columns.append(neighbours + np.uint16(_hash_feature(name, "at", offset)))
        return columns
