"""Load tokenizer files and encode text with the ``tokenizers`` library."""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from mortise.llm.pieces import PieceTable
from mortise.llm.workers import once_per_step

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_LEVEL_FILE = "word_bpe_49k.json"

_PIECES_PER_CALL = 128
_ASCII_WHITESPACE = " \t\n\r\v\f"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file so its content can be shipped to the executors with the job.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
        encoding="utf-8"
    )


def get_token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest little-endian dtype (16 or 32 bits) that fits all token ids."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def _group_joinable_pieces(pieces: list[str]) -> Iterator[list[str]]:
    """Group pieces so that each concatenated group splits back into the same pieces."""
    group: list[str] = []
    for piece in pieces:
        can_append = (
            group and piece[0] in _ASCII_WHITESPACE and not group[-1][-1].isspace()
        )
        if group and (not can_append or len(group) == _PIECES_PER_CALL):
            yield group
            group = []
        group.append(piece)
    if group:
        yield group


def _infer_model_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and Latin letters to their normalized, pre-tokenized forms.

    This lets space-prefixed Latin words skip normalization and pre-tokenization, which dominate
    encoding time. Letters that would cause a split are omitted, and the map is empty if such a word
    could match an added token.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        f"{text}a".isalpha() for text in added_tokens
    ):
        return {}
    char_map = {ord(" "): (space := "".join(pre_tokenize(" a"))[:-1])}
    for letter in _LATIN_LETTERS:
        mapped = "".join(pre_tokenize(f" {letter}")).removeprefix(space)
        if pre_tokenize(f" a{letter}{letter}a") == [f"{space}a{mapped}{mapped}a"]:
            char_map[ord(letter)] = mapped
    return char_map


@once_per_step
def library_encoder(definition: str, specials_as_text: bool = False) -> PieceTable:
    """Return the worker's cached text encoder, which calls the library once per distinct word.

    The ids match ``encode(text, add_special_tokens=False)`` for any tokenizer that splits at
    whitespace, a period or a comma after a word, as byte-level and word-level BPE do. With
    ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    dtype = get_token_id_dtype(tokenizer.get_vocab_size())
    itemsize = dtype.itemsize
    char_map = _infer_model_char_map(tokenizer)
    tokenize = tokenizer.model.tokenize
    letters = "".join(map(chr, char_map)).strip()
    is_plain_word = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch

    def encode_in_groups(pieces: list[str]) -> Iterator[bytes]:
        for group in _group_joinable_pieces(pieces):
            encoding = tokenizer.encode("".join(group), add_special_tokens=False)
            token_starts = [start for start, _ in encoding.offsets]
            bounds = np.searchsorted(
                token_starts, list(accumulate(map(len, group), initial=0))
            )
            ids = np.array(encoding.ids, dtype).tobytes()
            yield from (
                ids[start:end] for start, end in pairwise((bounds * itemsize).tolist())
            )

    def encode(pieces: list[str]) -> list[bytes]:
        plain_mask = list(map(bool, map(is_plain_word, pieces)))
        fallback_ids = encode_in_groups(
            [piece for piece, is_plain in zip(pieces, plain_mask) if not is_plain]
        )
        return [
            (
                array(
                    dtype.char,
                    [token.id for token in tokenize(piece.translate(char_map))],
                ).tobytes()
                if is_plain
                else next(fallback_ids)
            )
            for piece, is_plain in zip(pieces, plain_mask)
        ]

    return PieceTable(encode, dtype)
