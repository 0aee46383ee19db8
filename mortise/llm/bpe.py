"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

BPE is defined by applying merges in rank order, but its output can be identified without merging:
it is the only segmentation of a word in which every pair of adjacent tokens is *compatible*,
meaning that re-encoding the pair alone yields the same two tokens (Berglund and van der Merwe,
2023; van Antwerpen and Neubeck, 2024). The encoder takes the longest token that an Aho-Corasick
automaton matches at the current position, tries shorter ones until one is compatible with the
previous token, and backtracks if none is. A position it has backtracked from is never revisited,
so the running time is linear in the word length.
"""

import json
import re
from array import array
from functools import partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from mortise.llm.pieces import PieceConverter
from mortise.llm.ragged import Ragged
from mortise.llm.tasks import derive_columns
from mortise.llm.vocabulary import BYTE_LEVEL_FILE, get_token_id_dtype, read_tokenizer
from mortise.llm.workers import once_per_step

DEFAULT_CACHE_BYTES = 64 * 2**20

_CACHE_BYTES_PER_PAIR = 160


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes.

    Visible Latin-1 bytes use their own code point; the rest use code points from U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


def _validate_byte_level_bpe(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, model_options))
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(any(map(token.get, token_options)) for token in spec["added_tokens"])
        or any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")


class BacktrackingEncoder:
    """Encodes single words given in the vocabulary's byte-level alphabet."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        max_pairs: int = 2**16,
    ):
        self._max_pairs = max_pairs
        self._size = max(vocabulary.values()) + 1
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._rank = [-1] * self._size
        self._halves: dict[int, tuple[int, int]] = {}
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if earlier merges prevent its two parts from ever being adjacent.
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if left in reachable and right in reachable and self._stay_apart(*pair):
                token = reachable[left + right] = vocabulary[left + right]
                self._merge_rank[pair] = self._rank[token] = rank
                self._halves[token] = pair

        self._length = [0] * self._size
        self._shorter = [-1] * self._size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), -1
            )
            self._length[token] = len(text)
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary of two tokens, undoing merges latest first."""
        rank_limit = inf
        while self._merge_rank.get((left, right), inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Equal-rank merges apply left to right, so here a tie crosses the boundary.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word into the same token ids as applying the merges in rank order."""
        lengths = self._length
        next_prefix = self._shorter
        compatibility_cache = self._compatible
        if len(compatibility_cache) > self._max_pairs:
            compatibility_cache.clear()
        longest_match = [-1] * (len(word) + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_end = bytearray(len(word) + 1)
        position, token = 0, longest_match[0]
        while position < len(word):
            if token < 0:
                dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            is_valid = not dead_end[position + lengths[token]]
            if is_valid and tokens:
                pair_key = tokens[-1] * self._size + token
                is_valid = compatibility_cache.get(pair_key)
                if is_valid is None:
                    is_valid = compatibility_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = next_prefix[token]
        return tokens


class Codec:
    """Encodes and decodes batches of full texts, given the contents of a tokenizer file."""

    def __init__(self, definition: str, cache_bytes: int = DEFAULT_CACHE_BYTES):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._words = BacktrackingEncoder(
            vocabulary, merges, cache_bytes // _CACHE_BYTES_PER_PAIR
        )
        # Pre-tokenise with the tokenizers library: word boundaries depend on its Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_pattern or '(?!)'})")

        # Store all token bytes in one buffer with an offset table. The last entry is empty.
        size = max([*vocabulary.values(), *self._specials.values()]) + 1
        unicode_to_byte = _build_unicode_to_byte_map()
        token_bytes = [b""] * (size + 1)
        for text, token in vocabulary.items():
            token_bytes[token] = text.translate(unicode_to_byte).encode("latin-1")
        for text, token in self._specials.items():
            token_bytes[token] = text.encode()
        self._contents = pa.array(token_bytes, pa.large_binary())
        self.encode = PieceConverter(
            partial(map, self._encode_piece), get_token_id_dtype(size), cache_bytes
        )

    def _encode_piece(self, piece: str) -> bytes:
        ids = array(self.encode.dtype.char)
        for index, part in enumerate(self._around_specials.split(piece)):
            if index % 2:
                ids.append(self._specials[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids.fromlist(self._words.encode(word))
        return ids.tobytes()

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_index = len(self._contents) - 1
        indices = np.minimum(ids.values.astype(np.uint64), np.uint64(unknown_index))
        tokens = Ragged.from_binary(self._contents.take(indices))
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


@once_per_step
def _get_codec(definition: str, cache_bytes: int = DEFAULT_CACHE_BYTES) -> Codec:
    return Codec(definition, cache_bytes)


def _read_validated_tokenizer(tokenizer_file: str) -> str:
    definition = read_tokenizer(tokenizer_file)
    _validate_byte_level_bpe(json.loads(definition))
    return definition


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str = BYTE_LEVEL_FILE,
    text_column: str = "text",
    *,
    packed: bool = False,
    decode_again: bool = False,
    cache_bytes: int = DEFAULT_CACHE_BYTES,
) -> DataFrame:
    """Tokenise the text column, replacing it with ``n_tokens`` and ``ids``, without a shuffle.

    ``ids`` is an array or, if ``packed``, binary with one little-endian 32-bit integer per id. With
    ``decode_again``, the same task also decodes the ids into a ``decoded`` column. Each worker
    caches about ``cache_bytes`` of encoded words, which only affects performance.

    Texts are never truncated, and null or empty text yields no ids. Special tokens that appear in
    the text map to their own ids; none are added. Duplicate rows are all encoded. Other columns
    pass through unless they share a name with an output column.
    """
    definition = _read_validated_tokenizer(tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _get_codec(definition, cache_bytes)
        ids = codec.encode(texts)
        ids32 = Ragged(ids.values.astype("<u4"), ids.offsets)
        columns = [
            pa.array(ids.lengths),
            ids32.to_binary() if packed else ids32.to_lists(np.int32),
        ]
        return [*columns, codec.decode(ids)] if decode_again else columns

    output_fields = ["n_tokens bigint", "ids binary" if packed else "ids array<int>"]
    if decode_again:
        output_fields.append("decoded string")
    return derive_columns(docs, text_column, encode_batch, ", ".join(output_fields))


def decode_ids(
    df: DataFrame, tokenizer_file: str = BYTE_LEVEL_FILE, ids_column: str = "ids"
) -> DataFrame:
    """Replace the token id column with the decoded ``text``, including special tokens.

    A null or empty array yields an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Other columns pass through, except an existing ``text`` column.
    """
    definition = _read_validated_tokenizer(tokenizer_file)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        return [_get_codec(definition).decode(Ragged.from_lists(id_lists))]

    return derive_columns(df, ids_column, decode_batch, "text string")
