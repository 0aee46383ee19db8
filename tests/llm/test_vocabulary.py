"""Per-word encoding produces the same token ids as encoding the whole text."""

import pyarrow as pa
import pytest

from mortise.llm.vocabulary import (
    BYTE_LEVEL_FILE,
    WORD_LEVEL_FILE,
    library_encoder,
    read_tokenizer,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, encode_with_library, read_sample_texts


@pytest.mark.parametrize("name", [BYTE_LEVEL_FILE, WORD_LEVEL_FILE])
def test_per_word_fast_path_matches_full_text_encoding(data_dir, name):
    texts = [
        f"x {c} {c}{c} the{c} {c}ing A{c}b's\n{c}o, {c}e."
        for c in map(chr, range(0x300))
    ]
    texts += [*EDGE_CASE_TEXTS, *read_sample_texts(data_dir / "sf0.001").values()]
    texts += [
        f"x {'o' * 21}{suffix} \x00{suffix}"
        for suffix in ("", "n", "o", "on", "oo", "ooo", "\x00")
    ]
    encode = library_encoder(read_tokenizer(name))
    # Later batches hit the word cache populated by earlier ones.
    for batch in ([None], texts[::2], texts, texts):
        encoded = encode(pa.array(batch, pa.string()))
        assert [ids.tolist() for ids in encoded] == [
            encode_with_library(name, text) for text in batch
        ]
