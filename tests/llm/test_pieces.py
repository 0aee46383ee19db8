"""Tests that batch tokenization over distinct words matches tokenizing each text separately."""

import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from mortise.llm.pieces import find_tokens
from mortise.llm.templates import TokenKind, extract_template_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS

PATTERN = r"\d+(?:[.,]\d+)*|[^\W\d]+"


def checksums(tokens: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(token.encode()) for token in tokens], np.uint32)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aZ1.,ß \n\xa0\x00")))
@example(EDGE_CASE_TEXTS)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    actual = find_tokens(
        pa.array(texts, pa.string()), str.casefold, PATTERN, checksums, np.uint32
    )
    expected = [
        checksums(re.findall(PATTERN, (text or "").casefold())) for text in texts
    ]
    assert [row.tolist() for row in actual] == [row.tolist() for row in expected]


def test_numbers_names_and_units_become_slots():
    tokens = extract_template_tokens(
        pa.array(["The 3.5 Miles, Ama ran Twelve KM", None, "AMA"])
    )
    kinds = " ".join(TokenKind(kind).name for kind in tokens[0]["kind"])
    assert kinds == "WORD NUMBER UNIT NAME WORD NUMBER UNIT"
    assert (
        tokens.lengths.tolist() == [7, 0, 1]
        and tokens[2]["value"][0] == tokens[0]["value"][3]
    )
