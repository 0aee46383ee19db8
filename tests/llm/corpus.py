"""Synthetic texts and tables for testing the corpus operators."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from mortise.llm.vocabulary import read_tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "It's  they'll   'd \n\n x \n",
    "<|endoftext|>",
    "a  <|endoftext|> <|startoftext|>b <|endof text|>",
    "no\xa0 break \u2003 em\u3000 wide\x85 next \x1c file \u200b zero’ s",
    "Éé e\u0301 \u0301 ΣΑΣ İstanbul ǅ ß ½ ² ٣",
    "東京タワー 👩\u200d👩\u200d👧 \U0001e4d0\U00031350 \x00 \ufffd",
    "end. end, end.,! 3.14 a.b,c",
    "o" * 5001,
    "on" * 700 + " " * 300 + "=" * 999,
]

_SYLLABLES = "ka lo mi ren ta su vo ne pi dor al est".split()


def words(count: int, seed: object) -> list[str]:
    """Return ``count`` random synthetic words, determined by ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Return ``count`` synthetic :func:`words` joined by spaces."""
    return " ".join(words(count, seed))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame from pairs or texts. Texts use their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id bigint, text string")


def read_sample_texts(sample_dir: Path) -> dict[int, str]:
    """Read the document texts in a sample directory, keyed by ``doc_id``."""
    table = pq.read_table(sample_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(
    input_dir: Path, texts: list, toxic: dict[int, int], items: list[str]
) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return the directory."""
    int64, string = pa.int64(), pa.string()
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), int64),
            "text": pa.array(texts, string),
            "lang": pa.nulls(len(texts), string),
            "source": pa.array(["web"] * len(texts), string),
            "n_chars": pa.array([len(text or "") for text in texts], int64),
        },
        "labels": {
            "doc_id": pa.array(toxic, int64),
            "toxic": pa.array(toxic.values(), int64),
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), int64),
            "text": pa.array(items, string),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")
    return str(input_dir)


@cache
def tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_str(read_tokenizer(name))


def encode_with_library(name: str, text: str | None) -> list[int]:
    """Encode the full text in a single call to the ``tokenizers`` library."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
