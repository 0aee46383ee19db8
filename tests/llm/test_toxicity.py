"""The compression-distance classifier separates unseen toxic texts from clean ones."""

import math
import random
import re
import zlib
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh3_64_digest

from mortise.llm import toxicity
from mortise.llm.tables import read_table
from mortise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support.frames import collect_sorted_rows

# Invented words are placeholders for abusive language.
INSULTS = "grub snerk blarg zog".split()


def insulting(count: int, seed: object) -> str:
    rng = random.Random(str(seed))
    all_words = words(count, seed) + rng.choices(INSULTS, k=3 + count // 60)
    return " ".join(rng.sample(all_words, len(all_words)))


def make_labelled_texts() -> list[tuple[str, int]]:
    return [
        ((prose if n % 5 else insulting)(20 + n, n), int(n % 5 == 0))
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 0), ("", 0), (insulting(9, 1), None), (insulting(9, 2), 7)]
    return train_toxicity(
        spark.createDataFrame(
            make_labelled_texts() + edge_cases, "text string, toxic int"
        )
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    clean = [*EDGE_CASE_TEXTS, *(prose(n, "new") for n in (1, 40, 64, 400_000))]
    toxic = [insulting(n, "new").upper() for n in (1, 61, 700)]
    toxic.append(prose(20_000, "start") + " " + insulting(20_000, "end"))
    docs = documents(spark, [*clean, *toxic, (None, "ka"), (None, "ka")])
    docs = docs.selectExpr("*", "'own' AS score")
    scores = [score for _, score in collect_sorted_rows(score_toxicity(docs, model))]
    assert [score >= 0.7 for score in scores] == [False] * len(clean) + [True] * 4 + [
        False
    ] * 2
    assert all(0 <= score <= 1 for score in scores)
    non_toxic_rows = collect_sorted_rows(drop_toxic(docs, model))
    assert non_toxic_rows == [
        (*row, "own") for row in [*enumerate(clean), (None, "ka"), (None, "ka")]
    ]


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Score by brute force: compress each window, then check every contiguous run of windows."""
    word_hashes = [
        xxh3_64_digest(word.encode())
        for word in re.findall(r"[^\W_]+", text.casefold())
    ]
    margins = []
    for start in range(0, len(word_hashes), toxicity.WINDOW_WORDS):
        window = b"".join(word_hashes[start : start + toxicity.WINDOW_WORDS]) + bytes(
            48
        )
        dictionaries = model.dictionaries.ordinary, model.dictionaries.toxic
        clean_size, toxic_size = (
            len(toxicity._build_compressor(dictionary).compress(window))
            for dictionary in dictionaries
        )
        margins.append(
            (clean_size - toxic_size > 1) * (clean_size - toxic_size)
            - model.scale.threshold
        )
    run_sums = [sum(margins[a:b]) for a, b in combinations(range(len(margins) + 1), 2)]
    log_odds = model.scale.odds_per_byte * max(run_sums, default=0) - math.log1p(
        len(margins) / 16
    )
    intercept, slope = model.calibration
    return 1 / (1 + math.exp(-intercept - slope * math.log1p(max(log_odds, 0))))


def test_scores_match_reference_implementation(model):
    texts = [
        "",
        *(
            f"{insulting(n, n)} {prose(9 * n, n)} {'zog' * (n % 2)}"
            for n in range(0, 300, 7)
        ),
    ]
    texts += [prose(n, n) for n in (1, 500)]
    assert model.score(pa.array(texts)) == pytest.approx(
        [reference_score(model, t) for t in texts]
    )


def test_duplicated_toxic_text_does_not_bias_its_benign_words(spark):
    duplicated_text = "quibble wobble " + insulting(50, 1)
    rows = make_labelled_texts() + [(duplicated_text, 1)] * 100
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(pa.array(["quibble wobble"]))[0] < 0.1


def test_nothing_is_flagged_when_training_data_lacks_a_class(spark):
    training_df = spark.createDataFrame(make_labelled_texts(), "text string, toxic int")
    texts = pa.array([None, insulting(20, 1)])
    assert train_toxicity(training_df.limit(0)).score(texts).tolist() == [0.5, 0.5]
    assert train_toxicity(training_df.filter("toxic = 0")).score(texts).max() < 0.1


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()
