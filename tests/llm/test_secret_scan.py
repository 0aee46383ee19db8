"""Patterns and the tagger detect credentials and ignore look-alikes. All credentials are fake."""

import hashlib
import json
import re
import time
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from mortise.llm.secret_scan import find_secrets, redact_secrets, train_secret_tagger
from mortise.llm.secret_scan.crf import LabelledTokens, Tagger
from mortise.llm.secret_scan.examples import ExampleGenerator
from mortise.llm.secret_scan.patterns import find_pattern_spans
from mortise.llm.secret_scan.scan import find_secret_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import collect_sorted_rows

HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_STRING = "q7Xk2Lm9Zr4Tb8Vn1Hs6Wd3Yc5Pf0JgAe2Ui"


def plainly(text: str, whole_matches: bool = False) -> list[tuple]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_regex}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_secret_tagger(
        documents(spark, [*EDGE_CASE_TEXTS, *(prose(60, n) for n in range(200))])
    )


def random_chain(seed: int) -> tuple[Tagger, LabelledTokens]:
    rng = np.random.default_rng(seed)
    starts = np.array([True, False, False, False, True, False])
    batch = LabelledTokens(
        list(rng.integers(0, 4, (2, 6))), starts, np.array([0, 1, 2, 0, 1, 2])
    )
    return Tagger(rng.normal(size=(4, 3)), rng.normal(size=(3, 3))), batch


def score_all_paths(tagger: Tagger, batch: LabelledTokens) -> dict[tuple, float]:
    emissions = tagger.emissions(batch.features, batch.starts)

    def score_path(path: tuple) -> float:
        tag_pairs = compress(pairwise(path), ~batch.starts[1:])
        return emissions[range(6), path].sum() + sum(
            tagger.transitions[pair] for pair in tag_pairs
        )

    return {path: score_path(path) for path in product(range(3), repeat=6)}


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    tagger, batch = random_chain(seed)
    scores = score_all_paths(tagger, batch)
    for block_size in (1, 2, 4, 256):
        assert tuple(tagger.decode(batch.features, batch.starts, block_size)) == max(
            scores, key=scores.get
        )


def test_gradients_match_finite_differences():
    tagger, batch = random_chain(0)

    def compute_loss() -> float:
        scores = score_all_paths(tagger, batch)
        return np.logaddexp.reduce(list(scores.values())) - scores[tuple(batch.tags)]

    base_loss = compute_loss()
    gradients = tagger.gradients(batch)
    for parameter, gradient in zip((tagger.weights, tagger.transitions), gradients):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


def test_patterns_return_leftmost_code_point_spans_and_short_matches_consume_input():
    texts = [
        f'😀 API_KEY\' : "{HEX}" PassWd=12345678 secret=1234567',
        "token=token: abcdefghij ſecret=abcdefghij password\t=abcdefghij",
        f"xAKIA{'A1' * 6}, AKIA{'B' * 11} {HEX[1:]} G{HEX}{HEX}G",
    ]
    spans = find_pattern_spans(pa.array([*texts, None]))
    assert spans == [*map(plainly, texts), []]
    assert list(map(len, spans)) == [3, 0, 2, 0]


def test_tagger_detects_formats_missed_by_patterns(tagger):
    cases = {
        "clone with {} today": f"ghp_{HIGH_ENTROPY_STRING}",
        "Authorization: Bearer {}": f"eyJ{HIGH_ENTROPY_STRING[:20]}.eyJ{HIGH_ENTROPY_STRING}.{HIGH_ENTROPY_STRING[::-1]}",
        'db_pass = "{}"': "Tr4x#k9Lm2q",
        "use postgres://app:{}@db now": "x8Kq2mZp4Lr7",
    }
    for template, secret in cases.items():
        start = template.index("{")
        spans = find_secret_spans(pa.array([template.format(secret)]), tagger)
        assert spans == [[("tagged", start, start + len(secret))]]


def test_detects_short_passwords_passphrases_and_unseen_formats(tagger):
    cases = {
        'db_pass = "{}"': "x8Kq2mZ",
        'passphrase: "{}"': "correct horse battery staple",
        "connect(host='db', pwd='{}', port=5)": "open sesame 42",
        "<key>{}</key>": HIGH_ENTROPY_STRING,
        "curl -H 'X-Auth-Token: {}' localhost": HIGH_ENTROPY_STRING[:28],
    }
    for template, secret in cases.items():
        start = template.index("{")
        spans = find_secret_spans(pa.array([template.format(secret)]), tagger)
        assert [span[1:] for span in spans[0]] == [(start, start + len(secret))]


def test_minified_json_scans_about_as_fast_as_prose(tagger):
    records = [
        {"id": n, "name": prose(1, n), "tags": ["a", "b"]} for n in range(25_000)
    ]
    minified = json.dumps([*records, {"pwd": "x8Kq2mZp"}], separators=(",", ":"))

    def time_scan_per_token(text: str) -> tuple[float, list]:
        start_time = time.process_time()
        (spans,) = find_secret_spans(pa.array([text]), tagger)
        return (time.process_time() - start_time) / len(
            re.findall(r"\w+|\S", text)
        ), spans

    (minified_time, spans), (prose_time, _) = time_scan_per_token(
        minified
    ), time_scan_per_token(prose(150_000, "spaced"))
    assert [minified[start:end] for _, start, end in spans] == ["x8Kq2mZp"]
    assert minified_time < 3 * prose_time


def test_no_false_positives_on_look_alikes(tagger):
    benign_texts = [
        "Write to ida.42@mail8.example.test or call +1 (555) 555-0100 about 10.2.33.4.",
        "id = 123e4567-e89b-42d3-a456-426614174000, commit 9fceb02, version 2.10.3",
        "The password is required. token = None. See getUserAccountSettings().",
        "SSer SSer SSer iOS4\n" + "=" * 80,
    ]
    assert find_secret_spans(pa.array(benign_texts), tagger) == [[]] * len(benign_texts)


def test_precision_and_recall_on_held_out_examples(tagger):
    generator = ExampleGenerator([prose(500, "unseen")], seed=99)
    texts, true_spans = zip(*(generator.example() for _ in range(1000)))
    predicted_spans = find_secret_spans(pa.array(texts), tagger)
    actual, expected = (
        {
            (row, span.start, span.end)
            for row, row_spans in enumerate(spans)
            for span in row_spans
        }
        for spans in (predicted_spans, true_spans)
    )
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_preserves_edge_case_rows_and_redacts_secrets_after_long_text(spark, tagger):
    prefix = prose(400_000, 1) + " é "
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    docs = documents(
        spark,
        [(-1, f'{prefix}token = "{HEX}" and ghp_{HIGH_ENTROPY_STRING}'), *clean_rows],
    )
    docs = docs.selectExpr("*", "1 AS secrets")
    redacted = (-1, f'{prefix}token = "[SECRET]" and [SECRET]')
    assert collect_sorted_rows(redact_secrets(docs, tagger)) == [
        (*row, 1) for row in [redacted, *clean_rows]
    ]

    spans_df = find_secrets(docs, tagger).selectExpr("doc_id", "inline(secrets)")
    relative_spans = [("assign", 9, 41), ("hex", 9, 41), ("tagged", 47, 87)]
    assert collect_sorted_rows(spans_df) == [
        (-1, kind, len(prefix) + start, len(prefix) + end)
        for kind, start, end in relative_spans
    ]


def test_tagger_trains_on_empty_input(spark):
    docs = documents(spark, [])
    tagger = train_secret_tagger(docs)
    assert find_secrets(docs, tagger).isEmpty()
    assert find_secret_spans(pa.array([None, ""], pa.string()), tagger) == [[], []]
