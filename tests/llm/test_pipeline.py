"""Each pipeline stage changes only the rows it targets and passes the rest through."""

from pyspark.sql.functions import lit

import corpus_pipeline
from mortise.llm.vocabulary import BYTE_LEVEL_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    prose,
    write_corpus,
)
from tests.llm.test_toxicity import insulting, make_labelled_texts
from tests.support.frames import collect_sorted_rows


def test_every_stage_produces_expected_output(spark, store, tmp_path):
    labelled_texts, labels = zip(*make_labelled_texts())
    benchmark_item = prose(20, "item")
    original = prose(200, "original")
    # The password is fake test data.
    cases = {
        "toxic": insulting(80, "unlabelled"),
        "original": original,
        "copy": original,
        "near copy": original + " lo",
        "leak": f"{prose(50, 'before')} {benchmark_item}",
        "secret": "log in with password=hunter2hunter2 please",
        "null": None,
        "empty": "",
    }
    texts = dict(enumerate([*labelled_texts, *cases.values()]))
    doc_ids = {name: len(labelled_texts) + n for n, name in enumerate(cases)}
    corpus_dir = write_corpus(
        tmp_path, list(texts.values()), dict(enumerate(labels)), [benchmark_item]
    )
    result = corpus_pipeline.run(spark, corpus_dir, store.root)

    removed_by_stage = {
        "toxicity": {doc_ids["toxic"], *(n for n, label in enumerate(labels) if label)},
        "near_duplicates": {doc_ids["copy"], doc_ids["near copy"]},
        "decontamination": {doc_ids["leak"]},
        "secrets": set(),
    }
    for stage, removed_ids in removed_by_stage.items():
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        if stage == "secrets":
            texts[doc_ids["secret"]] = "log in with password=[SECRET] please"
        expected = [
            (n, text, None, "web", len(text or "")) for n, text in texts.items()
        ]
        assert collect_sorted_rows(store.read(stage)) == expected
    encoded = [
        (n, encode_with_library(BYTE_LEVEL_FILE, text), True)
        for n, text in texts.items()
    ]
    assert collect_sorted_rows(result, "doc_id", "ids", "lossless") == encoded

    first_run_locations = store.locations("*")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir, store.root)
    ) == collect_sorted_rows(result)
    assert store.locations("*") == first_run_locations


def test_stages_preserve_edge_case_rows_and_colliding_columns(spark, store, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], {}, [prose(20, "item")])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(100_000, "long")),
        *[(51, "twice")] * 2,
        (None, "a"),
    ]
    extra_columns = dict.fromkeys(
        ["id", "score", "digest", "decoded", "others", "a.b"], lit("own")
    )
    docs = documents(spark, rows).withColumns(extra_columns)
    for name, stage in corpus_pipeline.CLEANING_STAGES[:-1]:
        docs = store.write(name, stage(spark, docs, corpus_dir))
        assert collect_sorted_rows(docs) == [
            (*row, *["own"] * len(extra_columns)) for row in rows
        ]
    encoded = [(n, encode_with_library(BYTE_LEVEL_FILE, text)) for n, text in rows]
    result = corpus_pipeline.tokenize(
        spark, docs.withColumn("ids", lit("own")), corpus_dir
    )
    assert collect_sorted_rows(result) == [
        (n, *["own"] * len(extra_columns), len(ids), ids, True) for n, ids in encoded
    ]


def test_empty_tables_return_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).isEmpty()
