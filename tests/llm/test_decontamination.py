"""Tests that benchmark items and their template variants are detected without false positives."""

import random

import pyarrow.parquet as pq

from mortise.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import collect_sorted_rows

# All benchmark questions are synthetic.
QUESTION = (
    "{a} walks {n} {unit} to the market and meets {b} there. On the way home {c} carries {m} "
    "baskets for {b}. How many {unit_again} did {a} walk with the baskets?"
)
SUMS = "12 + 7 = 19, 5 + 8 = 13, 6 + 9 = 15, 20 + 1 = 21"
SHORT = "Which river flows past old mills?"


def make_question(
    a="Ama", b="Kofi", n="3", m="5", unit="miles", c=None, unit_again=None
) -> str:
    return QUESTION.format(
        a=a, b=b, c=c or a, n=n, m=m, unit=unit, unit_again=unit_again or unit
    )


def benchmark(spark, *items: str | None):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


def test_detects_question_with_substituted_names_numbers_and_units(spark):
    texts = [
        make_question(),
        make_question("Lena", "Omar", "12.5", "seven", "km"),
        make_question("Kofi", "Ama"),
        make_question().lower(),
        make_question().upper().replace(".", "").replace(" ", "\n "),
    ]
    embedded = [
        f"{prose(30, n)} {text} {prose(30, -n)}" for n, text in enumerate(texts)
    ]
    docs_df = documents(spark, embedded)
    matches = collect_sorted_rows(
        find_contamination(docs_df, benchmark(spark, make_question()))
    )
    assert matches == [
        (n, 0, 30, 30, n_changed, 1) for n, n_changed in enumerate([0, 9, 5, 0, 0])
    ]


def test_inconsistent_slot_substitutions_do_not_match(spark):
    texts = [
        make_question("Lena", "Omar", "4", "6", "km", c="Omar"),
        make_question("Lena", "Lena", "4", "6", "km"),
        make_question("Lena", "Omar", "4", "6", "km", unit_again="hours"),
    ]
    assert find_contamination(
        documents(spark, texts), benchmark(spark, make_question())
    ).isEmpty()


def test_matches_names_regardless_of_case_and_format(spark):
    variant = make_question("Lena", "Omar", "4", "6")
    texts = [
        make_question("Mary Ann", "John Smith"),
        make_question("McCoy", "DeShawn"),
        variant.lower(),
        variant.upper(),
        f"Exercise {variant}",
        make_question().title().replace(" ", " ** "),
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, make_question())
    )
    assert collect_sorted_rows(matches_df, "doc_id", "matched_tokens") == [
        (n, 30) for n in range(len(texts))
    ]


def test_detects_arithmetic_variants_and_requires_full_match_for_short_items(spark):
    items = [
        SUMS,
        SHORT,
        "Yes or no",
        "Who wrote Grey Harbour?",
        " ".join(map(str, range(20))),
    ]
    texts = [
        SUMS,
        SUMS.replace("1", "3"),
        f"so {SHORT} then",
        SHORT[:-7],
        "Yes or no",
        "past old",
    ]
    texts += [
        "who wrote grey harbour",
        "Who wrote Blue Hills?",
        " ".join(map(str, range(50, 90))),
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark, *items))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (4, 2),
        (6, 3),
    ]


def reference_matches_template(item: str, text: str) -> bool:
    """Return whether any window of the text matches the item with a one-to-one name mapping."""

    def classify(word: str) -> str:
        return "number" if word.isdigit() else "name" if word.istitle() else word

    item_words = item.split()
    text_words = text.split()
    for start in range(len(text_words) - len(item_words) + 1):
        pairs = set(zip(item_words, text_words[start:]))
        if all(
            classify(item_word) == classify(text_word) for item_word, text_word in pairs
        ):
            name_pairs = [pair for pair in pairs if classify(pair[0]) == "name"]
            if all(len(set(names)) == len(name_pairs) for names in zip(*name_pairs)):
                return True
    return False


def test_template_families_match_reference_with_one_row_per_document(spark):
    rng = random.Random(1)

    def fill_template(template_id: int, consistent: bool = True) -> str:
        a, b, c = rng.sample(["Ama", "Kofi", "Lena", "Omar", "Yuki", "Ravi"], 3)
        x, y = rng.sample(range(10_000), 2)
        slots = [a, x, b, a if consistent else c, y, b, ""]
        return " ".join(
            f"{prose(2, (template_id, n))} {slot}" for n, slot in enumerate(slots)
        )

    items = [fill_template(n % 4) for n in range(400)]
    texts = [
        f"{prose(9, n)} {fill_template(n % 5, n % 3 > 0)} {prose(9, -n)}"
        for n in range(300)
    ]
    expected = [
        (doc_id, item_id, 100)
        for doc_id, text in enumerate(texts)
        for item_id in range(4)
        if reference_matches_template(items[item_id], text)
    ]
    matches_df = find_contamination(documents(spark, texts), benchmark(spark, *items))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "n_items") == expected
    assert len(expected) == 160


def test_partial_match_requires_thirteen_tokens_within_one_document(spark):
    item = prose(40, "item").split()
    excerpts = [
        item[5:18],
        item[5:17],
        item[17:29],
        [*item[:9], "edited", *item[10:20]],
    ]
    docs_df = documents(spark, [" ".join(excerpt) for excerpt in excerpts]).coalesce(1)
    matches_df = find_contamination(docs_df, benchmark(spark, " ".join(item)))
    assert collect_sorted_rows(matches_df, "doc_id", "matched_tokens") == [
        (0, 13),
        (3, 19),
    ]


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_contamination(
    spark, many_tasks
):
    retained_rows = [*enumerate(EDGE_CASE_TEXTS), (None, make_question())]
    contaminated_rows = [
        (50, prose(400_000, 1) + " " + make_question()),
        (51, make_question()),
        (51, make_question()),
    ]
    docs_df = documents(spark, retained_rows + contaminated_rows).selectExpr(
        "*", "1 AS item_id", "2 AS key"
    )
    items_df = benchmark(spark, make_question(), None, "")
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items_df.union(items_df))
    ) == [(*row, 1, 2) for row in retained_rows]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, make_question())
    ).isEmpty()
    assert find_contamination(
        documents(spark, [make_question()]), benchmark(spark)
    ).isEmpty()
