"""Tests for text normalization, tokenization and stemming."""

import unicodedata
from itertools import product

from pyspark.sql.functions import col

from mortise.functions.stemming import english_stem, english_terms
from mortise.functions.text import match_enum_member, search_terms, strip_accents
from tests.support.plain_stemmer import SUFFIX_STEPS, stem_of

# word:stem pairs, at least one for each step of the algorithm.
STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this bus:bus
    agreed:agre feed:feed sing:sing bled:bled luxuriated:luxuri hopping:hop hoping:hope filing:file
    falling:fall sized:size troubled:troubl aged:age fixed:fix cry:cri by:by say:say enjoying:enjoy
    relational:relat conditional:condit rational:ration digitizer:digit operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous sensibility:sensibl
    analogy:analog quickly:quick fluently:fluentli triplicate:triplic formative:format
    electrical:electr goodness:good allowance:allow adjustment:adjust adoption:adopt
    agreement:agreement effective:effect probate:probat rate:rate cease:ceas controlled:control
    roll:roll generously:generous generate:generat communism:communism arsenal:arsenal
    skies:sky dying:die news:news innings:inning succeed:succeed early:earli yellow:yellow
    gardening:garden gardens:garden gardener:garden modernized:modern balconies:balconi
    balcony:balconi spacious:spacious renovation:renov renovated:renov 2nd:2nd
"""


def applied(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_strip_accents_removes_nfd_combining_marks(spark):
    letters = "".join(
        filter(str.isalpha, map(chr, [*range(0xC0, 0x370), *range(0x1E00, 0x1FBD)]))
    )
    texts = [letters, unicodedata.normalize("NFD", letters), "plain", "Øł²ﬁ 東京 🏡 й"]
    for text, stripped in applied(spark, strip_accents, texts).items():
        decomposed = unicodedata.normalize("NFD", text)
        assert stripped == "".join(
            char for char in decomposed if not unicodedata.combining(char)
        )


def test_enum_matching_ignores_case_and_accents_but_not_whitespace(spark):
    expected = {
        "PAID": "PAID",
        "Paíd": "PAID",
        "paíd": "PAID",
        "PAID ": None,
        "": None,
        None: None,
    }
    actual = applied(
        spark, lambda text: match_enum_member(text, ["OPEN", "PAID"]), expected
    )
    assert actual == expected


def test_search_terms(spark):
    expected = {
        "Cafés with BALCONIES": ["cafe", "balcony"],
        "glass, gardening; status": ["glass", "gardening", "status"],
        "3-bed_flat's\nroof🏡top": ["3", "bed", "flat", "s", "roof", "top"],
        "cafés à İzmir": ["cafe", "izmir"],
        "the and of": [],
        "": [],
        None: [],
    }
    assert applied(spark, search_terms, expected) == expected


def test_english_stems(spark):
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert applied(spark, english_stem, expected) == expected


def test_synthetic_word_stems_match_reference_and_preserve_prefix(spark):
    roots = "a b ow hop sens bay yell gener commun garden oper abb".split()
    endings = [
        "",
        "e",
        "l",
        "y",
        "bility",
        *(suffix for step in SUFFIX_STEPS for suffix in step),
    ]
    inflections = ["", "s", "ies", "ed", "eed", "ing", "ingly", "ly", "ness"]
    words = set(map("".join, product(roots, endings, inflections)))
    stems = applied(spark, english_stem, words)
    assert {word: stem for word, stem in stems.items() if stem != stem_of(word)} == {}
    assert all(word.startswith(stem[:-2] or stem[0]) for word, stem in stems.items())


def test_english_terms_stems_only_words_with_given_initials(spark):
    text = "We were gardening between the houses"
    assert applied(spark, english_terms, [text])[text] == ["garden", "hous"]
    partly_stemmed = applied(spark, lambda column: english_terms(column, "g"), [text])
    assert partly_stemmed[text] == ["garden", "houses"]
