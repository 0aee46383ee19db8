"""English stemming as a column expression, following Porter's revised algorithm (Porter2, 2001).

Each step is a table of suffix rules. The longest matching suffix is selected and replaced if the
preceding text meets the rule's condition. An uppercase ``Y`` marks a ``y`` that is a consonant.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    length,
    transform,
    when,
)

from mortise.functions.text import words

_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_SHORT_SYLLABLE = f"(?:{_VOWEL}{_CONSONANT}|.*{_CONSONANT}{_VOWEL}[^aeiouywxY])"

# Conditions on the entire text before a suffix. Region R1 begins after the first consonant that
# follows a vowel, and R2 after the next such consonant.
_ANYTHING = ".*"
_HAS_VOWEL = f".*{_VOWEL}.*"
_BEFORE_R1 = f"(?>gener|commun|arsen|.*?{_VOWEL}{_CONSONANT})"
_IN_R1 = f"{_BEFORE_R1}.*"
_IN_R2 = f"{_BEFORE_R1}(?>.*?{_VOWEL}{_CONSONANT}).*"

# Exceptions: words the rules would stem incorrectly, and words that only look inflected.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_INVARIANT_AFTER_PLURAL_STEP = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)


class _SuffixRule(NamedTuple):
    ending: str
    replacement: str
    condition: str


def _build_suffix_rules(
    condition: str, replacements: dict[str, str]
) -> list[_SuffixRule]:
    return [
        _SuffixRule(suffix, replacement, condition)
        for suffixes, replacement in replacements.items()
        for suffix in suffixes.split()
    ]


def _build_longest_suffix_step(rules: Iterable[_SuffixRule]) -> str:
    cases = (
        f"WHEN endswith(w, '{suffix}') "
        f"THEN regexp_replace(w, '^({condition}){suffix}$', '$1{replacement}')"
        for suffix, replacement, condition in sorted(
            rules, key=lambda rule: -len(rule.ending)
        )
    )
    return f"CASE {' '.join(cases)} ELSE w END"


_MARK_CONSONANT_Y_STEP = f"regexp_replace(w, '(^|{_VOWEL})y', '$1Y')"

_PLURAL_SUFFIX_SQL = _build_longest_suffix_step(
    _build_suffix_rules(_ANYTHING, {"sses ss": "ss", "us": "us", "ied ies": "i"})
    + _build_suffix_rules(f"{_HAS_VOWEL}.", {"s": ""})
)
_PLURAL_STEP = (
    f"IF(w RLIKE '^.ie[ds]$', left(w, 3), {_PLURAL_SUFFIX_SQL})"  # "ties" -> "tie"
)

# A hyphen marks the removed verb suffix until the next step repairs the stem.
_VERB_SUFFIX_STEP = _build_longest_suffix_step(
    _build_suffix_rules(_IN_R1, {"eed eedly": "ee"})
    + _build_suffix_rules(_HAS_VOWEL, {"ed edly ing ingly": "-"})
)
_STEM_REPAIR_STEP = f"""CASE
    WHEN NOT endswith(w, '-') THEN w
    WHEN w RLIKE '(?:at|bl|iz)-' THEN replace(w, '-', 'e')
    WHEN w RLIKE '(?:bb|dd|ff|gg|mm|nn|pp|rr|tt)-' THEN left(w, length(w) - 2)
    WHEN w RLIKE '^(?!{_IN_R1}.-){_SHORT_SYLLABLE}-' THEN replace(w, '-', 'e')
    ELSE replace(w, '-', '')
END"""

_FINAL_Y_STEP = _build_longest_suffix_step(
    _build_suffix_rules(f".+{_CONSONANT}", {"y Y": "i"})
)

_DOUBLE_SUFFIX_STEP = _build_longest_suffix_step(
    _build_suffix_rules(
        _IN_R1,
        {
            "tional": "tion",
            "enci": "ence",
            "anci": "ance",
            "abli": "able",
            "entli": "ent",
            "izer ization": "ize",
            "ational ation ator": "ate",
            "alism aliti alli": "al",
            "fulness fulli": "ful",
            "ousli ousness": "ous",
            "iveness iviti": "ive",
            "biliti bli": "ble",
            "lessli": "less",
        },
    )
    + _build_suffix_rules(f"{_IN_R1}(?<=l)", {"ogi": "og"})
    + _build_suffix_rules(f"{_IN_R1}(?<=[cdeghkmnrt])", {"li": ""})
)

_DERIVATIONAL_SUFFIX_STEP = _build_longest_suffix_step(
    _build_suffix_rules(
        _IN_R1,
        {
            "tional": "tion",
            "ational": "ate",
            "alize": "al",
            "icate iciti ical": "ic",
            "ful ness": "",
        },
    )
    + _build_suffix_rules(_IN_R2, {"ative": ""})
)

_RESIDUAL_SUFFIX_STEP = _build_longest_suffix_step(
    _build_suffix_rules(
        _IN_R2,
        {"al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize": ""},
    )
    + _build_suffix_rules(f"{_IN_R2}(?<=[st])", {"ion": ""})
)

_FINAL_LETTER_STEP = _build_longest_suffix_step(
    _build_suffix_rules(f"{_IN_R2}|(?!{_SHORT_SYLLABLE}e$){_IN_R1}", {"e": ""})
    + _build_suffix_rules(f"{_IN_R2}(?<=l)", {"l": ""})
)

_STEPS = (
    _MARK_CONSONANT_Y_STEP,
    _PLURAL_STEP,
    _VERB_SUFFIX_STEP,
    _STEM_REPAIR_STEP,
    _FINAL_Y_STEP,
    _DOUBLE_SUFFIX_STEP,
    _DERIVATIONAL_SUFFIX_STEP,
    _RESIDUAL_SUFFIX_STEP,
    _FINAL_LETTER_STEP,
    "replace(w, 'Y', 'y')",
)


def english_stem(word: Column) -> Column:
    """Return the stem of a lowercase alphanumeric word, e.g. "gardening" -> "garden"."""
    exceptions = {
        **_IRREGULAR_STEMS,
        **{stem: stem for stem in _INVARIANT_WORDS + _INVARIANT_AFTER_PLURAL_STEP},
        **{f"{stem}s": stem for stem in _INVARIANT_AFTER_PLURAL_STEP},
    }
    lookup = expr(
        f"map({', '.join(repr(text) for pair in exceptions.items() for text in pair)})"
    )
    # Each step references its input many times. Binding it in a lambda evaluates it only once.
    stemmed = array(word)
    for step in _STEPS:
        stemmed = call_function("transform", stemmed, expr(f"w -> {step}"))
    return when(length(word) <= 2, word).otherwise(coalesce(lookup[word], stemmed[0]))


def english_terms(text: Column, initials: Collection[str] | None = None) -> Column:
    """Tokenise text, remove Spark's default English stop words and stem the remaining words.

    Stemming preserves the first letter, so callers that only need stems starting with certain
    letters can pass them as ``initials``. All other words then pass through unstemmed.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    filtered_words = F.filter(words(text), lambda word: ~word.isin(stop_words))
    if initials is None:
        return transform(filtered_words, english_stem)
    return transform(
        filtered_words,
        lambda word: when(
            word.substr(1, 1).isin(*initials), english_stem(word)
        ).otherwise(word),
    )
