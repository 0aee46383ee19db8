"""Pure-Python reference Porter2 stemmer, with the R1 and R2 regions tracked as start offsets."""

import re

_VOWELS = "aeiouy"

# Rules in suffix:replacement form for the three steps that strip derivational suffixes.
_STEP_2 = """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate
    ation:ate ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive
    iviti:ive biliti:ble bli:ble ogi:og fulli:ful lessli:less li:"""
_STEP_3 = "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
_STEP_4 = """al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive:
    ize: ion:"""
SUFFIX_STEPS = [
    dict(rule.split(":") for rule in step.split())
    for step in (_STEP_2, _STEP_3, _STEP_4)
]
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def _find_region_start(word: str, start: int) -> int:
    positions = range(start + 1, len(word))
    return next(
        (i + 1 for i in positions if word[i - 1] in _VOWELS and word[i] not in _VOWELS),
        len(word),
    )


def _has_vowel(text: str) -> bool:
    return any(letter in _VOWELS for letter in text)


def _ends_with_short_syllable(text: str) -> bool:
    pattern = "".join("v" if letter in _VOWELS else "c" for letter in text)
    return pattern == "vc" or pattern.endswith("cvc") and text[-1] not in "wxY"


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _strip_inflection(word: str, r1: int) -> str:
    stem, suffix = _split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and _has_vowel(stem[:-1]):
        word = stem

    stem, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        return stem + "ee" if len(stem) >= r1 else word
    if not suffix or not _has_vowel(stem):
        return word
    if re.search(r"([bdfgmnprt])\1$", stem):
        return stem[:-1]
    is_short = len(stem) <= r1 and _ends_with_short_syllable(stem)
    return stem + "e" if is_short or stem.endswith(("at", "bl", "iz")) else stem


def stem_of(word: str) -> str:
    """Return the stem of a regular word."""
    if len(word) <= 2:
        return word
    word = re.sub(f"(^|[{_VOWELS}])y", r"\1Y", word)
    prefix = re.match("gener|commun|arsen", word)
    r1 = prefix.end() if prefix else _find_region_start(word, 0)
    r2 = _find_region_start(word, r1)

    word = _strip_inflection(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in _VOWELS:
        word = word[:-1] + "i"
    for replacements, region_start in zip(SUFFIX_STEPS, (r1, r1, r2)):
        stem, suffix = _split_suffix(word, replacements)
        in_region = suffix and len(stem) >= (r2 if suffix == "ative" else region_start)
        if in_region and stem[-1] in _REQUIRED_PRECEDING_LETTERS.get(suffix, stem):
            word = stem + replacements[suffix]

    last_index = len(word) - 1
    has_silent_e = word.endswith("e") and (
        last_index >= r2
        or last_index >= r1
        and not _ends_with_short_syllable(word[:-1])
    )
    if has_silent_e or word.endswith("ll") and last_index >= r2:
        word = word[:-1]
    return word.lower()
