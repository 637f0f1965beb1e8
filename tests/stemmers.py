"""Unoptimized reference implementations of the Porter and Swedish stemmers, used to verify the regex versions."""

import re

_STEP_2_RULES = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e ousli:ous ization:ize "
    "ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble"
)
_STEP_3_RULES = "icate:ic ative alize:al iciti:ic ical:ic ful ness"
_STEP_4_RULES = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)
_SWEDISH_STEP_1_SUFFIXES = (
    "a arna erna heterna orna ad e ade ande arne are aste en anden aren heten ern ar er heter or as arnas ernas "
    "ornas es ades andes ens arens hetens erns at andet het ast s"
)
ENGLISH_SUFFIXES = re.findall(
    r"\w+",
    f"{_STEP_2_RULES} {_STEP_3_RULES} {_STEP_4_RULES} s ss sses ies eed ed ing y e l ll",
)
SWEDISH_SUFFIXES = (
    f"{_SWEDISH_STEP_1_SUFFIXES} dd gd nn dt gt kt tt lig ig els löst fullt".split()
)


def _apply_suffix_rules(
    word: str, rules: str, condition=lambda stem, suffix: True
) -> str:
    matching_rules = [
        rule.partition(":")
        for rule in rules.split()
        if word.endswith(rule.partition(":")[0])
    ]
    if not matching_rules:
        return word
    suffix, _, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    stem = word.removesuffix(suffix)
    return stem + replacement if condition(stem, suffix) else word


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def porter(word: str) -> str:
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = _apply_suffix_rules(word, "sses:ss ies:i ss:ss s")
    stem = _apply_suffix_rules(
        word,
        "eed:ee ed ing",
        lambda stem, suffix: (
            _measure(stem) if suffix == "eed" else "v" in _consonant_vowel_pattern(stem)
        ),
    )
    if stem != word and not word.endswith("eed"):
        if stem.endswith(("at", "bl", "iz")) or (
            _measure(stem) == 1 and _ends_with_cvc(stem)
        ):
            stem += "e"
        elif (
            _consonant_vowel_pattern(stem).endswith("cc")
            and stem[-1] == stem[-2]
            and stem[-1] not in "lsz"
        ):
            stem = stem[:-1]
    word = _apply_suffix_rules(
        stem, "y:i", lambda stem, _: "v" in _consonant_vowel_pattern(stem)
    )
    word = _apply_suffix_rules(word, _STEP_2_RULES, lambda stem, _: _measure(stem) > 0)
    word = _apply_suffix_rules(word, _STEP_3_RULES, lambda stem, _: _measure(stem) > 0)
    word = _apply_suffix_rules(
        word,
        _STEP_4_RULES,
        lambda stem, suffix: _measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word = _apply_suffix_rules(
        word,
        "e",
        lambda stem, _: _measure(stem) > 1
        or (_measure(stem) == 1 and not _ends_with_cvc(stem)),
    )
    return word[:-1] if _measure(word) > 1 and word.endswith("ll") else word


def swedish(word: str) -> str:
    vc_match = re.search("[aeiouyäåö][^aeiouyäåö]", word)
    r1_start = max(3, vc_match.end()) if vc_match else len(word)
    r1 = _apply_suffix_rules(
        word[r1_start:],
        _SWEDISH_STEP_1_SUFFIXES,
        lambda _, suffix: suffix != "s" or word[-2] in "bcdfghjklmnoprtvy",
    )
    return word[:r1_start] + _apply_suffix_rules(
        _apply_suffix_rules(r1, "dd:d gd:g nn:n dt:d gt:g kt:k tt:t"),
        "lig ig els löst:lös fullt:full",
    )
