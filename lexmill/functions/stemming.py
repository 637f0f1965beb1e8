"""Suffix-stripping stemmers as column expressions.

They evaluate about a dozen regular expressions per word, so apply them to a vocabulary and join the stems
back, as ``operators.conflation`` does.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column, bind, typed_literal

# Steps 2, 3 and 4 of "An algorithm for suffix stripping" (Porter, 1980), in the paper's order.
_PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_PORTER_STEP_4 = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"

# During stemming, a y that acts as a consonant is marked as Y.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_CONTAINS_VOWEL = f"^{_CONSONANT}*+{_VOWEL}.*"
_MEASURE_ABOVE_0 = _VOWEL + _CONSONANT
_MEASURE_ABOVE_1 = f"{_MEASURE_ABOVE_0}.*{_MEASURE_ABOVE_0}"
_ONE_SHORT_SYLLABLE = f"{_CONSONANT}+{_VOWEL}[^aeiouywxY]"

# Vowels and suffixes of the classic Snowball stemmer for Swedish.
_SWEDISH_VOWELS = "aeiouyäåö"
_SWEDISH_VALID_S_ENDINGS = "bcdfghjklmnoprtvy"
_SWEDISH_STEP_1_SUFFIXES = (
    "a|arna|erna|heterna|orna|ad|e|ade|ande|arne|are|aste|en|anden|aren|heten|ern|ar|er|heter|or|"
    "as|arnas|ernas|ornas|es|ades|andes|ens|arens|hetens|erns|at|andet|het|ast"
)
_SWEDISH_CONSONANT_PAIRS = "dd|gd|nn|dt|gt|kt|tt"
_SWEDISH_STEP_3_SUFFIXES = "lig|ig|els|(?<=lös|full)t"


def porter_stem(token: ColumnOrName) -> Column:
    """Apply the original Porter (1980) stemmer to tokens of three or more letters a-z. Other tokens are unchanged."""
    token = as_column(token)
    steps = (
        lambda word: F.regexp_replace(word, "(?:(?<=ss|i)es|(?<!s)s)$", ""),
        _strip_verb_suffix,
        lambda word: F.regexp_replace(word, f"({_CONTAINS_VOWEL})[yY]$", "$1i"),
        _replace_suffix("|".join(_PORTER_STEP_2), _MEASURE_ABOVE_0, _PORTER_STEP_2),
        _replace_suffix("|".join(_PORTER_STEP_3), _MEASURE_ABOVE_0, _PORTER_STEP_3),
        _replace_suffix(_PORTER_STEP_4, _MEASURE_ABOVE_1),
        _replace_suffix("e", f"^(?!{_ONE_SHORT_SYLLABLE}$).*{_MEASURE_ABOVE_0}"),
        _replace_suffix("(?<=l)l", _MEASURE_ABOVE_1),
    )
    stem = reduce(bind, steps, F.regexp_replace(token, f"(^|{_VOWEL})y", "$1Y"))
    return F.when(token.rlike(r"\A[a-z]{3,}\z"), F.translate(stem, "Y", "y")).otherwise(
        token
    )


def _replace_suffix(
    suffixes: str, stem_condition: str, replacements: Mapping[str, str] | None = None
) -> Callable[[Column], Column]:
    """Build a step that replaces or removes the longest matching suffix if the stem matches ``stem_condition``."""

    def step(word: Column) -> Column:
        stem = F.regexp_replace(word, f"(?:{suffixes})$", "")
        result = stem
        if replacements:
            suffix = F.regexp_extract(word, f"(?:{suffixes})$", 0)
            result = F.concat_ws(
                "",
                stem,
                F.try_element_at(
                    typed_literal(replacements, "map<string,string>"), suffix
                ),
            )
        return F.when(stem.rlike(stem_condition), result).otherwise(word)

    return step


def _strip_verb_suffix(word: Column) -> Column:
    def fix_ending(stem: Column) -> Column:
        undoubled = F.regexp_replace(stem, r"([^aeiouylsz])\1$", "$1")
        needs_final_e = stem.rlike(f"(?:at|bl|iz|^{_ONE_SHORT_SYLLABLE})$")
        return F.when(needs_final_e, F.concat(stem, F.lit("e"))).otherwise(undoubled)

    return (
        F.when(
            word.endswith("eed"),
            F.regexp_replace(word, f"({_MEASURE_ABOVE_0}.*ee)d$", "$1"),
        )
        .when(
            word.rlike(f"{_CONTAINS_VOWEL}(?:ed|ing)$"),
            bind(F.regexp_replace(word, "(?:ed|ing)$", ""), fix_ending),
        )
        .otherwise(word)
    )


def swedish_stem(word: ColumnOrName) -> Column:
    """Return the classic Snowball stem of a lowercase Swedish word."""
    # Suffixes only match in region R1: after the first consonant that follows a vowel, and after the third letter.
    vowel = f"[{_SWEDISH_VOWELS}]"
    consonant = f"[^{_SWEDISH_VOWELS}]"
    protected_prefix = F.regexp_extract(
        word, f"^(?:{vowel}{consonant}.|{consonant}*{vowel}+{consonant}|.*)", 0
    )

    def strip_suffixes(prefix: Column) -> Column:
        r1 = F.substr(word, F.length(prefix) + 1)
        has_valid_s_ending = as_column(word).rlike(f"[{_SWEDISH_VALID_S_ENDINGS}]s$")
        with_s_rule, without_s_rule = (
            F.regexp_replace(r1, f"(?:{_SWEDISH_STEP_1_SUFFIXES}{s_rule})$", "")
            for s_rule in ("|s", "")
        )
        r1 = F.when(has_valid_s_ending, with_s_rule).otherwise(without_s_rule)
        r1 = F.regexp_replace(r1, f".$(?<={_SWEDISH_CONSONANT_PAIRS})", "")
        return F.concat(
            prefix, F.regexp_replace(r1, f"(?:{_SWEDISH_STEP_3_SUFFIXES})$", "")
        )

    return bind(protected_prefix, strip_suffixes)
