"""Script detection and transliteration for non-Latin names."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from namesieve.functions.romanization import (
    LETTER_GROUP_RULES,
    LETTER_TRANSLITERATIONS,
    PHONETIC_RULES,
)
from namesieve.functions.text import as_column

# Unicode names of the scripts that are transliterated to Latin.
NON_LATIN_SCRIPTS = ("Cyrillic", "Greek", "Han")
NON_LATIN_LETTER_PATTERN = (
    "[" + "".join(rf"\p{{Is{script}}}" for script in NON_LATIN_SCRIPTS) + "]"
)


def detect_scripts(name: Column | str) -> Column:
    """Return the scripts used in a name, such as 'Latin' or 'Greek+Latin'."""
    name, scripts = as_column(name), (*NON_LATIN_SCRIPTS, "Latin")
    detected = [when(name.rlike(rf"\p{{Is{script}}}"), script) for script in scripts]
    return concat_ws("+", *detected)


def get_standard_transliterations(df: DataFrame, column: str) -> dict[str, str]:
    """Map each non-Latin letter in a lowercase column to its standard transliteration.

    Ideographs and rare letters fall back to Spark's bundled ICU library. The result has one entry
    per distinct letter, so its size is bounded by the Unicode character set.
    """
    letter = explode(regexp_extract_all(column, lit(NON_LATIN_LETTER_PATTERN), 0))
    letters = [letter for (letter,) in df.select(letter).distinct().collect()]
    transliterator = getattr(df.sparkSession._jvm, "com.ibm.icu.text.Transliterator")
    to_latin = transliterator.getInstance("Any-Latin; Latin-ASCII; Lower")
    transliterations = (
        to_latin.transliterate("\n".join(letters)).split("\n") if letters else []
    )
    return {
        letter: LETTER_TRANSLITERATIONS.get(
            letter, "".join(filter(str.isalpha, transliteration))
        )
        for letter, transliteration in zip(letters, transliterations, strict=True)
    }


def transliterate_letter_groups(text: Column) -> Column:
    """Lowercase the text and transliterate multi-letter groups to Latin."""
    return _apply_regex_rules(
        lower(text),
        [(f"(?U){pattern}", latin) for pattern, latin in LETTER_GROUP_RULES],
    )


def normalize_phonetically(text: Column) -> Column:
    """Normalize phonetic variants in lowercase Latin text: 'yuriy' and 'juri' become 'iuri'."""
    return _apply_regex_rules(text, PHONETIC_RULES)


def _apply_regex_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: regexp_replace(acc, *rule), rules, text)


def romanize(text: Column, transliterations: Mapping[str, str]) -> Column:
    """Lowercase the text and replace each letter that has an entry in `transliterations`."""
    table = str.maketrans(dict(transliterations))

    @arrow_udf(StringType())
    def transliterate(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and text.translate(table) for text in texts.to_pylist()], texts.type
        )

    return transliterate(lower(text))
