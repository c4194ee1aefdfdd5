"""Match names written in different scripts by transliterating both sides to Latin."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from namesieve.functions.keys import IDENTITY_COLUMNS, name_key
from namesieve.functions.scoring import prevent_pushdown, name_score
from namesieve.functions.scripts import (
    NON_LATIN_LETTER_PATTERN,
    normalize_phonetically,
    transliterate_letter_groups,
    romanize,
    detect_scripts,
    get_standard_transliterations,
)
from namesieve.functions.text import fold_accents
from namesieve.operators.keyed import lookup, union_all
from namesieve.operators.screening import Screener, match_columns, pair_sort_key
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.sources.storage import materialize

# A Latin word must match this many letters of a romanized word to get a full vote. Shorter matches
# may be coincidental and are heavily down-weighted.
_MIN_EVIDENCE_LETTERS = 5
_MIN_VOTES = 3

# Maps a letter or ideograph to its Latin readings.
IdeographDictionary = Mapping[str, Sequence[str]]


def read_dictionary(df: DataFrame) -> IdeographDictionary:
    """Collect the `reading` values of each `ideograph` into a dictionary.

    Only single characters are kept, so the number of keys is bounded by the size of Unicode.
    """
    single_chars = df.filter(length("ideograph") == 1).dropna(subset="reading")
    readings = sort_array(collect_set(lower("reading")))
    return dict(single_chars.groupBy("ideograph").agg(readings).collect())


def learn_transliterations(names: DataFrame) -> dict[str, str]:
    """Learn a transliteration for every non-Latin letter in the `name` column.

    Romanization systems differ: 'х' may be 'h' or 'kh'. The standard transliteration is
    overridden when the Latin words in the data support an alternative, which can be of any length.
    """
    return _build_transliterations(names)[1]


def _build_transliterations(names: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
    """Return the standard and learned transliteration mappings."""
    word = explode(regexp_extract_all(lower("name"), lit(r"\p{L}+"), 0)).alias("word")
    word_counts = materialize(names.select(word).groupBy("word").count(), "words")
    standard = get_standard_transliterations(word_counts, "word")
    return standard, standard | dict(
        _infer_transliterations(word_counts, standard).collect()
    )


def _build_transliteration_variants(
    names: DataFrame, dictionary: IdeographDictionary
) -> list[dict[str, str]]:
    """Return the standard mapping, then the learned ones, cycling through dictionary overrides."""
    standard, learned = _build_transliterations(names)
    num_variants = max([2, *map(len, dictionary.values())])
    return [
        (learned if i else standard)
        | {char: readings[i % len(readings)] for char, readings in dictionary.items()}
        for i in range(num_variants)
    ]


def _infer_transliterations(
    word_counts: DataFrame, standard: dict[str, str]
) -> DataFrame:
    """Infer transliterations by weighted majority vote.

    Masks one non-Latin letter of a word and romanizes the rest. The most frequent Latin word
    matching that pattern votes for the substring in the masked position.
    """
    word = col("word")
    position = col("place")
    width = col("width")
    letter = explode(
        array_distinct(regexp_extract_all(word, lit(NON_LATIN_LETTER_PATTERN), 0))
    )
    masked = overlay(word, lit("?"), F.position("letter", word), 1)
    patterns = word_counts.withColumn("letter", letter).withColumn(
        "gap", romanize(masked, standard)
    )
    patterns = materialize(patterns.select("letter", "gap").distinct(), "gaps")
    pattern_prefixes = patterns.select(
        substring_index("gap", "?", 1).alias("beginning")
    ).distinct()
    # Filter to matching prefixes before exploding substring widths, to keep long words cheap.
    word_prefixes = (
        word_counts.filter(word.rlike(r"\A[a-z]+\z"))
        .withColumn("place", explode(sequence(lit(1), length(word))))
        .withColumn("beginning", left(word, position - 1))
    )
    candidates = (
        lookup(word_prefixes, pattern_prefixes, ["beginning"], "left_semi")
        .withColumn("width", explode(sequence(lit(1), length(word) - position + 1)))
        .withColumn("reading", substring(word, position, width))
        .groupBy(overlay(word, lit("?"), position, width).alias("gap"))
        .agg(max_by("reading", struct("count", "reading")).alias("reading"))
    )
    weight = least((length("gap") - 1) / _MIN_EVIDENCE_LETTERS, lit(1)) ** 8
    top_reading = max_by("reading", struct("votes", "reading"))
    max_votes = F.max("votes")
    return (
        patterns.join(candidates, "gap")
        .groupBy("letter", "reading")
        .agg(F.sum(weight).alias("votes"))
        .groupBy("letter")
        .agg(
            top_reading.alias("reading"),
            max_votes.alias("most"),
            F.sum("votes").alias("all"),
        )
        .filter((col("most") >= _MIN_VOTES) & (2 * col("most") > col("all")))
        .select("letter", "reading")
    )


def _explode_latin_spellings(
    df: DataFrame, name: str, *transliterations: Mapping[str, str]
) -> DataFrame:
    """Explode each name into one row per candidate romanization, in the `latin` column.

    The standard mapping is applied with letter-group rules, and learned mappings letter by letter.
    A contiguous run of ideographs is also split into family and given name at every position.
    """
    original, (standard, *learned) = col("written"), transliterations
    splits = transform(
        sequence(lit(1), length(original)),
        lambda pos: overlay(original, lit(" "), pos, 0),
    )
    forms = when(original.rlike(r"\A\P{IsHan}*+\p{IsHan}++\P{IsHan}*+\z"), splits)
    learned_spellings = (romanize(col("form"), mapping) for mapping in learned)
    spellings = array(
        romanize(transliterate_letter_groups(col("form")), standard), *learned_spellings
    )
    return (
        df.withColumns({"written": col(name), "script": detect_scripts(name)})
        .withColumn("form", explode(forms.otherwise(array(original))))
        .withColumn("latin", explode(array_distinct(spellings)))
        .withColumn("latin", prevent_pushdown(trim(fold_accents("latin"))))
        .drop("form")
    )


def _concatenated_variants(latin_name: Column) -> Column:
    """Explode a name into variants: unchanged, concatenated, and concatenated last word first."""
    rotated = regexp_replace(latin_name, r"\A(.*\S)\s+(\S+)\s*\z", "$2$1")
    concatenated = (
        regexp_replace(form, r"\P{L}+", "") for form in (latin_name, rotated)
    )
    return explode(array_distinct(array(latin_name, *concatenated)))


def screen_across_scripts(
    records: DataFrame,
    watchlist: DataFrame,
    rules: MatchRules = STANDARD_RULES,
    dictionary: IdeographDictionary | None = None,
) -> DataFrame:
    """Return records that match a watchlist entry in a different script after romanization.

    Spellings are compared phonetically, so 'Yuriy' equals 'Juri'. `dictionary` overrides the
    transliteration of the characters it contains; each name is tried with all their first readings,
    then all their second readings, and so on. Pairs that already reach the threshold as written are
    left to standard screening. Each result includes the best-matching entry, both Latin spellings
    and the `plain_name_score`.
    """
    names = [
        records.selectExpr("full_name AS name"),
        watchlist.selectExpr("entity_name AS name"),
    ]
    transliterations = _build_transliteration_variants(
        union_all(names), dictionary or {}
    )
    phonetic_name = prevent_pushdown(normalize_phonetically(col("latin")))
    entries = (
        _explode_latin_spellings(watchlist, "entity_name", *transliterations)
        .withColumn("latin", _concatenated_variants(col("latin")))
        .withColumn("entity_name", phonetic_name)
    )
    identities = _explode_latin_spellings(
        records.select(*IDENTITY_COLUMNS), "full_name", *transliterations
    )

    plain_score = name_score(name_key("written"), name_key("pair.written"))
    plain_evidence = map(
        col, ("plain_name_score", "pair.dob_match", "pair.nationality_match")
    )
    pair = col("pair").withField("plain_name_score", col("plain_name_score"))
    # Break ties between spelling pairs alphabetically.
    sort_key = struct(
        pair_sort_key(col("pair")), "latin", col("pair.latin").alias("listed")
    )
    best_matches = (
        Screener(materialize(entries, "spelled-entries"), rules)
        .pairs(identities.withColumn("full_name", phonetic_name))
        .filter(col("script") != col("pair.script"))
        .withColumn("plain_name_score", prevent_pushdown(plain_score))
        .filter(rules.pair_score(*plain_evidence) < rules.threshold)
        .groupBy(col("written").alias("full_name"), "dob", "nationality", "script")
        .agg(
            min_by("latin", sort_key).alias("latin_name"),
            min_by(pair, sort_key).alias("match"),
        )
        .withColumn("latin_entity_name", col("match.latin"))
        .withColumn(
            "match", col("match").withField("entity_name", col("match.written"))
        )
    )
    return lookup(records, best_matches, IDENTITY_COLUMNS, "inner").select(
        *records.columns,
        "script",
        "latin_name",
        "match.entry_no",
        *match_columns(),
        col("match.script").alias("entity_script"),
        "latin_entity_name",
        "match.plain_name_score",
    )
