"""Statistics of a text that tell prose from junk, as one expression of built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starlot.llm.common.columns import let
from starlot.llm.common.words import WHITESPACE_TOKEN_PATTERN

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

_POSITION_BITS = 32


def text_statistics(text: Column) -> Column:
    """A struct of bigint counts over the whole of a text, which must not be null.

    - `n_words`, their code points `word_chars`, and `n_doubled_words` that equal the word before.
    - `n_symbols`, `n_capitals` (A-Z), `n_digits` and `n_exclamations`.
    - `n_lines` that hold a word, and `n_dup_lines`, those of them that equal an earlier line.
    - `n_repeat_words`: words inside any run of `REPEAT_WINDOW` words that occurs twice or more.
    """

    def counts(words: Column, lines: Column) -> Column:
        doubled = F.filter(words, lambda word, place: word == get(words, place - 1))
        named = {
            "n_words": size(words),
            "n_doubled_words": size(doubled),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    all_words = regexp_extract_all(text, lit(WHITESPACE_TOKEN_PATTERN), 0)
    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: counts(words, lines))
    )


def rule_features(statistics: Column) -> dict[str, Column]:
    """What a rule may test, by name. A share of nothing is zero."""

    def ratio(part: str, whole: str) -> Column:
        return statistics[part] / greatest(statistics[whole], lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows by hash to find suspects, then sort only those by their words."""

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def hashed(start: Column) -> Column:
        return shiftleft(F.hash(window(start)).cast("bigint"), _POSITION_BITS) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", window(start)).alias("words"), start.alias("start")
        )

    all_starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    suspects = _entries_with_duplicate_keys(
        transform(all_starts, hashed), lambda entry: shiftright(entry, _POSITION_BITS)
    )
    repeated = _entries_with_duplicate_keys(
        transform(suspects, spelled), lambda entry: entry["words"]
    )
    covered = let(sort_array(repeated["start"]), _count_covered_words)
    return when(size(words) > REPEAT_WINDOW, covered).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another entry has too. Entries must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, place: (key(entry) == key(get(ordered, place - 1)))
            | (key(entry) == key(get(ordered, place + 1))),
        )

    return let(sort_array(entries), beside_an_equal)


def _count_covered_words(starts: Column) -> Column:
    newly_covered = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(newly_covered, lit(0), lambda total, words: total + words)
