"""Text statistics (counts and ratios) computed with built-in expressions and no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once, named_struct
from eventweir.llm.expressions import WORD_PATTERN, extract_words

# Size of the word n-grams used to detect repetition.
WINDOW_WORDS = 3
SHORT_WORD_CHARS = 3

CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_punctuation": r"[.,;:!?]",
}


def _find_adjacent_duplicates(sorted_array: Column, key) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def keep_duplicates(items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(items, i - 1))) | (
                key(item) == key(F.get(items, i + 1))
            )

        return F.filter(items, is_duplicate)

    return bind_once(sorted_array, keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice.

    Sorting packed keys (n-gram hash in the high bits, start index in the low bits) rules out most
    n-grams cheaply. The remaining candidates are then sorted by their text, so that a hash
    collision cannot change the count.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return named_struct(window=F.concat_ws(" ", *get_ngram(start)), start=start)

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = _find_adjacent_duplicates(
        F.sort_array(packed_keys), lambda key: F.shiftright(key, 31)
    )
    duplicates = _find_adjacent_duplicates(
        F.sort_array(F.transform(candidates, resolve_ngram)), lambda ngram: ngram.window
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram.start, ngram.start + (WINDOW_WORDS - 1)),
    )
    n_repeated = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(tokens) > WINDOW_WORDS, n_repeated).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text. All counts are 0 if the text has no words.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words covered by a repeated trigram,
    including its first occurrence.
    """

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_short_words": F.size(
                F.filter(tokens, lambda w: F.length(w) <= SHORT_WORD_CHARS)
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in CHARACTER_CLASSES.items()
            },
        }
        return named_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: compute_counts(tokens, lines)
        ),
    )


# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
}
# These ratios vary with text length, so they are only meaningful alongside it.
_LENGTH_DEPENDENT_RATIOS = {"distinct_word_share": ("n_distinct_words", "n_words")}
MEASURES = (*RATIOS, *_LENGTH_DEPENDENT_RATIOS, "n_words")


def measure(statistics: Column, name: str) -> Column:
    """Return the named ratio or count as a double, treating 0/0 as 0."""
    ratios = RATIOS | _LENGTH_DEPENDENT_RATIOS
    if name not in ratios:
        return statistics[name].cast("double")
    numerator, denominator = ratios[name]
    return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))
