"""Detect licences in texts with ordered signatures, using built-in expressions only.

A text is reduced to its lower-case words, so that punctuation, comment marks and line breaks do
not matter. Its words pick the few signatures whose keyword is among them, and only those regexes
run. The signatures are data in one constant, so the plan does not grow with their number.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once, project_once, named_struct
from eventweir.llm.expressions import (
    find_match_spans,
    prefix_scan,
    text_or_empty,
    extract_words,
)
from eventweir.llm.license_signatures import SIGNATURES, Signature

# Words are letters, digits and everything beyond ASCII. The separators are listed one by one, since
# Java looks listed characters up in one table, but tests every range in a call of its own.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The only characters beyond ASCII that have ASCII in their lower case: a dotted I and Kelvin's K.
_CAPITALS_FOLDING_TO_ASCII = ("\u0130", "\u212a")

_INDEX_TYPE = (
    "map<string, array<struct<rule: int, label: string, priority: int, base: boolean,"
    " regex: string>>>"
)


def _extract_lowercase_words(text: Column) -> Column:
    """The words in lower case. None that holds a character beyond ASCII becomes plain ASCII."""
    for capital in _CAPITALS_FOLDING_TO_ASCII:
        text = F.replace(text, F.lit(capital), F.lit("\ufffd"))
    return extract_words(F.lower(text), WORD_PATTERN)


def _add_word_boundaries(regex: str) -> str:
    """The regex between two spaces. Only one with alternatives is put in brackets.

    Java skips through a text for a regex that opens with plain text, but tries every position for
    one that opens with a bracket.
    """
    return f" (?:{regex})(?= )" if "|" in regex else f" {regex}(?= )"


def _build_keyword_index(signatures: Sequence[Signature]) -> Column:
    index = defaultdict(list)
    for rule, signature in enumerate(signatures):
        index[signature.keyword].append(
            {
                "rule": rule,
                "label": signature.label,
                "priority": signature.priority,
                "base": signature.base,
                "regex": _add_word_boundaries(signature.regex),
            }
        )
    return F.from_json(F.lit(json.dumps(index)), _INDEX_TYPE)


def _count_spaces(piece: Column) -> Column:
    return F.octet_length(piece) - F.octet_length(F.replace(piece, F.lit(" ")))


def _find_matches(tokens: Column, rules: Column) -> Column:
    """All matches of the rules, by start; the longest, strongest and earliest listed first."""

    def search(line: Column, rule: Column) -> Column:
        def described(match: Column) -> Column:
            order = F.array(match.start, -match.end, -rule.priority, rule.rule)
            facts = {name: rule[name] for name in ("label", "priority", "base", "rule")}
            return named_struct(
                order=order,
                found=named_struct(start=match.start, end=match.end, **facts),
            )

        # Each word follows one space, so counting spaces gives positions in words.
        return F.transform(
            find_match_spans(line, rule.regex, measure=_count_spaces), described
        )

    line = F.concat(F.lit(" "), F.concat_ws(" ", tokens), F.lit(" "))
    found = bind_once(
        line,
        lambda line: F.flatten(F.transform(rules, lambda rule: search(line, rule))),
    )
    return F.sort_array(found)["found"]


def _drop_nested_matches(matches: Column) -> Column:
    """Drop each match that lies within one that sorts before it."""
    return bind_once(
        prefix_scan(matches["end"], lambda furthest, end: F.greatest(furthest, end)),
        lambda reach: F.filter(
            matches, lambda m, i: (i == 0) | (m.end > F.get(reach, i - 1))
        ),
    )


def _drop_lower_priority_overlaps(matches: Column) -> Column:
    """Drop each match that overlaps one of higher priority.

    No two outermost matches start together, so rivals are at most a match's length apart.
    """

    def survivors(longest: Column) -> Column:
        def unbeaten(match: Column, i: Column) -> Column:
            def beats(place: Column) -> Column:
                rival = F.get(matches, place)
                overlaps = (rival.start < match.end) & (match.start < rival.end)
                return F.coalesce(
                    overlaps & (rival.priority > match.priority), F.lit(False)
                )

            return ~F.exists(F.sequence(i - longest, i + longest), beats)

        return F.filter(matches, unbeaten)

    return bind_once(
        F.array_max(F.transform(matches, lambda m: m.end - m.start)), survivors
    )


def _resolve_overlaps(matches: Column) -> Column:
    winners = bind_once(_drop_nested_matches(matches), _drop_lower_priority_overlaps)
    added = F.filter(winners, lambda match: ~match.base & match.label.isNotNull())
    return F.sort_array(F.concat(F.filter(matches, lambda match: match.base), added))


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Every row's `doc_id`, `n_words`, `detections`, sorted `labels` and `score`; no shuffle.

    A detection has `start` and `end` in words from 0, its signature's `label`, `priority` and
    `base`, and the signature's place in the list as `rule`. A match inside a longer one is
    suppressed, and so is one that overlaps a match of higher priority. Of equal matches the first
    listed wins. Those of base signatures always stay. `score` is the top priority out of 100.

    A null or empty text has no detections and the score 0. Texts of any length are scanned whole,
    and null or repeated ids pass through.
    """
    index = _build_keyword_index(signatures)

    def scan(tokens: Column) -> Column:
        def detect(keywords: Column) -> Column:
            rules = F.flatten(F.transform(keywords, lambda keyword: index[keyword]))
            found = bind_once(_find_matches(tokens, rules), _resolve_overlaps)
            return F.when(F.size(keywords) > 0, found).otherwise(F.array())

        detections = bind_once(F.array_intersect(tokens, F.map_keys(index)), detect)
        return named_struct(n_words=F.size(tokens).cast("long"), detections=detections)

    scanned = docs.select(
        "doc_id",
        project_once(bind_once(_extract_lowercase_words(text_or_empty()), scan)),
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("detections.label")),
            "score": F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0)),
        }
    )
