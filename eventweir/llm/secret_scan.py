"""Detect credentials in text, using corpus frequency to separate leaks from examples.

A tutorial key appears under many owners, whereas a leaked key is confined to its own. Each
candidate is therefore hashed, and distinct repositories and owners are counted per hash across the
corpus. Only built-in expressions are used, and plaintext candidates are never stored or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import (
    bind_once,
    prepare_skew_join,
    alias_columns,
    named_struct,
)
from eventweir.functions.hashing import sha256_digest
from eventweir.llm.expressions import find_match_spans, prefix_scan, text_or_empty
from eventweir.sources.scratch import written


@dataclass(frozen=True)
class Detector:
    """A regex rule that extracts `group` as a candidate if it has at least `min_length` characters.

    By default the span covers the captured value. With `whole_match` it covers the full match, such
    as a key-value pair; the pattern must then not use lookarounds that extend beyond the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Matches from these detectors are always reported, regardless of corpus frequency.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Matches from these detectors are reported only if they look live and are not widely copied.
OWNED_DETECTORS = (
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_|hf_)"
        r"[\w-]{20,}",
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer +([\w.~+/-]{16,}=*)", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "private_key", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,}+)(?=-----END)", group=1
    ),
    Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])"
        r"(?=(?:[A-Za-z_+/-]*+\d++){3})[\w+/-]++={0,2}",
    ),
)

DETECTORS = BASE_DETECTORS + OWNED_DETECTORS

# Keywords that identify a value as a placeholder.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxx"
)
MIN_DISTINCT_CHARACTERS = 5

MASK = "[SECRET]"


@dataclass(frozen=True)
class Ownership:
    """Owner and repository column names, and the thresholds for classifying a value as an example.

    A repository is identified by its owner and name. Null counts as a distinct value in either.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


DEFAULT_OWNERSHIP = Ownership()


def _row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids by their text hash."""
    return named_struct(doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")).alias(
        "row_key"
    )


def _is_plausible_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & ~value.rlike(r"\A[a-z_.-]+\z|\A[$<{%]")
    )


def _find_spans(text: Column, detector: Detector) -> Column:
    """Return the detector's spans as `(start, end, value)`. Each value is a suffix of its span."""
    if not detector.whole_match:
        return find_match_spans(text, F.lit(detector.pattern), detector.group)

    def with_value(match: Column) -> Column:
        value = F.regexp_extract(match.value, detector.pattern, detector.group)
        return named_struct(start=match.start, end=match.end, value=value)

    return F.transform(find_match_spans(text, F.lit(detector.pattern)), with_value)


def _find_candidates(text: Column, detector_index: int, detector: Detector) -> Column:
    def build_candidate(match: Column) -> Column:
        return named_struct(
            start=match.start,
            order=detector_index,
            end=match.end,
            kind=detector.kind,
            secret_hash=sha256_digest(match.value),
            looks_live=_is_plausible_secret(match.value),
            value_start=match.end - F.length(match.value),
        )

    matches = _find_spans(text, detector)
    valid_matches = F.filter(
        matches, lambda match: F.length(match.value) >= detector.min_length
    )
    return F.transform(valid_matches, build_candidate)


def find_secrets(
    docs: DataFrame, ownership: Ownership = DEFAULT_OWNERSHIP
) -> DataFrame:
    """Return one row per candidate, with its span, owner and repository counts, and verdict.

    `start` and `end` are zero-based code point offsets, end exclusive. An assignment's span starts
    at its key, and `value_start` is the offset of the secret itself. `verdict` is `example` for a
    widely copied value, and otherwise `live` or `placeholder` based on content heuristics.
    `reported` is true for live candidates and for all base detector matches.
    """
    candidate_array = F.concat(
        *(_find_candidates(text_or_empty(), *entry) for entry in enumerate(DETECTORS))
    )
    ownership_cols = alias_columns(
        owner=F.col(ownership.owner), repository=F.col(ownership.repository)
    )
    # An inner generator would make Catalyst scan each text again to filter out empty arrays.
    exploded = docs.select(_row_key(), *ownership_cols, F.inline_outer(candidate_array))
    candidates = written(exploded.filter(F.col("kind").isNotNull()))

    counts_by_hash = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(*alias_columns(n_repositories=F.sum("count"), n_owners=F.count("*")))
    )
    is_widely_copied = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = F.when(is_widely_copied, "example").when(F.col("looks_live"), "live")
    return (
        candidates.join(prepare_skew_join(counts_by_hash), "secret_hash")
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .withColumn("base", F.col("order") < len(BASE_DETECTORS))
        .withColumn("reported", F.col("base") | (F.col("verdict") == "live"))
        .select("row_key.doc_id", "*")
    )


def _spans_by_row(findings: DataFrame) -> DataFrame:
    span = F.struct("start", "order", "end", "kind", "base", "verdict")
    spans = F.sort_array(F.collect_set(span)).alias("spans")
    return findings.filter("reported").groupBy("row_key").agg(spans)


def scan_secrets(
    docs: DataFrame, ownership: Ownership = DEFAULT_OWNERSHIP
) -> DataFrame:
    """Return each row's `doc_id` and reported `spans`, sorted by start and then detector order.

    Null or empty text has no spans. Text is never truncated. Rows with null or duplicate ids each
    get their own spans, and duplicate rows do not inflate the owner or repository counts.
    """
    spans = prepare_skew_join(_spans_by_row(find_secrets(docs, ownership)))
    joined = docs.select("doc_id", _row_key()).join(spans, "row_key", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single mask."""

    def apply_mask(chars: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            positions = F.when(start < end, F.sequence(start, end - 1))
            return F.concat_ws(
                "", F.transform(positions, lambda pos: F.get(chars, pos))
            )

        def get_preceding_text(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span.start > prev_end), slice_text(prev_end, span.start)
            )

        return F.concat_ws(
            mask,
            F.transform(spans, get_preceding_text),
            slice_text(F.array_max(running_max_ends), F.size(chars)),
        )

    # Use a character array: `substring` scans from the start, which is quadratic with many spans.
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    running_max_ends = prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))
    return bind_once(
        chars,
        lambda chars: bind_once(running_max_ends, lambda ends: apply_mask(chars, ends)),
    )


def redact_secrets(
    docs: DataFrame, ownership: Ownership = DEFAULT_OWNERSHIP, mask: str = MASK
) -> DataFrame:
    """Mask the secrets that `scan_secrets` reports in `text`, preserving all rows and columns.

    Only the value of an assignment is masked. Text without spans is unchanged, and null stays null.
    If the `n_chars` column exists, it is recomputed for redacted rows.
    """
    findings = find_secrets(docs, ownership).withColumn("start", F.col("value_start"))
    spans = written(_spans_by_row(findings))
    joined = docs.select(_row_key(), F.struct("*").alias("row")).join(
        spans, "row_key", "left"
    )
    masked = F.when(
        F.col("spans").isNotNull(), _mask_spans(F.col("row.text"), F.col("spans"), mask)
    )
    updates = {"text": F.col("masked"), "n_chars": F.length("masked")}

    def build_output_column(name: str) -> Column:
        original = F.col("row")[name]
        return (
            F.coalesce(updates[name], original) if name in updates else original
        ).alias(name)

    return joined.select("row", masked.alias("masked")).select(
        *map(build_output_column, docs.columns)
    )
