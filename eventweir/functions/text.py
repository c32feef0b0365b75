"""String validation helpers. Only U+0020 counts as a space; tabs and non-breaking spaces do not."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Return null for null input."""
    return F.trim(text) != ""


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase the label."""
    return F.lower(F.trim(label))


def is_full_match(text: Column | str, regex: str) -> Column:
    """Check that the regex matches the whole text, including a final newline that `$` ignores."""
    return F.rlike(text, F.lit(rf"\A(?:{regex})\z"))


def is_uuid(text: Column | str) -> Column:
    """Check whether the text is a UUID in 8-4-4-4-12 hexadecimal format (case-insensitive)."""
    return is_full_match(text, r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}")
