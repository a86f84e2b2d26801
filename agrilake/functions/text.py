"""String helpers for defaults, name sanitisation and checksums."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = r"\N"
# Java regexes match explicitly listed characters with one table lookup, but test ranges sequentially.
_SAFE_CHARACTERS = f"{string.ascii_letters}{string.digits}._-"


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def first_non_empty(*texts: Column, default: str | None = None) -> Column:
    """Return the first string that is neither null nor empty, otherwise `default`."""
    return F.coalesce(
        *[F.when(text != "", text) for text in texts], F.lit(default).cast("string")
    )


def coalesce_text(text: Column | str, default: str = "") -> Column:
    """Replace null with `default`, preserving empty strings."""
    return F.coalesce(text, F.lit(default))


def zero_padded(number: Column, width: int) -> Column:
    """Left-pad the number with zeros to `width` without truncating longer numbers."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def safe_name(name: Column) -> Column:
    """Replace every character that is unsafe in a file name with `_`.

    Names that are already safe are detected in a single pass, which is much cheaper than a regex replacement.
    """
    is_safe = name.rlike(rf"\A[{_SAFE_CHARACTERS}]*\z")
    return F.when(is_safe, name).otherwise(
        F.regexp_replace(name, f"[^{_SAFE_CHARACTERS}]", "_")
    )


def key_part(text: Column, separator: str, index: int) -> Column:
    """Return the part of a delimited key at the zero-based `index`, or null if it is out of range."""
    return F.get(F.split(text, rf"\Q{separator}\E"), index)


def code_unit_sum(text: Column) -> Column:
    """Sum the string's UTF-16 code units."""
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("...."), 0)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, unit: acc + F.conv(unit, 16, 10).cast("bigint"),
    )


def canonical_text(*parts: Column) -> Column:
    """Build the checksum input by joining the parts with `|`, using `NULL_MARKER` for nulls."""
    return F.concat_ws(
        "|", *[coalesce_text(part.cast("string"), NULL_MARKER) for part in parts]
    )


def row_hash(*column_names: str) -> Column:
    """Compute a null-aware 64-bit hash of the columns.

    Spark's built-in hash skips nulls, so it cannot distinguish (1, null) from (null, 1).
    """
    return F.xxhash64(*column_names, *[F.col(name).isNull() for name in column_names])


def stable_id(namespace: str, *key_columns: Column) -> Column:
    """Derive a document ID from a natural key so that it is deterministic across reruns and task retries."""
    return F.md5(canonical_text(F.lit(namespace), *key_columns))
