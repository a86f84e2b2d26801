"""Typed accessors for JSON with an unknown schema.

Documents are stored as VARIANT. Unlike `from_json`, this distinguishes a missing key (SQL null) from a
JSON null, and the number 5 from the string "5". Type mismatches return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.numbers import DECIMAL_TEXT, finite

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def _type_name(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def get_field(document: Column, path: str) -> Column:
    """Return the value at a dotted path, or SQL null if a key is missing or a parent is not an object."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def is_present(value: Column) -> Column:
    """Check whether the value is neither missing nor a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def first_present(document: Column, *names: str) -> Column:
    """Return the first of the named VARIANT fields in a struct that is neither missing nor a JSON null."""
    return F.coalesce(
        *[F.when(~F.is_variant_null(document[name]), document[name]) for name in names]
    )


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return _type_name(value) == "STRING"


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast the value to double if it is a JSON number within the double range."""
    return F.when(
        _type_name(value).isin(*_NUMBER_TYPES), finite(value.try_cast("double"))
    )


def as_numeric(value: Column) -> Column:
    """Cast the value to double if it is a JSON number or a decimal string."""
    is_numeric = _type_name(value).isin(*_NUMBER_TYPES) | value.try_cast(
        "string"
    ).rlike(DECIMAL_TEXT)
    return F.when(is_numeric, finite(value.try_cast("double")))


def as_whole(value: Column) -> Column:
    """Cast the value to bigint if it is an integer-valued JSON number or decimal string."""
    from_digits = F.regexp_extract(
        value.try_cast("string"), r"\A(-?\d+)(?:\.0+)?\z", 1
    ).try_cast("bigint")
    from_scientific = F.when(as_number(value) % 1 == 0, value.try_cast("bigint"))
    return F.coalesce(from_digits, from_scientific)


def as_list(value: Column) -> Column:
    """Cast the value to `array<variant>` if it is a JSON array."""
    return value.try_cast("array<variant>")
