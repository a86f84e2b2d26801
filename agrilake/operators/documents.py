"""Parse JSON string columns that may be malformed or have inconsistent schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions import json_values
from agrilake.functions.structs import build_struct
from agrilake.operators.reuse import with_columns_once

_JSON_WHITE_SPACE = " \t\r\n"
_ALIAS_READERS = {
    "bigint": json_values.as_whole,
    "double": json_values.as_numeric,
    "string": json_values.as_string,
}


def with_json_fields(
    df: DataFrame, json_text: Column, paths: Mapping[str, str]
) -> DataFrame:
    """Add a `document` struct with one VARIANT field per entry in `paths`, which maps names to dotted JSON paths.

    The struct is null unless the text is exactly one well-formed JSON object. Spark's parser ignores trailing
    content after the first value, so the text is wrapped in an array with a sentinel appended. It is valid
    only if the sentinel is parsed as the second element.
    """
    sentinel = F.xxhash64(json_text)
    starts_with_brace = F.btrim(json_text, F.lit(_JSON_WHITE_SPACE)).startswith("{")
    json_array = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    parsed = df.withColumn("_pair", F.when(starts_with_brace, json_array))
    is_valid = F.try_variant_get("_pair", "$[1]", "bigint") == sentinel
    values = {
        name: F.try_variant_get("_pair", f"$[0].{path}", "variant")
        for name, path in paths.items()
    }
    return with_columns_once(
        parsed, document=F.when(is_valid, build_struct(**values))
    ).drop("_pair")


def fill_from_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], source_col: str = "extra"
) -> DataFrame:
    """Fill null columns from alias keys of the JSON object in `source_col`, then drop that column.

    Uses the first alias with a non-null value, yielding null if that value does not fit the column's type.
    Adds a `used_alias` flag for rows where any value was filled. Rows with nothing to fill are not parsed.
    """
    dtypes = dict(df.dtypes)
    has_nulls = reduce(or_, [F.col(name).isNull() for name in aliases])
    paths = {key: key for keys in aliases.values() for key in keys}
    parsed = with_json_fields(df, F.when(has_nulls, F.col(source_col)), paths)

    raw_cols = {
        f"_given_{name}": F.when(
            F.col(name).isNull(), json_values.first_present(F.col("document"), *keys)
        )
        for name, keys in aliases.items()
    }
    typed_cols = {
        f"_typed_{name}": _ALIAS_READERS[dtypes[name]](F.col(f"_given_{name}"))
        for name in aliases
    }
    resolved = with_columns_once(parsed.withColumns(raw_cols), **typed_cols)

    filled_cols = {name: F.coalesce(name, f"_typed_{name}") for name in aliases}
    used_alias = reduce(or_, [F.col(name).isNotNull() for name in typed_cols])
    return resolved.withColumns({**filled_cols, "used_alias": used_alias}).drop(
        source_col, "document", *raw_cols, *typed_cols
    )
