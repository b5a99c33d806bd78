"""Strict parsing of the flat JSON objects that the order broker sends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    when,
)

_FLAT_OBJECT_SCHEMA = "map<string, string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, schema: str
) -> DataFrame:
    # from_json ignores trailing text; wrapping the input in a two-element array makes it a parse error.
    wrapped = from_json(
        concat(lit("["), input_col, lit(",null]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    # explode blocks predicate pushdown, so the JSON is parsed once no matter how often the column is referenced.
    parsed_df = df.withColumn(output_col, explode(array(wrapped)))
    return parsed_df.withColumn(
        output_col, when(size(output_col) == 2, get(output_col, 0))
    )


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into a string map column; null unless it is exactly one complete JSON object."""
    return _with_parsed_json(df, input_col, output_col, _FLAT_OBJECT_SCHEMA)


def with_json_objects(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into an array of string maps; null unless it is a complete JSON array of objects."""
    parsed_df = _with_parsed_json(
        df, input_col, output_col, f"array<{_FLAT_OBJECT_SCHEMA}>"
    )
    return parsed_df.withColumn(
        output_col, when(forall(output_col, isnotnull), col(output_col))
    )
