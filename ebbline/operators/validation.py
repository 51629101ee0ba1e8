"""Validation of JSON records against a schema, and of typed rows against input form rules.

Everything here is a projection, so it needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, get, inline, struct, when

from ebbline.functions.numbers import parse_double, int_or_null
from ebbline.functions.sql_text import literal, quote

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_strict(json_column: str, field_types: Mapping[str, str]) -> Column:
    """Parse JSON into ``items``, which holds the record between two checksum sentinels if it is well-formed.

    Spark ignores trailing content after a JSON value; here that would disrupt the sentinels. Spark also keeps
    parsing after some syntax errors within a value, and then sets ``damaged``, as it does for a type mismatch.
    """
    quoted_column = quote(json_column)
    fields_ddl = ", ".join(
        f"{quote(name)}: {dtype}"
        for name, dtype in {**field_types, "_checksum": "string"}.items()
    )
    sentinel_sql = f"""'{{"_checksum":"', xxhash64({quoted_column}), '"}}'"""
    wrapped_json = expr(
        f"""concat('{{"items":[', {sentinel_sql}, ',', {quoted_column}, ',', {sentinel_sql}, ']}}')"""
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    return from_json(
        wrapped_json, f"items array<struct<{fields_ddl}>>, damaged string", options
    )


def parse_json_records(
    df: DataFrame, json_column: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Add the top-level fields of a JSON string column, and an ``is_object`` flag.

    ``is_object`` is false, and every field null, unless the string is exactly one well-formed object.
    """
    string_types = dict.fromkeys(field_types, "string")
    checksum_sql = f"string(xxhash64({quote(json_column)}))"
    checksums_match_sql = " AND ".join(
        f"get(_json.items, {index})._checksum = {checksum_sql}" for index in (0, 2)
    )
    is_well_formed = expr(
        f"_json.damaged IS NULL AND size(_json.items) = 3 AND {checksums_match_sql}"
    )
    typed_json = (
        col("_json")
        if field_types == string_types
        else _parse_json_strict(json_column, field_types)
    )
    return (
        df.withColumn("_json", _parse_json_strict(json_column, string_types))
        .withColumn("_record", when(is_well_formed, get(typed_json["items"], 1)))
        .selectExpr("*", "_record IS NOT NULL AS is_object", "_record.*")
        .drop("_json", "_record")
    )


def _nullify_non_string_fields(
    records: DataFrame, json_column: str, field_names: Sequence[str]
) -> DataFrame:
    """Set string fields to null where the original JSON value was not a string.

    Parsed as strings, ``1`` and ``"1"`` are identical. Variants distinguish them but are slow, so only records
    with a value that could be another JSON type are reparsed as variants.
    """
    delimited_sql = f"concat_ws('|', '', {', '.join(map(quote, field_names))})"
    is_ambiguous = expr(delimited_sql).rlike(r'\|([-0-9\[{"]|true|false)')
    variants = when(
        is_ambiguous,
        get(
            _parse_json_strict(json_column, dict.fromkeys(field_names, "variant"))[
                "items"
            ],
            1,
        ),
    )

    def string_or_null(field: str) -> Column:
        return expr(
            f"if(_variants IS NULL OR schema_of_variant(_variants.{field}) = 'STRING', {field}, NULL)"
        )

    string_columns = {name: string_or_null(quote(name)) for name in field_names}
    return (
        records.withColumn("_variants", variants)
        .withColumns(string_columns)
        .drop("_variants")
    )


def validate_records(
    df: DataFrame, json_column: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Replace the JSON column with ``is_valid``, ``errors`` and the parsed fields, all of which are required.

    ``field_types`` maps each field to string, int or double. String fields accept only JSON strings. Numeric
    fields also accept numeric strings, and an int must be a whole number. Invalid fields are set to null and
    listed in ``errors``. If the input is not a JSON object, ``errors`` contains only the JSON column's name.
    """
    string_fields = [name for name, dtype in field_types.items() if dtype == "string"]
    parsed_df = parse_json_records(
        df, json_column, dict.fromkeys(field_types, "string")
    )
    if string_fields:
        parsed_df = _nullify_non_string_fields(parsed_df, json_column, string_fields)
    parsed_df = parsed_df.withColumns(
        {name: parse_double(name) for name in field_types if name not in string_fields}
    )
    parsed_df = parsed_df.withColumns(
        {
            name: int_or_null(name)
            for name, dtype in field_types.items()
            if dtype == "int"
        }
    )
    is_valid_sql = " AND ".join(f"{quote(name)} IS NOT NULL" for name in field_types)
    invalid_fields_sql = ", ".join(
        f"if({quote(name)} IS NULL, {literal(name)}, NULL)" for name in field_types
    )
    errors_sql = f"""CASE WHEN {is_valid_sql} THEN array()
                      WHEN is_object THEN array_compact(array({invalid_fields_sql}))
                      ELSE array({literal(json_column)}) END"""
    result = struct(
        expr(is_valid_sql).alias("is_valid"),
        expr(errors_sql).alias("errors"),
        *map(quote, field_types),
    )
    # The generator blocks predicate pushdown. Filters pushed through a projection would reparse the JSON per field.
    return parsed_df.select(
        *map(quote, df.drop(json_column).columns), inline(array(result))
    )


def find_rule_violations(
    df: DataFrame,
    key: str,
    allowed_values: Mapping[str, Sequence[str | int]],
    non_negative_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key and invalid ``feature``; ``problem`` is missing, undeclared or negative."""
    rules = {
        **{
            name: (f"NOT IN ({', '.join(map(literal, values))})", "undeclared")
            for name, values in allowed_values.items()
        },
        **{name: ("< 0", "negative") for name in non_negative_columns},
    }
    problems = {
        name: f"CASE WHEN {quote(name)} IS NULL THEN 'missing' WHEN {quote(name)} {predicate} THEN '{problem}' END"
        for name, (predicate, problem) in rules.items()
    }
    stack_args = ", ".join(
        f"{literal(name)}, {problem_sql}" for name, problem_sql in problems.items()
    )
    return (
        df.where(f"coalesce({', '.join(problems.values())}) IS NOT NULL")
        .selectExpr(
            quote(key), f"stack({len(problems)}, {stack_args}) AS (feature, problem)"
        )
        .where("problem IS NOT NULL")
    )
