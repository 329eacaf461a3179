"""Strict parsing of JSON and CSV records against a declared schema.

Spark's readers are lenient: they coerce numbers to strings, accept timestamps without a time zone, ignore content
after a JSON object and cannot distinguish a missing field from a null. These functions add the validation needed for
ingestion, and tag each invalid record with the first applicable rejection reason instead of raising.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import any_of, is_longer_than, is_true
from wattshed.functions.numbers import is_finite, parse_integer, parse_number
from wattshed.functions.times import parse_iso_timestamp
from wattshed.sources.definitions import TableDefinition

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_OF_RECORD_MARKER = "_end_of_record"
# Matches one CSV field: quoted (with inner quotes doubled), unquoted or empty.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"


@dataclass(frozen=True)
class Field:
    """Maps a source field to its target column, data type and constraints."""

    column: str
    data_type: str
    source: str
    required: bool = False
    max_length: int | None = None
    default: object = None


def get_table_fields(
    table: TableDefinition,
    source_names: dict[str, str] | None = None,
    without: Sequence[str] = (),
) -> list[Field]:
    """Build fields from a table's schema and constraints. ``source_names`` maps columns to source field names."""
    return [
        Field(
            column=column.name,
            data_type=column.dataType.simpleString(),
            source=(source_names or {}).get(column.name, column.name),
            required=column.name in table.required,
            max_length=table.max_lengths.get(column.name),
            default=table.defaults.get(column.name),
        )
        for column in table.schema
        if column.name not in without
    ]


def parse_json(df: DataFrame, json_col: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the JSON object in ``json_col`` into one column per field, plus ``reason`` (null for a valid record).

    Rejection reasons, by precedence: ``not_object``, ``bad_time``, ``missing_field``, ``wrong_type``, ``too_long``.
    Undeclared fields are ignored. Defaults apply to missing fields, never to explicit nulls.
    """
    # Variants preserve each value's JSON type. The end marker is parsed only if the object has no trailing content.
    schema = ", ".join(
        f"`{name}`: variant"
        for name in [*(field.source for field in fields), END_OF_RECORD_MARKER]
    )
    wrapped_json = F.concat(
        F.lit("["), F.col(json_col), F.lit(f',{{"{END_OF_RECORD_MARKER}":true}}]')
    )
    parsed_df = add_column_with_pushdown_barrier(
        df,
        "_parsed",
        F.from_json(wrapped_json, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS),
    )
    record = F.get("_parsed", 0)
    end_marker = F.get("_parsed", 1)
    is_object = is_true(
        (F.size("_parsed") == 2)
        & record.isNotNull()
        & end_marker[END_OF_RECORD_MARKER].isNotNull()
    )

    def extract_value(field: Field) -> Column:
        raw_value = record[field.source]
        return F.when(raw_value.isNull(), F.lit(field.default)).otherwise(
            cast_variant(raw_value, field.data_type)
        )

    def has_source_value(field: Field) -> Column:
        return record[field.source].isNotNull() & ~F.is_variant_null(
            record[field.source]
        )

    def is_parsed_null(field: Field) -> Column:
        return F.col(field.column).isNull()

    reason = (
        F.when(~is_object, "not_object")
        .when(
            any_of(
                is_parsed_null(f)
                for f in fields
                if f.required and f.data_type == "timestamp"
            ),
            "bad_time",
        )
        .when(
            any_of(~has_source_value(f) for f in fields if f.required), "missing_field"
        )
        .when(
            any_of(has_source_value(f) & is_parsed_null(f) for f in fields),
            "wrong_type",
        )
        .when(_too_long(fields), "too_long")
    )
    typed_df = parsed_df.withColumns(
        {field.column: extract_value(field) for field in fields}
    )
    return typed_df.withColumn("reason", reason).drop("_parsed")


def parse_csv(df: DataFrame, csv_col: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the CSV line in ``csv_col`` into one column per field, plus ``reason`` (null for a valid line).

    Every field must be non-empty. Rejection reasons, by precedence: ``malformed`` (an unclosed quote or the wrong
    number of fields), ``missing_field``, ``bad_time``, ``wrong_type``, ``too_long``.
    """
    schema = ", ".join(f"`{field.source}` string" for field in fields)
    is_well_formed = F.col(csv_col).rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    parsed_df = add_column_with_pushdown_barrier(
        df,
        "_parsed",
        F.when(is_well_formed, F.from_csv(csv_col, schema, {"escape": '"'})),
    )
    record = F.col("_parsed")
    reason = (
        F.when(record.isNull(), "malformed")
        .when(any_of(~is_true(record[f.source] != "") for f in fields), "missing_field")
        .when(
            any_of(
                F.col(f.column).isNull() for f in fields if f.data_type == "timestamp"
            ),
            "bad_time",
        )
        .when(any_of(F.col(f.column).isNull() for f in fields), "wrong_type")
        .when(_too_long(fields), "too_long")
    )
    typed_df = parsed_df.withColumns(
        {f.column: _cast_csv_field(record[f.source], f.data_type) for f in fields}
    )
    return typed_df.withColumn("reason", reason).drop("_parsed")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record of any width into unquoted fields, with null for empty ones. Return null if malformed."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    terminated_record = F.concat(record, F.lit(","))
    fields = F.regexp_extract_all(
        terminated_record, F.lit(rf"\G({CSV_FIELD_PATTERN}),")
    )
    return F.when(
        terminated_record.rlike(rf"\A(?:{CSV_FIELD_PATTERN},)++\z"),
        F.transform(fields, unquote_field),
    )


def add_column_with_pushdown_barrier(
    df: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column through a generator to block predicate pushdown, which would re-evaluate ``expr`` in filters."""
    return df.withColumn(col_name, F.explode_outer(F.array(expr)))


def _too_long(fields: Sequence[Field]) -> Column:
    return any_of(
        is_longer_than(field.column, field.max_length)
        for field in fields
        if field.max_length
    )


def _cast_csv_field(text: Column, data_type: str) -> Column:
    match data_type:
        case "string":
            return text
        case "timestamp":
            return parse_iso_timestamp(text)
        case "double":
            return parse_number(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
    raise ValueError(f"CSV fields cannot be read as {data_type}")


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match."""
    json_type = F.schema_of_variant(value)
    match data_type:
        case "timestamp":
            return parse_iso_timestamp(F.try_variant_get(value, "$", "string"))
        case "string":
            type_matches = json_type == "STRING"
        case "date":
            text = F.try_variant_get(value, "$", "string")
            return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
        case "double":
            is_number = F.substring_index(json_type, "(", 1).isin(
                "DECIMAL", "BIGINT", "DOUBLE"
            )
            type_matches = is_number & is_finite(
                F.try_variant_get(value, "$", data_type)
            )
        case "array<variant>":
            type_matches = F.lit(True)
        case "int" | "bigint":
            type_matches = json_type == "BIGINT"
        case "array<string>":
            items = F.try_variant_get(value, "$", "array<variant>")
            type_matches = F.forall(
                items, lambda item: is_true(F.schema_of_variant(item) == "STRING")
            )
        case _:
            raise ValueError(f"JSON fields cannot be read as {data_type}")
    return F.when(type_matches, F.try_variant_get(value, "$", data_type))
