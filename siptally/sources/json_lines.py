"""Strict JSON Lines parsing.

Spark's JSON reader is too permissive for accurate counts: it ignores content after the first object
on a line, explodes a top-level array into multiple rows and coerces any value in a string field.
This module accepts a line only if it is exactly one object, and a field only if its type matches.
"""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_record(
    lines_df: DataFrame, json_col: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``record``; null unless it is a single JSON object.

    The text is wrapped in an array, followed by a sentinel object. The sentinel parses as the
    second element only if the text is a single complete value. The array and the sentinel use
    random keys so that input data cannot spoof them.
    """
    array_key, sentinel_key = (f"_{secrets.token_hex(8)}" for _ in range(2))
    sentinel_field = StructField(sentinel_key, StringType())
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, sentinel_field])
    wrapped_json = F.concat(
        F.lit(f'{{"{array_key}":['), json_col, F.lit(f',{{"{sentinel_key}":""}}]}}')
    )

    def parse_wrapped_json(element_type: DataType) -> Column:
        wrapper_schema = (
            StructType()
            .add(array_key, ArrayType(element_type))
            .add("fault", StringType())
        )
        return F.from_json(wrapped_json, wrapper_schema, _OPTIONS)

    # Spark skips fields it cannot convert, which can also mask a syntax error.
    # Reparse the few lines flagged as corrupt without type conversion to check their syntax.
    is_well_formed = F.isnull(parse_wrapped_json(StructType([sentinel_field]))["fault"])
    elements = F.col("record")[array_key]
    is_single_value = (F.size(elements) == 2) & (elements[1][sentinel_key] == "")
    record = F.when(
        is_single_value & (F.isnull("record.fault") | is_well_formed), elements[0]
    )
    # The generator blocks predicate pushdown, which would reparse the line for each filter.
    parsed_wrapper = F.inline(F.array(F.struct(parse_wrapped_json(schema))))
    return lines_df.withColumn("record", parsed_wrapper).withColumn("record", record)


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse the ``line`` column, adding ``is_object`` and a column for each field in ``schema``.

    Missing fields and type mismatches are null. All fields are null if the line is not one object.
    """
    declared_schema = StructType.fromDDL(schema)
    record = F.col("record")
    fields = {
        field.name: _enforce_type(record[field.name], field.dataType)
        for field in declared_schema
    }
    return (
        with_json_record(
            lines_df, F.col("line"), _with_variant_strings(declared_schema)
        )
        .withColumns({"is_object": record.isNotNull(), **fields})
        .drop("record")
    )


def infer_fields(lines_df: DataFrame, *json_paths: str) -> list[StructType]:
    """Infer the schema of the objects at each JSON path. Mixed-type fields become variants."""
    value_exprs = (f"try_variant_get(parsed, '{path}')" for path in json_paths)
    object_exprs = (
        f"if(startswith(schema_of_variant({v}), 'OBJECT'), {v}, NULL)"
        for v in value_exprs
    )
    parsed_df = lines_df.selectExpr("explode(array(try_parse_json(line))) AS parsed")
    variant_schemas = parsed_df.selectExpr(
        *(f"schema_of_variant_agg({expr})" for expr in object_exprs)
    ).first()
    # Also match backtick-quoted field names so that their contents are left unchanged.
    token_pattern = re.compile(r"`[^`]*`|OBJECT<|\bVOID(?=[,>])")
    replacements = {"OBJECT<": "STRUCT<", "VOID": "VARIANT"}
    ddl_schemas = (
        token_pattern.sub(lambda m: replacements.get(m[0], m[0]), schema)
        for schema in variant_schemas
    )
    return [
        StructType() if ddl == "VOID" else DataType.fromDDL(ddl) for ddl in ddl_schemas
    ]


def _with_variant_strings(data_type: DataType) -> DataType:
    """Replace string types with variants, which preserve each value's original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_strings(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type


def _enforce_type(value: Column, data_type: DataType) -> Column:
    if _with_variant_strings(data_type) == data_type:
        return value
    if isinstance(data_type, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    fields = [
        _enforce_type(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
