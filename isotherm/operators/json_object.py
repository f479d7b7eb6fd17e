"""Parse typed fields from text that is expected to contain exactly one JSON object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from isotherm.functions.parsing import finite
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.schemas import STRING, build_schema

_PARSER_OPTIONS = {"columnNameOfCorruptRecord": "flaw", "allowSingleQuotes": "false"}

# The name is random so that input text cannot spoof the end sentinel.
_END_SENTINEL = f"_end_{uuid.uuid4().hex}"


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    schema: StructType,
    first_elements: bool = False,
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the struct column ``name``, more strictly than Spark.

    The struct is null if the text is truncated, is not an object or has trailing content. A field
    of the wrong type becomes null without affecting the other fields; numbers and strings are
    never coerced to each other. With ``first_elements``, an array field is replaced by its first
    element and the other elements are not converted.
    """
    objects = F.col("_envelope.objects")
    corrupt_record = F.col("_envelope.flaw")

    def extract_field(field: StructField) -> Column:
        value = F.get(objects, 0)[field.name]
        data_type = field.dataType
        if first_elements and isinstance(data_type, ArrayType):
            value = F.try_variant_get(value, "$[0]", "variant")
            data_type = data_type.elementType
        return _cast_to_declared_type(value, data_type).alias(field.name)

    # Spark flags duplicate keys inside a field's value as corrupt, even though the JSON is valid.
    is_valid = corrupt_record.isNull() | F.json_object_keys(text).isNotNull()
    is_single_object = (
        is_valid
        & F.get(objects, 0).isNotNull()
        & F.get(objects, 1)[_END_SENTINEL].isNotNull()
    )
    fields = F.when(is_single_object, F.struct(*map(extract_field, schema)))
    parsed_df = df.withColumn("_envelope", _parse_with_envelope(text, schema))
    return with_columns_evaluated_once(parsed_df, {name: fields}).drop("_envelope")


def _parse_with_envelope(text: Column, schema: StructType) -> Column:
    """Parse ``text`` inside a JSON array, followed by a sentinel, to detect trailing content.

    Spark ignores anything after the first complete value. The sentinel is the second array
    element only if the text is exactly one value.
    """
    variant_schema = build_schema(
        **dict.fromkeys([*schema.names, _END_SENTINEL], VariantType())
    )
    wrapped = F.concat(
        F.lit('{"objects":['), text, F.lit(f',{{"{_END_SENTINEL}":0}}]}}')
    )
    return F.from_json(
        wrapped,
        build_schema(objects=ArrayType(variant_schema), flaw=STRING),
        _PARSER_OPTIONS,
    )


def _cast_to_declared_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements,
            lambda element: _cast_to_declared_type(element, data_type.elementType),
        )
    actual_type = F.schema_of_variant(value)
    if isinstance(data_type, StringType):
        return F.when(actual_type == "STRING", value.cast("string"))
    number = F.when(~actual_type.isin("STRING", "BOOLEAN"), value.try_cast("double"))
    if isinstance(data_type, IntegralType):
        return F.when(
            (actual_type == "BIGINT") | (number % 1 == 0), value.try_cast(data_type)
        )
    return finite(number)
