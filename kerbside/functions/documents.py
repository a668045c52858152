"""Strict JSON parsing.

``from_json`` is too permissive for ingestion: it ignores trailing content after the first value
and coerces numbers and objects to strings when a string field is expected.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, from_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from kerbside.schemas import STRING, struct_type

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of recomputing it."""
    return explode(array(value))


def _strings_to_variant(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return struct_type(
            **{field.name: _strings_to_variant(field.dataType) for field in dtype}
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_strings_to_variant(dtype.elementType))
    return VariantType() if isinstance(dtype, StringType) else dtype


def _string_type_conditions(path: str, dtype: DataType) -> Iterator[str]:
    """Yield SQL predicates checking that string fields under ``path`` hold JSON strings or null."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _string_type_conditions(f"{path}.{field.name}", field.dataType)
    elif isinstance(dtype, ArrayType):
        for condition in _string_type_conditions("item", dtype.elementType):
            yield f"({path} IS NULL OR forall({path}, item -> {condition}))"
    elif isinstance(dtype, StringType):
        yield f"({path} IS NULL OR schema_of_variant({path}) IN ('STRING', 'VOID'))"


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    json_expr: str,
    schema: StructType,
    free_text: Collection[str] = (),
) -> DataFrame:
    """Parse ``json_expr``, a string or binary SQL expression, into the column ``output_col``.

    The result is null unless the input is exactly one UTF-8 JSON object whose known fields match
    the types in ``schema``. Unknown fields are ignored and missing fields are null. Top-level
    fields listed in ``free_text`` accept any JSON value, which is cast to a string.
    """
    # Wrap the payload in an envelope between two sentinels. They contain the payload's hash, so
    # it cannot forge them to close the envelope early or inject a replacement array.
    payload = f"try_validate_utf8(string({json_expr}))"
    payload_hash = f"sha1({json_expr})"
    sentinel = f"""'{{"_seal":"', {payload_hash}, '"}}'"""
    envelope_json = f"""concat('{{"documents":[', {sentinel}, ',', {payload}, ',', {sentinel}, ']}}')"""
    element_schema = StructType(
        [*_strings_to_variant(schema), *struct_type(_seal=STRING)]
    )
    envelope_schema = struct_type(documents=ArrayType(element_schema), corrupt=STRING)
    document = f"get({output_col}.documents, 1)"
    hashes = f"{output_col}.documents._seal"
    is_well_formed = (
        f"{output_col}.corrupt IS NULL AND size({hashes}) = 3 AND {document} IS NOT NULL"
        f" AND get({hashes}, 0) = {payload_hash} AND get({hashes}, 2) = get({hashes}, 0)"
    )
    strict_schema = StructType(
        [field for field in schema if field.name not in free_text]
    )
    is_valid = " AND ".join(
        [is_well_formed, *_string_type_conditions(document, strict_schema)]
    )
    fields = ", ".join(f"{document}.{field}" for field in schema.names)
    validated = expr(
        f"if({is_valid}, cast(struct({fields}) AS {schema.simpleString()}), NULL)"
    )
    parsed_df = df.withColumn(
        output_col,
        evaluate_once(from_json(expr(envelope_json), envelope_schema, _JSON_OPTIONS)),
    )
    return parsed_df.withColumn(output_col, evaluate_once(validated))
