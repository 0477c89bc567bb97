"""Strict JSON decoding on top of Spark's VARIANT type.

``from_json`` is too permissive for a dirty feed. It ignores trailing content, coerces numbers to
strings, and misparses the input after an array element of the wrong type. Here, input that is not
exactly one JSON value decodes to null, and a type mismatch nulls only the affected field.

Extracting fields from a VARIANT costs several times as much as ``from_json``, so
:func:`strict_object_pattern` identifies the records for which both are guaranteed to agree.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

OBJECT = "MAP<STRING, VARIANT>"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Match numbers short enough not to overflow their type, and strings without escapes or control characters.
_SCALAR_PATTERNS = {
    IntegerType(): r"-?(?:0|[1-9][0-9]{0,8}+)",
    LongType(): r"-?(?:0|[1-9][0-9]{0,17}+)",
    DoubleType(): r"-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?+",
    StringType(): r'"[^"\\\x00-\x1f]*+"',
}

# An element must be followed by a non-trailing comma or the end of its array or object.
_SEPARATOR = r"(?:, ?+(?![\]}])|(?=[\]}]))"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide setting."""
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")


def quote_numbers(text: Column, key: str) -> Column:
    """Quote the numeric values of ``key`` in a JSON string, so decoding preserves their exact digits."""
    return F.regexp_replace(
        text, rf'("{key}"[ \t\n\r]*+:[ \t\n\r]*+)({_NUMBER})', '$1"$2"'
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text_col: str, sql_type: str
) -> DataFrame:
    """Parse the JSON in ``text_col``, cast it to ``sql_type`` and add it as ``output_col``.

    The result is null unless the input is exactly one valid value of that type. Duplicate keys keep
    their last value, which requires calling :func:`allow_duplicate_keys` on the session first.
    """
    if df.sparkSession.conf.get(DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"decoding records needs {DUPLICATE_KEYS_SETTING}=true in the session"
        )
    # The parser stops after one value, so parse [text, hash of text] with the hash as a sentinel.
    # If the second element is the hash, the input was fully consumed and had no trailing content.
    wrapped = f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    hash_matches = f"try_variant_get(_sealed, '$[1]', 'BIGINT') = xxhash64({text_col})"
    value = f"IF({hash_matches}, try_variant_get(_sealed, '$[0]', '{sql_type}'), NULL)"
    return (
        df.withColumn("_sealed", F.expr(wrapped))
        .withColumn(output_col, F.expr(value))
        .drop("_sealed")
    )


def decode(
    variant: str, data_type: DataType, numbers_as_text: Collection[str] = ()
) -> Column:
    """Convert a VARIANT to ``data_type``, with null wherever the JSON type does not match.

    String fields listed in ``numbers_as_text`` also accept JSON numbers.
    """
    cast_expr = (
        f"try_cast({variant} AS {_with_variant_leaves(data_type).simpleString()})"
    )
    return F.expr(_convert_variant(cast_expr, data_type, numbers_as_text, depth=0))


def strict_object_pattern(schema: StructType, required: Collection[str] = ()) -> str:
    """Build a Java regex matching JSON objects that ``from_json`` is guaranteed to decode strictly.

    A matching object has each schema field exactly once, in any order, and no extra fields. Each value
    has the expected type or, unless ``required``, is null. Strings contain no escapes.
    """
    members = "|".join(
        f'"{field.name}"(?<{field.name}>): ?{_strict_value_pattern(field.dataType, field.name not in required)}'
        for field in schema
    )
    # A backreference to an empty group matches only if that group matched, so these assert every key is present.
    all_keys_present = "".join(rf"\k<{field.name}>" for field in schema)
    return rf"\A\{{(?:(?:{members}){_SEPARATOR}){{{len(schema)}}}\}}{all_keys_present}\r?\z"


def _strict_value_pattern(data_type: DataType, nullable: bool = True) -> str:
    match data_type:
        case ArrayType():
            pattern = (
                rf"\[(?:{_strict_value_pattern(data_type.elementType)}{_SEPARATOR})*+\]"
            )
        case StructType():
            members = "|".join(
                f'"{field.name}": ?{_strict_value_pattern(field.dataType)}'
                for field in data_type
            )
            pattern = rf"\{{(?:(?:{members}){_SEPARATOR})*+\}}"
        case _:
            pattern = _SCALAR_PATTERNS[data_type]
    return f"(?:{pattern}|null)" if nullable else pattern


def _with_variant_leaves(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType():
            return ArrayType(_with_variant_leaves(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _with_variant_leaves(data_type.valueType))
        case StructType():
            return StructType(
                [
                    StructField(f.name, _with_variant_leaves(f.dataType))
                    for f in data_type
                ]
            )
    return VariantType()


def _convert_variant(
    value: str, data_type: DataType, numbers_as_text: Collection[str], depth: int
) -> str:
    item = f"item{depth}"
    match data_type:
        case ArrayType():
            element = _convert_variant(
                item, data_type.elementType, numbers_as_text, depth + 1
            )
            return f"transform({value}, {item} -> {element})"
        case MapType():
            element = _convert_variant(
                item, data_type.valueType, numbers_as_text, depth + 1
            )
            return f"transform_values({value}, (key{depth}, {item}) -> {element})"
        case StructType():
            members = []
            for field in data_type:
                member = f"{value}.{field.name}"
                if field.name in numbers_as_text:
                    members.append(f"'{field.name}', {_cast_text_or_number(member)}")
                else:
                    members.append(
                        f"'{field.name}', {_convert_variant(member, field.dataType, numbers_as_text, depth)}"
                    )
            return f"IF({value} IS NULL, NULL, named_struct({', '.join(members)}))"
    return _cast_scalar(value, data_type)


def _cast_scalar(value: str, data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            type_check = "= 'BIGINT'"
        case DoubleType():
            type_check = "NOT IN ('STRING', 'BOOLEAN')"
        case StringType() | TimestampNTZType():
            type_check = "= 'STRING'"
        case _:
            raise TypeError(f"no JSON decoding for {data_type.simpleString()}")
    return f"IF(schema_of_variant({value}) {type_check}, try_cast({value} AS {data_type.simpleString()}), NULL)"


def _cast_text_or_number(value: str) -> str:
    cast_exprs = (
        _cast_scalar(value, data_type)
        for data_type in (StringType(), LongType(), DoubleType())
    )
    return f"coalesce({', '.join(f'string({cast_expr})' for cast_expr in cast_exprs)})"
