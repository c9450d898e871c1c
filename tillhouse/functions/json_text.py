"""Strict JSON parsing.

On its own, ``from_json`` ignores trailing text, coerces objects and booleans to strings, rejects
quoted numbers and discards a whole array if one element is invalid. Spark's variant type
distinguishes these cases but takes twice as long. ``parse_json_object`` therefore uses
``from_json`` as a fast path and falls back to variant parsing for the few irregular records.

The expressions have a branch for every schema field. They are built as SQL strings, which need one
JVM call where the equivalent Column expressions would need thousands.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'irregular')"""

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches the start of a numeric field value that parsers would reformat, such as 2.10, 1e3 or -0.
_LOSSY_NUMBER_PREFIX = r":\s*+(?=-0|-?\d++[.eE])"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(column: str, schema: StructType) -> Column:
    """Parse exactly one standard JSON object into a struct. Return null for any other input.

    Numbers may be quoted or unquoted, and keep their original formatting in string fields.
    Missing fields and fields of the wrong type are null.
    """
    item_schema = StructType([*schema, StructField("seal", LongType())]).simpleString()
    wrapper_schema = f"items array<{item_schema}>, irregular string"
    payload = "get(parsed.items, 1)"
    fields = ", ".join(f"{payload}.{name} AS {name}" for name in schema.names)
    result_sql = f"""
        CASE WHEN parsed.irregular IS NULL
              AND {_has_valid_sentinels("quoted", "get(parsed.items, {}).seal")}
              AND ({_has_ambiguous_string(payload, schema)}) IS NOT TRUE
             THEN if({payload} IS NULL, NULL, struct({fields}))
             ELSE {_read_variant("quoted", schema)} END"""
    parse_sql = f"from_json({_wrap_with_sentinels('quoted')}, '{wrapper_schema}', {_STRICT_OPTIONS})"
    return expr(
        _let(
            "quoted",
            _quote_lossy_numbers(column),
            _let("parsed", parse_sql, result_sql),
        )
    )


def parse_document(column: str) -> Column:
    """Parse exactly one standard JSON value into a variant. Return null for any other input."""
    return expr(_parse_variant_sql(column))


def text_at(column: str, path: str) -> Column:
    """Extract a variant's string or number at a JSON path as a string; null for other types."""
    string_expr = f"try_variant_get({column}, '{path}', 'string')"
    return expr(_cast_to_type(string_expr, StringType(), column, f"'{path}'"))


def _quote_lossy_numbers(json_expr: str) -> str:
    """Quote numeric field values that parsing would reformat. Malformed JSON stays malformed.

    Each match resumes where the last one ended and skips string literals, leaving them unchanged.
    """
    prefix_pattern = (
        rf'\G(?:[^":]++|{_STRING}|(?!{_LOSSY_NUMBER_PREFIX}):)*+{_LOSSY_NUMBER_PREFIX}'
    )
    quoted = (
        f"""regexp_replace({json_expr}, r'({prefix_pattern})({_NUMBER})', '$1"$2"')"""
    )
    return f"if({json_expr} RLIKE r'{_LOSSY_NUMBER_PREFIX}', {quoted}, {json_expr})"


def _wrap_with_sentinels(json_expr: str) -> str:
    """Wrap the input in a JSON array, between two sentinels containing its hash.

    Parsers stop after the first value. Inside the array, trailing content either causes a syntax
    error or displaces a sentinel. Forging one would require the input to contain its own hash.
    """
    sentinel = f"""'{{"seal":', xxhash64({json_expr}), '}}'"""
    return f"""concat('{{"items":[', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""


def _has_valid_sentinels(json_expr: str, sentinel_template: str) -> str:
    """Check both sentinels, given a SQL template with ``{}`` in place of the array index."""
    return " AND ".join(
        f"{sentinel_template.format(index)} = xxhash64({json_expr})" for index in (0, 2)
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_variant_sql(json_expr: str) -> str:
    is_valid = _has_valid_sentinels(
        json_expr, "try_variant_get(sealed, '$.items[{}].seal', 'bigint')"
    )
    payload = f"if({is_valid}, try_variant_get(sealed, '$.items[1]'), NULL)"
    return _let("sealed", f"try_parse_json({_wrap_with_sentinels(json_expr)})", payload)


def _has_ambiguous_string(value: str, data_type: DataType) -> str:
    """Check whether any string in a value may be a coerced object, array or boolean."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _has_ambiguous_string(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, element -> {_has_ambiguous_string('element', data_type.elementType)})"
    if isinstance(data_type, StringType):
        return (
            f"{value} LIKE '{{%' OR {value} LIKE '[%' OR {value} IN ('true', 'false')"
        )
    return "false"


def _read_variant(json_expr: str, schema: StructType) -> str:
    string_struct = f"try_variant_get(document, '$', '{_with_string_leaves(schema).simpleString()}')"
    typed_struct = _cast_to_type("texts", schema, "document", "'$'")
    return _let(
        "document",
        _parse_variant_sql(json_expr),
        _let("texts", string_struct, typed_struct),
    )


def _cast_to_type(value: str, data_type: DataType, document: str, path: str) -> str:
    """Cast a value with string leaves, read from ``path`` in ``document``, to ``data_type``."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            _cast_to_type(
                f"{value}.`{f.name}`", f.dataType, document, f"{path} || '.{f.name}'"
            )
            + f" AS `{f.name}`"
            for f in data_type
        )
        return f"if({value} IS NULL, NULL, struct({fields}))"
    if isinstance(data_type, ArrayType):
        element = _cast_to_type(
            "element", data_type.elementType, document, f"{path} || '[' || i || ']'"
        )
        return f"transform({value}, (element, i) -> {element})"
    if isinstance(data_type, StringType):
        variant_type = f"schema_of_variant(try_variant_get({document}, {path}))"
        return f"if({variant_type} RLIKE '^(OBJECT|ARRAY|BOOLEAN)', NULL, {value})"
    return rf"if({value} RLIKE r'^-?\d+\z', try_cast({value} AS {data_type.simpleString()}), NULL)"


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()
