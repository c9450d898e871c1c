"""Compare strict JSON parsing with Python's json module on random and corrupted lines."""

import json
import re
from random import Random

from pyspark.sql.types import ArrayType, StringType, StructType

from tillhouse.functions.json_text import allow_duplicate_keys, parse_json_object

SCHEMA = "a string, n bigint, o struct<a string, n bigint>, l array<struct<a string, n bigint>>"
SCALARS = [
    "null",
    "true",
    "7",
    "-7",
    "2.5",
    '"7"',
    '" 7"',
    '""',
    '"true"',
    '"{x"',
    '"\\u00e9\\n"',
]

NUMBER_FORMAT_CASES = [
    "2.10",
    "1e3",
    "-1.0E+2",
    "7.0",
    "-0",
    '"2.10"',
    '"at:2.10"',
    '"\\":1.50"',
    '"\\\\"',
]


def random_json(rng: Random, data_type) -> str:
    """Generate JSON that usually matches `data_type`, with some unknown and duplicate keys."""
    if rng.random() < 0.1:
        return rng.choice([*SCALARS, "{}", "[]", '[{"a":1}]', '{"a":"x"}', "9" * 20])
    if rng.random() < 0.1:
        return rng.choice(NUMBER_FORMAT_CASES)
    if isinstance(data_type, StructType):
        fields = rng.choices(data_type.fields, k=rng.randrange(5))
        keys = [
            field.name if rng.random() < 0.9 else field.name.upper() for field in fields
        ]
        values = [random_json(rng, field.dataType) for field in fields]
        pairs = [f'"{key}": {value}' for key, value in zip(keys, values, strict=True)]
        return "{" + ",".join(pairs) + "}"
    if isinstance(data_type, ArrayType):
        items = [
            random_json(rng, data_type.elementType) for _ in range(rng.randrange(3))
        ]
        return "[" + ",".join(items) + "]"
    return '"text"' if isinstance(data_type, StringType) else "12"


def corrupt_line(rng: Random, line: str) -> str:
    offset = rng.randrange(len(line) + 1)
    noise = rng.choice([",", "}", "]", "]}", '"', "'", "x", " ", "{}", "\t"])
    return rng.choice(
        [line[:offset], line + noise, line[:offset] + noise + line[offset:]]
    )


def expected_value(value, data_type):
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            f.name: expected_value(value.get(f.name), f.dataType) for f in data_type
        }
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list):
            return None
        return [expected_value(item, data_type.elementType) for item in value]
    if value is None or isinstance(value, bool | dict | list):
        return None
    if isinstance(data_type, StringType):
        return str(value)
    return int(value) if re.fullmatch(r"-?\d{1,18}", str(value)) else None


def expected_record(line: str, schema: StructType):
    try:
        return expected_value(json.loads(line, parse_int=str, parse_float=str), schema)
    except ValueError:
        return None


def test_parse_json_object_matches_standard_library(spark):
    rng = Random(0)
    schema = StructType.fromDDL(SCHEMA)
    lines = [random_json(rng, schema) for _ in range(4000)]
    lines += [corrupt_line(rng, line) for line in lines]
    lines += [
        '{"a":"x"},{"seal":0}]}',
        '{"seal":"x","irregular":1}',
        '{}],"items":[{"a":"x"}',
    ]
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    results = (
        df.withColumn("record", parse_json_object("line", schema)).toArrow().to_pylist()
    )
    mismatches = [
        row for row in results if row["record"] != expected_record(row["line"], schema)
    ]
    assert mismatches == []


def test_number_format_is_preserved_at_end_of_long_line(spark):
    line = '{"x":"' + '\\":1.0' * 50_000 + '",' + '"n":1,' * 50_000 + '"a":2.10}'
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(line,)], "line string")
    (record,) = df.select(parse_json_object("line", StructType.fromDDL(SCHEMA))).first()
    assert (record.a, record.n) == ("2.10", 1)
