"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "th er an ing st wh ea ou ly ed sh ble nd or".split(),
    "south": "ci ón ue ña do rr as ez ja ll mi ta co os".split(),
    "east": "ка ро ни ст во ть ли пр ен ов де ма зо бу".split(),
}


def words(rng: Random, num_words: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "north") -> str:
    """Generate random text with about ten words per sentence and a few sentences per line."""
    sampled_words = words(rng, num_words, lang)
    sentences = [
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, num_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    if not rows:
        return spark.createDataFrame([], schema).coalesce(1)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names need quoting or may collide with an operator's internal columns."""
    return rows.withColumns({name: lit("mine") for name in ("row", "a.b c", *names)})
