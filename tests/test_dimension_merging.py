"""Check that dimension upserts shuffle whole rows but merge each column independently."""

import random

from tests.compare import collect_sorted_rows
from tests.metrics import executed_plans
from tillhouse.warehouse import Warehouse

RECORD_SCHEMA = (
    "seq bigint, sink_table string, sink_pk string, payload map<string,string>"
)


def test_upsert_merges_each_column_without_exploding_rows(spark, tmp_path):
    # Synthetic changes with varying columns and nulls, delivered out of order with some duplicates.
    rng, records, expected = random.Random(0), [], {}
    for seq in range(200):
        columns = rng.sample("abcde", rng.randrange(4))
        row = {"id": str(rng.randrange(30))} | {
            c: rng.choice([None, str(seq)]) for c in columns
        }
        records.append((seq, "users", "id", row))
        attrs, seqs, _ = expected.get(row["id"], ({}, {}, None))
        expected[row["id"]] = (attrs | row, seqs | dict.fromkeys(row, seq), seq)
    records += [(200, "users", "id", {"a": "no key"}), (201, "users", "id", None)]
    rng.shuffle(records)
    store = Warehouse(spark, str(tmp_path)).dimensions
    with executed_plans(spark) as plans:
        for batch in (records[:120], records[80:]):
            store.upsert(spark.createDataFrame(batch, RECORD_SCHEMA))
    actual = collect_sorted_rows(
        store.rows.read(), "pk", "attrs", "attr_seqs", "last_seq"
    )
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )
    attr_keys = collect_sorted_rows(store.rows.read().selectExpr("map_keys(attrs)"))
    assert all(columns == sorted(columns) for (columns,) in attr_keys)
    assert plans and not any("explode(" in plan for plan in plans)
