"""Tests that ledger totals match a full recomputation after any sequence of changes."""

from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.token_ledger import TokenLedger, build_token_counts, token_count
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.storage.files import Location

TOKEN_COUNT_SCHEMA = (
    "doc_id long, tokenizer string, source string, lang string, tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_reflect_upserts_and_deletes(spark, ledger):
    rng, current, history = Random(1), {}, []
    keys = [(doc_id, version) for doc_id in range(12) for version in ("v1", None)]
    for batch_id in range(4):
        column_values = (["a", "b", None], ["x", None], [None, 0, 5, 70])
        counts = [
            (*key, *map(rng.choice, column_values)) for key in rng.sample(keys, 12)
        ]
        deleted_ids = rng.choices(range(14), k=3)
        ledger.commit(
            batch_id,
            add_conflicting_columns(
                table(spark, [*counts, counts[0], (None, "v1")], TOKEN_COUNT_SCHEMA),
                "documents",
            ),
            table(spark, [(doc_id,) for doc_id in (*deleted_ids, None)]),
        )
        current |= {row[:2]: row for row in counts}
        current = {
            key: row for key, row in current.items() if key[0] not in deleted_ids
        }
        documents, tokens = Counter(row[1:4] for row in current.values()), Counter()
        for row in current.values():
            tokens[row[1:4]] += row[4] or 0
        history.append(
            {(*group, documents[group], tokens[group]) for group in documents}
        )
        assert set(collect_sorted_rows(ledger.totals())) == history[-1]
    assert set(collect_sorted_rows(ledger.totals(as_of=1))) == history[1]


def test_commit_is_atomic_and_idempotent(spark, ledger, monkeypatch):
    def fail(*_args):
        raise OSError("connection lost")

    batch = table(
        spark, [(1, "v1", "a", "x", 5), (1, "v1", "b", "x", 7)], TOKEN_COUNT_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Location, "move_to", fail)
        ledger.commit(5, batch)
    assert collect_sorted_rows(ledger.totals()) == []
    assert ledger.commit(5, batch) and ledger.commit(6)
    assert not ledger.commit(5, batch)
    assert collect_sorted_rows(ledger.totals()) == [("v1", "b", "x", 1, 7)]
    with pytest.raises(ValueError, match="after batch 6"):
        ledger.commit(4, batch)


def test_commits_after_compaction_do_not_read_old_entries(spark, ledger, tmp_path):
    ledger.compact()
    ledger.commit(
        1,
        table(
            spark, [(n, "v1", "a", None, 10 * n) for n in (1, 2, 3)], TOKEN_COUNT_SCHEMA
        ),
    )
    ledger.compact()
    ledger.compact()
    for file in (tmp_path / "ledger" / "batch-1" / "entries").iterdir():
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("unreadable")
    ledger.commit(
        2,
        table(spark, [(1, "v1", "b", None, 7)], TOKEN_COUNT_SCHEMA),
        table(spark, [(2,)]),
    )
    ledger.commit(3, table(spark, [(1, "v1", "b", None, 9)], TOKEN_COUNT_SCHEMA))
    assert collect_sorted_rows(ledger.totals()) == [
        ("v1", "a", None, 1, 30),
        ("v1", "b", None, 1, 9),
    ]
    assert collect_sorted_rows(ledger.totals(as_of=1)) == [("v1", "a", None, 3, 60)]


def test_token_counts_match_tokenizer_on_full_texts(spark):
    path = get_tokenizer_path(TOKENIZER)
    texts = [None, "", "It's 12 o'clock, 绿茶.", "unbelievably long " * 20_000]
    counts = build_token_counts(
        table(spark, list(enumerate(texts))), "v1", token_count(spark, "text", path)
    )
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    assert collect_sorted_rows(counts, "doc_id", "tokens") == list(
        enumerate(map(len, encodings))
    )
