"""Tests that packing preserves all tokens and fills windows as well as an exhaustive search."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, generate_text, table
from tillhouse.llm import tokenizing
from tillhouse.llm.bin_slack import find_min_slack_window, plan_windows
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import TOKENIZER, packed_pieces, read_table
from tillhouse.llm.tokenizing import TextEncoder, get_tokenizer_path

# Synthetic tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "ΟΔΟΣ İstanbul é ́x a b c\x1cd \x00 😀😀 绿茶",
    "it's IT'S ' s 12,345.6 end., <|endoftext|> a<|ENDOFTEXT|>b",
    "x" * 3000,
]


def reference_token_ids(texts, name=TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces) -> list[int]:
    """Return the token count per sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    rng = Random(1)
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 700),
            "".join(rng.choices("aÉ'st.,1 \ń", k=2000)),
        ]
        sliced = pa.array(["cut off", *texts])[1:]
        assert encoder.encode(sliced).to_pylist() == reference_token_ids(texts, name)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_min_slack_window_matches_exhaustive_search(lengths):
    longest, *others = sorted(lengths, reverse=True)
    totals = (
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    )
    selected = find_min_slack_window(
        Counter(lengths), sorted(set(lengths), reverse=True), 30
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in totals if total <= 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = Random(2)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_windows(histogram, 2048, 32)
    assert len(plan) < 10 * 2048
    assert sum(placement.pieces for placement in plan) == sum(histogram.values())


@pytest.mark.parametrize("max_slack", [2, 64])
def test_documents_can_be_reconstructed_from_sequences(spark, max_slack):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(80)) for _ in range(60)),
        *["a " * 40] * 90,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs = add_conflicting_columns(table(spark, rows), "length", "ids", "rank")
    packed = pack_documents(docs, get_tokenizer_path(TOKENIZER), 1, 64, max_slack)
    pieces = packed.collect()
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed, 0, 64), "sequence_id", "ids")
    )
    assert {len(ids) for ids in sequences.values()} == {64 * 4}

    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    tokenized = zip(
        (row[0] for row in rows), reference_token_ids(row[1] for row in rows)
    )
    assert actual == Counter(
        (n, *token) for n, ids in tokenized for token in enumerate([*ids, 1])
    )
    assert all(
        64 - max_slack <= length <= 64 for length in sequence_lengths(pieces)[:-1]
    )
    assert any(piece.start % 64 for piece in pieces) == (max_slack < 64)


def test_sample_corpus_padding_is_below_two_percent(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    pieces = packed_pieces(spark, data_dir).collect()
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    ids = {
        n: np.array([*token_ids, 1], "<u4")
        for n, token_ids in zip(texts, reference_token_ids(texts.values()))
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(lengths)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(table(spark, []), get_tokenizer_path(TOKENIZER), 1).collect()
        == []
    )
