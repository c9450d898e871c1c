"""Tests that tokenizer workers use little memory beyond the word cache. All texts are synthetic."""

from pathlib import Path

import pyarrow as pa

from tillhouse.llm import packing
from tillhouse.llm.batches import text_batches
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokenizing import TextEncoder, get_tokenizer_path


def test_worker_input_batch_size_is_bounded(spark, monkeypatch):
    def size_checked_batches(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from text_batches([batch], max_bytes)

    monkeypatch.setattr(packing, "text_batches", size_checked_batches)
    docs = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "rpad('a', 12000, ' ') AS text"
    )
    assert (
        packing.pack_documents(docs, get_tokenizer_path(TOKENIZER), 1).count() == 1000
    )


def test_caching_new_words_does_not_copy_existing_entries():
    encoder = TextEncoder(
        Path(get_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    encoder.encode(pa.array([" ".join(f"w{i}" for i in range(100_000))]))
    cached_arrays = (encoder._words, encoder._word_ids)
    bytes_before = pa.total_allocated_bytes()
    encoder.encode(pa.array(["w7 unheard"]))
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 10
    )
