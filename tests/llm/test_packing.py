"""Test tokenization and best-fit packing against reference implementations, plus the packing round trip."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sirenlake.llm import tokenizing
from sirenlake.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    plan_best_fit,
)
from sirenlake.llm.queries import packed_pieces, tokenizer_path
from tests.comparison import rows, run_sql

TEXT_FRAGMENTS = [
    *"   \n\t\r\u00a0\u3000\x85\0ab1.'é🚒中",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(
    name: str = Path(tokenizer_path()).name,
) -> tuple[Tokenizer, tokenizing.TextEncoder]:
    tokenizer_json = Path(tokenizer_path()).with_name(name).read_text()
    return Tokenizer.from_str(tokenizer_json), tokenizing.TextEncoder(tokenizer_json)


def encode_text(text: str | None) -> list[int]:
    return encoders()[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 3)
    encoder = tokenizing.TextEncoder(Path(tokenizer_path()).read_text())
    for text in ("a b", "b c d e", "e f a b g", "g f"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=20,
        )
        if best_fit < 20:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)

    sequence_lengths = Counter()
    for run in plan_best_fit(Counter(lengths), 20):
        for slot in range(run.n_slots):
            sequence, position = divmod(slot, run.per_sequence)
            assert (
                sequence_lengths[run.first_sequence + sequence]
                == run.first_offset + position * run.length
            )
            sequence_lengths[run.first_sequence + sequence] += run.length
    assert sorted(20 - used for used in sequence_lengths.values()) == sorted(
        remaining_capacities
    )


def test_plan_size_is_bounded_for_large_chunk_counts():
    counts = np.random.default_rng(0).integers(10**6, 10**9, 2048).tolist()
    assert len(plan_best_fit(dict(enumerate(counts, 1)), 2048)) < 10 * 2048


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"])
def test_chunks_cover_documents_and_pack_contiguously(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = []
    for doc in run_sql(data_dir, "FROM documents ORDER BY doc_id").to_pylist():
        token_ids = np.array([*encode_text(doc["text"]), 0], "<u4")
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    chunks = rows(packed_pieces(spark, data_dir))
    sequence_lengths = Counter()
    assert [chunk[:5] for chunk in chunks] == expected
    for *_, length, _, sequence, offset in sorted(chunks, key=lambda chunk: chunk[5:]):
        assert offset == sequence_lengths[sequence] <= 2048 - length
        sequence_lengths[sequence] += length
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 2048 + 1


def test_round_trip_preserves_duplicate_and_null_id_documents(spark):
    docs = [
        (1, "one two three"),
        (1, "one two three"),
        (None, "four"),
        (2, None),
        (3, ""),
    ]
    df = spark.createDataFrame(
        [(*doc, "x") for doc in docs], "doc_id long, text string, length string"
    )
    tokens_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        pack_documents(df, tokenizer_path(), capacity=6, end_id=9)
    ).collect():
        assert sequence.length == 6
        for doc_id, token_ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u2"), sequence.offsets[1:]),
        ):
            tokens_by_doc[doc_id].append(token_ids.tolist())
    assert tokens_by_doc == {
        1: [[*encode_text("one two three"), 9]] * 2,
        None: [[*encode_text("four"), 9]],
        2: [[9]],
        3: [[9]],
    }


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_chunks_to_sequences(
            spark.createDataFrame([(1, 0, 5)], ["doc_id", "piece", "length"]),
            capacity=4,
        )
