import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pointshoal.llm import queries
from pointshoal.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from pointshoal.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from pointshoal.llm.tokens import Encoder, default_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import prose
from tests.support import assert_rows, make_df, read_table_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_path())


def assert_contiguous_packing(packed_rows, capacity):
    end_offsets = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def test_packs_every_token_exactly_once(spark, corpus, tokenizer):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        boundaries = sorted({0, *range(len(ids), 0, -2048)})
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )
    packed_rows = queries.best_fit_packing(spark, corpus).collect()
    assert_rows([row[:5] for row in packed_rows], expected)
    assert assert_contiguous_packing(packed_rows, 2048) <= len(
        best_fit_decreasing([row[3] for row in expected], 2048)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.text()
    | st.lists(
        st.sampled_from([" ", "\n", "'s", "'", "a", "é", "1", "<|endoftext|>"])
    ).map("".join)
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, text):
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_chunking_text_preserves_token_ids(tokenizer, encoder, monkeypatch):
    text = "".join(
        random.Random(0).choices(
            [" ", "  ", "\n", "'s", "'", "a", "é", "1", "<|endoftext|>"], k=20_000
        )
    )
    monkeypatch.setattr("pointshoal.llm.tokens.PART_CHARS", 3)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_handles_long_whitespace_runs_and_other_tokenizer_types(
    tokenizer, encoder
):
    text = "a" + " " * 1_100_000 + "b"
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert Encoder(path).encode("Some  Words").tolist() == expected


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randint(10, 60)
        lengths = [
            rng.randint(rng.choice([1, capacity // 5]), capacity * 3 // 5)
            for _ in range(rng.randint(0, 9))
        ]
        bins, bound = complete_bins(lengths, capacity, max_steps=10**6)
        assert sorted(sum(bins, ())) == sorted(lengths) and all(
            sum(bin_items) <= capacity for bin_items in bins
        )
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= len(bins)
            == bound
            == brute_force.min_bin_count(lengths, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
def test_step_limited_search_packs_all_pieces_no_worse_than_best_fit(max_steps):
    lengths = random.Random(1).choices(range(400, 900), k=600)
    bins, bound = complete_bins(lengths, 2048, max_steps)
    assert bound == bin_count_lower_bound(lengths, 2048) and (
        bound < len(bins) or max_steps > 1_000
    )
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048)) - (max_steps > 1_000)


def test_assembles_sequences_from_multiple_pools(spark, tokenizer):
    rows = [(n, prose(n, n % 40)) for n in range(150)] + [(7, "the same row")] * 150
    pieces_df = tokenize_into_pieces(
        make_df(spark, rows, "doc_id long, text string"), capacity=64, end_id=50256
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df.piece), capacity=64, pool_pieces=50
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert assert_contiguous_packing(packed_rows, 64) == len(sequences)
    doc_pieces = [
        sequences[row.sequence_id][row.offset :][: row.length]
        for row in sorted(packed_rows)
        if row.doc_id == 39
    ]
    assert tokenizer.decode(np.concatenate(doc_pieces).tolist()) == prose(39, 39)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, [(1, 9), (2, None), (3, 8)], "doc_id long, length long"),
            capacity=8,
        )


@pytest.mark.parametrize(
    ("lengths", "optimal"), [([1024] * 40, True), (range(400, 900), False)]
)
def test_reports_lower_bound_and_optimality_per_pool(
    spark, monkeypatch, lengths, optimal
):
    monkeypatch.setattr("pointshoal.llm.packing.BASE_STEPS", 0)
    rows = pack_pieces(
        make_df(spark, enumerate(lengths), "doc_id long, length long"),
        steps_per_piece=0,
    ).collect()
    bound = bin_count_lower_bound(lengths, 2048)
    assert {row[-3:] for row in rows} == {(0, bound, optimal)} and (
        assert_contiguous_packing(rows, 2048) == bound
    ) == optimal
