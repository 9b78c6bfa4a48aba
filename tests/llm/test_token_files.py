import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pointshoal.llm import queries
from pointshoal.llm.simple8b import (
    SELECTOR_BITS,
    SELECTOR_COUNTS,
    decode_blocks,
    encode_blocks,
)
from pointshoal.llm.token_files import (
    TokenFile,
    read_documents,
    read_sequences,
    read_token_files,
    read_token_index,
    write_file,
    write_token_files,
)
from pointshoal.llm.tokens import default_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, prose
from tests.support import assert_rows, make_df, read_table_rows

NO_ESCAPES = 2**32 - 1
token_id_strategy = st.integers(0, 32).flatmap(
    lambda bits: st.sampled_from([max(0, 2**bits - 2), 2**bits - 1])
)
id_runs_strategy = st.lists(
    st.tuples(token_id_strategy, st.sampled_from([1, 1, 1, 2, 7, 31, 121, 250])),
    max_size=12,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def pack_words_sequentially(ids, escape_from):
    values = [0 if token_id >= escape_from else token_id + 1 for token_id in ids]
    values += [token_id - escape_from for token_id in ids if token_id >= escape_from]
    while values:
        for selector, (count, bits) in enumerate(zip(SELECTOR_COUNTS, SELECTOR_BITS)):
            chunk = values[:count]
            if len(chunk) == count and all(
                value < 1 << bits if bits else value == 1 for value in chunk
            ):
                yield selector << 60 | sum(
                    value << slot * bits for slot, value in enumerate(chunk) if bits
                )
                values = values[count:]
                break


def serialize_to_bytes(documents, block_ids=16):
    sink = pa.BufferOutputStream()
    write_file(sink, documents, block_ids, escape_from=1000)
    return sink.getvalue().to_pybytes()


@settings(max_examples=300, deadline=None)
@given(
    id_runs_strategy,
    st.sampled_from([1, 5, 300, 2048]),
    st.sampled_from([0, 255, 32_767, NO_ESCAPES]),
)
def test_simple8b_matches_reference_encoder_and_round_trips(
    runs, block_ids, escape_from
):
    ids = [token_id for token_id, count in runs for _ in range(count)]
    blocks = [ids[start : start + block_ids] for start in range(0, len(ids), block_ids)]
    expected = [list(pack_words_sequentially(block, escape_from)) for block in blocks]
    words, offsets = encode_blocks(np.array(ids, np.uint32), block_ids, escape_from)
    assert [
        words[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == expected
    assert (
        decode_blocks(
            words, offsets, np.array(list(map(len, blocks)), int), escape_from
        ).tolist()
        == ids
    )


def test_escaping_rare_large_ids_improves_compression():
    ids = np.random.default_rng(0).integers(200, size=10_000, dtype=np.uint32)
    ids[::20] = 200_000
    assert len(encode_blocks(ids, 2048, 255)[0]) < 0.95 * len(
        encode_blocks(ids, 2048, NO_ESCAPES)[0]
    )


def test_reads_arbitrary_token_ranges(monkeypatch):
    monkeypatch.setattr("pointshoal.llm.token_files.CHUNK_IDS", 40)
    ids = np.random.default_rng(0).zipf(1.2, 480).astype(np.uint32)
    documents = list(zip([None, 0, -1, 2**63 - 1, 5], np.split(ids, [1, 48, 48, 300])))
    file = TokenFile(pa.BufferReader(serialize_to_bytes(documents)))
    assert [(doc_id, tokens.tolist()) for doc_id, tokens in file.documents()] == [
        (doc_id, tokens.tolist()) for doc_id, tokens in documents
    ]
    for start, stop in itertools.combinations_with_replacement(
        [0, 1, 15, 16, 17, 200, 479, 480], 2
    ):
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file.ids(0, 481)


def test_detects_file_corruption():
    # The file is corrupted on purpose for this test.
    data = serialize_to_bytes([(1, np.arange(500, dtype=np.uint32))])
    for corrupted in (bytes([data[0] ^ 4]) + data[1:], data[:-3], b""):
        with pytest.raises(ValueError):
            list(TokenFile(pa.BufferReader(corrupted)).documents())


def test_token_ids_round_trip_in_doc_id_order(spark, corpus, tokenizer):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append((doc["doc_id"], len(ids), zlib.crc32(ids)))
    rows = sorted(
        queries.token_files_round_trip(spark, corpus).collect(),
        key=lambda row: row.start,
    )
    assert_rows([(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected)
    assert [row.doc_id for row in rows] == sorted(
        (row.doc_id for row in rows), key=brute_force.id_order
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_reads_only_files_selected_from_index(spark, tokenizer, tmp_path):
    rows = [(n, prose(n, n % 30)) for n in range(200)] + [(7, "the same row")] * 200
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "start", "origin", "text_hash"], lit("mine")
    )
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        extra_columns
    )
    write_token_files(docs_df, str(tmp_path), end_id=50256, file_ids=500, block_ids=64)
    index_df = read_token_index(spark, str(tmp_path))
    assert {(row.file, row.n_bytes) for row in index_df.collect()} == {
        (path.name, path.stat().st_size) for path in (tmp_path / "files").iterdir()
    }
    (tmp_path / "files" / "of_a_lost_task.s8b").write_bytes(b"unfinished")
    all_rows = read_token_files(index_df, str(tmp_path)).collect()
    assert_rows(
        [
            (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()))
            for row in all_rows
        ],
        rows,
    )
    selected_rows = read_token_files(
        index_df.filter("150 BETWEEN first_doc_id AND last_doc_id"), str(tmp_path)
    ).collect()
    assert (
        150 in (row.doc_id for row in selected_rows)
        and len(selected_rows) < 40
        and all(row in all_rows for row in selected_rows)
    )


def test_document_lookup_skips_unrelated_blocks():
    # The first document is corrupted on purpose for this test.
    ids = np.arange(64, dtype=np.uint32)
    data = serialize_to_bytes([(-5, ids), (0, ids[:3]), (0, ids[:4]), (None, ids[:2])])
    file = TokenFile(pa.BufferReader(bytes([data[0] ^ 4]) + data[1:]))
    matches = {
        doc_id: [(start, tokens.tolist()) for start, tokens in file.find(doc_id)]
        for doc_id in (0, None, 9)
    }
    assert matches == {
        0: [(64, [0, 1, 2]), (67, [0, 1, 2, 3])],
        None: [(71, [0, 1])],
        9: [],
    }
    with pytest.raises(ValueError, match="damaged"):
        list(file.find(-5))


@pytest.mark.parametrize("copies", [0, 40])
def test_read_documents_matches_filtered_full_scan(spark, tmp_path, copies):
    doc_ids = [*range(0, 4 * copies, 2), *[7, None, 2**63 - 1] * copies]
    docs_df = make_df(
        spark,
        [(doc_id, prose(n, n % 12)) for n, doc_id in enumerate(doc_ids)],
        "doc_id long, text string",
    )
    all_rows = read_token_files(
        write_token_files(docs_df, str(tmp_path), file_ids=60), str(tmp_path)
    ).collect()
    requested_ids = [None, -1, 0, 7, 7, 9, 30, 158, 2**63 - 2, 2**63 - 1]
    requested_df = make_df(
        spark,
        [(doc_id, "mine") for doc_id in requested_ids],
        "doc_id long, start string",
    )
    assert_rows(
        read_documents(requested_df, str(tmp_path)),
        [row for row in all_rows if row.doc_id in requested_ids],
    )
    assert read_documents(requested_df.limit(0), str(tmp_path)).isEmpty()


@pytest.mark.parametrize("n_docs", [0, 60])
def test_sequences_span_document_and_file_boundaries(
    spark, tokenizer, tmp_path, monkeypatch, n_docs
):
    monkeypatch.setattr("pointshoal.llm.token_files.CHUNK_IDS", 40)
    texts = [prose(n, n * n % 47) if n % 9 else None for n in range(n_docs)]
    docs_df = make_df(spark, enumerate(texts), "doc_id long, text string")
    write_token_files(docs_df, str(tmp_path), file_ids=50, block_ids=16)
    ids = [
        token_id
        for text in texts
        for token_id in (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
    ]
    for length in (1, 17, 400, 10**6):
        sequences = [
            np.array(ids[start : start + length], "<u4")
            for start in range(0, len(ids), length)
        ]
        expected = [
            (n, len(sequence), sequence.tobytes())
            for n, sequence in enumerate(sequences)
        ]
        assert_rows(read_sequences(spark, str(tmp_path), length), expected)
