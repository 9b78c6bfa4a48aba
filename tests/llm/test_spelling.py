"""Tests for spelling normalization. The words and misspellings in this module are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

from pointshoal.llm.queries import read_corpus_table
from pointshoal.llm.spelling import (
    group_variants,
    normalize_spelling,
    find_spelling_variants,
)
from pointshoal.llm.tries import build_prefix_paths
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import assert_rows, make_df, read_table_rows

WORD_COUNTS_SCHEMA = "word string, n long"


def make_dense_vocabulary(size):
    rng = random.Random(0)
    words = (
        "".join(rng.choices("aabé\N{GRINNING FACE}", k=rng.randint(0, 7)))
        for _ in range(size)
    )
    return {word: rng.choice([1, 2, 10, 20, 100, 1000, 10**4]) for word in words}


def test_variants_match_brute_force(spark, corpus):
    texts = (
        (doc["text"] or "").translate(brute_force.ASCII_LOWERCASE_TABLE)
        for doc in read_table_rows(corpus, "documents")
    )
    counts = Counter(
        word for text in texts for word in re.findall("[a-z\xc0-\xff]+", text)
    )
    expected = brute_force.variants(
        {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    )
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "word", "n"], lit("mine"))
    assert_rows(
        find_spelling_variants(
            read_corpus_table(spark, corpus, "documents").withColumns(extra_columns)
        ),
        expected,
    )


@pytest.mark.parametrize("block_words", [7, 10_000])
def test_prefixes_map_one_to_one_to_trie_nodes(spark, block_words):
    words = list(make_dense_vocabulary(700))
    paths = build_prefix_paths(
        make_df(spark, enumerate(words), "word_id long, word string"),
        col("word"),
        block_words,
    )
    paths = {words[word_id]: nodes for word_id, nodes in paths.collect()}
    prefix_nodes = {
        (word[:depth], node)
        for word, nodes in paths.items()
        for depth, node in enumerate(nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len(set(dict(prefix_nodes).values()))
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert all(
        len(paths[word]) > len(word) or prefix_counts[word[: len(paths[word])]] == 1
        for word in words
    )


def test_groups_dense_vocabulary_with_ties_and_chains_across_blocks(spark, limits):
    limits(task_rows=20, broadcast_rows=5)
    counts = make_dense_vocabulary(1500)
    expected = brute_force.variants(counts)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert_rows(
        group_variants(
            make_df(spark, counts.items(), WORD_COUNTS_SCHEMA), block_words=12
        ),
        expected,
    )


def test_handles_long_chains_long_words_and_invalid_or_duplicate_rows(spark):
    long_word = "ab" * 100_000
    counts = {"q" * length: 10**length for length in range(1, 12)} | {
        long_word: 50,
        long_word[1:]: 5,
        f"{long_word[:-1]}c": 6,
    }
    edge_case_rows = [
        (None, 3),
        ("qx", None),
        ("qy", 0),
        (long_word, 25),
        (long_word, 25),
    ]
    rows = [row for row in counts.items() if row[0] != long_word] + edge_case_rows
    assert_rows(
        group_variants(make_df(spark, rows, WORD_COUNTS_SCHEMA)),
        brute_force.variants(counts),
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 1])
def test_normalize_spelling_replaces_only_whole_words(spark, limits, broadcast_rows):
    limits(task_rows=5, broadcast_rows=broadcast_rows)
    roots = [
        ("clustr", "cluster"),
        ("clustr", "clutter"),
        ("cluster", "cluster"),
        ("caé", "café"),
        ("odd", None),
    ]
    expected_by_text = {
        "Clustr, CLUSTR_clustr9\n reclustr clustré caé odd": "Cluster, CLUSTER_cluster9\n reclustr clustré café odd",
        "a clustr " * 50_000: "a cluster " * 50_000,
        "a clean cluster": "a clean cluster",
        "": "",
        None: None,
    }
    rows = [
        *((n, *pair) for n, pair in enumerate(expected_by_text.items())),
        *[(None, "clustr", "cluster")] * 40,
    ]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "word", "root", "a.b"], create_map(lit(1), lit(2))
    )
    docs_df = make_df(
        spark, rows, "doc_id long, text string, wanted string"
    ).withColumns(extra_columns)
    result_df = normalize_spelling(
        docs_df, make_df(spark, roots, "word string, root string")
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in rows],
    )


def test_normalizes_corpus_using_detected_variants(spark, corpus):
    docs_df = read_corpus_table(spark, corpus, "documents")
    variants_df = find_spelling_variants(docs_df)
    roots = dict(variants_df.select("word", "root").collect())

    def tokenize(text):
        return re.split(
            "([a-z\xc0-\xff]+)",
            (text or "").translate(brute_force.ASCII_LOWERCASE_TABLE),
        )

    expected = [
        "".join(roots.get(token, token) for token in tokenize(doc["text"]))
        for doc in read_table_rows(corpus, "documents")
    ]
    assert sorted(
        "".join(tokenize(row.text))
        for row in normalize_spelling(docs_df, variants_df).collect()
    ) == sorted(expected)


def test_dominance_must_exceed_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_df(spark, [], WORD_COUNTS_SCHEMA), dominance=1)
