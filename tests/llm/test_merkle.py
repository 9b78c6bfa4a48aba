"""Tests for Merkle tree manifests. The documents and modifications defined here are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from pointshoal.llm.merkle import FIELDS, Manifest
from pointshoal.llm.queries import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import assert_rows, make_df, read_table_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, source, "en", n, f"Text é {n}")
        for n, source in enumerate(sources)
    ]


def assert_manifest(manifest, docs):
    root, doc_proofs = brute_force.manifest(docs, manifest.fanout)
    expected = [
        (doc["doc_id"], doc["source"], brute_force.leaf(doc), subroot, str(proof))
        for doc, subroot, proof in doc_proofs
    ]
    assert manifest.root == root
    assert_rows(
        [
            (*row[:4], str(list(map(tuple, row.proof))))
            for row in manifest.proofs().collect()
        ],
        expected,
    )


def test_proofs_match_brute_force(spark, corpus):
    docs_df = read_corpus_table(spark, corpus, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    assert_manifest(Manifest.build(docs_df), read_table_rows(corpus, "documents"))


def test_reopened_manifest_handles_deep_trees_with_full_and_partial_nodes(
    spark, limits, tmp_path
):
    limits(task_rows=20, broadcast_rows=2)
    sizes = {
        "hot": 82,
        None: 9,
        "": 1,
        "Z": 2,
        "a": 3,
        "é": 4,
        "￿": 10,
        "\N{GRINNING FACE}": 27,
        "b": 1,
        "c": 1,
    }
    rows = documents(sizes)
    Manifest.build(make_df(spark, rows, SCHEMA), f"{tmp_path}/manifest", fanout=3)
    manifest = Manifest.open(spark, f"{tmp_path}/manifest")
    assert_manifest(manifest, [dict(zip(FIELDS, row)) for row in rows])
    assert dict(manifest.sources().drop("subroot").collect()) == sizes


def test_detects_modified_missing_and_added_rows(spark):
    edge_case_rows = [
        (2000, "a", None, None, "one"),
        (2000, "b", None, None, "two"),
        (None, "b", None, None, None),
    ]
    original_rows = [*edge_case_rows, *documents({"a": 40, "b": 5})]
    manifest = Manifest.build(make_df(spark, original_rows, SCHEMA))
    *unchanged_rows, moved, edited, deleted = original_rows
    changed_rows = [
        (moved[0], "a", *moved[2:]),
        (*edited[:4], ""),
        (3000, "b", "en", 0, "new"),
    ]
    modified_df = make_df(spark, unchanged_rows + changed_rows, SCHEMA)
    result_df = manifest.verify(modified_df)
    rows = result_df.collect()
    failed = {row.doc_id: row for row in rows if not row.verified}
    assert len(rows) == len(original_rows) and failed.keys() == {
        moved[0],
        edited[0],
        deleted[0],
    }
    assert failed[deleted[0]].folded_root is None
    changed_leaf = brute_force.leaf(dict(zip(FIELDS, changed_rows[1])))
    assert failed[edited[0]].folded_root == brute_force.compute_merkle_root(
        changed_leaf, failed[edited[0]].proof
    )
    assert_rows(
        manifest.unrecorded(modified_df).select("doc_id", "source"),
        [row[:2] for row in changed_rows],
    )
    assert not re.search(
        "Python|Arrow|SinglePartition",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 1])
def test_manifest_update_diff_and_proof_lookup(
    spark, limits, monkeypatch, broadcast_rows
):
    limits(task_rows=20, broadcast_rows=broadcast_rows)
    monkeypatch.setattr("pointshoal.llm.merkle.PUSHED_TREES", min(broadcast_rows, 256))
    old_rows = (
        documents({"hot": 50, None: 4, "same": 9, "ends": 1})
        + [(None, "hot", None, None, None)] * 45
    )
    upserts = [
        (*old_rows[0][:4], "edited"),
        (old_rows[1][0], None, *old_rows[1][2:]),
        old_rows[2],
        *[(3000, "new", "en", 0, "")] * 2,
    ]
    deleted_ids = [old_rows[63][0], old_rows[2][0], None, 4000]
    new_rows = [
        row
        for row in old_rows
        if row[0] not in [*deleted_ids, *(upsert[0] for upsert in upserts)]
    ] + upserts

    old_manifest = Manifest.build(make_df(spark, old_rows, SCHEMA), fanout=5)
    new_manifest = old_manifest.updated(
        make_df(spark, upserts, SCHEMA), make_df(spark, zip(deleted_ids), "doc_id long")
    )
    assert (
        new_manifest.root
        == brute_force.manifest([dict(zip(FIELDS, row)) for row in new_rows], 5)[0]
    )

    count_deltas = {
        row: new_rows.count(row) - old_rows.count(row) for row in old_rows + new_rows
    }
    expected = [
        (*row[:2], brute_force.leaf(dict(zip(FIELDS, row))), n)
        for row, n in count_deltas.items()
        if n
    ]
    assert_rows(old_manifest.changes_to(new_manifest), expected)
    assert old_manifest.changes_to(old_manifest).isEmpty()

    requested_ids = [
        old_rows[7][0],
        old_rows[7][0],
        old_rows[52][0],
        old_rows[63][0],
        None,
        4000,
    ]
    expected = [
        (doc["doc_id"], subroot, str(proof))
        for doc, subroot, proof in brute_force.manifest(
            [dict(zip(FIELDS, row)) for row in old_rows], 5
        )[1]
        if doc["doc_id"] in requested_ids
    ]
    proof_rows = old_manifest.proofs(
        make_df(spark, zip(requested_ids), "doc_id int")
    ).collect()
    assert_rows(
        [
            (row.doc_id, row.subroot, str(list(map(tuple, row.proof))))
            for row in proof_rows
        ],
        expected,
    )


def test_rejects_fanout_below_two(spark):
    with pytest.raises(ValueError, match="fanout"):
        Manifest.build(make_df(spark, [], SCHEMA), fanout=1)
