import random

import duckdb
import pyarrow.parquet as pq
import pytest

from pointshoal.llm import queries
from pointshoal.llm.line_dedup import dedup_batch, dedup_lines
from pointshoal.llm.sorted_runs import SortedRuns
from tests.llm import brute_force
from tests.support import assert_rows, make_df, read_table_rows

SCHEMA = "doc_id long, text string"


def test_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    assert_rows(
        queries.line_dedup(spark, corpus), conn.sql(queries.LINE_DEDUP_SQL).fetchall()
    )


@pytest.mark.parametrize("batches", [1, 6])
def test_dedup_is_independent_of_batch_count_and_broadcast_joins(
    spark, odd_corpus, limits, batches
):
    limits(task_rows=10, broadcast_rows=1)
    docs = sorted(
        read_table_rows(odd_corpus, "documents"),
        key=lambda doc: brute_force.id_order(doc["doc_id"]),
    )
    deduped_df = dedup_lines(
        spark.read.parquet(f"{odd_corpus}/documents.parquet"), batches=batches
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        zip((doc["doc_id"] for doc in docs), brute_force.dedup_lines(docs)),
    )


def test_batches_are_deduplicated_against_compacted_runs_and_can_be_replayed(
    spark, tmp_path
):
    rng = random.Random(0)
    state_dir = tmp_path / "it's a folder"
    texts = (
        "\n".join(f"line number {rng.randrange(150)}" for _ in range(4))
        for _ in range(70)
    )
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    expected = list(enumerate(brute_force.dedup_lines(docs)))
    for batch_id in (*range(7), 1):
        batch_slice = slice(10 * batch_id, 10 * batch_id + 10)
        store = SortedRuns(spark, str(state_dir), buckets=3 + batch_id)
        deduped_df = dedup_batch(
            make_df(spark, [tuple(doc.values()) for doc in docs[batch_slice]], SCHEMA),
            store,
            batch_id,
        )
        assert_rows(deduped_df.select("doc_id", "text"), expected[batch_slice])

    assert [(run.level, run.buckets) for run in store.runs()] == [
        (2, 3),
        (1, 3),
        (0, 3),
    ]
    superseded = {
        path.rpartition("/")[2]
        for batch_id in range(7)
        for path in store.superseded(batch_id)
    }
    assert {path.name for path in (state_dir / "runs").iterdir()} - superseded == {
        run.name for run in store.runs()
    }
    files = [
        file
        for run in store.runs()
        for file in (state_dir / "runs" / run.name).glob("*.parquet")
    ]
    hashes_per_file = [pq.read_table(file)["hash"].to_pylist() for file in files]
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    assert sum(map(len, hashes_per_file)) == len(
        {line for doc in docs for line in doc["text"].split("\n")}
    )


def test_sort_merge_join_does_not_shuffle_stored_runs(spark, tmp_path):
    store = SortedRuns(spark, str(tmp_path))
    entries_df = make_df(spark, [(b"a", 1), (b"b", 2)], "hash binary, owner long")
    store.add(5, entries_df.filter("owner = 1"))
    unseen_df = store.unseen(entries_df)
    assert [row.owner for row in unseen_df.collect()] == [2]
    final_plan = (
        unseen_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "SortMergeJoin" in final_plan and "Bucketed: true" in final_plan
    assert final_plan.count("Exchange hashpartitioning") == 1
    with pytest.raises(ValueError, match="higher id"):
        store.add(4, entries_df)
