import re
import zlib

import pytest
from pyspark.sql.functions import array, col, expr, lit, posexplode, replace

import corpus_pipeline
from pointshoal.llm import queries
from pointshoal.llm.html_text import extract_main_text
from pointshoal.llm.language import identify_languages
from pointshoal.llm.licenses import scan_licenses
from pointshoal.llm.packing import pack_pieces
from pointshoal.llm.sharding import assign_shards
from pointshoal.llm.syncmers import compare_texts
from pointshoal.llm.warc import write_archives
from pointshoal.plans.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, prose
from tests.support import assert_rows, make_df, read_table_rows


def with_conflicting_columns(spark, corpus, table_name):
    df = queries.read_corpus_table(spark, corpus, table_name)
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        | {"tags": expr("map('a', 1)")}
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("corpus", ["stored_dir", "odd_corpus"], indirect=True)
def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs_df = with_conflicting_columns(spark, corpus, "documents")
    # Copies with different spacing share no lines, so only word-based deduplication can match them.
    respaced_texts = array(
        *(replace("text", lit(" "), lit(" " * width)) for width in (2, 3))
    )
    copies_df = (
        docs_df.filter("lang = 'en' AND n_chars > 500")
        .orderBy("doc_id")
        .limit(1)
        .select("*", posexplode(respaced_texts))
    )
    copies_df = copies_df.withColumns(
        {"doc_id": col("pos") + 10**9, "text": col("col")}
    ).drop("pos", "col")
    stage_dfs = [docs_df.union(copies_df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, line_deduped, near_deduped, decontaminated, packed = (
        sorted(
            (row.asDict() for row in df.collect()),
            key=lambda row: brute_force.id_order(row["doc_id"]),
        )
        for df in stage_dfs
    )

    assert all(any(map(str.isalpha, doc["text"])) for doc in identified)
    assert all(doc in identified for doc in raw if doc["lang"] and doc["n_chars"] > 100)
    expected_texts = [
        (doc["doc_id"], text)
        for doc, text in zip(identified, brute_force.dedup_lines(identified))
        if text == doc["text"]
        or any(len(line.strip(" \t\v\f\r")) >= 10 for line in text.split("\n"))
    ]
    assert_rows(
        stage_dfs[2].select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts],
    )
    assert {doc["doc_id"] for doc in near_deduped} == {
        canonical_id
        for *_, canonical_id in brute_force.near_duplicate_groups(line_deduped)
    }
    benchmark_rows = read_table_rows(corpus, "benchmark")
    assert_rows(
        stage_dfs[4],
        [
            doc.values()
            for doc in near_deduped
            if not brute_force.find_contamination(doc["text"], benchmark_rows)[0]
        ],
    )
    assert len(decontaminated) < len(near_deduped) < len(line_deduped) < len(identified)
    assert [row["doc_id"] for row in packed if row["piece"] == 0] == [
        doc["doc_id"] for doc in decontaminated
    ]


def test_written_sequences_match_pipeline_pieces(spark, odd_corpus, tmp_path):
    sequences = corpus_pipeline.write_corpus_stages(
        spark, odd_corpus, str(tmp_path)
    ).collect()
    pieces = [
        (doc_id, zlib.crc32(row.ids[4 * start : 4 * stop]))
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    ]
    assert_rows(
        corpus_pipeline.run(spark, odd_corpus).select("doc_id", "ids_crc32"), pieces
    )


def test_line_dedup_drops_leftover_stubs_and_keeps_unchanged_short_documents(spark):
    original = f"Title\n{prose(1, 80)}\n\n* * *\n{prose(2, 80)}"
    texts = [
        original,
        original,
        f"Other\n{prose(2, 80).upper()}",
        "Title",
        None,
        f"{original}\n{prose(3, 5)}",
    ]
    docs_df = make_df(spark, enumerate(texts), "doc_id long, text string")
    expected = [
        (0, original),
        (3, "Title"),
        (4, None),
        (5, f"Title\n\n* * *\n{prose(3, 5)}"),
    ]
    assert_rows(corpus_pipeline.remove_repeated_lines(spark, docs_df, ""), expected)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("table", "operator"),
    [
        ("documents", scan_licenses),
        ("documents", lambda df: identify_languages(df, None)),
        ("documents", lambda df: assign_shards(df, "text", 3)),
        ("documents", lambda df: compare_texts(df, "text", ["lang"])),
        ("pages", extract_main_text),
    ],
)
def test_rerun_overwrites_output_columns_and_preserves_input_columns(
    spark, odd_corpus, table, operator
):
    input_df = with_conflicting_columns(spark, odd_corpus, table)
    result_df = operator(input_df)
    rerun_df = operator(result_df)
    assert rerun_df.columns == result_df.columns
    assert_rows([row[: len(input_df.columns)] for row in rerun_df.collect()], input_df)


@pytest.mark.parametrize(
    "broadcast_rows", [1, 100_000], ids=["large plans", "small plans"]
)
@pytest.mark.parametrize(
    "operator", [lambda df: assign_shards(df, "lang", 3), pack_pieces]
)
def test_shuffles_preserve_dotted_map_and_conflicting_columns(
    spark, odd_corpus, limits, operator, broadcast_rows
):
    limits(task_rows=5, broadcast_rows=broadcast_rows)
    input_df = with_conflicting_columns(spark, odd_corpus, "documents").withColumn(
        "length", lit(700)
    )
    rerun_df = operator(operator(input_df))
    assert (
        len(set(rerun_df.columns)) == len(rerun_df.columns)
        and rerun_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    )
    assert_rows([row[: len(input_df.columns)] for row in rerun_df.collect()], input_df)


def test_write_archives_ignores_extra_columns(spark, odd_corpus, tmp_path):
    pages_df = with_conflicting_columns(spark, odd_corpus, "pages")
    assert write_archives(pages_df, str(tmp_path)).count() == pages_df.count()


@pytest.mark.parametrize(
    "query", [queries.language_id, queries.html_extraction, queries.license_scan]
)
def test_row_wise_operators_use_one_python_udf_and_no_shuffle(spark, odd_corpus, query):
    plan = get_executed_plan(query(spark, odd_corpus))
    assert (
        "Exchange" not in plan and len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
    )


def test_fingerprinting_tokenizes_each_text_once_without_udfs_or_shuffles(
    spark, odd_corpus
):
    plan = get_executed_plan(
        compare_texts(
            queries.read_corpus_table(spark, odd_corpus, "documents"), "text", ["lang"]
        )
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 2
    )
