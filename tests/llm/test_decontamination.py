import hashlib
import itertools
import random

import duckdb

from pointshoal.llm import queries
from pointshoal.llm.postings import PositionalIndex, words
from tests.llm import brute_force
from tests.support import assert_rows, make_df, shuffle_meter, read_table_rows


def assert_decontamination_report(spark, corpus):
    expected = []
    for doc in read_table_rows(corpus, "documents"):
        n_hit, item_ids = brute_force.find_contamination(
            doc["text"], read_table_rows(corpus, "benchmark")
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(brute_force.words(doc["text"])),
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0,
            )
        )
    assert_rows(queries.benchmark_decontamination(spark, corpus), expected)


def search(spark, index, phrases, slop):
    hits_df = index.find(
        make_df(spark, enumerate(phrases), "phrase_id int, words array<string>"), slop
    )
    return hits_df.join(index.documents(), "doc").select(
        "phrase_id", "document.doc_id", "first", "last", "displacement"
    )


def test_decontamination_matches_brute_force(spark, corpus):
    assert_decontamination_report(spark, corpus)


def test_query_matches_reference_sql(spark, stored_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{stored_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(queries.BENCHMARK_DECONTAMINATION_SQL).fetchall()
    assert_rows(queries.benchmark_decontamination(spark, stored_dir), expected)


def test_decontamination_without_broadcast_joins(
    spark, odd_corpus, limits, monkeypatch
):
    limits(task_rows=50, broadcast_rows=2)
    monkeypatch.setattr("pointshoal.llm.postings.PUSHED_TERMS", 2)
    assert_decontamination_report(spark, odd_corpus)


def test_tokenizer_regex_has_no_character_ranges(spark):
    words_df = (
        spark.range(1)
        .selectExpr("string(id) AS text")
        .select(words("text").alias("words"))
    )
    plan = words_df._jdf.queryExecution().optimizedPlan().toString()
    separators = plan.partition("[^")[2].partition("]")[0]
    assert separators and "-" not in separators


def test_postings_handle_all_separators_and_edge_case_rows(spark):
    # Synthetic test data that intentionally includes control characters.
    characters = map(
        chr, [*range(0x180), 0x2028, 0x212A, 0x3000, 0xFFFF, 0x1F600, 0x10FFFF]
    )
    texts = [None, "", " -_\n", " ".join(f"A{character}9" for character in characters)]
    rows = [
        *enumerate(texts),
        (None, "No id"),
        (7, "Said twice"),
        (7, "Said twice"),
        (7, "Another text"),
    ]
    index = PositionalIndex.build(make_df(spark, rows, "doc_id long, text string"))
    expected = []
    for doc_id, text in rows:
        terms = brute_force.words(text)
        expected += [
            (doc_id, len(terms), *posting) for posting in enumerate(terms)
        ] or [(doc_id, 0, None, None)]
    postings_df = index.postings.select("doc", "position", "term").join(
        index.documents(), "doc"
    )
    assert_rows(
        postings_df.select("document.doc_id", "n_words", "position", "term"), expected
    )


def test_reopened_index_finds_phrases_of_frequent_terms(spark, tmp_path):
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(30)]
    phrases = [rng.choices("abc", k=rng.randint(1, 6)) for _ in range(25)] + [
        ["a", "absent"]
    ]
    docs_df = make_df(
        spark, enumerate(map(" ".join, texts)), "doc_id long, text string"
    )
    PositionalIndex.build(docs_df, f"{tmp_path}/index", by_term=True)
    expected = [
        (phrase_id, doc_id, start, start + len(phrase) - 1, 0)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert_rows(
        search(
            spark,
            PositionalIndex.open(docs_df, f"{tmp_path}/index"),
            [*phrases, [], None],
            0,
        ),
        expected,
    )


def test_proximity_search_allows_inserted_and_swapped_words(spark):
    texts = [
        "rare b c d",
        "rare b x c d",
        "x rare c b d",
        "rare b x x c d",
        "rare b c",
        "b c d " * 5,
    ]
    index = PositionalIndex.build(
        make_df(spark, enumerate(texts), "doc_id long, text string")
    )
    assert_rows(
        search(spark, index, [texts[0].split()], 1),
        [(0, 0, 0, 3, 0), (0, 1, 0, 4, 1), (0, 2, 1, 4, 1)],
    )


def test_proximity_search_requires_distinct_positions_for_repeated_terms(spark):
    rng, slop = random.Random(0), 2
    texts = [
        [*rng.choices("abx", k=3), "rare", *rng.choices("abx", k=rng.randint(0, 5))]
        for _ in range(30)
    ]
    phrases = [[rng.choice("ab"), "rare", *rng.choices("ab", k=3)] for _ in range(8)]
    expected = []
    for (phrase_id, phrase), (doc_id, text) in itertools.product(
        enumerate(phrases), enumerate(texts)
    ):
        start = text.index("rare") - phrase.index("rare")
        candidates = itertools.product(
            *([n for n, word in enumerate(text) if word == term] for term in phrase)
        )
        alignments = (
            positions for positions in candidates if len(set(positions)) == len(phrase)
        )
        displacements = [
            max(abs(pos - n) for n, pos in enumerate(positions, start))
            for positions in alignments
        ]
        if displacements and min(displacements) <= slop:
            expected.append((phrase_id, doc_id, min(displacements)))
    index = PositionalIndex.build(
        make_df(spark, enumerate(map(" ".join, texts)), "doc_id long, text string")
    )
    assert_rows(search(spark, index, phrases, slop).drop("first", "last"), expected)


def test_digit_phrase_candidates_do_not_grow_with_benchmark_size(spark, limits):
    # Disable broadcast joins so that every candidate is counted in the shuffle metrics.
    limits(task_rows=250_000, broadcast_rows=2)
    rng = random.Random(0)
    n_words = 5_000
    n_phrases = 3_000
    text = rng.choices("0123456789", k=n_words)
    phrases = [rng.choices("0123456789", k=10) for _ in range(n_phrases)] + [
        text[70:80],
        text[900:925],
    ]
    phrases.append([*text[900:924], str(9 - int(text[924]))])
    index = PositionalIndex.build(
        make_df(spark, [(1, " ".join(text))], "doc_id long, text string")
    )
    with shuffle_meter(spark) as get_shuffle_metric:
        assert_rows(
            search(spark, index, phrases, 0),
            [(n_phrases, 1, 70, 79, 0), (n_phrases + 1, 1, 900, 924, 0)],
        )
    # Baseline: a phrase's two-digit prefix matches 1 in 100 positions, and each match would need ten term lookups.
    assert get_shuffle_metric("Records") < 10 * n_phrases * n_words / 100 / 3
