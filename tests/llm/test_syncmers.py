import pytest

from pointshoal.llm.syncmers import align_passages, anchors, compare_texts
from tests.llm import brute_force
from tests.llm.corpora import prose
from tests.support import assert_rows, make_df


def compare_text_pairs(spark, pairs):
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return sorted(compare_texts(pairs_df, "a", ["b"]).collect())


@pytest.mark.parametrize(("k", "s"), [(5, 2), (3, 1), (9, 4)])
def test_anchors_match_closed_syncmers(spark, k, s):
    texts = [prose(n, n) for n in (*range(15), 2_000)] + ["la " * 30]
    for text, text_anchors in (
        make_df(spark, zip(texts), "text string")
        .select("text", anchors("text", k, s))
        .collect()
    ):
        words, positions = text.split(), [anchor >> 32 for anchor in text_anchors]
        assert positions == (
            list(brute_force.closed_syncmers(words, k, s)) or list(range(len(words)))
        )
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(positions, positions[1:])
        )


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(seed, 400) for seed in "abc")
    pairs = [(a, a.upper()), (f"{a} {b}", f"{b} {a}"), (f"{a} {b}", f"{a} {c}"), (a, b)]
    uppercased, reordered, half_overlap, disjoint = compare_text_pairs(spark, pairs)
    assert uppercased.a_fingerprint == uppercased.b_fingerprint and (
        uppercased.near_b,
        disjoint.near_b,
    ) == (1, 0)
    assert 0.95 < reordered.near_b < 1 and 0.28 < half_overlap.near_b < 0.38


def test_handles_null_short_unspaced_and_very_long_texts(spark):
    ideographs = "".join(chr(0x4E00 + n * 37 % 2000) for n in range(200))
    long_text = prose(0, 200_000)
    pairs = [
        (None, " "),
        ("", "word"),
        ("a b c", "a b d"),
        (ideographs, ideographs[:100]),
        (long_text, long_text + " end"),
    ]
    both_blank, one_blank, short, unspaced, extended = compare_text_pairs(spark, pairs)
    assert (both_blank.a_fingerprint, both_blank.near_b, one_blank.near_b) == ("", 1, 0)
    assert (
        0 < short.near_b < 1 and 0.4 < unspaced.near_b < 0.6 and extended.near_b > 0.999
    )


def test_comparison_matches_brute_force_and_text_without_syncmers_does_not_match_long_text(
    spark,
):
    long_text = prose(0, 80)
    pairs = [
        (" ".join(long_text.split()[:size]), other)
        for size in (0, 3, 5, 6, 40)
        for other in (long_text, prose(0, 4))
    ]
    rows = compare_text_pairs(spark, pairs)
    expected = [
        (*map(brute_force.fingerprint, pair), brute_force.likeness(*pair))
        for pair in pairs
    ]
    assert_rows(
        [(row.a_fingerprint, row.b_fingerprint, row.near_b) for row in rows], expected
    )
    assert rows[2].near_b == 0 < rows[3].near_b


def test_aligns_shared_passage_regardless_of_surrounding_text(spark):
    passage = prose("passage", 60)
    pair = (1, f"{prose(1, 100)} {passage} {prose(2, 50)}", f"{prose(3, 7)} {passage}")
    pairs_df = make_df(spark, [pair, (2, None, "x")], "id int, a string, b string")
    (alignment,) = align_passages(
        pairs_df.withColumns({"a": anchors("a"), "b": anchors("b")}), ["id"], "a", "b"
    ).collect()
    assert (
        (alignment.id, alignment.shift) == (1, -93)
        and 100 <= alignment.first <= 102
        and 153 <= alignment.last <= 155
    )
