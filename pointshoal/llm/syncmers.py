"""Document fingerprints made of closed syncmers (Edgar, 2021). Only built-in functions are used.

A run of ``k`` words is a closed syncmer if, of its runs of ``s`` words, the first or the last has the least hash.
That depends on the run alone, so two texts choose the same anchors wherever they agree, and any ``2k - s - 1``
consecutive words hold at least one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pointshoal.llm.columns import bind_once, null_to_empty, temp_column_name

K_WORDS = 5
S_WORDS = 2
HASH_BITS = 32
# Thai, Lao, kana and ideographs are written without spaces, so each of these characters counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|\S"


def anchors(text: str | Column, k: int = K_WORDS, s: int = S_WORDS) -> Column:
    """A whole text's syncmers in order, each a bigint: its word position from 0 above 32 bits of its hash.

    Case and the amount of white space don't matter. In a text that is too short to have a syncmer, every word is an
    anchor, so it can be alike only to another such text, and not to a longer one that contains it. A null or blank
    text has none.
    """
    if not 1 <= s < k - 1:
        raise ValueError(f"Syncmers need 1 <= s < k - 1, not k = {k} and s = {s}.")

    def starts(words: Column, length: int) -> Column:
        return when(size(words) >= length, sequence(lit(0), size(words) - length))

    def syncmers(inner: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *between, last = (
                inner[start + offset] for offset in range(k - s + 1)
            )
            return least(first, last) <= (
                least(*between) if len(between) > 1 else between[0]
            )

        covering = sorted({*range(0, k - s, s), k - s})
        chosen = F.filter(starts(inner, k - s + 1), is_closed)
        return transform(
            chosen,
            lambda start: _encode_anchor(
                start, *(inner[start + offset] for offset in covering)
            ),
        )

    def of_words(words: Column) -> Column:
        inner = transform(
            starts(words, s),
            lambda start: xxhash64(*(words[start + skip] for skip in range(s))),
        )
        each_word = transform(
            words, lambda word, position: _encode_anchor(position, word)
        )
        return bind_once(
            bind_once(inner, syncmers),
            lambda found: when(array_size(found) > 0, found).otherwise(each_word),
        )

    return bind_once(
        regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0), of_words
    )


def format_fingerprint(fingerprint: str | Column) -> Column:
    """Anchors as a string of hexadecimal numbers parted by spaces."""
    return lower(array_join(transform(fingerprint, lambda anchor: F.hex(anchor)), " "))


def with_similarity(
    df: DataFrame, left: str, right: str, name: str = "likeness"
) -> DataFrame:
    """Add how alike two columns of ``anchors`` are, from 0 to 1; two texts without anchors are equal.

    It is the Jaccard similarity of the anchors' hashes together with their steps. A step is two successive anchors
    and their distance, so shared text counts in full wherever it has moved to, and shuffled text does not.
    """
    sides = {
        temp_column_name("marks"): _similarity_features(col(side))
        for side in (left, right)
    }
    shared = size(array_intersect(*sides))
    either = size(array_union(*sides))
    return (
        df.withColumns(sides)
        .withColumn(name, coalesce(try_divide(shared, either), lit(1.0)))
        .drop(*sides)
    )


def compare_texts(
    df: DataFrame, text: str, others: Sequence[str], k: int = K_WORDS, s: int = S_WORDS
) -> DataFrame:
    """Fingerprint text columns and compare the first with the others, row by row and without a shuffle.

    Adds ``<column>_fingerprint`` for each column, and ``near_<column>`` for each of the ``others``. Null texts are
    empty, and equal texts have equal fingerprints and a likeness of 1. Input columns of the added names are replaced,
    all others pass through, and an empty table gives no rows.
    """
    held = {name: temp_column_name("anchors") for name in (text, *others)}
    df = df.withColumns({column: anchors(name, k, s) for name, column in held.items()})
    for name in others:
        df = with_similarity(df, held[text], held[name], f"near_{name}")
    fingerprints = {
        f"{name}_fingerprint": format_fingerprint(column)
        for name, column in held.items()
    }
    return df.withColumns(fingerprints).drop(*held.values())


def align_passages(
    pairs: DataFrame, by: Sequence[str], left: str, right: str
) -> DataFrame:
    """Where the two columns of ``anchors`` of each pair agree; ``by`` are the columns that identify a pair.

    The n-th occurrence of an anchor on the left is matched with its n-th on the right. Returns a row for every
    ``shift`` between matched positions, with the ``first`` and ``last`` of them on the left and their ``n_anchors``.
    """
    listed = [
        pairs.select(
            struct(*by).alias("pair"),
            lit(side).alias("side"),
            explode(column).alias("anchor"),
        )
        for side, column in (("left", left), ("right", right))
    ]
    positions = {
        own: when(col("side") == own, shiftright("anchor", HASH_BITS))
        for own in ("left", "right")
    }
    places = (
        sort_array(collect_list(position)).alias(side)
        for side, position in positions.items()
    )
    by_hash = (
        listed[0]
        .union(listed[1])
        .groupBy("pair", _anchor_hash(col("anchor")))
        .agg(*places)
    )
    matched = by_hash.select("pair", inline(arrays_zip("left", "right"))).dropna()
    passages = matched.groupBy("pair", (col("right") - col("left")).alias("shift")).agg(
        F.min("left").alias("first"),
        F.max("left").alias("last"),
        count(lit(1)).alias("n_anchors"),
    )
    return passages.select("pair.*", "shift", "first", "last", "n_anchors")


def _encode_anchor(position: Column, *content: Column) -> Column:
    return shiftleft(position.cast("long"), HASH_BITS) + shiftrightunsigned(
        xxhash64(*content), 64 - HASH_BITS
    )


def _anchor_hash(anchor: Column) -> Column:
    return anchor.bitwiseAND((1 << HASH_BITS) - 1)


def _similarity_features(fingerprint: Column) -> Column:
    """The difference of two anchors keeps their distance and drops their positions."""
    later = F.slice(fingerprint, 2, size(fingerprint))
    steps = transform(
        later,
        lambda anchor, before: xxhash64(
            anchor - fingerprint[before], _anchor_hash(anchor)
        ),
    )
    return concat(transform(fingerprint, _anchor_hash), steps)
