"""Spelling normalization: map rare spellings to much more frequent words at edit distance 1.

Each word is split into a prefix and a suffix, either between two letters or around one skipped letter. The prefix is a
node in the vocabulary trie and the suffix a node in the reversed trie, so a split is a pair of integers, the affix key.
Two words are at edit distance 1 if and only if they share such a key: for a substitution both words skip a letter, and
for an insertion only the longer one does.

Words are pre-aggregated before the shuffle, and at most ``alphabet size + 1`` words share an affix key, so there are no
hot keys. Neighbor counts are derived from per-key aggregates without enumerating word pairs.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    reverse,
    split,
    struct,
    when,
    xxhash64,
)

from pointshoal.functions.geometry import quoted
from pointshoal.llm.columns import ascii_lower, null_to_empty, temp_column_name
from pointshoal.llm.tasks import apply_arrow_udf
from pointshoal.llm.tries import BLOCK_WORDS, build_prefix_paths
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_step,
)
from pointshoal.plans.sizing import fits_broadcast

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
AFFIX_KEY = ["prefix", "suffix"]
# Split types. Skipping any letter in a run of identical letters yields the same word, so only the first is a SKIP.
SPLIT, SKIP, REPEATED_SKIP = range(3)
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def extract_words(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a ``(doc_id, word)`` row for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Null text yields no rows, and other columns are ignored.
    """
    tokens = regexp_extract_all(
        null_to_empty("text"), lit(f"[{letters}]{{{max(1, min_length)},}}"), 0
    )
    return docs_df.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def count_words(
    tokens_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts_df = tokens_df.groupBy("word").agg(count(lit(1)).alias("n"))
    return counts_df.filter((col("n") >= min_count) & (F.length("word") >= min_length))


def find_spelling_variants(docs_df: DataFrame) -> DataFrame:
    """Run ``group_variants`` with default settings on the full text of all documents. Duplicate rows are each counted."""
    return group_variants(count_words(extract_words(docs_df)))


def group_variants(
    counts_df: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``form``, ``root``, neighbor count ``n_near`` and form count ``form_n``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbor, with ties broken by code point order, if that neighbor is at least ``dominance`` times as
    frequent; otherwise it is null. The ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null words, counts that are null or below 1, and other columns are ignored.
    Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            f"A form must be more frequent than its variant, so {dominance} is too low a dominance."
        )
    totals_df = (
        counts_df.filter(col("word").isNotNull() & (col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Rank by descending frequency so that the preferred form has the lowest id.
    words_df = with_row_number(materialize(totals_df), [desc("n"), "word"], "word_id")
    neighbors_df, _ = materialize_step(
        counts_df.sparkSession,
        lambda: _aggregate_neighbors(_split_into_affixes(words_df, block_words)),
    )
    word_stats_df = materialize(
        words_df.join(neighbors_df.hint("merge"), "word_id", "left")
    )

    forms_df = words_df.selectExpr("word_id AS best_id", "word AS form", "n AS form_n")
    links_df = word_stats_df.filter("best_id < word_id").join(
        forms_df.hint("merge"), "best_id"
    )
    links_df = links_df.filter(col("form_n") >= col("n") * dominance).select(
        "word", "form", "form_n"
    )
    return word_stats_df.join(
        _resolve_roots(links_df).hint("merge"), "word", "left"
    ).select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def normalize_spelling(
    docs_df: DataFrame, variants_df: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace every token that matches a ``word`` in ``variants_df`` with its ``root``.

    Uppercase and capitalized tokens keep their casing. Null and empty texts, duplicate rows and other columns are
    preserved. If a word has several roots, the first in code point order is used; null roots are ignored. Each text is
    joined only with the variants it contains, so no task needs the full vocabulary. Duplicate texts are salted to avoid skew.
    """
    key = temp_column_name("text_hash")
    fixes_col = temp_column_name("fixes")
    roots_df = (
        variants_df.filter("root != word")
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    roots_df, metrics = materialize_with_metrics(
        roots_df, shortest=F.min(F.length("word"))
    )
    # Hash collisions are harmless: a text would only receive extra replacements for words it doesn't contain.
    tokens_df = extract_words(
        docs_df.select(xxhash64("text").alias("doc_id"), "text"),
        metrics["shortest"] or 1,
        letters,
    )
    matches_df = materialize(lookup_join(tokens_df, roots_df, ["word"]).distinct())
    fixes_df = matches_df.groupBy(col("doc_id").alias(key)).agg(
        collect_list(array("word", "root")).alias(fixes_col)
    )
    keyed_df = docs_df.withColumn(key, xxhash64("text"))
    if fits_broadcast(matches_df):
        fixes_df, join_keys = broadcast(fixes_df), [key]
    else:
        keyed_df, fixes_df, join_keys = salt_hot_keys(keyed_df, fixes_df, [key])
    token_pattern = re.compile(f"[{letters}]+")

    def replace_variants(row: dict | None) -> str | None:
        if row is None:
            return None
        root_by_word = dict(row[fixes_col])
        return token_pattern.sub(
            lambda match: _match_case(
                match[0], root_by_word.get(match[0].translate(TO_LOWER))
            ),
            row["text"],
        )

    has_fixes = isnotnull(fixes_col) & isnotnull("text")
    text = apply_arrow_udf(
        replace_variants,
        when(has_fixes, struct(make_valid_utf8("text").alias("text"), fixes_col)),
        "string",
    )
    return (
        keyed_df.join(fixes_df, join_keys, "left")
        .withColumn("text", coalesce(text, "text"))
        .select(*map(quoted, docs_df.columns))
    )


def _match_case(token: str, root: str | None) -> str:
    if root is None:
        return token
    if token == token.translate(TO_UPPER) != token.translate(TO_LOWER):
        return root.translate(TO_UPPER)
    return (
        root[:1].translate(TO_UPPER) + root[1:]
        if token[0] in string.ascii_uppercase
        else root
    )


def _split_into_affixes(words_df: DataFrame, block_words: int) -> DataFrame:
    """Return the ``AFFIX_KEY`` and ``kind`` of every split whose prefix and suffix may be shared with other words."""
    prefixes_df = build_prefix_paths(words_df, col("word"), block_words).toDF(
        "word_id", "prefixes"
    )
    suffixes_df = build_prefix_paths(words_df, reverse("word"), block_words).toDF(
        "word_id", "suffixes"
    )
    paths_df = words_df.join(prefixes_df.hint("merge"), "word_id").join(
        suffixes_df.hint("merge"), "word_id"
    )
    positions_df = paths_df.withColumn("letters", split("word", "")).withColumn(
        "length", F.length("word")
    )
    positions_df = positions_df.select(
        "*", posexplode("prefixes").alias("place", "prefix")
    )
    position = col("place")
    suffix_length = col("length") - col("place")
    skip_kind = when(
        get("letters", position) == get("letters", position - 1), REPEATED_SKIP
    ).otherwise(SKIP)
    splits = (
        struct(get("suffixes", length).alias("suffix"), kind.alias("kind"))
        for length, kind in (
            (suffix_length, lit(SPLIT)),
            (suffix_length - 1, skip_kind),
        )
    )
    return positions_df.select("word_id", "prefix", inline(array(*splits))).dropna()


def _aggregate_neighbors(splits_df: DataFrame) -> DataFrame:
    """For each word with neighbors, return their count ``n_near`` and ``best_id``, the lowest id including its own."""
    splits_df = splits_df.repartition(*AFFIX_KEY)
    kind = col("kind")
    key_stats_df = splits_df.groupBy(*AFFIX_KEY).agg(
        F.min("word_id").alias("best_id"),
        count_if(kind == SPLIT).alias("shorter"),
        count_if(kind == SKIP).alias("longer"),
        count_if(kind != SPLIT).alias("skipping"),
    )
    matched_df = splits_df.join(
        key_stats_df.filter("shorter + skipping > 1").hint("merge"), AFFIX_KEY
    )
    n_substitutions = col("skipping") - 1
    n_deletions = when(kind == SKIP, col("shorter")).otherwise(0)
    n_neighbors = F.sum(
        when(kind == SPLIT, col("longer")).otherwise(n_substitutions + n_deletions)
    )
    return matched_df.groupBy("word_id").agg(
        n_neighbors.alias("n_near"), F.min("best_id").alias("best_id")
    )


def _resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so this converges in very few iterations."""
    roots_df = materialize(links_df.withColumn("root", col("form")))
    while True:
        updated_df = lookup_join(
            roots_df,
            roots_df.select("word", "root").toDF("root", "further"),
            ["root"],
            "left",
        )
        updated_df = updated_df.withColumn("root", coalesce("further", "root"))
        updated_df, metrics = materialize_with_metrics(
            updated_df, moved=count("further")
        )
        roots_df = updated_df.drop("further")
        if not metrics["moved"]:
            return roots_df
