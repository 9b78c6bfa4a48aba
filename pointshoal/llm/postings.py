"""A positional inverted index in Parquet, with phrase and proximity search. Only built-in functions are used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from pointshoal.llm.columns import ascii_lower, document_key, null_to_empty
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_with_metrics, scratch_path
from pointshoal.plans.sizing import collect_if_small, fits_broadcast

# Java regex checks the characters listed in a class with one table lookup, but tests ranges one by one per character.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
# Terms stay dictionary-encoded only while a row group's dictionary is within this size.
DICTIONARY_BYTES = 32 << 20
# Maximum number of terms to push down as an IN filter, which enables data skipping on an index sorted by term.
PUSHED_TERMS = 256
# Number of a phrase's rarest words used to prune candidates one at a time. Remaining words are checked in one pass.
PREFILTER_WORDS = 10


def words(text: str | Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return transform(_extract_raw_words(text), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting per word occurrence: ``term``, ``doc`` and zero-based ``position``.

    ``doc`` is a surrogate key that keeps duplicate rows and null ids distinct. A row's first posting also stores its
    ``document`` key and ``n_words``; a row without words has a single posting with a null term. ``totals`` holds these
    first postings plus per-term counts of the rest, so a search scans the postings only once.
    """

    docs: DataFrame
    postings: DataFrame
    totals: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, by_term: bool = False
    ) -> PositionalIndex:
        """Index the full text of ``docs`` in a single pass, without shuffling postings, and write to a new ``path``.

        Without a ``path``, the index goes to scratch storage that lasts until the application ends. ``by_term`` sorts
        each file by term, which is worthwhile for a long-lived index that is queried for a few phrases at a time.
        Columns other than ``doc_id`` and ``text`` are ignored, and an empty table gives an empty index.
        """
        spark = docs.sparkSession
        path = path or scratch_path(spark, "index")
        postings = _build_postings(
            _with_document_key(docs).withColumn("doc", monotonically_increasing_id())
        )
        output_df = (
            postings.sortWithinPartitions("term", "doc", "position")
            if by_term
            else postings
        )
        output_df.write.option(
            "parquet.dictionary.page.size", DICTIONARY_BYTES
        ).parquet(f"{path}/postings")

        first_posting_doc = (
            when(isnull("n_words"), -1).otherwise(col("doc")).alias("doc")
        )
        metadata_aggs = (
            F.max(name) for name in ("n_words", "document.doc_id", "document.text_hash")
        )
        stored_postings = spark.read.parquet(f"{path}/postings")
        totals = stored_postings.groupBy("term", first_posting_doc).agg(
            count(lit(1)), *metadata_aggs
        )
        totals.toDF(
            "term", "doc", "count", "n_words", "doc_id", "text_hash"
        ).write.parquet(f"{path}/totals")
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an existing index, which must have been built from the same ``docs``."""
        return cls(
            docs,
            *(
                docs.sparkSession.read.parquet(f"{path}/{subdir}")
                for subdir in ("postings", "totals")
            ),
        )

    def documents(self) -> DataFrame:
        """Return ``doc``, ``document`` and ``n_words`` for each indexed row."""
        key = document_key(col("text_hash")).alias("document")
        return self.totals.filter(isnotnull("n_words")).select("doc", key, "n_words")

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as rows with a unique ``phrase_id`` and a ``words`` array.

        A match is anchored at the phrase's rarest word, and every other word must be within ``slop`` positions of its
        expected position; each repeat of a word needs its own posting. Returns ``phrase_id``, ``doc``, the ``first``
        and ``last`` positions of the matched words, and their maximum ``displacement``, which is 0 for an exact match.

        Posting lists are intersected rarest term first, and phrases with a common prefix in that order share
        candidates through a trie. Each word prunes the candidates, and phrases are joined only to those that remain.
        Posting lists are joined on document and position, so frequent terms do not cause skew.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative: {slop}.")
        plans, metrics = materialize_with_metrics(
            self._by_rarity(phrases), longest=F.max(size("steps"))
        )
        max_length = metrics["longest"] or 1
        depth = min(max(max_length, 2), PREFILTER_WORDS)
        edges = materialize(_build_trie_edges(plans, depth))

        candidates = self._with_surroundings(
            self._agreeing_anchors(edges, slop), max_length - 1 + slop
        )
        for step in range(2, depth):
            candidates = (
                candidates if fits_broadcast(edges) else materialize(candidates)
            )
            exploded = candidates.withColumn("gap", explode("gaps"))
            nearby_terms = array_distinct(
                array(*(_term_at(lit(shift)) for shift in range(-slop, slop + 1)))
            )
            candidates = _advance_candidates(
                exploded.withColumn("term", explode(nearby_terms)), edges, step
            )

        leaves = materialize(
            plans.select(
                _trie_node_id(_pad_steps(depth), depth).alias("node"),
                "phrase_id",
                "steps",
            )
        )
        expected = lookup_join(materialize(candidates), leaves, ["node"]).withColumn(
            "size", size("steps")
        )
        expected = _with_shifts(expected.select("*", inline("steps")), slop)
        term_matches = expected.filter(_term_at(col("shift")) == col("term"))
        match_keys = ["phrase_id", "doc", "anchor", "size"]
        if slop:
            term_matches = _assign_distinct_postings(term_matches, match_keys, slop)
        position = col("anchor") + col("gap") + col("shift")
        matches = term_matches.groupBy(*match_keys).agg(
            count(lit(1)).alias("found"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.max(F.abs("shift")).alias("displacement"),
        )
        return matches.filter("found = size").select(
            "phrase_id", "doc", "first", "last", "displacement"
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Build each phrase's ``steps``: every ``term``, rarest first, with its ``gap`` (offset) from the rarest.

        Phrases containing a word that is not in the index are dropped.
        """
        terms = materialize(
            phrases.select("phrase_id", posexplode("words").alias("offset", "term"))
        )
        counts = (
            _filter_by_terms(self.totals, terms)
            .groupBy("term")
            .agg(F.sum("count").alias("count"))
        )
        terms_with_counts = lookup_join(
            terms, materialize(counts), ["term"], "left"
        ).fillna(0, ["count"])
        ranked = terms_with_counts.groupBy("phrase_id").agg(
            sort_array(collect_list(struct("count", "offset", "term"))).alias("terms")
        )
        rarest = col("terms")[0]

        def to_step(word: Column) -> Column:
            return struct(
                (word["offset"] - rarest["offset"]).alias("gap"),
                word["term"].alias("term"),
            )

        return ranked.filter(rarest["count"] > 0).select(
            "phrase_id", transform("terms", to_step).alias("steps")
        )

    def _agreeing_anchors(self, edges: DataFrame, slop: int) -> DataFrame:
        """Return rarest-term postings whose second-rarest term is at the expected offset, with their trie ``node``."""
        postings = materialize(
            _filter_by_terms(
                self.postings.select("term", "doc", "position"),
                edges.filter("step < 2"),
            )
        )
        anchors = postings.toDF("term", "doc", "anchor").withColumns(
            {"node": _trie_node_id(array(), 0), "gap": lit(0)}
        )
        expected = _with_shifts(
            _advance_candidates(anchors, edges, 0).withColumn("gap", explode("gaps")),
            slop,
        )
        pairs = expected.withColumn("position", expr("anchor + gap + shift")).join(
            postings, ["doc", "position"]
        )
        matched = _advance_candidates(
            pairs if fits_broadcast(edges) else materialize(pairs), edges, 1
        )
        return materialize(matched.select("doc", "anchor", "node", "gaps").distinct())

    def _with_surroundings(self, candidates: DataFrame, radius: int) -> DataFrame:
        """Add each anchor's context window as ``around``, and the window's start position as ``origin``.

        The window is sliced from the candidates' texts, which are far smaller than the posting lists of frequent words.
        """
        anchors = materialize(
            candidates.select("doc", "anchor").distinct().join(self.documents(), "doc")
        )
        doc_keys = materialize(anchors.select("document").distinct())
        texts = lookup_join(
            _with_document_key(self.docs),
            doc_keys,
            ["document"],
            "left_semi",
            salt=False,
        )
        texts = texts.dropDuplicates(["document"])
        anchors_by_doc = anchors.groupBy("document").agg(
            collect_set("anchor").alias("anchors")
        )
        tokenized = texts.join(anchors_by_doc, "document").withColumn(
            "text", _extract_raw_words("text")
        )
        start = greatest(col("anchor") - radius, lit(0))
        context_words = F.slice("text", start + 1, col("anchor") + radius - start + 1)
        windows = tokenized.withColumn("anchor", explode("anchors"))
        windows = windows.select(
            "document", "anchor", start.alias("origin"), context_words.alias("around")
        )
        contexts = anchors.join(windows, ["document", "anchor"]).select(
            "doc", "anchor", "origin", "around"
        )
        # Lowercasing any earlier would break whole-stage codegen and copy all of a text's words once per anchor.
        return candidates.join(contexts, ["doc", "anchor"]).withColumn(
            "around", transform("around", ascii_lower)
        )


def _filter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    distinct_terms = materialize(terms.select("term").distinct())
    if (collected := collect_if_small(distinct_terms, PUSHED_TERMS)) is not None:
        return df.filter(col("term").isin(collected["term"].to_pylist()))
    return lookup_join(df, distinct_terms, ["term"], "left_semi")


def _pad_steps(depth: int) -> Column:
    """Truncate or pad ``steps`` to ``depth``. Padding repeats the first step, which always matches."""
    return F.slice(concat("steps", array_repeat(col("steps")[0], depth)), 1, depth)


def _trie_node_id(steps: Column, prefix_length: int | Column) -> Column:
    """Hash a prefix of ``steps`` into a node id. A collision only retains extra candidates and cannot alter results."""
    return xxhash64(F.slice(steps, 1, prefix_length))


def _build_trie_edges(plans: DataFrame, depth: int) -> DataFrame:
    """Build trie edges from ``node`` to ``child``, labeled by ``gap`` and ``term``, with the child's next ``gaps``."""
    steps, step = col("steps"), col("step")
    exploded = plans.select(_pad_steps(depth).alias("steps")).select(
        "steps", posexplode("steps").alias("step", "taken")
    )
    edges = exploded.groupBy(
        "step",
        _trie_node_id(steps, step).alias("node"),
        "taken.gap",
        "taken.term",
        _trie_node_id(steps, step + 1).alias("child"),
    )
    return edges.agg(sort_array(collect_set(get(steps, step + 1)["gap"])).alias("gaps"))


def _advance_candidates(
    candidates: DataFrame, edges: DataFrame, step: int
) -> DataFrame:
    """Advance candidates along the trie edge matching their ``gap`` and ``term``. A row matches at most one edge."""
    join_keys = ["node", "gap", "term"]
    next_edges = edges if fits_broadcast(edges) else edges.filter(col("step") == step)
    return (
        lookup_join(candidates.drop("gaps"), next_edges, join_keys)
        .drop(*join_keys, "step")
        .withColumnRenamed("child", "node")
    )


def _with_shifts(df: DataFrame, slop: int) -> DataFrame:
    return df.withColumn(
        "shift", explode(sequence(lit(-slop), lit(slop))) if slop else lit(0)
    )


def _term_at(shift: Column) -> Column:
    return get("around", col("anchor") + col("gap") + shift - col("origin"))


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), "text")


def _build_postings(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumn("words", _extract_raw_words("text")).withColumn(
        "n_words", size("words").cast("long")
    )
    exploded = tokenized.select(
        "doc",
        "document",
        "n_words",
        posexplode_outer("words").alias("position", "word"),
    )
    is_first = coalesce("position", lit(0)) == 0
    metadata_cols = [
        when(is_first, col(name)).alias(name) for name in ("document", "n_words")
    ]
    return exploded.select(
        ascii_lower(col("word")).alias("term"), "doc", "position", *metadata_cols
    )


def _extract_raw_words(text: str | Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def _assign_distinct_postings(
    term_matches: DataFrame, match_keys: list[str], slop: int
) -> DataFrame:
    """Match as many repeats of a word as possible to distinct postings, in order and with minimal displacement."""

    def append_if_later(acc: Column, option: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        is_later = (option["gap"] > last["gap"]) & (
            option["gap"] + option["shift"] > last["gap"] + last["shift"]
        )
        return when(last.isNull() | is_later, array_append(acc, option)).otherwise(acc)

    def assign_greedily(max_shift: Column) -> Column:
        allowed = F.filter(
            "options", lambda option: F.abs(option["shift"]) <= max_shift
        )
        assignment = aggregate(
            allowed,
            array().cast("array<struct<gap: int, shift: int>>"),
            append_if_later,
        )
        return struct(-size(assignment), max_shift, assignment.alias("chosen"))

    options = sort_array(collect_list(struct("gap", "shift"))).alias("options")
    best = array_min(transform(sequence(lit(0), lit(slop)), assign_greedily))
    return (
        term_matches.groupBy(*match_keys, "term")
        .agg(options)
        .select(*match_keys, inline(best["chosen"]))
    )
