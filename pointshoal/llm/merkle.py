"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each source has its own tree, whose leaves are its rows in ascending ``doc_id`` order. Each level is split into sibling
groups of ``fanout`` consecutive nodes (the last may be smaller), and a group's parent is the SHA-256 of its
concatenated hex digests. The top node is the source's subroot. The subroots, ordered by source, are the leaves of a
top-level tree that produces the root.

Each level is stored as a table of ``tree``, ``width`` (the tree's node count at that level), ``index`` and ``hash``.
Siblings are computed with lag and lead over window partitions of a few groups each, so even a very large source is
distributed across all tasks. Only built-in functions are used, and document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from pointshoal.functions.geometry import quoted
from pointshoal.plans.groups import union_all
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from pointshoal.plans.sizing import collect_if_small
from pointshoal.plans.tasks import inline_rows
from pointshoal.sources.tables import save_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
PROOF_TYPE = "array<struct<before: string, after: string>>"
SUMMARY_SCHEMA = (
    "root string, fields array<string>, fanout int, row_levels int, source_levels int"
)
# Maximum number of tree ids to push down as an IN filter, which lets the scan skip the other trees.
PUSHED_TREES = 256


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if it is null."""
    values = (col(quoted(name)).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _hash_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


def root_from_proof(leaf: str | Column, proof: str | Column) -> Column:
    """Recompute the root from a leaf hash and its proof. Returns null for a null leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, siblings: _hash_concat(
            siblings["before"], node, siblings["after"]
        ),
    )


def proof_digest(proof: str | Column) -> Column:
    """Hash all siblings in a proof into one digest, ordered bottom-up and left to right."""
    return _hash_concat(
        concat_ws(
            "", transform(proof, lambda level: concat(level["before"], level["after"]))
        )
    )


@dataclass(frozen=True)
class Manifest:
    """The persisted levels, ordered bottom-up, of the per-source trees and the top-level tree over their subroots."""

    root: str | None
    fields: Sequence[str]
    fanout: int
    row_levels: Sequence[DataFrame]
    source_levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        fields: Sequence[str] = FIELDS,
        fanout: int = FANOUT,
    ) -> Manifest:
        """Hash the ``fields`` of all rows in a single pass and write the trees to a new ``path``.

        Without a ``path``, the trees go to scratch storage that lasts until the application ends. A null source is
        treated as its own source and sorts first. Within a source, null ids sort last and ties on id are broken by
        hash; each duplicate row gets its own leaf. Other columns are ignored. An empty table has no root.
        """
        if fanout < 2:
            raise ValueError(f"A tree needs a fanout of at least 2, not {fanout}.")
        return cls._of_leaves(
            docs.select("source", "doc_id", leaf_hash(fields).alias("hash")),
            path,
            fields,
            fanout,
        )

    @classmethod
    def _of_leaves(
        cls, df: DataFrame, path: str | None, fields: Sequence[str], fanout: int
    ) -> Manifest:
        spark = df.sparkSession
        path = path or scratch_path(spark, "manifest")
        with scratch_scope(spark):
            # The struct makes the join key null-safe. The serial number distributes duplicate rows across tasks.
            hashed = df.select(
                struct("source"), "doc_id", "hash", monotonically_increasing_id()
            )
            hashed = materialize(hashed.toDF("key", "doc_id", "hash", "serial"))
            numbered = with_row_number(
                hashed, ["key", asc_nulls_last("doc_id"), "hash", "serial"], "number"
            )
            sources = numbered.groupBy("key").agg(
                F.min("number").alias("tree"), count(lit(1)).alias("width")
            )
            sources, metrics = materialize_with_metrics(sources, widest=F.max("width"))

            leaves = lookup_join(numbered, sources, ["key"]).withColumn(
                "index", col("number") - col("tree")
            )
            leaves = leaves.select(
                "doc_id", "key.source", "tree", "width", "index", "hash"
            )
            row_levels = _write_levels(
                leaves, metrics["widest"] or 0, fanout, f"{path}/rows"
            )

            subroots = union_all(
                level.filter("width = 1").select("tree", "hash") for level in row_levels
            )
            subroots = with_row_number(
                materialize(subroots.join(sources, "tree")), ["tree"], "index"
            )
            subroots = subroots.selectExpr(
                "key.source", "tree AS subtree", "width AS n_rows", "index", "hash"
            )
            subroots = subroots.withColumns(
                {"tree": lit(0), "width": lit(metrics["rows"]).cast("long")}
            )
            source_levels = _write_levels(
                subroots, metrics["rows"], fanout, f"{path}/sources"
            )
        root = source_levels[-1].select(F.max("hash")).first()[0]
        summary = (root, list(fields), fanout, len(row_levels), len(source_levels))
        inline_rows(spark, [summary], SUMMARY_SCHEMA).coalesce(1).write.parquet(
            f"{path}/summary"
        )
        return cls(root, tuple(fields), fanout, row_levels, source_levels)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Manifest:
        """Load an existing manifest. The summary is written last, so an incomplete manifest cannot be opened."""
        summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        row_levels, source_levels = (
            [
                spark.read.parquet(f"{path}/{subdir}/level{level}")
                for level in range(n_levels)
            ]
            for subdir, n_levels in (
                ("rows", summary.row_levels),
                ("sources", summary.source_levels),
            )
        )
        return cls(
            summary.root,
            tuple(summary.fields),
            summary.fanout,
            row_levels,
            source_levels,
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``n_rows`` and ``subroot``. Compare versions to find the changed sources."""
        return self.source_levels[0].select(
            "source", "n_rows", col("hash").alias("subroot")
        )

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for all rows, or only for ``doc_ids``.

        For each level up to the root, a proof holds the concatenated sibling hashes ``before`` and ``after`` the node.
        When ``doc_ids`` is given, only the sibling groups on those rows' paths to the root are shuffled. A null
        ``doc_id`` selects the rows with a null id; unknown or duplicate ids add no rows.
        """
        if doc_ids is None:
            return self._with_proofs(self.row_levels[0])
        keys = _distinct_id_keys(doc_ids)
        pruned_levels = []
        groups = _join_by_id(self.row_levels[0], keys, "left_semi").select(
            "tree", col("index").alias("run")
        )
        for level in self.row_levels:
            groups = materialize(
                groups.withColumn("run", expr(f"run div {self.fanout}")).distinct()
            )
            nodes = level.withColumn("run", expr(f"index div {self.fanout}"))
            pruned_levels.append(
                lookup_join(
                    nodes, groups, ["tree", "run"], "left_semi", salt=False
                ).drop("run")
            )
        return _join_by_id(
            materialize(replace(self, row_levels=pruned_levels).proofs()),
            keys,
            "left_semi",
        )

    def updated(
        self, docs: DataFrame, deletes: DataFrame | None = None, path: str | None = None
    ) -> Manifest:
        """Upsert ``docs``, replacing all rows with the same ``doc_id``, and return the manifest of the new version.

        Rows whose ``doc_id`` is in ``deletes`` are removed unless ``docs`` reinserts them; ids are matched null-safely.
        The result equals a full ``build``, but unaffected rows reuse their stored hashes, so their text is not needed.
        """
        upserts = materialize(
            docs.select("source", "doc_id", leaf_hash(self.fields).alias("hash"))
        )
        stale_ids = (
            upserts
            if deletes is None
            else upserts.select("doc_id").union(deletes.select("doc_id"))
        )
        unchanged = _join_by_id(
            self.row_levels[0].select(*upserts.columns),
            _distinct_id_keys(stale_ids),
            "left_anti",
        )
        return self._of_leaves(unchanged.union(upserts), path, self.fields, self.fanout)

    def changes_to(self, newer: Manifest) -> DataFrame:
        """Diff against a newer version, returning ``doc_id``, ``source``, ``leaf`` and the count delta ``gained``.

        An updated row appears as its old leaf with -1 and its new leaf with 1. Only sources whose subroots differ are
        compared, and no document text is needed from either version.
        """
        if (self.fields, self.fanout) != (newer.fields, newer.fanout):
            raise ValueError(
                "Manifests can be compared only if they have the same fields and fanout."
            )
        deltas = (
            manifest._apart_from(other, sign)
            for manifest, other, sign in ((self, newer, -1), (newer, self, 1))
        )
        grouped = union_all(deltas).groupBy(
            "doc_id", "source", col("hash").alias("leaf")
        )
        return grouped.agg(F.sum("sign").alias("gained")).filter("gained != 0")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs`` against the manifest, returning ``proofs`` with ``folded_root`` and ``verified`` added.

        ``folded_root`` is the root recomputed from the matching row in ``docs``: the identical row if present,
        otherwise the row with the same id (the lowest hash if there are several). A missing row has a null
        ``folded_root`` and fails verification. Use ``unrecorded`` to detect added rows.
        """
        actual = materialize(
            docs.select(struct("doc_id"), leaf_hash(self.fields)).toDF("key", "hash")
        )
        leaves = self.row_levels[0].withColumn("key", struct("doc_id"))
        leaves = _left_join(
            leaves, actual.groupBy("hash").agg(F.min("hash").alias("unchanged")), "hash"
        )
        leaves = _left_join(
            materialize(leaves),
            actual.groupBy("key").agg(F.min("hash").alias("changed")),
            "key",
        )
        result = self._with_proofs(
            leaves.withColumn("found", coalesce("unchanged", "changed")), "found"
        )
        result = result.withColumn(
            "folded_root", root_from_proof("found", "proof")
        ).drop("found")
        return result.withColumn("verified", col("folded_root").eqNullSafe(self.root))

    def unrecorded(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``leaf`` for the distinct new or changed rows not in the manifest."""
        actual = docs.select(
            "doc_id", "source", leaf_hash(self.fields).alias("leaf")
        ).distinct()
        return actual.join(
            self.row_levels[0].select(col("hash").alias("leaf")).distinct(),
            "leaf",
            "left_anti",
        )

    def _apart_from(self, other: Manifest, sign: int) -> DataFrame:
        changed_sources = self.source_levels[0].join(
            other.source_levels[0].select("hash"), "hash", "left_anti"
        )
        trees = materialize(changed_sources.selectExpr("subtree AS tree"))
        leaves = self.row_levels[0].withColumn("sign", lit(sign))
        if (collected := collect_if_small(trees, PUSHED_TREES)) is not None:
            return leaves.filter(col("tree").isin(collected["tree"].to_pylist()))
        return lookup_join(leaves, trees, ["tree"], "left_semi")

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root_proof = self.source_levels[-1].select(
            "tree", array().cast(PROOF_TYPE).alias("proof")
        )
        subroots = _propagate_proofs(
            self.source_levels, root_proof, self.fanout
        ).selectExpr("subtree AS tree", "proof")
        leaf_proofs = _propagate_proofs(
            [leaves, *self.row_levels[1:]], materialize(subroots), self.fanout
        )
        return leaf_proofs.selectExpr(
            "doc_id", "source", "hash AS leaf", "peak AS subroot", "proof", *extra_cols
        )


def _hash_concat(*parts: str | Column) -> Column:
    return sha2(concat(*parts), 256)


def _distinct_id_keys(df: DataFrame) -> DataFrame:
    return materialize(df.select(struct("doc_id").alias("key")).distinct())


def _join_by_id(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df.withColumn("key", struct("doc_id")), keys, ["key"], how
    ).select(*df.columns)


def _left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, [key])
    return df.join(lookup_df.hint("merge"), join_keys, "left").drop(*join_keys[1:])


def _with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """Return the non-root nodes with their ``block`` partition and the sibling hashes ``before`` and ``after`` them."""
    position = col("index") % fanout
    group_size = least(lit(fanout), col("width") - col("index") + position)
    window = Window.partitionBy("tree", "block").orderBy("index")
    offsets = range(1, fanout)
    before = (
        when(position >= offset, lag("hash", offset).over(window))
        for offset in reversed(offsets)
    )
    after = (
        when(position + offset < group_size, lead("hash", offset).over(window))
        for offset in offsets
    )
    children = level.filter("width > 1").withColumn(
        "block", expr(f"index div {fanout * fanout}")
    )
    return children.withColumns(
        {"before": concat_ws("", *before), "after": concat_ws("", *after)}
    )


def _write_levels(
    leaves: DataFrame, max_width: int, fanout: int, output_dir: str
) -> list[DataFrame]:
    """Write levels bottom-up until the widest tree has one node. Each parent is computed on its first child's row."""
    levels = [save_table(leaves, f"{output_dir}/level0")]
    while fanout ** (len(levels) - 1) < max_width:
        first_children = _with_siblings(levels[-1], fanout).filter(
            col("index") % fanout == 0
        )
        parents = first_children.select(
            "tree",
            expr(f"(width - 1) div {fanout} + 1").alias("width"),
            expr(f"index div {fanout}").alias("index"),
            _hash_concat("hash", "after").alias("hash"),
        )
        levels.append(save_table(parents, f"{output_dir}/level{len(levels)}"))
    return levels


def _propagate_proofs(
    levels: Sequence[DataFrame], root_proofs: DataFrame, fanout: int
) -> DataFrame:
    """Extend each tree's root proof downward, returning the leaves with their ``proof`` and tree root as ``peak``.

    The join to the parents reuses the window's block partitioning, so leaf proofs are never shuffled.
    """
    parent_level = None
    for level in reversed(levels):
        nodes = (
            level.filter("width = 1")
            .join(root_proofs, "tree")
            .withColumn("peak", col("hash"))
        )
        if parent_level is not None:
            block = expr(f"index div {fanout}").alias("block")
            parents = parent_level.select(
                "tree",
                block,
                (col("index") * fanout).alias("first_child"),
                "peak",
                "proof",
            )
            children = _with_siblings(level, fanout).join(
                parents.hint("merge"), ["tree", "block"]
            )
            children = children.filter(
                (col("index") - col("first_child")).between(0, fanout - 1)
            )
            children = children.withColumn(
                "proof", array_prepend("proof", struct("before", "after"))
            )
            nodes = nodes.union(children.select(*nodes.columns))
        parent_level = nodes
    return parent_level
