"""Extract the main text of web pages by classifying their text blocks.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features", 2010.
"""

from __future__ import annotations

import csv
import itertools
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from pointshoal.llm.columns import bind_once, null_to_empty
from pointshoal.llm.decision_tree import Tree, predict_with_tree, fit_tree
from pointshoal.llm.html_blocks import (
    BLOCK_SCHEMA,
    Block,
    Placement,
    classify_name,
    text_blocks,
    with_name_group_stats,
)
from pointshoal.llm.tasks import apply_arrow_udf
from pointshoal.plans.tasks import inline_rows, values

BLOCK_FEATURES = "hint placement namesake_share namesake_link_density namesake_words link_density words heading".split()


def extract_blocks(html: str | Column) -> Column:
    """Return a page's text blocks, each with its word count, link density and markup features."""
    return apply_arrow_udf(
        text_blocks, make_valid_utf8(null_to_empty(html)), f"array<{BLOCK_SCHEMA}>"
    )


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled dataset with the schema that ``fit_block_tree`` expects."""
    lines = (
        resources.files(__package__)
        .joinpath("labelled_blocks.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    reader = csv.DictReader(line for line in lines if not line.startswith("#"))

    def parse_block(row: dict) -> Block:
        words = int(row["words"])
        placement = Placement[row["placement"].upper()]
        name = row["name"]
        link_density = int(row["link_words"]) / words
        return Block(
            row["note"],
            words,
            link_density,
            row["heading"] == "1",
            placement,
            classify_name(name),
            name,
        )

    pages = (
        list(rows) for _, rows in itertools.groupby(reader, lambda row: row["page"])
    )
    labelled_rows = [
        (
            with_name_group_stats(list(map(parse_block, rows))),
            [row["main"] == "1" for row in rows],
        )
        for rows in pages
    ]
    return inline_rows(
        spark, labelled_rows, f"blocks array<{BLOCK_SCHEMA}>, main array<boolean>"
    )


def fit_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 9,
    min_leaf: int = 2,
) -> Tree:
    """Fit a decision tree on pages with ``extract_blocks`` output in ``blocks`` and per-block labels in ``main``.

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. Blocks with a null label only
    provide features for their neighbors.
    """

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_features(col("blocks"), block, index).items()
        )
        return struct(*features, get("main", index).alias("main"))

    examples_df = labelled_df.select(
        inline(transform("blocks", build_example))
    ).dropna()
    sample = (
        examples_df.orderBy(xxhash64(*examples_df.columns)).limit(max_blocks).toArrow()
    )
    features = {name: values(sample, name) for name in examples_df.columns}
    labels = features.pop("main")
    return fit_tree(features, labels, max_depth, min_leaf, kinds=("hint", "placement"))


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the main-content blocks of each row's full ``html``, separated by blank lines.

    Character references are decoded, and whitespace within a block, including a single line break, collapses to one
    space. Null, empty and boilerplate-only pages yield an empty string. Rows are processed independently, without a
    shuffle. An existing ``text`` column is overwritten, other columns pass through, and empty input returns no rows.
    By default, ``tree`` is fitted on the dataset from ``load_labelled_pages``.
    """
    tree = (
        fit_block_tree(load_labelled_pages(pages.sparkSession))
        if tree is None
        else tree
    )

    def build_main_text(blocks: Column) -> Column:
        content_blocks = F.filter(
            blocks,
            lambda block, index: predict_with_tree(
                tree, _build_features(blocks, block, index)
            ),
        )
        return array_join(content_blocks["text"], "\n\n")

    return pages.withColumn("text", bind_once(extract_blocks("html"), build_main_text))


def _build_features(blocks: Column, block: Column, index: Column) -> dict[str, Column]:
    features = {name: block[name] for name in BLOCK_FEATURES}
    for prefix, offset in (("previous", -1), ("next", 1)):
        for name in ("words", "link_density", "placement"):
            features[f"{prefix}_{name}"] = coalesce(
                get(blocks, index + offset)[name], lit(0)
            )
    return features
