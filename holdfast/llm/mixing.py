"""Mix sources to target weights using hierarchical budget allocation.

The token budget is allocated top-down over a tree such as domain, language, source. Each node splits
its budget among its children by weight, and a child's shortfall is redistributed to its siblings.
A shortfall therefore reaches a node's siblings only once that node's entire subtree is exhausted.

Each leaf then samples its documents in a pseudorandom order, reseeded per epoch, up to its budget.
Allocation uses only per-leaf totals, and document text is not carried through the sort.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from holdfast.errors import ConfigurationError
from holdfast.execution import materialize
from holdfast.llm.columns import DOC_ID, TEXT
from holdfast.operators.joins import join_lookup_table, get_unused_column_name
from holdfast.operators.ordering import with_rank


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    Attributes:
        weights: Maps each level's column, from the top of the tree down, to the relative weights of
            its values. A key such as ``books/de`` applies only under those ancestors.
        other_weight: Default weight for unlisted values, including null.
        total_tokens: Total token budget; if 0, ``corpus_share`` of the corpus is used.
        max_epochs: Maximum number of passes over a leaf's documents before it is exhausted.
    """

    weights: Mapping[str, Mapping[str, float]]
    other_weight: float = 1.0
    total_tokens: int = 0
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        amounts = [
            self.other_weight,
            self.total_tokens,
            self.corpus_share,
            self.max_epochs,
        ]
        amounts += [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not self.weights or min(amounts) < 0:
            raise ConfigurationError(
                "A recipe needs at least one level and no negative amount"
            )


def mix(docs: DataFrame, tokens: Column, recipe: MixtureConfig) -> DataFrame:
    """Return the mixture, with one row for each time a document is sampled.

    Adds or replaces ``epoch`` (0-based), ``n_tokens`` and ``leaf_budget``. Documents are never
    truncated: a leaf includes every document that starts within its budget, so it overshoots by
    less than one document. If the corpus cannot fill the budget, all available data is returned.

    Null is treated as a regular value in level columns and ids. A null or negative ``tokens``
    counts as 0. Rows with the same leaf, id and text are sampled together, each contributing its
    own tokens. Ties in the seeded order are broken by id. Empty input produces an empty mixture.
    """
    join_keys = _identity_columns(recipe)
    reads_col = get_unused_column_name("_reads", docs)
    sampled = (
        _sample_documents(docs, tokens, recipe)
        .drop("copies")
        .withColumnRenamed("reads", reads_col)
    )
    selected_docs = join_lookup_table(docs, materialize(sampled), join_keys, "inner")
    return selected_docs.withColumn("epoch", _explode_range(reads_col)).drop(reads_col)


def reading_list(docs: DataFrame, tokens: Column, recipe: MixtureConfig) -> DataFrame:
    """Return the rows of ``mix`` with only ``doc_id``, the level columns and the added columns.

    Since no text is returned, the documents are scanned once and no join back is needed.
    """
    levels = (
        col("path")[depth].alias(level) for depth, level in enumerate(recipe.weights)
    )
    sampled = _sample_documents(docs, tokens, recipe).withColumn(
        "copy", _explode_range("copies")
    )
    epoch = _explode_range("reads").alias("epoch")
    return sampled.select(DOC_ID, epoch, *levels, "n_tokens", "leaf_budget")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _identity_columns(recipe: MixtureConfig) -> dict[str, Column]:
    path = array(*(col(level).cast("string") for level in recipe.weights))
    return {"path": path, DOC_ID: col(DOC_ID), "content": xxhash64(TEXT)}


def _sample_documents(
    docs: DataFrame, tokens: Column, recipe: MixtureConfig
) -> DataFrame:
    """Return each sampled document's key, ``copies``, ``reads``, token count and leaf budget."""
    key_columns = _identity_columns(recipe)
    token_counts = docs.select(
        *(expr.alias(name) for name, expr in key_columns.items()),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
    )
    unique_docs = materialize(
        token_counts.groupBy(*key_columns).agg(
            count("*").alias("copies"),
            F.sum("tokens").alias("tokens"),
            F.max("tokens").alias("n_tokens"),
        )
    )
    leaf_totals = unique_docs.groupBy("path").agg(F.sum("tokens").alias("supply"))
    budgets = materialize(
        allocate_leaf_budgets(materialize(leaf_totals), recipe).filter("budget > 0")
    )
    sampled = _count_reads(unique_docs, budgets, recipe.seed).filter("reads > 0")
    budget = col("budget").alias("leaf_budget")
    return sampled.select(*key_columns, "copies", "reads", "n_tokens", budget)


def allocate_leaf_budgets(leaf_totals: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Compute each leaf's integer token ``budget`` from its ``path`` and token count (``supply``).

    Leaves with no capacity, or with a zero weight anywhere on their path, are excluded.
    """
    depths = range(1, len(recipe.weights) + 1)
    has_positive_weight = (
        array_min(array(*(_node_weight(recipe, depth) for depth in depths))) > 0
    )
    leaves = leaf_totals.withColumn(
        "capacity", floor(col("supply") * recipe.max_epochs)
    )
    leaves = leaves.filter(has_positive_weight & (col("capacity") > 0))

    [corpus_tokens] = leaf_totals.agg(F.sum("supply")).first()
    total_budget = recipe.total_tokens or int(
        (corpus_tokens or 0) * recipe.corpus_share
    )

    def roll_up(depth: int) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("supply", "capacity"))
        node_cols = {
            "parent": F.slice("path", 1, depth - 1),
            "weight": _node_weight(recipe, depth),
        }
        return (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(*sums)
            .withColumns(node_cols)
        )

    nodes = _allocate_sibling_budgets(
        roll_up(1).withColumn("available", lit(total_budget).cast("long"))
    )
    for depth in depths[1:]:
        parents = nodes.select(
            col("path").alias("parent"), col("budget").alias("available")
        )
        nodes = _allocate_sibling_budgets(roll_up(depth).join(parents, "parent"))
    return nodes


def _node_weight(recipe: MixtureConfig, depth: int) -> Column:
    """Return the weight of the node at ``depth`` along ``path``."""
    level_weights = list(recipe.weights.values())[depth - 1]
    weight_map = map_from_arrays(
        lit(list(level_weights)).cast("array<string>"),
        lit([float(weight) for weight in level_weights.values()]).cast("array<double>"),
    )
    full_name = array_join(F.slice("path", 1, depth), "/", "")
    node_name = element_at("path", depth)
    return coalesce(
        weight_map[full_name], weight_map[node_name], lit(float(recipe.other_weight))
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split ``available`` among siblings in proportion to ``weight``, capped at ``capacity``."""
    saturation_point = col("capacity") / col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(saturation_point, "path")
    preceding = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    all_siblings = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    following_weight = F.sum("weight").over(all_siblings) - F.sum("weight").over(
        cumulative
    )
    budget_to_saturate = (
        F.sum("capacity").over(cumulative) + saturation_point * following_weight
    )
    children = children.withColumn("full", budget_to_saturate <= col("available"))

    is_full = col("full")
    uncapped_weight = F.sum(when(~is_full, col("weight")))
    remaining = col("available") - F.sum(
        when(is_full, col("capacity")).otherwise(0)
    ).over(all_siblings)

    def prorate(weight: Column) -> Column:
        fraction = try_divide(
            coalesce(weight, lit(0.0)), uncapped_weight.over(all_siblings)
        )
        return F.round(remaining * fraction).cast("long")

    # Differencing rounded cumulative shares makes allocations sum exactly to the remaining budget.
    allocation = prorate(uncapped_weight.over(cumulative)) - prorate(
        uncapped_weight.over(preceding)
    )
    budget = when(is_full, col("capacity")).otherwise(
        least(allocation, col("capacity"))
    )
    return children.select("path", "supply", budget.alias("budget"))


def _count_reads(docs: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Add ``reads``: the leaf's full epochs, plus one for documents in its final partial epoch."""
    full_epochs = F.expr("budget div supply")
    docs_with_budget = join_lookup_table(docs, budgets, {"path": col("path")}, "inner")
    sort_keys = [xxhash64(lit(seed), full_epochs, DOC_ID, "content"), col(DOC_ID)]
    ranked = with_rank(docs_with_budget, ["path"], sort_keys, sums=["tokens"])
    in_partial_epoch = col("running_tokens") - col("tokens") < col("budget") % col(
        "supply"
    )
    return ranked.withColumn(
        "reads", (full_epochs + in_partial_epoch.cast("int")).cast("int")
    )
