"""Sample a training mixture whose token counts follow target weights over a tree of sources.

Token budgets are computed on one row per tree node. Each leaf's sample then reduces to a number of
full epochs and a cutoff in the final partial epoch, so the texts never need to be sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.expressions import document_key, indices, text_or_empty, split_words
from forecourt.llm.steps import store, with_derived_columns, join_document_facts

# An epoch's sort keys are split into 2 ** 12 range buckets, of which only one has to be sorted.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that names its nodes, and their weights among siblings.

    Unlisted and null names get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")

    def weight(self, name: Column) -> Column:
        """Return the weight of the node with the given name."""
        cases = [
            F.when(name == key, float(value)) for key, value in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """The mixture's levels, from the root down, and its token budget.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    No document is sampled more than ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    corpus_share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1


def mix_sources(
    docs: DataFrame, config: MixtureConfig, seed: int = 0, tokens: Column | None = None
) -> DataFrame:
    """Return a row per sampled document and 0-based ``epoch``, with ``n_tokens`` and ``draw_order``.

    Each leaf samples its documents in a new seeded order per epoch until its budget is reached, so
    it exceeds the budget by less than one document. ``tokens`` defaults to the word count.

    Documents without tokens, such as null and empty texts, are never sampled; long ones are never
    truncated. Null is a valid node name, and ids may be null. Rows with the same id and text all
    count toward the budget and share a sort key, so they are sampled together. Empty input returns
    no rows. The result is independent of input partitioning. Existing columns with the same names
    as the added ones are replaced, and all others are preserved.
    """
    token_count = (
        F.size(split_words(text_or_empty()))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    counted_docs = with_derived_columns(
        docs, token_count.cast("long"), lambda value: {"n_tokens": value}
    )
    path = F.array(*[F.col(level.column).cast("string") for level in config.levels])
    doc_hash = F.xxhash64(document_key())

    def compute_draw_order(document: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("int"), document)

    token_counts = store(
        counted_docs.filter(F.col("n_tokens") > 0).select(
            path.alias("path"),
            doc_hash.alias("document"),
            F.col("n_tokens").alias("tokens"),
        )
    )
    budgets = store(
        compute_leaf_budgets(token_counts, config).select(
            "path",
            F.expr("budget div tokens").cast("int").alias("epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
        )
    )
    partial_epoch = token_counts.join(
        budgets.filter(F.col("rest") > 0), "path"
    ).withColumn("order", compute_draw_order(F.col("document"), F.col("epochs")))
    sampling_plan = store(budgets.join(_compute_cutoffs(partial_epoch), "path", "left"))

    def explode_epochs(leaf: Column) -> dict[str, Column]:
        within_cutoff = compute_draw_order(doc_hash, leaf["epochs"]) <= leaf["cutoff"]
        num_epochs = leaf["epochs"] + F.when(within_cutoff, 1).otherwise(0)
        return {"epoch": F.explode(indices(F.when(F.col("n_tokens") > 0, num_epochs)))}

    sampled = join_document_facts(
        counted_docs,
        path,
        sampling_plan.withColumnRenamed("path", "key"),
        explode_epochs,
    )
    return sampled.withColumn(
        "draw_order", compute_draw_order(doc_hash, F.col("epoch"))
    )


def compute_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, total ``tokens`` and ``budget`` from rows of paths and tokens.

    A node's budget is capped at the capacity of its leaves. A shortfall is redistributed to the
    node's siblings first, and only what they cannot cover goes to the siblings of its ancestors.
    """
    path = F.col("path")
    capacity = F.col("tokens") * config.max_epochs
    for depth, level in enumerate(config.levels):
        capacity = F.when(level.weight(path[depth]) > 0, capacity).otherwise(0)
    totals = token_counts.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    leaves = store(totals.withColumn("capacity", capacity))

    target_tokens = F.coalesce(
        F.lit(config.total_tokens), F.round(F.sum("tokens") * config.corpus_share)
    )
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        F.least(target_tokens.cast("long"), F.sum("capacity")).alias("budget")
    )
    for depth, level in enumerate(config.levels):
        children = (
            leaves.filter(F.col("capacity") > 0)
            .groupBy(F.slice(path, 1, depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns(
                {"parent": F.slice(path, 1, depth), "weight": level.weight(path[depth])}
            )
        )
        budgets = _allocate_budget(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path").select("path", "tokens", "budget")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, up to their ``capacity``.

    Uses water-filling: children are sorted by the order in which they reach capacity. Each yields a
    candidate rate of tokens per unit weight, assuming all earlier children are at capacity. The true
    rate is the maximum of these.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(cumulative_window) + F.col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(cumulative_window)
        + F.col("weight")
    )
    exact_share = F.least(
        F.col("capacity"), F.col("weight") * F.max("rate").over(sibling_window)
    )
    # Round by the largest remainder method so that the shares sum exactly to the budget.
    floored_share = F.floor("ideal")
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(floored_share - F.col("ideal"), "path")
    )
    rounds_up = remainder_rank <= F.col("budget") - F.sum(floored_share).over(
        sibling_window
    )
    return (
        children.withColumn("rate", remaining_budget / remaining_weight)
        .withColumn("ideal", exact_share)
        .select("path", (floored_share + rounds_up.cast("long")).alias("budget"))
    )


def _compute_cutoffs(partial_epoch: DataFrame) -> DataFrame:
    """Return each leaf's ``cutoff``: the ``order`` at which cumulative tokens reach ``rest``."""
    bucketed = partial_epoch.withColumn(
        "range", F.shiftright("order", 64 - _RANGE_BITS)
    )
    cutoff_buckets = store(_find_cutoff_step(bucketed, "range"))
    cutoff_bucket_rows = bucketed.drop("rest").join(cutoff_buckets, ["path", "range"])
    return _find_cutoff_step(cutoff_bucket_rows, "order").select(
        "path", F.col("order").alias("cutoff")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find, per leaf, the ``step_col`` value at which cumulative tokens reach ``rest``.

    The returned ``rest`` is the budget remaining at the start of that step.
    """
    step_totals = df.groupBy("path", "rest", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    with_remaining = step_totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return with_remaining.filter(F.col("rest").between(1, F.col("tokens"))).drop(
        "tokens"
    )
