"""Sample a corpus to target mixture weights with hierarchical token budgets, using only Spark SQL functions.

Documents are grouped into a tree, such as domain, language, source. Each node's token budget is split among its children
by weight. A child's shortfall is redistributed to its siblings, and to other branches only once their parent is also
exhausted. Each leaf then samples its documents in one seeded order per epoch until it reaches its budget.

The texts are scanned twice and never shuffled: the sampling plan is built from token counts and holds one cutoff per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.columns import coalesce_for_row_count, with_columns_no_pushdown
from tillhouse.operators.joins import join_lookup
from tillhouse.scratch import Measured, materialize, measure


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a grouping column and the weights of its values relative to their siblings.

    Values missing from ``weights``, including null, default to ``otherwise``. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0

    def weight(self, value: Column) -> Column:
        """Look up the weight for a value of this level's column."""
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return F.coalesce(
            weight_map[value] if self.weights else F.lit(None),
            F.lit(float(self.otherwise)),
        )


@dataclass(frozen=True)
class MixConfig:
    """Hierarchy levels (top level first) and total budget: ``tokens`` if set, otherwise ``share`` of the corpus tokens."""

    levels: Sequence[MixLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (*level.weights.values(), level.otherwise)
        ]
        if (
            not self.levels
            or self.max_epochs < 1
            or min(*weights, self.tokens or 0, self.share) < 0
        ):
            raise ValueError(
                "a recipe needs a level and an epoch, and no weight or budget may be negative"
            )


def leaf_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per leaf with its ``path``, its ``docs`` and ``tokens`` counts, and its token ``budget``."""
    return _compute_budgets(_count_doc_tokens(docs, config), config).rows


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample documents to the target mixture, returning one row per draw with all columns of ``docs``.

    ``epoch`` is the zero-based index of a document's draw, ``n_tokens`` its word count, and ``tokens_taken`` how many of
    those fit the leaf's budget: all, except in the leaf's last document. Sampling depends on the seed and on each
    document's id and text, not on row order or partitioning, and a larger budget yields a superset of the draws.

    Null is treated as a regular grouping value. Documents without words, including null texts, add no tokens and are
    never sampled. Duplicate rows are sampled together. If the corpus cannot fill the budget, every epoch uses all of it.
    """
    token_counts_df = materialize(_count_doc_tokens(docs, config))
    budgets = _compute_budgets(token_counts_df, config)
    leaves = budgets.with_column("epochs", F.expr("int(budget div tokens)"))
    leaves = leaves.with_column("rest", F.expr("budget % tokens")).select(
        "path", "docs", "epochs", "rest"
    )
    plan = leaves.rows.select("path", "epochs").join(
        _find_epoch_cutoffs(token_counts_df, leaves, config.seed), "path", "left"
    )
    plan = measure(coalesce_for_row_count(plan, leaves.count))

    keyed_df = docs.select(
        F.struct("*").alias("doc"), *_path_and_identity_columns(config)
    )
    joined_df = join_lookup(
        keyed_df,
        plan,
        ["path"],
        spread_by=["identity"],
        how="inner",
        key_source=token_counts_df,
    )
    sampling_key = _sampling_key(config.seed)
    num_draws = F.col("epochs") + F.when(
        sampling_key <= F.col("last_turn"), 1
    ).otherwise(0)
    selected_df = with_columns_no_pushdown(
        joined_df.filter(num_draws > 0), {"n_tokens": _token_count(F.col("doc.text"))}
    )
    exploded_df = selected_df.filter("n_tokens > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_draws - 1))
    )

    is_last = (F.col("epoch") == F.col("epochs")) & (sampling_key == F.col("last_turn"))
    tokens_taken = (
        F.when(is_last, F.col("last_tokens"))
        .otherwise(F.col("n_tokens"))
        .alias("tokens_taken")
    )
    passthrough_columns = (
        name
        for name in docs.columns
        if name.lower() not in ("epoch", "n_tokens", "tokens_taken")
    )
    return exploded_df.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_columns),
        "epoch",
        "n_tokens",
        tokens_taken
    )


def _token_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def _path_and_identity_columns(config: MixConfig) -> list[Column]:
    path = F.array(*(F.col(level.column).cast("string") for level in config.levels))
    return [path.alias("path"), F.xxhash64("doc_id", "text").alias("identity")]


def _sampling_key(seed: int) -> Column:
    """Return a hash from 0 to 2 ** 63 that orders the documents in a leaf's final, partial epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "identity"), 1)


def _count_doc_tokens(docs: DataFrame, config: MixConfig) -> DataFrame:
    return docs.select(
        *_path_and_identity_columns(config), _token_count(F.col("text")).alias("tokens")
    )


def _compute_budgets(token_counts_df: DataFrame, config: MixConfig) -> Measured:
    """Aggregate to one row per leaf, then allocate the budget top-down, one level at a time."""
    leaf_totals_df = (
        token_counts_df.groupBy("path")
        .agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    weights = [
        level.weight(F.col("path")[depth]) for depth, level in enumerate(config.levels)
    ]
    capacity = F.when(
        F.array_min(F.array(*weights)) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    leaves = measure(
        leaf_totals_df.withColumn("capacity", capacity), tokens=F.sum("tokens")
    )
    total_budget = (
        round(config.share * (leaves.observed["tokens"] or 0))
        if config.tokens is None
        else config.tokens
    )

    nodes_df = None
    for depth, weight in enumerate(weights):
        children_df = leaves.rows.filter("capacity > 0").groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        )
        children_df = children_df.agg(F.sum("capacity").alias("capacity"))
        children_df = children_df.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if nodes_df is None:
            nodes_df = _allocate_to_children(
                children_df.withColumn("available", F.lit(total_budget))
            )
        else:
            nodes_df = _allocate_to_children(
                children_df.join(nodes_df.toDF("parent", "available"), "parent")
            )
    budgets_df = (
        leaves.rows.drop("capacity")
        .join(nodes_df, "path", "left")
        .fillna(0, ["budget"])
    )
    return measure(coalesce_for_row_count(budgets_df, leaves.count))


def _allocate_to_children(children_df: DataFrame) -> DataFrame:
    """Split each parent's ``available`` tokens among its children by weight, capping each at its capacity.

    This is water-filling: children are sorted by capacity per unit of weight. Assuming that all children before a given
    one are saturated yields a rate in tokens per weight for the rest, and the highest such rate is the correct one.
    Cumulative sums are rounded instead of individual shares so that the integer budgets sum to the parent's.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    cumulative_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_budget = F.col("available") - (
        F.sum("capacity").over(cumulative_window) - F.col("capacity")
    )
    rates_df = children_df.withColumn(
        "rate", remaining_budget / F.sum("weight").over(reverse_window)
    )
    rate = F.max("rate").over(Window.partitionBy("parent"))
    shares_df = rates_df.withColumn(
        "share", F.least(F.col("capacity"), rate * F.col("weight"))
    )
    cumulative_df = shares_df.withColumn(
        "reached", F.floor(F.sum("share").over(cumulative_window) + 0.5)
    )
    rounded_share = F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)
    return cumulative_df.select(
        "path", F.least("capacity", rounded_share).alias("budget")
    )


def _find_epoch_cutoffs(
    token_counts_df: DataFrame, leaves: Measured, seed: int
) -> DataFrame:
    """Find the last document of each leaf's partial epoch and how many of its tokens fit the budget.

    To avoid a full sort, a leaf of n documents is split into about sqrt(n) buckets by sampling key range. The bucket
    totals identify the bucket containing the cutoff, and only that one is sorted. No window exceeds about sqrt(n) rows.
    """
    joined_df = join_lookup(
        token_counts_df.filter("tokens > 0"),
        leaves,
        ["path"],
        spread_by=["identity"],
        how="inner",
    )
    sampling_key = _sampling_key(seed)
    bucketed_df = joined_df.filter("rest > 0").withColumns(
        {
            "turn": sampling_key,
            "slice": F.floor(sampling_key / 2.0**63 * F.sqrt("docs")),
        }
    )
    cutoff_buckets = measure(
        coalesce_for_row_count(
            _find_budget_boundary(bucketed_df, "slice").select("path", "slice", "rest"),
            leaves.count,
        )
    )
    candidates_df = join_lookup(
        bucketed_df.drop("rest"),
        cutoff_buckets,
        ["path", "slice"],
        spread_by=["identity"],
        how="inner",
    )
    cutoffs_df = _find_budget_boundary(candidates_df, "turn")
    return cutoffs_df.selectExpr(
        "path", "turn AS last_turn", "(rest + copies - 1) div copies AS last_tokens"
    )


def _find_budget_boundary(df: DataFrame, order_column: str) -> DataFrame:
    """Find each leaf's ``order_column`` value where cumulative tokens reach ``rest``, and the ``rest`` left before it."""
    totals_df = df.groupBy("path", "rest", order_column).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("copies")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_column)
    ) - F.col("tokens")
    return totals_df.withColumn("rest", F.col("rest") - preceding_tokens).filter(
        "rest BETWEEN 1 AND tokens"
    )
