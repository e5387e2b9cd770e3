"""Mix sources according to target weights.

Each source's target is filled with full epochs, followed by a weighted sample without replacement
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006). A document's sampling
key is an exponential variate divided by its quality. Documents are selected in key order until
their cumulative size fills the remainder of the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    isnan,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tickweave.llm.frames import deterministic_uniform, with_exclusive_prefix_sums
from tickweave.plans.sizing import lookup_join
from tickweave.plans.workspace import pin, pin_coalesced

_MIN_QUALITY = 1e-30


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    n_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(n_words, lit(0)).cast("long")


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of characters other than digits or ASCII symbols, a cheap quality score."""
    n_symbols = regexp_count(text, lit(r"[!#-&*+/-9<=>@\[-`{-~]"))
    return 1 - try_divide(n_symbols, length(text))


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that preserves its sort order, with nulls last."""
    return coalesce(concat(lit("+"), "source"), lit("-")).alias("source_key")


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = docs_df.select("source", _source_key()).distinct()
    indexed_df = with_exclusive_prefix_sums(
        sources_df, [], ["source_key"], {"number": lit(1)}
    )
    weights = lit([float(weight) for weight in weight_cycle])
    weight_idx = (col("number") % len(weight_cycle)).cast("int")
    return indexed_df.select("source", get(weights, weight_idx).alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets each document's copy count. ``quotas`` has one row per source."""

    docs: DataFrame
    draws: DataFrame
    quotas: DataFrame
    key: Column

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
        copies = col("epochs") + is_sampled.cast("int")
        return lookup_join(df, self.quotas, ["source_key"]).withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Report each document's ``size``, source size and ``target``, and sampled size (``taken``)."""
        sampled_size = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.draws).select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each input row repeated according to its copy count."""
        keyed_df = self.docs.select(
            struct("*").alias("row"), _source_key(), self.key.alias("key")
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed_df).select("row", repeats).select("row.*")


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_share`` of the total ``size`` across sources in proportion to their weights.

    ``docs_df`` must include ``source``, and ``weights_df`` has ``source`` and ``weight``. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. Documents are never split, so a source misses its target by at most half a document.

    - Null is treated as its own source. Sources without a positive weight contribute nothing.
    - A null size counts as 0 towards the target. Long text is not truncated.
    - Documents with null, NaN or non-positive quality are sampled last.
    - Rows with the same id (including null) and text tie, and are included or excluded together.
    - Empty input yields an empty mix. ``Mix.documents`` preserves all other columns.
    """
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    sampling_key = -log(deterministic_uniform("mixing", seed)) / weight
    size = coalesce(size.cast("long"), lit(0)).alias("size")
    draws_df = pin(
        docs_df.select(
            "doc_id", "source", _source_key(), size, sampling_key.alias("key")
        )
    )
    targets_df = _compute_source_targets(draws_df, weights_df, budget_share, max_epochs)

    key_sizes_df = draws_df.groupBy("source_key", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = with_exclusive_prefix_sums(
        key_sizes_df, ["source_key"], ["key"], {"before": col("size")}
    )
    remaining_size = col("target") - col("epochs") * col("source_size")
    cutoffs_df = (
        lookup_join(cumulative_df, targets_df, ["source_key"])
        .filter(col("before") + col("size") / 2 < remaining_size)
        .groupBy("source_key")
        .agg(F.max("key").alias("last_key"))
    )
    return Mix(
        docs_df,
        draws_df,
        pin_coalesced(targets_df.join(cutoffs_df, "source_key", "left")),
        sampling_key,
    )


def _compute_source_targets(
    draws_df: DataFrame, weights_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target and number of full epochs using water-filling.

    Each target is ``min(cap, level * weight)``, with the level chosen so targets sum to the budget.
    The capped sources are those with the lowest cap-to-weight ratio. Capping any other number of
    them gives a lower level, so the correct level is the maximum over all prefixes of that order.
    """
    valid_weights_df = weights_df.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights_df = valid_weights_df.groupBy(_source_key()).agg(
        F.max("weight").alias("weight")
    )
    sizes_df = draws_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    cap = when(col("weight").isNotNull(), col("source_size") * float(max_epochs))
    sources_df = pin_coalesced(
        sizes_df.join(source_weights_df, "source_key", "left").withColumn("cap", cap)
    )
    total_size, total_cap = (
        sources_df.agg(F.sum("source_size"), F.sum("cap")).fillna(0).first()
    )

    cumulative_df = with_exclusive_prefix_sums(
        sources_df.dropna(subset="weight"),
        [],
        [(col("cap") / col("weight")).desc(), "source_key"],
        {"caps_before": col("cap"), "weights_before": col("weight")},
    )
    capped_size = total_cap - col("caps_before") - col("cap")
    candidate_levels = (budget_share * total_size - capped_size) / (
        col("weights_before") + col("weight")
    )
    level = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0

    target = coalesce(least("cap", level * col("weight")), lit(0.0))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).alias("epochs")
    return sources_df.select(
        "source_key", "source_size", target.alias("target"), epochs
    )
