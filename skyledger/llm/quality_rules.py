"""Calibrate quality rule cutoffs per stratum, with a statistical bound on the false rejection rate.

A rule rejects a document whose signal exceeds a cutoff. Each stratum's labelled good documents form a holdout set: if
the cutoffs of r rules are calibrated on n of them to reject k in total, then the probability that the true false
rejection rate exceeds a is at most P(Binomial(n, a) < k + r). This is Wald's tolerance region ("An Extension of
Wilks' Method for Setting Tolerance Limits", 1943). It is exact for any distribution, and its penalty of one error per
rule accounts for searching every cutoff of every rule. The Bonferroni correction extends it to all strata jointly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import document_id, training_labels, sanitized_text
from skyledger.llm.text_signals import signal, text_counts
from skyledger.operators.groups import join_lookup
from skyledger.scratch import materialize

# Fixed rules, applied before any calibrated rule.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Signals are rounded up to this many steps per unit of log(1 + signal), which limits the candidate cutoffs per rule.
_QUANTIZATION_SCALE = 1000


@dataclass(frozen=True)
class RiskLimit:
    """An upper bound on the `false_rejection` rate of the `rules`, holding in all strata at the given `confidence`.

    Rules are signal names in priority order. A stratum with too few labels to calibrate them all uses the first ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[str, ...] = (
        "symbol_share",
        "repeated_word_share",
        "capital_share",
        "duplicate_line_share",
        "word_length",
    )

    def __post_init__(self):
        if not (
            0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1 and self.rules
        ):
            raise ValueError(
                "Give a false rejection between 0 and 1, a confidence from 0.5 to under 1, and a rule"
            )


def compute_quality_metrics(documents: DataFrame, stratum: Column) -> DataFrame:
    """Materialize each row's `doc_id`, `stratum`, text counts and `base_failed` (whether it violates a fixed rule).

    Null or empty text has no words and therefore fails.
    """
    metrics = documents.select(
        document_id(),
        stratum.alias("stratum"),
        text_counts(sanitized_text()).alias("counts"),
    )
    word_count = F.col("n_words")
    repeat_count = F.col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEATED_PERCENT * word_count
    )
    return materialize(
        metrics.select("doc_id", "stratum", "counts.*").withColumn(
            "base_failed", base_failed
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the `cutoff` of each active `rule` per `stratum`, using all labelled documents that pass the fixed rules.

    Among the cutoffs within its error budget, each rule selects the one with the fewest misclassifications, breaking
    ties toward the most lenient. The cutoff is placed halfway to the next good document. A rule is inactive if no cutoff
    beats keeping every document. `n_good`, `good_rejected` and `bad_rejected` are the supporting counts, and `allowance`
    is the stratum's error budget.

    Null is treated as its own stratum. Duplicate rows are counted once, and null labels are ignored.
    """
    holdout = (
        metrics.filter(~F.col("base_failed"))
        .join(training_labels(labels), "doc_id")
        .distinct()
    )
    is_good = F.col("quality") == 1
    histogram = materialize(
        holdout.select(
            "stratum",
            "quality",
            F.posexplode(F.array(*map(_quantize_signal, limit.rules))).alias(
                "rank", "step"
            ),
        )
        .groupBy("stratum", "rank", "step")
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    )
    strata = (
        histogram.filter("rank = 0 AND good > 0")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    alpha = (1 - limit.confidence) / max(strata.count(), 1)

    @F.arrow_udf("bigint")
    def compute_allowance(sizes: pa.Array) -> pa.Array:
        return pa.array(
            [
                error_allowance(size, limit.false_rejection, alpha)
                for size in sizes.to_pylist()
            ],
            pa.int64(),
        )

    descending_window = Window.partitionBy("stratum", "rank").orderBy(F.desc("step"))
    candidates = histogram.select(
        "stratum",
        "rank",
        F.floor((F.col("step") + F.lead("step").over(descending_window)) / 2).alias(
            "last_kept_step"
        ),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    )
    # Distribute the error budget across the rules round-robin.
    rule_budget = F.ceil((F.col("allowance") - F.col("rank")) / len(limit.rules))
    net_gain = F.col("bad_rejected") - F.col("good_rejected")
    cutoff = F.expm1(F.col("last_kept_step") / _QUANTIZATION_SCALE).alias("cutoff")
    cutoff_stats = F.struct(
        cutoff, "n_good", "good_rejected", "bad_rejected", "allowance"
    )
    return (
        join_lookup(
            candidates,
            strata.withColumn("allowance", compute_allowance("n_good")),
            ["stratum"],
            "inner",
        )
        .filter((F.col("good_rejected") < rule_budget) & (net_gain > 0))
        .groupBy("stratum", F.get(F.lit(list(limit.rules)), "rank").alias("rule"))
        .agg(
            F.max_by(cutoff_stats, F.struct(net_gain, "last_kept_step")).alias("choice")
        )
        .select("stratum", "rule", "choice.*")
    )


def _quantize_signal(rule: str) -> Column:
    return F.ceil(F.log1p(signal(rule)) * _QUANTIZATION_SCALE)


def error_allowance(trials: int, rate: float, alpha: float) -> int:
    """Return the largest m such that P(Binomial(`trials`, `rate`) < m) <= `alpha`. Requires `alpha` <= 0.5."""
    mean = trials * rate
    # By the Chernoff bound, the total probability of all outcomes below this is less than the smallest float.
    start = max(0, int(mean - 40 * math.sqrt(mean)))
    log_binomial_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(start + 1)
        - math.lgamma(trials - start + 1)
    )
    log_start_pmf = (
        log_binomial_coeff
        + start * math.log(rate)
        + (trials - start) * math.log1p(-rate)
    )
    outcomes = np.arange(start, math.ceil(mean))
    log_ratios = np.log((trials - outcomes) / (outcomes + 1) * rate / (1 - rate))
    cdf = np.cumsum(np.exp(np.cumsum(np.concatenate(([log_start_pmf], log_ratios)))))
    return start + int(np.searchsorted(cdf, alpha, side="right"))


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Add `broken_rules` and `kept` columns. A row is kept only if it passes both the fixed and the calibrated rules.

    A signal equal to its cutoff passes. A stratum without cutoffs is evaluated against the fixed rules only.
    """
    cutoffs_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", "cutoff"))
    ).alias("cutoffs")
    violations = (
        F.when(signal(rule) > F.try_element_at("cutoffs", F.lit(rule)), rule)
        for rule in limit.rules
    )
    return (
        join_lookup(
            metrics,
            materialize(cutoffs.groupBy("stratum").agg(cutoffs_by_rule)),
            ["stratum"],
        )
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("cutoffs")
    )
