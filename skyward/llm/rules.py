"""Quality rules learned as a decision list: ordered conjunctions of thresholds on text statistics.

Sequential covering: grow a conjunction that singles out bad rows, prune it on rows that it wasn't grown
on, take away what it covers, and go on with the rest. The list reads as ``reject if a > 3 and b <= 0.2;
else reject if ...; else keep`` and runs as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.llm.quality import FIT_ROWS, labelled_sample
from skyward.llm.statistics import document_statistics, features
from skyward.session import materialize


@dataclass(frozen=True)
class Condition:
    feature: int
    above: bool
    limit: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] > self.limit) == self.above


def _covers(rule: list[Condition], x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule], initial=True) & np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray, longest: int) -> list[Condition]:
    """Adds the condition that gains most information on bad rows until none gains or all are bad."""
    rule: list[Condition] = []
    inside = np.ones(len(x), bool)
    while len(rule) < longest and inside.any() and not bad[inside].all():
        now, is_bad = x[inside], bad[inside]
        before = np.log2(is_bad.mean() or 1)
        best, gain = None, 1e-9
        for f in range(x.shape[1]):
            order = np.argsort(now[:, f], kind="stable")
            value, ones = now[order, f], np.cumsum(is_bad[order])
            cut = np.unique(np.searchsorted(value, np.unique(np.quantile(value, np.linspace(0, 1, 65))), "right")) - 1
            cut = cut[cut < len(value) - 1]
            for above in (False, True):
                p = ones[-1] - ones[cut] if above else ones[cut]
                n = len(value) - 1 - cut if above else cut + 1
                won = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
                if len(won) and won.max() > gain:
                    k = cut[won.argmax()]
                    best, gain = Condition(f, above, float((value[k] + value[k + 1]) / 2)), won.max()
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.95, longest: int = 4, most: int = 20, least: int = 10) -> list[list[Condition]]:
    """An ordered list of conjunctions that cover bad rows. Each is right on at least ``precision`` of the
    rows that it covers, both of those that it was grown on and of those that it was pruned on."""
    rules: list[list[Condition]] = []
    grown = np.arange(len(x)) % 3 != 0
    left = np.ones(len(x), bool)
    while len(rules) < most and bad[left & grown].sum() >= least:
        rule = _grow(x[left & grown], bad[left & grown], longest)
        hold_x, hold_bad = x[left & ~grown], bad[left & ~grown]

        def worth(r: list[Condition]) -> float:
            inside = _covers(r, hold_x)
            p = hold_bad[inside].sum()
            return (2 * p - inside.sum()) / max(1, inside.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        inside = _covers(rule, x) & left
        right = [bad[inside & part].mean() if (inside & part).any() else 0 for part in (grown, ~grown)]
        if not rule or min(right) < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rule_expression(rules: list[list[Condition]], columns: list[Column]) -> Column:
    """The list as ordered Spark conditions: false for rows that a rule rejects, else true."""
    verdict = None
    for rule in rules:
        held = F.lit(True)
        for c in rule:
            held = held & (columns[c.feature] > c.limit if c.above else columns[c.feature] <= c.limit)
        verdict = F.when(held, False) if verdict is None else verdict.when(held, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def quality_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 10, most_repeated: int = 20, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Per row of ``docs``: its statistics, ``base_failed`` and ``kept``.

    Texts of under ``least_words`` words, or with more than ``most_repeated`` percent of their words in
    repeated windows, fail the base rules. The others are kept unless a rule learned from ``labels.quality``
    rejects them. Null and empty texts fail; repeated rows get equal verdicts; without usable labels the base
    rules decide alone. Other columns are left out."""
    stats = materialize(document_statistics(docs, id_col, text_col), "text-statistics")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    x, good = labelled_sample(stats, labels, "quality", ~failed, id_col, fit_rows)
    kept = rule_expression(learn_rules(x, good == 0), list(features().values()))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & kept)
