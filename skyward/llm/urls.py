"""URL verdicts: rules on host and path, and boosted trees on lexical features for the rest.

The trees are fitted on a bounded sample of labelled URLs and run as Spark conditions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.llm.boosting import fit_trees

#: Most labelled URLs that the trees are fitted on, taken by their hash.
FIT_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains and for paths that start like the rule's."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    number = lambda text, kept: F.length(F.regexp_replace(text, f"[^{kept}]", "")).cast("double")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    name = F.regexp_replace(host, r"\.[^.]*$", "")
    return {
        "length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "depth": number(path, "/"), "labels": number(host, "."),
        "digits": number(url, "0-9") / F.greatest(F.length(url), F.lit(1)), "host_digits": number(host, "0-9"), "hyphens": number(host, r"\-"),
        "parameters": F.when(query == "", 0.0).otherwise(number(query, "&") + 1), "entropy": _entropy(name),
    }


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``(<id_col>, host, path, rule, verdict, score)`` per row of ``pages``.

    The longest fitting rule decides; elsewhere the verdict is ``block`` if the trees give the URL a
    probability over one half of being bad. ``labelled(url, bad)`` teaches them, with 1 for bad and 0 for good
    URLs; the share of bad ones among hosts with the same last label is one of the features. Null URLs and
    those without ``://`` have an empty host and path and go by the trees. Repeated rows get equal verdicts;
    without labels nothing more is blocked. Other columns are left out."""
    url = F.coalesce(F.col("url"), F.lit(""))
    features = lexical_features(url, F.col("host"), F.col("path"))
    last = F.substring_index("host", ".", -1)

    def described(rows: DataFrame, *kept: str) -> DataFrame:
        parts = rows.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        return parts.select(*kept, "host", "path", last.alias("suffix"), *[f.alias(f"f_{k}") for k, f in features.items()])

    known = described(labelled.where("url is not null and bad in (0, 1)").select("url", "bad").distinct(), "url", "bad")
    suffixes = known.groupBy("suffix").agg(((F.sum("bad") + 0.5) / (F.count("*") + 1)).alias("f_suffix"))
    names = [*[f"f_{k}" for k in features], "f_suffix"]
    with_suffix = lambda rows: rows.join(suffixes, "suffix", "left").fillna(0.5, ["f_suffix"])
    sample = with_suffix(known).orderBy(F.xxhash64("url"), "url").limit(fit_rows).select("bad", *names).collect()
    table = np.array([tuple(r) for r in sample], dtype=float).reshape(len(sample), len(names) + 1)
    trees = fit_trees(table[:, 1:], table[:, 0], trees=12, depth=3, rate=0.5)
    rows = with_suffix(described(pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url")), "_id"))
    scored = rows.select("_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("r"), trees.expression([F.col(n) for n in names]).alias("score"))
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return scored.select(F.col("_id").alias(id_col), "host", "path", "r.rule", F.coalesce("r.verdict", learned).alias("verdict"), "score")


def labelled_by_host_words(pages: DataFrame, words: list[str], url_col: str = "url") -> DataFrame:
    """Labels for URLs that nobody has judged: bad if the host's name has one of ``words``."""
    url = F.col(url_col)
    bad = F.coalesce(host_of(url).rlike("(^|[.-])(" + "|".join(words) + ")([.-]|$)"), F.lit(False))
    return pages.select(url.alias("url"), bad.cast("int").alias("bad"))
