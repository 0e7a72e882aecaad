"""Quality scores of documents: gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from skyward.llm.boosting import Trees, fit_trees
from skyward.llm.common import with_labels
from skyward.llm.statistics import document_statistics, features
from skyward.session import materialize

#: Most labelled rows that the trees are fitted on, taken by the hash of their id.
FIT_ROWS = 50_000


def labelled_sample(stats: DataFrame, labels: DataFrame, label: str, learn: Column, id_col: str = "doc_id", most: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` labelled rows for which ``learn`` holds."""
    known = with_labels(stats.where(learn), labels, label, id_col)
    rows = known.select(F.xxhash64(id_col).alias("_order"), F.col("_label"), *[c.alias(f"f_{k}") for k, c in features().items()])
    table = rows.orderBy("_order").limit(most).drop("_order").toArrow()
    x = np.stack([table.column(i).to_numpy() for i in range(1, table.num_columns)], axis=1)
    return x, table.column(0).to_numpy()


def tree_scores(trees: Trees, columns: list[Column]) -> Column:
    """The trees' probability of class 1, a batch of rows at a time."""

    @arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(trees.score(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)))

    return score(F.array(*columns))


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``(<id_col>, score)`` per row of ``docs``: the probability that its ``quality`` is 1.

    The trees learn from labelled rows for which ``learn``, a condition on the id, holds. They see text
    statistics only. Null and empty texts are scored like any other; repeated rows get equal scores; without
    usable labels every score is 0.5. Other columns are left out."""
    stats = materialize(document_statistics(docs, id_col, text_col), "text-statistics")
    trees = fit_trees(*labelled_sample(stats, labels, "quality", learn, id_col, fit_rows))
    return stats.select(id_col, tree_scores(trees, list(features().values())).alias("score"))
