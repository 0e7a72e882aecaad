"""A Merkle manifest of a table: one digest that changes with any row, and per row the proof that it belongs.

Rows are the leaves of one tree per group, in ascending order of their ids. Where a leaf stands follows from
a bitmap of the group's ids: 64 ids share a word, every word knows how many ids lie before it, and the ones
below an id's own bit give the rest, so the rows themselves are never sorted. Nodes then travel keyed by the
run they belong to; each run is a small array with a slot per node, and one shuffle reduces two levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.plans.windows import dense_rank_within, running_sum
from skyward.session import materialize

#: Nodes that one digest covers, and those that a shuffle brings together: two levels of them.
FAN = 8
RUN = FAN * FAN
#: Most groups whose sizes and roots are sent to every executor, at about 200 bytes each.
BROADCAST_GROUPS = 200_000
#: The bitmap word of rows without an id; it lies before all others.
_NO_ID = -(1 << 58)


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hex."""
    return F.sha2(text, 256)


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and the value; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return digest(F.concat(*parts))


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves(g, id, leaf)`` with ``pos``, the place of the leaf in its group from 0.

    Rows equal in all three are one leaf. Different rows with one id, and rows without an id, follow each
    other by their digests; only their words need a rank."""
    word = F.coalesce(F.shiftright("id", 6), F.lit(_NO_ID))
    bit = F.coalesce(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int")), F.lit(0).cast("long"))
    leaves = leaves.withColumn("word", word)
    words = leaves.groupBy("g", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
    words = materialize(words, "manifest-bitmap")
    many = words.where(F.col("rows") > F.bit_count("bits")).select("g", "word")
    if many.isEmpty():
        before = running_sum(words, ["word"], "rows", ["g"], out="before", unique_keys=True)
        return leaves.join(before, ["g", "word"]).withColumn("pos", F.col("before") + _ones_below()).select(*leaves.columns, "pos").drop("word")
    repeated = leaves.join(many, ["g", "word"]).select("g", "word", F.struct("id", "leaf").alias("key"))
    ranks = materialize(dense_rank_within(repeated, ["key"], ["g", "word"], "inside"), "manifest-repeats")
    sizes = ranks.groupBy("g", "word").agg(F.count("*").alias("distinct"))
    words = words.join(sizes, ["g", "word"], "left").withColumn("rows", F.coalesce("distinct", "rows"))
    before = running_sum(words, ["word"], "rows", ["g"], out="before", unique_keys=True)
    found = leaves.join(before, ["g", "word"])
    inside = ranks.select("g", "word", F.col("key.id").alias("_id"), F.col("key.leaf").alias("leaf"), "inside")
    found = found.alias("f").join(
        inside.alias("i"),
        (F.col("f.g") == F.col("i.g")) & (F.col("f.word") == F.col("i.word")) & F.col("f.id").eqNullSafe(F.col("i._id")) & (F.col("f.leaf") == F.col("i.leaf")),
        "left",
    )
    return found.withColumn("pos", F.col("before") + F.coalesce("inside", _ones_below())).select(*[f"f.{c}" for c in leaves.columns], "pos").drop("word")


def _ones_below() -> Column:
    """Ids of the word below the row's own bit."""
    from_own = F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    return F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_own))).cast("long")


def _levels(n: Column) -> Column:
    """How often a run of ``n`` nodes, at most ``RUN``, is reduced until one is left."""
    return F.when(n <= 1, 0).when(n <= FAN, 1).otherwise(2)


def _others(level: str, slot: Column) -> Column:
    """The digests beside that of ``slot`` in its run of ``FAN``, as the text before it and after it."""
    first = slot - slot % FAN
    return F.struct(
        F.array_join(F.slice(level, (first + 1).cast("int"), (slot - first).cast("int")), "").alias("before"),
        F.array_join(F.slice(level, (slot + 2).cast("int"), (first + FAN - 1 - slot).cast("int")), "").alias("after"),
    )


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """``(g, run, nodes, above, n, top, path)`` for every run of ``nodes(g, pos, digest, n)``, where ``n`` is the
    number of nodes of the group and ``most`` the largest one: the digests of the run and of the level above
    it, the digest of the whole group, and the steps from the run's own digest up to that."""
    runs = nodes.groupBy("g", F.floor(F.col("pos") / RUN).alias("run")).agg(
        F.array_sort(F.collect_set(F.struct("pos", "digest"))).alias("slots"), F.max("n").alias("n")
    )
    runs = runs.select("g", "run", "n", F.col("slots.digest").alias("nodes"))
    joined = lambda i: digest(F.array_join(F.slice("nodes", (i * FAN + 1).cast("int"), FAN), ""))
    above = F.transform(F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FAN)), joined)
    runs = runs.withColumn("above", above)
    own = F.when(F.col("n") == 1, F.col("nodes")[0]).when(F.col("n") <= FAN, F.col("above")[0]).otherwise(digest(F.array_join("above", "")))
    runs = materialize(runs.withColumn("own", own), "manifest-runs")
    if most <= RUN:
        return runs.withColumn("top", F.col("own")).withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    upper = runs.select("g", F.col("run").alias("pos"), F.col("own").alias("digest"), F.ceil(F.col("n") / RUN).alias("n"))
    return runs.join(_steps(upper, -(-most // RUN)).select("g", F.col("pos").alias("run"), "top", "path"), ["g", "run"])


def _steps(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes(g, pos, digest, n, ...)`` with ``top``, the digest of the whole group, and ``path``: per level from
    the node up, the digests that stand before and after its own in its run."""
    runs = _climb(nodes.select("g", "pos", "digest", "n"), most).drop("n")
    slot = F.col("pos") % RUN
    steps = F.slice(F.array(_others("nodes", slot), _others("above", F.floor(slot / FAN))), F.lit(1), _levels(F.col("n")))
    placed = nodes.withColumn("run", F.floor(F.col("pos") / RUN)).join(runs, ["g", "run"])
    return placed.withColumn("path", F.concat(steps, "path")).select(*nodes.columns, "top", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the steps of its proof lead to."""
    return F.aggregate(path, leaf, lambda now, step: digest(F.concat(step["before"], now, step["after"])))


def proof_text(path: Column) -> Column:
    """All digests of a proof, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def with_proofs(leaves: DataFrame, id_col: str, group_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``_subroot``, ``_root`` and ``_path``: the digest of the row's group, that of the table, and the
    proof, which ``folded`` turns into the root again.

    ``id_col`` holds whole numbers. While a tree has several nodes, every 8 consecutive ones become the digest
    of their joined digests. The groups' roots, ordered by group with null first, are the leaves of the last
    tree. Equal rows are one leaf and get equal proofs; rows without an id come first in their group, and rows
    that share an id follow each other by digest. An empty table has no root and gives no rows."""
    known = leaves.select(F.col(group_col).cast("string").alias("_name")).distinct()
    groups = materialize(dense_rank_within(known, ["_name"], out="g"), "manifest-groups")
    n_groups = groups.count()
    of_groups = F.broadcast if n_groups <= BROADCAST_GROUPS else lambda df: df  # a large group's rows stay where they are
    keyed = leaves.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(leaves.columns)})
    at = {c: f"c{i}" for i, c in enumerate(leaves.columns)}
    keyed = keyed.join(of_groups(groups), keyed[at[group_col]].cast("string").eqNullSafe(F.col("_name"))).drop("_name")
    rows = keyed.withColumn("id", F.col(at[id_col]).cast("long")).withColumn("leaf", F.col(at[leaf_col]))
    placed = materialize(_places(rows).withColumnRenamed("leaf", "digest"), "manifest-leaves")
    sizes = placed.groupBy("g").agg((F.max("pos") + 1).alias("n"))
    most = sizes.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    steps = _steps(placed.join(of_groups(sizes), "g"), most)
    tops = steps.groupBy(F.col("g").alias("pos")).agg(F.min("top").alias("digest"))
    upper = _steps(tops.select(F.lit(0).alias("g"), "pos", "digest", F.lit(n_groups).cast("long").alias("n")), n_groups)
    upper = upper.select(F.col("pos").alias("g"), F.col("top").alias("_root"), F.col("path").alias("_upper"))
    return steps.join(of_groups(upper), "g").select(
        *[F.col(at[c]).alias(c) for c in leaves.columns], F.col("top").alias("_subroot"), "_root", F.concat("path", "_upper").alias("_path")
    )
