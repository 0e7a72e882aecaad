"""Personal data: fixed patterns, and identifiers found by the words that stand before known ones.

What the fixed patterns find are the seeds. The one to three words before them, such as ``Kontakt:`` or ``reach me
at``, are labels. One that stands before many different seeds is a pattern of its own, and what else stands behind
it is then an identifier too; a single word needs a colon or the like to count, and the longest known label before
a value decides. Labels and the values behind them form a graph; scores go back and forth over it a few times, so a
label gains from values that other good labels also introduce. All of it is SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyward.llm.spans import Kind, SPAN, all_matches, digits, listed, matches, number_of
from skyward.session import materialize


def _luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    turned = F.reverse(number)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(turned, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _part_fits(part: Column) -> Column:
    plain = F.regexp_replace(part, "^0+(?=.)", "")
    return F.when(F.length(plain) <= 3, plain.cast("int") <= 255).otherwise(False)


# A run may only be entered at its start or where the last match ended, which keeps long runs linear.
EMAIL = Kind(
    "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), lambda t: t.contains("@")
)
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda v: F.forall(F.split(v, r"\."), _part_fits))
CARD = Kind(
    "card", r"[0-9](?:[\x20-]?[0-9])++", lambda v: F.when(F.length(digits(v)).between(14, 19), _luhn(digits(v))).otherwise(False), lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){13}")
)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15), lambda t: t.contains("+"))
KINDS = [EMAIL, IP, CARD, PHONE]

_WORD = r"[\p{L}_-]++"
_VALUE = r"(?=[^\s\"',;<>]*[0-9@])[\p{L}\p{N}+@(][^\s\"',;<>]*(?:\x20[0-9(][0-9()/.-]*)*(?<=[\p{L}\p{N}])"
_LABELLED = rf"(?<![\p{{L}}\p{{N}}_-])((?:{_WORD}[:=#]?+\x20++){{0,2}}{_WORD}(?:\x20?[:=#])?+)(?:(?<=[:=#])\x20*+|\x20++)({_VALUE})"
#: One to three words, and a value with a digit or an at sign, which goes on over blanks between groups of digits.
LABELLED = Kind("context", _LABELLED, lambda v: F.length(F.regexp_extract(v, _LABELLED, 2)) >= 5, lambda t: t.rlike("[0-9@]"))


def _label_scores(edges: DataFrame, rounds: int, least: int) -> DataFrame:
    """``(label, score)`` from ``edges(label, value, seed)``: the mean belief in the values behind a label.

    Belief is 1 for seeds; for other values it is the mean score of their labels. Labels of under ``least``
    different seeds score nothing; those of under ``least`` different values are left out."""
    known = edges.groupBy("label").agg(F.count("*").alias("values")).where(F.col("values") >= least).select("label")
    edges = edges.join(known, "label")
    belief = edges.select("label", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(0.0).alias("belief"))
    labels = None
    for i in range(rounds):
        labels = belief.groupBy("label").agg(F.when(F.count_if("seed") >= least, F.sum("belief") / F.count("*")).otherwise(0.0).alias("score"))
        if i + 1 < rounds:
            values = edges.join(labels, "label").groupBy("value").agg(F.avg("score").alias("mean"))
            belief = edges.join(values, "value").select("label", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("belief"))
    return labels


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least_seeds: int = 5, least_score: float = 0.6) -> DataFrame:
    """``(<id_col>, base, found)`` per row of ``docs``: the spans of the fixed patterns, and those with the
    spans that labels add (kind ``context``), each by start.

    A label adds spans if it stands before at least ``least_seeds`` different seeds in the whole table and
    scores ``least_score`` or more. Values are taken whole, however long they are. Null and empty texts have no spans. Repeated rows give repeated rows, and
    their values count once. Other columns are left out."""
    text = F.col(text_col)
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), all_matches(text, KINDS).alias("base"), matches(text, LABELLED, len(KINDS)).alias("labelled")
    ), "personal-data")
    value = F.regexp_extract("s.value", _LABELLED, 2)
    near = scanned.where(F.size("labelled") > 0).select("_row", "base", F.explode("labelled").alias("s"))
    words = F.split(F.lower(F.regexp_extract("s.value", _LABELLED, 1)), r"\x20+(?![:=#])")
    near = near.select("_row", "base", words.alias("words"), value.alias("value"), (F.col("s.end") - F.length(value)).alias("start"), F.col("s.end").alias("end"))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    last = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.array_join(F.slice("words", -n, n), " "))
    near = near.withColumn("seed", overlaps).select("_row", "value", "start", "end", "seed", F.explode(last).alias("label"))
    near = near.where(F.col("label").rlike(r"[:=#]$|\x20"))
    edges = materialize(near.groupBy("label", "value").agg(F.max("seed").alias("seed")), "personal-data-labels")
    scored = near.where(~F.col("seed")).join(_label_scores(edges, rounds, least_seeds), "label")
    longest = F.max_by("score", F.length("label"))
    sure = scored.groupBy("_row", "start", "end", "value").agg(longest.alias("score")).where(F.col("score") >= least_score)
    span = F.struct(F.col("start").cast("int").alias("start"), F.lit(len(KINDS)).alias("rank"), F.col("end").cast("int").alias("end"), F.lit("context").alias("kind"), F.col("value").alias("value"))
    added = sure.groupBy("_row").agg(F.collect_list(span).alias("added"))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPAN))))
    return scanned.drop("labelled").join(added, "_row", "left").select(F.col("_id").alias(id_col), "base", every.alias("found"))


def personal_data_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how many spans of each fixed kind, the SHA-256 of their list, and the list of all spans."""
    found = personal_data(docs, id_col, text_col)
    counts = [number_of("base", kind).alias(f"n_{kind.name}") for kind in KINDS]
    return found.select(id_col, *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
