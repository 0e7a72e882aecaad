"""Secrets in texts: fixed patterns, and random-looking strings that only few owners have.

A key that stands in the texts of many owners, or in many texts of one, is an example that they copied; one that a
single owner has in few places looks live. So every candidate is counted by the different documents and owners that hold it, over the
whole table, before it is judged. All of it is SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyward.llm.spans import Kind, SPAN, all_matches, listed, matches, number_of
from skyward.session import materialize

_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ASSIGN = Kind("assign", _ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGN, 1)) >= 6, lambda t: t.contains("=") | t.contains(":"))
ACCESS = Kind("access", "AKIA[A-Z0-9]+", lambda v: F.length(v) >= 20, lambda t: t.contains("AKIA"))
HEX = Kind("hex", "(?:\\G|(?<![0-9a-f]))[0-9a-f]{24,}+", lambda v: F.lit(True))
KINDS = [ASSIGN, ACCESS, HEX]

#: Long runs with small and capital letters and digits, as keys of many services have them.
RANDOM = Kind(
    "live", r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}+(?![A-Za-z0-9+/_-])", lambda v: v.rlike("[a-z]") & v.rlike("[A-Z]") & (F.length(F.regexp_replace(v, "[^0-9]", "")) >= 3), lambda t: t.rlike("[0-9]")
)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", most_owners: int = 1, most_documents: int = 10) -> DataFrame:
    """``(<id_col>, base, found, n_live)`` per row of ``docs``: the spans of the fixed patterns; those with
    random-looking strings that at most ``most_owners`` owners have, in at most ``most_documents`` different texts
    (kind ``live``), by start; and how many of all spans hold a value with so few owners and texts.

    Rows without an owner count as one more owner. Null and empty texts have no spans. Repeated rows give
    repeated rows and count as one document and owner. Other columns are left out."""
    text = F.col(text_col)
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("_owner"), F.xxhash64(text).alias("_text"),
        all_matches(text, KINDS).alias("base"), matches(text, RANDOM, len(KINDS)).alias("more"),
    ), "secrets")
    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])))
    held = scanned.select("_row", "_owner", "_text", F.explode(F.concat("base", clear)).alias("s"))
    secret = F.when(F.col("s.kind") == "assign", F.regexp_extract("s.value", _ASSIGN, 1)).otherwise(F.col("s.value"))
    held = held.select("_row", "_owner", "_text", "s", F.sha2(secret, 256).alias("key"))
    # Distinct owners and texts first: their counts then add up in many tasks, also for a key that a third of all rows hold.
    holders = F.array(F.struct(F.lit(True).alias("owner"), F.col("_owner").alias("name")), F.struct(F.lit(False).alias("owner"), F.col("_text").cast("string").alias("name")))
    spread = held.select("key", F.inline(holders)).distinct().groupBy("key").agg(F.count_if("owner").alias("owners"), F.count_if(~F.col("owner")).alias("documents"))
    live = held.join(spread.where((F.col("owners") <= most_owners) & (F.col("documents") <= most_documents)).select("key"), "key")
    per_row = live.groupBy("_row").agg(F.count("*").alias("n_live"), F.collect_list(F.when(F.col("s.kind") == "live", F.col("s"))).alias("added"))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPAN))))
    joined = scanned.select("_row", "_id", "base").join(per_row, "_row", "left")
    return joined.select(F.col("_id").alias(id_col), "base", every.alias("found"), F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"))


def secrets_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Per row: how many spans of each fixed kind, the SHA-256 of their list, the list of all spans, and how
    many of them look live."""
    found = secrets(docs, id_col, text_col, owner_col)
    counts = [number_of("base", kind).alias(f"n_{kind.name}") for kind in KINDS]
    return found.select(id_col, *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), "n_live")
