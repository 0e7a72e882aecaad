"""Shingle join, tokenizer alignment and manifests against plain Python versions. All texts are made up."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyward.llm import jobs
from skyward.llm.alignment import Aligner, aligned_documents, common_groups
from skyward.llm.merkle import digest, folded, leaf_digest, proof_text, with_proofs
from skyward.llm.shingle_join import run_keys, similar_documents
from skyward.llm.signature_tree import SignatureTree


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _components(names, linked):
    root = {n: n for n in names}
    for _ in names:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _near_copies():
    """Groups of texts that differ in some words, so that similarities lie on both sides of 0.85."""
    draw = np.random.default_rng(4)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  two"), (6, "one two three"), (7, "a b c d"), (8, "x " * 9000)]
    for group in range(12):
        base = [f"w{k}" for k in draw.integers(0, 400, draw.integers(20, 300))]
        for _ in range(12):
            words = list(base)
            for k in draw.integers(0, len(words), draw.integers(0, max(2, len(words) // 25))):
                words[k] = f"v{draw.integers(0, 99)}"
            rows.append((100 + len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("group_tokens", [1 << 22, 2000])
def test_similar_documents_match_all_pairs(texts, group_tokens):
    rows = _near_copies()
    sets = {i: _shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    expected = _components(sets, linked)
    assert 20 < len(set(expected.values())) < len(rows) - 20
    found = {r.doc_id: r for r in similar_documents(texts(rows), group_tokens=group_tokens).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_similar_documents_keep_repeated_rows_and_rows_without_id(texts):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (None, "A b c d e"), (None, None), (5, "other words stand here now")]
    found = sorted(map(tuple, similar_documents(texts(rows)).collect()), key=repr)
    assert found == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 0, None), (5, 2, 5)], key=repr)
    assert similar_documents(texts([])).count() == 0


def _run_keys_of(sets, percent):
    keys, ends = run_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
    return [set(keys[a:b].tolist()) for a, b in zip(ends, ends[1:])]


@pytest.mark.parametrize("percent", [50, 67, 80, 85, 100])
def test_similar_sets_share_a_run(percent):
    draw, similar = np.random.default_rng(5), 0
    for _ in range(3000):
        every = np.unique(draw.integers(0, 1 << 60, draw.integers(1, 60), dtype=np.uint64))
        owner = draw.choice(3, len(every), p=[0.04, 0.9, 0.06] if percent > 67 else [0.2, 0.6, 0.2])
        a, b = every[owner < 2], every[owner > 0]
        if 100 * np.count_nonzero(owner == 1) >= percent * len(every):
            similar += 1
            assert set.intersection(*_run_keys_of([a, b], percent))
    assert similar > 50


def test_sets_with_common_tokens_by_chance_share_no_run():
    """Many short sets over few tokens: nearly every one shares tokens with others, none is similar to another."""
    draw = np.random.default_rng(6)
    sets = [np.sort(draw.choice(2000, 20, replace=False)).astype(np.uint64) for _ in range(2000)]
    keys = _run_keys_of(sets, 85)
    assert sum(map(len, keys)) == len(set.union(*keys))


def test_signature_tree_connects_what_all_pairs_connect():
    draw = np.random.default_rng(8)
    base = [draw.integers(0, 1 << 60, n, dtype=np.uint64) for n in (40, 200, 900, 950)]
    sets = []
    for k in range(300):
        own = base[k % 4].copy()
        own[draw.integers(0, len(own), len(own) // 12)] = draw.integers(0, 1 << 60, len(own) // 12, dtype=np.uint64)
        sets.append(np.unique(own))
    pairs = [(a, b) for a in range(300) for b in range(a + 4, 300, 4) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    links = SignatureTree(sets, 85).links()
    assert {(min(x), max(x)) for x in links} <= set(pairs)
    assert _components(range(300), links) == _components(range(300), pairs)
    assert len(links) == 300 - len(set(_components(range(300), pairs).values()))


ODD_PARTS = [*"abé ßZ,.'\n\n\r\t   9!*<|_\u3000\xa0\x85\x1f漢。😀…▁\x00", "<|endoftext|>", "it's", " the", "\n\n", " \n", "</s>", "<s>", " internationalization"]


@pytest.fixture(scope="module")
def plain_alignment():
    """The alignment of one whole text, from both tokenizers' own results."""
    a_of = Tokenizer.from_str(jobs.tokenizer_definition())
    a_of.encode_special_tokens = True
    b_of = SentencePieceProcessor(model_proto=jobs.piece_model())
    own = Aligner(jobs.tokenizer_definition(), jobs.piece_model())

    def align(text):
        a, b = a_of.encode(f" {text}", add_special_tokens=False).ids if text else [], b_of.encode(text) if text else []
        of_a, of_b = [own.a_bytes[i] for i in a], [own.b_bytes[i] for i in b]
        if not text or {b"".join(of_a), b"".join(of_b)} != {f" {text}".encode()}:
            return [], [], [], []
        return a, b, np.cumsum([len(x) for x in of_a]).tolist(), np.cumsum([len(x) for x in of_b]).tolist()

    return align


def _groups(a, b, a_ends, b_ends):
    parts, i, j = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
        parts.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        i, j = x, y
    return parts


def test_alignment_of_stretches_is_that_of_whole_texts(plain_alignment):
    draw = np.random.default_rng(5)
    texts = ["".join(ODD_PARTS[i] for i in draw.integers(0, len(ODD_PARTS), n)) for n in draw.integers(0, 15, 5000)] + [None, "a  b" * 500]
    own = Aligner(jobs.tokenizer_definition(), jobs.piece_model())
    assert own.divides
    for _ in range(2):  # the second time from what is known
        for text, found in zip(texts, own.align(pa.array(texts)).to_pylist(), strict=True):
            a, b, a_ends, b_ends = plain_alignment(text)
            parts = _groups(a, b, a_ends, b_ends)
            assert (found["n_a"], found["n_b"], found["n_groups"], found["groups"]) == (len(a), len(b), len(parts), ";".join(parts)), text
            assert found["n_links"] == sum(found["times"]) == len({*a_ends, *b_ends})


def test_aligned_documents_count_pairs_over_all_documents(texts, plain_alignment):
    rows = [(1, "tokenization of internationalization"), (2, "internationalization"), (2, "internationalization"), (3, None), (4, ""), (None, " tokenization! ▁"), (5, "the internationalisation")]
    links = []
    for _, text in rows:
        a, b, a_ends, b_ends = plain_alignment(text)
        a_spans, b_spans = list(zip([0, *a_ends], a_ends, a)), list(zip([0, *b_ends], b_ends, b))
        links.append([(x, y) for i, j, x in a_spans for k, m, y in b_spans if i < m and k < j])
    count = {pair: sum(pair in row for row in links) for row in links for pair in row}
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    expected = [(i, len(row), sum(count[p] == best[p[0]] for p in row), sum(count[p] for p in row)) for (i, _), row in zip(rows, links)]
    found = aligned_documents(texts(rows), jobs.tokenizer_definition(), jobs.piece_model())
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.select("doc_id", "n_links", "n_best", "count_sum").collect())


def test_common_groups_without_and_with_common_ends():
    assert common_groups([3, 7], [2, 5, 7]) == [(2, 3)]
    assert common_groups([1, 2, 4, 9], [2, 3, 4, 5, 9]) == [(2, 1), (3, 3), (4, 5)]


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root and, per leaf, all digests beside its path."""
    sides = ["" for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            sides[leaf] += "".join(nodes[i // 8 * 8 : i] + nodes[i + 1 : i // 8 * 8 + 8])
        nodes, at = [_h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], sides


@pytest.mark.parametrize("ids", [[5], range(9), [*range(-70, 700, 7), 1 << 62, -(1 << 63), (1 << 63) - 1], [None, None, 4, 4, 4, 63, 63, 64]])
def test_manifest_is_the_tree_of_all_leaves(spark, ids):
    langs = [None, "", "en", "é"]
    rows = [(i, langs[k % len(langs)], f"text {k % 5}", k) for k, i in enumerate(ids)] + [(None if None in ids else 5, "en", "text 1", 1)] * 2
    docs = spark.createDataFrame(rows, "id long, g string, text string, pos int")
    leaves = docs.withColumn("leaf", leaf_digest([F.col("id"), F.col("g"), F.col("text")]))
    proofs = with_proofs(leaves, "id", "g")
    assert proofs.columns == [*leaves.columns, "_subroot", "_root", "_path"]
    path = F.col("_path")
    found = proofs.select("*", folded(F.col("leaf"), path).alias("again"), folded(digest(F.lit("x")), path).alias("other"), proof_text(path).alias("sides")).collect()
    assert len(found) == len(rows)
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, set()).add((i is not None, i or 0, _h(value(i) + value(lang) + value(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (leaves := [x[2] for x in sorted(groups[g])], *_tree(leaves)) for g in names}
    root, upper = _tree([trees[g][1] for g in names])
    for r in found:
        own, subroot, sides = trees[r.g]
        assert (r._subroot, r._root, r.again) == (subroot, root, root) and r.other != root
        assert r.sides == sides[own.index(r.leaf)] + upper[names.index(r.g)]


def test_manifest_of_an_empty_table(spark):
    assert with_proofs(spark.createDataFrame([], "id long, g string, leaf string"), "id", "g").count() == 0
