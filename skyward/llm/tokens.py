"""Token ids in compressed, searchable shards: a wavelet matrix per shard.

A shard holds the ids of consecutive documents. Bit plane k has bit k, from the highest, of every id,
after a stable sort by the bits above; with counts of ones at regular places, rank and select on the
planes answer what the id at a place is, how often an id occurs before a place, and where it occurs,
without unpacking the rest. Spark writes each shard as one compressed Parquet file, so a lost task
leaves nothing behind and any store that Spark reaches will do.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyward.llm.words import Texts, texts_of
from skyward.plans.windows import running_sum

#: A shard is closed when it holds this many ids; a document is never divided.
SHARD_IDS = 1 << 22
#: Entries of a worker's cache of encoded pieces. It only saves time: pieces beyond it are encoded again.
CACHED_PIECES = 1_000_000
_RANK_BITS = 512
_LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_OPENS = np.isin(np.arange(256), list(b" \n"))
#: Bytes with which white space ends, inside and outside ASCII.
_SPACE_ENDS = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


class Encoder:
    """Ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always divides a text before white space that follows another character, and
    between a letter and a mark other than an apostrophe. Texts are cut there, and each different piece is
    encoded once. Other tokenizers get whole texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_end = self._plain(["\n"])[0]
        told = json.loads(definition)
        split, added = told.get("pre_tokenizer") or {}, told.get("added_tokens", [])
        self.divides = (
            told.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and len(self.line_end) == self.kind.itemsize
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or any(map(str.isspace, x["content"])) for x in added)
        )
        self.added = [x["content"] for x in added]
        marks = {*"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"} - {*"".join(self.added)}  # added tokens stay whole
        self.marks = np.isin(np.arange(256), [ord(x) for x in marks])
        self.known: dict[bytes, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Where pieces start; a text's start is one."""
        data = texts.data
        cut = np.zeros(len(data), bool)
        cut[1:] = _OPENS[data[1:]] & ~_SPACE_ENDS[data[:-1]] | self.marks[data[1:]] & _LETTERS[data[:-1]]
        cut[2:] |= _OPENS[data[2:]] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3)  # no white space has two bytes from C3 up
        cut[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def _learn(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of new pieces, with many pieces in one call, a line end before each."""
        found: dict[bytes, bytes] = {}
        joined: list[tuple[bytes, str]] = []
        whole: list[tuple[bytes, str]] = []
        for piece in pieces:
            text = piece.decode()
            rest = text[1:] if text[0] == "\n" else text
            simple = rest and "\n" not in rest and not rest[-1].isspace() and not rest[:2].isspace() and (rest is text or not rest[0].isspace())
            simple = simple and not any(x in rest for x in self.added)
            (joined if simple else whole).append((piece, rest if simple else text))
        end = np.frombuffer(self.line_end, self.kind)[0]
        groups = [joined[i : i + 30] for i in range(0, len(joined), 30)]
        size = self.kind.itemsize
        for group, ids in zip(groups, self._plain(["\n".join(["", *[text for _, text in g]]) for g in groups])):
            cuts = (np.flatnonzero(np.frombuffer(ids, self.kind) == end) * size).tolist()
            for (piece, _), a, b in zip(group, cuts, [*cuts[1:], len(ids)]):
                found[piece] = ids[a if piece[0] == 0x0A else a + size : b]
        found.update(zip([piece for piece, _ in whole], self._plain([text for _, text in whole])))
        return found

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of every text as little-endian unsigned integers of type ``kind``. Nulls are empty."""
        if not self.divides:
            return self._plain(column.fill_null("").to_pylist())
        texts = texts_of(column)
        starts = self._cuts(texts)
        offsets = np.append(starts, len(texts.data)).astype(np.int64)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        new = self._learn([x for x in names if x not in self.known])
        ids = pa.array([new[x] if x in new else self.known[x] for x in names], pa.large_binary()).take(pieces.indices)
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {}
        self.known.update(new)
        _, ends, data = ids.buffers()
        if not len(ids):
            return [b""] * texts.size
        at = np.frombuffer(ends, np.int64)[np.searchsorted(starts, texts.bounds)].tolist()
        view = memoryview(data)
        return [bytes(view[a:b]) for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process, with what it has learned from earlier tasks."""
    return Encoder(definition)


class WaveletMatrix:
    """Bit planes of a sequence of ids below ``2 ** bits``, with ones counted every 512 places."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.ones = []
        for plane in planes:
            steps = np.bitwise_count(np.pad(plane, (0, -len(plane) % (_RANK_BITS // 8)))).reshape(-1, _RANK_BITS // 8)
            self.ones.append(np.concatenate([[0], np.cumsum(steps.sum(axis=1, dtype=np.int64))]))
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for k in range(bits - 1, -1, -1):
            one = (ids >> k) & 1 != 0
            planes.append(np.packbits(one, bitorder="little"))
            ids = np.concatenate([ids.take(np.flatnonzero(~one)), ids.take(np.flatnonzero(one))])
        return cls(len(planes and ids), planes)

    def _rank(self, k: int, place: int) -> int:
        """Ones of plane k before ``place``."""
        block, rest = divmod(place, _RANK_BITS)
        bits = np.unpackbits(self.planes[k][block * _RANK_BITS // 8 : (place + 7) // 8], bitorder="little")
        return int(self.ones[k][block]) + int(bits[:rest].sum())

    def _select(self, k: int, one: bool, i: int) -> int:
        """The place of the i-th (from 0) one or zero of plane k."""
        before = self.ones[k] if one else np.minimum(np.arange(len(self.ones[k])) * _RANK_BITS, self.n) - self.ones[k]
        block = int(np.searchsorted(before, i, "right")) - 1
        bits = np.unpackbits(self.planes[k][block * _RANK_BITS // 8 : (block + 1) * _RANK_BITS // 8], bitorder="little")
        return block * _RANK_BITS + int(np.flatnonzero(bits == one)[i - int(before[block])])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for k in range(len(self.planes)):
            one = self.planes[k][place // 8] >> (place % 8) & 1
            before = self._rank(k, place)
            place = self.zeros[k] + before if one else place - before
            value = value * 2 + int(one)
        return value

    def _range(self, value: int, place: int) -> tuple[int, int]:
        low = 0
        for k in range(len(self.planes)):
            a, b = self._rank(k, low), self._rank(k, place)
            one = value >> (len(self.planes) - 1 - k) & 1
            low, place = (self.zeros[k] + a, self.zeros[k] + b) if one else (low - a, place - b)
        return low, place

    def count(self, value: int, place: int | None = None) -> int:
        """How often ``value`` occurs before ``place`` (all places if none is given)."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, self.n if place is None else min(place, self.n))
        return high - low

    def find(self, value: int, i: int) -> int:
        """The place of the i-th occurrence (from 0) of ``value``."""
        if not 0 <= i < self.count(value):
            raise IndexError(i)
        place = self._range(value, self.n)[0] + i
        for k in range(len(self.planes) - 1, -1, -1):
            one = bool(value >> (len(self.planes) - 1 - k) & 1)
            place = self._select(k, one, place - self.zeros[k] if one else place)
        return place

    def ids(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        ids = np.zeros(self.n, np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~one] = ids[: self.zeros[k]]
            above[one] = ids[self.zeros[k] :] + np.uint32(1 << (len(self.planes) - 1 - k))
            ids = above
        return ids


_SHARD = pa.schema([("n_ids", pa.int64()), ("lengths", pa.binary()), ("planes", pa.list_(pa.binary()))])


def _shards(definition: str, end_id: int, most: int, id_type: pa.DataType):
    schema = pa.schema([("doc_ids", pa.list_(id_type)), *_SHARD])

    def closed(names: list[pa.Array], ids: list[bytes], kind: np.dtype, bits: int) -> pa.RecordBatch:
        lengths = np.array([len(x) // kind.itemsize for x in ids], np.int64)
        planes = WaveletMatrix.build(np.frombuffer(b"".join(ids), kind), bits).planes
        every = pa.concat_arrays(names)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every), pa.array([int(lengths.sum())]),
            pa.array([lengths.astype("<i8").tobytes()], pa.binary()), pa.array([[p.tobytes() for p in planes]], pa.list_(pa.binary())),
        ], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition)
        end = np.array([end_id], enc.kind).tobytes()
        bits = max(1, enc.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        names: list[pa.Array] = []
        held: list[bytes] = []
        n = 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            bounds = texts_of(texts).bounds
            i = 0
            while i < len(texts):  # about 8 MB of text at once
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + (8 << 20), "right")) - 1)
                ids = [x + end for x in enc.encode(texts[i:j])]
                first = 0
                for k, x in enumerate(ids):
                    held.append(x)
                    n += len(x) // enc.kind.itemsize
                    if n >= most:
                        names.append(batch.column(0)[i + first : i + k + 1])
                        yield closed(names, held, enc.kind, bits)
                        names, held, n, first = [], [], 0, k + 1
                if first < len(ids):
                    names.append(batch.column(0)[i + first : j])
                i = j
        if held:
            yield closed(names, held, enc.kind, bits)

    return run


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shard_ids: int = SHARD_IDS
) -> None:
    """Writes the ids of every text, each followed by ``end_id``, as shards in ascending ``id_col`` order.

    ``tokenizer_json`` is the content of a tokenizers definition. Null and empty texts have the end id
    alone; rows without an id come first; rows with the same id follow each other by text. Other columns
    are left out. ``path`` must not exist. An empty table gives a folder without shards.

    Columns: ``shard`` (rises with the ids), ``doc_ids``, ``n_ids``, ``lengths`` (ids of each document,
    little-endian 64-bit) and ``planes``, the wavelet matrix from its highest bit."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[id_col].dataType
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(
        _shards(tokenizer_json, end_id, shard_ids, to_arrow_type(kind)), f"doc_ids array<{kind.simpleString()}>, n_ids long, lengths binary, planes array<binary>"
    )
    shards.select(F.monotonically_increasing_id().alias("shard"), "*").write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def wavelet_matrix(shard) -> WaveletMatrix:
    """The searchable ids of one row of a shard table."""
    return WaveletMatrix(shard["n_ids"], [np.frombuffer(p, np.uint8) for p in shard["planes"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, shard)`` for every document, from the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    table = spark.read.parquet(path)
    starts = running_sum(table.select("shard", "n_ids"), ["shard"], "n_ids", out="before", unique_keys=True).select("shard", "before")
    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, names, n, lengths, planes = (batch.column(k)[i] for k in range(5))
                lengths = np.frombuffer(lengths.as_py(), "<i8")
                data = memoryview(WaveletMatrix(n.as_py(), [np.frombuffer(p.as_buffer(), np.uint8) for p in planes]).ids().astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(crc, pa.int64()), pa.array(np.full(len(crc), shard.as_py()))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "shard"],
                )

    inside = table.select("shard", "doc_ids", "n_ids", "lengths", "planes").mapInArrow(unpacked, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long, shard long")
    return inside.join(starts, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "shard")
