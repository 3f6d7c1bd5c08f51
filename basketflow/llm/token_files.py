"""Token ids on disk as canonical, length-limited Huffman codes built from global counts.

A token folder holds ``code`` (bits per id, from which the canonical code follows) and
``blocks``, one row per document in ascending ``doc_id`` order. A block is decoded on
its own: ``bits`` is its code, and ``steps`` the bits between checkpoints set every 64
ids, so a reader can start at any checkpoint, or at all of them at once, as here.

A null or empty text has only the end id. Rows without a ``doc_id`` come first.
"""

from __future__ import annotations

import os
import re
import struct
import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.texts import Remembered, documents_of, map_batches, stored, text_bytes
from basketflow.sources.warehouse import checkpoint_dir

LONGEST = 18
CHECKPOINT = 64
# Documents in a range of doc_id, written and numbered together.
RANGE_ROWS = 20_000
END_ID = 2
# Words without their marks that a Python worker remembers besides the texts' own words.
REMEMBERED = 400_000
_encoders: dict[str, WordEncoder] = {}


# Words that the tokenizer's own preparation only lower-cases, and the run of marks after them, which it splits off.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies spell a byte as its Latin-1 character, and those that don't print as 256, 257, ... in order.
UNPRINTED = [*range(33), *range(127, 161), 173]
SPELLING = {byte: 256 + k for k, byte in enumerate(UNPRINTED)}


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For byte-level tokenizers that lower-case texts, drop white space and keep letters
    and marks apart. Simple words go straight to the library's model; all others
    through its whole preparation.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.known = Remembered()
        self.letters: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        self.known.make_room()
        places = [list(map(self.known.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]
        fresh = self.known.fresh()
        made = self.known.values
        first = len(made)
        made += [b""] * len(fresh)
        tokenize, others, letters = self.library.model.tokenize, [], self.letters
        if len(letters) > REMEMBERED:
            letters.clear()
        for place, word in enumerate(fresh, first):
            if simple := SIMPLE.fullmatch(word):
                core = simple[1].lower()
                if core not in letters:
                    spelt = core if core.isascii() else core.encode().decode("latin-1").translate(SPELLING)
                    letters[core] = packed([t.id for t in tokenize(spelt)])
                if simple[2] not in self.marks:
                    self.marks[simple[2]] = packed(self.library.encode(simple[2], add_special_tokens=False).ids)
                made[place] = letters[core] + self.marks[simple[2]]
            elif word:
                others.append(place)
        words = [fresh[place - first] for place in others]
        for place, encoded in zip(others, self.library.encode_batch_fast(words, add_special_tokens=False)):
            made[place] = packed(encoded.ids)
        last = packed([end])
        return [np.frombuffer(b"".join((*map(made.__getitem__, own), last)), "<u4") for own in places]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids(documents: DataFrame, tokenizer_file: str, end: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``planes``: the ids' lowest bytes, then the next ones, as far as needed."""
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task; Spark runs the tasks side by side
        if name not in _encoders:
            _encoders[name] = WordEncoder(SparkFiles.get(name))
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                piece = batch.slice(part, 1000)
                texts = [t.decode("utf-8", "replace") for t in piece.column(1).to_pylist()]
                ids = _encoders[name].encode(texts, end)
                yield [piece.column(0), [len(i) for i in ids], [planes_of(i) for i in ids]]

    return map_batches(documents.select(F.col("doc_id").cast("long"), text_bytes()), "doc_id long, n_tokens long, planes binary", run)


def planes_of(ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4)[:, :width].T).tobytes()


def from_planes(planes: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(planes, np.uint8).reshape(-1, n) if n else np.zeros((2, 0), np.uint8)
    return sum(plane.astype(np.uint32) << np.uint32(8 * k) for k, plane in enumerate(raw))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol in the best prefix code of at most ``longest`` bits (package-merge); 0 if unused."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need more than {longest} bits")
    by_count = used[np.argsort(counts[used], kind="stable")]
    weights = counts[by_count].astype(np.int64)
    row, leaves = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        row = both[order]
        leaves.append(order < len(used))
    taken = 2 * len(used) - 2
    for level in reversed(leaves):
        single = int(level[:taken].sum())
        lengths[by_count[:single]] += 1
        taken = 2 * (taken - single)
    return lengths


class Code:
    """The canonical code of given lengths: codes count upwards by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.int64(1) << (self.longest - lengths[order].astype(np.int64))
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.longest - lengths[order].astype(np.int64))
        # For all next bits: the id they begin with and its length.
        self.symbol = np.zeros(1 << self.longest, np.uint32)
        self.size = np.ones(1 << self.longest, np.int64)
        self.symbol[: spans.sum()] = np.repeat(order, spans)
        self.size[: spans.sum()] = np.repeat(lengths[order], spans)

    def encode(self, blocks: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """Bits and checkpoint steps of each block."""
        counts = np.array([len(b) for b in blocks])
        ids = np.concatenate(blocks) if len(blocks) else np.zeros(0, np.uint32)
        if not len(ids):
            return [(b"", b"")] * len(blocks)
        size = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(size)
        first = np.cumsum(counts) - counts
        before = np.append(ends - size, ends[-1])
        total = np.append(before, ends[-1])[first + counts] - before[first]
        # Each block begins at a whole byte.
        n_bytes = (total + 7) // 8
        base = np.cumsum(n_bytes) - n_bytes
        at = before[:-1] + np.repeat(8 * base - before[first], counts)
        window = self.codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
        word = at >> 5
        new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        joined = np.bitwise_or.reduceat(window, new)
        words = np.zeros(int(word[-1]) + 2, np.uint32)
        words[word[new]] = joined >> np.uint64(32)
        words[word[new] + 1] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        bits = words.astype(">u4").tobytes()
        made = []
        for start, n, low, length in zip(first.tolist(), counts.tolist(), base.tolist(), n_bytes.tolist()):
            marks = before[start : start + n : CHECKPOINT]
            made.append((bits[low : low + length], np.diff(marks).astype("<u2").tobytes()))
        return made

    def decode(self, counts: list[int], bits: list[bytes], steps: list[bytes]) -> list[np.ndarray]:
        """The ids of blocks, all their checkpoints read side by side with the table of next bits."""
        counts = np.array(counts, np.int64)
        lanes = (counts + CHECKPOINT - 1) // CHECKPOINT
        if not lanes.sum():
            return [np.zeros(0, np.uint32)] * len(counts)
        sizes = np.array([len(b) for b in bits], np.int64)
        base = 8 * (np.cumsum(sizes) - sizes)
        at = np.concatenate([
            low + np.concatenate(([0], np.cumsum(np.frombuffer(s, "<u2").astype(np.int64))))
            for low, s, n in zip(base, steps, lanes) if n
        ])
        raw = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.uint32)
        next_bits = raw[:-3] << np.uint32(24) | raw[1:-2] << np.uint32(16) | raw[2:-1] << np.uint32(8) | raw[3:]
        limit = len(next_bits) - 1
        ids = np.empty((len(at), CHECKPOINT), np.uint32)
        keep, drop = np.uint32((1 << self.longest) - 1), 32 - self.longest
        for step in range(CHECKPOINT):
            # The last lane of a block runs on into other bits; what it finds there is cut off below.
            seen = next_bits[np.minimum(at >> 3, limit)] >> (drop - (at & 7)).astype(np.uint32) & keep
            ids[:, step] = self.symbol[seen]
            at += self.size[seen]
        flat, first = ids.reshape(-1), CHECKPOINT * (np.cumsum(lanes) - lanes)
        return [flat[low : low + n] for low, n in zip(first.tolist(), counts.tolist())]


def global_counts(tokens: DataFrame) -> np.ndarray:
    """Occurrences of every id; as many numbers as the vocabulary has, whatever the data's size."""

    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for n, planes in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.bincount(from_planes(planes, n))
                if len(own) > len(total):
                    own[: len(total)] += total
                    total = own
                else:
                    total[: len(own)] += own
        used = np.flatnonzero(total)
        yield [used, total[used]]

    rows = map_batches(tokens.select("n_tokens", "planes"), "id long, n long", run).groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Writes a token folder from stored ``tokens`` (see ``token_ids``), in ascending ``doc_id`` order."""
    spark = tokens.sparkSession
    lengths = code_lengths(global_counts(tokens))
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(Code(lengths))
    ranges = tokens.count() // RANGE_ROWS + 1

    def run(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                piece = batch.slice(part, 1000)
                counts, planes = (c.to_pylist() for c in piece.columns[2:])
                made = code.value.encode([from_planes(p, n) for p, n in zip(planes, counts)])
                yield [*piece.columns[:2], counts, [m[0] for m in made], [m[1] for m in made]]

    # One task and one file a range, so the task's number is the range's.
    ordered = tokens.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "planes")
    ordered = ordered.select("doc_id", F.spark_partition_id().alias("range"), "n_tokens", "planes")
    map_batches(ordered, "doc_id long, range int, n_tokens long, bits binary, steps binary", run).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a token folder: ``doc_id``, ``range``, ``n_tokens``, ``ids`` (little-endian 32-bit integers)."""
    code = spark.sparkContext.broadcast(Code(np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8)))

    def run(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                piece = batch.slice(part, 1000)
                counts, bits, steps = (c.to_pylist() for c in piece.columns[2:])
                ids = code.value.decode(counts, bits, steps)
                yield [*piece.columns[:2], counts, [i.astype("<u4").tobytes() for i in ids]]

    blocks = spark.read.parquet(f"{path}/blocks").select("doc_id", "range", "n_tokens", "bits", "steps")
    return map_batches(blocks, "doc_id long, range int, n_tokens long, ids binary", run)


def token_file_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each document's ids stand in the token files, and their checksum, from reading them back."""
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stored(token_ids(documents_of(spark, folder), file), "token-ids", compression="zstd")
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm/tokens-{uuid.uuid4().hex}"
    write_tokens(tokens, path)
    read = read_tokens(spark, path).select("doc_id", "range", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    # Ids ahead of a document: those of earlier ranges, with one row a range, and a running sum within its own.
    totals = spark.read.parquet(f"{path}/blocks").groupBy("range").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    order = Window.partitionBy("range").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = read.withColumn("inside", F.sum("n_tokens").over(order)).join(totals.select("range", earlier.alias("earlier")), "range")
    start = F.coalesce("earlier", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return placed.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
