"""Shared helpers of the text jobs: per-document tasks, stored tables and word-window fingerprints.

Texts travel to Python as UTF-8 bytes in Arrow batches. Fingerprints are 64-bit
polynomial hashes read off one running sum per text, so the hash of any stretch
of bytes costs a subtraction and a product, and numpy computes all of them at once.
Working memory is about 60 bytes per byte of the longest single text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.sources.warehouse import checkpoint_dir

# Bytes of ASCII letters (lower-cased) and digits stay, other ASCII becomes a space, the rest of UTF-8 stays.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def documents_of(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty for a null text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to a new folder on the shared checkpoint storage and read back.

    Cuts the lineage: a lost executor costs no recomputation of finished work.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def map_documents(
    documents: DataFrame,
    columns: str,
    open_task: Callable[[], Callable[[bytes], Sequence]],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One output row per document: the ``keep`` columns, then the new ``columns`` (DDL).

    ``open_task`` runs once per task and returns the function from a text's bytes
    to the new values. A kept column named like a new one gives way to it.
    """
    new = StructType.fromDDL(columns)
    kept = [c for c in keep if c not in new.names]
    source = documents.select(*[F.col(f"`{c}`") for c in kept], text_bytes().alias("text bytes"))
    schema = StructType(source.schema.fields[:-1] + new.fields)
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evaluate = open_task()
        for batch in batches:
            for part in range(0, batch.num_rows, 2000):
                piece = batch.slice(part, 2000)
                rows = [evaluate(text) for text in piece.column(len(kept)).to_pylist()]
                values = zip(*rows) if rows else [[] for _ in types]
                made = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(piece.columns[: len(kept)] + made, names=schema.names)

    return source.mapInArrow(run, schema)


def map_batches(
    source: DataFrame, columns: str, run_task: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]
) -> DataFrame:
    """Rows of a task: ``run_task`` turns Arrow batches into sequences of column arrays (DDL ``columns``)."""
    schema = StructType.fromDDL(columns)
    types = [f.type for f in to_arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in run_task(batches):
            yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types)], names=schema.names)

    return source.mapInArrow(run, schema)


class Remembered(dict):
    """Places of words in ``values``, what a Python worker knows about them.

    Asking for a new word gives it the next place; the caller then appends the values
    of ``fresh()`` in order. When more than ``most`` are known, the later half goes:
    common words come early, so they stay.
    """

    def __init__(self, most: int = 800_000):
        self.most = most
        self.values: list = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place

    def fresh(self) -> list[str]:
        """The words without a value yet, in the order of their places."""
        return list(islice(reversed(self), len(self) - len(self.values)))[::-1]

    def make_room(self) -> None:
        if len(self) > self.most:
            first = list(islice(self.items(), self.most // 2))
            self.clear()
            self.update(first)
            del self.values[self.most // 2 :]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (an invertible mix), so that their order looks random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse (kept up to a million)."""
    if n <= len(_powers[0]):
        return _powers[0][:n], _powers[1][:n]
    made = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(max(n, 1 << 16), base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    if n <= 1 << 20:
        _powers[:] = made
    return made[0][:n], made[1][:n]


class Fingerprints:
    """Hashes of any stretches of one byte string."""

    def __init__(self, data: bytes):
        terms = np.frombuffer(data, np.uint8).astype(np.uint64)
        up, self._down = powers(len(terms) + 1)
        terms += np.uint64(1)
        terms *= up[:-1]
        self._sum = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self._sum[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = self._sum.take(ends)
        h -= self._sum.take(starts)
        h *= self._down.take(starts)
        return mixed(h)


class Words:
    """The words of one text, joined by single spaces, with the hashes of word windows."""

    def __init__(self, words: list[bytes]):
        self.joined = b" ".join(words)
        self.count = len(words)
        spaces = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 32)
        self.starts = np.concatenate(([0], spaces + 1))[: self.count]
        self.ends = np.concatenate((spaces, [len(self.joined)]))[: self.count]
        self._prints: Fingerprints | None = None

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words in order; none if the text is shorter."""
        if self.count < size:
            return np.zeros(0, np.uint64)
        return self.at(np.arange(self.count - size + 1), size)

    def stretches(self, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each word's start to ``ends``."""
        self._prints = self._prints or Fingerprints(self.joined)
        return self._prints.of(self.starts, ends)

    def at(self, first: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words that start at the words ``first``."""
        self._prints = self._prints or Fingerprints(self.joined)
        return self._prints.of(self.starts[first], self.ends[first + size - 1])

    def slice(self, first: int, size: int) -> bytes:
        return self.joined[self.starts[first] : self.ends[first + size - 1]]


def plain_words(text: bytes) -> Words:
    """Lower-cased words of ASCII letters, digits and all non-ASCII characters."""
    return Words(text.translate(ALPHANUMERIC).split())


def spaced_words(text: bytes) -> Words:
    """Lower-cased words between ASCII white space."""
    return Words(text.lower().split())


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Marks the positions below ``length`` inside any run of ``size`` that begins at ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:-1]) > 0

