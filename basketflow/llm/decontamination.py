"""Finds benchmark passages in documents with a prefix-filtered set join.

Each run of ten words of an item is a window; an item of fewer words is one window.
A window is a set of shingles (runs of up to four words) that a document must hold
completely, so it is enough to look for one of them: its rarest over all documents.
Where that shingle occurs, its offset in the window gives the only possible place,
the window must fit between the text's ends, and the words there must be the same.

A null, empty or wordless text, of a document or an item, holds and gives no window.
Repeated items count once per ``item_id``. Passages of items without id are found like
all others; only the lists of ids leave them out. Every document row has its own
result, also where rows repeat a ``doc_id`` or have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of, map_batches, map_documents, plain_words, stored, text_bytes

WINDOW = 10
SHINGLE = 4
# Items are joined in blocks of about this many bytes of text, each block broadcast on its own.
BLOCK_BYTES = 8_000_000


class ItemWindows:
    """Windows of one block of items, and the shingle through which each is found."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int, shingle: int):
        self.owners: dict[bytes, set[str]] = {}
        for item, text in items:
            words = plain_words(text)
            size = min(window, words.count)
            for first in range(words.count - size + 1 if size else 0):
                self.owners.setdefault(words.slice(first, size), set()).update([] if item is None else [item])
        self.texts = sorted(self.owners)
        self.shingle = shingle
        self.hashes = []
        self.sizes = np.array([t.count(b" ") + 1 for t in self.texts], np.int64)
        for text, size in zip(self.texts, self.sizes):
            self.hashes.append(plain_words(text).windows(min(shingle, int(size))))
        # Shingle length -> its sorted hashes.
        self.vocabulary = {
            int(n): np.unique(np.concatenate([h for h, s in zip(self.hashes, self.sizes) if min(shingle, s) == n]))
            for n in np.unique(np.minimum(self.sizes, shingle))
        }

    def choose(self, counts: dict[tuple[int, int], int]) -> None:
        """Keeps each window's rarest shingle, given how often shingles (length, hash) occur."""
        chosen = []
        for k, (hashes, size) in enumerate(zip(self.hashes, self.sizes)):
            n = int(min(self.shingle, size))
            offset = min(range(len(hashes)), key=lambda j: (counts.get((n, int(hashes[j])), 0), int(hashes[j]), j))
            chosen.append((n, int(hashes[offset]), offset, k))
        self.prefixes = {}
        for n in self.vocabulary:
            rows = sorted(c[1:] for c in chosen if c[0] == n)
            self.prefixes[n] = tuple(np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
        self.hashes = None

    def find(self, words) -> tuple[set[str], np.ndarray]:
        """The items with a window in the text, and the words inside such windows."""
        items, marks = set(), np.zeros(words.count, bool)
        for n, (prefixes, offsets, windows) in self.prefixes.items():
            hashes = words.windows(n)
            if not len(hashes):
                continue
            low = np.searchsorted(prefixes, hashes)
            at = np.flatnonzero(prefixes[np.minimum(low, len(prefixes) - 1)] == hashes)
            if not len(at):
                continue
            low, high = low[at], np.searchsorted(prefixes, hashes[at], side="right")
            times = high - low
            rows = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
            first, size = np.repeat(at, times) - offsets[rows], self.sizes[windows[rows]]
            fits = (first >= 0) & (first + size <= words.count)
            for start, length, k in zip(first[fits], size[fits], windows[rows][fits]):
                text = self.texts[k]
                if words.slice(start, length) == text:
                    items |= self.owners[text]
                    marks[start : start + length] = True
        return items, marks


def shingle_counts(documents: DataFrame, vocabulary: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each shingle of the vocabulary occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches) -> Iterator[list]:
        totals = {n: np.zeros(len(v), np.int64) for n, v in shared.value.items()}
        for batch in batches:
            for text in batch.column(0):
                words = plain_words(text.as_py())
                for n, known in shared.value.items():
                    hashes = words.windows(n)
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    np.add.at(totals[n], at[known[at] == hashes], 1)
        for n, total in totals.items():
            found = np.flatnonzero(total)
            yield [np.full(len(found), n, np.int32), shared.value[n][found].view(np.int64), total[found]]

    counted = map_batches(documents.select(text_bytes()), "length int, hash long, n long", count)
    rows = counted.groupBy("length", "hash").agg(F.sum("n").alias("n")).toLocalIterator()
    return {(r.length, r.hash % 2**64): r.n for r in rows}


def find_items(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Per document: ``n_words``, ``item_ids`` found in it and ``hit_words``, the positions inside found windows.

    Items are taken in blocks of bounded size, so their number is not limited; several
    blocks cost one pass over the documents each, and their hits are put together by a
    key that each row gets before.
    """
    items = items.select(F.col("item_id").cast("string"), text_bytes().alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    if blocks > 1:
        # Stored, as the keys would differ from pass to pass otherwise.
        columns = [F.col(f"`{c}`") for c in dict.fromkeys((*keep, "text"))]
        documents = stored(documents.select(F.monotonically_increasing_id().alias("row key"), *columns), "keyed-documents", "zstd")
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = ItemWindows([(r.item_id, bytes(r.text)) for r in own.toLocalIterator()], window, shingle)
        windows.choose(shingle_counts(documents, windows.vocabulary) if windows.texts else {})
        parts.append(_found(documents, windows, keep if blocks == 1 else ("row key", *keep)))
    if blocks == 1:
        return parts[0]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.groupBy("row key").agg(
        *[F.first(f"`{c}`").alias(c) for c in whole.columns if c not in ("row key", "item_ids", "hit_words")],
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
    ).drop("row key")


def _found(documents: DataFrame, windows: ItemWindows, keep: tuple[str, ...]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def open_task():
        def evaluate(text: bytes) -> tuple:
            words = plain_words(text)
            found, marks = shared.value.find(words)
            return words.count, sorted(found), np.flatnonzero(marks).astype(np.int32)

        return evaluate

    return map_documents(documents, "n_words long, item_ids array<string>, hit_words array<int>", open_task, keep)


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with their own columns."""
    names = tuple(documents.columns)
    plain = documents.select(*[F.col(f"`{c}`").alias(f"document {c}") for c in names])
    named = plain.withColumns({"doc_id": F.col("document doc_id"), "text": F.col("document text")})
    found = find_items(named, items, keep=("doc_id", *plain.columns))
    return found.where(F.size("hit_words") == 0).select(*[F.col(f"document {c}").alias(c) for c in names])


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark windows, and a digest of the items found."""
    found = find_items(documents_of(spark, folder), documents_of(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
