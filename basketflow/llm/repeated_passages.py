"""Removes passages of 400 bytes or more that occur elsewhere, with a logarithmic family of sparse suffix arrays.

Suffixes are indexed where the text itself says so: in each stretch of 400 bytes, at
the 64 bytes with the least hash. Equal stretches pick the same place, so two copies
of a passage always meet in the index. Documents arrive in batches. A batch's sorted
suffix marks are merge-scanned against those of every level; two levels of equal size
merge into the next. Suffixes found twice lead to the exact comparison: stretches that
share a suffix are equal over their whole span, or else window by window.

The index is kept on storage, so later batches can be added to it, and the result is the
same as if all documents had come at once.

A null or empty text, or one shorter than a passage, loses nothing. Bytes are UTF-8,
matches stay inside documents, and each occurrence goes, the first included. Every row
is a document of its own, also where rows repeat a ``doc_id`` or have none.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import Fingerprints, documents_of, map_batches, stored, text_bytes
from basketflow.sources import files
from basketflow.sources.warehouse import checkpoint_dir

PASSAGE = 400
# Bytes at the start of an indexed suffix that two suffixes must share to match.
HEAD = 64
BATCHES = 4
FILTER_BITS = 1 << 26
# Spans of one suffix that a task compares together; more are dealt out window by window.
TASK_SPANS = 4_000
# Numbers of tasks by suffix, kept for this many groups of suffixes.
SLICE_COUNTERS = 1 << 20
# A key is frequent if it has more than one in so many of all rows.
FREQUENT = 10_000


class Spans:
    """The stretches of a text by the suffix they pick: windows ``low`` to ``high`` pick the one at ``at``."""

    def __init__(self, text: bytes):
        self.prints = Fingerprints(text)
        places = np.arange(len(text) - HEAD + 1)
        heads = self.prints.of(places, places + HEAD)
        width = PASSAGE - HEAD + 1
        # Leftmost least hash of each window: its place rides in the lower half. Least values from both block ends.
        ranked = heads >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
        blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        windows = len(text) - PASSAGE + 1
        picked = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.low = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
        self.high = np.append(self.low[1:], windows) - 1
        self.at = picked[self.low]
        self.mark = heads[self.at].view(np.int64)
        # Names the span's bytes and where in them the suffix begins.
        self.span = (self.prints.of(self.low, self.high + PASSAGE) + (self.at - self.low).astype(np.uint64)).view(np.int64)


def suffixes(documents: DataFrame) -> DataFrame:
    """(row, mark, span, low, high) of every indexed suffix."""

    def run(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 2000):
                piece = batch.slice(part, 2000)
                found = [(i, Spans(t)) for i, t in zip(*(c.to_pylist() for c in piece.columns)) if len(t) >= PASSAGE]
                if found:
                    yield [
                        np.repeat([i for i, _ in found], [len(s.low) for _, s in found]),
                        *(np.concatenate([getattr(s, name) for _, s in found]) for name in ("mark", "span", "low", "high")),
                    ]

    return map_batches(documents.select("row", text_bytes()), "row long, mark long, span long, low int, high int", run)


def holding(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose values of ``on`` are among ``keys``; ``n`` there is how many rows each has.

    Frequent keys are at most ``FREQUENT``, so they are broadcast, and no task gets all rows of one.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT > total
    common = F.broadcast(keys.where(frequent).select(*on))
    others = rows.join(common, on, "left_anti").join(keys.where(~frequent).select(*on), on, "left_semi")
    return rows.join(common, on, "left_semi").unionByName(others)


def compared_windows(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """(span, first, last): window places of spans whose bytes occur in another span of the same suffix.

    ``marks`` has the suffixes with several different spans, and their number.
    """
    spark = documents.sparkSession
    bit = F.pmod("mark", F.lit(FILTER_BITS))
    words = marks.select((bit / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    mask = np.zeros(FILTER_BITS // 32, np.int64)
    mask[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    # Suffixes with many spans are compared in several tasks. Others of the same counter are too, which does no harm.
    many = marks.where(F.col("spans") > TASK_SPANS).groupBy(F.pmod("mark", F.lit(SLICE_COUNTERS)).alias("at"))
    rows = many.agg(F.ceil(F.max("spans") / TASK_SPANS).alias("slices")).toArrow()
    slices = np.ones(SLICE_COUNTERS, np.int32)
    slices[rows["at"].to_numpy()] = rows["slices"].to_numpy()
    shared = spark.sparkContext.broadcast((mask, slices))

    def windows(data):
        first = np.arange(len(data) - PASSAGE + 1)
        return Fingerprints(data).of(first, first + PASSAGE), first

    def dealt(data, slices):
        """(slice, bytes, window hashes, their places): the bytes themselves if one task compares them all."""
        if slices == 1:
            return [(0, data, None, None)]
        # Each window goes to one slice, by its hash, so equal windows meet and none is sent twice.
        hashes, first = windows(data)
        target = hashes % np.uint64(slices)
        return [(int(t), None, hashes[target == t].tobytes(), first[target == t].tobytes()) for t in np.unique(target)]

    def cut(batches):
        mask, slices = shared.value
        seen = set()
        for batch in batches:
            out = [[] for _ in range(6)]
            for text in batch.column(0):
                text = text.as_py()
                if len(text) >= PASSAGE:
                    spans = Spans(text)
                    at = spans.mark % FILTER_BITS
                    for k in np.flatnonzero(mask[at >> 5] >> (at & 31) & 1).tolist():
                        if (name := int(spans.span[k])) not in seen:
                            seen.add(name)
                            mark = int(spans.mark[k])
                            for row in dealt(text[spans.low[k] : spans.high[k] + PASSAGE], int(slices[mark % SLICE_COUNTERS])):
                                for column, value in zip(out, (mark, name, *row)):
                                    column.append(value)
            yield out

    columns = "mark long, span long, slice int, bytes binary, hashes binary, places binary"
    pieces = map_batches(documents.select(text_bytes()), columns, cut)
    pieces = pieces.repartition("mark", "slice").sortWithinPartitions("mark", "slice", "span")

    def compare(group):
        hashes, names, places = [], [], []
        for name, data, found, first in {g[0]: g for g in group}.values():
            found, first = windows(data) if data is not None else (np.frombuffer(found, np.uint64), np.frombuffer(first, np.int64))
            hashes.append(found)
            places.append(first)
            names.append(np.full(len(first), name))
        hashes, names, places = map(np.concatenate, (hashes, names, places))
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        twice = np.sort(order[np.concatenate((same, [False])) | np.concatenate(([False], same))])
        if len(twice):
            names, places = names[twice], places[twice]
            new = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (places[1:] != places[:-1] + 1))))
            return names[new], places[new], places[np.append(new[1:], len(places)) - 1]
        return None

    def run(batches):
        current, group = None, []
        for batch in batches:
            for mark, span, part, *data in zip(*(c.to_pylist() for c in batch.columns)):
                if (mark, part) != current:
                    if len(group) > 1 and (found := compare(group)):
                        yield found
                    current, group = (mark, part), []
                group.append((span, *data))
        if len(group) > 1 and (found := compare(group)):
            yield found

    return map_batches(pieces, "span long, first int, last int", run)


class PassageIndex:
    """Documents and their suffix marks in a folder on shared storage; level k has the sorted marks of 2^k batches.

    A batch belongs to the index once its entry under ``batches`` is written, which is the
    last step. One that was cut short leaves the index as it was and can be added again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _batches(self) -> list[dict]:
        names = files.names(self.spark, f"{self.path}/batches")
        return [json.loads(files.read_text(self.spark, f"{self.path}/batches/{name}")) for name in names]

    def _write(self, table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        table.write.parquet(f"{self.path}/{name}", compression=compression)
        return self._read([name], table.schema)

    def _read(self, names: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}" for name in names])

    def add(self, documents: DataFrame) -> None:
        """Indexes a batch of ``documents`` and finds its marks that occur twice in it or anywhere in the levels."""
        batches = self._batches()
        first, levels = (batches[-1]["following"], dict(batches[-1]["levels"])) if batches else (0, {})
        name = f"tables/{uuid.uuid4().hex}"
        row = (F.monotonically_increasing_id() + F.lit(first)).alias("row")
        # Stored, as the keys would differ from pass to pass otherwise.
        keyed = self._write(documents.select(row, F.col("doc_id").cast("long"), "text"), f"{name}/documents", "zstd")
        found = self._write(suffixes(keyed), f"{name}/suffixes")
        marks = self._write(found.groupBy("mark").agg(F.count("*").alias("n")).sortWithinPartitions("mark"), f"{name}/level")
        repeated = marks.where("n > 1")
        if levels:
            known = self._read(list(levels.values()), marks.schema).select("mark")
            repeated = repeated.unionByName(marks.where("n = 1").join(known, "mark", "left_semi"))
        self._write(repeated, f"{name}/repeated")
        height, own = 0, f"{name}/level"
        while str(height) in levels:
            both = self._read([levels.pop(str(height)), own], marks.schema).groupBy("mark").agg(F.sum("n").alias("n"))
            height, own = height + 1, f"{name}/level-{height + 1}"
            self._write(both.sortWithinPartitions("mark"), own)
        levels[str(height)] = own
        last = keyed.agg(F.max("row")).first()[0]
        entry = {"tables": name, "following": first if last is None else last + 1, "levels": levels}
        # Of two batches added at the same moment, one fails.
        files.write_text(self.spark, f"{self.path}/batches/{len(batches):09d}", json.dumps(entry), replace=False)

    def table(self, name: str, columns: str) -> DataFrame:
        """The rows that all batches have in one of their tables."""
        return self._read([f"{batch['tables']}/{name}" for batch in self._batches()], columns)

    def documents(self) -> DataFrame:
        return self.table("documents", "row long, doc_id long, text string")

    def repeated_ranges(self) -> DataFrame:
        """(row, ranges): byte ranges (start, end) of each document inside repeated passages; ranges may overlap."""
        repeated = self.table("repeated", "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
        found = self.table("suffixes", "row long, mark long, span long, low int, high int")
        found = stored(holding(found, repeated, ["mark"]), "repeated-suffixes")
        # A span that occurs once has its own row and place here.
        spans = found.groupBy("mark", "span").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("low").alias("low"))
        spans = stored(spans, "spans")
        several = spans.groupBy("mark").agg(F.count("*").alias("spans")).where("spans > 1")
        # Spans that occur twice are repeated as a whole; the others only where windows agree.
        whole = holding(found, spans.where("n > 1").select("mark", "span", "n"), ["mark", "span"])
        whole = whole.select("row", F.col("low").alias("start"), (F.col("high") + PASSAGE).alias("end"))
        partly = spans.where("n = 1").join(compared_windows(self.documents(), several), "span").select(
            "row", (F.col("low") + F.col("first")).alias("start"), (F.col("low") + F.col("last") + PASSAGE).alias("end")
        )
        return whole.unionByName(partly).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def without_repeats(self) -> DataFrame:
        """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of each text in the index."""
        ranges = stored(self.repeated_ranges(), "ranges")
        rows = self.documents().select("row", "doc_id", text_bytes().alias("text")).join(ranges, "row", "left")
        return cut_out(rows.select("doc_id", "text", "ranges"))


def cut_out(rows: DataFrame) -> DataFrame:
    """The texts without their ``ranges``, and how much went."""

    def run(batches):
        for batch in batches:
            ids, out = batch.column(0), [[], [], [], []]
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text, ranges = text.as_py(), ranges.as_py()
                kept, done, removed, n = [], 0, 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    start, end = r["start"], r["end"]
                    if start > done or not n:
                        kept.append(text[done:start])
                        n += 1
                        removed += end - start
                    elif end > done:
                        removed += end - done
                    done = max(done, end)
                kept.append(text[done:])
                for column, value in zip(out, (len(text), removed, n, b"".join(kept))):
                    column.append(value)
            yield [ids, *out]

    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_batches(rows, columns, run)


def without_repeats(documents: DataFrame) -> DataFrame:
    """As in ``PassageIndex``, for ``documents`` that are added to a new index in a few batches."""
    spark = documents.sparkSession
    index = PassageIndex(spark, f"{checkpoint_dir(spark).rstrip('/')}/llm/passages-{uuid.uuid4().hex}")
    for batch in range(BATCHES):
        index.add(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
    return index.without_repeats()


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs removed from every document as repeated passages, and a digest of what is left."""
    left = without_repeats(documents_of(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
