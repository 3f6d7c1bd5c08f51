"""Scores texts with a byte model that mixes hashed-context bit predictors, and with word counts.

A byte is predicted bit by bit. For each context length a hashed table counts what
followed, over all training texts. A gate, the bits of the byte so far, chooses the
weights that mix these predictions in the logistic domain; the weights are learnt
online, every count predicted without itself. A last table corrects the mix by what
really happened when it said so. The sum over bits gives the text's probability.

The tables grow with the number of distinct stretches in the corpus, so that equally
few contexts share a slot at any size. Where they would get too large for a task they
come in parts, told apart by the last two bytes of the context, and the texts are read
once for each part.

Since all contexts lie within the last ``ORDER`` bytes, equal stretches cost the same
bits, so tasks work out each distinct stretch once. The word score adds one to counts.
A null or empty text has only its end. Texts whose ``doc_id`` is held out, or null,
are scored but not learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of, map_batches, mixed, spaced_words, stored, text_bytes

ORDER = 4
# Slots of the longest contexts for each distinct stretch. Shorter contexts are fewer, by about four for each byte.
SLOTS_PER_STRETCH = 8
# Slots that a task can hold: 88 MB when scoring, three times as much when learning.
PART_SLOTS = 1 << 24
# Slots of the contexts of no byte and of one, which need no hashing.
SHORT = (1 << 8, 1 << 16)
RATES = (24, 1.5)  # cells of the correction by the mix's logit, and cells per unit
# A stretch weighs at most this much in a learning step, so that no single one decides it.
MOST_WEIGHT = 1000.0
# A word that makes up at least this share of all tokens is broadcast, so there are at most as many as its inverse.
COMMON_WORDS = 1 << 21
BITS = np.arange(8)


def held_out(doc_id: Column) -> Column:
    """One text in seven is kept for judging the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def stretches(text: bytes) -> np.ndarray:
    """Each byte, and the end, with the ``ORDER`` bytes before it, as one number."""
    padded = np.frombuffer(bytes(ORDER) + text + b"\0", np.uint8).astype(np.uint64)
    n = len(text) + 1
    keys = padded[:n].copy()
    for k in range(1, ORDER + 1):
        keys <<= np.uint64(8)
        keys |= padded[k : k + n]
    return keys


class Seen:
    """A table of fixed size that remembers a number for most stretches a task meets."""

    def __init__(self, bits: int = 20):
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.zeros(1 << bits)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        return at, self.keys[at] == keys


def slots(keys: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For (stretch, bit): the table slots of all context lengths, the gate, and the bit.

    The longest contexts have ``room`` slots, shorter ones fewer.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)[:, None]
    gate = 1 << BITS | byte >> (8 - BITS)
    bit = byte >> (7 - BITS) & 1
    made, start = [], 0
    for order in range(ORDER + 1):
        context = keys >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)
        node = context[:, None] << np.uint64(8) | gate.astype(np.uint64)
        size = SHORT[order] if order < len(SHORT) else (room >> 2 * (ORDER - order)) + 1
        if order >= len(SHORT):
            node = (mixed(node * np.uint64(2 * order + 3) + np.uint64(order)) >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        made.append(node.astype(np.int64) + start)
        start += size
    return np.stack(made, axis=-1), gate, bit


def table_size(room: int) -> int:
    return sum(SHORT) + sum((room >> 2 * (ORDER - order)) + 1 for order in range(len(SHORT), ORDER + 1))


def logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + np.float32(0.02)) / (np.maximum(zeros, 0) + np.float32(0.02)))


def mix(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip((inputs * weights[gate]).sum(axis=-1), -12, 12)


class Counts:
    """What followed the contexts of one part of the stretches; ``short`` has that of the short contexts of all."""

    def __init__(self, keys: np.ndarray, times: np.ndarray, short: np.ndarray):
        self.keys, self.times, self.room = keys, times, SLOTS_PER_STRETCH * len(keys)
        self.table = np.zeros((table_size(self.room), 2), np.float32)
        for at, _, bit, times in self.steps():
            np.add.at(self.table, (at, bit[..., None]), times[:, None, None].astype(np.float32))
        self.table[: sum(SHORT)] = short

    def steps(self, order: np.ndarray | slice = slice(None)):
        """(slots, gate, bit, times) of a few thousand stretches at a time."""
        keys, times = self.keys[order], self.times[order]
        for k in range(0, len(keys), 4096):
            yield *slots(keys[k : k + 4096], self.room), times[k : k + 4096]

    def others(self, at: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Logits of the predictors, with one occurrence of the outcomes themselves taken out of the counts."""
        bit = bit[..., None]
        return logits(self.table[at, 0] - (1 - bit), self.table[at, 1] - bit)

    def learn(self, weights: np.ndarray, rate: float = 0.02) -> np.ndarray:
        """Online steps from ``weights`` over all stretches in random order."""
        weights = weights.copy()
        for at, gate, bit, times in self.steps(np.argsort(mixed(self.keys))):
            inputs = self.others(at, bit)
            error = bit - 1 / (1 + np.exp(-mix(inputs, weights, gate)))
            weight = np.minimum(times, MOST_WEIGHT)[:, None]
            step, mass = np.zeros_like(weights), np.zeros(len(weights))
            np.add.at(step, gate, (error * weight)[..., None] * inputs)
            np.add.at(mass, gate, np.broadcast_to(weight, gate.shape))
            weights += rate * step / np.maximum(mass, 1)[:, None]
        return weights

    def outcomes(self, weights: np.ndarray) -> np.ndarray:
        """Zeros and ones that came true, by gate and cell of the mix."""
        total = np.zeros((2, len(weights), RATES[0]))
        for at, gate, bit, times in self.steps():
            np.add.at(total, (bit, gate, cells(mix(self.others(at, bit), weights, gate))), times[:, None])
        return total


@dataclass
class Predictor:
    """One part of the model, as tasks use it."""

    table: np.ndarray  # logit of each slot
    room: int
    weights: np.ndarray  # gate x contexts
    correction: np.ndarray  # gate x cells: logit

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each stretch."""
        at, gate, bit = slots(keys, self.room)
        logit = mix(self.table[at], self.weights, gate)
        logit = (logit + self.correction[gate, cells(logit)]) / 2
        return np.logaddexp(0, np.where(bit == 1, -logit, logit)).sum(axis=1) / np.log(2)


@dataclass
class MixingModel:
    parts: int
    tables: DataFrame  # part, room, logits (float32 as bytes)
    short: np.ndarray  # logits of the short contexts
    weights: np.ndarray
    correction: np.ndarray

    def predictor(self, part: int) -> Predictor:
        """Reads one part, which is of limited size. A part without stretches knows the short contexts alone."""
        found = self.tables.where(F.col("part") == part).select("room", "logits").toArrow().to_pylist()
        room = found[0]["room"] if found else 0
        table = np.frombuffer(found[0]["logits"], np.float32) if found else np.zeros(table_size(0), np.float32)
        if not found:
            table[: sum(SHORT)] = self.short
        return Predictor(table, room, self.weights, self.correction)


def cells(logit: np.ndarray) -> np.ndarray:
    return np.clip((logit * RATES[1] + RATES[0] / 2).astype(np.int64), 0, RATES[0] - 1)


def corpus_counts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts over all ``texts``: (word, n) by hash, the end as word null; and (stretch, n)."""

    def run(batches):
        seen, n_texts = Seen(), 0
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                own = batch.column(0).slice(part, 1000).to_pylist()
                n_texts += len(own)
                words, times = np.unique(np.concatenate([spaced_words(t).windows(1) for t in own]), return_counts=True)
                yield [np.zeros(len(words), np.int8), words.view(np.int64), times]
                keys = np.concatenate([stretches(t) for t in own])
                at, known = seen.places(keys)
                seen.values += np.bincount(at[known], minlength=len(seen.values))
                fresh, times = np.unique(keys[~known], return_counts=True)
                at, _ = seen.places(fresh)
                free = np.flatnonzero(seen.keys[at] == np.iinfo(np.uint64).max)
                free = free[np.unique(at[free], return_index=True)[1]]
                seen.keys[at[free]], seen.values[at[free]] = fresh[free], times[free]
                rest = np.ones(len(fresh), bool)
                rest[free] = False
                yield [np.ones(rest.sum(), np.int8), fresh[rest].view(np.int64), times[rest]]
        used = np.flatnonzero(seen.values)
        yield [np.ones(len(used), np.int8), seen.keys[used].view(np.int64), seen.values[used].astype(np.int64)]
        yield [[0], [None], [n_texts]]

    rows = map_batches(texts, "kind byte, key long, n long", run)
    rows = stored(rows.groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0"), "counts")
    return rows.where("kind = 0").select(F.col("key").alias("word"), "n"), rows.where("kind = 1").select(F.col("key").alias("stretch"), "n")


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each stretch, by the last two bytes before its own; so a part has all that followed its contexts."""
    return (keys >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(parts)


def short_contexts(counted: DataFrame) -> np.ndarray:
    """Zeros and ones that followed contexts of up to one byte: at most 65,536 pairs of bytes are read."""
    pairs = counted.groupBy(F.expr("stretch % 65536").alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    at, _, bit = slots(pairs["pair"].to_numpy().view(np.uint64), 0)
    short = np.zeros((sum(SHORT), 2))
    np.add.at(short, (at[..., : len(SHORT)], bit[..., None]), pairs["n"].to_numpy()[:, None, None])
    return short.astype(np.float32)


def train(counted: DataFrame) -> MixingModel:
    """Learns from all distinct stretches; each part of the tables is made in a task of its own."""
    needed = counted.count() * SLOTS_PER_STRETCH
    # An odd number of parts divides by both bytes.
    parts = 1 if needed <= PART_SLOTS else needed // PART_SLOTS + 1 | 1
    counted = counted.withColumn("part", F.expr(f"shiftright(stretch, 8) % 65536 % {parts}").cast("int"))
    short = short_contexts(counted)
    weights = np.full((256, ORDER + 1), 0.3)

    def counts(rows: pa.Table) -> Counts:
        return Counts(rows["stretch"].to_numpy().view(np.uint64), rows["n"].to_numpy(), short)

    def learn(rows: pa.Table) -> pa.Table:
        own = counts(rows)
        row = {
            "part": rows["part"][0].as_py(), "room": own.room, "n": int(own.times.sum()),
            "weights": own.learn(weights).reshape(-1).tolist(), "logits": logits(*own.table.T).tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("room", pa.int64()), ("n", pa.int64()), ("weights", pa.list_(pa.float64())), ("logits", pa.binary()),
        ]))

    columns = "part int, room long, n long, weights array<double>, logits binary"
    tables = stored(counted.groupBy("part").applyInArrow(learn, columns), "predictors")
    learnt = tables.select("n", "weights").collect()
    if learnt:
        weights = np.average([r.weights for r in learnt], axis=0, weights=[r.n for r in learnt]).reshape(weights.shape)

    def correct(rows: pa.Table) -> pa.Table:
        return pa.table({"outcomes": pa.array([counts(rows).outcomes(weights).reshape(-1)], pa.list_(pa.float64()))})

    total = np.zeros((2, 256, RATES[0]))
    for row in counted.groupBy("part").applyInArrow(correct, "outcomes array<double>").toLocalIterator():
        total += np.array(row.outcomes).reshape(total.shape)
    # Cells seldom reached stay near what the mix says.
    chance = 1 / (1 + np.exp(-(np.arange(RATES[0]) + 0.5 - RATES[0] / 2) / RATES[1]))
    correction = np.log((total[1] + 20 * chance) / (total[0] + 20 * (1 - chance)))
    return MixingModel(parts, tables, logits(*short.T), weights, correction)


def mixing_scores(rows: DataFrame, model: MixingModel, part: int) -> DataFrame:
    """(row, score): log10 probability of the bytes whose contexts belong to ``part``."""
    shared = rows.sparkSession.sparkContext.broadcast(model.predictor(part))
    parts = model.parts

    def run(batches):
        score = scorer(shared.value, part, parts)
        for batch in batches:
            yield [batch.column(0), [score(text.as_py()) for text in batch.column(1)]]

    return map_batches(rows.select("row", "text"), "row long, score double", run)


def scorer(own: Predictor, part: int, parts: int):
    """The function from a text to its score, which remembers what most stretches cost."""
    seen = Seen()

    def score(text: bytes) -> float:
        keys = stretches(text)
        if parts > 1:
            keys = keys[part_of(keys, parts) == part]
        place, met = seen.places(keys)
        cost = seen.values[place[met]].sum()
        if not met.all():
            fresh, times = np.unique(keys[~met], return_counts=True)
            bits = np.concatenate([own.bits(fresh[k : k + 20_000]) for k in range(0, len(fresh), 20_000)])
            cost += bits @ times
            place, _ = seen.places(fresh)
            seen.keys[place], seen.values[place] = fresh, bits
        return -float(cost) * np.log10(2)

    return score


def score_texts(documents: DataFrame, words: DataFrame, model: MixingModel) -> DataFrame:
    """Per document: tokens, known tokens, and the log10 probabilities by words and by the mixing model.

    Common words are looked up in the tasks, all others joined by their hash.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_bytes().alias("text"))
    if model.parts > 1:
        # Stored, as the keys could differ from part to part otherwise.
        rows = stored(rows, "keyed-documents", "zstd")
    spark = documents.sparkSession
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = words.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.where(F.col("word").isNotNull() & (F.col("n") >= total / COMMON_WORDS)).toArrow()
    names = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast((names[order], np.log10(common["n"].to_numpy()[order] + 1.0), model.predictor(0)))
    parts = model.parts

    def run(batches):
        names, logs, own = shared.value
        score = scorer(own, 0, parts)
        for batch in batches:
            out = [[] for _ in range(5)]
            for text in batch.column(2):
                text = text.as_py()
                hashes = spaced_words(text).windows(1)
                at = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
                known = names[at] == hashes if len(names) else np.zeros(len(hashes), bool)
                row = (len(hashes) + 1, int(known.sum()), float(logs[at[known]].sum()), score(text), hashes[~known].view(np.int64))
                for column, value in zip(out, row):
                    column.append(value)
            yield [batch.column(0), batch.column(1), *out]

    columns = "row long, doc_id long, n_tokens long, known long, logs double, score double, others array<long>"
    found = stored(map_batches(rows, columns, run), "scores")
    for part in range(1, parts):
        more = mixing_scores(rows, model, part).withColumnRenamed("score", "more")
        found = stored(found.join(more, "row").withColumn("score", F.col("score") + F.col("more")).drop("more"), "scores")
    others = found.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    others = others.join(words.where("word IS NOT NULL"), "word").groupBy("row").agg(
        F.sum("times").alias("rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    known = F.col("known") + F.coalesce("rare", F.lit(0)) + F.lit(int(ends > 0))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 1)))
    return found.join(others, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def mixing_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under word counts and under the mixing model."""
    documents = documents_of(spark, folder)
    words, counted = corpus_counts(documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(text_bytes()))
    return score_texts(documents, words, train(counted))
