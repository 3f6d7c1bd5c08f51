"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds every adjacent pair that forms a
piece, best score first and leftmost first among equals; pairs are merged in that
order until none is left. Characters that are no piece become byte pieces. Since no
piece holds a space after another character, or a line break, each stretch between
them is encoded once and remembered; new stretches of a batch, and one whole text of
each batch, are compared with the sentencepiece library; ``n_corrected`` counts those
that differ, so it is 0 unless the agenda is wrong. The ids are always the agenda's.

A null or empty text has only the begin and end ids and decodes to an empty text.
"""

from __future__ import annotations

import heapq
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.llm.texts import Remembered, documents_of, text_bytes

SPACE = "▁"
# Longer stretches are merged one by one, which takes time in proportion to their length.
SHORT = 64
NOTHING = np.int64(1 << 40)
_codecs: dict[str, PieceCodec] = {}


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.get_piece_size())
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i)
        names = self.library.id_to_piece(list(ids))
        self.bytes = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        self.pieces = {p: i for i, p in zip(ids, names) if not special(i) and not self.library.is_byte(i)}
        self.scores = [self.library.get_score(i) for i in ids]
        self.begin, self.end, self.unknown = self.library.bos_id(), self.library.eos_id(), self.library.unk_id()
        value = {i: bytes([b]) for b, i in self.bytes.items()}
        self.surface = [
            b" \xe2\x81\x87 " if i == self.unknown else b"" if special(i) else value.get(i, p.replace(SPACE, " ").encode())
            for i, p in zip(ids, names)
        ]
        # Pieces by merge order: best score first, then by id.
        self.order = sorted(self.pieces, key=lambda p: (-self.scores[self.pieces[p]], self.pieces[p]))
        self.rank = {piece: k for k, piece in enumerate(self.order)}
        # Piece made from two adjacent ones, by left id * size + right id; its place in the merge order.
        size = len(names)
        pairs = sorted(
            (self.pieces[p[:k]] * size + self.pieces[p[k:]], place)
            for p, place in self.rank.items()
            for k in range(1, len(p))
            if p[:k] in self.pieces and p[k:] in self.pieces
        )
        self.pair_keys, self.pair_places = (np.array(c, np.int64) for c in zip(*pairs))
        self.merged = np.array([self.pieces[p] for p in self.order], np.int64)
        # Ids of single characters; -1 for those that become several byte pieces.
        self.characters = np.full(0x110000, -1, np.int32)
        for code in range(128 if self.bytes else 0):
            self.characters[code] = self.bytes[code]
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.simple = frozenset(map(chr, np.flatnonzero(self.characters >= 0).tolist()))
        self.surface_bytes = np.frombuffer(b"".join(self.surface), np.uint8)
        self.surface_size = np.array([len(s) for s in self.surface], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        # Whether texts can be cut before spaces and at line breaks without changing any merge.
        inner = re.compile(f"[^{SPACE}]{SPACE}|\\n")
        self.divisible = not any(map(inner.search, self.pieces))
        self.stretch = re.compile(f"\\n|{SPACE}*[^{SPACE}\\n]+|{SPACE}+" if self.divisible else r"(?s).+")
        self.known = Remembered()

    def merge(self, stretch: str) -> list[int]:
        """Ids of a stretch by the agenda of adjacent pairs."""
        symbols: list[str] = list(stretch)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, order = self.rank.get, self.order
        # An entry is the piece's place in the merge order times n, plus the position of the left symbol.
        agenda = []
        for left in range(n - 1):
            place = rank(symbols[left] + symbols[left + 1])
            if place is not None:
                agenda.append(place * n + left)
        heapq.heapify(agenda)
        while agenda:
            place, left = divmod(heapq.heappop(agenda), n)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != order[place]:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = order[place], ""
            last = after[left] = after[right]
            if last < n:
                before[last] = left
                place = rank(symbols[left] + symbols[last])
                if place is not None:
                    heapq.heappush(agenda, place * n + left)
            first = before[left]
            if first >= 0:
                place = rank(symbols[first] + symbols[left])
                if place is not None:
                    heapq.heappush(agenda, place * n + first)
        ids = []
        for symbol in symbols:
            if symbol:
                piece = self.pieces.get(symbol)
                if piece is not None:
                    ids.append(piece)
                elif self.bytes:
                    ids += [self.bytes[b] for b in symbol.encode()]
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
        return ids

    def places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the merge order of what each pair of ids makes, NOTHING if no piece."""
        keys = left * len(self.surface) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_places[at], NOTHING)

    def merge_together(self, stretches: list[str]) -> list[bytes]:
        """Ids of many short stretches: each round takes the first entry of every stretch's agenda."""
        owner = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
        codes = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.characters[codes].astype(np.int64)
        result: list[bytes] = [b""] * len(stretches)
        agenda = np.full(len(symbols), NOTHING)
        inside = owner[:-1] == owner[1:]
        agenda[:-1][inside] = self.places(symbols[:-1][inside], symbols[1:][inside])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(agenda, starts)
            if (done := best == NOTHING).any():
                over = np.repeat(done, sizes)
                ids, ends = symbols[over].astype("<u4").tobytes(), 4 * np.cumsum(sizes[done])
                for k, end, size in zip(owner[starts[done]].tolist(), ends.tolist(), (4 * sizes[done]).tolist()):
                    result[k] = ids[end - size : end]
                symbols, owner, agenda = symbols[~over], owner[~over], agenda[~over]
                best, sizes = best[~done], sizes[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(agenda == np.repeat(best, sizes))
            at = at[np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))]
            symbols[at] = self.merged[agenda[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            at = at - np.arange(len(at))  # places after the right symbols are gone
            symbols, owner, agenda = symbols[left], owner[left], agenda[left]
            agenda[at] = NOTHING
            for first in (at[at + 1 < len(symbols)], at[at > 0] - 1):
                same = first[owner[first] == owner[first + 1]]
                agenda[same] = self.places(symbols[same], symbols[same + 1])
        return result

    def learn(self) -> int:
        """Encodes the stretches asked for since the last call; returns how many differ from the library's."""
        fresh = self.known.fresh()
        plain = [as_stretch(key) for key in fresh]
        short = [k for k, s in enumerate(plain) if len(s) <= SHORT and self.simple.issuperset(s)]
        own = dict(zip(short, self.merge_together([plain[k] for k in short])))
        # A line break before each keeps the library from adding a space to it; its first ids are cut off again.
        mark = len(self.library.encode("\n"))
        differing = 0
        for k, ids in enumerate(self.library.encode(["\n" + s for s in plain], num_threads=1)):
            made = own[k] if k in own else packed(self.merge(plain[k]))
            self.known.values.append(made)
            differing += made != packed(ids[mark:])
        return differing

    def cut(self, text: str) -> list[str]:
        """Stretches of a text: words that follow a single space come bare, all others with their spaces marked."""
        if self.divisible and SPACE not in text and "\0" not in text:
            words = text.replace("\n", " \n").split(" ")
            if "" not in words:
                return words
        return ["\0" + s for s in self.stretch.findall(SPACE + text.replace(" ", SPACE))] if text else []

    def encode(self, texts: list[str]) -> tuple[list[bytes], int]:
        """Ids of each text, with begin and end, as little-endian 32-bit integers; and how many differ from the library's."""
        self.known.make_room()
        places = [list(map(self.known.__getitem__, self.cut(text))) for text in texts]
        differing = self.learn()
        begin, end, recall = packed([self.begin]), packed([self.end]), self.known.values.__getitem__
        made = [b"".join((begin, *map(recall, own), end)) for own in places]
        if texts:
            differing += made[0] != packed([self.begin, *self.library.encode(texts[0]), self.end])
        return made, differing

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, without the space that encoding put first."""
        size = self.surface_size[ids]
        offset = self.surface_start[ids] - (np.cumsum(size) - size)
        text = self.surface_bytes[np.repeat(offset, size) + np.arange(size.sum())].tobytes()
        return text.removeprefix(b" ").decode("utf-8", "replace")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def as_stretch(key: str) -> str:
    """The characters that a remembered key stands for, spaces marked."""
    return key[1:] if key[0] == "\0" else key if key[0] == "\n" else SPACE + key


def codec(model_file: str) -> PieceCodec:
    """The worker's codec of a model file, kept from task to task."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``ids`` (little-endian 32-bit integers), ``n_tokens``, the decoded text and ``n_corrected``.

    ``n_corrected`` stands in the first row of each Arrow batch. The model file is
    sent to the executors by Spark, so only the driver needs to see it.
    """
    added = StructType.fromDDL("n_tokens long, ids binary, decoded string, n_corrected long")
    source = documents.select(*[F.col(f"`{c}`") for c in keep if c not in added.names], text_bytes().alias("text bytes"))
    schema = StructType(source.schema.fields[:-1] + added.fields)
    types = [f.type for f in to_arrow_schema(added)]
    documents.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches):
        own = codec(SparkFiles.get(name))
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                piece = batch.slice(part, 1000)
                texts = [t.decode("utf-8", "replace") for t in piece.columns[-1].to_pylist()]
                made, differing = own.encode(texts)
                values = (
                    [len(ids) // 4 for ids in made], made, [own.decode(np.frombuffer(ids, "<u4")) for ids in made],
                    [differing, *[0] * (len(made) - 1)],
                )
                columns = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(piece.columns[:-1] + columns, names=schema.names)

    return source.mapInArrow(run, schema)


def piece_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(documents_of(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "n_corrected",
    )
