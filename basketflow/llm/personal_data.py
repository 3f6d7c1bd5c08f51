"""Finds personal data: exact patterns, and a skip-chain conditional random field that spreads their labels.

The patterns find e-mail and IP addresses, card and phone numbers. The field looks at
every token with a digit or an at-sign. Neighbours are linked, and distant tokens that
are equal or end in the same digits are all linked to one hub, which has the label that
patterns gave any of them; loopy message passing over these links makes a number that
the patterns know in one place count elsewhere in the document too, written without its
plus sign, say. Tokens that patterns found keep their label, and spans of the field never
overlap them.

A null or empty text has no spans. Offsets count code points, ends are exclusive. A task
needs about a kilobyte for each number of its longest text.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of, map_batches, map_documents, text_bytes

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)
# The field's weights are fitted on this many documents at most, those with the lowest hash of their id.
TRAINING_ROWS = 4_000
CERTAIN = 0.95
# Log-odds of labels that patterns rule out; no number of links outweighs them.
RULED_OUT = -1e9
# Messages that change by less, in log-odds, have settled.
SETTLED = 1e-3
# Links whose messages are worked out together, and descriptions of tokens that are remembered.
BLOCK, MOST_ALIKE = 1 << 14, 10_000

LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# Tokens of the field: numbers with their signs and groups, and anything around an at-sign.
TOKEN = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+|[^\s@]{1,64}@[^\s@]{1,64}")
WORD = re.compile(r"[^\W\d_]+")


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses; each at-sign is looked at once, so long runs of letters cost no more than others."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all patterns, by start, then kind."""
    spans = [(*span, 0) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
                spans.append((*m.span(), 1))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                spans.append((*m.span(), 2))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= len(digits_of(m[0])) <= 15:
                    spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


@dataclass(slots=True)
class Node:
    start: int
    end: int
    key: str  # what similar tokens share: the last digits of a number, or the address in lower case
    features: list[int]
    label: int | None  # of the pattern that covers it


def nodes_of(text: str, spans: list[tuple[int, int, int]], size: int = 1 << 12) -> list[Node]:
    """The field's tokens with their hashed features: shape, and the words just before and after."""
    nodes, k = [], 0
    alike: dict[tuple, list[int]] = {}  # tokens with the same features share them
    for m in TOKEN.finditer(text):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        label = spans[k][2] if k < len(spans) and spans[k][0] < m.end() else None
        token = m[0]
        digits = "" if "@" in token else digits_of(token)
        before = WORD.findall(text[max(0, m.start() - 24) : m.start()])[-1:]
        after = WORD.findall(text[m.end() : m.end() + 24])[:1]
        shape = (min(len(digits), 20), token[0] in "+(", token.count("."), "@" in token)
        described = (("s", *shape), ("b", *before), ("a", *after))
        if described not in alike:
            if len(alike) >= MOST_ALIKE:
                alike.clear()
            alike[described] = [stable_hash(repr(f)) % size for f in described]
        hashed = alike[described]
        nodes.append(Node(*m.span(), digits[-9:] if len(digits) >= 7 else token.lower() if "@" in token else "", hashed, label))
    return nodes


def stable_hash(text: str) -> int:
    value = 2166136261
    for b in text.encode():
        value = (value ^ b) * 16777619 % 2**32
    return value ^ value >> 15


@dataclass
class SkipChain:
    """Log-potentials: of a token's features, of neighbours, and of similar tokens."""

    weights: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray

    def beliefs(self, nodes: list[Node]) -> np.ndarray:
        """Label probabilities of each token once the messages have settled; known labels are clamped."""
        similar: dict[str, list[int]] = {}
        for k, node in enumerate(nodes):
            if node.key:
                similar.setdefault(node.key, []).append(k)
        # Every token is one step from its hub, so repeats cost one link each and none is too far for a label.
        hubs = [members for members in similar.values() if len(members) > 1]
        own = np.zeros((len(nodes) + len(hubs), len(LABELS)))
        own[: len(nodes)] = self.weights[[n.features for n in nodes]].sum(axis=1)
        labelled = ((k, {n.label}) for k, n in enumerate(nodes) if n.label is not None)
        for k, known in chain(labelled, ((k, {nodes[m].label for m in hub} - {None}) for k, hub in enumerate(hubs, len(nodes)))):
            if known:
                own[k] = np.where(np.isin(np.arange(len(LABELS)), list(known)), 0.0, RULED_OUT)
        near = np.arange(len(nodes) - 1, dtype=np.int32)
        members = np.fromiter(chain.from_iterable(hubs), np.int32)
        hub = np.repeat(np.arange(len(nodes), len(own), dtype=np.int32), [len(h) for h in hubs])
        del similar, hubs
        if not len(near):
            return softmax(own)
        # Four runs of links, each with one table of potentials: neighbours and hubs, forth and back.
        source = np.concatenate((near, members, near + 1, hub))
        target = np.concatenate((near + 1, hub, near, members))
        tables = [np.exp(t) for t in (self.neighbours, self.similar, self.neighbours.T, self.similar.T)]
        ends = np.cumsum([len(near), len(members), len(near), len(members)])
        blocks = [
            (low, min(low + BLOCK, end), table)
            for start, end, table in zip((0, *ends), ends, tables) for low in range(start, end, BLOCK)
        ]
        half = len(source) // 2
        messages, change = np.zeros((len(source), len(LABELS))), np.inf
        new = np.empty_like(messages)
        # In as many rounds as there are nodes, a message reaches all of them; most texts settle much sooner.
        for _ in range(max(len(own), 100)):
            total = own.copy()
            np.add.at(total, target, messages)
            last, change = change, 0.0
            for low, high, table in blocks:
                # Messages the other way lie half the list further on, or back.
                back = low + half if low < half else low - half
                sent = total[source[low:high]] - messages[back : back + high - low]
                sent = np.log(np.exp(sent - sent.max(axis=1, keepdims=True)) @ table)
                new[low:high] = sent - sent.max(axis=1, keepdims=True)
                change = max(change, np.abs(new[low:high] - messages[low:high]).max())
            # Messages that swing instead of settling are averaged.
            if change >= last:
                new += messages
                new /= 2
            messages, new = new, messages
            if change < SETTLED:
                break
        total = own.copy()
        np.add.at(total, target, messages)
        return softmax(total[: len(nodes)])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def outcomes(nodes: list[Node]) -> Counter:
    """How often tokens have (features, label), and links (kind, labels of both ends); kinds: 0 neighbours, 1 similar."""
    found, last = Counter(), {}
    labels = [NONE if n.label is None else n.label for n in nodes]
    found.update(((0, *pair), ()) for pair in zip(labels, labels[1:]))
    for node, label in zip(nodes, labels):
        found[(label,), tuple(node.features)] += 1
        if node.key:
            if node.key in last:
                found[(1, last[node.key], label), ()] += 1
            last[node.key] = label
    return found


def fit(counted: dict[tuple[tuple, tuple], int], size: int = 1 << 12) -> SkipChain:
    """Piecewise fit to ``outcomes``: logistic regression for tokens, smoothed log-odds of label pairs for links."""
    n = len(LABELS)
    pairs = np.full((2, n, n), 0.05)
    weights = np.zeros((size, n))
    tokens = sorted((features, *label, times) for (label, features), times in counted.items() if features)
    for (link, features), times in counted.items():
        if not features:
            pairs[link] += times
    if tokens:
        features, labels, times = map(np.array, zip(*tokens))
        truth = np.eye(n)[labels]
        for _ in range(200):
            step = (truth - softmax(weights[features].sum(axis=1))) * times[:, None]
            gradient = np.zeros_like(weights)
            np.add.at(gradient, features.reshape(-1), np.repeat(step, 3, axis=0))
            weights += 2.0 * gradient / times.sum() ** 0.5 / (1 + np.abs(gradient)) - 1e-3 * weights
    links = []
    for both in pairs:
        chance = both / both.sum()
        links.append(np.log(chance / (chance.sum(1, keepdims=True) * chance.sum(0, keepdims=True))))
    return SkipChain(weights, (links[0] + links[0].T) / 2, (links[1] + links[1].T) / 2)


def train(documents: DataFrame, most_rows: int = TRAINING_ROWS) -> SkipChain:
    """Fits the field to what the patterns label in a bounded sample of documents, each read to its end."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select(text_bytes())

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                decoded = text.as_py().decode("utf-8", "replace")
                found.update(outcomes(nodes_of(decoded, pattern_spans(decoded))))
        yield [[k[0] for k in found], [k[1] for k in found], list(found.values())]

    rows = map_batches(sample, "labels array<int>, features array<int>, n long", count)
    rows = rows.groupBy("labels", "features").agg(F.sum("n").alias("n")).toArrow().to_pylist()
    return fit({(tuple(r["labels"]), tuple(r["features"])): r["n"] for r in rows})


def find_personal_data(documents: DataFrame, model: SkipChain, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``pattern_spans`` and ``spans`` (patterns and field), arrays of kind, start and end, and ``clean_text``.

    In the clean text each span is replaced by its kind in angle brackets.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<kind: string, start: int, end: int>>"

    def open_task():
        field = shared.value

        def evaluate(text: bytes) -> tuple:
            decoded = text.decode("utf-8", "replace")
            known = pattern_spans(decoded)
            nodes = nodes_of(decoded, known) if b"@" in text or DIGIT.search(decoded) else []
            spans = list(known)
            if nodes:
                beliefs = field.beliefs(nodes)
                best = beliefs.argmax(axis=1)
                for node, label, chance in zip(nodes, best.tolist(), beliefs.max(axis=1).tolist()):
                    if node.label is None and label != NONE and chance >= CERTAIN:
                        spans.append((node.start, node.end, label))
                spans.sort(key=lambda s: (s[0], s[2]))
            return named(known), named(spans), redacted(decoded, spans)

        return evaluate

    return map_documents(documents, f"pattern_spans {span}, spans {span}, clean_text string", open_task, keep)


def named(spans: list[tuple[int, int, int]]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in spans]


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join((*parts, text[done:])) if parts else text


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; ``n_chars``, if there, is counted anew."""
    names = documents.columns
    plain = documents.select(*[F.col(f"`{c}`").alias(f"document {c}") for c in names])
    model = train(documents)
    clean = find_personal_data(plain.withColumn("text", F.col("document text")), model, tuple(plain.columns))
    text = F.when(F.col("document text").isNotNull(), F.col("clean_text"))
    changed = F.size("spans") > 0
    new = {"text": text}
    if "n_chars" in names:
        kind = documents.schema["n_chars"].dataType
        new["n_chars"] = F.when(changed, F.length(text).cast(kind)).otherwise(F.col("document n_chars"))
    return clean.select(*[new.get(c, F.col(f"document {c}")).alias(c) for c in names])


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = documents_of(spark, folder)
    found = find_personal_data(documents, train(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
