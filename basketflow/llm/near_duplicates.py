"""Joins documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Texts with equal sets form a class, compared once. Similar classes are then put into
groups of bounded size: those that share least hashes with a likely origin, which are
compared with it at once. A token-group matrix holds the union of each group's
necessary tokens, rarest first. How many of these two groups share bounds the
similarity of their members, so only groups that qualify are opened and those members
compared that aren't connected yet. Connected classes share a component.

No link is lost: the order of tokens, the classes and the groups only save work. A
text of fewer than five words has its whole word sequence as the one shingle; a null,
empty or blank text has no shingle, links with nothing and is its own component.
Shingles are compared by 64-bit hashes. Rows without a ``doc_id`` are left out, and
rows that repeat one are linked through it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of, map_batches, spaced_words, stored, text_bytes

SHINGLE = 5
# Similarity as a fraction: 75 / 100.
SIMILAR, OF = 75, 100
# Least hashes by which classes are grouped, and how many two classes must share to be compared for it.
LEAST_HASHES, SHARED_HASHES = 8, 2
# Counters that tell common shingles from rare ones, and bits that tell which texts a comparison needs.
COUNTERS, FILTER_BITS = 1 << 22, 1 << 26
# Members of a group, about.
GROUP = 100
# The sizes of a group's members differ by a factor of at most exp(1 / SIZE_BANDS), which keeps the bounds tight.
SIZE_BANDS = 8
# Tokens of the matrix, and texts compared with one text, that a task handles together.
TASK_TOKENS, TASK_TEXTS = 1_000_000, 200


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = spaced_words(text)
    return np.unique(words.windows(min(SHINGLE, words.count))) if words.count else np.zeros(0, np.uint64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return OF * both >= SIMILAR * (len(a) + len(b) - both)


def needed(n):
    """Least number of a set's tokens that a similar set holds, also the least size of such a set."""
    return -(-SIMILAR * n // OF)


def summaries(documents: DataFrame) -> DataFrame:
    """Per document its set's size, class and least hashes; and, in other rows, the common counters of each task."""
    factors = np.random.default_rng(7).integers(1, 2**62, LEAST_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        counters = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            sizes, classes, least = [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py())
                sizes.append(len(own))
                classes.append(int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little", signed=True) if len(own) else None)
                least.append((own[:, None] * factors).min(axis=0).view(np.int64) if len(own) else None)
                np.add.at(counters, (own & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            yield [batch.column(0), sizes, classes, least, [None] * len(sizes)]
        mean = counters.mean()
        common = np.flatnonzero(counters > 1 + mean + 3 * mean**0.5)
        yield [[None] * len(common), counters[common], [None] * len(common), [None] * len(common), common]

    columns = "doc_id long, n long, class long, least array<long>, counter int"
    return map_batches(documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text_bytes()), columns, run)


def tokens(documents: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """The necessary tokens of every class, rarest first, packed by task and part of the token space.

    The number of ``parts`` is a power of two.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(common)

    def run(batches):
        for batch in batches:
            seen, found, owners, sizes = set(), [], [], []
            for text in batch.column(0):
                own = shingles(text.as_py())
                name = hashlib.blake2b(own, digest_size=8).digest()
                if len(own) and name not in seen:
                    seen.add(name)
                    count = shared.value[(own & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                    ranked = np.sort(count << np.uint64(48) | own >> np.uint64(16))[: len(own) - needed(len(own)) + 1]
                    found.append(ranked)
                    owners.append(np.full(len(ranked), int.from_bytes(name, "little", signed=True)))
                    sizes.append(np.full(len(ranked), len(own), np.int32))
            if found:
                found, owners, sizes = map(np.concatenate, (found, owners, sizes))
                part = (found & np.uint64(parts - 1)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                used, cuts = np.unique(part[order], return_index=True)
                cuts = np.append(cuts, len(part))
                split = lambda values: [values[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield [used, split(found), split(owners), split(sizes)]

    return map_batches(documents.where("doc_id IS NOT NULL").select(text_bytes()), "part int, tokens binary, owners binary, sizes binary", run)


def shared_tokens(packed: DataFrame, tasks: int) -> DataFrame:
    """(token, class, n) of the tokens that several classes need; each task holds its share in memory."""

    def run(batches):
        columns = [[], [], []]
        for batch in batches:
            for column, values in zip(columns, batch.columns[1:]):
                column += values.to_pylist()
        token, owner, size = (np.frombuffer(b"".join(c), t) for c, t in zip(columns, (np.uint64, np.int64, np.int32)))
        if len(token):
            order = np.lexsort((owner, token))
            token, owner, size = token[order], owner[order], size[order]
            new = np.concatenate(([True], (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])))
            token, owner, size = token[new], owner[new], size[new]
            same = token[1:] == token[:-1]
            several = np.concatenate((same, [False])) | np.concatenate(([False], same))
            yield [token[several].view(np.int64), owner[several], size[several]]

    return map_batches(packed.repartition(tasks, "part"), "token long, class long, n long", run)


def with_texts(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """``wanted`` with the ``text`` of its ``doc_id``; a filter of fixed size keeps most other texts out of the shuffle."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = wanted.select((bit / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    mask = np.zeros(FILTER_BITS // 32, np.int64)
    mask[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(mask)

    def pick(batches):
        for batch in batches:
            at = batch.column(1).to_numpy()
            yield batch.filter(pa.array((shared.value[at >> 5] >> (at & 31) & 1).astype(bool)))

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), bit.alias("at"), text_bytes().alias("text"))
    return wanted.join(texts.mapInArrow(pick, texts.schema).drop("at"), "doc_id")


def compared(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are similar. A class with many partners is compared in several tasks."""
    pairs = stored(pairs.distinct(), "pairs")
    salts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TASK_TEXTS).alias("salts"))
    pairs = pairs.join(salts, "a").withColumn("salt", F.pmod(F.xxhash64("b"), F.col("salts")))
    wanted = pairs.select("a", "salt", F.col("b").alias("class"), F.lit(False).alias("first")).unionByName(
        salts.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), F.col("a").alias("class"), F.lit(True).alias("first"))
    )
    rows = with_texts(wanted.join(classes.select("class", "doc_id"), "class"), documents)
    rows = rows.select("a", "salt", "first", "class", "text").repartition("a", "salt").sortWithinPartitions("a", "salt", F.desc("first"))

    def run(batches):
        current, own = None, None
        for batch in batches:
            left, right = [], []
            for a, salt, first, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                if first:
                    current, own = (a, salt), shingles(text)
                elif current == (a, salt) and similar(own, shingles(text)):
                    left.append(a)
                    right.append(b)
            yield [left, right]

    return stored(map_batches(rows, "a long, b long", run), "links")


def components(links: DataFrame) -> DataFrame:
    """(class, component) of all linked classes: the least class reachable, by hooking and pointer jumping."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("class"), F.least("a", "least").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("class", "b"), "b").groupBy(F.col("a").alias("class")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "class").select("class", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("class").alias("next"), F.col("component").alias("far"))
        moved = hooked.join(jump, "next").select("class", F.least("next", "far").alias("component"), (F.least("next", "far") != F.col("component")).alias("moved"))
        moved = stored(moved, "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def groups_of(classes: DataFrame, near: DataFrame, labels: DataFrame) -> DataFrame:
    """(class, doc_id, n, component, group, side): alike classes of similar size in groups of about ``GROUP`` members.

    Linked classes have groups apart from the others. All groups of a component are on one
    ``side``, as their members needn't be compared with each other; any other group is its own.
    """
    hubs = near.groupBy(F.col("b").alias("class")).agg(F.max_by("a", F.struct("count", "a")).alias("hub"))
    of_hub = labels.select(F.col("class").alias("hub"), F.col("component").alias("hub_component"))
    rows = classes.select("class", "doc_id", "n").join(labels, "class", "left").join(hubs, "class", "left").join(of_hub, "hub", "left")
    rows = rows.withColumn("alike", F.coalesce("component", "hub_component", "hub", "class"))
    rows = rows.withColumn("linked", F.isnotnull("component")).withColumn("band", F.floor(F.log("n") * SIZE_BANDS))
    parts = rows.groupBy("alike", "linked", "band").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    group = F.xxhash64("alike", "linked", "band", F.pmod(F.xxhash64("class"), F.col("parts")))
    return stored(rows.join(parts, ["alike", "linked", "band"]).select(
        "class", "doc_id", "n", F.coalesce("component", "class").alias("component"), group.alias("group"),
        F.coalesce("component", group).alias("side"),
    ), "groups")


def qualifying_groups(tokens_: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (group, other) that the token-group matrix can't rule out, and groups with unlinked members, paired with themselves."""
    matrix = tokens_.select("token", "class").join(groups, "class").groupBy("token", "group", "side").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    matrix = stored(matrix, "matrix")
    other = matrix.select("token", *[F.col(c).alias(f"other_{c}") for c in ("group", "side", "low", "high")])
    # Most tokens of a large component occur nowhere else; these rule out nothing.
    several = matrix.groupBy("token").agg(F.min("side").alias("first"), F.max("side").alias("last")).where("first < last")
    fits = (F.col("other_high") * OF >= F.col("low") * SIMILAR) & (F.col("high") * OF >= F.col("other_low") * SIMILAR)
    pairs = matrix.join(several.select("token"), "token", "left_semi").join(other, "token")
    pairs = pairs.where((F.col("side") < F.col("other_side")) & fits).groupBy("group", F.col("other_group").alias("other")).agg(
        F.count("*").alias("shared"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("other_low").alias("other_low"), F.max("other_high").alias("other_high"),
    )
    # Sets of n and m tokens must share (n + m) * 3/7 of them. Beyond the shared necessary tokens, these can be at most
    # three quarters of the larger set. The difference is least at the ends of the groups' sizes.
    least = lambda n, m: (F.col(n) + F.col(m)) * (SIMILAR / (SIMILAR + OF)) - F.greatest(n, m) * (SIMILAR / OF)
    bound = F.least(*(least(n, m) for n in ("low", "high") for m in ("other_low", "other_high")))
    apart = groups.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return pairs.where(F.col("shared") + 1e-6 >= bound).select("group", "other").unionByName(apart.select("group", F.col("group").alias("other")))


def opened(pairs: DataFrame, groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) between the members of each pair of groups; members that are connected already aren't compared."""
    sides = F.array_distinct(F.array("group", "other"))
    wanted = pairs.select(F.col("group").alias("left"), F.col("other").alias("right"), F.explode(sides).alias("group"))
    rows = with_texts(wanted.join(groups, "group"), documents).select("left", "right", "group", "class", "component", "text")
    rows = rows.repartition("left", "right").sortWithinPartitions("left", "right")

    def compare(left, right, members):
        found, root = [], {}

        def component(c):
            while c in root:
                c = root[c]
            return c

        sides = [[m for m in members if m[0] == side] for side in (left, right)]
        for k, (_, a, own, first) in enumerate(sides[0]):
            for _, b, others, second in sides[1][k + 1 if left == right else 0 :]:
                x, y = component(own), component(others)
                small, large = sorted((len(first), len(second)))
                if x != y and OF * small >= SIMILAR * large and similar(first, second):
                    root[x] = y
                    found.append((a, b))
        return found

    def run(batches):
        current, members = None, []
        for batch in batches:
            links = []
            for left, right, group, name, component, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (left, right) != current:
                    links += compare(*current, members) if members else []
                    current, members = (left, right), []
                members.append((group, name, component, shingles(text)))
            yield list(zip(*links)) or [[], []]
        if members:
            yield list(zip(*compare(*current, members))) or [[], []]

    return stored(map_batches(rows, "a long, b long", run), "links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable over links."""
    found = stored(summaries(documents), "summaries")
    sets = found.where("counter IS NULL")
    classes = stored(sets.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("least").alias("least")
    ), "classes")
    rows = found.where("counter IS NOT NULL").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.uint16)
    common[rows["counter"].to_numpy()] = np.minimum(rows["n"].to_numpy(), 65535)

    keys = classes.select("class", "n", F.posexplode("least").alias("place", "key"))
    # Of those that share a key, the class that shares its keys with most others is the likely origin of the copies.
    sharing = keys.groupBy("place", "key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    keys = stored(keys.join(sharing, ["place", "key"]), "keys")
    ranks = keys.groupBy("class").agg(F.sum("sharing").alias("rank"))
    heads = keys.join(ranks, "class").groupBy("place", "key").agg(F.max_by("class", F.struct("rank", "class")).alias("a"))
    near = keys.join(heads, ["place", "key"]).where("class <> a").groupBy("a", F.col("class").alias("b")).count()
    near = stored(near.where(F.col("count") >= SHARED_HASHES), "near")
    links = compared(near.select("a", "b"), classes, documents)
    labels = components(links)

    total = classes.agg(F.sum(F.col("n") - F.ceil(F.col("n") * SIMILAR / OF) + 1)).first()[0] or 0
    # Tasks grow in number with the tokens, not in size; several parts for each even them out.
    tasks = total // TASK_TOKENS + 1
    parts = max(256, 1 << (8 * tasks - 1).bit_length())
    shared = stored(shared_tokens(tokens(documents, common, parts), tasks), "tokens")
    groups = groups_of(classes, near, labels)
    links = links.unionByName(opened(qualifying_groups(shared, groups), groups, documents))
    # Rows that repeat an id tie their classes together.
    tied = sets.where("class IS NOT NULL").groupBy("doc_id").agg(F.min("class").alias("a"), F.collect_set("class").alias("all")).where(F.size("all") > 1)
    labels = components(links.unionByName(tied.select("a", F.explode("all").alias("b"))))

    named = classes.select("class", "doc_id").join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("class", "component_id")
    return sets.join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least ``doc_id``.

    Groups are made of rows, so copies go also where they repeat an id or have none; a
    row with an id is preferred. Documents without words are no copies of each other.
    """
    names = documents.columns
    plain = documents.select(F.monotonically_increasing_id().alias("row key"), *[F.col(f"`{c}`").alias(f"document {c}") for c in names])
    # Stored, as the keys would differ from pass to pass otherwise.
    rows = stored(plain, "keyed-documents", "zstd")
    found = near_duplicates(rows.select(F.col("row key").alias("doc_id"), F.col("document text").alias("text")))
    found = stored(found.select(F.col("doc_id").alias("row key"), "component_id"), "components")
    # Groups of one row, most of them, need no choice.
    several = found.groupBy("component_id").count().where("count > 1").select("component_id")
    grouped = found.join(several, "component_id", "left_semi").join(rows.select("row key", "document doc_id"), "row key")
    order = F.struct(F.isnull("document doc_id"), "document doc_id", "row key")
    first = grouped.groupBy("component_id").agg(F.min_by("row key", order).alias("first"))
    copies = grouped.join(first, "component_id").where(F.col("row key") != F.col("first")).select("row key")
    return rows.join(copies, "row key", "left_anti").select(*[F.col(f"document {c}").alias(c) for c in names])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(documents_of(spark, folder))
