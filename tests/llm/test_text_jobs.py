"""The text jobs against plain Python on small made-up documents, with odd rows among them."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketflow.llm import (
    decontamination, graded_quality, license_scan, line_quality, mixing_score, near_duplicates, personal_data, pieces,
    repeated_passages, token_files,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
rng = random.Random(11)
VOCABULARY = ["the", "of", "and", "Über", "naïve", *("".join(rng.choices("abcdeghilnorst", k=rng.randint(2, 9))) for _ in range(400))]


def prose(n: int) -> str:
    words = [rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", "."]) for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.05 else " ") for w in words)


LONG = prose(3000)
SHARED = prose(120)
TEXTS = [
    None, "", " \n\t ", "one", "ONE", "a b c d", LONG, LONG, LONG.replace("the", "a", 3), SHARED, SHARED + prose(10),
    prose(50) + SHARED + prose(80), "x" * 1500, "日本語 🙂 \x00 ▁ end", *(prose(n) for n in (5, 30, 60, 400)),
    # Made-up addresses and numbers.
    "mail a.b@c.example.org or 10.0.0.300, 10.0.0.30; +1 (663) 555-6869, later 663 555 6869; 4111 1111 1111 1111",
    "Released under the MIT License.\nmit license", "This is gnu-general public\nlicense text",
]
ITEMS = [("7", " ".join(LONG.split()[100:125])), ("12", "one"), ("3", None), ("9", " ".join(SHARED.split()[:10]))]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def documents(spark):
    # Columns named like those that the jobs add.
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_line_quality(documents, nothing):
    def expected(text):
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        return (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed
        )

    found = by_id(line_quality.clean_lines(documents), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert line_quality.clean_lines(nothing).count() == 0


def test_lines_that_break_a_rule_go(spark):
    text = "A sentence of prose that stays here as it is.\nHome | News | About | Help\nWe use cookies to serve you.\nAnother good line of eight words ends here."
    row = line_quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == "\n".join(text.split("\n")[::3])


@pytest.mark.parametrize("letters, mark", [("कखगघच", "।"), ("ابتثج", "۔"), ("กขคงจ", ""), ("αβγδε", ".")])
def test_long_lines_of_other_scripts_stay(spark, letters, mark):
    line = " ".join("".join(rng.choices(letters, k=6)) + (mark if k % 9 == 8 else "") for k in range(150))
    row = line_quality.clean_lines(spark.createDataFrame([(1, line)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == line


def test_token_files(documents, nothing, scratch, spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for name, docs, texts in (("some", documents, TEXTS), ("none", nothing, [])):
        path = os.path.join(scratch, name)
        token_files.write_tokens(token_files.token_ids(docs, file), path)
        found = {r.doc_id: list(np.frombuffer(r.ids, "<u4")) for r in token_files.read_tokens(spark, path).collect()}
        assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_places_in_token_files_of_many_ranges(documents, scratch, spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "RANGE_ROWS", 4)
    documents.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = {}, 0
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(token_files.token_file_job(spark, scratch), "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("symbols, longest", [(1, 4), (2, 4), (50, 6), (3000, 12)])
def test_code_is_complete_and_limited(symbols, longest):
    numbers = np.random.default_rng(symbols)
    lengths = token_files.code_lengths(numbers.zipf(1.3, symbols) % 10**9 + 1, longest)
    assert lengths.max() <= longest and (symbols == 1 or (0.5 ** lengths.astype(float)).sum() == 1)
    code = token_files.Code(lengths)
    blocks = [numbers.integers(0, symbols, n).astype(np.uint32) for n in (0, 1, 63, 64, 65, 1000, 0)]
    bits, steps = zip(*code.encode(blocks))
    for block, decoded in zip(blocks, code.decode([len(b) for b in blocks], bits, steps)):
        assert (block == decoded).all()


def test_memory_for_a_text_of_numbers():
    # Made-up numbers, each twice, so that all are linked.
    text = " and ".join(2 * [str(10**9 + 7919 * k) for k in range(20_000)])
    field = personal_data.SkipChain(np.zeros((1 << 12, 5)), np.eye(5), np.eye(5))
    tracemalloc.start()
    nodes = personal_data.nodes_of(text, personal_data.pattern_spans(text))
    field.beliefs(nodes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(nodes) == 40_000 and peak < 1_200 * len(nodes)


def test_license_scan(documents, nothing):
    def expected(text):
        words, places = PLAIN.findall(lower(text)), []
        for phrase in license_scan.PHRASES:
            parts = phrase.split()
            places += [k for k in range(len(words)) if words[k : k + len(parts)] == parts]
        return len(words), len(places), min(places, default=None), max(places, default=None)

    found = by_id(license_scan.find_phrases(documents), "n_words", "n_base", "first_word", "last_word")
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert license_scan.find_phrases(nothing).count() == license_scan.find_notices(nothing).count() == 0


def test_license_notice_over_several_lines(spark):
    label, notice = license_scan.TEMPLATES[-2]
    words = notice.upper().split()
    texts = ["Intro.\n\n" + " ".join(words[:9]) + ",\n" + " ".join(words[9:-2]) + "\n\nEnd", " ".join(words[: len(words) // 2])]
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.notice_labels) for r in found] == [(0, [label])]


def test_license_notice_in_long_blocks(spark):
    label, notice = license_scan.TEMPLATES[-2]
    code = "\n".join(f"value{k} = compute(value{k - 1})" for k in range(400))
    words = notice.split()
    spread = " ".join(f"{w} " + "other " * 40 for w in words)
    texts = [f"{prose(900)} {notice} {prose(900)}".replace("\n", " "), f"# {' '.join(words[:9])}\n# {' '.join(words[9:])}\n{code}", spread]
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.notice_labels, r.containment) for r in found) == [(0, [label], 1.0), (1, [label], 1.0)]


def test_license_labels_equal_a_plain_search(spark):
    def expected(text):
        found = set()
        blocks = [*text.split("\n"), *(p for p in re.split(r"\n[ \t\r]*\n", text) if "\n" in p)]
        for label, notice in license_scan.TEMPLATES:
            wanted, size = set(notice.split()), license_scan.WINDOW * len(notice.split())
            for words in map(PLAIN.findall, map(lower, blocks)):
                windows = (words[k : k + size] for k in range(0, len(words), size // 2))
                if any(len(wanted & set(w)) >= license_scan.THRESHOLD * len(wanted) - 1e-9 for w in windows):
                    found.add(label)
        return sorted(found)

    # Notices whose words stand between fillers, short and long ones at the same places.
    texts = []
    for _, notice in license_scan.TEMPLATES:
        for gap in (0, 3, 7, 12, 30):
            for filler in ("q", "q" * 30):
                words = [w for word in notice.split() for w in [word, *[filler] * gap]]
                texts += [" ".join(words), "\n".join(words), " ".join(words[: len(words) * 7 // 10])]
    # Two rows share an id and others have none.
    rows = [(7 if k < 2 else None if k % 2 else k, text) for k, text in enumerate([texts[0], "plain", *texts, *TEXTS[:8]])]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.digest): sorted(r.notice_labels) for r in found.collect()}
    named = {(i, hashlib.md5((t or "").encode()).hexdigest()): expected(t or "") for i, t in rows}
    assert found == {name: labels for name, labels in named.items() if labels}
    scanned = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    labels = lambda text: ",".join(sorted({*expected(text or ""), *(v for k, v in license_scan.PHRASES.items() if f" {k} " in f" {' '.join(PLAIN.findall(lower(text)))} ")}))
    assert sorted(((r.doc_id, r.labels) for r in scanned), key=key) == sorted(((i, labels(t)) for i, t in rows), key=key)


def test_personal_data(documents, nothing):
    def expected(text):
        text, spans = text or "", []
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
            spans.append((m.start(), 0, m.end()))
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if max(map(int, m[0].split("."))) <= 255:
                spans.append((m.start(), 1, m.end()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            if 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0:
                spans.append((m.start(), 2, m.end()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
        return [(start, end, kind) for start, kind, end in sorted(spans)]

    for _ in range(20_000):
        text = "".join(rng.choice("a@.1+ -4(9%") for _ in range(rng.randint(1, 40)))
        assert personal_data.pattern_spans(text) == expected(text), text
    found = by_id(personal_data.find_personal_data(documents, personal_data.train(documents)), "pattern_spans", "clean_text")
    assert {i: [(s.start, s.end, personal_data.KINDS.index(s.kind)) for s in v[0]] for i, v in found.items()} == {
        i: expected(t) for i, t in enumerate(TEXTS)
    }
    assert found[6][1] == LONG
    assert personal_data.find_personal_data(nothing, personal_data.train(nothing)).count() == 0


def test_similar_numbers_share_a_label():
    weights = np.zeros((1 << 12, 5))
    field = personal_data.SkipChain(weights, np.zeros((5, 5)), 4 * np.eye(5))
    text = "+1 (663) 555-6869, later 663 555 6869, in 2019"  # a made-up number
    nodes = personal_data.nodes_of(text, personal_data.pattern_spans(text))
    assert [personal_data.LABELS[k] for k in field.beliefs(nodes)[:2].argmax(axis=1)] == ["phone", "phone"]


def test_all_repeats_of_a_number_share_its_label():
    weights = np.zeros((1 << 12, 5))
    weights[:, personal_data.NONE] = 0.5
    field = personal_data.SkipChain(weights, np.zeros((5, 5)), 8 * np.eye(5))
    text = "call +1 (663) 555-6869" + ", or 663 555 6869" * 60  # a made-up number
    nodes = personal_data.nodes_of(text, personal_data.pattern_spans(text))
    beliefs = field.beliefs(nodes)
    assert len(nodes) == 61 and (beliefs[:, personal_data.KINDS.index("phone")] > personal_data.CERTAIN).all()


def test_training_reads_documents_to_their_end(spark):
    text = "in 2019 " * 1500 + "+1 (663) 555-6869 " * 50  # a made-up number
    field = personal_data.train(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    node = personal_data.nodes_of("+1 (663) 555-6869", [])[0]
    assert field.weights[node.features].sum(axis=0).argmax() == personal_data.KINDS.index("phone")


def test_graded_quality_on_held_out_rows(spark, nothing):
    def text(grade):
        words = prose(80).split()
        return " ".join([w + "!!" for w in words] if grade == 1 else words + ["nasty", "vile"] * (grade == 0))

    grades = [i % 3 for i in range(600)]
    docs = spark.createDataFrame([(i, text(g)) for i, g in enumerate(grades)] + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g != 1), int(g == 0)) for i, g in enumerate(grades[:400])] + [(401, None, 1)], "doc_id long, quality int, toxic int")
    found = by_id(graded_quality.grade_documents(docs, graded_quality.train(docs, labels)), "kept")
    right = [found[i][0] == (grades[i] == 2) for i in range(402, 600)]
    assert np.mean(right) > 0.9 and len(found) == 601
    assert graded_quality.train(nothing, labels) is None
    assert set(by_id(graded_quality.grade_documents(docs, None), "kept").values()) == {(True,)}


@pytest.mark.parametrize("task_tokens", [near_duplicates.TASK_TOKENS, 50])
def test_near_duplicates(documents, nothing, monkeypatch, task_tokens):
    monkeypatch.setattr(near_duplicates, "TASK_TOKENS", task_tokens)
    sets = {}
    for i, text in enumerate(TEXTS):
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert by_id(near_duplicates.near_duplicates(documents), "n_shingles", "component_id") == {
        i: (len(s), component[i]) for i, s in sets.items()
    }
    assert {r.doc_id for r in near_duplicates.one_of_each(documents).collect()} == {i for i, c in component.items() if i == c}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_one_of_each_with_repeated_and_missing_ids(spark):
    first, second, third = (prose(100) for _ in range(3))
    # Exact and near copies under one id, under none, and two different texts that share an id.
    rows = [(1, first), (1, first), (None, first + " end"), (None, second), (None, second + " end"), (7, third), (7, "other words"), (None, None), (None, None)]
    left = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in left) == sorted(
        [(1, first), (0, second), (7, third), (7, "other words"), (0, ""), (0, "")]
    )


def test_mixing_score(documents, nothing):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))}
    words = {i: [*SPACED.findall(lower(t)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    total = sum(counts.values())

    def scored(docs):
        learnt = docs.where(~mixing_score.held_out(docs["doc_id"])).select(mixing_score.text_bytes())
        known, stretches = mixing_score.corpus_counts(learnt)
        return mixing_score.score_texts(docs, known, mixing_score.train(stretches))

    found = by_id(scored(documents), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, own in words.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[i][:4] == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i][4] == pytest.approx(base, rel=1e-9) and found[i][5] < 0
    assert -found[6][5] / np.log10(2) < 4 * len(LONG.encode())
    assert scored(nothing).count() == 0


def test_mixing_model_grows_and_adds_up(documents, monkeypatch):
    _, counted = mixing_score.corpus_counts(documents.select(mixing_score.text_bytes()))
    nothing_known = counted.where("false")
    models = [mixing_score.train(counted), mixing_score.train(nothing_known)]
    monkeypatch.setattr(mixing_score, "PART_SLOTS", mixing_score.SLOTS_PER_STRETCH * counted.count() // 4)
    models.append(mixing_score.train(counted))
    assert [m.parts for m in models] == [1, 1, 5]
    text = LONG.encode()[:600]
    for model in models:
        predictors = [model.predictor(part) for part in range(model.parts)]
        # The chances of all bytes after a context add up to one.
        for context in (b"\0\0\0\0", b"the ", b"\xffqq\0"):
            keys = np.uint64(int.from_bytes(context + b"\0", "big")) + np.arange(256, dtype=np.uint64)
            own = predictors[int(mixing_score.part_of(keys, model.parts)[0])]
            assert (2.0 ** -own.bits(keys)).sum() == pytest.approx(1)
        keys = mixing_score.stretches(text)
        at = mixing_score.part_of(keys, model.parts)
        expected = -sum(predictors[int(p)].bits(keys[k : k + 1])[0] for k, p in enumerate(at)) * np.log10(2)
        row = documents.limit(1).select("doc_id", mixing_score.F.lit(text.decode()).alias("text"))
        words = counted.selectExpr("stretch AS word", "n").where("false")
        assert mixing_score.score_texts(row, words, model).first().score == pytest.approx(expected)


@pytest.mark.parametrize("task_spans", [repeated_passages.TASK_SPANS, 1])
def test_repeated_passages(documents, nothing, monkeypatch, task_spans):
    monkeypatch.setattr(repeated_passages, "TASK_SPANS", task_spans)
    texts = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    times = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    expected = {}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, int)
        for k in range(len(text) - 399):
            if times[text[k : k + 400]] > 1:
                gone[k : k + 400] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[i] = (len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).digest())
    found = by_id(repeated_passages.without_repeats(documents), "n_bytes", "n_removed", "n_spans", "kept")
    assert {i: (*v[:3], hashlib.sha256(v[3]).digest()) for i, v in found.items()} == expected
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_passages_repeated_in_a_later_batch(documents, spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 20)
    columns = ("n_bytes", "n_removed", "n_spans", "kept")
    at_once = by_id(repeated_passages.without_repeats(documents), *columns)
    repeated_passages.PassageIndex(spark, scratch).add(documents.where("doc_id % 3 > 0"))
    before = by_id(repeated_passages.PassageIndex(spark, scratch).without_repeats(), *columns)
    # The stored index is opened again, as a later run would do.
    for later in ("doc_id < 0", "doc_id % 3 = 0"):
        repeated_passages.PassageIndex(spark, scratch).add(documents.where(later))
    after = by_id(repeated_passages.PassageIndex(spark, scratch).without_repeats(), *columns)
    assert after == at_once
    # Passages of the first batch go because of the later ones.
    assert any(after[i][1] > before[i][1] for i in before)


def test_repeated_passages_of_repeated_and_missing_ids(spark):
    passage, other = "".join(rng.choices("abcdefgh ", k=500)), "".join(rng.choices("ijklmnop ", k=900))
    rows = [(1, passage + "1"), (1, other), (None, "2" + passage), (None, "short")]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, bytes(r.kept).decode()) for r in found) == sorted(
        [(1, 501, 500, "1"), (1, 900, 0, other), (0, 501, 500, "2"), (0, 5, 0, "short")]
    )


def test_decontamination(documents, nothing, spark, monkeypatch):
    owners = defaultdict(set)
    for item, text in ITEMS:
        words = PLAIN.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            owners[tuple(words[k : k + size])].add(item)
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, items = PLAIN.findall(lower(text)), set(), set()
        for size in {len(w) for w in owners}:
            for k in range(len(words) - size + 1):
                if found := owners.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        expected[i] = (len(words), sorted(hit), sorted(items))
    items = spark.createDataFrame([*ITEMS, ITEMS[0], (None, "one")], "item_id string, text string")

    def found():
        return {i: (n, sorted(w), sorted(k)) for i, (n, w, k) in by_id(decontamination.find_items(documents, items), "n_words", "hit_words", "item_ids").items()}

    assert found() == expected
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    assert found() == expected
    assert decontamination.find_items(documents, items.limit(0)).where("size(item_ids) > 0").count() == 0
    assert decontamination.find_items(nothing, items).count() == 0


def test_decontamination_of_repeated_and_missing_ids(spark, monkeypatch):
    passages = [prose(30) for _ in range(3)]
    items = spark.createDataFrame([("1", passages[0]), ("2", passages[1]), (None, passages[2])], "item_id string, text string")
    texts = [(None, "clean"), (None, "also clean"), (None, passages[0]), (5, "clean too"), (5, passages[1]), (6, passages[2])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.find_items(docs, items, keep=("doc_id", "text")).collect()
        assert sorted((r.text, r.item_ids, len(r.hit_words) > 0) for r in found) == sorted(
            (text, owners, text in passages) for (_, text), owners in zip(texts, ([], [], ["1"], [], ["2"], []))
        )
        assert {r.text for r in decontamination.without_items(docs, items).collect()} == {"clean", "also clean", "clean too"}


def test_pieces_equal_the_library(documents, nothing):
    from sentencepiece import SentencePieceProcessor

    file = pieces.tokenizer_file("piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=file), pieces.PieceCodec(file)
    odd = ["  a   b ", "\n\na \n b", "<s> </s> <0x0A>", "▁▁a ▁b", "\0a b", "a" * 300, "12 3.5\t\r\n", "　全角　é́"]
    for text in [*odd, *(t or "" for t in TEXTS)]:
        ids = [i for s in own.cut(text) for i in own.merge(pieces.as_stretch(s))]
        assert ids == library.encode(text)
        assert own.decode(np.array(ids, np.int64)) == library.decode(ids)
    found = by_id(pieces.encode_documents(documents, file), "n_tokens", "ids", "decoded", "n_corrected")
    for i, text in enumerate(TEXTS):
        ids = [1, *library.encode(text or ""), 2]
        assert found[i] == (len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids), 0)
    assert pieces.encode_documents(nothing, file).count() == 0


def test_ids_are_the_agendas():
    codec = pieces.PieceCodec(pieces.tokenizer_file("piece_bpe_32k.model"))
    library = codec.library
    right = pieces.packed([1, *library.encode("some text"), 2])

    class Differing:
        def encode(self, texts, **options):
            found = library.encode(texts, **options)
            return found + [5] if isinstance(texts, str) else [ids + [5] for ids in found]

    assert codec.encode(["some text"]) == ([right], 0)
    codec.known.clear()
    codec.known.values.clear()
    codec.library = Differing()
    made, differing = codec.encode(["some text"])
    assert made == [right] and differing == 3
