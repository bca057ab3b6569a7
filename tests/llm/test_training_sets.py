"""Packing, resampling and hard negatives against brute-force versions; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pathoflow.llm import byte_bpe, group_packing, hard_negatives, importance, packing, residue_products
from pathoflow.llm.radix_sort import radix_rank

DOCS = "doc_id long, text string, rank string, weight string"
TEXTS = [None, "", " \n\t", "One", "a b", "<|endoftext|> x ÀÉ<|endoftext|>", "The Same Words " * 30, "the same words " * 30,
         "ÄB cd-ef 12_3\x00\x7f~é " * 50, "word " * 20, "word " * 19, "x" * 5000, " \n " * 3000, "tie of words " * 10]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 900)))
                     for _ in range(150)]
    rows = [(i - 5, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[6:8] * 5 + [(None, "no id " * 30, None, None)] * 2, DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_long_texts_have_the_ids_of_the_whole(tokenizer, monkeypatch):
    special = {"<|endoftext|>": 50256}
    encode = byte_bpe.encoder(byte_bpe.read_ranks("byte_bpe_50k.tiktoken"), special)
    for text in (" " * 5_000_000 + "a", "a" + "\n" * 1_200_000):
        assert len(encode(text)) > 100_000
    monkeypatch.setattr(byte_bpe, "SLICE", 4)
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE", re.compile(r"\s{4,}"))
    rng = random.Random(5)
    for text in ["".join(rng.choice("ab'st  \n\t1!é ") for _ in range(rng.randint(0, 60))) for _ in range(2000)]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_row_packing_survives_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 5_000_000)], "doc_id long, text string")
    assert packing.pack_texts(docs, "byte_bpe_50k.tiktoken", 2048).count() == math.ceil(5_000_000 / 2048)


def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(6)
    for _ in range(50):
        capacity = rng.randint(1, 40)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        used: list[int] = []
        want = {}
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            row = next((r for r, u in enumerate(used) if u + sizes[i] <= capacity), len(used))
            used += [0] if row == len(used) else []
            want[i] = row, used[row]
            used[row] += sizes[i]
        assert group_packing.first_fit_decreasing(sizes, capacity) == [want[i] for i in range(len(sizes))]


@pytest.mark.parametrize("groups", [1, 7])
def test_packed_pieces_make_up_every_document(spark, docs, tokenizer, groups):
    pieces = group_packing.cut_texts(docs, byte_bpe.read_ranks("byte_bpe_50k.tiktoken"), 1,
                                     {"<|endoftext|>": 50256}, row_tokens=256)
    rows = group_packing.pack(pieces, groups, row_tokens=256).collect()
    want = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want.update((r.doc_id, s, len(ids), np.array(ids[s:s + 256], "<u4").tobytes()) for s in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.start, r.doc_tokens, bytes(r.ids)) for r in rows) == want
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.length == len(r.ids) // 4 and r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert sum(256 - n for n in sequences.values()) < 256 * groups + 0.02 * sum(sequences.values())


def test_no_texts_give_no_pieces(spark):
    none = spark.createDataFrame([], DOCS)
    pieces = group_packing.cut_texts(none, byte_bpe.read_ranks("byte_bpe_50k.tiktoken"), 1)
    assert group_packing.pack(pieces, group_packing.groups_for(none)).count() == 0


def test_radix_ranks_follow_the_composite_key(spark):
    rng = random.Random(7)
    keys = [(rng.choice([0, 3, 1 << 20, 1 << 40]), rng.choice([-1, 5, 1 << 33, rng.getrandbits(62)])) for _ in range(400)]
    rows = spark.createDataFrame(keys, "high long, low long").repartition(5)
    got = sorted((r["rank"], r.high, r.low % 2 ** 64) for r in radix_rank(rows, ["high", "low"]).collect())
    assert [r[1:] for r in got] == sorted((h, l % 2 ** 64) for h, l in keys)
    assert [r[0] for r in got] == list(range(1, 401))
    assert [r["rank"] for r in radix_rank(spark.createDataFrame([(1, 1)], "high long, low long"), ["high", "low"]).collect()] == [1]


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_a_plain_computation(spark, docs):
    target = spark.createDataFrame([("the same words again",), (None,), ("ab cd",)], "text string")
    source, aim = Counter(), Counter()
    texts = [(r.doc_id, *buckets(r.text)) for r in docs.collect()]
    for _, _, found in texts:
        source.update(found)
    for r in target.collect():
        aim.update(buckets(r.text)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (aim.total() + 10_000))))
            for b in range(10_000)]
    rows = []
    for doc_id, words, found in texts:
        h = int(hashlib.sha256(f"9:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((len(words) >= 20, -score, doc_id is None, doc_id, len(found), weight))
    rows.sort(key=lambda r: (not r[0], *r[1:3], r[3] or 0))
    drawn = 30 * sum(r[0] for r in rows) // 100
    want = [(r[3], r[4], r[5], -r[1], i + 1 if i < drawn else None) for i, r in enumerate(rows)]
    got = importance.resample(docs, target, percent=30, seed=9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert importance.resample(spark.createDataFrame([], DOCS), target, 5, 1).count() == 0


def test_residue_products_are_exact():
    rng = np.random.default_rng(8)
    for size, top in ((3, 1), (64, 200), (700, 90_000), (0, 1)):
        a, b = (rng.integers(-top, top + 1, (n, size)) for n in (7, 9))
        assert (residue_products.multiply(a, b) == a @ b.T).all()
    with pytest.raises(OverflowError):
        residue_products.multiply(np.full((1, 1), 1 << 30), np.full((1, 1), 1 << 30))


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 16)
    monkeypatch.setattr(hard_negatives, "QUERIES_AT_ONCE", 8)
    monkeypatch.setattr(hard_negatives, "REMEMBERED", 2)
    rng = random.Random(10)
    rows = [(i, rng.choice([0, 0, 1, 2]), [rng.choice([-0.5, 0.0, 0.3, 0.31]) for _ in range(6)]) for i in range(300)]
    odd = [(400, None, [0.1] * 6), (401, 1, None), (402, 1, [0.1, None]), (403, 1, [float("nan")] * 6),
           (404, 0, [float("inf")] * 6), (None, 1, [0.1] * 6)]
    table = spark.createDataFrame(rows + rows[:40] + odd, "vec_id long, label int, embedding array<float>").repartition(6)
    vectors = hard_negatives.integer_vectors(table)
    got = hard_negatives.mine(vectors, vectors.where("vec_id % 10 = 0"), positives=4, negatives=3)

    units = [[math.floor(256 * np.float32(x).item()) for x in v] for _, _, v in rows]
    want = []
    for a in range(0, 300, 10):
        score = [sum(x * y for x, y in zip(units[a], u)) for u in units]
        order = sorted(range(300), key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1] and i != a][:4]:
            near = [i for i in order if rows[i][1] != rows[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine(vectors.limit(0), vectors.limit(0)).count() == 0
