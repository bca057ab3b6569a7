"""The queries and the pipeline over small landed tables made up for the tests, digests included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pathoflow.llm import queries
from test_text_operators import brute_line_dedup, made_up_words, odd_texts

RNG = random.Random(20)
VOCABULARY = ["".join(RNG.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(4000)]
ITEMS = [" ".join(RNG.sample(VOCABULARY, 30)) for _ in range(5)]
CLEAN = ["\n".join(" ".join(RNG.choices(VOCABULARY, k=12)) for _ in range(10)) for _ in range(130)]
TEXTS = dict(enumerate(odd_texts() + CLEAN + [f"{CLEAN[0]} {ITEMS[0]} {CLEAN[1]}"]))
LEAK = len(TEXTS) - 1


def digest(text: bytes | str) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_doc(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in TEXTS.items()]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", [*enumerate(ITEMS), (9, None)], "item_id long, text string"),
            ("labels", [(i, 1, 0) for i in range(30, 130)], "doc_id long, quality int, toxic int"),
            ("pages", [(1, "u", "<p>One &amp; two</p>"), (2, None, None)], "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_encoding_digests(spark, folder):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, r in by_doc(queries.document_encoding(spark, folder)).items():
        ids = model.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert tuple(r) == (i, len(ids), digest(np.array(ids, "<u4").tobytes()),
                            digest(model.decode(ids, skip_special_tokens=False)))


def test_fingerprints_and_groups(spark, folder):
    import xxhash
    prints = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(len(words) - 2, min(len(words), 1)))]
        votes = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        prints[i] = sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i], changed = group[j], True
    got = by_doc(queries.near_duplicate_documents(spark, folder))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_remaining_lines(spark, folder):
    kept = brute_line_dedup(TEXTS)
    for i, r in by_doc(queries.documents_without_shared_lines(spark, folder)).items():
        assert (r.n_lines, r.kept_sha256) == ((TEXTS[i] or "").count("\n") + 1, digest(kept[i]))


def test_packed_pieces(spark, folder):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = set()
    for i, text in TEXTS.items():
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, s, min(2048, len(ids) - s), zlib.crc32(ids[s:s + 2048].tobytes()), len(ids))
                 for s in range(0, len(ids), 2048)}
    assert {tuple(r)[:5] for r in queries.packed_sequences(spark, folder).collect()} == want


def test_scores_hold_out_a_fifth(spark, folder):
    def tokens(i):
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower(TEXTS[i])), "\n"]

    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    seen = Counter(w for i in TEXTS if not held[i] for w in tokens(i))
    for i, r in by_doc(queries.document_scores(spark, folder)).items():
        base = sum(np.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in tokens(i))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(tokens(i)), sum(w in seen for w in tokens(i)), seen.total())
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score)


def test_remaining_queries(spark, folder):
    assert {tuple(r) for r in queries.page_texts(spark, folder).collect()} == {(1, "u", "One & two", 9), (2, None, "", 0)}
    assert {tuple(r)[:2] for r in queries.documents_with_benchmark_items(spark, folder).collect()} == {(LEAK, 0)}
    assert sum(r.kept for i, r in by_doc(queries.documents_like_trusted_text(spark, folder)).items() if i > 22) >= 120
    drawn = by_doc(queries.documents_drawn_like_benchmark(spark, folder))
    assert drawn[LEAK]["rank"] is not None
    packed = queries.packed_training_rows(spark, folder).collect()
    assert {d for r in packed for d in r.doc_ids} == {i for i, t in TEXTS.items() if t}


def test_pipeline_keeps_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    got = {r.doc_id for r in rows}
    clean = set(range(len(odd_texts()), LEAK))
    assert clean <= got and LEAK not in got and len(rows) == len(got)
    assert not got & {i for i, t in TEXTS.items() if len((t or "").split()) < 50}


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES])
def test_stages_on_odd_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.lit("clash") for name in ("row", "kept", "first", "ids", "key")})
    assert stage(spark, docs.limit(0), folder).count() == 0
    rows = docs.where("doc_id in (0, 1, 25, 26)").unionByName(docs.where("doc_id < 15").limit(3))
    nulls = rows.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes))
    got = stage(spark, rows.unionByName(nulls), folder)
    assert got.count() >= 4
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert got.columns == corpus_pipeline.COLUMNS
