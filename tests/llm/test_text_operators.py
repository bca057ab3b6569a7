"""Text corpus operators against brute-force versions on small tables built here.

All texts are made up for the tests.  ``odd_docs`` holds nulls, blanks, ties,
copies, a very long text and a column whose name clashes with a result's.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pathoflow.llm import (bpe, chat, class_lm, decontamination, html_text, line_dedup, ngram_quality,
                           outliers, packing, simhash)
from pathoflow.llm.components import connected_components
from pathoflow.llm.cuckoo import CuckooFilter, as_pairs, build

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_words(rng: random.Random, n: int, size: int = 400) -> str:
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("a", "é", "io", "u", "ß") for c in ("r", "st", "n", "l,", ".")]
    words += [w + "x" for w in words]
    return " ".join(words[min(int(rng.expovariate(0.02)), size - 1) % len(words)] for _ in range(n))


def odd_texts() -> list:
    rng = random.Random(1)
    plain = [made_up_words(rng, 80) for _ in range(12)]
    return [*plain, plain[0], plain[0].translate({c: c - 32 for c in range(97, 123)}), plain[1] + " more", None, "", "  \n\t ", "one", "a b",
            "<|endoftext|> x<|startoftext|>Y \x00 \u00a0 e\u0301", "\n".join(["the same long line"] * 3),
            "the SAME long line \nown", made_up_words(rng, 30_000), "### $$$ %%% " * 40]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", "s" if i % 3 else None, "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "a line without id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer_and_decodes(odd_docs, no_docs):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    spec = bpe.read_tokenizer("word_bpe_49k.json")
    got = {r.doc_id: r for r in bpe.encode_and_decode(odd_docs, spec).collect()}
    for i, text in enumerate(odd_texts()):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == model.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(no_docs, spec), spec).count() == 0


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(2)
    for _ in range(50):
        capacity = rng.randint(1, 40)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 60))]
        want: list[list[int]] = []
        room: list[int] = []
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            fits = [r for r in range(len(room)) if room[r] >= sizes[i]]
            if fits:
                least = min(room[r] for r in fits)
                row = next(r for r in fits if room[r] == least)
            else:
                row = len(room)
                room.append(capacity)
                want.append([])
            room[row] -= sizes[i]
            want[row].append(i)
        got = packing.best_fit_decreasing(sizes, capacity)
        assert sorted(i for row in got for i in row) == list(range(len(sizes)))
        assert sorted(capacity - sum(sizes[i] for i in row) for row in got) == sorted(room)


def test_packed_rows_hold_every_token_once(odd_docs, no_docs):
    ids = packing.byte_level_ids(odd_docs.where("doc_id is not null"), "byte_bpe_50k.tiktoken")
    want = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in ids.collect() if r.ids}
    got: dict = {}
    for r in packing.pack(ids, 64, pad_id=-1).collect():
        assert len(r.input_ids) == len(r.position_ids) == 64 and r.cu_seqlens[0] == 0
        for doc, start, at, to in zip(r.doc_ids, r.piece_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            got.setdefault(doc, {})[start] = r.input_ids[at:to]
            assert r.position_ids[at:to] == list(range(to - at))
        assert set(r.input_ids[r.cu_seqlens[-1]:]) <= {-1}
    assert {d: [x for s in sorted(p) for x in p[s]] for d, p in got.items()} == want
    texts = odd_docs.where("doc_id is not null")
    assert packing.pack_texts(texts, "byte_bpe_50k.tiktoken", 64).count() == packing.pack(ids, 64).count()
    assert packing.pack(bpe.encode(no_docs, bpe.read_tokenizer("word_bpe_49k.json"))).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


@pytest.mark.parametrize("block", [2048, 8])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(6)}
    values = sorted(v - (v >> 63 << 64) for v in values)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict(connected_components(simhash.links(prints, 3)).collect())
    assert {v: found.get(v, v) for v in values} == {v: root(v) for v in values}


def test_thresholds_satisfy_the_pigeonhole():
    both = np.outer(np.full(64, 0.5), np.full(64, 0.5)) * 1e6
    np.fill_diagonal(both, 5e5)
    for n in (0, 10, 10**6, 10**9):
        for distance in range(5):
            plan = simhash.allot_thresholds(both / 1e6 * n, n, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert got[12].component_id == got[13].component_id == 0
    assert {got[i].component_id for i in (15, 16, 17)} == {15} and got[15].fingerprint == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_cuckoo_filter_forgets_deleted_keys():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = build(keys[:4000])
    assert table.contains(keys[:4000]).all() and table.contains(keys[4000:]).mean() < 0.01
    table.delete(keys[:2000])
    table = CuckooFilter(table=table.to_bytes())
    assert table.contains(keys[2000:4000]).all() and table.contains(keys[:2000]).mean() < 0.01


def brute_line_dedup(docs: dict) -> dict:
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\f"))

    holders: dict = {}
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    return {i: "\n".join(x for x in (t or "").split("\n")
                         if len(key(x)) < 10 or min(holders[key(x)]) == i) for i, t in docs.items()}


@pytest.mark.parametrize("shard_keys", [100_000, 1])
def test_line_dedup_and_its_reversal(spark, odd_docs, no_docs, monkeypatch, shard_keys):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    docs = dict(enumerate(odd_texts()))
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(odd_docs).collect()}
    assert got.pop(None) == "a line without id" and got == brute_line_dedup(docs)
    gone = spark.createDataFrame([(0,), (21,)], "doc_id long")
    left = line_dedup.remove_documents(line_dedup.line_references(odd_docs), gone)
    rest = odd_docs.where("doc_id not in (0, 21)")
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(rest, left).collect()}
    assert got == brute_line_dedup({i: t for i, t in docs.items() if i not in (0, 21)})
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_filters_follow_changes(spark, odd_docs):
    references = line_dedup.line_references(odd_docs)
    before = line_dedup.shared_lines(references)
    after = line_dedup.shared_lines(line_dedup.remove_documents(
        references, spark.createDataFrame([(21,)], "doc_id long")))
    filters = line_dedup.update_filters(line_dedup.build_filters(before, 1), before, after, 1)
    table = CuckooFilter(table=bytes(filters.first()["filter"]))
    kept, was = ({bytes(r.key) for r in x.collect()} for x in (after, before))
    assert was > kept and table.contains(as_pairs(sorted(kept))).all()
    assert not table.contains(as_pairs(sorted(was - kept))).any()


def test_quality_statistics_and_outliers(spark, no_docs):
    rng = random.Random(5)
    texts = [made_up_words(rng, 120) for _ in range(150)] + [" ".join(f"{w}###" for w in made_up_words(rng, 120).split())] * 2
    texts += odd_texts()
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert not got[150].kept and sum(got[i].kept for i in range(150)) >= 149
    assert outliers.judge(no_docs).count() == 0


def test_each_statistic_can_reject_a_document(spark):
    rng = random.Random(13)

    def lines(n):
        return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9)) for _ in range(n))

    clean = [lines(rng.randint(20, 120)) for _ in range(400)]
    phrase = " an often heard phrase of eight words here"
    odd = [lines(51) + "\nof all" * 50,
           "\n".join(line + (phrase if i % 9 < 7 else "") for i, line in enumerate(lines(150).split("\n"))),
           " ".join(w + "#" for w in clean[0].split()),
           " ".join(w * 4 for w in clean[1].split())]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + odd)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(docs).collect()}
    assert sum(got[i].kept for i in range(400)) >= 398
    assert [(got[i].base_failed, got[i].kept) for i in range(400, 404)] == [(False, False)] * 4


def test_chat_events_fold_render_and_read_back(spark):
    marks = "</s>[INST] \\ok\n [/INST]<s>"
    events = [(1, 1, 0, "user", "delta", "wrong"), (1, 1, 1, "user", "edit", marks),
              (1, 2, 0, "assistant", "delta", "first try"), (1, 2, 1, "assistant", "regenerate", None),
              (1, 2, 3, "assistant", "delta", "<"), (1, 2, 2, "assistant", "delta", marks),
              (1, 3, 0, None, "delta", None), (1, 4, 0, "odd\nrole", "delta", "["), (1, 5, 0, "assistant", "delta", "é")]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, role string, kind string, text string")
    row = (chat.render(chat.fold_events(log))
           .select("formatted", chat.parse(F.col("formatted")).alias("turns"),
                   chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first())
    assert [tuple(t) for t in row.turns] == [("user", marks), ("assistant", marks + "<"), ("", ""),
                                             ("odd\nrole", "["), ("assistant", "é")]
    assert row.loss == marks + "<é" and row.formatted.count("</s>") == 2
    assert chat.render(chat.fold_events(log.limit(0))).count() == 0


PAGES = {
    "<html><body><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First, with <b>bold</b>text.<br>"
    "<p>Second.</article><footer>Foot</footer></body></html>": "Title & more First, with boldtext. Second.",
    "<body><header><h1>Site</h1></header><div id=main><div class='post'><h2>Head</h2><div class=body><p>" + "Long text, " * 9
    + "end.</p><ul><li>Item one<li>Item two</ul></div></div><div class='comments'><p>" + "Reader, says, " * 30
    + "</p></div></div><div class='sidebar widget'><p>Side</p></div><div class=ad>Buy</div></body>":
        "Head " + "Long text, " * 9 + "end. Item one Item two",
    "": "", "<script>var a = '<p>no</p>'</script>": "", "plain\n text": "plain text",
    "<div><p>Kept, as it is long enough to count.</p><form><p>Name</p></form><!-- gone --></div>":
        "Kept, as it is long enough to count.",
    "<body><div><div><p>A short article, beside many links.</p></div><div>" + "<a href=/x>Another page of the site</a> " * 20
    + "</div></div></body>": "A short article, beside many links.",
    "<body><div><div><p>" + "A long article, " * 40 + "</p></div><div>" + "<a href=/x>Another page</a> " * 9
    + "</div></div></body>": ("A long article, " * 40).strip(),
    **{f"<body>{start}<div class=sidebar><p>Side</p></div><p>{text}</p>{end}<p>Foot</p></body>": f"{text} Foot"
       for text in ["An article in a marked wrapper, long enough to count."]
       for start, end in [("<div class='post tag-news'>", "</div>"), ("<div class='layout no-sidebar'>", "</div>"),
                          ("<div id=page class=header-fixed>", "</div>"), ("<form>", "</form>")]},
}


def test_page_text(spark):
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate([*PAGES, None])], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert got == dict(enumerate([*PAGES.values(), ""]))


LONG = "A sentence of the story, with a comma. " * 5
MARKED_PAGES = {
    # Readers' comments that are articles too; names that only describe looks; a story in two articles.
    f"<body><article class=post><p>{LONG}</p></article><section><article class='comment'><p>{LONG * 3}</p></article></section>":
        LONG.strip(),
    f"<body><article><h2 class='section-header'>Head</h2><div class='side-by-side'><p>{LONG}</p></div>"
    f"<p class='copyright-law'>On the law.</p><p class=copyright>(c) us</p><div class=sidebar>Side</div></article>":
        f"Head {LONG}On the law.",
    f"<body><div><article><p>{LONG}</p></article><div class=ad>Buy</div><article><p>{LONG}</p></article></div>": (LONG * 2).strip(),
    "<p>1 < 2 and a <b title='x > y'>bold</b> <![CDATA[a <b> c]]> end <i": "1 < 2 and a bold a <b> c end <i",
}


def test_marks_inside_articles_and_odd_markup():
    assert {page: html_text.main_text(page) for page in MARKED_PAGES} == MARKED_PAGES


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<a '", "<a \">", "<li>", "<b><i>", "<div></p>", "<![CDATA[", "<!", "<p>text, text</i>",
                                   "<div><p>some text, long enough to count", "<script", "&amp", "<a 'x' \"y\""])
def test_malformed_pages_take_linear_time(piece):
    html_text.main_text(piece * 1000)
    start = time.process_time()
    html_text.main_text("<p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 15


def test_leaks_verbatim_and_paraphrased(spark):
    rng = random.Random(6)
    letters = "abcdefghiklmnoprstuvz"
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [text(n) for n in (15, 30, 59, 100)]
    words = items[1].split()
    changed = " ".join(w if i % 4 or i > 24 else "other" for i, w in enumerate(words))
    docs = [text(200) + " " + items[0].upper() + ". " + text(90), changed + " " + text(50), text(10) + " " + items[2],
            items[3], text(400), " ".join(words[:6]) + " " + text(100), None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert decontamination.find_leaks(table.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0


def test_item_in_a_third_of_all_documents_is_found(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(3000)]
    items = [" ".join(rng.sample(vocabulary, 24)) for _ in range(20)]
    docs = [" ".join(rng.choices(vocabulary, k=40)) + (" " + items[0] if i % 3 == 0 else "") for i in range(1200)]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(0, 1200, 3)}


@pytest.mark.parametrize("words", [12, 18])
def test_every_copy_of_a_very_frequent_item_is_found(spark, monkeypatch, words):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 2500)  # search in more than one group
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(3000)]
    items = [" ".join(rng.sample(vocabulary, words)) for _ in range(20)]
    docs = [" ".join([*rng.choices(vocabulary, k=rng.randint(0, 20)), *([items[0]] if i % 10 else []),
                      *rng.choices(vocabulary, k=20)]) for i in range(2000)]
    found = decontamination.find_leaks(spark.createDataFrame([*enumerate(docs), (-1, "")], "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(2000) if i % 10}


def test_class_model_beats_the_unigram_model(spark, no_docs):
    rng = random.Random(7)
    kinds = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    texts = [" ".join(rng.choice(kinds[i % 2]) for i in range(60)) for _ in range(300)] + [None, "unseen noun1"]
    docs = spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    rows = {r.doc_id: r for r in class_lm.score(docs).collect()}
    seen = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*(t or "").split(), None])
    total = sum(seen.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
        assert rows[i].base_score == pytest.approx(base)
    held = [r for r in rows.values() if not r.train and r.n_tokens > 50]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert class_lm.score(no_docs.withColumn("train", F.lit(True))).count() == 0


def test_trusted_text_sets_the_perplexity_limit(spark, odd_docs, no_docs):
    rng = random.Random(8)
    good = [made_up_words(rng, 100) for _ in range(260)]
    junk = [" ".join("".join(rng.choices("qwxyz#", k=7)) for _ in range(100)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in ngram_quality.judge(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert sum(kept[i] for i in range(260)) >= 250 and not any(kept[i] for i in range(260, 280))
    none = docs.limit(0).select("doc_id")
    assert ngram_quality.judge(odd_docs, none).where("kept").count() == odd_docs.count()
    assert ngram_quality.judge(no_docs, none).count() == 0


def test_a_few_insults_in_a_long_text_are_rejected(spark):
    rng = random.Random(10)
    texts = [made_up_words(rng, 300).split() for _ in range(400)]
    for words in texts[300:]:  # insults made up for the test
        for at in rng.sample(range(300), 3):
            words[at] = rng.choice(["blorghead", "snivelwit", "gruntface"])
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    ids = docs.select("doc_id")
    kept = {r.doc_id: r.kept for r in ngram_quality.judge(
        docs, ids.where("doc_id < 200"), ids.where("doc_id between 300 and 349")).collect()}
    assert sum(kept[i] for i in range(300)) >= 290 and not any(kept[i] for i in range(300, 400))


def test_corpus_stages_keep_one_of_repeated_rows_and_documents_without_id(spark):
    rng = random.Random(11)
    texts = [made_up_words(rng, 120) for _ in range(8)]
    rows = [(i if i < 6 else None, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[0], rows[7]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.shared_lines, corpus_pipeline.near_duplicates):
        docs = stage(spark, docs, "").checkpoint()
    got = docs.collect()
    assert sorted(r.text for r in got) == sorted(texts)
    assert {r.doc_id for r in got if r.doc_id >= 0} == set(range(6)) and len({r.doc_id for r in got}) == 8
