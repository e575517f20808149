"""The corpus operators against plain versions, on small texts made up here."""

import random
import zlib

import numpy as np
import pytest

from wavereg.llm import decontamination, mixing, near_duplicates, repeated_bytes, repeated_passages, token_files, toxicity
from wavereg.session import work_dir

SCHEMA = "doc_id long, text string, source string, ranges string"


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "Ünd", "don't", "x,"]
    passage = " ".join(rng.choice(words) for _ in range(70))
    base = [rng.choice(words) for _ in range(120)]
    rows = [None, "", " \n\t ", "one", "one", "two words", passage, passage, "aa " * 300, "b" * 900]
    for i in range(12):
        own = list(base)
        own[rng.randrange(120)] = f"new{i}"
        rows.append(" ".join(own))
        rows.append(f"{' '.join(rng.choice(words) for _ in range(rng.randrange(90)))} {passage if i % 3 else ''}\nend {i}")
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # The last column has the name of a helper column of some operators.
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "own") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_groups(rows):
    """{doc_id: (n_shingles, component_id, kept)} by comparing all pairs."""
    sets, group = {}, {}
    for i, text in enumerate(rows):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        group[i] = i
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found_groups(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}


def test_near_duplicate_groups_equal_those_of_all_pairs(docs, nothing):
    assert found_groups(docs) == plain_groups(texts())
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_texts_around_one_passage_are_told_apart(spark, monkeypatch):
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(100)]
    rows = []
    for i in range(60):
        own = [f"{i if i % 4 else i // 8}-{k}" for k in range(rng.randrange(8, 40))]
        rows.append(" ".join(passage + own))
    used, by_rare = [], near_duplicates._by_rare_shingles
    monkeypatch.setattr(near_duplicates, "_by_rare_shingles", lambda *args: used.append(1) or by_rare(*args))
    plain = plain_groups(rows)
    assert 1 < len({x[1] for x in plain.values()}) < 60
    assert found_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")) == plain
    assert used


def test_likelihood_keeps_similar_pairs_and_drops_others():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (900, 100, 100))
    far = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    ra, rb, rf = (near_duplicates.registers(x) for x in (np.r_[shared, a], np.r_[shared, b], far))
    judge = lambda x, y: near_duplicates.may_reach(0.8, *(np.array([v]) for v in (1000, 1000, (x > y).sum(), (x < y).sum(), (x == y).sum())))[0]
    assert judge(ra, rb) and not judge(ra, rf)
    assert (near_duplicates.registers(np.r_[a, b]) == np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))).all()


def test_passages_of_earlier_documents_go(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        w = (text or "").split()
        starts = [k for k in range(len(w) - 49) if tuple(w[k:k + 50]) in seen]
        gone = {k + j for k in starts for j in range(50)}
        seen |= {tuple(w[k:k + 50]) for k in range(len(w) - 49)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    out = repeated_passages.without_repeats(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out.collect()} == expected
    assert "source" in out.columns and repeated_passages.without_repeats(nothing).count() == 0


def test_repeated_byte_strings_go(docs, nothing):
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    count = {}
    for b in data.values():
        for k in range(len(b) - 199):
            count[b[k:k + 200]] = count.get(b[k:k + 200], 0) + 1
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if count[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if b else 0
        expected[i] = (len(b), int(gone.sum()), runs, bytes(x for x, g in zip(b, gone) if not g))
    out = repeated_bytes.without_repeated_bytes(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()} == expected
    assert repeated_bytes.without_repeated_bytes(nothing).count() == 0


@pytest.mark.parametrize("pass_bytes", [1 << 20, 10])
def test_benchmark_words_equal_a_plain_search(spark, docs, nothing, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    words = texts()[6].split()
    items = [(1, " ".join(words[5:30])), (2, "Two WORDS"), (10, "one"), (3, None), (4, "?!"), (None, "end 3")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: decontamination.plain_words(t)
    expected = {}
    for i, text in enumerate(texts()):
        w, hit, found = plain(text), set(), set()
        for item, t in items:
            p = plain(t)
            for q in [p[k:k + 10] for k in range(max(1, len(p) - 9))] if p else []:
                for k in range(len(w)):
                    if w[k:k + len(q)] == q:
                        hit |= set(range(k, k + len(q)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(w), sorted(hit), sorted(found))
    found = decontamination.find_benchmark(docs, benchmark)
    # However many parts the items have, documents go to Python once.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    out = found.collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in out} == expected
    assert decontamination.find_benchmark(nothing, benchmark).count() == 0
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_mix_meets_its_targets_and_repeats_itself(spark, nothing):
    rows = [(i, "w " * (i % 40), [None, "a", "b", "c"][i % 4 if i % 3 else 1], "") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs).collect()
    assert len(out) == 2000 and max(r.copies for r in out) <= 2
    total = sum(r.size for r in out)
    targets = {r.source: (r.target, r.source_size) for r in out}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r.size * r.copies for r in out if r.source == source) - target) <= 80
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=lambda r: r.doc_id) == sorted(out, key=lambda r: r.doc_id)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in out)
    assert mixing.mix_sources(nothing).count() == 0


def test_token_files_give_back_all_ids(spark, docs, nothing):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer()
    t, start, expected = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(texts()):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    out = token_files.read_tokens(token_files.write_tokens(docs, work_dir(spark, "tokens"), path))
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in out.collect()} == expected
    assert token_files.read_tokens(token_files.write_tokens(nothing, work_dir(spark, "tokens"), path)).count() == 0


def test_words_encode_like_whole_texts():
    e, rng = token_files.encoder(token_files.default_tokenizer()), random.Random(2)
    parts = ["a", "b's", "'", "ab.", "!?'s", " ", "\n", "\t", "é", "1", "\xa0", " x", "\x1c", "'ll", "<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert e.encode(text) == (e.ids(text) if text else b"")


@pytest.mark.parametrize("ids", [[], [7], [0] * 3000, [1, 2**32 - 1] * 700, list(range(5000)), [5] * 1023 + [60000]])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    if len(ids):
        blocks, index = token_files.pack_blocks(ids)
        index["start"] = np.cumsum([0, *map(len, blocks)])[:-1]
        assert (token_files.unpack_blocks(b"".join(blocks), index)[:len(ids)] == ids).all()


def test_toxicity_finds_held_out_texts(spark, nothing):
    # Texts and the marked word are made up.
    rng = random.Random(3)
    rows = [(i, " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + (["nastyword"] if i % 4 == 0 else [])), None, "") for i in range(1200)]
    docs = spark.createDataFrame([*rows, (9001, None, None, ""), (9002, "", None, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(9001, None)], "doc_id long, toxic int")
    out = {r.doc_id: r.score for r in toxicity.with_score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(out) == 1202 and all(0 <= s <= 1 for s in out.values())
    assert all((out[i] >= 0.7) == (i % 4 == 0) for i in range(800, 1200))
    assert {r.score for r in toxicity.with_score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert toxicity.without_toxic(nothing, labels).count() == 0


def test_repeated_rows_stay_as_many_as_they_are(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(7, text), (7, text), (3, text), (9, None)], "doc_id long, text string")
    for found in (near_duplicates.near_duplicates(docs), repeated_bytes.without_repeated_bytes(docs), repeated_passages.without_repeats(docs)):
        assert sorted(r.doc_id for r in found.collect()) == [3, 7, 7, 9]


def test_filters_leave_a_documents_own_columns(spark):
    # The columns have the names that the filters use themselves.
    row = (1, "some words here", 5.0, 6, [7], "items of the row")
    docs = spark.createDataFrame([row], "doc_id long, text string, score double, n_words long, hit_words array<int>, items string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([("a", "other words")], "item_id string, text string")
    for left in (toxicity.without_toxic(docs, labels), decontamination.without_benchmark(docs, benchmark)):
        assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [row]
