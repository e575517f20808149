"""Merkle manifests, phrase mining and BPE coding against plain versions, on
small texts made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from wavereg.llm import bpe, collocations, merkle
from wavereg.llm.token_files import default_tokenizer
from wavereg.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, ids string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    rng = random.Random(3)
    words = ["The", "signal", "tower", "of", "radio", "é", "漢字", "don't", "x", "<|endoftext|>"]
    out = [(0, None, None, None, None), (1, "", "", "", 0), (2, "One.\tTwo", "en", "a:b", None), (3, "a " * 2000, "xx", None, 1)]
    for i in range(4, 700):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", ". ", "\n", "  ", "\t"]) for _ in range(rng.randrange(25)))
        out.append((i, text, rng.choice(["en", "en", "de", None]), f"s{i % 3}", len(text)))
    out += [out[9], out[9], out[0], (9, "another text", "en", None, 3), (None, "no id", "en", None, 3)]
    # The last columns have the names of helper columns of these operators.
    return [(*r, "own", "own") for r in out]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# ---------------------------------------------------------------- manifest

def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(digests):
    """The root, and for each leaf the digests before and behind it, level by level."""
    paths, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, owners = [], []
        for at in range(0, len(digests), 2):
            run = digests[at:at + 2]
            for j in range(len(run)):
                for leaf in groups[at + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(sha("".join(run)))
            owners.append(sum(groups[at:at + 2], []))
        digests, groups = above, owners
    return digests[0], paths


def plain_proofs(table):
    by_lang = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in table:
        by_lang[lang].append((doc_id, plain_leaf(doc_id, text, lang, source, n_chars), (text, lang, source, n_chars)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[lang] = plain_tree([r[1] for r in by_lang[lang]])
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for (doc_id, leaf, (text, _, source, n_chars)), path in zip(by_lang[lang], trees[lang][1]):
            path, digest = path + above, leaf
            if doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0:
                digest = plain_leaf(doc_id, text, lang, source, n_chars + 1)
            for before, behind in path:
                digest = sha(before + digest + behind)
            out.append((doc_id, leaf, trees[lang][0], root, sha("".join(b + a for b, a in path)), digest, digest == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [8, 2])
def test_proofs_equal_those_of_a_plain_tree(spark, folder, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    found = collected(merkle.verified_documents(spark, folder))
    assert found == plain_proofs(rows())
    assert {r[-1] for r in found} == {True, False}


def test_a_manifest_of_nothing_is_empty(spark, empty_folder):
    assert merkle.verified_documents(spark, empty_folder).count() == 0


def test_a_single_row_is_its_own_root(spark):
    leaves = spark.createDataFrame([(1, None, "digest", "kept")], "doc_id long, lang string, leaf string, root_note string")
    row = merkle.manifest(leaves, "doc_id", "lang").first()
    assert (row.subroot, row.root, row.path, row.root_note) == ("digest", "digest", [], "kept")


# ---------------------------------------------------------------- phrases

def plain_phrases(table, least, most=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in table:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        rows = []
        for p, a in long.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out, key=str)


def test_collocations_equal_those_of_plain_counting(spark, folder):
    assert collected(collocations.document_collocations(spark, folder)) == plain_phrases(rows(), 100)


@pytest.mark.parametrize("bits", [27, 7])
def test_phrases_that_share_a_bit_do_not_change_counts(spark, folder, monkeypatch, bits):
    monkeypatch.setattr(collocations, "SIEVE_BITS", bits)
    monkeypatch.setattr(collocations, "HELD", 1000)
    counts = collocations.phrase_counts(spark.read.parquet(f"{folder}/documents.parquet"), least=5)
    best = collocations.best_phrases(collocations.scored_phrases(counts), 50)
    assert collected(best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")) == plain_phrases(rows(), 5, 50)


def test_counting_phrases_stores_less_than_the_texts(spark):
    texts = [" ".join(f"w{i * j % 97}" for j in range(400)) for i in range(300)]
    root = shared_dir(spark)
    before = set(os.listdir(root.removeprefix("file:")))
    counts = collocations.phrase_counts(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), least=300)
    assert counts.filter("words = 0").first().n == 300 * 400
    new = [Path(root.removeprefix("file:"), name) for name in set(os.listdir(root.removeprefix("file:"))) - before]
    assert sum(f.stat().st_size for folder in new for f in folder.rglob("*.parquet")) < sum(map(len, texts)) / 4


def test_words_are_found_and_told_apart():
    texts = [b"Ab\tcd,ef . gh", None, b"", b"a\x00 a \x1cb  c\n", b"x" * 70 + b" " + b"x" * 71 + b" 12345678 123456789 ab"]
    words = collocations.Words(texts, ["en", "en", "fr", "fr", "en"])
    found = [words.data[a:b] for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in texts for w in (t or b"").translate(collocations.PIECES).split()]
    assert words.together.tolist() == [True, False, False, False, True, True, True, False, True, True, True, True, False]
    keys = [(w, words.langs[i]) for w, i in zip(found, words.lang)]
    assert len(set(words.hashes.tolist())) == len(set(keys)) == len(found) - 1
    assert words.phrases(np.array([0, 6]), 2) == [b"ab cd", b"\x1cb c"]


def test_scores_are_exact_beyond_64_bits(spark):
    n = 3 * 10 ** 14
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "a", 1, 10 ** 11 + 1), ("en", "b", 1, 10 ** 11 + 3), ("en", "a b", 2, 10 ** 11)],
                                   "lang string, phrase string, words int, n long")
    assert collocations.scored_phrases(counts).first().score == 1000 * 10 ** 11 * n // ((10 ** 11 + 1) * (10 ** 11 + 3))


def test_no_texts_have_no_collocations(spark, empty_folder):
    assert collocations.document_collocations(spark, empty_folder).count() == 0


# ---------------------------------------------------------------- coding

def test_documents_are_coded_like_by_the_tokenizer(spark, folder, empty_folder):
    plain = Tokenizer.from_file(default_tokenizer())
    want = []
    for doc_id, text, *_ in rows():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False))))
    assert collected(bpe.recoded_documents(spark, folder)) == sorted(want, key=str)
    assert bpe.recoded_documents(spark, empty_folder).count() == 0


def test_any_text_is_cut_only_where_it_may_be():
    plain, coder, rng = Tokenizer.from_file(default_tokenizer()), bpe.FragmentCoder(default_tokenizer()), random.Random(1)
    parts = [*"aabtsrmlvdQZz''' \t\n\r\x0b\x1c!?.,^`~|<>01\x00", "\x85", "\xa0", " ", "　", "٣", "ß", "À", "漢", "😀", "́",
             "​", "﻿", "'s", "'ll", "'re", " the", "  ", "\r\n", "<|endoftext|>", "<|", "|>"]
    coder.most = 5000
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids, text
        assert coder.decode(coder.encode(text)) == text


def test_coded_columns_stand_beside_the_others(spark):
    docs = spark.createDataFrame([("a b", 1), (None, 2)], "body string, ids long")
    coded = bpe.add_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "body")
    assert coded.columns == ["body", "ids"]
    back = bpe.add_text(coded, default_tokenizer(), name="again")
    assert [(r.body, r.again) for r in back.collect()] == [("a b", "a b"), (None, "")]
