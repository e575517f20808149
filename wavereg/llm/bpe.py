"""Encode whole texts with a byte-level BPE vocabulary, and decode ids.

A pair of bytes that no token of the vocabulary holds side by side is never
joined by a merge, so every text is certainly cut between them.  The fragments
between certain cuts are encoded on their own and their ids put together.  Texts
are made of the same fragments again and again, so most are looked up.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import load, slices, with_field
from .token_files import byte_letters, default_tokenizer

WHITE = [9, 10, 11, 12, 13, 32]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether texts are cut
    between them and either side may be encoded alone.

    Besides merges, the tokenizer has a split pattern that looks at neighbours.
    It gives the same pieces on both sides if the second byte is white space, or
    if the first is an ASCII character other than white space and the second is
    no apostrophe (which may begin a contraction).  Other pairs are not cut.
    """
    inside = np.zeros(65536, bool)
    joined = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int32)
    pairs = joined[:-1] * 256 + joined[1:]
    ends = np.cumsum([len(t) for t in tokens])[:-1] - 1
    inside[np.delete(pairs, ends)] = True
    first, second = np.divmod(np.arange(65536), 256)
    alone = np.isin(second, WHITE) | ((first < 128) & ~np.isin(first, WHITE) & (second != ord("'")))
    return ~inside & alone


class FragmentCoder:
    """Encode and decode texts with a byte-level tokenizer file."""

    most = 250_000
    longest = 64

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            added = {t["id"]: t["content"] for t in json.load(file)["added_tokens"]}
        letters = {c: b for b, c in byte_letters().items()}
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = {i: added[i].encode() if i in added else bytes(map(letters.__getitem__, name)) for i, name in names.items()}
        self.tokens = np.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], object)
        self.cuts = certain_cuts(list(tokens.values()))
        self.known: dict[bytes, bytes] = {}

    def fragments(self, data: bytes) -> list[bytes]:
        view = np.frombuffer(data, np.uint8)
        at = np.flatnonzero(self.cuts[(view[:-1].astype(np.uint16) << 8) | view[1:]]) + 1
        at = [0, *at.tolist(), len(data)]
        return [data[a:b] for a, b in zip(at, at[1:])]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the text; none for null."""
        if not text:
            return np.zeros(0, np.int32)
        parts = self.fragments(text.encode())
        known = self.known
        fresh = {part: np.array(self.tokenizer.encode(part.decode(), add_special_tokens=False).ids, np.int32).tobytes()
                 for part in set(parts).difference(known)}
        known.update(fresh)
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
        for part in fresh:
            if len(part) > self.longest:
                del known[part]
        if len(known) > self.most:
            known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no
        UTF-8 become U+FFFD."""
        return b"".join(self.tokens[ids].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder(path: str) -> FragmentCoder:
    return FragmentCoder(path)


def add_ids(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``name`` (replaced
    if there is one); null and empty texts have an empty list."""
    docs = docs.drop(name)

    def encode(batches):
        encoder = coder(tokenizer)
        for batch in slices(batches):
            found = [encoder.encode(t) for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, name])
    return docs.mapInArrow(encode, with_field(docs, name, T.ArrayType(T.IntegerType())))


def add_text(docs: DataFrame, tokenizer: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """``docs`` with the text that the list ``ids`` stands for in the column
    ``name`` (replaced if there is one); null lists give empty texts."""
    docs = docs.drop(name)

    def decode(batches):
        decoder = coder(tokenizer)
        for batch in slices(batches):
            lists = batch.column(ids)
            texts = [decoder.decode(lists[i].values.to_numpy(zero_copy_only=False)) if lists[i].is_valid else ""
                     for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])
    return docs.mapInArrow(decode, with_field(docs, name, T.StringType()))


def recoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's number of tokens, with checksums of its ids and
    of the text decoded from them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    encoded = add_ids(docs, default_tokenizer()).select("doc_id", "ids")
    return add_text(encoded, default_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
