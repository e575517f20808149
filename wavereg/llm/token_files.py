"""Encode texts and store the token ids in compact binary files.

File format, little-endian: blocks of 1024 ids one after another, then the
index.  A block is packed by patched frame of reference: the block's smallest
id is taken off and the rest is packed at the width of one of a few percentiles,
the one that takes least room; the high bits of wider ids are exceptions.

    block       n_exceptions u16, exception places u16 each, their high bits
                u32 each, then the packed low bits, 64 ids in ``width`` words u64
    index       a row (start u64, smallest u32, width u32) for each block
    tail        number of ids u64, number of blocks u64, "PFORIDS1"

Files hold ranges of doc_id in ascending order.  A table beside them lists each
document's file and place.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .common import load, new_file, open_file, slices, stored, with_field

BLOCK, MARK = 1024, b"PFORIDS1"
INDEX = np.dtype([("start", "<u8"), ("smallest", "<u4"), ("width", "<u4")])
EMPTY = np.zeros(0, np.int64)
#: White space as the tokenizer's split pattern has it.
SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES = re.compile(f"[{SPACE}][{SPACE}]")


# ---------------------------------------------------------------- encoding

def byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte:
    printable Latin-1 as it is, the other bytes in order from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encode texts with a byte-level tokenizer file, remembering frequent words.

    The tokenizer's split pattern never joins text across a single white space,
    so a text without two in a row is the sum of its words, each with the space
    before it.  A word of letters alone is one piece for the tokenizer's model.
    Other texts and words go through the whole tokenizer.
    """

    most = 500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.line_break = self.ids("\n")

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if SPACES.search(text):
            return self.ids(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self.known
        if len(known) > self.most:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return self.ids(first) + b"".join(map(known.__getitem__, words))

    def word(self, word: str) -> bytes:
        """The ids of a word and the space before it, or of a line break and
        the word after it."""
        letters = word.rstrip(string.punctuation)
        if letters.isalpha():
            ids = self.known.get(letters) or self.piece(" " + letters)
        elif letters[1:].isalpha() and letters[0] == "\n":
            ids = self.line_break + self.piece(letters[1:])
        else:
            return self.ids(word if word[:1] == "\n" else " " + word)
        marks = word[len(letters):]
        if not marks:
            return ids
        if marks[0] == "'":  # may begin a contraction such as 's
            return self.ids(word if word[:1] == "\n" else " " + word)
        if marks not in self.marks:
            self.marks[marks] = self.ids(marks)
        return ids + self.marks[marks]

    def piece(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(letters.encode().decode("latin-1").translate(self.letters))]).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


# ---------------------------------------------------------------- packing

def pack_blocks(ids: np.ndarray, percentiles=(0.9, 1.0)) -> tuple[list[bytes], np.ndarray]:
    """The packed blocks of ids (a multiple of the block size, or the last ids
    of a file) and their index rows without starts."""
    n = -(-len(ids) // BLOCK)
    filled = np.concatenate([ids, np.repeat(ids[-1:], n * BLOCK - len(ids))]).reshape(n, BLOCK)
    smallest = filled.min(1)
    rest = filled - smallest[:, None]
    places = [int(p * (BLOCK - 1)) for p in percentiles]
    widths = np.ceil(np.log2(np.partition(rest, places, axis=1)[:, places] + 1.0)).astype(np.int64)
    # An exception takes 48 bits.
    bits = np.stack([w * BLOCK + 48 * (rest > ((1 << w) - 1)[:, None]).sum(1) for w in widths.T], 1)
    width = widths[np.arange(n), bits.argmin(1)]
    blocks: list[bytes] = [b""] * n
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        own = rest[at].astype(np.uint64)
        words = np.zeros((len(at), BLOCK // 64, int(w)), "<u8")
        low = (own & np.uint64((1 << int(w)) - 1)).reshape(len(at), BLOCK // 64, 64)
        for lane in range(64 if w else 0):
            word, shift = divmod(lane * int(w), 64)
            words[:, :, word] |= low[:, :, lane] << np.uint64(shift)
            if shift + w > 64:
                words[:, :, word + 1] |= low[:, :, lane] >> np.uint64(64 - shift)
        high = own >> np.uint64(w)
        wide = high.any(1)
        for i, k in enumerate(at):
            places = np.flatnonzero(high[i]) if wide[i] else EMPTY
            blocks[k] = b"".join((len(places).to_bytes(2, "little"), places.astype("<u2").tobytes(),
                                  high[i][places].astype("<u4").tobytes(), words[i].tobytes()))
    index = np.zeros(n, INDEX)
    index["smallest"], index["width"] = smallest, width
    return blocks, index


def unpack_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """The ids of the blocks that ``index`` lists; ``data`` begins with the first."""
    out = np.zeros((len(index), BLOCK), np.uint64)
    starts = (index["start"] - index["start"][:1]).astype(np.int64)
    for w in np.unique(index["width"]):
        w, at = int(w), np.flatnonzero(index["width"] == w)
        packed, patches = np.zeros((len(at), BLOCK // 64, w), np.uint64), []
        for i, k in enumerate(at):
            n = int.from_bytes(data[starts[k]:starts[k] + 2], "little")
            places = np.frombuffer(data, "<u2", n, starts[k] + 2)
            patches.append((places, np.frombuffer(data, "<u4", n, starts[k] + 2 + 2 * n)))
            packed[i] = np.frombuffer(data, "<u8", BLOCK // 64 * w, starts[k] + 2 + 6 * n).reshape(BLOCK // 64, w)
        lanes = np.zeros((len(at), BLOCK // 64, 64), np.uint64)
        for lane in range(64 if w else 0):
            word, shift = divmod(lane * w, 64)
            lanes[:, :, lane] = packed[:, :, word] >> np.uint64(shift)
            if shift + w > 64:
                lanes[:, :, lane] |= packed[:, :, word + 1] << np.uint64(64 - shift)
        low = lanes.reshape(len(at), BLOCK) & np.uint64((1 << w) - 1)
        for i, (places, high) in enumerate(patches):
            low[i, places] |= high.astype(np.uint64) << np.uint64(w)
        out[at] = low + index["smallest"][at, None]
    return out.reshape(-1).astype("<u4")


class TokenWriter:
    """Write ids to one file, a few blocks at a time."""

    def __init__(self, out):
        self.out, self.waiting, self.size, self.n, self.at, self.index = out, [], 0, 0, 0, []

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.n += len(ids) // 4
        if self.size >= 4 * BLOCK * 512:
            self._pack(last=False)

    def _pack(self, last: bool) -> None:
        data = b"".join(self.waiting)
        whole = len(data) if last else len(data) // (4 * BLOCK) * 4 * BLOCK
        self.waiting, self.size = [data[whole:]], len(data) - whole
        if whole:
            blocks, index = pack_blocks(np.frombuffer(data[:whole], "<u4"))
            sizes = np.array([len(b) for b in blocks])
            index["start"] = self.at + np.cumsum(sizes) - sizes
            self.at += int(sizes.sum())
            self.index.append(index)
            self.out.write(b"".join(blocks))

    def close(self) -> None:
        self._pack(last=True)
        index = np.concatenate(self.index) if self.index else np.zeros(0, INDEX)
        self.out.write(index.tobytes() + np.array([self.n, len(index)], "<u8").tobytes() + MARK)
        self.out.close()


class TokenReader:
    """Read any range of ids of one file; only the blocks it touches are read."""

    def __init__(self, file):
        self.file, size = file, file.size()
        tail = file.read_at(24, size - 24)
        if tail[16:] != MARK:
            raise ValueError("not a token file")
        self.n, blocks = np.frombuffer(tail[:16], "<u8").astype(int).tolist()
        self.data_end = size - 24 - blocks * INDEX.itemsize
        self.index = np.frombuffer(file.read_at(blocks * INDEX.itemsize, self.data_end), INDEX)
        self.held = (0, 0, np.zeros(0, "<u4"))

    def read(self, start: int, n: int) -> np.ndarray:
        first, last = start // BLOCK, -(-(start + n) // BLOCK)
        if first < self.held[0] or last > self.held[1]:
            until = min(max(last, first + 256), len(self.index))
            begin = int(self.index["start"][first]) if first < len(self.index) else self.data_end
            end = int(self.index["start"][until]) if until < len(self.index) else self.data_end
            self.held = (first, until, unpack_blocks(self.file.read_at(end - begin, begin), self.index[first:until]))
        at = start - self.held[0] * BLOCK
        return self.held[2][at:at + n]


# ---------------------------------------------------------------- on Spark

def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` of all documents, each followed by ``end_id``, into files
    in ascending doc_id order (null first; rows with the same doc_id are next
    to each other), and return their table.

    It has doc_id, n_tokens (with the end id), file, file_no (ascending like
    doc_id) and file_start, the place of the first id in the file.  Null texts
    count as empty.
    """
    def write(batches):
        encode, tokens = encoder(tokenizer).encode, None
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches):
            rows = []
            if tokens is None and batch.num_rows:
                path, out = new_file(folder, ".ids")
                tokens = TokenWriter(out)
            for text in batch.column("text").to_pylist():
                ids = encode(text) + end
                rows.append((tokens.n, len(ids) // 4))
                tokens.add(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[1] for r in rows], pa.int64()), pa.array([path] * len(rows), pa.string()),
                 pa.array([r[0] for r in rows], pa.int64())], ["doc_id", "n_tokens", "file", "file_start"])
        if tokens is not None:
            tokens.close()
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, f"doc_id {kind}, n_tokens long, file string, file_start long")
    return stored(written.withColumn("file_no", F.spark_partition_id()), "token-table")


def read_tokens(table: DataFrame) -> DataFrame:
    """``table`` of ``write_tokens`` with ``start`` (ids of all documents before
    this one) and ``ids_crc32``, of the ids as read back from the files."""
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = table.groupBy("file_no").agg(F.sum("n_tokens").alias("n")) \
        .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    names = [*table.columns, "ids_crc32"]

    def read(batches):
        path = file = None
        for batch in batches:
            sums = []
            for name, start, n in zip(*(batch.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                if name != path:
                    path, file = name, TokenReader(open_file(name))
                sums.append(zlib.crc32(file.read(start, n).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], names)
    return table.mapInArrow(read, with_field(table, "ids_crc32", T.LongType())).join(files, "file_no") \
        .withColumn("start", F.col("earlier") + F.col("file_start")).drop("earlier")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's place, length and checksum in the token files."""
    table = write_tokens(load(spark, data_dir, "documents"), work_dir(spark, "tokens"), default_tokenizer())
    return read_tokens(table).select("doc_id", "start", "n_tokens", "ids_crc32")
