"""Find passages of benchmark items in documents.

Texts are compared as lower-cased words with one space around each.  Every 10
consecutive words of an item (or the whole of a shorter item) are a pattern.

The search is that of Wu and Manber for many patterns at once.  A table gives,
for every short block of bytes, how far the search may move on when the block
ends at the current place: no pattern's start can end there before.  Where the
table says 0, the patterns filed under that block are compared directly.
Patterns of similar length share a table, so that short ones don't shorten the
moves of long ones, and many places of a batch of texts move on together.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import load, new_file, open_file, set_aside, slices
from .words import plain_words

WINDOW = 10
TABLE_BITS = 18
STRETCH = 1024
PASS_BYTES = 16 << 20


def joined(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" " if words else b""


def item_patterns(text: str | None, window: int = WINDOW) -> set[bytes]:
    words = plain_words(text)
    return {joined(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


class PatternGroup:
    """Patterns of similar length, with their table of moves."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.prefix = min(map(len, patterns))
        self.block = min(8, self.prefix)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        starts = np.frombuffer(b"".join(p[:self.prefix] for p in patterns) + bytes(8), np.uint8)
        values = self._blocks(starts)
        first = np.arange(len(patterns)) * self.prefix
        self.moves = np.full(1 << TABLE_BITS, self.prefix - self.block + 1, np.int32)
        for at in range(self.prefix - self.block + 1):
            np.minimum.at(self.moves, self._slots(values[first + at]), self.prefix - self.block - at)
        last = values[first + self.prefix - self.block]
        self.order = np.argsort(last, kind="stable")
        self.last = last[self.order]

    def _blocks(self, data: np.ndarray) -> np.ndarray:
        """The block that begins at each byte; ``data`` ends with 8 spare bytes."""
        return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) & self.mask

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, data: np.ndarray, text: bytes) -> list[tuple[int, bytes]]:
        """(place, pattern) of all occurrences in ``text``."""
        blocks, ahead = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), self.prefix - self.block
        end = len(text) - self.prefix + 1
        place = np.arange(0, max(end, 0), STRETCH)
        limit, found = np.minimum(place + STRETCH, end), []
        while len(place):
            move = self.moves[self._slots(blocks[place + ahead] & self.mask)]
            found.append(place[move == 0])
            place = place + np.maximum(move, 1)
            on = place < limit
            place, limit = place[on], limit[on]
        places = np.concatenate(found) if found else np.zeros(0, np.int64)
        last = blocks[places + ahead] & self.mask
        low, high = np.searchsorted(self.last, last), np.searchsorted(self.last, last, side="right")
        hits = []
        for at, a, b in zip(*(x[high > low].tolist() for x in (places, low, high))):
            for i in self.order[a:b]:
                if text.startswith(self.patterns[i], at):
                    hits.append((at, self.patterns[i]))
        return hits


class Patterns:
    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.items = defaultdict(set)
        for item, text in items:
            for p in item_patterns(text, window):
                self.items[p].add(item)
        groups = defaultdict(list)
        for p in sorted(self.items):
            groups[len(p).bit_length()].append(p)
        self.groups = [PatternGroup(g) for g in groups.values()]

    def search(self, texts: list[str | None]) -> list[tuple[int, list[int], list[str]]]:
        """(number of words, places of the words hit, items found) of each text."""
        words = [plain_words(t) for t in texts]
        parts = [joined(w) for w in words]
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        text = b"\n".join(parts) + b"\n"
        data = np.frombuffer(text + bytes(16), np.uint8)
        by_text = defaultdict(list)
        for group in self.groups:
            hits = group.find(data, text)
            for (at, pattern), n in zip(hits, np.searchsorted(starts, [h[0] for h in hits], side="right") - 1):
                by_text[int(n)].append((at - starts[n], pattern))
        out = [(len(w), [], []) for w in words]
        for n, hits in by_text.items():
            spaces = np.flatnonzero(np.frombuffer(parts[n], np.uint8) == 32)
            hit, items = np.zeros(len(words[n]) + 1, np.int32), set()
            for first, (_, pattern) in zip(np.searchsorted(spaces, [h[0] for h in hits]), hits):
                hit[first] += 1
                hit[first + pattern.count(b" ") - 1] -= 1
                items |= self.items[pattern]
            out[n] = (len(words[n]), np.flatnonzero(np.cumsum(hit)).tolist(), sorted(items - {None}))
        return out


def _stored_parts(benchmark: DataFrame) -> list[str]:
    """Files with the items in the shared folder, each with about ``PASS_BYTES``
    characters of text or one longer item."""
    folder, most = work_dir(benchmark.sparkSession, "benchmark"), PASS_BYTES
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0

    def write(batches):
        def file(part):
            path, out = new_file(folder, ".arrow")
            with out, pa.ipc.new_stream(out, part[0].schema) as writer:
                for rows in part:
                    writer.write_batch(rows)
            return pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
        part, held = [], 0
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column("text")):
                held += len(text.as_py() or "")
                if held >= most:
                    yield file([*part, batch.slice(first, i + 1 - first)])
                    part, held, first = [], 0, i + 1
            if first < batch.num_rows:
                part.append(batch.slice(first))
        if part:
            yield file(part)
    # A task writes several parts, so that few of them are small.
    written = items.repartition(1 + size // (8 * most)).mapInArrow(write, "path string")
    return [r.path for r in written.collect()]


def _items(path: str) -> list[tuple[str | None, str | None]]:
    with open_file(path) as file, pa.ipc.open_stream(file) as rows:
        return [pair for b in rows for pair in zip(b.column("item_id").to_pylist(), b.column("text").to_pylist())]


def _set_aside(batches):
    """Make all batches now and read them back from a temporary file, so that
    what made them is free before the next step begins."""
    file, writer = tempfile.TemporaryFile(), None
    for batch in batches:
        writer = writer or pa.ipc.new_stream(file, batch.schema)
        writer.write_batch(batch)
    if writer is None:
        return iter(())
    writer.close()
    file.seek(0)
    return pa.ipc.open_stream(file)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (the places of all words inside
    an occurrence) and ``items`` (ids of the items found, sorted as strings).

    Null texts have no words.  Items without words fit nothing; occurrences of
    an item without id count as hits.  Columns with these names are replaced.
    Tasks read the items from the shared folder, one part at a time, and go
    through their documents once for each part.
    """
    docs = docs.drop("n_words", "hit_words", "items") \
        .withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    parts, names = _stored_parts(benchmark), docs.columns

    def search(batches, items):
        patterns = Patterns(items, window)
        for rows in slices(batches):
            found = patterns.search(rows.column("text").to_pylist())
            before = zip(rows.column("hit_words").to_pylist(), rows.column("items").to_pylist())
            new = [(n, sorted({*h, *b}) if b else h, sorted({*i, *c}) if c else i) for (n, h, i), (b, c) in zip(found, before)]
            own = {"n_words": pa.array([x[0] for x in new], pa.int64()), "hit_words": pa.array([x[1] for x in new], pa.list_(pa.int32())),
                   "items": pa.array([x[2] for x in new], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([own.get(n, rows.column(i)) for i, n in enumerate(names)], names)

    def search_all(batches):
        for path in parts[:-1]:
            batches = _set_aside(search(batches, _items(path)))
        yield from search(batches, _items(parts[-1]) if parts else [])
    return docs.mapInArrow(search_all, docs.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document is benchmark text, and of which items."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, load(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    rows = set_aside(docs, ["n_words", "hit_words", "items"])
    return find_benchmark(rows, benchmark, window).filter(F.size("hit_words") == 0).select(rows.columns).toDF(*docs.columns)
