"""Documents that repeat passages of benchmark items."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.words import split_words

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Benchmark text, in bytes, that one pass over the documents looks for.
BLOCK_BYTES = 2 << 20

Words = tuple[bytes, ...]
#: For each rare shingle: (its offset in the window, the window, the ids of its items).
Index = dict[Words, list[tuple[int, Words, frozenset[str]]]]


def shingles(words: list[bytes] | Words, size: int) -> Iterator[Words]:
    return zip(*(islice(words, i, None) for i in range(size)))


def item_windows(items: list[tuple[str | None, bytes | None]]) -> dict[Words, frozenset[str]]:
    """Windows of 13 words with the items that hold them; a shorter item is one window."""
    found: dict[Words, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        if words:
            for window in shingles(words, min(WINDOW_WORDS, len(words))):
                found[window].add(str(item_id))
    return {window: frozenset(ids) for window, ids in found.items()}


def corpus_counts(docs: DataFrame, wanted: frozenset[Words]) -> dict[Words, int]:
    """How often each wanted shingle occurs in all documents."""
    sizes = sorted({len(s) for s in wanted})
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Words] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                for size in sizes:
                    counts.update(filter(shared.value.__contains__, shingles(words, size)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([b" ".join(s) for s in counts], pa.binary()), pa.array(counts.values(), pa.int64())],
            ["shingle", "n"],
        )

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(scan, "shingle binary, n long")
    # No more rows than wanted shingles, which one block of the benchmark bounds.
    return {tuple(bytes(r["shingle"]).split()): r["n"] for r in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}


def prefix_index(docs: DataFrame, windows: dict[Words, frozenset[str]]) -> Index:
    """Files every window under its rarest shingle.

    A document holds a window only if it holds all of the window's shingles,
    so in order of rarity a prefix of one shingle is enough. Windows whose
    rarest shingle never occurs are left out: no document can hold them.
    """
    parts = {w: list(shingles(w, min(SHINGLE_WORDS, len(w)))) for w in windows}
    counts = corpus_counts(docs, frozenset(s for found in parts.values() for s in found))
    index: Index = defaultdict(list)
    for window, found in parts.items():
        offset = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), i))
        if found[offset] in counts:
            index[found[offset]].append((offset, window, windows[window]))
    return dict(index)


def find_windows(words: list[bytes], index: Index, sizes: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of words inside occurrences of windows, and the items these belong to."""
    spans, items = [], set()
    for size in sizes:
        for at, shingle in [(i, s) for i, s in enumerate(shingles(words, size)) if s in index]:
            for offset, window, ids in index[shingle]:
                start = at - offset
                end = start + len(window)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                    spans.append((start, end))
                    items |= ids
    return spans, items


def union_of_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark in blocks of about ``block_bytes``, each small enough for one task."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        yield [tuple(r) for r in rows.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()]


_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _search(index: Broadcast, text: int, found: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one block of the benchmark matches to the column at ``found``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value
        sizes = sorted({len(s) for s in windows})
        for batch in batches:
            rows = []
            for value, before in zip(batch.column(text).cast(pa.binary()), batch.column(found)):
                words = split_words(value.as_py())
                spans, items = find_windows(words, windows, sizes)
                if earlier := before.as_py():
                    spans += [(s["start"], s["end"]) for s in earlier["spans"]]
                    items |= set(earlier["items"])
                joined = [{"start": s, "end": e} for s, e in union_of_spans(spans)]
                rows.append({"n_words": len(words), "spans": joined, "items": sorted(items)})
            columns = batch.columns
            columns[found] = pa.array(rows, _FOUND)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return scan


def _with_overlap(docs: DataFrame, items: DataFrame, column: str, block_bytes: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    state = docs.withColumn(
        column,
        F.lit(None).cast("struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"),
    )
    for block in _blocks(items, block_bytes):
        index = context.broadcast(prefix_index(docs.select("text"), item_windows(block)))
        state = state.mapInArrow(_search(index, docs.columns.index("text"), len(docs.columns)), state.schema)
    return state


def _hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _contaminated(found: Column) -> Column:
    hit = _hit_words(found)
    return (hit > 0) & (20 * hit >= found["n_words"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document shares with the benchmark ``items`` (``item_id``, ``text``).

    A word of a document is hit if it lies inside an occurrence of 13
    consecutive words of an item, or of a whole item that is shorter. A
    document is contaminated if at least one in twenty of its words is hit.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted ids of its items, joined by commas) and ``contaminated``
    for every row. Null and empty texts have no words: such documents are
    clean and such items never occur. Repeated rows stay repeated. Items with
    one id count as one item, a null id as the id ``None``. The benchmark is
    compared in blocks of ``block_bytes``, so it may exceed a task's memory.
    """
    found = F.col("found")
    return _with_overlap(docs.select("doc_id", "text"), items, "found", block_bytes).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        _hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        _contaminated(found).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``items``, with all their columns."""
    column = "found"
    while column in docs.columns:
        column = f"_{column}"
    return _with_overlap(docs, items, column, block_bytes).where(~_contaminated(F.col(column))).drop(column)
