"""Near-duplicate groups of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import connected_components
from fleetwatch.workspace import materialize

HASH_SEED = 42
#: 64 bits in fewer segments than would be needed to find one without any
#: difference: of 4 differing bits, one of 3 segments holds at most 1.
SEGMENTS = ((0, 22), (22, 43), (43, 64))
MAX_BITS = 4

_BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased; words are runs of bytes without ASCII white space;
    every shingle counts as often as it occurs. Shingles are hashed in chunks,
    so memory stays bounded for very long texts.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    digest = xxhash.xxh64_digest
    counts = np.zeros(2048, dtype=np.int64)
    while hashes := b"".join([digest(s, HASH_SEED) for s in islice(shingles, _CHUNK)]):
        octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        counts += np.bincount((octets + _BYTE_OFFSETS).ravel(), minlength=2048)
    set_in = (counts.reshape(8, 256) @ _BIT_TABLE).ravel()
    return int.from_bytes(np.packbits(2 * set_in > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and signed ``fp`` of every row; a null text counts as empty (fingerprint 0)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, fp long"
    )


def _signatures(fps: DataFrame) -> DataFrame:
    """One row per fingerprint and wildcard bit: the bit's segment without that bit."""
    keys = []
    for start, end in SEGMENTS:
        for bit in range(start, end):
            mask = ((1 << (end - start)) - 1) & ~(1 << (bit - start))
            value = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit(mask).cast("long"))
            keys.append(value.bitwiseOR(F.lit(bit << 22).cast("long")))
    return fps.select(F.explode(F.array(*keys)).alias("key"), "fp")


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    # Of a negative number, numpy would count the bits of its absolute value.
    return np.bitwise_count((x ^ y).view(np.uint64))


def _star(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links each fingerprint to the first member of its group among ``fps``."""
    near = _distance(fps[:, None], fps[None, :]) <= max_bits
    label = np.arange(len(fps))
    while True:
        lower = np.where(near, label[None, :], len(fps)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(fps))
    return fps[moved], fps[label[moved]]


def _verify(max_bits: int, max_run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the fingerprints of each signature in a partition sorted by signature.

    Yields verified links, as many as fingerprints at most. A signature with
    more than ``max_run`` fingerprints yields each of them linked to itself,
    the mark of a dense area that the caller resolves in another way.
    """
    short = 6

    def pairs(key: np.ndarray, fp: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        lengths = np.diff(np.r_[starts, len(key)])
        size = np.repeat(lengths, lengths)
        small = (size > 1) & (size <= short)
        k, f, out = key[small], fp[small], []
        for step in range(1, short):
            x, y = f[:-step], f[step:]
            same = (k[:-step] == k[step:]) & (_distance(x, y) <= max_bits)
            out.append((x[same], y[same]))
        for i in np.flatnonzero(lengths > short):
            run = fp[starts[i] : starts[i] + lengths[i]]
            out.append((run, run) if len(run) > max_run else _star(run, max_bits))
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        dense = None
        for batch in batches:
            new_key, new_fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            key, fp = np.r_[key, new_key], np.r_[fp, new_fp]
            out = []
            if dense is not None:
                same = key == dense
                out.append((fp[same], fp[same]))
                key, fp = key[~same], fp[~same]
            if len(key):
                last = np.searchsorted(key, key[-1])
                out += pairs(key[:last], fp[:last]) if last else []
                key, fp = key[last:], fp[last:]
                if len(key) > max_run:
                    dense = key[0]
                    out.append((fp, fp))
                    key, fp = key[:0], fp[:0]
            yield from emit(out)
        if len(key):
            yield from emit(pairs(key, fp))

    def emit(out: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        a, b = (np.concatenate([x[i] for x in out] or [np.empty(0, np.int64)]) for i in (0, 1))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return scan


def _midpoint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links for dense areas in time that grows with the fingerprints, not their pairs.

    Two fingerprints differ in 4 bits or fewer exactly if some value lies
    within 2 bits of both. All fingerprints around one such value are
    therefore linked, and a star to the smallest of them holds them together.
    """
    # One bit at most, or two; with both the same it is one.
    masks = {0: "array(0L)", 2: "transform(sequence(0, 63), i -> shiftleft(1L, i))"}
    masks[4] = "flatten(transform(sequence(0, 63), i -> transform(sequence(0, i), j -> shiftleft(1L, i) | shiftleft(1L, j))))"
    bits = F.explode(F.expr(f"array_union(array(0L), {masks[max_bits]})")).alias("m")
    around = fps.select("fp", bits).select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("mid"))
    centre = around.groupBy("mid").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b < top")
    return around.join(centre, "mid").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, max_run: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fp`` at most ``max_bits`` bits apart.

    The links span the same groups as all such pairs would, without listing
    every pair. ``max_bits`` may be 0, 2 or 4. ``max_run`` only sets where the
    exact search changes its way, never what it finds.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    found = materialize(
        _signatures(fps.select("fp").distinct())
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_verify(max_bits, max_run), "a long, b long"),
        "simhash-links",
    )
    dense = found.where("a = b").select(F.col("a").alias("fp")).distinct()
    return found.where("a <> b").unionByName(_midpoint_links(dense, max_bits))


def _members(
    docs: DataFrame, shingle_words: int, max_bits: int, max_run: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``fp`` of every row, and ``first_id`` and ``component`` of every ``fp``."""
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(first, max_bits, max_run), "a", "b")
    member = first.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    return prints, materialize(member, "simhash-members")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = MAX_BITS,
    max_run: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    that are null, empty or white space have fingerprint zero and are linked
    like any others. Repeated rows stay repeated. A null ``doc_id`` keeps its
    row but names no group. Other columns are ignored, and an empty table
    gives no rows.
    """
    prints, member = _members(docs, shingle_words, max_bits, max_run, id_col, text_col)
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(lowest, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _with_fingerprint(docs: DataFrame, column: str, shingle_words: int) -> DataFrame:
    state = docs.withColumn(column, F.lit(0).cast("long"))
    text = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(text).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], batch.schema.names)

    return state.mapInArrow(scan, state.schema)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Keeps of each group of near duplicates the document with the smallest ``doc_id``.

    All columns of ``docs`` are kept as they are. Rows that repeat a ``doc_id``
    are told apart by their fingerprints, so each group keeps one row of its
    own. Rows without a ``doc_id`` name no group and all stay.
    """
    prints, member = _members(docs, shingle_words, max_bits, 1024, "doc_id", "text")
    column = "fp"
    while column in docs.columns:
        column = f"_{column}"
    lowest = F.min(F.struct("first_id", "fp")).alias("low")
    keepers = member.where("first_id is not null").groupBy("component").agg(lowest)
    keepers = keepers.select(F.col("low.first_id").alias("doc_id"), F.col("low.fp").alias(column))
    repeated = prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, "simhash-repeated-ids")
    single = docs.join(keepers.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
    several = _with_fingerprint(docs.join(repeated, "doc_id", "left_semi").select(docs.columns), column, shingle_words)
    several = several.join(keepers, ["doc_id", column], "left_semi").dropDuplicates(["doc_id", column])
    kept = single.select(docs.columns).unionByName(several.select(docs.columns))
    return kept.unionByName(docs.where("doc_id is null"))
