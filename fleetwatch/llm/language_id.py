"""The language of a text, from the languages that know its character sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize

UNDETERMINED = "und"
#: Documents of each language to learn from, about.
LEARN_DOCS = 20_000
LEAST_SHARE = 1e-5  # of a language's n-grams, so a language has 100,000 different ones at most
LEAST_RATIO = 0.2  # of an n-gram's share in the language that uses it most
POSITIONS_PER_GRAM = 12
HELD_GRAMS = 4_000_000  # different n-grams of documents that a task gathers before it counts them

# A 4-byte n-gram times one of these, cut to its highest bits, is a position in the filters.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def n_grams(text: bytes) -> np.ndarray:
    """All sequences of four bytes of a UTF-8 text in lower case, with one space between words and around them."""
    padded = b"  " + b" ".join(text.translate(_LETTERS).split()) + b" "
    parts = np.frombuffer(padded, np.uint8).astype(np.uint32)
    return parts[:-3] << 24 | parts[1:-2] << 16 | parts[2:-1] << 8 | parts[3:]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageFilters:
    """Bloom filters of the n-grams of all languages, sliced by bit.

    Row ``i`` of ``masks`` holds the bit at position ``i`` of every language's
    filter, so one look-up of an n-gram answers for all languages at once.
    """

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilters:
        """Filters that hold ``grams[i]`` for the language with number ``language[i]``."""
        largest = np.bincount(language, minlength=1).max()
        bits = max(8, int(largest * POSITIONS_PER_GRAM).bit_length())
        member = np.zeros((1 << bits, len(languages)), bool)
        for places in cls._places(grams, bits):
            member[places, language] = True
        return cls(languages, np.packbits(member, axis=1, bitorder="little"))

    @staticmethod
    def _places(grams: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(grams.astype(np.uint64) * f) >> np.uint64(64 - bits) for f in _FACTORS]

    def __post_init__(self) -> None:
        filled = self._counts(self.masks) / len(self.masks)
        self.false_positives = filled ** len(_FACTORS)

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        """How many of the masks have each language's bit."""
        return np.unpackbits(masks, axis=1, count=len(self.languages), bitorder="little").sum(axis=0)

    def language_of(self, text: bytes) -> tuple[str, float]:
        """The language that knows most of the text's n-grams, and their estimated share.

        The share that a filter seems to hold is corrected by its rate of
        false positives. Of equal languages the first one is taken.
        """
        grams = n_grams(text)
        first, *others = self._places(grams, len(self.masks).bit_length() - 1)
        known = self.masks[first]
        for places in others:
            known &= self.masks[places]
        share = (self._counts(known) / len(grams) - self.false_positives) / (1 - self.false_positives)
        best = int(share.argmax())
        return self.languages[best], float(min(1, max(0, share[best])))


def _gram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and the documents ``n`` with it, combined within tasks only."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = np.unique(n_grams(text.as_py()))
                held.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > HELD_GRAMS:
                    yield from counted(held)
                    held, size = {}, 0
        yield from counted(held)

    def counted(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, grams in held.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.array(gram, pa.int64()), pa.array(n)], ["lang", "gram", "n"])

    return docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(scan, "lang string, gram long, n long")


def learn(docs: DataFrame, learn_docs: int = LEARN_DOCS) -> LanguageFilters | None:
    """Learns the n-grams of each ``lang`` from the texts of ``docs``.

    Rows without text or ``lang`` teach nothing. Of a language with more than
    ``learn_docs`` documents about that many are read, chosen by hash. An
    n-gram counts once for each document with it, and enters a language's
    filter if its share there is not much smaller than in any other language,
    so neither foreign passages nor single long texts do harm. Returns None if
    there is nothing to learn.
    """
    usable = docs.where("text is not null and lang is not null")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return None
    languages = [r["lang"] for r in counts]
    # One number for each language.
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, learn_docs / r["count"]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(rates, F.col("lang")) * (1 << 20)
    grams = _gram_counts(usable.where(drawn)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = materialize(grams, "language-grams")
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    # One row for each language.
    shares = grams.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    most = F.max("share").over(Window.partitionBy("gram"))
    members = shares.where(F.col("share") >= LEAST_SHARE).withColumn("most", most)
    table = members.where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").toArrow()
    number = {lang: i for i, lang in enumerate(languages)}
    language = np.array([number[x] for x in table["lang"].to_pylist()], np.int64)
    return LanguageFilters.of(languages, table["gram"].to_numpy(), language)


def with_language(docs: DataFrame, filters: LanguageFilters | None, column: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Adds the language of ``text`` and a score from 0 to 1 to every row, with all other columns kept.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without filters. Only ``text`` is looked at, as a whole; columns
    with the names of the new ones are replaced.
    """
    base = docs.drop(column, score)
    state = base.withColumn(column, F.lit(UNDETERMINED)).withColumn(score, F.lit(0.0))
    if filters is None:
        return state
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    place = base.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(place).to_pylist():
                known = text and has_letter(text)
                found.append(shared.value.language_of(text.encode()) if known else (UNDETERMINED, 0.0))
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], batch.schema.names)

    return state.mapInArrow(scan, state.schema)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id; they are never learned from. False without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame, learn_docs: int = LEARN_DOCS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row.

    Learns from the documents that are not held out, so the rest show how
    good the predictions are. Repeated rows stay repeated; an empty table gives
    no rows.
    """
    docs = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    filters = learn(docs.where("not held_out and doc_id is not null"), learn_docs)
    return with_language(docs.drop("lang"), filters, score="score").select("doc_id", "held_out", "lang_pred", "score")
