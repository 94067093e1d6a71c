"""Document quality learned by co-training: one view of the words, one of the page around them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.words import split_words
from fleetwatch.workspace import materialize

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 8_000
#: Confident documents that each view passes to the other in a round, at most, for either answer.
EXCHANGED = 500
ROUNDS = 2
TAUGHT_WEIGHT = 0.2  # of such a document beside a labelled one
STEM_BYTES = (4, 6, 8)  # words count by their beginnings, which inflected and compound forms share
LEAST_Z = 4.0  # stems that tell good from bad documents by fewer standard errors have no weight
LEAST_GOOD = 0.5  # calibrated score from which a document is kept
LOST_GOOD = 0.01  # part of the good documents that may fall below it, so that few bad ones stay above
HELD_OUT = 0.2  # part of the labelled sample that calibrates the views

_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_REST = bytes([9, 10, 11, 12, 13, 32, *b".,", *range(128, 256)])


def stems(words: set[bytes]) -> set[bytes]:
    return {w[:n] for n in STEM_BYTES for w in words}


def page_traits(text: bytes, n_words: int, n_distinct: int, lang: str | None, source: str | None) -> dict[str, float]:
    """Metadata and layout of a document: origin, length, and what kinds of characters fill it."""
    size = len(text) or 1
    kinds = {
        "capitals": size - len(text.translate(None, _CAPITALS)),
        "digits": size - len(text.translate(None, _DIGITS)),
        "symbols": len(text.translate(None, _CAPITALS + _SMALL + _DIGITS + _REST)),
    }
    traits = {f"{kind} per character": 5 * np.sqrt(n / size) for kind, n in kinds.items()} if text else {}
    return traits | {
        "length": np.log1p(n_words) / 5,
        "distinct words": 3 * n_distinct / max(1, n_words),
        "few distinct words": float(3 * n_distinct < n_words),
        "lines per word": np.sqrt(text.count(b"\n") / max(1, n_words)),
        f"language {lang}": 0.2,
        f"source {source}": 0.2,
    }


@dataclass
class LinearView:
    """A logistic regression over named features."""

    weights: dict[str | bytes, float]
    bias: float

    def score(self, features: dict | set) -> float:
        w = self.weights
        if isinstance(features, dict):
            return self.bias + sum(w[f] * x for f, x in features.items() if f in w)
        return self.bias + sum([w[f] for f in features if f in w])


@dataclass
class QualityModel:
    """Two views, and how much each counts in the calibrated sum."""

    words: LinearView
    page: LinearView
    word_factor: float = 1.0
    page_factor: float = 1.0
    offset: float = 0.0

    def scores(self, text: bytes | None, lang: str | None, source: str | None) -> tuple[float, float]:
        text = text or b""
        words = split_words(text)
        distinct = set(words)
        return self.words.score(stems(distinct)), self.page.score(page_traits(text, len(words), len(distinct), lang, source))

    def probability(self, text: bytes | None, lang: str | None, source: str | None) -> float:
        words, page = self.scores(text, lang, source)
        return float(_sigmoid(self.offset + self.word_factor * words + self.page_factor * page))


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    target: np.ndarray,
    n: int,
    decay: float,
    weight: np.ndarray | float = 1.0,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse (row, column, value) entries by Adam's rule."""
    w, bias = np.zeros(n + 1), 0.0
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, w[columns] * values, len(target)) + w[n]
        error = weight * (_sigmoid(margin) - target) / len(target)
        slope = np.bincount(columns, error[rows] * values, n + 1)
        slope[n] = error.sum()
        slope[:n] += decay * w[:n] / len(target)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    bias = float(w[n])
    return w[:n], bias


def _arrow_rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes | None, str | None, str | None]]:
    """Text, language and source of every row."""
    origin = (batch.column(batch.schema.get_field_index(c)) for c in ("lang", "source"))
    text = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
    return zip((t.as_py() for t in text), *(c.to_pylist() for c in origin))


def _examples(docs: DataFrame, chosen: DataFrame, weight: float = 1.0) -> DataFrame:
    """Stores the texts of the documents in ``chosen`` (``doc_id``, ``good``), a bounded set."""
    read = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", F.lit(weight).alias("weight"), "text", "lang", "source")
    return materialize(read, "quality-examples")


def _telling_stems(examples: DataFrame) -> pa.Table:
    """``stem`` and log ``ratio`` of the stems that good and bad documents hold to clearly different shares.

    All stems are counted by Spark; only the telling ones leave it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0.0: Counter(), 1.0: Counter()}
        for batch in batches:
            for good, (text, *_) in zip(batch.column("good").to_pylist(), _arrow_rows(batch)):
                counts[good].update(stems(set(split_words(text))))
        for good, n in counts.items():
            columns = [pa.array(n, pa.binary()), pa.array(n.values(), pa.int64()), pa.repeat(good, len(n))]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "n", "good"])

    def documents(n: Column) -> tuple[Column, Column]:
        return F.sum(n * F.col("good")).alias("good"), F.sum(n * (1 - F.col("good"))).alias("bad")

    totals = examples.agg(*documents(F.lit(1))).first()
    good, bad = (max(1.0, n or 0.0) for n in totals)
    counts = examples.mapInArrow(scan, "stem binary, n long, good double").groupBy("stem").agg(*documents(F.col("n")))
    share = (F.col("good") + F.col("bad")) / (good + bad)
    spread = F.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    ratio = F.log((F.col("good") + 1) / (good + 2)) - F.log((F.col("bad") + 1) / (bad + 2))
    telling = F.abs(F.col("good") / good - F.col("bad") / bad) >= LEAST_Z * F.greatest(spread, F.lit(1e-9))
    return counts.where(telling).select("stem", F.abs(ratio).alias("ratio")).orderBy("stem").toArrow()


def _fit_words(examples: DataFrame) -> LinearView:
    """Stems enter by their squared log ratios, so one that only bad documents hold outweighs many common ones.

    Which stems are telling is counted in labelled examples alone.
    """
    table = _telling_stems(examples.where("weight = 1"))
    names = table["stem"].to_pylist()
    size = table["ratio"].to_numpy() ** 2
    place = {name: i for i, name in enumerate(names)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[s] for s in stems(set(split_words(text))) if s in place] for text, *_ in _arrow_rows(batch)]
            columns = [batch.column("good"), batch.column("weight"), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["good", "weight", "stems"])

    read = examples.mapInArrow(scan, "good double, weight double, stems array<int>").toArrow()
    rows = np.repeat(np.arange(len(read)), pc.list_value_length(read["stems"]).to_numpy())
    columns = pc.list_flatten(read["stems"]).to_numpy()
    w, bias = _fit(rows, columns, size[columns], read["good"].to_numpy(), len(names), 1.0, read["weight"].to_numpy())
    return LinearView({n: float(x) for n, x in zip(names, w * size) if abs(x) > 1e-3}, bias)


def _fit_page(examples: DataFrame) -> LinearView:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traits = []
            for text, lang, source in _arrow_rows(batch):
                words = split_words(text)
                traits.append(list(page_traits(text or b"", len(words), len(set(words)), lang, source).items()))
            columns = [batch.column("good"), batch.column("weight"), pa.array(traits, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["good", "weight", "traits"])

    read = examples.mapInArrow(scan, "good double, weight double, traits map<string,double>").toArrow()
    traits = read["traits"].to_pylist()
    names = sorted({n for t in traits for n, _ in t})
    place = {n: i for i, n in enumerate(names)}
    rows = np.repeat(np.arange(len(traits)), [len(t) for t in traits])
    columns = np.array([place[n] for t in traits for n, _ in t], dtype=int)
    values = np.array([x for t in traits for _, x in t], dtype=float)
    w, bias = _fit(rows, columns, values, read["good"].to_numpy(), len(names), 0.01, read["weight"].to_numpy())
    return LinearView(dict(zip(names, map(float, w))), bias)


def _view_scores(docs: DataFrame, model: QualityModel, key: str) -> DataFrame:
    """``key`` and the scores of both views, ``words`` and ``page``, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.scores(*row) for row in _arrow_rows(batch)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scores.T.copy())], [key, "words", "page"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text", "lang", "source").mapInArrow(scan, f"{key} {kind}, words double, page double")


def _confident(docs: DataFrame, known: DataFrame, passed: list[DataFrame], model: QualityModel, exchanged: int) -> list[DataFrame]:
    """Unlabelled documents about which one view is surest and the other agrees.

    Every unlabelled document is scored. Returns what the word view and what
    the page view teach beyond what they ``passed`` on before.
    """
    scored = _view_scores(docs, model, "doc_id")
    scored = materialize(scored.join(known, "doc_id", "left_anti").where("doc_id is not null"), "quality-scores")
    taught = []
    for view, other, earlier in (("words", "page", passed[0]), ("page", "words", passed[1])):
        new = scored.join(earlier, "doc_id", "left_anti")
        good = new.where((F.col(view) > 1) & (F.col(other) > 0)).orderBy(F.desc(view), "doc_id").limit(exchanged)
        bad = new.where((F.col(view) < -1) & (F.col(other) < 0)).orderBy(view, "doc_id").limit(exchanged)
        answers = good.select("doc_id", F.lit(1.0).alias("good")).unionByName(bad.select("doc_id", F.lit(0.0).alias("good")))
        taught.append(materialize(answers, "quality-answers"))
    return taught


def _calibrate(model: QualityModel, check: DataFrame, lost_good: float) -> None:
    """Weighs the views on labelled documents that neither has learned from.

    The sum is then moved so that the cut-off loses the share ``lost_good`` of
    the good ones.
    """
    table = _view_scores(check, model, "good").toArrow()
    target, n = table["good"].to_numpy(), len(table)
    if len(set(target)) < 2:
        return
    scores = np.column_stack([table["words"].to_numpy(), table["page"].to_numpy()])
    weights, offset = _fit(np.repeat(np.arange(n), 2), np.tile([0, 1], n), scores.ravel(), target, 2, decay=0.01)
    model.word_factor, model.page_factor = map(float, weights)
    model.offset = offset - float(np.quantile((scores @ weights + offset)[target == 1], lost_good))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    rounds: int = ROUNDS,
    exchanged: int = EXCHANGED,
    lost_good: float = LOST_GOOD,
) -> QualityModel | None:
    """Co-trains the two views.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a good document has
    quality 1 and is not toxic. Rows without a quality are not labels, a null
    ``toxic`` counts as 0, and of contradicting labels the bad one holds. At
    most ``sample_rows`` labelled documents are read, chosen by hash. In each
    round every unlabelled document is scored, and each view passes its surest
    new answers to the other, which keeps those of earlier rounds. Labelled
    documents held out from both views then weigh the views against each other
    and set the cut-off, which loses the share ``lost_good`` of good ones.
    Documents that repeat an id are examples of their own.

    Returns None if the labels name no good or no bad document.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    answer = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1.0).otherwise(0.0)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min(answer).alias("good"))
    sample = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "quality-sample")
    examples = _examples(docs, sample)
    held = F.pmod(F.xxhash64(F.lit("held out"), F.col("doc_id")), F.lit(1000)) < 1000 * HELD_OUT
    both = examples.groupBy(held.alias("held")).agg(F.count_distinct("good").alias("answers")).collect()
    answers = {r["held"]: r["answers"] for r in both}
    if examples.agg(F.count_distinct("good")).first()[0] < 2:
        return None
    enough = answers.get(True) == answers.get(False) == 2
    own, check = (examples.where(~held), examples.where(held)) if enough else (examples, examples)
    for_words, for_page = own, own
    model = QualityModel(_fit_words(own), _fit_page(own))
    passed = [sample.limit(0), sample.limit(0)]
    for _ in range(rounds):
        by_words, by_page = _confident(docs, known, passed, model, exchanged)
        passed = [passed[0].unionByName(by_words), passed[1].unionByName(by_page)]
        for_words = for_words.unionByName(_examples(docs, by_page, TAUGHT_WEIGHT))
        for_page = for_page.unionByName(_examples(docs, by_words, TAUGHT_WEIGHT))
        model = QualityModel(_fit_words(for_words), _fit_page(for_page))
    _calibrate(model, check, lost_good)
    return model


def with_quality(docs: DataFrame, model: QualityModel | None, column: str = "p_good") -> DataFrame:
    """Adds the probability that a document is good to every row, with all columns kept.

    Null and empty texts are judged by what is known of them: their length of
    none, language and source. Repeated rows stay repeated. Without a model
    every document has 1.
    """
    base = docs.drop(column)
    state = base.withColumn(column, F.lit(1.0))
    if model is None:
        return state
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.probability(*row) for row in _arrow_rows(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], batch.schema.names)

    return state.mapInArrow(scan, state.schema)


def drop_rejected(docs: DataFrame, labels: DataFrame, least: float = LEAST_GOOD) -> DataFrame:
    """The documents that are good with probability ``least`` or more, with all their columns."""
    column = "p_good"
    while column in docs.columns:
        column = f"_{column}"
    return with_quality(docs, train(docs, labels), column).where(F.col(column) >= least).drop(column)
