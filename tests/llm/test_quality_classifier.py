import random

from fleetwatch.llm import quality_classifier
from fleetwatch.llm.quality_classifier import drop_rejected, train, with_quality

DOCS = "doc_id long, text string, lang string, source string, p_good string, good string"
LABELS = "doc_id long, quality int, toxic int"


def corpus(n, seed):
    """Made-up texts: good ones, tables of symbols, and ones that hold an invented slur."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        kind = rng.choice(["good", "good", "junk", "toxic"])
        words = ["".join(rng.choices("aeiklmnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 120))]
        if kind == "junk":
            words = [w + " ||" for w in words[:5]] * 12
        if kind == "toxic":
            words.insert(rng.randrange(len(words)), rng.choice(["grubbix", "grubbixen"]))
        docs.append((i, " ".join(words), rng.choice(["en", "de", None]), f"s{i % 3}", "x", "x"))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = corpus(1500, 1)
    table = spark.createDataFrame(docs, DOCS)
    model = train(table, spark.createDataFrame(labels[:900], LABELS), rounds=1, exchanged=50)
    scores = {r.doc_id: r.p_good for r in with_quality(table, model).collect()}
    right = [(scores[i] >= 0.5) == (quality == 1 and toxic == 0) for i, quality, toxic in labels[900:]]
    assert sum(right) > 0.95 * len(right)


def test_answers_of_earlier_rounds_are_kept(spark, monkeypatch):
    docs, labels = corpus(900, 4)
    learned, fit = [], quality_classifier._fit_words

    def record(examples):
        learned.append({r.doc_id for r in examples.where("weight < 1").collect()})
        return fit(examples)

    monkeypatch.setattr(quality_classifier, "_fit_words", record)
    train(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels[:500], LABELS), rounds=2, exchanged=10)
    none, first, second = learned
    assert not none and first and first < second
    assert second <= {i for i, *_ in labels[500:]}


def test_odd_rows_pass_through(spark):
    docs, labels = corpus(300, 2)
    docs += [(None,) * 6, (900, "", "en", None, "x", "x"), (900, "", "en", None, "x", "x"), (901, "wort " * 50_000, "de", "s", "x", "x")]
    labels += [(None, 1, 0), (900, None, None), (5, 0, 0), (5, 1, None), (10**6, 1, 0)]
    table = spark.createDataFrame(docs, DOCS)
    kept = drop_rejected(table, spark.createDataFrame(labels, LABELS))
    assert kept.schema == table.schema
    assert 0 < kept.count() < len(docs)


def test_without_labels_all_documents_stay(spark):
    table = spark.createDataFrame(corpus(20, 3)[0], DOCS)
    assert drop_rejected(table, spark.createDataFrame([], LABELS)).count() == 20
    assert drop_rejected(table.limit(0), spark.createDataFrame([], LABELS)).count() == 0
