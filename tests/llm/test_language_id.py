import os
import zlib

import numpy as np

from fleetwatch.llm.language_id import LanguageFilters, document_languages, n_grams, with_language


def test_filters_hold_what_they_were_given():
    rng = np.random.default_rng(1)
    grams = rng.choice(1 << 32, 6000, replace=False)
    language = rng.integers(0, 11, 6000)  # more languages than one byte has bits
    filters = LanguageFilters.of([f"l{i}" for i in range(11)], grams, language)
    places = filters._places(grams, len(filters.masks).bit_length() - 1)
    known = np.bitwise_and.reduce([filters.masks[p] for p in places])
    bits = np.unpackbits(known, axis=1, bitorder="little")
    assert bits[np.arange(6000), language].all()
    others = (bits.sum() - 6000) / 6000 / 10
    assert abs(others - filters.false_positives.mean()) < 0.01 and others < 0.02


def test_n_grams_by_hand():
    assert [int(g).to_bytes(4, "big") for g in n_grams(b"7 A, bc!")] == [b"  a ", b" a b", b"a bc", b" bc "]
    assert len(n_grams(b"")) == 0


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    got = document_languages(docs.withColumn("score", docs.n_chars)).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held) > 200


def test_odd_texts(spark):
    rows = [(i, "der Hund und die Katze " * 3, "de") for i in range(9)] + [(i, "the dog and the cat " * 3, "en") for i in range(9, 20)]
    odd = [(20, None, "en"), (21, "", "de"), (22, "12 + 3 ··· “”", "de"), (23, "Hund", None), (23, "Hund", None), (None, "cat", "en"), (24, "x", None), (25, "the dog " * 100_000, "de")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = [(r.doc_id, r.lang_pred) for r in document_languages(docs).collect()]
    assert len(got) == 28 and got.count((23, "de")) == 2
    found = dict(got)
    assert [found[i] for i in (20, 21, 22)] == ["und"] * 3
    assert found[None] == "en" and found[25] == "en" and found[24] in ("de", "en")
    assert document_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in with_language(docs.withColumn("lang_pred", docs.text), None).collect()} == {"und"}
