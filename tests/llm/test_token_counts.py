import math
import random

from fleetwatch.llm.token_counts import PrefixTrie, piece_scores, token_counts

PIECES = {"▁": -2.0, "a": -1.5, "b": -2.5, "ab": -2.0, "▁a": -1.0, "ba": -2.2, "abab": -4.0, "▁ab": -3.0}


def slow_count(word, pieces, byte_score):
    marked = "▁" + word
    best = [(0.0, 0)]
    for end in range(1, len(marked) + 1):
        n = len(marked[end - 1].encode())
        ways = [(best[end - 1][0] + n * byte_score, best[end - 1][1] - n)]
        ways += [
            (best[start][0] + pieces[marked[start:end]], best[start][1] - 1)
            for start in range(end)
            if marked[start:end] in pieces
        ]
        best.append(max(ways))
    return -best[-1][1]


def test_trie_matches_plain_search():
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(500)]
    for max_nodes in (100_000, 20):
        trie = PrefixTrie(PIECES, max_nodes)
        assert [trie[w] for w in words] == [slow_count(w, PIECES, trie.byte_score) for w in words]


def test_counts_of_documents(spark):
    texts = [None, "", "  ", "ab ab\nba", "a" * 5000, "é", "ab ab\nba"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    byte_score = PrefixTrie(PIECES).byte_score
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs, PIECES).collect()}
    assert got == {
        i: (len((t or "").split()), sum(slow_count(w, PIECES, byte_score) for w in (t or "").split()))
        for i, t in enumerate(texts)
    }


def test_stored_vocabulary(spark):
    texts = ["the water and the land are wide", None, "", "der Fluss 漢\U0001f600", "the water"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    pieces = piece_scores(docs)
    assert len(pieces) > 30_000
    assert math.isclose(sum(map(math.exp, pieces.values())), 1)
    assert math.isclose(pieces["▁the"] - pieces["▁are"], math.log(4 / 2))
    assert piece_scores(docs.repartition(3)) == pieces
    trie = PrefixTrie(pieces)
    assert [trie[w] for w in ("the", "are", "der", "water")] == [1, 1, 1, 1]


def test_scores_without_texts_are_equal(spark):
    pieces = piece_scores(spark.createDataFrame([], "text string"))
    assert len(set(pieces.values())) == 1


def test_words_are_cut_in_bounded_portions(spark, monkeypatch):
    docs = spark.createDataFrame([("the water of the sea",), ("the sea",)], "text string").coalesce(1)
    whole = piece_scores(docs)
    monkeypatch.setattr("fleetwatch.llm.token_counts.MAX_WORDS", 1)
    assert piece_scores(docs) == whole
