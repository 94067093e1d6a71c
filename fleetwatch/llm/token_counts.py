"""Token counts under a unigram vocabulary, computed once per shared word prefix."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # marks the start of a word in the vocabulary
MAX_WORDS = 250_000  # distinct words that a task holds before it cuts them into pieces


def load_vocabulary(model_file: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """A sentencepiece vocabulary, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _piece_counts(docs: DataFrame, vocabulary: sentencepiece.SentencePieceProcessor, text_col: str) -> dict[int, int]:
    """How often each piece, by its id, occurs in the texts as the vocabulary itself cuts them.

    Each task cuts a distinct word once for all its occurrences and passes on
    one row for each piece.
    """
    n_pieces = vocabulary.get_piece_size()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.serialized_model_proto())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals = np.zeros(n_pieces, np.int64)
        words: Counter[str] = Counter()

        def cut() -> None:
            cuts = model.encode(list(words), num_threads=1)
            times = np.repeat(np.fromiter(words.values(), np.int64), [len(c) for c in cuts])
            np.add.at(totals, np.fromiter(chain.from_iterable(cuts), np.int64), times)
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").split())
                if len(words) > MAX_WORDS:
                    cut()
        cut()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["piece", "n"])

    counts = docs.select(F.col(text_col)).mapInArrow(scan, "piece long, n long")
    return {r.piece: r.n for r in counts.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def piece_scores(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with their unigram log probabilities in the texts of ``docs``.

    A merge vocabulary stores no probabilities, so they are estimated from how
    often each piece occurs in all texts. Every piece counts once more than it
    occurs, which leaves unseen ones possible; the probabilities sum to 1.
    """
    model = load_vocabulary(model_file)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    counts = _piece_counts(docs, model, text_col)
    total = sum(counts.get(i, 0) + 1 for i in usual)
    return {model.id_to_piece(i): math.log((counts.get(i, 0) + 1) / total) for i in usual}


class PrefixTrie(dict):
    """Maps words to token counts; words share the forward scores of their common prefixes.

    Each node of the trie stands for a prefix and holds the best score of any
    way to cut it into pieces, and that way's number of pieces. A word's end
    stores its count. Characters outside the vocabulary count one token for
    each UTF-8 byte. Of equally good ways the one with fewer tokens counts.
    """

    def __init__(self, pieces: Mapping[str, float], max_nodes: int = 1_000_000) -> None:
        super().__init__()
        self.pieces = pieces
        self.max_nodes = max_nodes
        self.byte_score = min(pieces.values(), default=0.0) - 10.0
        endings: dict[str, set[int]] = {}
        for piece in pieces:
            if len(piece) > 1:
                endings.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the longer pieces by their last two characters.
        self.endings = {ending: sorted(lengths) for ending, lengths in endings.items()}
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self.nodes: dict[tuple[int, str], int] = {}
        self.scores = [0.0]
        self.tokens = [0]

    def __missing__(self, word: str) -> int:
        if len(self.scores) > self.max_nodes:
            self._clear()  # bounds memory; counts stay the same
        marked = SPACE + word
        nodes, node, path = self.nodes, 0, [0]
        for end, char in enumerate(marked, 1):
            step = node, char
            node = nodes.get(step)
            if node is None:
                node = nodes[step] = len(self.scores)
                self._forward(marked, end, path)
            path.append(node)
        self[word] = count = self.tokens[node]
        return count

    def _forward(self, word: str, end: int, path: list[int]) -> None:
        """Appends the best score and count over the last piece of ``word[:end]``."""
        scores, tokens, pieces = self.scores, self.tokens, self.pieces
        char = word[end - 1]
        before = path[end - 1]
        single = pieces.get(char)
        if single is None:
            n_bytes = len(char.encode())
            best, count = scores[before] + n_bytes * self.byte_score, tokens[before] + n_bytes
        else:
            best, count = scores[before] + single, tokens[before] + 1
        if end > 1:
            for length in self.endings.get(word[end - 2 : end], ()):
                if length > end:
                    break
                piece = pieces.get(word[end - length : end])
                if piece is not None:
                    before = path[end - length]
                    score = scores[before] + piece
                    if score > best or (score == best and tokens[before] < count - 1):
                        best, count = score, tokens[before] + 1
        scores.append(best)
        tokens.append(count)


def token_counts(
    docs: DataFrame, pieces: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Words are separated by Unicode white space and counted on their own. A
    null or empty text has no tokens; repeated rows stay repeated; other
    columns are ignored. Each task reads its texts once and keeps one trie of
    the distinct words it has met, up to a fixed number of nodes, so nothing
    is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                split = (text.as_py() or "").split()
                words.append(len(split))
                tokens.append(sum(map(trie.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_tokens long"
    )
