"""Token counts by a unigram model, worked out once per shared word beginning.

Texts are split at white space into pre-tokens. The distinct new pre-tokens of
a few hundred texts form a trie, which is walked depth first by taking them in
sorted order: only the nodes of the current word are held. Each node has the
forward score of its prefix, the best sum of piece scores that spells it, with
the number of pieces on that path. A node is computed from its ancestors, and
once for all words that begin alike. The count at a word's last node is stored
as its token count.

The pieces come from a vocabulary file whose order is its rank order. Scores
follow Zipf's law over the rank. Characters outside the vocabulary cost one
token per UTF-8 byte.

Texts never leave their partition. A task forgets its stored counts after
``REMEMBERED`` words and works them out again, so memory stays bounded and
counts do not change.

Defined results: null and empty texts have 0 tokens; repeated rows get equal
counts; other columns are carried along by ``count_tokens`` as they are.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlens.tables import read_table

# Task code travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Words whose count a task remembers, and texts whose new words share a trie.
REMEMBERED = 500_000
TEXTS_AT_ONCE = 500
#: Letters of one word whose nodes are held together.
PATH = 100_000
#: Log-probability of one byte of a character that no piece covers.
BYTE_SCORE = -25.0


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with their Zipf log-probabilities."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + 1) for rank in range(len(usable)))
    return {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(usable)}


class LetterScores(dict):
    """Score and tokens of single characters; those outside the vocabulary are spelt in bytes."""

    def __missing__(self, character: str) -> tuple[float, int]:
        size = len(character.encode("utf-8", "surrogatepass"))
        value = self[character] = (BYTE_SCORE * size, size)
        return value


class ForwardTrie:
    """Token counts of words, by forward scores that words with a common beginning share."""

    def __init__(self, pieces: dict[str, float], remembered: int = REMEMBERED, path: int = PATH):
        self.pieces = pieces
        self.letters = LetterScores({piece: (score, 1) for piece, score in pieces.items() if len(piece) == 1})
        self.longest = max(map(len, pieces), default=1)
        sizes: dict[str, set[int]] = {}
        for piece in pieces:
            if len(piece) > 1:
                sizes.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces with the same last two letters; no others are looked up.
        self.sizes = {ending: tuple(sorted(found)) for ending, found in sizes.items()}
        self.remembered = remembered
        self.path = path
        self.known: dict[str, int] = {}

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its words."""
        if len(self.known) > self.remembered:
            self.known.clear()
        self._walk(sorted(set().union(*texts) - self.known.keys()))
        return [sum(map(self.known.__getitem__, words)) for words in texts]

    def _walk(self, words: list[str]) -> None:
        """Visit the trie of the sorted words depth first and store the count at each word's end."""
        before, scores, tokens = "", [0.0], [0]
        for word in words:
            spelt = WORD_START + word
            shared = len(os.path.commonprefix((before, spelt)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for start in range(shared, len(spelt), self.path):
                if start > shared:  # a very long word: only the nodes that a piece can reach back to
                    del scores[: -self.longest], tokens[: -self.longest]
                self._extend(spelt, range(start + 1, min(start + self.path, len(spelt)) + 1), scores, tokens)
            self.known[word] = tokens[-1]
            before = spelt
            if len(scores) <= len(spelt):
                before, scores, tokens = "", [0.0], [0]

    def _extend(self, word: str, ends: range, scores: list[float], tokens: list[int]) -> None:
        """Add the nodes of the word's beginnings up to each of ``ends``; on a tie, fewer tokens."""
        piece_score, sizes, letters = self.pieces.get, self.sizes.get, self.letters
        for end in ends:
            score, size = letters[word[end - 1]]
            best, count = scores[-1] + score, tokens[-1] + size
            for length in sizes(word[max(0, end - 2) : end], ()):
                piece = piece_score(word[end - length : end]) if length <= end else None
                if piece is not None:
                    score = scores[-length] + piece
                    if score > best or (score == best and tokens[-length] + 1 < count):
                        best, count = score, tokens[-length] + 1
            scores.append(best)
            tokens.append(count)


def count_tokens(docs: DataFrame, pieces: dict[str, float], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """The documents with their token count in column ``into`` (replaced if it is there)."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf(LongType())
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = ForwardTrie(shared.value)
        for texts in batches:
            counts: list[int] = []
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                counts += trie.count([t.split() if t else [] for t in texts.iloc[first : first + TEXTS_AT_ONCE]])
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn(into, tokens(F.col(text)))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary defaults to the one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, load_pieces(path)).select("doc_id", "n_tokens")
