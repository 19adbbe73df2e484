"""Token counts of a unigram tokenizer, without producing the tokens.

A unigram tokenizer splits text into the vocabulary pieces with the highest total score. For a count it is
enough to carry, for every position, the best score so far and how many pieces it took. An Aho-Corasick
automaton finds all pieces that end at a position in one pass over the text.

Ties and unknown characters follow the public unigram tokenizers: of equally good splits, the one whose
last piece starts first wins; a character without a piece of its own may also stand alone, at the lowest
score minus 10, and then counts one token for each of its UTF-8 bytes.

A piece may hold several spaces but none after a letter, so each distinct word, with all the spaces before
it, is split once per task and its count reused. Defined
results for odd input: NULL text has no tokens, empty text none either, and every character of a text
counts, however long; repeated rows count alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import text_chunks

WORD_START = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


def rank_scored_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with log probabilities by rank (Zipf's law).

    For models that store merge ranks instead of probabilities; control and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(pieces)}


class PieceCounter(dict):
    """Token counts by word, worked out on first use."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in scores if len(piece) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.pieces(word)
        return count

    def pieces(self, word: str) -> int:
        """Number of tokens in the best split of word."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best, count = [0.0], [0]
        for end, pieces in enumerate(ends):
            score, n, start = -math.inf, 0, end + 1
            for length, worth in pieces:
                at = end + 1 - length
                total = best[at] + worth
                if total > score or total == score and at < start:
                    score, n, start = total, count[at] + 1, at
            if word[end] not in self.single and best[end] + self.unknown > score:
                score, n = best[end] + self.unknown, count[end] + len(word[end].encode("utf-8", "replace"))
            best.append(score)
            count.append(n)
        return count[-1]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text. No piece holds a line feed, so lines can be told apart first."""
        if not text:
            return 0
        marked = text.replace(" ", WORD_START)
        if marked[0] != WORD_START:
            marked = WORD_START + marked
        parts = marked.replace(WORD_START, f" {WORD_START}")
        for _ in range(2):  # the first pass joins the marks of a run in pairs, the second joins the pairs
            parts = parts.replace(f"{WORD_START} {WORD_START}", WORD_START * 2)
        parts = parts.replace("\n", " \n ").split(" ")
        return sum(map(self.__getitem__, parts))


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of text under a unigram vocabulary (piece to log probability)."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(scores)
        for batch in batches:
            yield pd.Series([counter.text(t) for chunk in text_chunks(batch) for t in chunk], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """docs with n_tokens, the tokens of text."""
    return docs.withColumn("n_tokens", token_count(F.col("text"), scores))
