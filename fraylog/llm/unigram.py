"""Token counts under a unigram tokenizer, without producing the tokens.

The best split of a word into pieces is found from left to right: the best
score of each prefix follows from those of shorter prefixes.  Words with a
common beginning share that work.  The distinct words of a batch are put in a
trie, each of whose nodes is scored once; a word's token count is read off its
last node.
"""

from __future__ import annotations

import math
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks the beginning of a word in the pieces.
WORD_START = "▁"
# Counted words that a worker remembers at most before it starts anew.
REMEMBERED = 400_000


def piece_scores(model_path: str) -> dict[str, float]:
    """Log probabilities of a model file's pieces by their rank, after Zipf's law.

    The file ranks its pieces by frequency but holds no unigram probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(texts) + 1)))
    return {t: -math.log(r) - total for r, t in enumerate(texts, 1)}


def count_tokens(words: set[str], scores: dict[str, float], longest: int) -> dict[str, int]:
    """Each word's number of pieces in its best-scoring split; ties take fewer pieces.

    A character that is no piece costs one token per UTF-8 byte.  Going through
    the words in order visits their trie depth first, so only the path from the
    root to the present node is kept.
    """
    unknown = 2 * min(scores.values(), default=-1.0)
    counts, last, best = {}, "", [(0.0, 0)]
    for word in sorted(words):
        marked = WORD_START + word
        shared = 0
        for a, b in zip(last, marked):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(marked) + 1):
            size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = best[end - 1]
            options = [] if marked[end - 1] in scores else [(score + size * unknown, tokens - size)]
            for start in range(max(0, end - longest), end):
                own = scores.get(marked[start:end])
                if own is not None:
                    score, tokens = best[start]
                    options.append((score + own, tokens - 1))
            best.append(max(options))
        counts[word] = -best[-1][1]
        last = marked
    return counts


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_words and n_tokens.

    Words are split at white space.  NULL and blank texts have no tokens.
    """
    longest = max(map(len, scores), default=1)
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    known: dict[str, int] = {}

    @F.arrow_udf("struct<n_words:long,n_tokens:long>")
    def counted(texts: pa.Array) -> pa.Array:
        words = [(t or "").split() for t in texts.to_pylist()]
        new = set(chain.from_iterable(words)).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(chain.from_iterable(words))
        known.update(count_tokens(new, shared.value, longest))
        return pa.StructArray.from_arrays(
            [pa.array(map(len, words), pa.int64()),
             pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())], ["n_words", "n_tokens"])

    return docs.select(F.col(id_col).alias("doc_id"), counted(text_col).alias("made")).select("doc_id", "made.*")
