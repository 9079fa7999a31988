"""Scores of texts under a word n-gram model of the corpus.

The model is a weighted automaton.  Its states are histories: the root and
every training word.  A word pair seen in training is an arc from its first
word with the smoothed probability of the second; every other word leaves a
state by its failure arc, which costs the state's backoff weight and goes on
from the root.  A text is scored in one pass from left to right that carries
the state and adds up the weights.

The model grows with the corpus and is never sent whole to a task.  Texts are
dealt into blocks; a block asks for the counts of just the words and pairs it
holds.  Requests travel packed, one row for each block and range of hashes that
meet, so never more rows than words and pairs.  The task that gets a range adds up
the counts of all blocks and answers each.  Asking and scoring are one job that
reads the same shuffled texts twice.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.llm.words import NON_SPACE, mix, returning_memory, word_runs, words_of

_END = np.uint64(0x5EED0FED0C0DE5ED)
#: Hashes of words lie below, those of word pairs from here on.
_PAIRS = 1 << 61


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end after each text, and where each text begins."""
    words = words_of(texts, NON_SPACE)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


class _Grams:
    """The tokens of a block's texts and their distinct words and pairs, by hash.

    ``known`` is sorted.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        tokens, self.first = _tokens(texts)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.first))
        pairs = word_runs(tokens, 2)
        self.second = np.flatnonzero(self.rows[1:] == self.rows[:-1]) + 1
        pairs = (pairs[self.second - 1] >> np.uint64(3)) * np.uint64(7) + np.uint64(_PAIRS)
        self.known, self.index = np.unique(np.concatenate([mix(tokens) >> np.uint64(3), pairs]), return_inverse=True)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each of ``known`` occurs in the chosen rows."""
        weights = np.concatenate([chosen[self.rows], chosen[self.rows[self.second]]])
        return np.bincount(self.index[weights], minlength=len(self.known)).astype(np.int32)

    def ranges(self, parts: int) -> np.ndarray:
        """Where each of ``parts`` equal ranges of hashes begins in ``known``."""
        edges = [np.uint64((i << 64) // parts) for i in range(1, parts)]
        return np.concatenate(([0], np.searchsorted(self.known, np.array(edges, np.uint64)), [len(self.known)]))


def _packed(known: np.ndarray) -> bytes:
    """Sorted hashes as differences, first all lowest bytes, last all highest.

    The high bytes are zero, so the shuffle compresses them away.
    """
    return np.diff(known, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(parts.T).view(np.uint64).ravel(), dtype=np.uint64)


def _squeezed(counts: np.ndarray) -> bytes:
    return pa.compress(counts.tobytes(), "zstd", asbytes=True)


def _restored(packed: pa.Scalar, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), count * np.dtype(kind).itemsize, "zstd"), kind)


def _log(values: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log10(values)


def _word_counts(batches):
    """Each batch's distinct training words with their counts, and under a null word the bytes of all its texts."""
    for batch in batches:
        texts = batch.column("text")
        size = pc.sum(pc.binary_length(texts)).as_py() or 0
        known, counts = np.unique(_tokens(texts.filter(batch.column("training")))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([None, *known.view(np.int64).tolist()], pa.int64()),
                                          pa.array(np.insert(counts, 0, size), pa.int64())], ["word", "n"])


def _traverse(tokens: list[int], size: int, arcs: dict[int, float], root: list[float], failure: list[float]) -> float:
    """The log-probability of one text; a state is the index of the word read last.

    ``arcs`` has the weight of each arc under ``state * size + word``.
    """
    total, state = root[tokens[0]], tokens[0]
    for word in tokens[1:]:
        weight = arcs.get(state * size + word)
        total += failure[state] + root[word] if weight is None else weight
        state = word
    return total


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                backoff: float = 0.7, block_bytes: int = 6 << 20) -> DataFrame:
    """``(id, training, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    The model learns from the rows for which ``training`` holds.  Tokens are
    words in lower case (A-Z) and one end of text; null texts are empty.
    ``base_score`` is the log10 probability under word frequencies with half a
    count added, ``score`` that under the automaton.  ``backoff`` is the
    share of the word frequencies in a state's probabilities; the rest goes to the
    pairs seen there.  In both scores, the words never seen in training are one further type; the automaton gives it
    the share of training words seen once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.col(text_col).alias("text"))
    words = texts.select("training", "text").mapInArrow(returning_memory(_word_counts), "word long, n long")
    word = F.col("word").isNotNull()
    size, tokens, types, singles = (x or 0 for x in words.groupBy("word").agg(F.sum("n").alias("n")).agg(
        F.sum(F.when(~word, F.col("n"))), F.sum(F.when(word, F.col("n"))), F.count_if(word),
        F.count_if(word & (F.col("n") == 1))).first())
    unseen = (singles + 0.5) / (tokens + 1) if tokens else 1.0
    blocks = max(1, math.ceil(size / block_bytes))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def request(key, group):
        grams = _Grams(group["text"])
        counts = grams.counts(group["training"].to_numpy())
        edges = grams.ranges(blocks)
        some = np.flatnonzero(np.diff(edges))
        return pa.table({
            "block": pa.array(np.full(len(some), key[0].as_py()), pa.int32()), "part": pa.array(some, pa.int32()),
            "grams": pa.array([_packed(grams.known[edges[i]:edges[i + 1]]) for i in some], pa.binary()),
            "counts": pa.array([_squeezed(counts[edges[i]:edges[i + 1]]) for i in some], pa.binary())})

    def answer(key, group):
        grams = [_unpacked(x.as_buffer()) for x in group["grams"]]
        counts = np.concatenate([_restored(x, len(g), np.int32) for x, g in zip(group["counts"], grams)])
        known, index = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(index, counts, len(known)).astype(np.int64)
        edges = np.cumsum([0, *map(len, grams)])
        found = totals[index]
        packed = [_squeezed(found[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({"block": group["block"], "part": group["part"], "totals": pa.array(packed, pa.binary())})

    answers = (dealt.groupBy("block").applyInArrow(request, "block int, part int, grams binary, counts binary")
               .groupBy("part").applyInArrow(answer, "block int, part int, totals binary"))

    def score(texts, found):
        grams = _Grams(texts["text"])
        edges = grams.ranges(blocks)
        totals = np.zeros(len(grams.known), np.int64)
        for part, packed in zip(found["part"].to_pylist(), found["totals"]):
            low, high = edges[part], edges[part + 1]
            totals[low:high] = _restored(packed, int(high - low), np.int64)
        n = len(grams.rows)
        words, pairs = grams.index[:n], grams.index[n:]
        base = np.log10((totals[words] + 0.5) / (tokens + 0.5 * (types + 1)))
        share = np.where(totals > 0, totals * (1 - unseen) / max(tokens, 1), unseen)
        root, failure = _log(share), np.where(totals > 0, math.log10(backoff), 0.0)
        arc, at = np.unique(pairs[totals[pairs] > 0], return_index=True)
        ends = grams.second[totals[pairs] > 0][at]
        state, word = words[ends - 1], words[ends]
        weights = _log((1 - backoff) * totals[arc] / totals[state] + backoff * share[word])
        arcs = dict(zip((state * len(totals) + word).tolist(), weights.tolist()))
        root, failure, read = root.tolist(), failure.tolist(), words.tolist()
        bounds = grams.first.tolist()
        scores = [_traverse(read[a:b], len(totals), arcs, root, failure) for a, b in zip(bounds[:-1], bounds[1:])]
        total = lambda values: np.add.reduceat(values, grams.first[:-1])
        return pa.table({
            "id": texts["id"], "training": texts["training"], "n_tokens": np.diff(grams.first).astype(np.int64),
            "n_known": total((totals[words] > 0).astype(np.int64)), "train_tokens": np.full(len(texts), tokens, np.int64),
            "base_score": total(base), "score": pa.array(scores, pa.float64())})

    kind = dealt.schema["id"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
