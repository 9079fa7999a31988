"""The languages of documents that may mix several.

Each language is a distribution over hashed byte trigrams of its words.  A
document is a mixture: every word comes from one language, chosen by the
document's proportions, which expectation-maximisation estimates.  Languages
enter the document's set one by one, the strongest first, as long as the
likelihood gained outweighs a penalty for each language more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from ticketlake.llm.words import chunks, letter_table, returning_memory, text_bytes

#: Words are runs of ASCII letters and anything beyond ASCII.
_LETTERS = letter_table(bytes(b for b in range(128) if not chr(b).isalpha()))
GRAM_BITS = 16
_ROUNDS = 12
#: Proportions are estimated for about so many bytes of text at a time.
_PART = 1 << 20


def _trigrams(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
    """The hashed trigram around each letter of a chunk, its place, and where words begin among them."""
    letters = _LETTERS[data[low:high]].astype(np.uint32)
    before, after = np.concatenate(([0], letters[:-1])), np.concatenate((letters[1:], [0]))
    starts = offsets[(offsets >= low) & (offsets < high)] - low
    before[starts] = 0
    after[starts[starts > 0] - 1] = 0
    at = np.flatnonzero(letters)
    codes = ((before << 16 | letters << 8 | after)[at].astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)
    return codes, at, np.flatnonzero(before[at] == 0)


def _row_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    total = np.zeros(1 << GRAM_BITS, np.int64)
    for low, high in chunks(data, _LETTERS):
        total += np.bincount(_trigrams(data, offsets, low, high)[0], minlength=len(total))
    return total


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` in order, and their log-probabilities of each hashed trigram.

    The table has ``2 ** GRAM_BITS`` rows and a column for each language,
    however many documents there are.  Rows without a language are left out.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                rows = batch.column(1).filter(pc.equal(batch.column(0), lang))
                totals[lang] = totals.get(lang, 0) + _row_counts(rows)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "gram", "n"])

    found = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
             .mapInArrow(returning_memory(count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["lang"].to_pylist()))
    totals = np.full((1 << GRAM_BITS, len(names)), 0.5)
    columns = np.searchsorted(names, found["lang"].to_numpy(zero_copy_only=False)) if names else []
    totals[found["gram"].to_numpy(), columns] += found["n"].to_numpy()
    return names, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _mixtures(words: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each row, and the log-likelihood.

    ``words`` has the likelihood of each word under each language; every row has
    words.  Languages go down, words and rows across.
    """
    share = allowed / allowed.sum(axis=0)
    counts = np.diff(np.append(first, words.shape[1]))
    row = np.repeat(np.arange(len(first)), counts)
    for step in range(rounds + 1):
        joint = share.take(row, axis=1)
        joint *= words
        total = joint.sum(axis=0)
        if step == rounds:
            return share, np.add.reduceat(np.log(total), first)
        joint /= total
        share = np.add.reduceat(joint, first, axis=1) / counts


def _select(words: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Each row's proportions over the set of languages with the best penalised likelihood."""
    counts = np.diff(np.append(first, len(words)))
    words = np.ascontiguousarray(words.T)
    full, full_fit = _mixtures(words, first, np.ones((len(words), len(first))))
    order = np.argsort(-full, axis=0, kind="stable")
    rank = np.argsort(order, axis=0, kind="stable")
    cost = penalty * np.log(counts + 1)
    best, chosen = full_fit - len(words) * cost, full.copy()
    for size in range(1, len(words)):
        # A word's likelihood is 1 at most, so a set can't fit better than 0 less its penalty.
        going = np.flatnonzero(-size * cost >= best)
        if not len(going):
            break
        some = words if len(going) == len(first) else words[:, np.repeat(-size * cost >= best, counts)]
        begins = np.cumsum(counts[going]) - counts[going]
        # The proportion of a single language is known.
        share, fit = _mixtures(some, begins, (rank[:, going] < size).astype(float), _ROUNDS if size > 1 else 0)
        fit -= size * cost[going]
        better = fit >= best[going]
        chosen[:, going[better]], best[going[better]] = share[:, better], fit[better]
    return chosen.T


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                       penalty: float = 2.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language of the document's set to its proportion,
    ``lang_pred`` is the strongest (the first by name among equals) and ``score``
    its proportion.  Texts that are null or without a letter, and all texts if no
    language was learned, get ``und``, 0 and an empty map.  Columns of
    ``docs`` with these names are replaced.
    """
    names, table = model
    sent = docs.sparkSession.sparkContext.broadcast(table)
    kept = docs.drop("lang_pred", "score", "languages")

    def proportions(texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        likelihoods, starts = [np.zeros((0, len(names)))], [np.zeros(0, np.int64)]
        for low, high in chunks(data, _LETTERS):
            codes, at, begins = _trigrams(data, offsets, low, high)
            if len(begins):
                logs = np.stack([np.add.reduceat(sent.value[codes, i], begins) for i in range(len(names))], axis=1)
                likelihoods.append(np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60.0)))
                starts.append(at[begins] + low)
        words, first = np.concatenate(likelihoods), np.searchsorted(np.concatenate(starts), offsets)
        some = np.flatnonzero(np.diff(first))
        out = np.zeros((len(texts), len(names)))
        if len(some):
            out[some] = _select(words, first[:-1][some], penalty)
        return out

    def identify(batches):
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text_col))
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            shares = np.zeros((len(texts), len(names)))
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // _PART if len(texts) else []
            for part in np.unique(sizes):
                rows = np.flatnonzero(sizes == part)
                if names:
                    shares[rows] = proportions(texts.slice(rows[0], len(rows)))
            shares[~readable] = 0
            known = shares.sum(axis=1) > 0 if names else np.zeros(len(texts), bool)
            top = shares.argmax(axis=1) if names else np.zeros(len(texts), int)
            pred = [names[i] if k else "und" for i, k in zip(top, known)]
            score = np.minimum(1.0, shares.max(axis=1)) if names else np.zeros(len(texts))
            sets = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 0.01)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pred, pa.string()), pa.array(score), pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names, "lang_pred", "score", "languages"])

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.MapType(T.StringType(), T.DoubleType()))])
    return kept.mapInArrow(returning_memory(identify), schema)
