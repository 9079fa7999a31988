"""Toxicity of texts by a weighted lexicon.

The lexicon is learned from labelled texts: whole words and word beginnings
that occur in toxic texts and hardly elsewhere.  Of terms that explain the same
texts only the strongest stays, so words that merely keep them company drop out.
Texts are folded first (case, look-alike letters, digits used as letters); one
Aho-Corasick pass then finds all terms, except inside harmless phrases.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Letters of other scripts that look like Latin ones, and what they stand for.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏԛԝɡαορνυιτκχε", "aeopcyxijsdhlqwgaopvuitkxe", strict=True))
#: Digits and signs used in place of letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_PREFIXES = range(4, 9)


@cache
def _folded_codes() -> np.ndarray:
    """The folded character of each code point: a space for all but letters and digits."""
    table = np.fromiter((i if chr(i).isalnum() else 32 for i in range(sys.maxunicode + 1)), np.dtype("<u4"))
    for char, folded in {**LOOK_ALIKES, **DIGITS}.items():
        table[ord(char)] = ord(folded)
    return table


def fold(text: str | None) -> str:
    """The words of ``text`` in folded letters, each between two single spaces."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    return " " + " ".join(_folded_codes()[codes].tobytes().decode("utf-32-le").split()) + " "


@dataclass
class Lexicon:
    """``terms`` and their weights; a whole word ends in a space, a word's beginning does not.

    A text's score is 0.5 where its weight, divided by the logarithm of its
    length, reaches ``middle``.
    """

    terms: dict[str, float]
    middle: float = 1.0
    exceptions: list[str] = field(default_factory=list)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (weight, len(term)))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (0.0, len(fold(phrase))))
        if len(found):
            found.make_automaton()
        return found


def _hits(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float]]:
    """Start, end and weight of the terms outside exceptions."""
    found = [(end + 1 - size, end + 1, weight) for end, (weight, size) in automaton.iter(text)] if len(automaton) else []
    safe = [(a, b) for a, b, weight in found if not weight]
    return [h for h in found if h[2] and not any(a <= h[0] and h[1] <= b for a, b in safe)]


def _density(hits: list[tuple[int, int, float]], text: str) -> float:
    return sum(h[2] for h in hits) / math.log(math.e + text.count(" ") / 100)


def _terms(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _PREFIXES if n < len(w)}


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    sample_rows: int = 40_000) -> DataFrame:
    """``docs`` with the labels of about ``sample_rows`` of them.

    The labels are sampled before the join, so they are few enough to send to every
    task, and no text is shuffled.  Labels other than 0 and 1 are left out.
    """
    labels = labels.where(f"{label_col} in (0, 1)").select(id_col, label_col).distinct()
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), id_col)


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 40_000,
                  least_texts: int = 4, precision: float = 0.8) -> Lexicon:
    """Learn from texts labelled 1 (toxic) or 0, of which about ``sample_rows`` are used.

    A term must occur in ``least_texts`` toxic texts that no stronger term
    explains, and at least the share ``precision`` of its texts must be toxic.
    Two-word phrases around a term that only harmless texts have become exceptions;
    harmless texts that have a term only in such phrases do not count against it.
    """
    rows = labelled.where(f"{label_col} in (0, 1)").select(F.col(text_col).alias("text"), F.col(label_col).alias("toxic"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        toxic, harmless = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else harmless).update(_terms(fold(text)))
        if terms := list(toxic.keys() | harmless.keys()):
            yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "harmless": [harmless[t] for t in terms]})

    counts = (rows.mapInPandas(count, "term string, toxic long, harmless long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
              .where(F.col("toxic") >= least_texts))
    counts = {r.term: (r.toxic, r.harmless) for r in counts.collect()}
    allowed = {term: toxic * (1 - precision) / precision + 1e-9 for term, (toxic, _) in counts.items()}
    excess = {term: harmless - allowed[term] for term, (_, harmless) in counts.items() if harmless}
    for term, harmless in _harmless_outside_phrases(rows, excess, least_texts).items():
        counts[term] = counts[term][0], harmless
    counts = {term: n for term, n in counts.items() if n[1] <= allowed[term]}

    def present(batches):
        for batch in batches:
            yield batch[["text"]].assign(terms=[sorted(_terms(fold(t)) & counts.keys()) for t in batch["text"]])[["terms"]]

    texts = [set(r.terms) for r in rows.where("toxic = 1").select("text").mapInPandas(present, "terms array<string>").collect()]
    weights = {}
    while True:
        left = Counter(t for terms in texts for t in terms)
        score = lambda t: (left[t] - 2 * counts[t][1], counts[t][0], len(t), t)
        best = max(left, key=score, default=None)
        if best is None or score(best)[0] < least_texts:
            break
        weights[best] = math.log((counts[best][0] + 0.5) / (counts[best][1] + 0.5)) + 1.0
        texts = [terms for terms in texts if best not in terms]
    return _calibrated(rows, Lexicon(weights), least_texts)


def _harmless_outside_phrases(rows: DataFrame, excess: dict[str, float], least_texts: int) -> dict[str, int]:
    """How many harmless texts have a term outside phrases that only harmless texts have.

    ``excess`` says for each term how many of its harmless texts such phrases must
    explain; terms whose phrases are too rare for that are left out.
    """
    def phrases(batches):
        toxic, harmless = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = fold(text).split()
                (toxic if label else harmless).update({f" {a} {b} " for a, b in zip(words, words[1:])})
        if found := list(toxic.keys() | harmless.keys()):
            yield pd.DataFrame({"phrase": found, "harmless": [harmless[p] for p in found], "toxic": [toxic[p] for p in found]})

    def by_term(batches):
        for batch in batches:
            found = [(term, excess[term], phrase, n) for phrase, n in zip(batch["phrase"], batch["harmless"])
                     for term in _terms(phrase) & excess.keys()]
            if found:
                yield pd.DataFrame(found, columns=["term", "excess", "phrase", "harmless"])

    safe = (rows.mapInPandas(phrases, "phrase string, harmless long, toxic long").groupBy("phrase")
            .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
            .where(f"toxic = 0 and harmless >= {least_texts}"))
    found = (safe.mapInPandas(by_term, "term string, excess double, phrase string, harmless long").groupBy("term", "excess")
             .agg(F.sum("harmless").alias("harmless"), F.collect_list("phrase").alias("phrases"))
             .where("harmless >= excess").collect())
    terms, known = {r.term for r in found}, {phrase for r in found for phrase in r.phrases}
    if not terms:
        return {}

    def outside(batches):
        left = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = fold(text).split()
                inside = [f" {a} {b} " in known for a, b in zip(words, words[1:])]
                free = {w for w, before, after in zip(words, [False, *inside], [*inside, False]) if not (before or after)}
                left.update(_terms(" ".join(free)) & terms)
        if left:
            yield pd.DataFrame({"term": list(left), "n": list(left.values())})

    counts = (rows.where("toxic = 0").select("text").mapInPandas(outside, "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect())
    return dict.fromkeys(terms, 0) | {r.term: r.n for r in counts}


def _calibrated(rows: DataFrame, lexicon: Lexicon, least_texts: int) -> Lexicon:
    """``lexicon`` with exceptions, and with the middle at which it errs least."""
    def phrases(batches):
        automaton, found = lexicon.automaton(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                seen = set()
                for start, end, _ in _hits(automaton, folded):
                    end = folded.index(" ", end - 1) + 1
                    after = folded.find(" ", end) + 1
                    before = folded.rfind(" ", 0, start)
                    seen |= {folded[start:after]} if after else set()
                    seen |= {folded[before:end]} if before >= 0 else set()
                found.update((phrase, int(label)) for phrase in seen)
        if found:
            yield pd.DataFrame([(phrase, n * (1 - label), n * label) for (phrase, label), n in found.items()],
                               columns=["phrase", "harmless", "toxic"])

    safe = (rows.mapInPandas(phrases, "phrase string, harmless long, toxic long").groupBy("phrase")
            .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
            .where(f"toxic = 0 and harmless >= {least_texts}").collect())
    lexicon = Lexicon(lexicon.terms, exceptions=sorted(r.phrase for r in safe))

    def measure(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            folded = [fold(t) for t in batch["text"]]
            steps = [round(20 * _density(_hits(automaton, t), t)) for t in folded]
            yield batch.assign(step=steps)[["step", "toxic"]]

    steps = rows.mapInPandas(measure, "step long, toxic long").groupBy("step").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("step").collect()
    errors = np.array([sum(r.toxic for r in steps if r.step < cut.step) + sum(r.n - r.toxic for r in steps if r.step >= cut.step)
                       for cut in steps if cut.step > 0])
    if len(errors):
        at = int(np.argmin(errors)) + (steps[0].step <= 0)
        lower = max((r.step for r in steps[:at]), default=0)
        lexicon.middle = (lower + steps[at].step) / 40
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """``id_cols`` with ``score`` (0 to 1, at 0.5 and above toxic) and the ``terms`` found.

    Null and empty texts score 0.
    """
    kept = docs.select(*id_cols, F.col(text_col).alias("folded_text"))

    def score(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            scores, terms = [], []
            for value in batch.column(len(id_cols)):
                text = fold(value.as_py())
                hits = _hits(automaton, text)
                density = _density(hits, text)
                scores.append(density / (density + lexicon.middle))
                terms.append(sorted({text[a:b].strip() for a, b, _ in hits}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(terms, pa.list_(pa.string()))],
                [*id_cols, "score", "terms"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(score, f"{fields}, score double, terms array<string>")
