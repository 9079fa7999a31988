"""Credentials in texts, by patterns and by the entropy of strings.

Everything is an expression over the text column, so the scan stays inside one
stage without a shuffle.  Positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

#: Kind, pattern and, where a match must also be long enough, the group and its least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: A run of 20 or more characters that has a digit.
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Character classes, the narrowest first, with the entropy in bits that a window must reach.
CLASSES = [(r"^[0-9+/_=-]+$", math.inf), (r"^[0-9A-Fa-f]+$", 3.0), (r"", 3.9)]
#: Strings that look random but are no secrets: unique ids, and words joined into names or paths.  Nothing is tried
#: twice, so the length of a string does not matter.
ALLOWED = [r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^[A-Za-z]?[a-z]*+(?:[/_=-]++[A-Za-z]?[a-z]*+)*+[0-9]++$"]
_WINDOW = 20
_SPANS = "array<struct<start: int, end: int, kind: int>>"


def _matches(text: Column, pattern: str, kind: int, keep=lambda found: F.lit(True)) -> Column:
    """The non-overlapping matches, leftmost first, for which ``keep`` holds.

    A match begins where the text between matches and all matches before it end.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def add(done, part):
        start = done["at"] + F.length(part["gap"])
        end = (start + F.coalesce(F.length(part["found"]), F.lit(0))).cast("int")
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        wanted = part["found"].isNotNull() & keep(part["found"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, add, lambda done: done["spans"])


def window_entropy(text: Column, window: int = _WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters.

    The window moves by one character: its counts change in two places, and the
    entropy by the difference these make.  Shorter strings give 0.
    """
    place = lambda i: F.instr(F.lit(_ALPHABET), F.substring(text, i, F.lit(1)))
    event = lambda i, by, full: F.struct(place(i).alias("at"), F.lit(by).alias("by"), full.alias("full"))
    events = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.when(
        i > window, F.array(event(i - window, -1, F.lit(False)), event(i, 1, F.lit(True))))
        .otherwise(F.array(event(i, 1, i == window)))))
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def move(state, e):
        count = F.get(state["counts"], e["at"])
        total = state["total"] + F.get(terms, count + e["by"]) - F.get(terms, count)
        counts = F.transform(state["counts"], lambda n, i: F.when(i == e["at"], n + e["by"]).otherwise(n))
        best = F.when(e["full"], F.greatest(state["best"], math.log2(window) - total / window)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(events, start, move, lambda state: state["best"])


def _random(found: Column) -> Column:
    """Whether a candidate string looks random for its character class and is not allowed."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(found.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | found.rlike(pattern)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(found) >= least)


def secret_spans(text: Column) -> Column:
    """``array<struct<start, end, kind>>`` of all secrets, by start and then kind.

    ``kind`` is the place in ``KINDS``.  Random-looking strings are reported only
    where no pattern matches.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        found.append(_matches(text, pattern, kind, lambda m, p=pattern, g=group, n=least: (
            F.length(F.regexp_extract(m, p, g)) >= n)))
    base = F.concat(*found)
    more = _matches(text, _CANDIDATE, len(PATTERNS), _random)
    more = F.filter(more, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    order = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return F.transform(F.array_sort(F.transform(F.concat(base, more), order)),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


KINDS = [*(p[0] for p in PATTERNS), "entropy"]


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each span, or group of overlapping spans, replaced by ``mask``; null stays null."""
    def cut(done, span):
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["out"]).otherwise(piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, rest))
