import datetime
import math

from ticketlake.schemas import MESSAGE


def messages_df(spark, values, keys=None, positions=None):
    """A topic-shaped DataFrame from message texts (None for a null value)."""
    rows = []
    for i, v in enumerate(values):
        topic, part, off = positions[i] if positions else ("tickets_ocr", 0, i)
        key = keys[i] if keys else f"tk-{i:016x}"
        raw = None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8"))
        rows.append((key, bytearray(raw) if raw is not None else None, topic, part, off,
                     datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=i), 0))
    return spark.createDataFrame(rows, MESSAGE)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got, want, key_len):
    """Compare two lists of tuples keyed by their first ``key_len`` fields."""
    g = {tuple(r[:key_len]): tuple(r[key_len:]) for r in got}
    w = {tuple(r[:key_len]): tuple(r[key_len:]) for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w), key=str)[:5], sorted(set(w) - set(g), key=str)[:5])
    bad = [(k, g[k], w[k]) for k in g if not all(close(x, y) for x, y in zip(g[k], w[k]))]
    assert not bad, bad[:5]
