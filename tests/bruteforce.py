"""Brute-force, row-at-a-time versions of the receipt rules, in plain Python.

They restate each rule directly (Python's json module, unicodedata, re) and
serve as the independent answer the Spark jobs are compared with.
"""

import hashlib
import json
import math
import re
import unicodedata

CATEGORIES = ["Comida", "Bebida", "Lácteos", "Carne", "Pescado", "Fruta", "Verdura",
              "Panadería", "Congelados", "Limpieza", "Higiene", "Mascotas", "Bebé", "Otros"]

_DEC = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*$")


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """json.loads that rejects NaN and Infinity; raises ValueError when invalid."""
    return json.loads(text, parse_constant=_no_constants)


def is_valid_json(text):
    if text is None:
        return False
    try:
        strict_loads(text)
        return True
    except ValueError:
        return False


def salvage(reply):
    if reply is None:
        return None
    if is_valid_json(reply):
        return reply
    start, end = reply.find("{"), reply.rfind("}")
    if start != -1 and end > start:
        braced = reply[start:end + 1]
        if is_valid_json(braced):
            return braced
    return None


def as_text(value):
    """A JSON value read into a text field."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, int):
        return str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decimal_amount(text):
    if text is None:
        return None
    m = _DEC.match(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def parse_message(value):
    """(reason, receipt) for one message value; receipt fields as text."""
    if value is None:
        return "null_value", None
    text = value.decode("utf-8")
    if text.strip(" \t\n\x0b\f\r") == "":
        return "empty", None
    try:
        obj = strict_loads(text)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    reason = None
    receipt = {}
    for f in ["supermarket", "date", "time", "location", "subtotal", "total", "payment_method", "currency"]:
        receipt[f] = as_text(obj.get(f))
    for f, fields in (("items", ["name", "quantity", "unit_price", "total_price", "discount",
                                 "original_price", "category"]), ("taxes", ["name", "amount"])):
        arr = obj.get(f)
        if arr is None:
            receipt[f] = None
        elif not isinstance(arr, list) or any(e is not None and not isinstance(e, dict) for e in arr):
            receipt[f] = None
            reason = "bad_field"
        else:
            receipt[f] = [None if e is None else {k: as_text(e.get(k)) for k in fields} for e in arr]
    return reason, receipt


def distinct_messages(rows):
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def printed_month(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        import datetime
        datetime.date(y, m, d)
    except ValueError:
        return None
    return f"{y:04d}-{m:02d}"


def validate(label):
    if label is None:
        return "Otros"
    s = label.strip()
    return s if s in CATEGORIES else "Otros"


def norm(text):
    return unicodedata.normalize("NFC", text).lower()


def keyword_label(name, keywords):
    """Label of ``name`` by the keyword rule; keywords are (keyword, category, priority)."""
    n = norm(name)
    best = None
    for kw, cat, prio in keywords:
        if cat is None:
            continue
        k = norm(kw)
        start = n.find(k)
        while start != -1 and k:
            end = start + len(k)
            left_ok = start == 0 or not n[start - 1].isalnum()
            right_ok = end == len(n) or not n[end].isalnum()
            if left_ok and right_ok:
                if best is None or (prio, cat) < best:
                    best = (prio, cat)
                break
            start = n.find(k, start + 1)
    if best is None:
        return "Otros"
    return validate(best[1])


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()
