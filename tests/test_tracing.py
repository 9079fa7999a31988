"""Accepted receipts and the messages sent for them, against plain Python."""

import os
from collections import defaultdict

import pytest

from ticketlake.operators.uploads import trace_published_receipts
from tests import bruteforce as brute


def same(a, b):
    """Whether two receipts are equal but for their items' categories."""
    def plain(receipt):
        items = receipt.get("items")
        if isinstance(items, list):
            items = [{k: v for k, v in i.items() if k != "category"} if isinstance(i, dict) else i for i in items]
        return {**receipt, "items": [] if items is None else items}
    return plain(a) == plain(b)


def read_object(value):
    try:
        text = value.decode()
    except (AttributeError, UnicodeDecodeError):
        return None
    found = brute.strict_loads(text) if brute.is_valid_json(text) else None
    return found if isinstance(found, dict) else None


def test_notation_makes_no_difference(spark):
    """Made-up replies and messages of one receipt, written in other ways, and a changed one."""
    reply = '{"total": 2.0, "big": 12345678901234567890123, "items": [{"name": "\\u00f1", "category": "a"}, 7]}'
    again = '{"items": [{"category": "b", "name": "ñ"}, 7], "big": 12345678901234567890123, "total": 1, "total": 2}'
    replies = [(1, "a", reply), (2, "b", reply), (3, "c", '{"x": 0}'), (4, "d", "nothing"), (5, "e", '{"x": 1}')]
    sent = [(1, again), (1, again), (2, again.replace("0123", "0124")), (3, '{"items": null, "x": -0.0}'), (4, "{}"), (None, "{}")]
    got = trace_published_receipts(
        spark.createDataFrame(replies, "request_id long, path string, reply string"),
        spark.createDataFrame([("t", 0, i, r, v.encode()) for i, (r, v) in enumerate(sent)],
                              "topic string, partition int, offset long, request_id long, value binary"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", 2, "repeated"), (2, "b", 1, "changed"), (3, "c", 1, "sent"), (4, "d", 1, "unexpected"), (5, "e", 0, "lost"),
        (None, None, 1, "unexpected")}
