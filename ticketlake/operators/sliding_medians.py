"""Medians of the days before each date, without meeting every date with every day before it."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from ticketlake.operators.whole_groups import group_starts, whole_groups

# Ship this module's functions to the Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranked_values(values: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each range of places ``low`` to ``high``, the value at ``rank`` (from 1) when each occurs ``weights`` times.

    This is a wavelet matrix: the values are dealt by one bit of their order after the other, and all ranges follow at
    once, so the work is that of the values and ranges times the number of bits, however much ranges overlap.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    found = np.zeros(len(low), np.int64)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        ones = codes >> bit & 1
        zeros = np.concatenate(([0], np.cumsum(1 - ones)))
        weight = np.concatenate(([0], np.cumsum(weights * (1 - ones))))
        smaller = weight[high] - weight[low]
        up = rank > smaller
        rank = rank - np.where(up, smaller, 0)
        found |= up.astype(np.int64) << bit
        low, high = [np.where(up, zeros[-1] + at - zeros[at], zeros[at]) for at in (low, high)]
        order = np.argsort(ones, kind="stable")
        codes, weights = codes[order], weights[order]
    return distinct[found]


def _medians(values: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The median of each range; of an even number of values it is the mean of the middle two."""
    middle = ranked_values(values, weights, np.tile(low, 2), np.tile(high, 2), np.concatenate(((total + 1) // 2, total // 2 + 1)))
    return (middle[: len(low)] + middle[len(low):]) / 2


def medians_before(counted: DataFrame, keys: list[str], days: int, value: str = "price") -> DataFrame:
    """``keys, date, today, before, n_before``: each date's median of ``value`` and that of the ``days`` before it.

    ``counted`` has one row for each of the keys, ``date`` and ``value``, none of them null, and ``n``, how often it occurs.  Dates
    without a value in the days before have no row.  Dates are dealt into spans of ``days``, and each row goes to its
    own span and the next.  A task holds one span of one group at a time: its distinct values of each date.
    """
    span = F.floor(F.unix_date("date") / days)
    group = [*keys, "span"]
    rows = (counted.select(*keys, F.explode(F.array(span, span + 1)).alias("span"), F.unix_date("date").alias("day"),
                           span.alias("own"), F.col(value).alias("value"), "n")
            .repartition(*group).sortWithinPartitions(*group, "day"))

    def slide(batches):
        for table in whole_groups(batches, group):
            day, weights = table["day"].to_numpy().astype(np.int64), table["n"].to_numpy()
            fresh = group_starts(table, group)
            place = (np.cumsum(fresh) << 32) + day
            first = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
            end = np.append(first[1:], len(table))
            began = np.maximum.accumulate(np.where(fresh, np.arange(len(table)), 0))
            low = np.maximum(np.searchsorted(place, place[first] - days), began[first])
            upto = np.concatenate(([0], np.cumsum(weights)))
            asked = (table["own"].to_numpy() == table["span"].to_numpy())[first] & (low < first)
            first, end, low = first[asked], end[asked], low[asked]
            now, before = upto[end] - upto[first], upto[first] - upto[low]
            medians = _medians(table["value"].to_numpy(), weights, np.concatenate((first, low)), np.concatenate((end, first)),
                               np.concatenate((now, before)))
            kept = table.select([*keys, "day"]).take(pa.array(first))
            for name, column in (("today", medians[: len(first)]), ("before", medians[len(first):]), ("n_before", before)):
                kept = kept.append_column(name, pa.array(column))
            yield from kept.to_batches()

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in counted.select(*keys).schema]
    found = rows.mapInArrow(slide, ", ".join([*types, "day int, today double, before double, n_before long"]))
    return found.select(*keys, F.date_from_unix_date("day").alias("date"), "today", "before", "n_before")
