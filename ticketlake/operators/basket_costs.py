"""What whole baskets cost at every shop, added up basket by basket."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from ticketlake.operators.whole_groups import group_starts, whole_groups

# Ship this module's functions to the Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines of baskets for one task, and prices that it adds up at once.
TASK_LINES = 500_000
PART_PRICES = 1 << 20


def _cheapest(table: pa.Table, starts: np.ndarray, rounding: float) -> list[pa.Array]:
    """Products, own cost, best shop and its cost of each basket of ``table``."""
    basket, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
    offers = table["offers"].combine_chunks()
    line = np.repeat(np.arange(len(table)), pc.list_value_length(offers).to_numpy())
    shops, prices = offers.flatten().flatten()
    shops = shops.dictionary_encode()
    order = pc.array_sort_indices(shops.dictionary)
    names, shop = shops.dictionary.take(order), np.argsort(order.to_numpy())[shops.indices.to_numpy()]
    own = pc.index_in(table["own"].combine_chunks().take(pa.array(first)), value_set=names).to_numpy()

    sums, at = np.unique(basket[line] * len(names) + shop, return_inverse=True)
    cost = np.bincount(at, table["quantity"].to_numpy()[line] * prices.to_numpy())
    size = np.bincount(basket)
    # Only shops with a price for every product count; the own one has them all.
    whole = np.bincount(at) == size[sums // len(names)]
    cost, (of, shop) = cost[whole], np.divmod(sums[whole], len(names))
    lowest = np.minimum.reduceat(cost, np.searchsorted(of, np.arange(len(first))))
    tied = np.flatnonzero(cost <= lowest[of] * (1 + rounding))
    at_own = np.flatnonzero(shop == own[of])
    best = np.where(cost[at_own] <= lowest * (1 + rounding), at_own, tied[np.searchsorted(of[tied], np.arange(len(first)))])
    return [pa.array(size), pa.array(cost[at_own]), names.take(pa.array(shop[best])), pa.array(cost[best])]


def cheapest_shops(baskets: DataFrame, prices: DataFrame, keys: list[str], n_lines: int, rounding: float) -> DataFrame:
    """``keys, own, n_products, own_cost, best_shop, best_cost``: where each whole basket costs least.

    ``baskets`` has ``keys, own, product, quantity``, each product once, and ``prices`` has ``product, shop, median_price``.
    Costs within ``rounding`` of the lowest are equal: then the own shop wins, or the smaller name.

    A product's prices travel as one list with each line, and sums are made where a basket's lines have come
    together, so no table of baskets by shops is ever held.  A task gets about ``TASK_LINES`` of the ``n_lines``.
    """
    offers = prices.groupBy("product").agg(F.collect_list(F.struct("shop", F.col("median_price").alias("price"))).alias("offers"))
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, n_lines // TASK_LINES + 1)
    lines = (baskets.join(offers, "product").select(*keys, "own", "quantity", "offers")
             .repartition(tasks, *keys).sortWithinPartitions(*keys))

    def add_up(batches):
        for table in whole_groups(batches, keys):
            starts = group_starts(table, keys)
            first = np.flatnonzero(starts)
            upto = np.cumsum(pc.list_value_length(table["offers"].combine_chunks()).to_numpy().astype(np.int64))
            cuts = first[np.flatnonzero(np.diff(upto[first] // PART_PRICES, prepend=-1))]
            for low, high in zip(cuts, [*cuts[1:], len(table)]):
                part = table[low:high]
                found = _cheapest(part, starts[low:high], rounding)
                kept = part.select([*keys, "own"]).take(pa.array(np.flatnonzero(starts[low:high])))
                for name, column in zip(("n_products", "own_cost", "best_shop", "best_cost"), found):
                    kept = kept.append_column(name, column)
                yield from kept.combine_chunks().to_batches()

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in baskets.select(*keys, "own").schema]
    return lines.mapInArrow(add_up, ", ".join([*types, "n_products long, own_cost double, best_shop string, best_cost double"]))
