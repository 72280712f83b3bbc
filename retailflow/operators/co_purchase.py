"""Products bought by the same customers, counted exactly however much a single account buys.

Making a row for each pair of products in each basket would take the square of the whole catalog for an account that
bought nearly everything. Instead the products are dealt into blocks, and a task counts the shared customers of all
products of two blocks at once, in a matrix. Only the best partners of each product leave the task. The work grows with
the square of the catalog, but in additions and not in rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .keys import ordered_row_number

PARTNERS = 10
#: Products of one block, and the most blocks, as each basket is sent to as many tasks.
BLOCK_PRODUCTS = 2500
MOST_BLOCKS = 64
#: Cells of a matrix, or products of baskets, that a task holds at once.
CELLS = 1 << 22


def _best_partners(own: pd.DataFrame, other: pd.DataFrame, most: int, large: int | None) -> pd.DataFrame:
    """For each product of ``own`` the ``most`` best of ``other``; both have ``customer`` and ``product``, a number.

    Of two products with as many shared customers the one with the smaller number is better. Baskets of more than
    ``large`` products, by default a sixteenth of them, are multiplied as rows of a matrix, the others added product by product.
    """
    other = other.sort_values("customer")
    rows, row = np.unique(own["product"].to_numpy(), return_inverse=True)
    columns, column = np.unique(other["product"].to_numpy(), return_inverse=True)
    customers, starts, sizes = np.unique(other["customer"].to_numpy(), return_index=True, return_counts=True)
    basket = np.searchsorted(customers, own["customer"].to_numpy())
    shared = np.isin(own["customer"].to_numpy(), customers)
    order = np.argsort(row[shared], kind="stable")
    row, basket, width = row[shared][order], basket[shared][order], len(columns)

    is_large = sizes > (width / 16 if large is None else large)
    place = np.cumsum(is_large) - 1
    owner = np.repeat(np.arange(len(customers)), sizes)
    matrix = np.zeros((is_large.sum(), width), "float32")
    matrix[place[owner[is_large[owner]]], column[is_large[owner]]] = 1

    found, step = [], max(1, CELLS // max(width, len(matrix), 1))
    for low in range(0, len(rows), step):
        high = min(low + step, len(rows))
        r, b = (x[slice(*np.searchsorted(row, [low, high]))] for x in (row, basket))
        bought = np.zeros((high - low, len(matrix)), "float32")
        bought[r[is_large[b]] - low, place[b[is_large[b]]]] = 1
        counts = (bought @ matrix).astype("int64").ravel()
        r, b = r[~is_large[b]] - low, b[~is_large[b]]
        for part in np.array_split(np.arange(len(b)), 1 + sizes[b].sum() // CELLS):
            n = sizes[b[part]]
            at = np.arange(n.sum()) + np.repeat(starts[b[part]] - np.cumsum(n) + n, n)
            counts += np.bincount(np.repeat(r[part], n) * width + column[at], minlength=len(counts))
        counts = counts.reshape(high - low, width)
        counts[rows[low:high, None] == columns] = 0
        # The number of shared customers first, then the place from the end.
        rank = counts * width + np.arange(width)[::-1]
        best = np.argpartition(rank, width - min(most, width), axis=1)[:, -most:]
        found.append(pd.DataFrame({"product": np.repeat(rows[low:high], best.shape[1]), "other": columns[best].ravel(),
                                   "shared_customers": np.take_along_axis(counts, best, 1).ravel()}))
    return pd.concat(found).query("shared_customers > 0")


def bought_together(fact: DataFrame, most: int = PARTNERS, large: int | None = None, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each ``product_id`` the ``most`` other products that most of its customers also bought.

    More shared customers come first, then the product with fewer customers, then the smaller id. Products that
    share no customer are no partners. ``fact`` needs ``customer_id`` and ``product_id``; rows without either don't count.
    """
    bought = materialize(fact.select("customer_id", "product_id").dropna().distinct())
    counted = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    products = materialize(ordered_row_number(counted, [F.col("customers"), F.col("product_id")], "product"))
    customers = materialize(bought.groupBy("customer_id").count().where("count > 1").select(
        "customer_id", F.monotonically_increasing_id().alias("customer")))
    blocks = max(1, min(MOST_BLOCKS, -(-products.count() // block)))

    own, met = F.col("product") % blocks, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    baskets = bought.join(products, "product_id").join(customers, "customer_id").select("customer", "product", met.alias("met"))
    tiles = baskets.select("customer", "product", F.least(own, "met").alias("a"), F.greatest(own, "met").alias("b"))

    def best(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        a, b = (tile[tile["product"] % blocks == k] for k in key)
        pairs = [(a, b)] if key[0] == key[1] else [(a, b), (b, a)]
        return pd.concat([_best_partners(*pair, most, large) for pair in pairs if len(pair[0]) and len(pair[1])] or [pd.DataFrame(
            {"product": [], "other": [], "shared_customers": []})])

    found = tiles.repartition(blocks * (blocks + 1) // 2, "a", "b").groupBy("a", "b").applyInPandas(
        best, "product int, other int, shared_customers bigint")
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("shared_customers"), "other"))
    partners = found.withColumn("position", place).where(F.col("position") <= most)
    names = products.select(F.col("product").alias("other"), F.col("product_id").alias("other_product_id"))
    return partners.join(products, "product").join(names, "other").select(
        "product_id", "position", "other_product_id", "shared_customers", "customers",
        (F.col("shared_customers") / F.col("customers")).alias("customer_share"))
