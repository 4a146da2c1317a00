"""Connected components: inside one task with numpy, across tasks with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import stored


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked pairwise by two index arrays: the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``links`` (a, b); a component is named by its smallest node.

    Each pass moves every node to its smallest neighbour and keeps the links
    between what remains.  "Smallest" goes by the node itself and by a random
    order in turn: the first folds stars in one pass, the second folds long
    chains by a constant share.  No list of neighbours is ever gathered.
    """
    links = stored(links.selectExpr("a", "b").where("a <> b"), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves)

        def order(node: str, turn: int = turn) -> Column:
            return F.struct((F.col(node) if turn % 2 == 0 else F.xxhash64(node, F.lit(turn))).alias("k"), F.col(node).alias("n"))

        nearest = links.union(links.selectExpr("b", "a")).groupBy("a").agg(F.min(order("b")).alias("low"))
        move = stored(nearest.select(F.col("a").alias("node"), F.least(order("a"), "low")["n"].alias("to")), "moves")
        moves.append(move)
        moved = links.join(move.selectExpr("node a", "to ta"), "a").join(move.selectExpr("node b", "to tb"), "b")
        links = stored(moved.where("ta <> tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct(), "links")
    if not moves:
        return links.selectExpr("a node", "b component")
    found = moves[0].selectExpr("node", "to root")
    for move in moves[1:]:
        found = found.join(move.selectExpr("node root", "to"), "root", "left").selectExpr("node", "coalesce(to, root) root")
    found = stored(found, "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
