"""One-to-one matching of two sides, best pairs first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.config import checkpoint_root


def match_best_first(pairs: DataFrame, group: str, left: str, right: str, order: list[str]) -> DataFrame:
    """The ``pairs`` that remain when each group takes its pairs in ``order`` and skips those with a taken side.

    ``order`` must tell all pairs of a group apart. A pair that is the first of both its sides is taken
    whatever happens to the others, so every round takes all such pairs of all groups at once.
    """
    checkpoint_root(pairs.sparkSession)
    place = F.struct(*order)
    taken, left_over = None, pairs.checkpoint()
    while not left_over.isEmpty():
        firsts = [left_over.groupBy(group, side).agg(F.min(place).alias(f"first_{side}")) for side in (left, right)]
        ranked = left_over.join(firsts[0], [group, left]).join(firsts[1], [group, right]).checkpoint()
        chosen = ranked.where((place == F.col(f"first_{left}")) & (place == F.col(f"first_{right}"))).select(pairs.columns)
        taken = chosen if taken is None else taken.unionByName(chosen)
        left_over = (left_over.join(chosen.select(group, left), [group, left], "left_anti")
                     .join(chosen.select(group, right), [group, right], "left_anti").select(pairs.columns).checkpoint())
    return left_over if taken is None else taken
