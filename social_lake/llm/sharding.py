"""Shards of near-equal size by histogram sort.

Rows are ordered by a hashed key. The splitters between shards are found by
counting exact bytes below candidate boundaries in every partition and
narrowing the candidates around each target, so only a few hundred sums reach
the driver in a round. The rows themselves are exchanged once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.llm.numbering import number_within
from social_lake.llm.storage import written

KEY_SPACE = 1 << 63


def hashed(*columns: Column) -> Column:
    """A key in [0, 2**63) spread evenly over its range."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _bytes_below(rows: DataFrame, position: str, brackets: list[tuple[int, int]], probes: int) -> dict[int, int]:
    """Exact bytes in each of the ``probes`` equal cells of every bracket, keyed by the cell's first position."""
    cell = None
    steps = [max(1, -(-(hi - lo) // probes)) for lo, hi in brackets]
    for i, ((lo, hi), step) in enumerate(zip(brackets, steps)):
        inside = F.col(position).between(F.lit(lo), F.lit(hi - 1))
        value = F.expr(f"{i * probes}L + ({position} - {lo}L) div {step}L")
        cell = F.when(inside, value) if cell is None else cell.when(inside, value)
    sums = rows.groupBy(cell.alias("cell")).agg(F.sum("_size").alias("n")).where("cell IS NOT NULL").collect()
    return {brackets[r.cell // probes][0] + (r.cell % probes) * steps[r.cell // probes]: r.n for r in sums}


def _splitters(rows: DataFrame, position: str, targets: dict[int, int], total: int, tolerance: float,
               probes: int) -> dict[int, tuple[int, int, bool]]:
    """For each target the best boundary found: (position, bytes below it, within tolerance)."""
    open_, found = {k: (0, KEY_SPACE, 0, total) for k in targets}, {}
    while open_:
        brackets = sorted({(lo, hi) for lo, hi, _, _ in open_.values()})
        cells = _bytes_below(rows, position, brackets, probes)
        for k, (lo, hi, low, high) in list(open_.items()):
            below, bound = low, (lo, low)
            after = (hi, high)
            for start in sorted(c for c in cells if lo <= c < hi):
                if below + cells[start] > targets[k]:
                    bound = (start, below)
                    after = (min(hi, start + max(1, -(-(hi - lo) // probes))), below + cells[start])
                    break
                below += cells[start]
            best = min((bound, after), key=lambda b: abs(b[1] - targets[k]))
            if abs(best[1] - targets[k]) <= tolerance:
                found[k] = (*best, True)
            elif after[0] - bound[0] <= 1:
                found[k] = (*bound, False)
            else:
                open_[k] = (bound[0], after[0], bound[1], after[1])
                continue
            del open_[k]
    return found


def balanced_shards(df: DataFrame, shards: int, size: Column, key: list[Column], row_id: list[Column],
                    tolerance: float = 0.005, probes: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard) to ``df``.

    Shards hold near-equal sums of ``size``: every boundary lies within
    ``tolerance`` of a shard's mean size from its ideal place, or one row away
    where single rows are larger than that. Rows with an equal ``key`` stay in
    one shard unless that would move a boundary further than ``tolerance``
    allows; such a group is split by ``row_id``. Null keys count as one key. An empty table gives an empty
    result; columns of ``df`` named shard or slot are replaced.
    """
    kept = df.drop("shard", "slot").withColumns({"_size": size, "_key": hashed(*key), "_row": hashed(*row_id)})
    rows = written(kept, "shard-keys")
    total, count = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if not count:
        return kept.drop("_size", "_key", "_row").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    slack = tolerance * total / shards
    targets = {k: k * total // shards for k in range(1, shards)}
    splits = []
    by_key: dict[int, dict[int, int]] = {}
    for k, (position, below, close) in _splitters(rows, "_key", targets, total, slack, probes).items():
        if close:
            splits.append((position, 0))
        else:
            by_key.setdefault(position, {})[k] = targets[k] - below
    for position, within in by_key.items():
        group = rows.where(F.col("_key") == position)
        held = group.agg(F.sum("_size")).first()[0]
        splits += [(position, row) for row, _, _ in _splitters(group, "_row", within, held, slack, probes).values()]
    past = [((F.col("_key") > k) | ((F.col("_key") == k) & (F.col("_row") >= r))).cast("int") for k, r in splits]
    placed = rows.withColumn("shard", reduce(lambda a, b: a + b, past, F.lit(0)))
    return number_within(placed, "shard", [F.col("_row"), *row_id], "slot", count).drop("_size", "_key", "_row")
