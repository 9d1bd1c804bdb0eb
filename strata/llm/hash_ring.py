"""Shards of equal size on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hashes.  A row belongs
to the first point at or after the hash of its ``doc_id``.  A shard takes no more
rows than its fair part; rows that find it full go on clockwise to the next
point whose shard has room.  So counts differ by one at most, and a change in
the number of shards moves few rows.
"""

from __future__ import annotations

from itertools import accumulate, count
from math import inf

import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows

POINTS_PER_SHARD = 128
_DROPPED_BITS = 12  # 52 bits of a hash are exact as a double


def ring(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[float, int]]:
    """Points (hash, shard) in ring order."""
    return sorted((float(xxhash.xxh64_intdigest(f"{shard}/{i}") >> _DROPPED_BITS), shard) for shard in range(shards) for i in range(points))


def place(arcs: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Send the rows of each arc on until they find room.

    ``arcs`` counts the rows per point, ``owners`` names each point's shard.
    Returns runs ``(arc, first, end, shard, slot)``: rows ``first`` to ``end`` of
    an arc are in ``shard`` from ``slot`` on.  All rows go one point further at a
    time, so those nearest to a shard get its room first.
    """
    total = sum(arcs.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    full, left, runs = list(room), dict(sorted(arcs.items())), []
    for step in count():
        if not left:
            return runs
        for arc, waiting in list(left.items()):
            shard = owners[(arc + step) % len(owners)]
            taken = min(waiting, room[shard])
            if taken:
                first = arcs[arc] - waiting
                runs.append((arc, first, first + taken, shard, full[shard] - room[shard]))
                room[shard] -= taken
                left[arc] -= taken
            if not left[arc]:
                del left[arc]


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Repeated and null ids are rows like any other.  The rows are written to the
    shared checkpoint folder on the way, so pass ids and sizes, not texts.  Only
    the row counts of the ring's arcs (``POINTS_PER_SHARD`` a shard) reach the
    driver.
    """
    points = ring(shards)
    hashed = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64("doc_id"), _DROPPED_BITS).cast("double"))
    arcs = Bucketizer(splits=[-inf, *[h for h, _ in points], inf], inputCol="_hash", outputCol="_arc").transform(hashed)
    # Past the last point, the ring starts again.
    arcs = arcs.withColumn("_arc", F.col("_arc").cast("int") % len(points))
    placed = number_rows(arcs, [], [F.col("_arc").asc(), F.col("_hash").asc(), F.col("doc_id").asc_nulls_first()], "_at", start=0)

    counts = dict(sorted((r["_arc"], r["count"]) for r in placed.groupBy("_arc").count().collect()))
    begins = dict(zip(counts, accumulate(counts.values(), initial=0)))
    runs = [(arc, begins[arc] + first, begins[arc] + end, shard, slot) for arc, first, end, shard, slot in place(counts, [s for _, s in points], shards)]
    table = rows.sparkSession.createDataFrame(runs, "_of int, _first bigint, _end bigint, shard int, _slot bigint")
    inside = (F.col("_arc") == F.col("_of")) & (F.col("_at") >= F.col("_first")) & (F.col("_at") < F.col("_end"))
    return placed.join(F.broadcast(table), inside).select(*rows.columns, "shard", (F.col("_slot") + F.col("_at") - F.col("_first")).alias("slot"))
