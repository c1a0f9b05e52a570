"""Splitting a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a key: a hash of the text, then one of the row, so that
equal texts lie side by side. Exact byte counts below candidate boundaries show
where each shard has to end. Candidates are the key's next two digits; only the cells
in which a boundary still lies are counted again, finer, until the rest is within
the tolerance. Texts move once, when the boundaries are known.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import fresh_name, materialise, numbered

DIGITS = 32
#: Digits of the key that belong to the text; the rest tells its copies apart.
TEXT_DIGITS = 16
#: Bytes that one task sorts and writes.
TASK_BYTES = 128 << 20


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def boundaries(sizes: DataFrame, shards: int, tolerance: float) -> list[str]:
    """First keys of shards 1 to ``shards`` - 1, from a table (key, size).

    Each shard ends within ``tolerance`` of a shard's size from its equal share, or
    as near as single keys allow. Copies of a text stay together unless they are more
    than a shard holds.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, str] = {}
    open_cells = {"": (0, list(range(1, shards)))}  # by prefix: bytes before it, and the boundaries in it
    for length in range(2, DIGITS + 1, 2):
        rows = sizes if "" in open_cells else sizes.where(F.substring("key", 1, length - 2).isin(list(open_cells)))
        counted = rows.groupBy(F.substring("key", 1, length).alias("cell")).agg(F.sum("size").alias("n")).orderBy("cell").collect()
        finer: dict[str, tuple[int, list[int]]] = {}
        for prefix, (below, wanted) in open_cells.items():
            for cell, n in ((r.cell, r.n) for r in counted if r.cell.startswith(prefix)):
                here = [k for k in wanted if below < k * total / shards <= below + n]
                if here and (n <= slack or length == DIGITS or (length == TEXT_DIGITS and n <= total / shards)):
                    for k in here:
                        near_start = k * total / shards - below <= n / 2
                        found[k] = cell if near_start else cell + "~"
                elif here:
                    finer[cell] = (below, here)
                below += n
        open_cells = finer
        if not finer:
            break
    return [found.get(k, "~") for k in range(1, shards)]


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, split by ``shard``, and return the table read back.

    Adds ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (from 0,
    without gaps, in each shard). Sizes of shards differ by twice ``tolerance`` at
    most, or by the largest group of equal texts. Equal texts share a shard; only a group
    larger than an equal share of all bytes is cut.

    Null texts have no bytes. Rows with null or repeated ids are placed by
    themselves. An empty table gives an empty one. Columns named like the three new
    ones are replaced.
    """
    new = {"size", "shard", "slot"}
    docs, row = numbered(docs.drop(*[c for c in docs.columns if c.lower() in new]), id_col)
    key = F.concat(_hex(F.xxhash64(F.coalesce(text_col, F.lit("")))), _hex(F.xxhash64(row)))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    sizes = materialise(docs.select(key.alias("key"), size.alias("size")), "sizes")
    starts = boundaries(sizes, shards, tolerance)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = math.ceil(total / shards / TASK_BYTES) or 1

    def placed(key: Column) -> tuple[Column, Column]:
        shard = sum((F.when(key >= start, 1).otherwise(0) for start in starts), F.lit(0))
        return shard.cast("int"), F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    shard, part = placed(F.col("key"))
    counts = sizes.groupBy(shard.alias("shard"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    names = [fresh_name(docs.columns, n) for n in ("_key", "_part", "_offset")]
    shard, part = placed(F.col(names[0]))
    keyed = docs.withColumns({names[0]: key, "size": size}).withColumns({"shard": shard, names[1]: part})
    inside = F.row_number().over(Window.partitionBy("shard", names[1]).orderBy(names[0])) - 1
    located = offsets.withColumnsRenamed({"part": names[1], "offset": names[2]})
    slotted = keyed.withColumn("slot", inside).join(located, ["shard", names[1]]).withColumn("slot", F.col("slot") + F.col(names[2]))
    slotted.drop(*names, row).write.partitionBy("shard").parquet(path)
    written = docs.drop(row).withColumns({"size": F.lit(0).cast("long"), "slot": F.lit(0).cast("long"), "shard": F.lit(0)})
    return docs.sparkSession.read.schema(written.schema).parquet(path)
