"""Prefix trie of conversations: which of them begin with the same turns.

Conversations are ordered by id and cut into blocks. In a block, an index from
(position, turn) to a bitset of its conversations gives the children of a trie node by
intersection with the node's own bitset, depth first. Equal nodes of different blocks
are then merged by a digest of their turns. Sums over subtrees are taken in each block
first: a node counts only in the block that holds its least conversation, so that the
blocks add up. No step gathers more than one block or one row per block and node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import materialise

#: A block ends at this many conversations, or behind the one that reaches so many turns.
BLOCK_CONVERSATIONS = 4096
BLOCK_TURNS = 1 << 16

LOCAL = pa.schema(
    [("block", pa.int64()), ("node", pa.int32()), ("parent", pa.int32()), ("stop", pa.int32()), ("digest", pa.binary()), ("depth", pa.int32()),
     ("n", pa.int64()), ("least", pa.int64()), ("children", pa.int32()), ("size", pa.int64()), ("ends", pa.string())]
)
LOCAL_DDL = (
    "block long, node int, parent int, stop int, digest binary, depth int, n long, least long, children int, size long, ends string"
)


def block_trie(ids: list[int], paths: list[list[tuple[bytes, int]]]) -> list[dict]:
    """Trie nodes of one block in depth-first order; ``ids`` ascend, ``paths`` are turns (digest, bytes).

    ``stop`` is the first node behind a node's subtree and ``ends`` names the
    conversations that end in the node.
    """
    postings: list[dict[bytes, int]] = [defaultdict(int) for _ in range(max(map(len, paths)))]
    ending: dict[int, int] = defaultdict(int)
    for bit, path in enumerate(paths):
        ending[len(path)] |= 1 << bit
        for index, (turn, _) in zip(postings, path):
            index[turn] |= 1 << bit
    nodes: list[dict] = []
    waiting = [((1 << len(ids)) - 1, -1, 0, b"", 0)]
    while waiting:
        members, parent, depth, digest, size = waiting.pop()
        done = members & ending.get(depth, 0)
        rest, children = members ^ done, []
        while rest:
            turn, child_size = paths[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth][turn]
            children.append((child, len(nodes), depth + 1, hashlib.blake2b(digest + turn, digest_size=16).digest(), child_size))
            rest &= ~child
        ends = ",".join(str(ids[bit]) for bit in _bits(done)) if done else None
        nodes.append(
            {"block": ids[0], "node": len(nodes), "parent": parent, "stop": len(nodes) + 1, "digest": digest, "depth": depth,
             "n": members.bit_count(), "least": ids[(members & -members).bit_length() - 1], "children": len(children), "size": size, "ends": ends}
        )
        waiting.extend(reversed(children))
    for node in reversed(nodes[1:]):
        above = nodes[node["parent"]]
        above["stop"] = max(above["stop"], node["stop"])
    return nodes


def _bits(members: int) -> np.ndarray:
    """Places of the bits set in ``members``, ascending."""
    data = np.frombuffer(members.to_bytes((members.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of the blocks in a partition whose rows (id, turn, size) are ordered by id."""
    ids: list[int] = []
    paths: list[list[tuple[bytes, int]]] = []
    turns = 0
    for batch in batches:
        for conv, turn, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not ids or conv != ids[-1]:
                if len(ids) == BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                    yield pa.RecordBatch.from_pylist(block_trie(ids, paths), LOCAL)
                    ids, paths, turns = [], [], 0
                ids.append(conv)
                paths.append([])
            if turn is not None:
                paths[-1].append((turn, size))
                turns += 1
    if ids:
        yield pa.RecordBatch.from_pylist(block_trie(ids, paths), LOCAL)


NODE_DDL = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _subtree_sums(block: pd.DataFrame) -> pd.DataFrame:
    """What the nodes at home in a block add to each of its nodes."""
    block = block.sort_values("node", ignore_index=True)
    home = (block["least"] == block["conv_id"]).to_numpy()
    parent = block["parent"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(home, values, 0))])
        return sums[block["stop"]] - sums[block["node"]]

    known = home & (parent >= 0)
    return pd.DataFrame(
        {
            "conv_id": block["conv_id"],
            "depth": block["depth"],
            "parent_conv_id": block["conv_id"].take(np.maximum(parent, 0)).reset_index(drop=True).astype("Int64").where(known),
            "n_convs": block["n_convs"],
            "n_children": np.bincount(parent[known], minlength=len(block)),
            "n_leaves": below(block["leaf"].to_numpy().astype(np.int64)),
            "saved_bytes": below(((block["n_convs"] - 1) * block["size"]).to_numpy()),
        }
    )


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, whose pieces arrive in order."""
    key, digest, done = None, None, []

    def finished() -> pa.RecordBatch:
        convs, depths, digests = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(convs), pa.array(depths, pa.int32()), pa.array(digests)], ["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        for conv, depth, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conv, depth) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (conv, depth), hashlib.sha256()
            digest.update(ends.encode())
        if done:
            yield finished()
            done = []
    if key:
        done = [(*key, digest.hexdigest())]
        yield finished()


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (id, turn, role, text).

    A node is named by ``conv_id``, the least id of the conversations that begin with
    its turns, and ``depth``, their number; the root has depth 0 and no turns. Together
    these find its turns in ``turns``. ``n_convs`` counts its conversations, ``n_children``
    the turns that follow, ``n_leaves`` the nodes without children in its subtree (itself
    included). ``saved_bytes`` tells how many bytes of text the subtree's nodes repeat, each
    node's text counting once less than its conversations. ``ends_sha256`` is the digest
    of the ascending ids, joined by commas, of the conversations that end here.

    Ids are whole numbers; rows without one are left out. Null roles and texts are empty.
    Turns go by number, null first, then by a digest of role and text. With ``ids``, a
    table of ids, conversations without turns count as well; they end at the root. Without
    conversations there is no node. One conversation's digests have to fit into memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col("turn").alias("place"), turn.alias("turn"), F.octet_length(text).cast("long").alias("size"))
    if ids is not None:
        listed = ids.select(F.col(id_col).cast("long").alias("id")).distinct()
        rows = listed.join(rows, "id", "left")
    ordered = rows.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id", "place", "turn")
    local = materialise(ordered.select("id", "turn", "size").mapInArrow(_local_tries, LOCAL_DDL), "tries")

    merged = local.groupBy("digest").agg(
        F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), (F.max("children") == 0).alias("leaf")
    )
    known = local.join(merged, "digest")
    parts = known.select("block", "node", "parent", "stop", "depth", "least", "size", "n_convs", "conv_id", "leaf")
    sums = parts.groupBy("block").applyInPandas(_subtree_sums, NODE_DDL)
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]
    nodes = sums.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), *added)

    pieces = known.where("ends IS NOT NULL").select("conv_id", "depth", "block", "ends").repartition("conv_id", "depth")
    pieces = pieces.sortWithinPartitions("conv_id", "depth", "block").select("conv_id", "depth", "ends")
    ends = pieces.mapInArrow(_end_digests, "conv_id long, depth int, ends_sha256 string")
    return nodes.join(ends, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
