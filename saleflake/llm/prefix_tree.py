"""The tree of shared conversation beginnings, with what a cache of them would save.

A node stands for one sequence of first turns. Turns are reduced to digests, equal
conversations are put together, and the rest are sorted by their digests and dealt out in
ranges, so conversations that begin alike stand side by side. A task turns a block of them
into a matrix with one row per conversation and one padded column per turn. Where a row
differs from the one above in this column or an earlier one, a node starts; sums between
two starts describe the node, for all depths alike.

A block cannot see its neighbours. Nodes on the path of its first or last row may go on there,
so these are added up over the blocks afterwards, less what two neighbours both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleflake.llm.tables import stored

DIGEST = 16
# Cells of a block's matrix. A task needs about 60 bytes for each.
BLOCK_CELLS = 1 << 20
# Ids of equal conversations are gathered in ranges of this many ids.
ID_RANGE = 1 << 16
NOBODY = hashlib.sha256().hexdigest()

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL = pa.schema([
    ("shard", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in _SUMS), ("ends_sha256", pa.string()),
    ("first_path", pa.binary()), ("last_path", pa.binary()), ("first_words", pa.list_(pa.int64()))])
_PARTIAL_SQL = ("shard long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, ends_sha256 string, first_path binary, last_path binary, first_words array<long>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the digests of a conversation's turns in order, joined, and the words in each."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    one = F.struct(F.col("turn").isNotNull().alias("placed"), "turn",
                   F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST).alias("digest"),
                   F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


@dataclass
class _Conversation:
    """One or more equal conversations."""

    path: bytes
    words: list[int]
    least: int
    count: int = 0
    ids: hashlib._Hash = field(default_factory=hashlib.sha256)

    def add(self, count: int, ids: str) -> None:
        self.ids.update(("," if self.count else "").encode() + ids.encode())
        self.count += count


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for row in batch.to_pylist():
            if current is None or row["path"] != current.path:
                if current:
                    yield current
                current = _Conversation(row["path"], row["words"], row["least"])
            current.add(row["count"], row["ids"])
    if current:
        yield current


def _in_blocks(conversations: Iterator[_Conversation], cells: int) -> Iterator[list[_Conversation]]:
    block, width = [], 1
    for one in conversations:
        wider = max(width, len(one.words))
        if block and wider * (len(block) + 1) > cells:
            yield block
            block, wider = [], max(1, len(one.words))
        block.append(one)
        width = wider
    if block:
        yield block


def _turn_matrix(block: list[_Conversation], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each turn's digest among those of the block, from 1, and its words; 0 behind the last turn."""
    digests = np.frombuffer(b"".join(one.path for one in block), dtype=">u8").reshape(-1, 2)
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    fresh = np.ones(len(order), dtype=np.int64)
    fresh[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.cumsum(fresh)
    inside = np.arange(max(1, lengths.max())) < lengths[:, None]
    turns, words = np.zeros(inside.shape, np.int64), np.zeros(inside.shape, np.int64)
    turns[inside] = numbers
    words[inside] = [count for one in block for count in one.words]
    return turns, words


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2, ... turns."""
    running, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(running.copy().digest()[:DIGEST])
        running.update(path[at:at + DIGEST])
    return keys


def _block_nodes(block: list[_Conversation], shard: int) -> pa.RecordBatch:
    """All nodes of a block, and a last row with the paths at its borders."""
    lengths = np.array([len(one.words) for one in block])
    turns, words = _turn_matrix(block, lengths)
    count, least = np.array([one.count for one in block]), np.array([one.least for one in block])
    # changed[r, d]: the first d + 1 turns of row r differ from those of the row above.
    changed = np.ones(turns.shape, dtype=bool)
    changed[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    begins = changed & (turns > 0)
    # Words of a row's turns from each on that a cache would save: all but the first use of each node.
    saved = np.cumsum((words * (count[:, None] - begins))[:, ::-1], axis=1)[:, ::-1]
    # A row is a leaf unless the next one goes on where it ends.
    leaf = np.ones(len(block), dtype=np.int64)
    leaf[:-1] = np.where(lengths[:-1] > 0, changed[np.arange(1, len(block)), np.maximum(lengths[:-1] - 1, 0)], False)
    first_keys, last_keys = prefix_keys(block[0].path), prefix_keys(block[-1].path)

    tables, above, above_least = [], np.zeros(1, np.int64), None
    for depth in range(int(lengths.max()) + 1):
        starts = np.flatnonzero(changed[:, depth - 1]) if depth else np.zeros(1, np.int64)
        real = lengths[starts] >= depth
        smallest = np.minimum.reduceat(least, starts)
        children = np.add.reduceat(begins[:, depth].astype(np.int64), starts) if depth < turns.shape[1] else np.zeros(len(starts), np.int64)
        parents = above_least[np.searchsorted(above, starts, side="right") - 1] if depth else None
        keys, parent_keys = [None] * len(starts), [None] * len(starts)
        for place, own in ((0, first_keys), (len(starts) - 1, last_keys)):
            if depth < len(own):
                keys[place] = own[depth]
        if depth:
            upper = np.searchsorted(above, starts, side="right") - 1
            for place, own in ((0, first_keys), (len(above) - 1, last_keys)):
                if depth - 1 < len(own):
                    for at in np.flatnonzero(upper == place):
                        parent_keys[at] = own[depth - 1]
        ends = [block[row].ids.hexdigest() if lengths[row] == depth else NOBODY for row in starts]
        table = pa.table({
            "shard": pa.array(np.full(len(starts), shard)), "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parent_keys, pa.binary()),
            "depth": pa.array(np.full(len(starts), depth)), "conv_id": pa.array(smallest),
            "parent_conv_id": pa.array(parents) if depth else pa.nulls(len(starts), pa.int64()),
            "n_convs": pa.array(np.add.reduceat(count, starts)), "n_children": pa.array(children),
            "n_leaves": pa.array(np.add.reduceat(leaf, starts)),
            "saved_tokens": pa.array(np.add.reduceat(saved[:, max(depth - 1, 0)], starts)), "ends_sha256": pa.array(ends),
            **{name: pa.nulls(len(starts), _PARTIAL.field(name).type) for name in ("first_path", "last_path", "first_words")},
        }, schema=_PARTIAL)
        tables.append(table.filter(pa.array(real)))
        above, above_least = starts, smallest
    edge = {name: [None] for name in _PARTIAL.names} | {
        "shard": [shard], "first_path": [block[0].path], "last_path": [block[-1].path], "first_words": [block[0].words]}
    return pa.concat_tables([*tables, pa.table(edge, schema=_PARTIAL)]).combine_chunks().to_batches()[0]


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that two neighbouring blocks share."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            before, path, words = row["before"], row["first_path"], row["first_words"]
            shared = 0
            while before[shared * DIGEST:(shared + 1) * DIGEST] == path[shared * DIGEST:(shared + 1) * DIGEST] != b"":
                shared += 1
            saved = np.append(np.cumsum(words[:shared][::-1])[::-1], 0).astype(np.int64)
            for depth, key in enumerate(prefix_keys(path[:shared * DIGEST])):
                rows.append((key, depth, -int(depth < shared), -int(len(before) == shared * DIGEST), int(saved[max(depth - 1, 0)])))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.binary(), *[pa.int64()] * 4)
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                              ["key", "depth", "n_children", "n_leaves", "saved_tokens"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of ``turn``, null
    first; equal places are ordered by a digest of the turn. Null roles and texts are empty.
    Repeated rows are turns of their own. ``conversations`` (conv_id) adds those without any
    turn. Rows without a conv_id are left out; other columns are ignored. No conversations
    give no rows.

    conv_id is the smallest member, parent_conv_id that of the node above. n_convs counts the
    members, n_children the nodes right below, n_leaves the childless nodes of the subtree.
    saved_tokens adds up over the subtree, the node itself included, (members - 1) times the
    words of the node's last text. ends_sha256 is the SHA-256 of the ids of the conversations
    that end here, ascending and joined by commas.

    Digests and word counts of one conversation, about 30 bytes a turn, have to fit in a task.
    ``block_cells`` bounds what a task works on at once and changes no result.
    """
    def partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, block in enumerate(_in_blocks(_merged(batches), block_cells)):
            yield _block_nodes(block, (task << 32) + number)

    ids = F.array_sort(F.collect_list("conv_id"))
    equal = (conversation_paths(turns, conversations)
             .groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
             .agg(F.first("words").alias("words"), ids.alias("ids"))
             .select("path", "range", "words", F.get("ids", F.lit(0)).alias("least"), F.size("ids").cast("long").alias("count"),
                     F.array_join(F.transform("ids", lambda one: one.cast("string")), ",").alias("ids")))
    nodes = stored(equal.repartitionByRange("path").sortWithinPartitions("path", "range").mapInArrow(partial_nodes, _PARTIAL_SQL), "tree-nodes")

    # One row per block, each next to the one before it.
    borders = nodes.where("first_path is not null").select(
        "first_path", "first_words", F.lag("last_path").over(Window.orderBy("shard")).alias("before")).where("before is not null")
    twice = borders.mapInArrow(_counted_twice, "key binary, depth long, n_children long, n_leaves long, saved_tokens long")
    inner = nodes.where("depth is not null")
    on_border = inner.where("key is not null")
    whole = on_border.unionByName(twice, allowMissingColumns=True).groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *(F.sum(name).alias(name) for name in _SUMS),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256"))

    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    smallest = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Children of a node at a border learn its smallest member block by block, so that no task gets all children of a common beginning.
    per_block = on_border.select("shard", F.col("key").alias("parent_key")).distinct().join(smallest, "parent_key")
    below = inner.where("key is null and parent_key is not null").drop("parent_conv_id").join(per_block, ["shard", "parent_key"])
    return (inner.where("key is null and parent_key is null").select(*columns)
            .unionByName(below.select(*columns))
            .unionByName(whole.join(smallest, "parent_key", "left").select(*columns)))
