"""Near-duplicate documents, found by an inverted join over the coordinates of their MinHash signatures.

1. A document becomes the set of its distinct ``SHINGLE``-word runs. Documents
   with the same set collapse into one node, named by the smallest doc_id.
2. A node is posted under each of its ``COORDINATES`` signature values. Two sets
   that are just alike enough agree on ``least_matches`` coordinates but for at most
   ``MISSED`` of such pairs, and far fewer above that similarity.
3. Agreeing on that many means sharing one of the ``COORDINATES - least_matches + 1``
   rarest values of either node, so only these are merged (prefix filter) and the
   long posting lists of shared boilerplate are skipped; their matches are counted
   on the signatures themselves.
4. Within a posting list each node is first compared with its smallest node only.
   Lists whose nodes are then connected need nothing more. Where a list holds
   several components, its nodes are posted again under the rarest members of their
   full sets, and only those of different components that can still reach the
   similarity are compared. So a large group of near copies costs about one
   comparison per copy, and no link is lost.
5. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.components import connected
from saleflake.llm.tables import stored
from saleflake.llm.words import TextBlock, blocks, mix

SHINGLE = 5
# Percent of their shingles that two near duplicates share, unless said otherwise.
SIMILARITY = 85
COORDINATES = 32
MISSED = 1e-6

_SALTS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(similarity: int) -> int:
    """The coordinates on which all but MISSED of the pairs with this similarity agree at least."""
    chance, matches, missed = similarity / 100, 0, 0.0
    while True:
        missed += comb(COORDINATES, matches) * chance ** matches * (1 - chance) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(1, matches)
        matches += 1


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    at, hashes = block.windows(SHINGLE)
    cuts = np.searchsorted(at, block.first)
    sets = [np.unique(hashes[low:high]) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    for text in np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE)):
        total = np.uint64(block.counts[text])
        for word in block.hashes[block.first[text]:block.first[text + 1]]:
            total = mix(np.array([total ^ word]))[0]
        sets[text] = np.array([total])
    return sets


def _digests(sets: list[np.ndarray]) -> list[int]:
    """One 63-bit name per set, from two sums over its members."""
    return [int(mix(np.array([mix(one).sum() ^ np.uint64(len(one))]))[0] >> np.uint64(1)) for one in sets]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of coordinate values per set; each value also names its coordinate."""
    filled = np.array([len(one) > 0 for one in sets], dtype=bool)
    out = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
    if filled.any():
        members = np.concatenate(sets)
        starts = (np.cumsum([len(one) for one in sets]) - [len(one) for one in sets])[filled]
        for k, salt in enumerate(_SALTS):
            out[filled, k] = mix(np.minimum.reduceat((members ^ (members >> np.uint64(29)) ^ salt) * salt, starts) ^ salt)
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sets = shingle_sets(TextBlock(batch.column("text"), lower=True))
        signatures = _signatures(sets).view(np.int64)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(one) for one in sets], pa.int64()),
            "digest": pa.array(_digests(sets), pa.int64()),
            "signature": pa.ListArray.from_arrays(offsets, pa.array(signatures.ravel())),
        })


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sets = shingle_sets(TextBlock(batch.column("text"), lower=True))
        offsets = np.concatenate([[0], np.cumsum([len(one) for one in sets])]).astype(np.int32)
        members = np.concatenate(sets).view(np.int64)
        yield pa.record_batch({"node": batch.column("doc_id"),
                               "members": pa.ListArray.from_arrays(offsets, pa.array(members))})


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``similarity`` percent alike."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("of_b")), "b")
            .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("shared")))
    return both.where(f"100 * shared >= {similarity} * (n_a + n_b - shared)").select("a", "b")


def _rare_postings(nodes: DataFrame, matches: int) -> DataFrame:
    """(key, node) for the rarest signature values of each node that others share."""
    postings = nodes.select("node", F.explode("signature").alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    seen = (postings.join(shared, "key").groupBy("node")
            .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("seen"))
            .where(F.size("seen") >= matches))
    # Values of one node only are the rarest and fill the rest of the prefix.
    rare = F.slice("seen", F.lit(1), F.size("seen") - (matches - 1))
    return seen.select("node", F.explode(rare).alias("rare")).select("rare.key", "node")


def _rivals(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, node, root, ...) of the posting lists that hold nodes of several components."""
    placed = postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(mixed.select("key"), "key")


def _across_components(postings: DataFrame, roots: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components whose full sets can be alike enough.

    Two sets that are alike share one of the rarest few members of each. Members
    are ordered from rare to common; ``place`` counts from the rare end. A node that
    differs from a common base by its own edits has these in front, so it meets none
    of the base's other copies.
    """
    rivals = _rivals(postings, roots).select("node").distinct()
    members = sets.join(rivals, "node").select("node", F.size("members").alias("n"), F.explode("members").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    placed = (members.join(shared, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("times", "key"))).alias("seen"))
              .withColumn("front", F.expr(f"cast(n - ceil({similarity} * n / 100) + 1 - (n - size(seen)) as int)")).where("front > 0")
              .select("node", "n", (F.col("n") - F.size("seen")).alias("own"), F.posexplode(F.slice("seen", F.lit(1), F.col("front"))))
              .select("node", "n", (F.col("own") + F.col("pos")).alias("place"), "col.key"))
    placed = stored(_rivals(placed, roots), "rivals")
    enough = f"least(n_a - place_a, n_b - place_b) * {100 + similarity} >= {similarity} * (n_a + n_b)"
    names = ["key", "node", "n", "place", "root"]
    one, other = (placed.select(names).toDF("key", *(f"{x}_{side}" for x in names[1:])) for side in "ab")
    return (one.join(other, "key").where("root_a < root_b").where(enough)
            .where(f"100 * least(n_a, n_b) >= {similarity} * greatest(n_a, n_b)")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets are at least ``similarity`` percent alike.
    Only doc_id (long) and text are read. ``component_id`` is the smallest doc_id
    reachable over links, itself included; ``kept`` marks the document that has
    it. Null and wordless texts have no shingles and stay alone. A row without a
    doc_id is kept and linked with nothing. Rows that share a doc_id count as one
    document. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = stored(texts.mapInArrow(
        _summaries, "doc_id long, n_shingles long, digest long, signature array<long>"), "signatures")
    nodes = stored(summaries.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles")
                   .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "nodes")
    postings = stored(_rare_postings(nodes, least_matches(similarity)), "postings")

    wanted = postings.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "semi").mapInArrow(_full_sets, "node long, members array<long>"), "sets")

    smallest = postings.groupBy("key").agg(F.min("node").alias("a"))
    stars = (postings.join(smallest, "key").where("node > a").groupBy("node", "a").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("node").agg(F.max(F.struct("n", -F.col("a"))).alias("best"))
             .select((-F.col("best.col2")).alias("a"), F.col("node").alias("b")))
    links = stored(_confirmed(stars, sets, similarity), "links")
    rest = stored(_confirmed(_across_components(postings, connected(links), sets, similarity), sets, similarity), "links")
    roots = connected(links.union(rest))

    same = nodes.join(roots, "node", "left").select("digest", "n_shingles", F.coalesce("root", "node").alias("component_id"))
    return (summaries.drop("signature").join(same, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Of rows that share a doc_id one stays, too. Rows without a doc_id stay.
    """
    dropped = near_duplicates(documents, similarity).where("not kept").select("doc_id").distinct()
    # Both steps need equal ids together, so the texts are shuffled once.
    stay = documents.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return stay.unionByName(documents.where("doc_id is null")).select(documents.columns)
