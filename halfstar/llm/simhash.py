"""Near-duplicate detection with SimHash, using an anchor-point similarity join to find close fingerprints.

The anchors are the codewords of a covering code, here the Hamming code of length 31: every 31-bit string is within one
bit of exactly one of its 2^26 codewords, called its *home anchor*. If two strings differ in at most t bits, the home
anchor of either is within 1 + t bits of the other. Each fingerprint is therefore replicated to every anchor within that
distance and compared with the fingerprints whose home anchor it is (Afrati et al., "Fuzzy Joins Using MapReduce",
2012).

A single code over all 64 bits would need about 100,000 replicas per fingerprint at Hamming distance 4, so the code is
applied to each half separately: fingerprints within four bits differ in at most two bits of the low half or else in at
most one bit of the high half. This needs about 170 replicas and misses no pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from halfstar.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from halfstar.llm.corpus import Corpus, per_text, stored_steps
from halfstar.llm.words import Words
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.skew import HotKeys
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialise
from halfstar.sources.tables import create_local_df

HASH_SEED = 42
CODE_BITS = 31
HALF_BITS = 32
MAX_DISTANCE = 7
# Approximate maximum length of the lists that fingerprints with the same home anchor are collected into.
MAX_FINGERPRINTS_PER_LIST = 64


def find_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 4,
    max_distance: int = 4,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, with A to Z lower-cased and joined
    by single spaces. A fingerprint bit is 1 if it is set in more than half of the shingles' XXH64 hashes; a tie gives
    0. A text that is null or has no words gets fingerprint 0, which is linked like any other.

    Adds ``fingerprint`` (signed), ``component_id`` (the component's minimum id, null if it has none) and
    ``is_representative``, which is true for exactly one row per component, chosen from the rows with that id.

    :param carry: input columns to include in the result, by default all. They are materialised but not shuffled.
    """
    corpus = Corpus.of(docs, carry)
    fingerprint = per_text(
        partial(_compute_fingerprints, shingle_words), "value bigint", corpus.utf8(text)
    )["value"]
    rows = corpus.rows.select(
        *corpus.carried, corpus.column(doc_id).alias("id"), fingerprint.alias("node")
    )
    corpus = replace(corpus, rows=rows).numbered()
    with stored_steps(docs.sparkSession) as retained_tables:
        first_doc = F.min(struct(isnull("id").alias("nameless"), "id", "row")).alias(
            "first"
        )
        nodes = materialise(
            corpus.rows.groupBy("node").agg(first_doc, count("*").alias("copies"))
        ).frame
        roots = connected_components(
            build_near_duplicate_edges(nodes.select("node"), max_distance)
        )

        duplicates = attach(nodes, roots).filter("copies > 1 OR root IS NOT NULL")
        duplicates = materialise(
            duplicates.select("node", "first", coalesce("root", "node").alias("root"))
        ).frame
        min_ids = duplicates.groupBy("root").agg(F.min("first").alias("first"))
        min_ids = Lookup.store(
            min_ids.selectExpr(
                "root", "first.id AS leader_id", "first.row AS leader_row"
            ),
            "root",
        )
        components = Lookup.store(
            attach(duplicates, min_ids).select("node", "leader_id", "leader_row"),
            "node",
        )
        members = materialise(
            attach(corpus.rows.select("row", "node"), components).dropna(
                subset="leader_row"
            )
        )
        retained_tables.append(members)

    return corpus.result(
        corpus.joined(members.frame.drop("node")),
        fingerprint="node",
        component_id=coalesce("leader_id", "id"),
        is_representative=coalesce("leader_row", "row") == col("row"),
    )


def build_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (node, other) with the same connectivity as all pairs of fingerprints within ``max_distance``.

    The ``node`` column holds distinct fingerprints. Each task immediately reduces its matching pairs to spanning stars,
    so a dense component doesn't emit all its pairs. For a hot anchor, the probe side is salted across many tasks and
    compared with the anchor's home fingerprints one list at a time.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    home_anchors = _assign_anchors(nodes, max_distance, home_only=True)
    num_lists = ceil(count("*") / MAX_FINGERPRINTS_PER_LIST).alias("lists")
    oversized = Lookup.store(
        home_anchors.groupBy("anchor").agg(num_lists).filter("lists > 1"), "anchor"
    )
    list_id = pmod(xxhash64("node"), coalesce("lists", lit(1))).alias("list")
    packed = (
        attach(home_anchors, oversized)
        .groupBy("anchor", list_id)
        .agg(collect_list("node").alias("residents"))
    )

    probes = _assign_anchors(
        nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node"),
        max_distance,
    )
    hot_keys = HotKeys.find(probes, "anchor", wide=True)
    joined = hot_keys.salt(probes).join(
        hot_keys.replicate(packed).hint("merge"), ["anchor", *hot_keys.salt_columns]
    )

    def find_matching_pairs(batch: pa.RecordBatch) -> np.ndarray:
        candidate = batch["residents"].flatten().to_numpy()
        probe = np.repeat(
            batch["node"].to_numpy(), batch["residents"].value_lengths().to_numpy()
        )
        is_match = (
            np.bitwise_count((probe ^ candidate).view(np.uint64)) <= max_distance
        ) & (probe != candidate)
        return np.stack([probe[is_match], candidate[is_match]])

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return spanning_edges(map(find_matching_pairs, batches))

    return joined.select("node", "residents").mapInArrow(
        build_partition_edges, EDGE_SCHEMA
    )


def _assign_anchors(
    nodes: DataFrame, max_distance: int, home_only: bool = False
) -> DataFrame:
    """Pair each ``node`` with every ``anchor`` within the covering radius plus the distance threshold, for each half.

    With ``home_only``, only the node's home anchors are returned.

    With bit positions numbered from 1, a string's syndrome is the XOR of the positions of its set bits, and codewords
    are the strings with syndrome 0. A flip mask therefore yields an anchor if it has the same syndrome as the string.
    """
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    # Each half has at most 36,457 masks that flip four bits or fewer.
    masks = [
        (half, reduce(xor, bits, 0), sum(1 << (bit - 1) for bit in bits))
        for half, threshold in enumerate(thresholds)
        for num_flips in range(2 if home_only else 2 + threshold)
        for bits in combinations(range(1, CODE_BITS + 1), num_flips)
    ]
    masks = create_local_df(
        nodes.sparkSession, masks, {"half": "int", "syndrome": "int", "flip": "bigint"}
    )
    halves = nodes.withColumn("half", explode(lit(list(range(len(thresholds))))))
    halves = halves.withColumn(
        "bits", expr(f"shiftright(node, half * {HALF_BITS}) & {2**CODE_BITS - 1}")
    )
    joined = halves.withColumn("syndrome", _syndrome("bits")).join(
        broadcast(masks), ["half", "syndrome"]
    )
    return joined.selectExpr("node", "(bits ^ flip) * 2 + half AS anchor")


def _syndrome(column: str) -> Column:
    weights = [1 << position for position in range(CODE_BITS.bit_length())]
    masks = {
        weight: sum(1 << (bit - 1) for bit in range(1, CODE_BITS + 1) if bit & weight)
        for weight in weights
    }
    return expr(
        " + ".join(
            f"bit_count({column} & {mask}) % 2 * {weight}"
            for weight, mask in masks.items()
        )
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    text_ids, shingles = Words(texts, lower=True).shingles(shingle_words)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_ids)
    )

    # Building a histogram per byte takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority, bitorder="little").view("<i8")]
