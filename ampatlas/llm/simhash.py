"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code keys to find similar fingerprints.

Only fingerprints are shuffled, never texts. Documents with the same fingerprint are first reduced to one
representative, so a group of duplicates costs the same as a single document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ampatlas.llm import golay
from ampatlas.llm.blocks import map_blocks_to_columns, to_list_array
from ampatlas.llm.corpus import utf8_bytes, pack_row
from ampatlas.operators.graphs import connected_components
from ampatlas.operators.joins import lookup_join, estimate_row_bytes
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.storage.scratch import stage, stage_observed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Larger buckets are split by finer-grained keys instead of being compared pairwise.
MAX_BUCKET_SIZE = 64

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the strict bitwise majority of the XXH64 hashes of the text's shingles, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    majority = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "little", signed=True)


def add_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the SimHash of the full ``text``.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return docs.withColumns(
        map_blocks_to_columns(compute_fingerprints, "fingerprint bigint", utf8_bytes())
    )


def _fuzzy_keys(fingerprints: pa.Array) -> pa.Array:
    return to_list_array(*golay.fuzzy_keys(fingerprints.to_numpy()))


def find_near_duplicate_pairs(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all ``node`` pairs (``tail``, ``head``) with fingerprints within Hamming distance ``max_distance``.

    ``fingerprint`` must be unique. A large cluster of near duplicates can skew a Golay bucket. Its members are then
    joined on their one-bit neighbours instead, which finds every pair and limits each key to 65 of them.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find fingerprints that differ in at most {golay.MAX_DISTANCE} bits"
        )
    keys = explode_outer(arrow_udf(_fuzzy_keys, "array<bigint>")("fingerprint")).alias(
        "key"
    )
    keyed = nodes.select("node", "fingerprint", keys).selectExpr(
        "*", "count(*) OVER (PARTITION BY key) AS members"
    )
    candidates = stage(keyed.filter("members > 1"))

    flip_masks = (
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    skewed = (
        candidates.filter(col("members") > max_bucket)
        .select("node", "fingerprint")
        .distinct()
    )
    rekeyed = skewed.selectExpr(
        "*", f"explode(transform({flip_masks}, flip -> fingerprint ^ flip)) AS key"
    )
    members = (
        candidates.filter(col("members") <= max_bucket)
        .drop("members")
        .unionByName(rekeyed)
    )
    return (
        members.toDF("tail", "ours", "key")
        .join(members.toDF("head", "theirs", "key").hint("merge"), "key")
        .filter(f"tail < head AND bit_count(ours ^ theirs) <= {max_distance}")
        .select("tail", "head")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the minimum ``doc_id`` in the connected component. Texts without words share fingerprint 0 and form one group.
    Duplicate rows get the same result. Rows with a null id add no edges and have a null ``component_id``.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = stage(
        add_simhash(docs, shingle_words).selectExpr(
            "bigint(doc_id) AS doc_id", "fingerprint"
        )
    )
    nodes = stage(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    edges, stats = stage_observed(
        find_near_duplicate_pairs(nodes, max_distance, max_bucket).withColumn(
            "graph", lit(0)
        )
    )
    groups, stats = stage_observed(
        nodes.join(connected_components(edges, stats["rows"]), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, node) AS component")
    )
    labelled = lookup_join(
        fingerprints,
        groups,
        ["fingerprint"],
        ["doc_id"],
        "left",
        stats["rows"] * estimate_row_bytes(groups),
    )
    component = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
    return labelled.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows sharing an id are deduplicated to one row. Rows with a null id belong to no group and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    rows = docs.select("doc_id", xxhash64("text").alias("tie_break"), pack_row())
    deduped = top_n_per_group(
        rows.join(canonical_ids, "doc_id", "left_semi"), ["doc_id"], ["tie_break"]
    ).select("row.*")
    return deduped.union(docs.filter("doc_id IS NULL"))
