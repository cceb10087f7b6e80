"""Near-duplicate detection using SimHash fingerprints, with Golay-code fuzzy hashing for candidate generation.

Fingerprints are deduplicated, then self-joined on their fuzzy keys. Candidate pairs are verified by Hamming
distance, and each task emits only a spanning forest of the verified edges. The result is exact: no match is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from revpulse.errors import ConfigurationError
from revpulse.llm.batches import map_groups, map_texts
from revpulse.llm.components import connected_components, union_sets
from revpulse.llm.golay import MAX_DISTANCE, with_fuzzy_keys
from revpulse.llm.ragged import sizes_to_offsets, owners, concat_ranges
from revpulse.operators.joins import lookup_join, filter_by_keys
from revpulse.sources.scratch import materialize

SHINGLE_WORDS = 4
HASH_SEED = 42

# Skewed keys with more rows than this are salted into slices of about this size; each slice pair is joined separately.
SLICE_ROWS = 20_000

_ROWS_PER_CALL = 10_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints within Hamming distance ``max_distance`` are connected, so all null and empty texts form one group, as
    do duplicate rows. Each fingerprint is represented by its minimum id, and fingerprints with the same representative
    are also connected. A row with a null id adds no edges: it gets the component of an identical fingerprint, or null.
    Texts are never truncated. Empty input gives empty output, and other columns are ignored regardless of their names.
    """
    fingerprint_col = fingerprint(text_col, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(col(id_col).cast("long").alias("id"), fingerprint_col)
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    roots = connected_components(near_duplicate_edges(nodes, max_distance))
    component_id = coalesce("root", "node").alias("component_id")
    groups = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    members = lookup_join(fingerprints, groups, ["fingerprint"], "left")
    return members.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from :func:`near_duplicate_groups`, keeping the row with the minimum id unchanged.

    Ties on id are broken by text hash. Rows with a null id are always kept. As long as the ids to drop fit within the
    broadcast threshold, text is shuffled only for rows with a duplicate id.
    """
    groups = near_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    ).toDF("id", "print", "first_id")
    is_canonical = bool_or(col("id") == col("first_id")).alias("wins")
    id_stats = (
        groups.dropna(subset="id")
        .groupBy("id")
        .agg(is_canonical, count("*").alias("rows"))
    )
    ids_to_dedupe = materialize(
        id_stats.filter(~col("wins") | (col("rows") > 1)).drop("rows")
    )
    keyed_docs = docs.select(
        col(id_col).cast("long").alias("id"), struct("*").alias("row")
    )
    deduped = lookup_join(keyed_docs, ids_to_dedupe.select("id"), ["id"], "left_anti")
    tied_ids = ids_to_dedupe.filter("wins")
    if not tied_ids.isEmpty():
        row_num = row_number().over(
            Window.partitionBy("id").orderBy(xxhash64(f"row.{text_col}"))
        )
        deduped = deduped.union(
            filter_by_keys(keyed_docs, tied_ids, "id")
            .withColumn("turn", row_num)
            .filter("turn = 1")
            .drop("turn")
        )
    return deduped.select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``node`` pairs with the same connected components as the near-duplicate graph of distinct fingerprints."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigurationError(
            f"fuzzy keys find all links only up to a distance of {MAX_DISTANCE}"
        )
    keyed = with_fuzzy_keys(fingerprints)
    slice_counts = keyed.groupBy("key").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    skewed_keys = materialize(slice_counts.filter(col("slices") > 1))
    num_slices = coalesce("slices", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_slices)
    other_salt = explode(sequence(lit(0), num_slices - 1))
    salted = lookup_join(keyed, skewed_keys, ["key"], "left").select(
        "*", salt.alias("own"), other_salt.alias("other")
    )
    tile_id = xxhash64("key", least("own", "other"), greatest("own", "other"))
    partitioned = salted.select(
        tile_id.alias("tile"), "fingerprint", "node"
    ).repartition("tile")
    return map_groups(
        partitioned,
        "tile",
        lambda batch: _build_spanning_forest(batch, max_distance),
        "node long, root long",
        _ROWS_PER_CALL,
    )


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Sort-merge join each tile with itself and return a spanning forest of the pairs within ``max_distance``.

    Such pairs must agree on at least one of ``max_distance + 1`` interleaved bit sets. Joining on each set in turn
    keeps the cost of a full tile well below quadratic.
    """
    tile_ids = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for first_bit in range(max_distance + 1):
        mask = sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        join_keys = tile_ids.view(np.uint64) + (fingerprints & np.uint64(mask))
        order = np.argsort(join_keys)
        join_keys = join_keys[order]
        sorted_fingerprints = fingerprints[order]
        sorted_indices = node_indices[order]
        has_next = np.append(join_keys[1:] == join_keys[:-1], False)
        left, offset = np.flatnonzero(has_next), 1
        while len(left):
            matches = left[
                np.bitwise_count(
                    sorted_fingerprints[left] ^ sorted_fingerprints[left + offset]
                )
                <= max_distance
            ]
            union_sets(roots, sorted_indices[matches], sorted_indices[matches + offset])
            left = left[has_next[left + offset]]
            offset = offset + 1
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokenized = [text.lower().split() for text in texts.cast(pa.binary()).to_pylist()]
    word_counts = np.array([len(words) for words in tokenized])
    buffer = b" ".join([b"", *(b" ".join(words) for words in tokenized if words), b""])
    space_offsets = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" "))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    starts = space_offsets[first_words] + 1
    ends = space_offsets[
        first_words + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    ]
    hashes = [
        xxh64_intdigest(buffer[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    # Count set bits one byte at a time: multiply each text's byte-value histogram by the byte-to-bits lookup table.
    bin_offsets = owners(shingle_counts) * 256
    byte_columns = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + column, minlength=len(texts) * 256).reshape(-1, 256)
        for column in byte_columns
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
