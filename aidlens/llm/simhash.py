"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound on
the Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned. All
remaining pairs are compared exhaustively with XOR and popcount.

Popcount pruning alone removes less than half of all pairs. Fingerprints are therefore first assigned to
overlapping shards so that any two within the radius share a shard, and tiles are paired within a shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    sequence,
    struct,
)

from aidlens.llm.batches import use_small_batches
from aidlens.llm.components import connected_components, union_sets
from aidlens.llm.corpus import row_key, select_texts, without
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import (
    repartition_small_input,
    with_global_row_number,
)
from aidlens.sources.inputs import constant_array
from aidlens.workspace import materialize, materialize_result

_BITS = 64
_HASH_SEED = 42
_ROWS_PER_STEP = 64
_SHINGLES_PER_STEP = 2**15
_MAX_SHARED_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """Transitively clusters documents whose fingerprints are within Hamming distance ``radius``.

    A fingerprint is the bitwise majority of the XXH64 hashes of a text's shingles of ``shingle_words``
    words, including duplicates, after ASCII lowercasing; tied bits are 0. A shorter text is one shingle.
    Null and blank texts have fingerprint 0 and are clustered like any other. ``tile_size`` and
    ``shard_size`` are measured in fingerprints and only affect how the work is partitioned.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 4096
    shard_size: int = 16_384

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

        Duplicate rows are preserved. Rows with a null id are clustered but ignored when choosing the component id.
        """
        return self._grouped(documents).select(
            "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each cluster, plus any rows with the same id and text."""
        with use_small_batches(documents.sparkSession):
            duplicate_keys = materialize_result(
                documents.sparkSession,
                lambda: self._grouped(documents)
                .filter("row_key != keeper.row_key")
                .select("row_key"),
            )
        return without(documents, duplicate_keys)

    def fingerprint(self, text: Column) -> Column:
        """Compute the 64-bit SimHash fingerprint of a text as a signed long."""
        shingle_words = self.shingle_words

        @arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
            return pa.array(
                [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
            )

        return simhash(text)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Build ``left``-``right`` edges from a materialized table of distinct fingerprints.

        The edges give the same connected components as all pairs within the radius would. Each tile
        pair emits only a spanning forest of its matches, so a dense cluster adds few rows.
        """
        tiles = materialize(self._tiles(fingerprints))
        candidate_popcounts = explode(
            sequence("ones", col("ones") + self.radius)
        ).alias("ones")
        pairs = (
            tiles.select("shard", candidate_popcounts, col("tile").alias("left_tile"))
            .join(
                tiles.select("shard", "ones", col("tile").alias("right_tile")),
                ["shard", "ones"],
            )
            .filter("left_tile <= right_tile")
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                tiles.select("tile", "members")
                .toDF(f"{side}_tile", side)
                .hint("merge"),
                f"{side}_tile",
            )
        compare = partial(_compare_tiles, radius=self.radius)
        return pairs.select("left", "right").mapInArrow(
            compare, "left long, right long"
        )

    def _grouped(self, documents: DataFrame) -> DataFrame:
        """Add each row's cluster representative as ``keeper``. Fingerprints are deduplicated before comparison."""
        fingerprint = self.fingerprint(col("text")).alias("fingerprint")
        rows = materialize(
            repartition_small_input(select_texts(documents)).select(
                "doc_id", row_key(), fingerprint
            )
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        distinct_fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )
        members = distinct_fingerprints.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives = materialize(
            members.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        lookup = skew_aware_join(
            members, representatives, ["component"], "left"
        ).select("fingerprint", "keeper")
        return skew_aware_join(rows, lookup, ["fingerprint"], "left")

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        masks = shard_masks(
            math.ceil(fingerprints.count() / self.shard_size), self.radius
        )
        sharded = fingerprints.select(
            "fingerprint", explode(constant_array(masks, "long")).alias("mask")
        ).selectExpr(
            "xxhash64(mask, fingerprint & mask) as shard",
            "bit_count(fingerprint) as ones",
            "fingerprint",
        )
        numbered = with_global_row_number(sharded, sharded.columns, "position")
        return numbered.groupBy(
            "shard", "ones", expr(f"position div {self.tile_size} as run")
        ).agg(
            F.min("position").alias("tile"),
            collect_list("fingerprint").alias("members"),
        )


def shard_masks(num_shards: int, radius: int) -> list[int]:
    """Return bit masks that each partition the fingerprints into about ``num_shards`` shards.

    Two fingerprints within the radius agree on at least ``k`` of ``radius + k`` disjoint bit blocks.
    Every combination of ``k`` blocks is a mask, so the pair is equal under at least one mask. There
    are always more shards than masks, so this reduces the number of comparisons.
    """
    mask_bits = max(num_shards - 1, radius + 1).bit_length()
    for shared_blocks in range(1, _MAX_SHARED_BLOCKS + 1):
        block_width = min(
            math.ceil(mask_bits / shared_blocks),
            (_BITS - 1) // (radius + shared_blocks),
        )
        if shared_blocks * block_width >= mask_bits:
            break
    block_masks = [
        (2**block_width - 1) << (block_width * block)
        for block in range(radius + shared_blocks)
    ]
    return sorted(
        {sum(combination) for combination in combinations(block_masks, shared_blocks)}
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            nodes = np.concatenate([left.values, right.values])
            rows, columns = np.split(nodes.view(np.uint64), [len(left)])
            roots = np.arange(len(nodes))
            for start in range(0, len(rows), _ROWS_PER_STEP):
                distances = np.bitwise_count(
                    rows[start : start + _ROWS_PER_STEP, None] ^ columns
                )
                if len(matches := np.flatnonzero(distances <= radius)):
                    union_sets(
                        roots,
                        start + matches // len(columns),
                        len(rows) + matches % len(columns),
                    )
            # A tile paired with itself contains each node twice, so deduplicate the edges.
            if len(
                edges := np.unique(
                    np.column_stack([nodes[roots], nodes])[nodes != nodes[roots]],
                    axis=0,
                )
            ):
                yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})
