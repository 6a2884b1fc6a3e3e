"""Detect benchmark contamination in training documents using spaced seeds and built-in DataFrame functions.

A seed is the hash of the words that a mask selects from a word sequence. A substitution only affects the
seeds that include that word, so a few masks together cover every window within the substitution limit.
Each seed hit aligns a document with a benchmark item, and the surrounding words are then compared exactly.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from aidlens.llm.corpus import join_findings, row_key, select_texts, without
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import repartition_small_input
from aidlens.workspace import materialize, materialize_result

_WORD = r"[\p{L}\p{M}\p{N}]+"
_OVERLAP = ("item_id", "start_word", "end_word", "item_start_word", "equal_words")

# Bloom filter mask: three bits of a 64-bit cell, chosen by the seed's high bits. Shift distances are modulo 64.
_SEED_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {skip})))" for skip in (46, 52, 58)
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Finds every sequence of ``window`` words that matches a benchmark item with at most ``substitutions`` mismatches.

    Words are case-insensitive runs of letters and digits. An item shorter than the window must match exactly
    and in full. Items under ``min_words`` are too short to indicate leakage and never match, nor do null or
    empty texts. Each row is evaluated on its own text regardless of its id, and items are deduplicated.

    In ``masks``, ``#`` selects a word and ``-`` skips it. Masks that could miss an overlap are rejected.
    Corpus seeds are prefiltered by a Bloom filter of at most ``filter_cells`` 64-bit cells, so only
    likely hits are shuffled. For a very large benchmark, allow one cell per three words.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    filter_cells: int = 2**21

    def __post_init__(self):
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks would miss a window with changes at {mismatches}"
                )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError(f"No mask fits into an item of {self.min_words} words")

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and their ``overlaps`` for each row.

        An overlap spans the document's words from ``start_word`` to ``end_word`` (zero-based, end-exclusive).
        ``equal_words`` counts how many of them match the item's words starting at ``item_start_word``.
        """
        joined_df = join_findings(
            select_texts(documents), self._findings(documents, benchmark), "left"
        )
        overlaps = coalesce("overlaps", array())
        return joined_df.select(
            "document.doc_id",
            isnotnull("overlaps").alias("contaminated"),
            array_distinct(overlaps["item_id"]).alias("item_ids"),
            overlaps.alias("overlaps"),
        )

    def decontaminate(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that overlap any item in ``benchmark``, a table of ``item_id`` and ``text``."""
        return without(documents, self._findings(documents, benchmark))

    def _findings(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        def find_overlaps() -> DataFrame:
            texts = select_texts(documents)
            items = benchmark.select("item_id", "text").distinct()
            items = materialize(
                items.select(
                    xxhash64("item_id", "text").alias("item"), "item_id", _words("text")
                )
            )
            overlaps = self._verify(
                texts, items, materialize(self._alignments(texts, items))
            )
            return overlaps.groupBy("row_key").agg(
                sort_array(collect_set(struct(*_OVERLAP))).alias("overlaps")
            )

        return materialize_result(documents.sparkSession, find_overlaps)

    def _alignments(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return each document, item and ``shift`` with seed hits, plus the first and last hit position in the item."""
        item_seeds = (
            self._seeds(items, "item")
            .filter("fits")
            .select("seed", "item", col("place").alias("hit"))
        )
        item_seeds = materialize(item_seeds)
        cell = pmod("seed", lit(self.filter_cells))
        bits = expr(_SEED_BITS)
        bloom_filter = item_seeds.groupBy(cell.alias("cell")).agg(
            bit_or(bits).alias("set_bits")
        )

        doc_seeds = self._seeds(
            repartition_small_input(texts).select(row_key(), _words("text")), "row_key"
        ).withColumn("cell", cell)
        candidates = doc_seeds.join(broadcast(bloom_filter), "cell").filter(
            bits.bitwiseAND(col("set_bits")) == bits
        )
        hits = skew_aware_join(
            materialize(candidates.select("row_key", "place", "seed")),
            item_seeds,
            ["seed"],
        )
        return hits.groupBy("row_key", "item", expr("place - hit as shift")).agg(
            F.min("hit").alias("first_hit"), F.max("hit").alias("last_hit")
        )

    def _seeds(self, df: DataFrame, key_col: str) -> DataFrame:
        """Compute a ``seed`` for each mask at each position in ``words``; ``fits`` flags masks that stay in bounds."""
        words, pos = col("words"), col("place")
        # A plain explode would add a filter for empty arrays, which would tokenize every text twice.
        exploded_df = df.select(
            key_col, words, posexplode_outer(words).alias("place", "word")
        )
        seeds = [
            xxhash64(
                lit(mask), *[get(words, pos + offset) for offset in _mask_offsets(mask)]
            )
            for mask in self.masks
        ]
        mask_lengths = lit([len(mask) for mask in self.masks])
        seeds_df = exploded_df.select(
            key_col, pos, words, posexplode(array(seeds)).alias("mask", "seed")
        )
        return seeds_df.select(
            key_col,
            pos,
            "seed",
            (pos + mask_lengths[col("mask")] <= size(words)).alias("fits"),
        )

    def _verify(
        self, texts: DataFrame, items: DataFrame, alignments: DataFrame
    ) -> DataFrame:
        """Compare the words within a window of the hits, keeping alignments where some window has enough matches."""
        candidate_docs = join_findings(
            texts, alignments.select("row_key"), "left_semi"
        ).distinct()
        aligned_items = skew_aware_join(
            alignments, items.withColumnRenamed("words", "item_words"), ["item"], "left"
        )
        candidate_pairs = candidate_docs.select(
            "row_key", _words("document.text")
        ).join(aligned_items, "row_key")
        hit_contexts = candidate_pairs.selectExpr(
            "*",
            f"greatest(first_hit - {self.window}, 0, -shift) as first",
            f"least(last_hit + {self.window}, size(item_words), size(words) - shift) - first as length",
        ).selectExpr(
            "row_key",
            "item_id",
            "shift",
            "first",
            f"least({self.window}, size(item_words)) as width",
            f"if(width < {self.window}, width, width - {self.substitutions}) as needed",
            "slice(words, shift + first + 1, length) as found",
            "slice(item_words, first + 1, length) as expected",
        )
        # Materialize first so the slower array functions only process the words around a hit, not whole documents.
        return (
            materialize(hit_contexts)
            .filter("size(found) >= width")
            .withColumn("equal", expr("zip_with(found, expected, (a, b) -> a = b)"))
            .withColumn("starts", expr("sequence(0, size(found) - width)"))
            .withColumn(
                "starts",
                expr(
                    f"filter(starts, s -> {_count_equal_words_sql('s', 'width')} >= needed)"
                ),
            )
            .filter("size(starts) > 0")
            .selectExpr(
                "*",
                "array_min(starts) as start",
                "array_max(starts) + width - start as span",
            )
            .selectExpr(
                "row_key",
                "item_id",
                "shift + first + start as start_word",
                "start_word + span as end_word",
                "first + start as item_start_word",
                f"{_count_equal_words_sql('start', 'span')} as equal_words",
            )
        )


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_WORD), 0).alias("words")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _count_equal_words_sql(start: str, length: str) -> str:
    return f"size(array_remove(slice(equal, {start} + 1, {length}), false))"
