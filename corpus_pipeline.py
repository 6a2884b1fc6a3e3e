"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the columns of ``documents``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from aidlens.llm.decontamination import SpacedSeeds
from aidlens.llm.language import LanguageModel
from aidlens.llm.lines import LineDeduplicator
from aidlens.llm.packing import chunk_documents, pack_chunks
from aidlens.llm.queries import SEQUENCE_TOKENS, TOKENIZER, read_table
from aidlens.llm.simhash import SimHash
from aidlens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from aidlens.workspace import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep documents written at least half in those languages.

    Classification uses only the text, so ``lang`` may be null. Null texts and texts without letters
    are dropped. If there are no labelled rows to train on, all documents are dropped.
    """
    return LanguageModel.fit(docs).drop_others(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that consist only of such lines.

    ``n_chars`` is recomputed from the remaining text. Null and empty texts pass through.
    """
    return (
        LineDeduplicator(threshold=0.8)
        .deduplicate(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return SimHash(shingle_words=4, radius=4).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are retained."""
    return SpacedSeeds().decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence.

    A null or empty text yields one chunk containing only the end-of-document token.
    """
    chunks_df = chunk_documents(
        docs,
        DocumentEncoder(resolve_tokenizer_path(TOKENIZER), end_id=0),
        SEQUENCE_TOKENS,
    )
    return pack_chunks(chunks_df, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
