"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract,
    size,
    sort_array,
    to_json,
)

from aidlens.llm.corpus import held_out
from aidlens.llm.decontamination import SpacedSeeds
from aidlens.llm.language import LanguageModel
from aidlens.llm.licenses import LicenseScanner
from aidlens.llm.lines import LineDeduplicator
from aidlens.llm.packing import chunk_documents, pack_chunks
from aidlens.llm.scoring import CorpusModel
from aidlens.llm.simhash import SimHash
from aidlens.llm.token_files import read_token_files, write_token_files
from aidlens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from aidlens.llm.top_k import InnerProductSearch, quantize
from aidlens.llm.urls import Rule, UrlFilter
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import repartition_small_input
from aidlens.sources.inputs import input_path
from aidlens.workspace import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    groups = SimHash(shingle_words=4, radius=4).groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents contaminated with benchmark passages, with the matched items and their positions."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return SpacedSeeds().report(documents, benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of plain license phrase matches."""
    scanned = LicenseScanner().scan(
        repartition_small_input(read_table(spark, data_dir, "documents"))
    )
    return scanned.withColumn(
        "phrases", F.filter("spans", lambda span: span["phrase"])
    ).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start_word").alias("first_word"),
        array_max("phrases.start_word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in the training sequences, with a checksum in place of its token ids."""
    encoder = DocumentEncoder(resolve_tokenizer_path(TOKENIZER), end_id=0)
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), encoder, SEQUENCE_TOKENS
    )
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunk_checksums, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the labels of pages on the same host.

    A page's URL path ends with its document id. The page is flagged as bad if that document is
    labeled toxic or low quality.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    doc_id = (
        regexp_extract("url", r"^[^?#]*/([0-9]+)(\.html|/)?([?#]|$)", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    doc_flags = labels.select("doc_id", expr("quality = 0 or toxic = 1").alias("bad"))
    return UrlFilter(URL_RULES).judge(
        pages, skew_aware_join(pages.select("url", doc_id), doc_flags, ["doc_id"])
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return LineDeduplicator(threshold=0.8).report(
        read_table(spark, data_dir, "documents")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, read them back, and return one row per document with a checksum."""
    output_dir = scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(resolve_tokenizer_path(TOKENIZER), end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language proportions, training on two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(~held_out(3)))
    predictions = repartition_small_input(documents).select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out(3).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        to_json("found.shares").alias("shares"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four fifths of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = CorpusModel.fit(documents.filter(~held_out(5)))
    return model.score(documents).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product after integer quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return InnerProductSearch(k=5).search(vectors.filter("vec_id % 50 = 0"), vectors)
