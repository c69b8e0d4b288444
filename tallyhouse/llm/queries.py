"""Run each corpus operator with its production settings on a directory of Parquet datasets.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    alignment,
    bpe,
    licenses,
    mixing,
    quality_rules,
    url_filter,
    warc,
)
from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.frames import lean_jobs
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.quality_classifier import fit_quality_model
from tallyhouse.llm.simhash import group_by_simhash
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.token_pair import TokenizerPair
from tallyhouse.sources.datasets import dataset_path
from tallyhouse.sources.scratch import Scratch, make_unique_path, materialize

COSINE_THRESHOLD = 0.93
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REVISIT_BYTES = 1000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)
SOURCE_WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
QUALITY_CUT, FOLDS = 0.3, 5
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
MIN_REPEAT_BYTES = 100
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
NEIGHBOURS, QUERY_EVERY = 5, 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus dataset by name."""
    return spark.read.parquet(dataset_path(data_dir, name))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is the representative."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_by_simhash(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return the record metadata."""
    archive = warc.Archive(spark, make_unique_path(spark, "archive"))
    archive.add(
        warc.build_page_records(read_table(spark, data_dir, "pages"), MIN_REVISIT_BYTES)
    )
    return archive.records().select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        F.length("full_payload").cast("long").alias("payload_bytes"),
        F.sha1("full_payload").alias("payload_digest"),
        warc.get_warc_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(spark, read_table(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def tokenize_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into packed ids for training shards. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return docs.select(
        "doc_id", bpe.Tokenizer(spark, vocabulary).round_trip("text").alias("trip")
    ).selectExpr(
        "doc_id",
        "length(trip.packed_ids) div 4 AS n_tokens",
        "sha2(trip.packed_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.packed_ids AS packed_ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and best-matching URL rule, and whether the page is allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.parse_rules(spark, URL_RULES)
    ).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, comma-separated for tools without array support."""
    detected = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), licenses.load_known_licenses(spark)
    )
    return detected.selectExpr(
        "doc_id",
        "license_id",
        "array_join(licenses, ',') AS licenses",
        "size(licenses) AS n_licenses",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = mixing.compute_sampling_rates(
        doc_sizes, SOURCE_WEIGHTS, F.col("size"), max_repeats=MAX_REPEATS
    )
    return mixing.with_copy_counts(doc_sizes, rates).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def held_out() -> Column:
    """Return a predicate for documents in the holdout fold, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def score_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str, kept_columns: Sequence[str]
) -> DataFrame:
    """Train on the non-holdout labels and return the ``kept_columns`` of ``docs`` with ``score`` and ``kept``."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(
        docs, train_labels, score_at_cut=QUALITY_CUT, kept_columns=kept_columns
    ).corpus()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir, ["doc_id"]
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it fails a base rule, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality_rules.apply_rules(docs, measures=REPORTED_MEASURES)
    base_failed = " OR ".join(quality_rules.BASE_RULES.values()).format_map(
        {name: name for name in REPORTED_MEASURES}
    )
    return evaluated.selectExpr(
        "doc_id", *REPORTED_MEASURES, f"{base_failed} AS base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics for each document, with a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment metrics for two tokenizers. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.from_files(
        *(os.path.join(base_dir, name) for name in ALIGNED_FILES)
    )
    with Scratch(spark) as scratch, lean_jobs(spark):
        aligned = alignment.align_tokenizers(
            scratch, read_table(spark, data_dir, "documents"), tokenizers
        ).documents
        digest = alignment.hash_groups(tokenizers).alias("groups_sha256")
        return materialize(aligned.select("doc_id", *alignment.MEASURES, digest))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    matches = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return matches.orderBy("query_id", "rank")
