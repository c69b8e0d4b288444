"""Pipeline from raw documents to training tokens: quality filter, two deduplication passes, mixing and tokenization.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``documents``, and ``run``
materializes each result in the shared directory so that downstream stages never recompute it.

Every stage passes extra columns through regardless of name, never truncates text, and returns an empty result for
an empty table. Duplicate rows are treated identically, except that the SimHash stage keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.frames import LARGE_ROW_WRITE_OPTIONS, wrap_rows, unwrap_rows
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.sources.scratch import Scratch, materialize, owned_results


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects. Null text is scored as empty; ties at the threshold are kept."""
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unwrap_rows(
        queries.score_documents(spark, wrapped_df, data_dir, ["row"]).filter("kept"), {}
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id per cluster.

    Null and blank texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier text, including partially covered characters, and recompute ``n_chars``.

    Every row is kept, even if all its text is removed. Null text and text without duplicate spans are unchanged.
    """
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped_df = remove_repeats(
        wrapped_df, queries.MIN_REPEAT_BYTES, whole_characters=True
    )
    deduped_df = deduped_df.select(
        "row",
        F.when(F.size("spans") > 0, F.col("kept_bytes").cast("string")).alias("rest"),
    )
    updated_columns = {"text": F.col("rest"), "n_chars": F.length("rest")}
    row = F.col("row")
    for name in updated_columns.keys() & docs.columns:
        row = row.withField(name, F.coalesce(updated_columns[name], F.col("row")[name]))
    return unwrap_rows(deduped_df.select(row.alias("row")), {})


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies keep their ``doc_id``; null is a separate source."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each input row's packed token ids and the digest of their decoded text; null text has none."""
    return queries.tokenize_documents(spark, docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. An empty table produces an empty result."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, data_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            with owned_results(spark):
                docs = scratch.materialize(
                    stage(spark, docs, data_dir), LARGE_ROW_WRITE_OPTIONS
                )
        return materialize(final_stage(spark, docs, data_dir))
