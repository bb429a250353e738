"""Ready-to-run corpus jobs. Each takes a Spark session and a directory containing ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    xxhash64,
)

from cinderwind.llm.fingerprints import fingerprint
from cinderwind.llm.line_dedup import remove_repeated_lines
from cinderwind.llm.mixing import plan_mix
from cinderwind.llm.ordering import assign_row_numbers
from cinderwind.llm.packing import pack_documents
from cinderwind.llm.quality import evaluate_quality
from cinderwind.llm.sharding import assign_shards
from cinderwind.llm.simhash import find_near_duplicate_groups
from cinderwind.llm.texts import ensure_parallelism, encode_utf8
from cinderwind.llm.token_counts import token_count
from cinderwind.llm.token_shards import write_token_shards
from cinderwind.llm.toxicity import ToxicityModel, train_toxicity
from cinderwind.workspace import materialize, scratch_path

TOKEN_LIMIT = 512
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.5


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_for_text_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents with enough parallelism for a job that processes every text before its first shuffle."""
    return ensure_parallelism(load_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest, for comparison with later versions."""
    return load_for_text_processing(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = load_for_text_processing(spark, data_dir).select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        token_count(spark, "text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(load_for_text_processing(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mix weighted by ``assign_cyclic_weights``."""
    docs = load_documents(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(ensure_parallelism(docs), assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_texts(load_for_text_processing(spark, data_dir))


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, length and checksum."""
    shards = write_token_shards(
        load_documents(spark, data_dir), scratch_path(spark, "token-shards")
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = load_for_text_processing(spark, data_dir)
    model = fit_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, so cannot be added incrementally."""
    records = load_documents(spark, data_dir).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    # A global sort scans its input twice, so materialize first to avoid rereading the texts.
    records = materialize(records, "records")
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, N_SHARDS).select(
        *records.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and the outlier check."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_results = evaluate_quality(load_for_text_processing(spark, data_dir))
    return quality_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed line spans."""
    return remove_repeated_lines(
        load_for_text_processing(spark, data_dir).select("doc_id", "text")
    )


JOBS = {
    job.__name__: job
    for job in (
        document_fingerprints,
        token_counts,
        simhash_groups,
        source_mix,
        packed_sequences,
        token_shard_index,
        toxicity_scores,
        shuffled_shards,
        quality_verdicts,
        deduplicated_lines,
    )
}


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    numbered_sources, _ = assign_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return numbered_sources.select(
        "row.source", (1 + col("number") % 3).alias("weight")
    )


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack each text's tokens plus an EOS token, keeping duplicate texts in separate sequences."""
    return pack_documents(
        docs, token_count(docs.sparkSession, "text") + 1, xxhash64(encode_utf8("text"))
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the toxic labels outside the holdout set. Non-toxic labels are only used to estimate the class prior."""
    train_labels = labels.select("doc_id", "toxic").filter(~_is_held_out())
    # Training deduplicates texts, so the prior must be estimated on deduplicated texts too.
    labelled = (
        docs.select("doc_id", xxhash64(encode_utf8("text")).alias("text_hash"))
        .distinct()
        .join(train_labels, "doc_id")
    )
    text_labels = labelled.groupBy("text_hash").agg(
        F.max((col("toxic") == 1).cast("int")).alias("toxic")
    )
    prior = text_labels.agg(avg("toxic")).first()[0] or 0.0
    return train_toxicity(docs, train_labels.filter(col("toxic") == 1), prior)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
