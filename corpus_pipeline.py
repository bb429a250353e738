"""From raw documents to packed training sequences: drop toxic text, deduplicate, mix the sources and pack."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cinderwind.llm import jobs
from cinderwind.llm.line_dedup import deduplicate_lines
from cinderwind.llm.mixing import apply_mix, plan_mix
from cinderwind.llm.simhash import drop_near_duplicates
from cinderwind.llm.stages import run_stages
from cinderwind.session import build_session
from cinderwind.workspace import temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and the labels in ``sf_dir``, then drop documents it scores as toxic."""
    model = jobs.fit_toxicity_model(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return docs.filter(model.score(col("text")) < jobs.TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and recompute ``n_chars``. Drop a document only if it had no other content."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group. All texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, preserving its ID, to match the target source weights."""
    return apply_mix(docs, plan_mix(docs, jobs.assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, placing upsampled copies of a document in different sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Null texts are treated as empty, extra columns are preserved until packing, and empty input gives empty output.
    If ``work_dir`` is set, stage outputs are saved there and a rerun resumes after the last completed stage.
    """
    return run_stages(
        STAGES, jobs.load_for_text_processing(spark, sf_dir), sf_dir, work_dir
    )


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's table, to resume a stopped run from",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.data, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
