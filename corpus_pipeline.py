"""Pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output and the input table directory, from
which it reads any labelled training data. All stages but the last preserve the ``documents`` schema.
Each result is checkpointed as Parquet in shared scratch storage, so losing an executor never forces
earlier stages to be recomputed.

Edge cases are handled as documented by each stage's operator. The first stage drops texts with no words.
"""

from pyspark.sql import DataFrame, SparkSession

from tickweave.llm import jobs, minhash, quality, toxicity
from tickweave.plans.workspace import new_scratch_path
from tickweave.sources.tables import write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling. Null and blank texts are dropped; duplicates share one outcome."""
    return quality.resample(docs, jobs.read_quality_target(spark, sf_dir)).documents()


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any toxic window. Null and blank texts count as non-toxic."""
    labelled_docs = jobs.read(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        labelled_docs, jobs.read_toxicity_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest id and all blank texts."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id. Null counts as a separate source."""
    return jobs.mix_by_word_count(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into windows. A null text yields only the end-of-text token."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table and return the packed window segments."""
    docs = jobs.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
