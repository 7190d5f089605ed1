"""From raw documents to shards of token ids, in five stages.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
but the last preserve the input schema, including extra columns, and empty input produces empty
output. The first stage drops null and empty texts. The second drops rows with a null ``doc_id``
and deduplicates on that column.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from tickwright.llm.decontamination import drop_contaminated
from tickwright.llm.jaccard_join import drop_near_duplicates
from tickwright.llm.jobs import balanced_sample, token_file_report
from tickwright.llm.language_id import learn_profiles
from tickwright.llm.tables import published
from tickwright.session import build_session
from tickwright.sources.tables import read_table
from tickwright.storage.location import Location, create_workspace

# Sentences in a trained language score above this; isolated words and unseen scripts do not.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no matching language, and fill null ``lang`` with a prediction.

    Language profiles are trained on documents with a ``lang``; without any, the result is empty.
    """
    prediction = learn_profiles(docs).classify(col("text"))
    scored_df = docs.select(struct("*").alias("row"), prediction.alias("guess"))
    filtered_df = scored_df.filter(col("guess.score") >= MIN_LANGUAGE_SCORE)
    labelled_row = col("row").withField("lang", coalesce("row.lang", "guess.lang_pred"))
    return filtered_df.select(labelled_row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balancing sources, languages and topics."""
    return balanced_sample(docs).select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write token shards and return each document's offset, token count and checksum."""
    return token_file_report(docs, folder=folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", draw_mixture),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Writes one Parquet table per stage to ``output`` (by default a new workspace in the shared
    folder), with token files under ``shards``. Rerunning with the same ``output`` skips completed
    stages, so the input must not change between runs. Raises ``ValueError`` if ``output`` was
    created from a different data directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = Location(spark, output) if output else create_workspace(spark, "corpus")
    _check_run_input(folder, sf_dir.rstrip("/"))
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, folder=folder / "shards")
        if (folder / name).exists():
            docs = spark.read.parquet((folder / name).path)
        else:
            docs = published(stage(spark, docs, sf_dir), folder, name)
    return docs


def _check_run_input(folder: Location, data_dir: str) -> None:
    if not (folder / "_input").exists():
        folder.create_file("_input", data_dir)
    if (previous_data_dir := (folder / "_input").read_text()) != data_dir:
        raise ValueError(f"{folder.path} holds a run over {previous_data_dir}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder, or that of a run to continue")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output).show()
