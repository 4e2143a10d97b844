"""From raw documents to token files: drop toxic texts, near duplicates and test items, mix the sources, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where `docs` is the output of the previous stage and `sf_dir` is the
directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last returns the ``documents``
schema and drops any extra columns. See each stage's operator for how it handles null, empty and very long texts,
duplicate rows and empty tables.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from wardlight.llm.decontamination import Decontaminator
from wardlight.llm.near_dedup import drop_near_duplicates
from wardlight.llm.queries import MIXER, TOXICITY_THRESHOLD, fit_toxicity, write_tokens
from wardlight.scratch import new_folder
from wardlight.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic. Documents with no words are kept."""
    return fit_toxicity(docs, sf_dir).drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Documents with no words are not grouped."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return Decontaminator(benchmark_df).drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its original ID and the words in its sampled blocks."""
    mixed_df = MIXER.mix(docs.select(*DOCUMENT_COLUMNS)).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write every row to the token store in `store`, and return its ``start``, ``n_tokens`` and ``ids_crc32``."""
    return write_tokens(docs, store or new_folder(spark, "tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the ``documents`` table in `sf_dir` and return the output of the final stage.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back. The token store is
    written to ``<output_dir>/tokens``. `output_dir` defaults to a scratch directory kept until the application exits.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage = (
            partial(encode, store=f"{output_dir}/tokens") if stage is encode else stage
        )
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir",
        help="a new folder for the result of each stage and the token store",
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
