"""Pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. See the operators for how nulls, duplicate rows and empty tables are handled.
Stages that filter text in Python lower the session's Arrow batch size to limit executor memory usage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.language import train_language_identifier
from skyledger.llm.memory import set_arrow_batch_limit
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import (
    MIX_MAX_COPIES,
    MIX_SHARE,
    build_round_robin_weights,
    store_tokens,
)
from skyledger.runtime import build_session, materialize
from skyledger.sources.dataset import Dataset

TOKENS_SETTING = "spark.skyledger.tokens.dir"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that match no language, are null or have no letters."""
    set_arrow_batch_limit(spark)
    return (
        train_language_identifier(docs)
        .identify(docs, "_verdict")
        .filter("NOT _verdict.rejected")
        .drop("_verdict")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    set_arrow_batch_limit(spark)
    return decontaminate(docs, Dataset(spark, sf_dir).read("benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to approximate each source's target share of words. Copies keep their id."""
    return mix_sources(docs, build_round_robin_weights(docs), MIX_SHARE, MIX_MAX_COPIES)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's token ids, and return each row's position and checksum as read back from the files.

    Output goes to the new directory given by ``TOKENS_SETTING``, or to scratch space if it is unset.
    """
    return store_tokens(docs, spark.conf.get(TOKENS_SETTING, None))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = Dataset(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token files."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    run(build_session(settings={TOKENS_SETTING: args.output}), args.data).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()


if __name__ == "__main__":
    main()
