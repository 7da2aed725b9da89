"""Pipeline that converts raw documents into a token store for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Each result is materialized as Parquet and read back by the next stage to avoid recomputation.
All stages except the last return rows of ``docs`` unchanged, including any extra columns. Empty input produces
empty output, and text is never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricegap.llm.decontamination import drop_contaminated
from pricegap.llm.frames import materialize_and_cleanup
from pricegap.llm.near_dedup import drop_near_duplicates
from pricegap.llm.queries import (
    fit_quality_model,
    read_table,
    plan_standard_mix,
    compute_token_checksums,
)
from pricegap.session import build_session, new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Scores depend only on the text (null is treated as empty), so duplicate rows get the same result. A score equal
    to the threshold passes. If there are no labels, all documents are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).drop_rejected(
        docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate rows with the same id and text.

    Documents with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item.

    Rows are evaluated independently, so duplicates get the same result. A similarity equal to the threshold counts
    as contamination. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that the sources match their target weights.

    Null is treated as its own source. Duplicate rows count as separate documents, and those with no words are dropped.
    Ties on source and size are broken by a seeded hash of the whole row.
    """
    return plan_standard_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write a token store to the new directory ``store`` and return each row's position and checksum.

    ``copy`` distinguishes rows with the same id. Null ids sort last, and null or empty text yields only the end token.
    """
    return compute_token_checksums(docs, store or new_scratch_dir(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. If ``store`` is omitted, write the tokens to the session's shared directory."""
    *preprocessing_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return materialize_and_cleanup(output_stage(spark, docs, sf_dir, store))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token store for training."
    )
    parser.add_argument(
        "source",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("store", help="new folder for the token store")
    options = parser.parse_args()
    checksums_df = run(build_session(), options.source, options.store)
    print(
        "{} documents, {} tokens".format(
            *checksums_df.selectExpr("count(*)", "coalesce(sum(n_tokens), 0)").first()
        )
    )


if __name__ == "__main__":
    main()
