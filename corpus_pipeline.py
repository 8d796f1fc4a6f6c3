"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its output is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing an executor never
recomputes more than part of one stage.

All stages except the last preserve their input columns, including extra columns with any name. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.sql import with_columns
from spendcast.llm import jaccard, language, mixing, packing, pii
from spendcast.llm.jobs import DOCUMENTS, IS_HELD_OUT
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.staging import stage_and_release, new_staging_path, staging_scope
from spendcast.sources.tables import load_table

# Mixing follows deduplication, so never upsample. A source is only downsampled where it exceeds its weight.
MIX = mixing.MixConfig(budget=None, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language is one of those learned from the labels.

    Null, empty, unknown-language and gibberish texts are dropped. Rows with a null ``lang`` are excluded from
    training, and the result is empty if there are no labels. Duplicate rows are kept or dropped together.
    """
    return language.filter_known_languages(
        docs, language.fit_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles.

    The smallest id is kept, only once even if its row is duplicated. Rows with no words or no id are all kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return with_columns(
        pii.redact(docs, pii.starter_model(spark)), n_chars="bigint(length(text))"
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, mix: mixing.MixConfig = MIX
) -> DataFrame:
    """Take the largest sample that fits the temperature-scaled source weights.

    A sufficiently balanced corpus is kept in full. Null sources form one group, a null text has no tokens, and
    duplicate rows are sampled together. If the mix upsamples a source, each repetition produces its own row.
    """
    sampled_df = mixing.mix_sources(
        docs.selectExpr("struct(*) AS document", "doc_id", "source", "text"), mix
    )
    return sampled_df.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the pieces, with their token ids, into 4096-token sequences.

    A null text yields only the end token. Duplicate rows and rows with no id are each packed separately.
    """
    return with_columns(
        packing.pack_pieces(packing.tokenize_into_pieces(docs)),
        ids_crc32="crc32(token_ids)",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, mix: mixing.MixConfig = MIX) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed pieces.

    Once a stage's output is written, its staging tables and the previous stage's checkpoint are deleted.
    """
    docs = load_table(spark, sf_dir, DOCUMENTS)
    previous_path = None
    stage_kwargs = {mix_sources: {"mix": mix}}
    for _, apply_stage in STAGES:
        path = new_staging_path(spark)
        with staging_scope(spark):
            docs = stage_and_release(
                apply_stage(spark, docs, sf_dir, **stage_kwargs.get(apply_stage, {})),
                path,
            )
        if previous_path:
            HadoopPath(spark, previous_path).remove()
        previous_path = path
    return docs
