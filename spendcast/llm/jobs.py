"""Job entry points that run each corpus operator with production settings, given a session and a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendcast.functions.sql import literal, literals, named_columns, with_columns
from spendcast.llm import (
    byte_pairs,
    chat,
    fingerprints,
    importance,
    jaccard,
    language,
    mixing,
    packing,
    pii,
    quality,
    suffix_dedup,
    warc,
    whitening,
)
from spendcast.llm.pii_candidates import BASE_KINDS, KINDS
from spendcast.schema import TableSpec
from spendcast.sources.staging import resolve_output_dir, materialize
from spendcast.sources.tables import load_table

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
)
PAGES = TableSpec("pages", {"page_id": "BIGINT", "url": "STRING", "html": "STRING"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "BIGINT", "turn": "BIGINT", "role": "STRING", "text": "STRING"},
)
BENCHMARK = TableSpec("benchmark", {"text": "STRING"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "BIGINT", "embedding": "ARRAY<DOUBLE>"})

# Hold out 20% of the documents from training so they can be used to measure accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
# Normalised entropy (fraction of the maximum) at which source weights are within a few percent of each other.
NEAR_DUPLICATE_SIMILARITY = 0.9999


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    entropy: float = NEAR_DUPLICATE_SIMILARITY,
    max_epochs: float = mixing.MixConfig.max_epochs,
    budget: float = mixing.MixConfig.budget,
) -> DataFrame:
    """Resample the corpus to its original token count with near-uniform source weights, one row per document draw."""
    token_counts = load_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", "source", *named_columns(n_tokens=mixing.WORD_COUNT)
    )
    return mixing.mix_sources(
        materialize(token_counts),
        mixing.MixConfig(entropy, max_epochs, budget, tokens="n_tokens"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans_col: str) -> str:
        kind_rank = f"array_position(array({literals(KINDS)}), span.kind)"
        ranked_spans = (
            f"transform({spans_col}, span -> struct({kind_rank}, span AS span))"
        )
        return f"array_join(transform(sort_array({ranked_spans}).span, at -> concat_ws(':', at.kind, at.start, at.end)), ',')"

    detections = pii.detect_pii(
        load_table(spark, data_dir, DOCUMENTS), pii.starter_model(spark)
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.base) AS base"
    ).select(
        "doc_id",
        *named_columns(
            **count_exprs,
            base_sha256=f"sha2({format_spans('base')}, 256)",
            spans=format_spans("spans"),
        ),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the labelled documents and predict the language of all documents."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    model = language.fit_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return language.identify_languages(
        docs.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "text"), model
    ).drop("text")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, with a checksum of each piece's token ids."""
    pieces = packing.tokenize_into_pieces(
        load_table(spark, data_dir, DOCUMENTS), tokenizer_path=tokenizer_path
    )
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to Zstandard-compressed WARC files, then read them back to build a record index.

    Each run writes a new capture directory under ``output_dir`` and leaves earlier captures unchanged. Records are
    read back without a size limit, and any invalid record fails the job.
    """
    now = datetime.now(UTC)
    capture_dir = f"{resolve_output_dir(spark, output_dir, 'archives')}/capture-{now:%Y%m%dT%H%M%S%f}"
    warc.write_archives(load_table(spark, data_dir, PAGES), capture_dir, now)
    return warc.index_pages(
        warc.require_valid_records(
            warc.read_archives(spark, capture_dir, warc.UNLIMITED_RECORD_BYTES)
        )
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.cluster_near_duplicates(load_table(spark, data_dir, DOCUMENTS))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using its source as the host."""
    return quality.evaluate_documents(load_table(spark, data_dir, DOCUMENTS))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that encodes its Merkle tree."""
    return fingerprints.with_fingerprints(
        load_table(spark, data_dir, DOCUMENTS)
    ).select("doc_id", "fingerprint")


def format_conversations(
    spark: SparkSession,
    data_dir: str,
    budget: int = chat.WindowingConfig.budget,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert all conversations into training windows with loss masks."""
    config = chat.WindowingConfig(budget, tokenizer_path=tokenizer_path)
    return chat.format_conversations(load_table(spark, data_dir, CONVERSATIONS), config)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping only the first occurrence."""
    return suffix_dedup.remove_repeated_passages(load_table(spark, data_dir, DOCUMENTS))


def resample_towards_benchmark(
    spark: SparkSession,
    data_dir: str,
    percent: int = importance.SamplingConfig.percent,
    least_words: int = importance.SamplingConfig.least_words,
    seed: int = importance.SamplingConfig.seed,
) -> DataFrame:
    """Compute each document's importance weight relative to the benchmark texts, and rank the sampled documents."""
    docs = load_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    weighted = importance.compute_importance_weights(
        docs, importance.fit_importance(docs, load_table(spark, data_dir, BENCHMARK))
    )
    ranked = importance.rank_documents(
        weighted.drop("text"), importance.SamplingConfig(percent, least_words, seed)
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def encode_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return byte_pairs.encode_documents(
        load_table(spark, data_dir, DOCUMENTS), byte_pairs.Vocabulary.load(ranks_path)
    )


def digest_encoded_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text to audit a tokenised corpus."""
    vocabulary = byte_pairs.Vocabulary.load(ranks_path)
    encoded = byte_pairs.encode_documents(
        load_table(spark, data_dir, DOCUMENTS), vocabulary
    )
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        *named_columns(
            ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 16,
    steps_per_unit: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Quantise and whiten the valid embeddings, returning one row per vector and component with fit statistics."""
    quantised = whitening.quantise(
        load_table(spark, data_dir, EMBEDDINGS), steps_per_unit, zero_point
    )
    model = whitening.fit_whitening(quantised, components)
    whitened = with_columns(
        whitening.whiten(quantised, model),
        deviation=whitening.scaled_squared_distance("embedding", model),
    )
    exploded = whitened.selectExpr(
        "vec_id", "deviation", "posexplode_outer(whitened) AS (place, value)"
    )
    return exploded.filter("place IS NOT NULL").select(
        "vec_id",
        *named_columns(
            component="place + 1",
            n=f"{model.count}L",
            deviation="deviation",
            whitened="value",
            explained=f"CAST(array({literals(model.explained.tolist())}) AS ARRAY<DOUBLE>)[place]",
            identity_error=literal(model.identity_error),
        ),
    )
