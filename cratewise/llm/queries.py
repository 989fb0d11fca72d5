"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Models are trained on a subset of
the rows, and ``held_out`` flags the rest for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cratewise.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from cratewise.llm.embedding_dedup import find_near_duplicate_vectors
from cratewise.llm.jaccard_join import find_near_duplicate_components
from cratewise.llm.language_mixture import train_language_profiles
from cratewise.llm.language_model import train_language_model
from cratewise.llm.piece_coding import encode_documents
from cratewise.llm.piece_model import PieceModel, read_piece_model
from cratewise.llm.quality_ranker import (
    QualityModel,
    extract_text_features,
    train_quality_model,
)
from cratewise.llm.rule_cascade import apply_quality_rules
from cratewise.llm.secret_ledger import FORMAT_RULES, GENERIC_RULES, scan_secrets
from cratewise.sources.folders import materialize

# Mean weights of 5, 2 and 1: high source weights decay over training and low ones ramp up.
PRODUCTION_MIX = {
    "schedules": assign_schedules_round_robin([(7, 5, 3), (2, 2, 2), (0.5, 1, 1.5)]),
    "budget_share": 1.5,
    "max_epochs": 2,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_production_tokenizer(model_file: str | None = None) -> PieceModel:
    """Load the given SentencePiece model, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    return read_piece_model(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str, featured: DataFrame
) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    return train_quality_model(
        featured,
        read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1)),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov language model trained on six sevenths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out(7, 2)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether the text round-trips."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        load_production_tokenizer(model_file),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's primary language with a model trained on two thirds of them.

    ``languages`` lists all languages detected in the document, in descending order of share.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_profiles(docs.filter(~_is_held_out(3, 1))).identify(
        docs
    )
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "lang_pred", "score", languages
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1 with a model trained on two thirds of the labels."""
    features_df = materialize(
        extract_text_features(read_corpus_table(spark, data_dir, "documents"))
    )
    predictions = train_quality_classifier(spark, data_dir, features_df).judge(
        features_df
    )
    return predictions.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix takes from each document, and its first and last use.

    A position is a time on the schedules; a step is an index in the interleaved order of all sources.
    """
    plan = plan_curriculum(
        read_corpus_table(spark, data_dir, "documents"), **PRODUCTION_MIX
    )
    bounds = {
        "first_position": array_min("positions"),
        "last_position": array_max("positions"),
        "first_step": array_min("steps"),
        "last_step": array_max("steps"),
    }
    return plan.withColumns(bounds).drop("positions", "steps")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text measures for every document and apply the prose quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), report=report
    )
    failed = (col("n_words") < 10) | (100 * col("n_repeat_words") > 20 * col("n_words"))
    return results.select("doc_id", *report, failed.alias("base_failed"), "kept")


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic kinds.

    A generic finding spans its whole match, so an assignment finding starts at the keyword.
    """
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), rules, ledger_dir=ledger_dir
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of 0.9 or more, and keep the lowest id of each group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
