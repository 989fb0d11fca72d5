"""Pipeline that turns raw documents into token ids in training order.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last return exactly the ``documents`` columns and drop any others. Null text is treated as empty
but stays null, long texts are never truncated, and every stage returns an empty DataFrame for
empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cratewise.llm.curriculum import (
    schedule_documents,
    training_order,
    with_training_step,
)
from cratewise.llm.jaccard_join import drop_near_duplicates
from cratewise.llm.piece_coding import encode_documents
from cratewise.llm.quality_ranker import extract_text_features
from cratewise.llm.queries import (
    PRODUCTION_MIX,
    read_corpus_table,
    train_quality_classifier,
    load_production_tokenizer,
)
from cratewise.llm.secret_ledger import mask_secrets, scan_secrets
from cratewise.sources.folders import materialize, staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Identical texts get the same prediction. If either class has no labels, all documents are kept.
    """
    with staged(spark, extract_text_features(docs)) as features_df:
        model = train_quality_classifier(spark, sf_dir, features_df)
    # Recompute the features to avoid shuffling the texts in a join with the predictions.
    return (
        model.judge(extract_text_features(docs, DOCUMENT_COLUMNS))
        .filter("predicted = 1")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one row per id.

    Documents with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` on affected rows. Keeps all rows, including duplicates."""
    scanned_df = scan_secrets(docs, keep=DOCUMENT_COLUMNS)
    masked_df = scanned_df.withColumn("text", mask_secrets(col("text"), col("secrets")))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 2 times according to the source mix, and sort into training order.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    return training_order(
        schedule_documents(docs, **PRODUCTION_MIX, keep=DOCUMENT_COLUMNS)
    ).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids in every row, including duplicates, and add the training ``step``."""
    numbered_df = with_training_step(docs)
    return encode_documents(
        numbered_df,
        load_production_tokenizer(),
        keep=["doc_id", "step", "lang", "source"],
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging results as Parquet in shared storage.

    Each intermediate output is deleted once the next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for _, stage in STAGES[:-1]:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                staged(spark, stage(spark, docs, sf_dir))
            )
    with cleanup_stack:
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
