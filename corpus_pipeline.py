"""Convert raw documents to token ids in five stages, materializing the output of each stage.

Every stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last return the ``documents`` columns and drop any
extra column, regardless of its name. Nulls in ``lang``, ``source`` and ``n_chars`` pass through.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm.decontamination import drop_contaminated_documents
from aeromart.llm.jaccard_join import without_near_duplicates
from aeromart.llm.line_dedup import dedup_lines
from aeromart.llm.queries import piece_ids, read_corpus_table, toxicity_model
from aeromart.llm.toxicity import score_toxicity
from aeromart.storage.scratch import Workspace, materialize, eager_shuffle_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum overlap with a single earlier document to count as its duplicate; see ``dedup_lines``.
DUPLICATE_SHARE_THRESHOLD = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are scored like any text without a toxic passage. Rows with a null id are
    scored but excluded from training. Duplicate rows are all kept or all dropped.
    """
    scored = score_toxicity(docs.select(DOCUMENT_COLUMNS), toxicity_model(docs, sf_dir))
    return scored.where(F.col("predicted") == 0).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, then drop documents that became blank or were mostly copied.

    A document is mostly copied if the lines removed as duplicates of a single other document make
    up at least ``DUPLICATE_SHARE_THRESHOLD`` of both texts. It is dropped here because the next
    stage would not detect its few remaining edited lines as a near duplicate. Lines repeated within
    the document, or that are a small part of the document that retains them, do not count towards
    the threshold.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept,
    null ids sort last, and duplicate rows get the same result.
    """
    deduped = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    is_modified = F.size("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    is_blank_or_copy = ~F.col("text").rlike(r"\S") | (
        F.col("copied_share") >= DUPLICATE_SHARE_THRESHOLD
    )
    return (
        deduped.withColumn("n_chars", n_chars)
        .where(~(is_modified & is_blank_or_copy))
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form a single cluster, null ids sort last, and duplicate rows are reduced
    to one.
    """
    return without_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, ids are ignored, and duplicate rows are all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated_documents(docs.select(DOCUMENT_COLUMNS), benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids and whether they decode to the original text.

    Null and empty texts produce no tokens. Null ids and duplicate rows get no special handling.
    """
    return piece_ids(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each stage's output once the next is written."""
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        for name, stage in filter_stages:
            filtered_docs = workspace.store(stage(spark, docs, sf_dir), name)
            workspace.release(docs)
            docs = filtered_docs
        return materialize(final_stage(spark, docs, sf_dir), final_name)
