"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``pages``
(``page_id``, ``url``, ``html``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``,
``toxic``).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import archive, secrets, token_store, warc
from aeromart.llm.chunks import resolve_tokenizer_path
from aeromart.llm.decontamination import find_contamination
from aeromart.llm.extraction import extract_main_text
from aeromart.llm.jaccard_join import jaccard_join
from aeromart.llm.line_dedup import dedup_lines
from aeromart.llm.phrases import mine_phrases
from aeromart.llm.pieces import encode_pieces
from aeromart.llm.repetition import add_repetition_metrics
from aeromart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from aeromart.storage.files import join_path
from aeromart.storage.scratch import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics_df = add_repetition_metrics(docs).drop("text")
    share_columns = [name for name in metrics_df.columns if name.endswith("_share")]
    return metrics_df.select(
        *[name for name in metrics_df.columns if name not in share_columns],
        *share_columns,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages, then read the archive back and return each record's metadata."""
    path = resolve_output_folder(spark, output, "archive")
    archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        warc.field(archive.PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.col("content_bytes").alias("payload_bytes"),
        warc.sha1_to_base32(F.col("content_sha1")).alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field(archive.REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and report which were removed."""
    docs = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.withColumn("n_removed", F.size("removed_lines").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, excluding the labels held out for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return piece_ids(read_corpus_table(spark, data_dir, "documents"), tokenizers)


def piece_ids(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` for each row of ``docs``."""
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizers))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, then read back each document's position and checksum."""
    path = resolve_output_folder(spark, output, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizers)
    token_store.write_tokens(docs, path, tokenizer_path, END_OF_DOCUMENT_ID)
    return token_store.with_checksums(token_store.read_tokens(spark, path)).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the three base kinds.

    Spans of the base kinds cover the whole match, so an assignment starts at the variable name.
    """
    rules = [
        replace(rule, whole_match=rule in secrets.BASE_RULES) for rule in secrets.RULES
    ]
    docs = secrets.find_secrets(read_corpus_table(spark, data_dir, "documents"), rules)
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by association strength."""
    return mine_phrases(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
