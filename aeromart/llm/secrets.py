"""Credential detection in text, using a trigram index to prefilter candidates for each rule.

The index is partitioned by document: each task indexes its own texts, intersects the posting lists
in a rule's query, and runs the rule's regex only on those candidates. A rule with no required
trigram scans every text. The index can also be persisted, so that rules added later can find their
candidates without scanning the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, trigrams
from aeromart.llm.trigrams import MATCH_ALL, Postings

# The rules' trigrams produce few postings, so one index can cover this much text.
_SHARD_BYTES = 1 << 21

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects one ``kind`` of secret: ``group`` of each leftmost, non-overlapping regex match.

    ``pattern`` is a Python regex, matched with ``re.ASCII``. A match whose secret is shorter than
    ``min_length`` is dropped but still consumes its text. With ``whole_match``, the span covers the
    entire match, such as a name and its value, but ``min_length`` still applies to the secret only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each secret of this kind."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published key and token formats. Backtracking is bounded: no pattern scans the same text more
# than a few times.
RULES = BASE_RULES + (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]*(?:-[^-]+)*-----END [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)\bbearer +(?=[a-z]*[0-9._-])([\w.~+/-]+=*)",
        group=1,
        min_length=20,
    ),
    SecretRule("url_password", r"://[^\s:/@]{0,128}:([^\s/@]{3,128})@", group=1),
    SecretRule(
        "repository_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,})"
    ),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud_key", r"\bAIza[\w-]{35}"),
    SecretRule("package_token", r"\b(?:npm_[A-Za-z0-9]{36}|pypi-AgE[\w-]{50,})"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every rule match.

    Offsets are zero-based code points, and ``end`` is exclusive. Secrets are sorted by start, then
    by rule order; matches from different rules may overlap. No shuffle is needed.

    A null or empty text has no secrets, and texts are never truncated. A row's result depends only
    on its text, so duplicate rows get the same results. Other columns pass through, and an existing
    ``secrets`` column is replaced. Empty input gives empty output.
    """
    queries = [trigrams.query_for(rule.pattern) for rule in rules]
    query_trigrams = set().union(*map(trigrams.trigrams_in, queries))
    get_trigram_mask = batches.broadcast_per_worker(
        docs.sparkSession, query_trigrams, trigrams.trigram_mask
    )

    def scan_shard(shard: pa.Array) -> dict[str, list]:
        index = Postings.of(shard, get_trigram_mask())
        texts = shard.to_pylist()
        spans_by_row = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for row in (
                range(len(texts)) if query == MATCH_ALL else index.matching(query)
            ):
                spans_by_row[row].extend(
                    (rule.kind, *span) for span in rule.spans(texts[row])
                )
        return {
            "secrets": [
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
            ]
        }

    return batches.with_computed_columns(
        docs, batches.sanitize_text(text), scan_shard, _SECRETS_SCHEMA, _SHARD_BYTES
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Run :func:`find_secrets` and replace each secret in ``text`` with its kind, e.g. ``<hex>``.

    Overlapping secrets are merged into the placeholder of the first. A null text stays null, and
    the offsets in ``secrets`` refer to the original text.
    """

    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    text_with_secrets = F.when(F.size("secrets") > 0, batches.sanitize_text("text"))
    redacted = F.arrow_udf(redact, "string")(text_with_secrets, "secrets")
    return find_secrets(docs, rules).withColumn("text", F.coalesce(redacted, "text"))


def _redact_text(text: str | None, secrets: list[dict]) -> str | None:
    parts, position = [], 0
    for secret in secrets:
        if secret["start"] >= position:
            parts += [text[position : secret["start"]], f"<{secret['kind']}>"]
        position = max(position, secret["end"])
    return text and "".join(parts) + text[position:]


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a persistable index of all trigrams in ``docs``: ``shard``, ``trigram``, ``doc_ids``.

    A shard covers a few megabytes of text, so posting lists do not grow with the corpus. Each
    partition is sorted by trigram, so a Parquet scan can skip trigrams that no rule queries. Rows
    with a null id or fewer than three bytes of text are not indexed.
    """

    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, batch in batches.iter_numbered_slices(
            record_batches, "text", _SHARD_BYTES
        ):
            doc_ids, doc_indices = np.unique(
                batch["doc_id"].to_numpy(), return_inverse=True
            )
            postings = Postings.of(batch["text"], numbers=doc_indices)
            columns = {
                "shard": np.full(len(postings.trigrams), shard_id),
                "trigram": postings.trigrams,
                "doc_ids": batches.to_list_array(
                    doc_ids[postings.texts], postings.offsets
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), batches.sanitize_text("text").alias("text")
    )
    postings = texts.dropna().mapInArrow(
        index_partition, "shard long, trigram long, doc_ids array<long>"
    )
    return postings.sortWithinPartitions("trigram")


def find_secrets_by_index(
    docs: DataFrame, index: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Use a stored index to return the :func:`find_secrets` rows that have an id and a secret.

    Only the postings that the rules query are read, and only candidate documents are scanned,
    unless a rule has no required trigram.
    """
    query = trigrams.query_for_any(rule.pattern for rule in rules)

    def find_candidates(postings: pa.Table) -> pa.Table:
        _, shard_trigrams, posting_lists = (
            column.combine_chunks() for column in postings.sort_by("trigram").columns
        )
        return pa.table(
            {
                "doc_id": Postings.from_lists(shard_trigrams, posting_lists).matching(
                    query
                )
            }
        )

    docs = docs.where(F.col("doc_id").isNotNull())
    if query != MATCH_ALL:
        query_postings = index.where(
            F.col("trigram").isin(sorted(trigrams.trigrams_in(query)))
        )
        query_postings = query_postings.select("shard", "trigram", "doc_ids").groupBy(
            "shard"
        )
        docs = docs.join(
            query_postings.applyInArrow(find_candidates, "doc_id long"),
            "doc_id",
            "left_semi",
        )
    return find_secrets(docs, rules).where(F.size("secrets") > 0)
