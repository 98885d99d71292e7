"""Queries that apply each corpus operator to a full table in a data folder."""

from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import pii, secrets
from forecourt.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from forecourt.llm.cross_entropy import score_cross_entropy_difference
from forecourt.llm.decontamination import find_leaks, split_questions_and_answers
from forecourt.llm.frames import stored
from forecourt.llm.jaccard import jaccard_join
from forecourt.llm.language import LanguageIdentifier, is_held_out
from forecourt.llm.mixing import assign_cyclic_weights, plan_mix
from forecourt.llm.neighbours import VectorIndex
from forecourt.llm.warc import (
    PAGE_ID_FIELD,
    assemble_captures,
    get_header_value,
    read_warc,
    write_warc,
)
from forecourt.session import new_scratch_path
from forecourt.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)

# DuckDB reference SQL for two of the queries, written to be easy to verify rather than to scale.
NEAR_DUPLICATE_COMPONENTS_SQL = (
    resources.files(__package__).joinpath("near_duplicate_components.sql").read_text()
)
ARCHIVED_PAGES_SQL = (
    resources.files(__package__).joinpath("archived_pages.sql").read_text()
)


def quality_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target and all as background."""
    labels = (
        _table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 1).alias("is_good"))
    )
    # Labels grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    labelled_docs = _read_document_texts(spark, folder).join(
        labels.hint("shuffle_hash"), "doc_id", "left"
    )
    return score_cross_entropy_difference(labelled_docs, F.col("is_good"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words to sample per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    docs = _table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets detected in each document."""
    return _build_span_report(
        secrets.find_secrets(_read_document_texts(spark, folder)),
        F.col("secrets"),
        secrets.BASE_KINDS,
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(_read_document_texts(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    leaks = find_leaks(
        _read_document_texts(spark, folder),
        split_questions_and_answers(_table(spark, folder, "benchmark")),
    )
    return leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a language identifier on the training split and predict the language of every document."""
    docs = _table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across its host."""
    columns = [
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    ]
    return drop_boilerplate(
        stored(_table(spark, folder, "pages").select("page_id", *columns)),
        F.col("host"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the PII spans detected in each document."""
    return _build_span_report(
        pii.find_pii(_read_document_texts(spark, folder)),
        F.col("personal_data"),
        pii.BASE_KINDS,
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then summarize each page's capture using only the data read back."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(_table(spark, folder, "pages"), warc_path, datetime.now(UTC))
    captures = assemble_captures(read_warc(spark, warc_path, with_payloads=False))
    page_id = (
        get_header_value(F.get("metadata", 0)["headers"], PAGE_ID_FIELD)
        .cast("bigint")
        .alias("page_id")
    )
    response_fields = ["payload_bytes", "payload_digest", "record_type"]
    summaries = stored(
        captures.select(
            "record_id",
            page_id,
            *(f"response.{name}" for name in response_fields),
            F.col("response.refers_to").alias("original_id"),
            F.size("requests").alias("n_requests"),
        )
    )
    originals = summaries.select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to")
    )
    revisits = summaries.filter(F.isnotnull("original_id")).join(
        stored(originals.distinct()), "original_id", "left"
    )
    pages = summaries.filter(F.isnull("original_id")).unionByName(
        revisits, allowMissingColumns=True
    )
    return pages.select("page_id", *response_fields, "refers_to", "n_requests")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a SHA-256 of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        return F.array_join(
            F.transform(
                selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
