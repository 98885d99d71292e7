"""Build a training data mix from raw documents using the ``forecourt.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.boilerplate import drop_boilerplate
from forecourt.llm.decontamination import drop_contaminated, split_questions_and_answers
from forecourt.llm.expressions import WHITESPACE_CHARS
from forecourt.llm.frames import stored, unwrap_rows, wrap_rows
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.language import LanguageIdentifier
from forecourt.llm.mixing import assign_cyclic_weights, mix_sources
from forecourt.llm.queries import SOURCE_WEIGHTS
from forecourt.sources.tables import table_path

# A source is broader than a host, so set this high enough that a few duplicate documents don't count as boilerplate.
MIN_BOILERPLATE_DOCUMENTS = 5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels, then drop documents with no letters or an ambiguous language."""
    return LanguageIdentifier.fit(docs).drop_unidentified(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines repeated across a source's documents, and drop boilerplate-only documents."""
    wrapped_docs = wrap_rows(docs, text=F.col("text"))
    cleaned = drop_boilerplate(
        wrapped_docs, F.col("row.source"), min_pages=MIN_BOILERPLATE_DOCUMENTS
    )
    filtered = cleaned.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return _refresh_char_counts(
        unwrap_rows(
            filtered.withColumn("row", F.col("row").withField("text", F.col("text")))
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs,
        split_questions_and_answers(
            spark.read.parquet(table_path(sf_dir, "benchmark"))
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights, returning one row per selected document and epoch."""
    return _refresh_char_counts(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to the shared directory as Parquet.

    The first stage drops null and empty texts, or all texts if no row has a language label. The third stage
    deduplicates rows. A null source is treated as a separate source. Other columns pass through, except that the
    last stage sets ``epoch`` and ``n_words``. Empty input produces an empty mix.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
