"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
written as Parquet to the shared checkpoint directory and read back by the next stage, so losing an
executor never forces a completed stage to rerun. Each checkpoint is deleted once the next one is
written, so the directory holds the results of at most two stages.

Every stage processes full texts of any length, treats null text as empty, and returns no rows for
empty input. All stages but the last return exactly their input columns, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardtally.llm.exact_dedup import drop_exact_duplicates
from wardtally.llm.jaccard_join import drop_near_duplicates
from wardtally.llm.mixing import mix_sources
from wardtally.llm.quality import drop_low_quality
from wardtally.llm.queries import (
    train_quality_model,
    read_corpus_table,
    pack_and_schedule,
)
from wardtally.scratch import keeping_only_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the data directory's labels.

    Only the text is scored, so duplicate rows and nulls in other columns get no special handling.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id, nulls last. Duplicate rows collapse to one, as do blank texts.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates.

    Null ids sort last, and duplicate rows collapse to one. Texts with no words never match.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    Copies keep their ``doc_id``. Null is a separate source, and duplicate rows get the same draw.
    """
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents, assigning each chunk its token ids, sequence and training step.

    Duplicate rows and null ids are packed as usual; an empty text yields only the end token id.
    """
    return pack_and_schedule(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    return _run_stages(spark, STAGES, sf_dir)


@keeping_only_result
def _run_stages(
    spark: SparkSession, stages: list[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    *upstream, (_, last_stage) = stages
    docs = (
        _run_stages(spark, upstream, sf_dir)
        if upstream
        else read_corpus_table(spark, sf_dir)
    )
    return last_stage(spark, docs, sf_dir)
