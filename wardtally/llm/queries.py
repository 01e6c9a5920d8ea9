"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from wardtally.llm.boosting import Forest
from wardtally.llm.exact_dedup import find_exact_duplicates
from wardtally.llm.jaccard_join import find_near_duplicates
from wardtally.llm.knn_join import quantise, top_inner_products
from wardtally.llm.licence_templates import BASE_NAMES
from wardtally.llm.licences import scan_licences
from wardtally.llm.main_text import extract_main_text
from wardtally.llm.mixing import compute_sampling_rates, replicate
from wardtally.llm.packing import balance_steps, pack_documents
from wardtally.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from wardtally.llm.token_counts import count_tokens
from wardtally.llm.vocabularies import get_tokenizer_path
from wardtally.llm.warc_archives import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from wardtally.llm.warc_records import parse_page_captures, build_page_records
from wardtally.scratch import resolve_output_folder
from wardtally.sources.tables import get_table_path

VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
FOLDS, HELD_OUT_FOLD = 4, 2
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one table from a data directory.

    Also caps the session's Arrow batch size at a few megabytes, unless it is already configured.
    Default-sized batches of documents are so large that every task has to allocate new buffers.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(get_table_path(data_dir, table_name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of every twentieth quantised embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, normalise and index the archives, and list their page captures."""
    folder = resolve_output_folder(spark, out_dir)
    records = build_page_records(read_corpus_table(spark, data_dir, "pages"))
    normalised = normalise_archives(
        write_archives(records, f"{folder}/streams"), f"{folder}/warc"
    )
    if corrupt_archive := normalised.filter("error IS NOT NULL").first():
        raise OSError(
            f"{corrupt_archive.source_path} is damaged: {corrupt_archive.error}"
        )
    return parse_page_captures(read_records(read_index(spark, f"{folder}/warc"))).drop(
        "url", "payload"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def near_copies(
    spark: SparkSession, data_dir: str, *, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicates whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), count_links=count_links
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_corpus_table(spark, data_dir).drop("copy", "shuffle_key")
    copies = replicate(documents, compute_sampling_rates(documents))
    return copies.select("document.*", "copy", "shuffle_key")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents over the ``TOKEN_LIMIT`` context length."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out from quality model training."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the quality model to the labelled documents outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out for evaluation."""
    score = quality_score(train_quality_model(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
    )


def licence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licences: positions of the four base names and all labels found."""
    scanned = scan_licences(read_corpus_table(spark, data_dir))
    base_findings = F.filter(
        "findings", lambda finding: finding.template < len(BASE_NAMES)
    )
    return scanned.withColumn("base", base_findings).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(findings.label)), ',') AS labels",
        "score",
    )


def pack_and_schedule(
    documents: DataFrame, tokenizer_dir: str | None = None, *, keep_ids: bool = True
) -> DataFrame:
    """Pack documents with the production tokenizer and assign each piece to a training step."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return balance_steps(
        pack_documents(documents, tokenizer_path, END_ID, keep_ids=keep_ids)
    )


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, and list each piece's checksum, sequence and training step."""
    return pack_and_schedule(
        read_corpus_table(spark, data_dir), tokenizer_dir, keep_ids=False
    )
