"""Jobs that run each corpus operator on a full table with its production settings.

Each job takes a SparkSession and the directory of the corpus tables, and returns a DataFrame. Large
outputs, such as token ids or files, are reported as checksums.

The pipeline stages at the end of this module also take a documents DataFrame. Empty input produces
empty output. Extra columns are passed through regardless of name, except by packing, which ignores
them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.llm import (
    decontamination,
    packing,
    quality,
    ranked_search,
    secret_scan,
    spelling,
    token_files,
    top_k,
    warc,
)
from spokelake.llm.embedding_dedup import EmbeddingSimilarityJoin
from spokelake.llm.memory import trim_native_heap
from spokelake.llm.near_duplicates import JaccardJoin
from spokelake.llm.sharding import assign_shards
from spokelake.llm.tables import read_table
from spokelake.llm.tokens import get_tokenizer_path
from spokelake.llm.url_filter import apply_url_rules, find_spam_urls
from spokelake.workspace import new_shared_path

QUALITY_THRESHOLD = 0.7
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=2048, segments=16, loss_tokens=2016)
# A document's leading tokens are the prompt for the rest, and are masked out of the loss.
OPENING_TOKENS = 32
# Site policy rules, as (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def build_quality_score_column(spark: SparkSession, source: str) -> Column:
    """Train the quality classifier, excluding held-out labels, and return its score for ``text``."""
    train_df = read_table(spark, source, "labels").filter(~_is_held_out())
    labels_df = train_df.select("doc_id", F.col("quality").alias("label"))
    return quality.train(read_table(spark, source, "documents"), labels_df).scorer(
        spark
    )("text")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality; a quarter of the ids is held out of training."""
    scored_df = read_table(spark, source, "documents").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        build_quality_score_column(spark, source).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the site policy, falling back to the spam URL blocklist."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    policy_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )
    pages_df = read_table(spark, source, "pages")
    return apply_url_rules(pages_df, policy_df, blocked_urls=find_spam_urls(pages_df))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin(read_table(spark, source, "documents")).classes()


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and summarise each record read back."""
    output_dir = new_shared_path(spark, "warc")
    raw_archives_df = warc.write_archives(
        read_table(spark, source, "pages"), f"{output_dir}/streams"
    )
    archives_df = warc.normalise_archives(raw_archives_df, f"{output_dir}/members")
    if corrupt_archive := archives_df.filter(F.col("error").isNotNull()).first():
        raise OSError(f"{corrupt_archive.source} is damaged {corrupt_archive.error}")
    is_revisit = F.col("record_type") == "revisit"
    payload_size = F.when(is_revisit, F.col("stated_bytes")).otherwise(
        F.length("payload")
    )
    digest = F.when(is_revisit, F.substring_index("stated_digest", ":", -1))
    return warc.read_archives(archives_df).select(
        "page_id",
        payload_size.alias("payload_bytes"),
        digest.otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, by language, source and length."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    documents = read_table(spark, source, "documents")
    dimensions = ["lang", "source", "n_chars"]
    return assign_shards(
        documents, dimensions, shards=16, keep=["doc_id", checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _train_secret_scorer(documents: DataFrame) -> secret_scan.MarkovScorer:
    return secret_scan.MarkovScorer.train(
        secret_scan.generate_labelled_samples(documents)
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base pattern matches."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(span_strings, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    documents = read_table(spark, source, "documents")
    secret_spans = secret_scan.find_secret_spans(
        "text", _train_secret_scorer(documents)
    )
    base_kinds = secret_scan.BASE_PATTERNS
    return documents.select("doc_id", secret_spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Split all documents into chunks, and pack the chunks into sequences of 2,048 tokens."""
    documents = read_table(spark, source, "documents")
    chunks_df = packing.chunk_documents(
        documents,
        get_tokenizer_path(),
        1,
        SEQUENCE_LIMITS,
        opening_tokens=OPENING_TOKENS,
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    chunk_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    packed_df = packing.pack(checksummed_df, SEQUENCE_LIMITS)
    return packed_df.select(*chunk_columns, "sequence_id", "offset", "loss_tokens")


def top_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """Run an exact top-20 inner product search on quantized embeddings, querying every 20th id."""
    vectors_df = read_table(spark, source, "embeddings").select(
        "vec_id", top_k.quantize_vector("embedding", 64).alias("vector")
    )
    return top_k.search(vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), k=20)


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, and summarise each document read back."""
    output_dir = new_shared_path(spark, "tokens")
    documents = read_table(spark, source, "documents")
    token_files.write_token_files(documents, output_dir, get_tokenizer_path(), end_id=0)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _marked(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    matches = decontamination.find_benchmark_matches(
        documents, read_table(spark, source, "benchmark")
    )
    return decontamination.mark_contaminated(documents, matches)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag each document that contains at least half of a benchmark item, in any order."""
    return _marked(spark, read_table(spark, source, "documents"), source).select(
        "document.doc_id",
        "contaminated",
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each recurring word in the documents to the more frequent spelling it is a variant of."""
    occurrences_df = spelling.extract_word_occurrences(
        read_table(spark, source, "documents")
    )
    return spelling.group_variants(spelling.count_words(occurrences_df))


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    documents, benchmark_df = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return ranked_search.search(documents, benchmark_df, k=10)


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93, marking one per cluster as kept."""
    return EmbeddingSimilarityJoin(read_table(spark, source, "embeddings")).components()


def _pipeline_stage(apply: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a stage to first release the native memory left over from earlier stages."""

    @wraps(apply)
    def wrapper(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
        trim_native_heap(spark)
        return apply(spark, documents, source)

    return wrapper


@_pipeline_stage
def keep_good_quality(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is scored as an empty string."""
    return documents.filter(
        build_quality_score_column(spark, source) >= QUALITY_THRESHOLD
    )


@_pipeline_stage
def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Also applies to duplicate rows and empty text."""
    return JaccardJoin(documents).survivors()


@_pipeline_stage
def drop_contaminated(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return (
        _marked(spark, documents, source)
        .filter("NOT contaminated")
        .select("document.*")
    )


@_pipeline_stage
def redact_secrets(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Redact secrets from ``text`` and recompute ``n_chars``. Null text stays null."""
    redacted_text = secret_scan.redacted("text", _train_secret_scorer(documents))
    return documents.withColumn("text", redacted_text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@_pipeline_stage
def pack_documents(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Pack documents into padded training sequences with ``ids``, ``segments`` and ``doc_ids``.

    Null or empty text yields only the EOS token. Duplicate rows and null ids are packed as usual.
    """
    sequences_df = packing.build_training_sequences(
        documents,
        get_tokenizer_path(),
        1,
        SEQUENCE_LIMITS,
        opening_tokens=OPENING_TOKENS,
    )
    return sequences_df.withColumn("doc_ids", F.col("segments.doc_id"))
