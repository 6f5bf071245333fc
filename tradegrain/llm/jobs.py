"""Batch jobs that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from tradegrain.llm import archive, search
from tradegrain.llm.corpus import (
    SOURCE_WEIGHTS,
    is_held_out,
    read_corpus_table,
    train_toxicity_model,
)
from tradegrain.llm.extraction import extract_main_text
from tradegrain.llm.language import fit_language_model
from tradegrain.llm.lexical import rank_documents
from tradegrain.llm.mixing import mix_sources
from tradegrain.llm.near_duplicates import find_duplicate_classes
from tradegrain.llm.packing import pack_documents
from tradegrain.llm.periodic import find_periodic_runs, most_repeated_run
from tradegrain.llm.pii import fit_pii
from tradegrain.llm.pii_rules import BASE_PATTERNS
from tradegrain.llm.repeats import remove_repeats
from tradegrain.scratch import scratch_path

# Equivalent DuckDB queries for three of the jobs, over the same tables.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT *, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to, url
FROM payloads
"""
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark)
),
words AS (SELECT doc_id, item_id, len(terms) AS n, unnest(terms) AS term FROM texts),
postings AS (SELECT doc_id, n, term, count(*) AS tf FROM words WHERE doc_id IS NOT NULL GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS terms FROM postings),
impacts AS (
    SELECT doc_id, term, 1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // terms)) AS impact,
           floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM postings, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM words WHERE item_id IS NOT NULL) JOIN impacts USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep in each class."""
    return find_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated PII span counts by base kind, a hash of those spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", fit_pii(docs).spans("text").alias("found")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ],
        sha2(serialize_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
        size("found").cast("long").alias("n_spans"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mixture the same size as the corpus."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences, with a checksum of its token IDs."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = model.identify(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), "best"
    )
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for each embedding whose ID is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.find_top_matches(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each URL in the index and return metadata for the matching records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = archive_dir or scratch_path(spark, "archive")
    archive.write_archive(pages, archive_dir)
    return archive.read_captures(
        archive.find_captures(pages, archive_dir), archive_dir
    ).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical similarity for each benchmark item."""
    items, docs = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return rank_documents(items, docs, k=50)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and hashes of its runs and collapsed text."""
    doc_runs = docs.select("doc_id", find_periodic_runs("text").alias("found")).select(
        "doc_id", "found.*"
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.withColumn("strongest", most_repeated_run("runs")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and report each document's bytes removed and remaining text hash."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
