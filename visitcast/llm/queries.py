"""Predefined queries built on the corpus operators. Each takes (spark, data_dir) and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm.bpe import ID_BYTES, Vocabulary, decode_ids, encode_texts
from visitcast.llm.corpus import (
    DEFAULT_PACKING,
    VOCABULARY_FILE,
    prepare_for_text_processing,
    read_corpus_table,
)
from visitcast.llm.exact_duplicates import DigestIndex, deduplicate_backlog
from visitcast.llm.languages import fit_language_filters, detect_language
from visitcast.llm.licenses import scan_licenses
from visitcast.llm.line_chunks import remove_repeated_chunks
from visitcast.llm.minhash import MinHashConfig
from visitcast.llm.near_duplicates import find_near_duplicates
from visitcast.llm.packing import pack_documents
from visitcast.llm.quality import fit_quality_model, predict_quality
from visitcast.llm.urls import RULE_SCHEMA, filter_urls
from visitcast.llm.vector_index import build_index
from visitcast.llm.vector_search import find_nearest_neighbours
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import create_local_df

# URL allow/block rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match with its coverage and span (null if none), and all matched licenses."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "get(licenses, 0).license AS license",
        "get(licenses, 0).coverage AS coverage",
        "get(licenses, 0).start AS match_start",
        "get(licenses, 0).end AS match_end",
        "array_sort(array_distinct(licenses.license)) AS all_licenses",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=4, percent=80)
    )


def apply_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each crawled page is allowed by its own rule, falling back to those of its aliases."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def deduplicate_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and count the chunks and lines removed per document."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "text",
        "size(removed) AS removed_chunks",
        "aggregate(removed, 0, (lines, span) -> lines + span.line_count) AS removed_lines",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents and their labels from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_quality(model)["score"].alias("score"),
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and a checksum of its token ids."""
    encoded = encode_texts(
        _read_documents(spark, data_dir), Vocabulary.load(VOCABULARY_FILE)
    )
    return pack_documents(encoded, DEFAULT_PACKING).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new digest index and report which copy of each document is kept."""
    index = DigestIndex(spark, generate_run_path(spark, "digests"))
    decisions = deduplicate_backlog(
        read_corpus_table(spark, data_dir, "documents"), index, "documents"
    )
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), count=20
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    filters = fit_language_filters(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), detect_language(filters).alias("language")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "language.name AS lang_pred", "language.score"
    )
