"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
preserve the columns of `docs`, including arbitrary names and nulls. The two classifiers are trained on the labelled
tables in `sf_dir`. Texts are never truncated, and empty input produces empty output.

When run as a script, it writes each stage's output and the final sequences, and resumes interrupted runs.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm.bpe import Vocabulary, encode_texts
from visitcast.llm.corpus import (
    DEFAULT_PACKING,
    VOCABULARY_FILE,
    prepare_for_text_processing,
    read_corpus_table,
)
from visitcast.llm.languages import fit_language_filters, detect_language
from visitcast.llm.line_chunks import remove_repeated_chunks
from visitcast.llm.near_duplicates import drop_near_duplicates
from visitcast.llm.packing import assemble_sequences, pack_documents
from visitcast.llm.quality import fit_quality_model, predict_quality
from visitcast.llm.stages import StageResult, run_stages
from visitcast.llm.texts import unique_column_name
from visitcast.session import build_session
from visitcast.sources.tables import materialise

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half of the n-grams match one trained language. Null and empty texts are dropped.

    Rows are scored independently, so duplicate rows get the same result. The threshold is inclusive.
    """
    filters = fit_language_filters(
        prepare_for_text_processing(read_corpus_table(spark, sf_dir, "documents"))
    )
    return prepare_for_text_processing(docs).where(
        detect_language(filters)["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier predicts to be low quality.

    Null text is scored as an empty string, duplicate rows get the same result, and the threshold is inclusive.
    """
    training_df = prepare_for_text_processing(
        read_corpus_table(spark, sf_dir, "documents")
    )
    model = fit_quality_model(training_df, read_corpus_table(spark, sf_dir, "labels"))
    return prepare_for_text_processing(docs).where(
        predict_quality(model)["score"] >= MIN_QUALITY_SCORE
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and long paragraphs across the corpus, and drop documents left blank as a result.

    The occurrence in the document with the smallest id is kept. Null and empty texts pass through, and duplicate rows
    of the same document are not deduplicated against each other.
    """
    spans_column = unique_column_name(docs, "removed")
    is_unchanged = F.size(spans_column) == 0
    deduplicated_df = remove_repeated_chunks(docs, spans_column=spans_column).where(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).drop(spans_column)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest id.

    Null and blank texts never match other documents and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(prepare_for_text_processing(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their segments with token ids and positions in the training sequences.

    Every row is packed, including duplicates. Null or empty text yields only the end-of-text token.
    """
    return pack_documents(
        encode_texts(
            prepare_for_text_processing(docs), Vocabulary.load(VOCABULARY_FILE)
        ),
        DEFAULT_PACKING,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising intermediate results as Parquet in the shared directory."""
    *cleaning_stages, last_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage in cleaning_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def build(
    spark: SparkSession,
    sf_dir: str,
    output: str,
    padding_id: int = 0,
    redo_from: str | None = None,
) -> list[StageResult]:
    """Write each stage's result and the final padded sequences under `output`. Completed stages are skipped."""

    def assemble(spark: SparkSession, segments_df: DataFrame, sf_dir: str) -> DataFrame:
        return assemble_sequences(segments_df, DEFAULT_PACKING, padding_id)

    return run_stages(
        spark, [*STAGES, ("sequences", assemble)], sf_dir, output, redo_from
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir",
        metavar="data",
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results; a run that stopped is resumed from it",
    )
    parser.add_argument("--padding-id", type=int, default=0)
    parser.add_argument(
        "--redo-from", metavar="STAGE", help="run this stage and all later ones again"
    )
    args = parser.parse_args(argv)
    for stage, rows_in, rows_out, path in build(build_session(), **vars(args)):
        print(f"{stage}: {rows_in:,} rows in, {rows_out:,} out, at {path}")


if __name__ == "__main__":
    main()
