"""Deduplicate runs of lines across a corpus using content-defined chunking. Runs entirely in the JVM.

At each line, a rolling hash is computed over the hashes of the last few lines, and a chunk ends where that hash is a
local minimum. Boundaries therefore depend only on nearby lines: a passage is chunked the same way wherever it appears,
and an edit affects only the surrounding chunks.

Unwrapped text has a whole paragraph on one line, so a long passage may span too few lines to contain a chunk. A line
with many words is therefore also treated as its own chunk, nested inside the enclosing one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.sql import literal, quoted
from visitcast.operators.joins import SaltedGroups, join_large

_LINES_EXPR = r"split(text, '\n')"
_CHUNK_HASH = "xxhash64(body)"


@dataclass(frozen=True)
class ChunkingConfig:
    """The rolling hash spans `window` lines. Chunks have at least `min_lines` lines, and 2 * min_lines - 1 on average.

    A line with more than `paragraph_words` words is also its own chunk. Set it to None to disable single-line chunks.
    """

    window: int = 2
    min_lines: int = 2
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window < 64 or self.min_lines < 2:
            raise ValueError(
                "the window must span 1 to 63 lines, and a chunk at least 2"
            )
        if self.paragraph_words is not None and self.paragraph_words < 0:
            raise ValueError("a paragraph cannot have a negative number of words")


def remove_repeated_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    spans_column: str = "removed",
) -> DataFrame:
    """Remove duplicate chunks from each (doc_id, text, ...) row, keeping only the first occurrence in the corpus.

    Occurrences are ordered by id (nulls first), then by line number. A chunk is removed only if it is byte-identical
    to the first occurrence; hashes are only used to find candidates. Whitespace-only chunks are kept.

    `spans_column` is added or replaced with the sorted, non-overlapping (first_line, line_count) spans of the removed
    chunks, using 1-based line numbers. Other columns pass through. Null texts, empty texts and texts of one short line
    are unchanged, and a text with every line removed becomes empty. Rows with the same id and text are treated as one
    document and get the same result. Cost is linear in text length.
    """
    other_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("text", spans_column.lower())
    ]
    keyed = documents.select(
        F.expr("struct(doc_id, xxhash64(text) AS version) AS document"),
        F.col("text").cast("string"),
        *(
            F.col(quoted(name)).alias(f"other_{i}")
            for i, name in enumerate(other_columns)
            if name != "doc_id"
        ),
    )
    chunks = _explode_chunks(
        keyed, f"concat({_chunk_spans(config)}, {_paragraph_spans(config)})"
    )
    chunk_hashes = chunks.selectExpr("document", "span", f"{_CHUNK_HASH} AS hash")
    by_hash = SaltedGroups(chunk_hashes, "hash", spread_by="document, span")
    candidate_spans = _group_spans_by_document(
        by_hash.attach(by_hash.summary(occurrences="count(1)").where("occurrences > 1"))
    )

    candidates = _explode_chunks(
        join_large(keyed, candidate_spans, "document"), "spans"
    ).where(r"body RLIKE '\\S'")
    by_body = SaltedGroups(candidates, "body", spread_by="document, span")
    first_occurrences = by_body.summary(original="min(struct(document, span))")
    duplicates = _group_spans_by_document(
        by_body.attach(first_occurrences).where("struct(document, span) != original")
    )
    duplicates = duplicates.withColumn("spans", F.expr(_outermost_spans()))

    output_columns = {name: F.col(f"other_{i}") for i, name in enumerate(other_columns)}
    output_columns |= {
        "doc_id": F.col("document.doc_id"),
        "text": F.expr(f"if(spans IS NULL, text, {_text_without_spans()})"),
    }
    return join_large(keyed, duplicates, "document", how="left").select(
        *(
            output_columns[name].alias(name)
            for name in documents.columns
            if name in output_columns
        ),
        F.expr("coalesce(spans, array())").alias(spans_column),
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` once. The optimiser would inline a plain column into a lambda and evaluate it per line."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _chunk_spans(config: ChunkingConfig) -> str:
    """Build SQL for the (first_line, line_count) span of each chunk in `lines`."""
    min_lines = config.min_lines
    # Cyclic polynomial hash (buzhash): each line's hash is rotated by its distance from the end of the window.
    lagged = {
        lag: f"coalesce(get(hashes, line - {lag}), 0L)"
        for lag in range(1, config.window)
    }
    rotated = [
        f"(shiftleft({expr}, {lag}) | shiftrightunsigned({expr}, {64 - lag}))"
        for lag, expr in lagged.items()
    ]
    rolling = f"transform(hashes, (newest, line) -> {' ^ '.join(['newest', *rotated])})"
    rolling = _let("hashes", "transform(lines, line -> xxhash64(line))", rolling)

    is_local_min = " AND ".join(
        f"rolling[cut - 1] < rolling[cut - 1 + {i}]"
        for i in range(1 - min_lines, min_lines)
        if i
    )
    boundaries = f"filter(sequence({min_lines}, size(lines) - {min_lines}), cut -> {is_local_min})"
    ends = f"array_append(if(size(lines) < {2 * min_lines}, array(), {_let('rolling', rolling, boundaries)}), size(lines))"
    prev_end = "coalesce(get(ends, chunk - 1), 0)"
    spans = f"transform(ends, (last, chunk) -> struct({prev_end} + 1 AS first_line, last - {prev_end} AS line_count))"
    return f"if(size(lines) >= {min_lines}, {_let('ends', ends, spans)}, array())"


def _paragraph_spans(config: ChunkingConfig) -> str:
    """Build SQL for the spans of the `lines` that are long enough to be their own chunk."""
    if config.paragraph_words is None:
        return "array()"
    pattern = literal(rf"^\s*+(?:\S++\s++){{{config.paragraph_words}}}\S")
    return _single_line_spans(
        f"filter(sequence(1, array_size(lines)), line -> lines[line - 1] RLIKE {pattern})"
    )


def _single_line_spans(numbers: str) -> str:
    return f"transform({numbers}, line -> struct(line AS first_line, 1 AS line_count))"


def _outermost_spans() -> str:
    """Build SQL that drops single-line `spans` nested inside a longer span."""
    multi_line, single_line = (
        f"filter(spans, span -> span.line_count {condition})"
        for condition in ("> 1", "= 1")
    )
    covered = f"flatten(transform({multi_line}, run -> sequence(run.first_line, run.first_line + run.line_count - 1)))"
    return f"sort_array(concat({multi_line}, {_single_line_spans(f'array_except({single_line}.first_line, {covered})')}))"


def _explode_chunks(documents: DataFrame, spans_expr: str) -> DataFrame:
    """Return one (document, span, body) row for each given span of a text's `lines`."""
    body = r"array_join(slice(lines, span.first_line, span.line_count), '\n')"
    chunks = _let(
        "lines",
        _LINES_EXPR,
        f"transform({spans_expr}, span -> struct(span AS span, {body} AS body))",
    )
    return documents.selectExpr("document", f"inline({chunks})")


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(
        F.expr("sort_array(collect_set(span)) AS spans")
    )


def _text_without_spans() -> str:
    """Build SQL that reassembles the text from the lines outside the sorted `spans`."""
    starts = (
        "array_prepend(transform(spans, span -> span.first_line + span.line_count), 1)"
    )
    stops = "array_append(spans.first_line, size(lines) + 1)"
    segments = f"zip_with({starts}, {stops}, (start, stop) -> slice(lines, start, stop - start))"
    return _let("lines", _LINES_EXPR, rf"array_join(flatten({segments}), '\n')")
