"""Incremental exact deduplication against a persistent index of text digests. Runs entirely in the JVM."""

import hashlib
import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.functions.sql import literal, literal_list
from visitcast.operators.joins import SaltedGroups, join_large
from visitcast.sources.files import Journal
from visitcast.sources.tables import materialise


def compute_text_digests(documents: DataFrame) -> DataFrame:
    """Return (doc_id, digest) for each (doc_id, text) row, where digest is the SHA-256 of the full, raw UTF-8 text.

    Null text is treated as empty and other columns are ignored. The result is materialised, so texts are read once.
    """
    return materialise(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            "unhex(sha2(coalesce(string(text), ''), 256)) AS digest",
        )
    )


class DigestIndex:
    """Persistent mapping from each text digest to the id of the document retained for it.

    Stored as a Parquet table with one partition per batch, bucketed and sorted by digest, so joins shuffle only the
    new batch regardless of index size. A batch is committed once it is recorded in the journal, so an interrupted job
    is safe to rerun. Any session can open the index by path, but only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        """Open or create the index. `buckets` only applies on creation and defaults to the shuffle partition count."""
        self._spark = spark
        self._journal = Journal(spark, path)
        if not self._journal.latest():
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._journal.append({"buckets": buckets, "batches": {}})
        self._buckets = self._journal.latest()["buckets"]
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}_{self._buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, attempt string) USING parquet "
            f"PARTITIONED BY (attempt) CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION {literal(f'{path}/digests')}"
        )
        if partition_specs := " ".join(
            f"PARTITION (attempt = '{attempt}')" for attempt in self.batches().values()
        ):
            spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partition_specs}")

    def batches(self) -> dict[str, str]:
        """Return a mapping from each committed batch name to the attempt id of its partition."""
        return self._journal.latest()["batches"]

    def entries(self) -> DataFrame:
        """Return one (digest, keep_id) row per indexed text."""
        committed_attempts = literal_list(["", *self.batches().values()])
        return (
            self._spark.table(self._table)
            .where(f"attempt IN ({committed_attempts})")
            .drop("attempt")
        )

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return (digest, keep_id) for texts not yet in the index, keeping the largest id among duplicates."""
        deduplicated = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return join_large(
            deduplicated.repartition(self._buckets, "digest"),
            self.entries(),
            "digest",
            how="left_anti",
        )

    def append(self, digests: DataFrame, batch_name: str) -> None:
        """Insert a batch's new digests, leaving existing entries unchanged. Skips an already committed batch name."""
        batches = self.batches()
        if batch_name not in batches:
            attempt = uuid.uuid4().hex
            self.unseen(digests).withColumn("attempt", F.lit(attempt)).write.insertInto(
                self._table
            )
            self._journal.append(
                {"buckets": self._buckets, "batches": batches | {batch_name: attempt}}
            )

    def decisions(self, digests: DataFrame) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest) per row. group_size counts input rows with that digest.

        Duplicate rows are all counted and get the same result. A row with a null id is kept only if keep_id is null.
        """
        digest_groups = SaltedGroups(digests, "digest", spread_by="doc_id")
        group_stats = join_large(
            digest_groups.summary(group_size="count(1)"),
            self.entries(),
            "digest",
            how="left",
        )
        return digest_groups.attach(group_stats).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
        )


def deduplicate_batch(
    documents: DataFrame, index: DigestIndex, batch_name: str
) -> DataFrame:
    """Add one batch to the index and return the deduplication decision for each row. Reruns are idempotent."""
    digests = compute_text_digests(documents)
    index.append(digests, batch_name)
    return index.decisions(digests)


def deduplicate_backlog(
    documents: DataFrame, index: DigestIndex, batch_prefix: str, waves: int = 2
) -> DataFrame:
    """Backfill the index from a corpus split into `waves` id ranges, so a failure loses at most one range.

    Ranges are processed in descending id order, so the largest id is kept among duplicates not already indexed.
    """
    digests = compute_text_digests(documents)
    min_id, max_id = digests.selectExpr(
        "coalesce(min(doc_id), 0)", "coalesce(max(doc_id), 0)"
    ).first()
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // waves for i in range(waves + 1)}
    )
    for start, end in reversed(list(pairwise(boundaries))):
        batch_digests = digests.where(
            F.coalesce("doc_id", F.lit(min_id)).between(start, end - 1)
        )
        index.append(batch_digests, f"{batch_prefix}: ids {start} to {end - 1}")
    return index.decisions(digests)
