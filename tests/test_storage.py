"""Tests for table storage, the shared checkpoint directory and SQL literals."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.awkward import EDGE_CASE_IDS, TEXTS
from tests.support import assert_same_rows, make_df, stopped_at_commit
from visitcast.functions.sql import literal
from visitcast.sources.exports import export_audience
from visitcast.sources.files import get_shared_folder
from visitcast.sources.stored import KeyedTable, PartitionedTable
from visitcast.sources.tables import materialise, overwrite_table


def pairs(spark, **values):
    return make_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        "key string, value long",
    )


def test_keyed_table_upserts_deletes_and_compacts_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_versions=2)
    table.upsert(pairs(spark, a=1, b=1, c=1))
    snapshot_df = table.read()
    table.upsert(pairs(spark, a=None), deleted_keys=pairs(spark, b=0, c=0))
    assert dict(table.read().collect()) == {"a": None}
    table.upsert(pairs(spark, c=3), notes={"step": 3})

    assert dict(table.read().collect()) == {"a": None, "c": 3} and table.notes() == {
        "step": 3
    }
    assert all("version=3" in file for file in table.read().inputFiles())
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 1, "c": 1}


def test_small_upserts_are_compacted_without_rewriting_large_base_version(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_versions=2)
    table.upsert(spark.range(20_000).selectExpr("'k' || id AS key", "id AS value"))
    table.upsert(pairs(spark, k1=-1), deleted_keys=pairs(spark, k2=0))
    table.upsert(pairs(spark, k1=-2))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=0",
        "version=3",
    }
    assert dict(table.read().where("value < 4").collect()) == {
        "k0": 0,
        "k1": -2,
        "k3": 3,
    }


def test_interrupted_overwrite_leaves_partition_unfinished(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.replace(pairs(spark, a=1, b=1), ["a", "b"])
    with stopped_at_commit(2):
        table.replace(pairs(spark, b=2), ["b"])
    assert table.unfinished(["a", "b", "c"]) == ["b", "c"]
    assert dict(table.read().collect()) == {"a": 1}


def test_failed_overwrite_leaves_existing_data_readable(spark, tmp_path):
    failing_df = spark.range(3).selectExpr(
        "'a' AS key", "if(id = 2, raise_error('made to fail'), id) AS value"
    )
    table = PartitionedTable(spark, f"{tmp_path}/partitioned", "key")
    unpartitioned_path = f"{tmp_path}/plain"
    for write in (
        lambda df: table.replace(df, ["a"]),
        lambda df: overwrite_table(df, unpartitioned_path),
    ):
        write(pairs(spark, a=1))
        with pytest.raises(Exception, match="made to fail"):
            write(failing_df)
    assert (
        dict(table.read().collect())
        == dict(spark.read.parquet(unpartitioned_path).collect())
        == {"a": 1}
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_sql_literals_round_trip(spark):
    values = [
        *TEXTS,
        *EDGE_CASE_IDS,
        "\\%",
        "\\u0041",
        "' OR ''='",
        "--/*",
        0.1,
        -1e-300,
        float("inf"),
        -7,
        date(2021, 2, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_csv_export_preserves_edge_case_ids(spark, tmp_path):
    ids = [
        *EDGE_CASE_IDS,
        "clientid",
        "cr\rlf\r\nend",
        '"',
        '""',
        "\t",
        "1e5",
        "007.50",
    ]
    audience_df = make_df(
        spark,
        [{"clientid": client_id, "bin": 1} for client_id in ids],
        "clientid string, bin int",
    )
    assert_same_rows(
        export_audience(audience_df, str(tmp_path), date(2021, 7, 10)), audience_df
    )
