"""Test helpers for building small inputs and comparing results."""

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import visitcast.queries
from visitcast.columns import LABEL
from visitcast.learning.labelled import Labelled
from visitcast.sources import schemas
from visitcast.sources.files import Journal
from visitcast.sources.tables import get_table_path

PAYMENT_PAGE = "/buy/processPayU"


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(visitcast.queries.__path__):
        if module_info.name not in ("standard", "equivalents"):
            module = importlib.import_module(f"visitcast.queries.{module_info.name}")
            functions = inspect.getmembers(module, inspect.isfunction)
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == module.__name__ and name[0] != "_"
            }
    return queries


def to_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark: SparkSession, records: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing fields are null."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def make_labelled_data(
    spark: SparkSession, labels: Sequence[int], **features: Sequence[float | None]
) -> Labelled:
    """Create a labelled dataset with one visitor per label and the given numeric features."""
    rows = [
        {
            "clientid": str(i),
            "target_date": date(2021, 2, 1),
            LABEL: label,
            **dict(zip(features, values)),
        }
        for i, (label, *values) in enumerate(
            zip(labels, *features.values(), strict=True)
        )
    ]
    schema = ", ".join(
        [
            f"clientid string, target_date date, {LABEL} long",
            *(f"{name} double" for name in features),
        ]
    )
    return Labelled.of(make_df(spark, rows, schema).coalesce(2), list(features))


def write_table(
    data_dir: str | Path, name: str, records: Sequence[Mapping], files: int = 1
) -> str:
    """Write an input table as a directory of Parquet files."""
    path = Path(get_table_path(str(data_dir), name))
    path.mkdir(parents=True, exist_ok=True)
    for i in range(files):
        pq.write_table(
            to_arrow_table(records[i::files], schemas.SCHEMAS_BY_TABLE[name]),
            path / f"part-{i}.parquet",
        )
    return str(path)


def read_table_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under the directory, to detect whether a job wrote anything."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so use only options that are not already set."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Interrupt the enclosed job just before journal entry `number` (1-based), after that step's data is written."""
    original_append = Journal.append
    commit_counter = count(1)

    def append_or_raise(journal: Journal, entry: dict) -> None:
        if next(commit_counter) >= number:
            raise InterruptedError("stopped for the test")
        original_append(journal, entry)

    with patch.object(Journal, "append", append_or_raise), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in `data_dir` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicate counts, with floats compared within `tolerance`."""
    actual, expected = (
        records(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(
            right
        ), f"the columns {list(left)} instead of {list(right)}"
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _rows_close(left[name], right[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for the row {left}"


def _flatten(value: object) -> list:
    if isinstance(value, dict):
        return _flatten(list(value.values()))
    if isinstance(value, list):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    if isinstance(value, datetime) and value.tzinfo:
        return [value.astimezone(UTC).replace(tzinfo=None)]
    return [value]


def _sort_key(row: dict) -> tuple:
    leaves = _flatten(row)
    non_float_key = repr([0.0 if isinstance(leaf, float) else leaf for leaf in leaves])
    return non_float_key, [
        float(f"{leaf:.7e}") for leaf in leaves if isinstance(leaf, float)
    ]


def _rows_close(left: object, right: object, tolerance: float) -> bool:
    return all(
        type(a) is type(b)
        and (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float)
            else a == b
        )
        for a, b in zip(_flatten(left), _flatten(right))
    )


def to_epoch_seconds(day: date, hour: int = 12, minute: int = 0) -> int:
    return int(
        datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC).timestamp()
    )


def format_day(seconds: int) -> str:
    return datetime.fromtimestamp(seconds, UTC).strftime("%Y%m%d")


def hit(
    number: int, page: str | None = "/", seconds: float = 0, **fields: object
) -> dict:
    """Build a hit record that defaults to an interactive page hit. `fields` overrides the defaults."""
    defaults = {
        "hitnumber": number,
        "time": int(seconds * 1000),
        "type": "PAGE",
        "isinteraction": True,
    }
    return {**defaults, "page": {"pagepath": page}, **fields}


def session(
    clientid: str | None,
    visitid: int,
    hits: list[dict] | None,
    number: int = 1,
    **fields: object,
) -> dict:
    """Build a session row starting at `visitid`, with its start date as table suffix. `fields` overrides the defaults."""
    visit_date = format_day(fields.get("visitstarttime", visitid))
    id_fields = {
        "clientid": clientid,
        "visitid": visitid,
        "visitnumber": number,
        "visitstarttime": visitid,
    }
    return {
        **id_fields,
        "visitdate": visit_date,
        "table_suffix": visit_date,
        "hits": hits,
        **fields,
    }
