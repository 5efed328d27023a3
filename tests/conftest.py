import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftmill.session import build_session, temporary_settings
from siftmill.sources import files
from siftmill.sources.store import BUCKETS_SETTING
from tests import awkward_data
from tests.builders import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        BUCKETS_SETTING: "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("siftmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def warehouse() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(spark, tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, configure) -> None:
    if request.param == "as_if_large":
        configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a DDL schema and tuples or dicts (missing keys are null)."""

    def create_df(ddl: str, rows=()) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def crash_before_commit() -> Callable[[], AbstractContextManager]:
    """Provide a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def inject_failure() -> Iterator[None]:
        error = OSError("simulated outage")
        with patch.object(files, "create_note", side_effect=error):
            with pytest.raises(Exception, match=str(error)):
                yield

    return inject_failure
