import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from doublebill import scratch
from doublebill.operators import skew
from doublebill.sources.tables import SCHEMAS
from tests.made_up import generate_synthetic_tables
from tests.support import validate_physical_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a time zone far from UTC to catch jobs that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def all_written_plans():
    """Validate and record the physical plan of every write in the test session, including scratch tables."""
    plans = []

    def with_plan_validation(write):
        def validate_and_write(writer, *args, **kwargs):
            plans.append(validate_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return validate_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_validation(getattr(DataFrameWriter, name)),
            )
        yield plans


@pytest.fixture
def written_plans(all_written_plans):
    """Record the physical plans of the current test's writes."""
    all_written_plans.clear()
    return all_written_plans


@pytest.fixture
def run_plans(spark, written_plans, monkeypatch):
    """Record the physical plans of the current test's writes, counts and collects, with untruncated scan paths."""

    def with_plan_recording(action):
        def record_and_run(df, *args):
            written_plans.append(validate_physical_plan(df))
            return action(df, *args)

        return record_and_run

    dataframe_cls = type(spark.range(0))
    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_recording(getattr(dataframe_cls, name))
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield written_plans


@pytest.fixture(scope="session")
def odd_tables():
    """Generate a few thousand synthetic rows covering every data quality issue the inputs may have."""
    return generate_synthetic_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def without_auto_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_huge(without_auto_broadcast, monkeypatch):
    """Force large-table plans on small inputs by disabling broadcasts and salting keys with only a few rows."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_huge")
