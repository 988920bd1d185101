import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eventsieve-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventsieve-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def jvm_fold(spark):
    """The JVM's own fold of every BMP character it defines: lower(upper(c))
    with the simple one-character mappings of java.lang.Character. Characters
    added in Unicode versions newer than the JVM's are left out."""
    rows = spark.sql(
        """
        SELECT id AS cp,
               CAST(reflect('java.lang.Character', 'toLowerCase',
                    CAST(reflect('java.lang.Character', 'toUpperCase', CAST(id AS INT)) AS INT)) AS INT) AS f
        FROM range(0, 65536)
        WHERE (id < 55296 OR id > 57343)
          AND reflect('java.lang.Character', 'isDefined', CAST(id AS INT)) = 'true'
        """
    ).collect()
    return {chr(r["cp"]): chr(r["f"]) for r in rows}
