import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def spark():
    from roadlake.session import build_session

    work = tempfile.mkdtemp(prefix="roadlake-tests-")
    session = build_session("roadlake-tests", master="local[8]", **{
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{work}/shared",
        "spark.driver.memory": "8g", "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared work folder."""
    from roadlake.session import run_folder
    return run_folder(spark, "test")
