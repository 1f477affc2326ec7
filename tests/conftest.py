import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the bundled extracts (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from starloom.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        app_name="starloom-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark) -> str:
    """A fresh folder below the session's shared folder."""
    import uuid

    from starloom.session import checkpoint_root

    return f"{checkpoint_root(spark)}/t-{uuid.uuid4().hex[:10]}"
