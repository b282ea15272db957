import os
from pathlib import Path

import pytest

from matchform.operators.timeline import MAX_WHOLE_ROWS_SETTING
from matchform.session import build_session
from tests.support import override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "not" / "there" / "yet")


@pytest.fixture
def hot_keys_cut(spark):
    """Lower the hot key threshold so that small inputs exercise the skew handling code path."""
    with override_settings(spark, {MAX_WHOLE_ROWS_SETTING: "5"}):
        yield
