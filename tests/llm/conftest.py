import pytest

from ridegauge.llm import jobs
from ridegauge.llm.common.similarity import BLOCK_BYTES
from ridegauge.llm.decontamination import WINDOW_SET_BYTES
from ridegauge.runtime import BROADCAST_BYTES


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Create a session with broadcasting disabled and blocks limited to a few texts or windows."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES.setting, 40_000)
    session.conf.set(WINDOW_SET_BYTES.setting, 4_000)
    session.conf.set(BROADCAST_BYTES.setting, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def piece_model() -> str:
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return jobs.tokenizer_file(jobs.WORD_TOKENIZER)
