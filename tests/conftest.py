"""Shared Spark session and feed fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from creaseline.plans.scorebook import FeedScorebook
from creaseline.session import build_session, changed_settings
from creaseline.sources.feeds import Feeds
from tests.made_up import EdgeCaseFeeds, write_feeds

pytest.register_assert_rewrite("tests.compare")


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic feeds with about 80,000 balls."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of realistic feeds with about 800,000 balls, enough to evaluate a model or estimate."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseFeeds().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Feeds:
    return Feeds(spark, awkward_dir)


@pytest.fixture
def feeds_of(spark, tmp_path_factory):
    """Return a factory that builds feeds from lists of rows, keyed by table name."""
    return lambda **tables: Feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **tables)
    )


@pytest.fixture
def book_of(feeds_of):
    """Return a factory that builds a scorebook from match and delivery rows."""

    def build_scorebook(matches, balls=()):
        feeds = feeds_of(raw_matches=matches, raw_deliveries=balls)
        return FeedScorebook(feeds.matches, feeds.deliveries)

    return build_scorebook


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
