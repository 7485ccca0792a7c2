"""Helpers for creating Spark sessions, overriding their settings and running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

DEFAULT_SETTINGS = {
    # Let Spark clean up unreferenced checkpoints from earlier iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than planning an iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse a few hundred generated classes, so cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "pagehop", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extend and override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings to a session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[SparkSession, Item], Result],
    items: Iterable[Item],
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool, giving each call its own copy of the session.

    An iterative job leaves most cores idle in its final iterations, so other jobs can use them.
    """
    conf = spark.conf
    settings = {
        key: value for key, value in conf.getAll.items() if conf.isModifiable(key)
    }

    def run_in_new_session(item: Item) -> Result:
        session = spark.newSession()
        with session_settings(session, settings):
            return func(session, item)

    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(wrap_thread_target(run_in_new_session), item) for item in items
        ]
    return [future.result() for future in futures]
