"""Helpers for inspecting the shuffle files of a local Spark session."""

import time
from pathlib import Path


def get_shuffle_ids_on_disk(spark) -> set[int]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    files = (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {int(file.name.split("_")[1]) for file in files}


def get_new_shuffle_ids(spark, baseline_ids: set[int], max_expected: int) -> set[int]:
    """Return new shuffle IDs, waiting up to 5 seconds for cleanup to leave at most `max_expected`."""
    deadline = time.monotonic() + 5
    while (
        len(new_ids := get_shuffle_ids_on_disk(spark) - baseline_ids) > max_expected
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    return new_ids
