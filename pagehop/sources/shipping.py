"""Distribute this package so that Python workers on the executors can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pagehop.sources.filesystem import write_bytes
from pagehop.sources.scratch import scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    The archive is stored in the shared scratch directory so replacement executors can fetch it.
    No-op if the package was loaded from an archive, since it was then submitted with the job.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_path(spark, PACKAGE_DIR.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)
