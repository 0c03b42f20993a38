"""Distribute the library to executors so their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from rimeforge.sources.folders import Folder
from rimeforge.sources.scratch import scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "rimeforge-library.zip"

_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application. Thread-safe.

    Skipped if the library was imported from an archive, as ``--py-files`` already distributed it.
    """
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts and _PACKAGE.is_dir():
            _send_archive(spark)
            _shipped_contexts.add(spark.sparkContext)


def _send_archive(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "library"))
    folder.create(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(_ARCHIVE))
