"""Distribution of this library to the executors, so that they only need its dependencies installed."""

import gc
import io
import threading
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.storage.files import TemporaryFolder, write_bytes
from riskloom.storage.scratch import get_shared_folder

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and make it importable in the Python workers, once per application. Skipped when running
    from an archive, which ``spark-submit`` has already distributed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


@cache
def settle_worker() -> None:
    """Exclude the Python worker's imported modules from garbage collection, once per worker. Call from within a task.

    PySpark runs a full GC after every task, and traversing those modules takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()
