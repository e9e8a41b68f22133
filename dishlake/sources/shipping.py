"""Distribute this package to the executors' Python workers."""

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from dishlake.session import set_conf_defaults
from dishlake.sources import files
from dishlake.sources.scratch import get_shared_root

_PACKAGE_DIR = Path(__file__).parent.parent
# Each Arrow batch has several off-heap copies. A limit just under a power of two caps their buffers there.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and send it to the executors, unless it was already loaded from an archive.

    Also set a small Arrow batch size, unless the session already configures one.
    """
    set_conf_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = files.create_app_temp_folder(spark, f"{get_shared_root(spark)}/code")
    path = f"{folder}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    files.write_bytes_atomic(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
