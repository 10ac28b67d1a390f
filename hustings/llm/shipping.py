"""Make this library importable by the Python workers on every executor."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from hustings.sources.scratch import create_temporary_folder

_PACKAGE = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library source to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    sc.addPyFile(
        create_temporary_folder(spark).write_file(
            "hustings-tasks.zip", buffer.getvalue()
        )
    )
    _shipped_contexts.add(sc)
