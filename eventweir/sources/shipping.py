"""Distribute the package to executors for the few steps that run Python code on them."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import eventweir
from eventweir.sources.files import OwnedDirectory
from eventweir.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(eventweir.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    temp_dir = OwnedDirectory(spark, new_scratch_path(spark, "package"))
    temp_dir.remove_at_exit()
    zip_file = temp_dir / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    zip_file.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_file.path)
    _shipped_contexts.add(spark.sparkContext)
