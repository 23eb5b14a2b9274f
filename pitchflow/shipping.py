"""Distribute this package to executors and provide shared scratch storage."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from pitchflow.session import get_shared_dir
from pitchflow.sources.locations import Location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was submitted as an archive, which Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = Location(
            spark, f"{create_scratch_dir(spark)}/{package_dir.name}-modules.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(target))
        _shipped_contexts.add(spark.sparkContext)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    scratch_dir = Location(
        spark, f"{get_shared_dir(spark)}/pitchflow_{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in a scratch directory and read it back.

    Unlike a checkpoint, Parquet is compressed and allows column pruning in downstream steps.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
