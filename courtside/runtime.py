"""Making the package importable by Python workers on every executor.

Grouped pandas functions (``applyInPandas``) are pickled by reference to this package,
so executors must be able to import it. When the package is not installed on the
cluster, :func:`ship_package` zips it once per application into the shared checkpoint
folder and hands it to Spark with ``addPyFile``, which copies it to every executor,
including ones added later.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

import courtside
from courtside.sources.storage import checkpoint_root

_shipped: set[str] = set()


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(courtside.__file__))
    root = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors of the session's application (once)."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    target = f"{checkpoint_root(spark)}/courtside-{uuid.uuid4().hex}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(target)
    _shipped.add(sc.applicationId)
