"""Distribute the package so Python tasks can import it on executors where it isn't installed."""

import tempfile
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"


def distribute_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    # Spark serves the archive from the SparkFiles root directory, which it deletes on shutdown.
    archive_path = Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), _ARCHIVE)
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
    sc.addPyFile(str(archive_path))
