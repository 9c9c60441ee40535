"""Arrow UDFs whose code is sent to the executors, so that they need not have this package installed."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[int] = set()


def send_package() -> None:
    """Add this package to the Python path of the active session's executors, once."""
    spark = SparkSession.getActiveSession()
    if spark is None or id(spark) in _sent:
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-")) / f"{_PACKAGE.name}-{id(spark):x}.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for file in sorted(_PACKAGE.rglob("*.py")):
            packed.write(file, file.relative_to(_PACKAGE.parent))
    spark.addArtifacts(str(archive), pyfile=True)
    _sent.add(id(spark))


def arrow_udf(returns: str) -> Callable:
    """As ``pyspark.sql.functions.arrow_udf``, for functions that use this package's modules."""
    send_package()
    return F.arrow_udf(returns)
