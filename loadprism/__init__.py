"""Reports, ingestion and live monitors for web load-test results, on Apache Spark."""

from loadprism.run import Run, SchemaError
from loadprism.session import build_session
from loadprism.sources.tables import read_run

__all__ = ["Run", "SchemaError", "build_session", "read_run"]
