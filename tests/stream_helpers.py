"""Helpers for writing stream input files and injecting stream failures."""

import os
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from cabclock.sources import filesystem
from cabclock.sources.versions import LOG_FOLDER


def backdate_file(file: Path, days: int) -> None:
    os.utime(file, (time.time() - days * 86_400,) * 2)


def write_stream_input(table: pa.Table, input_dir: Path, days_old: int = 0) -> None:
    """Atomically add a Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    temp_file = input_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(table, temp_file)
    backdate_file(temp_file, days_old)
    temp_file.rename(input_dir / temp_file.name[1:])


def crash_and_restart(start_query: Callable[[], StreamingQuery], folder: str) -> None:
    """Fail a batch after it publishes to ``folder`` but before Spark commits it, then restart."""
    write_text = filesystem.write_text

    def write_then_fail(spark, path, text):
        write_text(spark, path, text)
        if f"/{folder}/{LOG_FOLDER}/" in path:
            raise OSError("lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_text", write_then_fail)
        with pytest.raises(StreamingQueryException, match="lost"):
            start_query().awaitTermination()
    start_query().awaitTermination()
