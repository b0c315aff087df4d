"""Results and files that every executor can reach.

Intermediate results live in the folder that ``spark.checkpoint.dir`` names,
so a lost executor never takes them along. A session without that setting (a
local one) gets a temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a folder under the shared one that no other run uses; not created yet."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicstream-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, as Parquet in the shared folder, and read it from there.

    Cuts the lineage, fixes values such as generated ids, and leaves column
    pruning to later steps. The files stay until the shared folder is cleaned.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs that nothing refers to any more.

    Spark does so when the driver collects its garbage, which may be long
    after a large shuffle has served its purpose.
    """
    gc.collect()
    for _ in range(2):  # what Python held goes first, then the shuffles that only this kept alive
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a URI or absolute path, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, suffix: str) -> tuple[str, object]:
    """Name and output stream of a new file in ``folder``.

    Each call takes a new name, so a repeated task never touches the file of
    an earlier attempt; readers open only the files that the finished job lists.
    """
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Random-access input of a file in ``folder``."""
    system, path = file_system(folder)
    return system.open_input_file(f"{path}/{name}")
