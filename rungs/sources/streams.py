"""Reading input tables as streams.

A table stored as a folder of part files is streamed as that folder: new part
files are new rows. A table stored as one Parquet file is streamed through its
parent folder, filtered to that file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rungs.schemas import TABLES
from rungs.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a streaming DataFrame with its declared schema."""
    path = table_path(root, name)
    schema = TABLES[name]
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    single_file = file_system.getFileStatus(location).isFile()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
