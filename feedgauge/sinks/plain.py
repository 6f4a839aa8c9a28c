"""Standalone Parquet exports for consumers without Spark or revision support, such as bots and dashboards."""

import uuid

from pyspark.sql import DataFrame

from feedgauge.sinks.files import FileSystemClient


def publish_file(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite `<output>/plain/<name>.parquet` with `df` and read it back.

    The output is a single file, so use this for tables that grow with the date range rather than with event volume.
    The file is staged and then renamed atomically, so readers see either the old data or the new data.
    """
    spark = df.sparkSession
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    fs = FileSystemClient(spark, output)
    try:
        df.repartition(1).write.parquet(f"{output}/{staging_dir}")
        (part_file,) = (
            filename
            for filename in fs.names(staging_dir)
            if filename.endswith(".parquet")
        )
        fs.make_folder("plain")
        fs.put_in_place(f"{staging_dir}/{part_file}", f"plain/{name}.parquet")
    finally:
        fs.remove(staging_dir)
    return spark.read.schema(df.schema).parquet(f"{output}/plain/{name}.parquet")
