"""Reading the project's tables from a folder of Parquet files, batch or stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.session import configure

# Declared schemas of the input tables, so reads never infer and streams can start.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ping_messages": schemas.PING_MESSAGES,
    "vehicle_responses": schemas.VEHICLE_RESPONSES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "bus_history": schemas.BUS_HISTORY,
    "live_snapshot": schemas.LIVE_VIEW,
    "speed_state": schemas.SPEED_STATE,
    "stops": schemas.STOPS,
    "stop_calls": schemas.STOP_CALLS,
    "trip_positions": schemas.TRIP_POSITIONS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_stored(spark: SparkSession, path: str | None) -> bool:
    """Whether a table has already been written at ``path``.

    Only a missing or empty folder means no. Any other fault, such as a
    storage error, is raised: taking it for an empty table would let a job
    overwrite what is stored.
    """
    if not path:
        return False
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


# Tables whose rows are parsed from text, with the column to spread them by.
PARSED_TABLES = {"ping_messages": "seq", "vehicle_responses": "poll_id"}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a small input over every core before expensive per-row work.

    A few large files give fewer read tasks than cores; parsing then runs on
    a handful of cores. When the read already has at least as many tasks as
    the cluster has cores, as any large input does, nothing changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_table(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Batch read of one table with its declared schema."""
    configure(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    if spread_rows and name in PARSED_TABLES:
        df = spread(df, PARSED_TABLES[name])
    return df


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``, which hold what has landed.

    The table is read from ``<name>.parquet``, one file or a folder of files,
    as ``read_table`` does. Pass a ``file_glob`` such as ``*.parquet`` for a
    landing folder that holds the files of one table itself. Files are taken
    in modification-time order, ``max_files_per_trigger`` at a time when
    given, so a landing folder replays in the order it was filled.
    """
    configure(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # As a pattern the path may be a single file; a stream takes a plain path for a folder.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
