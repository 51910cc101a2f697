"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from social_lake.session import remove_folder, run_folder

#: Folders that :func:`written` has made in this process, by their unique last name.
_made: dict[str, str] = {}


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its running tasks. The folder is new for each call.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    _made[path.rpartition("/")[2]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_written(df: DataFrame) -> None:
    """Delete a table once nothing reads it any more, if :func:`written` has made it in this process."""
    for name in {file.split("/")[-2] for file in df.inputFiles()}:
        if name in _made:
            remove_folder(df.sparkSession, _made.pop(name))
