"""Delete rows from appended batches and reclaim their storage.

Streams track processed files by path, so a file with retained rows is rewritten under the same
name: streams that have already read it do not reprocess it, and others see only the retained rows.
Each file is replaced atomically, so an interruption cannot lose retained rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col

from gaugeline.sources.folders import Folder, OwnedFolder, PublishedFolder

_FILE_COLUMN = "rewritten_file"


def delete_rows(
    folders: Sequence[PublishedFolder],
    reader: DataFrameReader,
    is_expired: Column,
    staging_root: Folder,
) -> None:
    """Delete rows where ``is_expired`` is true, leaving files with no matching rows untouched.

    Args:
        folders: Folders of Parquet files. Their file names must fit in driver memory.
        reader: Reader configured with the table's schema.
        is_expired: Delete predicate. Rows for which it is null are retained.
        staging_root: Folder on the same file system in which rewritten files are staged.
    """

    def read_with_file_name(paths: list[str]) -> DataFrame:
        return reader.parquet(*paths).withColumn(
            _FILE_COLUMN, col("_metadata.file_name")
        )

    # File names include a unique write ID, so a name identifies one file across all folders.
    file_names_df = (
        read_with_file_name([folder.path for folder in folders])
        .filter(is_expired)
        .select(_FILE_COLUMN)
        .distinct()
    )
    affected_names = {row[0] for row in file_names_df.collect()}
    if not affected_names:
        return
    affected_files = [
        (folder, name)
        for folder in folders
        for name in folder.names()
        if name in affected_names
    ]
    affected_df = read_with_file_name(
        [f"{folder.path}/{name}" for folder, name in affected_files]
    )
    retained_df = affected_df.filter(~is_expired.eqNullSafe(True))
    staging_folder = OwnedFolder(staging_root)
    writer = (
        retained_df.repartition(_FILE_COLUMN)
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    writer.parquet(staging_folder.path, partitionBy=_FILE_COLUMN)
    for folder, name in affected_files:
        if rewritten_names := (staging_folder / f"{_FILE_COLUMN}={name}").names():
            folder.replace_file(
                name, staging_folder, f"{_FILE_COLUMN}={name}/{rewritten_names[0]}"
            )
        else:
            folder.remove_file(name)
    staging_folder.remove()
