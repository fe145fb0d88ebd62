"""Extract files from an archive table that stores one file per row."""

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliofleet.sources.filesystem import make_folder

PLAIN_FILE_NAME = r"^\w[\w .()-]*\z"


def unpack_files(archive: DataFrame, folder: str) -> int:
    """Write each row's ``csv_text`` as UTF-8 under its ``file_name`` in ``folder``; return the number of files.

    Executors write each file to a hidden temporary path and then rename it, so task retries and streaming readers
    never see a partial file. Names that are paths or contain special characters are skipped.
    """
    folder_uri = re.sub(r"^s3[an]:", "s3:", make_folder(archive.sparkSession, folder))

    def write_files(batches):
        import pyarrow
        import pyarrow.fs

        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["csv_text"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield pyarrow.RecordBatch.from_pydict({"n_files": [batch.num_rows]})

    files = archive.filter(col("file_name").rlike(PLAIN_FILE_NAME)).select(
        "file_name", "csv_text"
    )
    return (
        files.mapInArrow(write_files, "n_files bigint")
        .selectExpr("coalesce(sum(n_files), 0)")
        .first()[0]
    )
