"""Register pages as files: ``page_N.json`` holds page N as the service serves it.

``spark.read.format("page_files").load(path)`` gives a row for every page file
below ``path``: folder (relative to it), page (from the file's name) and body.  An
empty file has an empty body; files with other names, such as unfinished ones, are
left out.  Files are dealt to tasks by size and never split.

``df.write.format("page_files").mode("append").save(path)`` writes such rows.  The
files lie in a hidden folder until all tasks are done.  Then their folders move to
where readers look, and if the job fails, they are removed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

PAGE_FILE = re.compile(r"page_(\d+)\.json")
TASK_BYTES = 64 << 20


@dataclass
class _Files(InputPartition):
    """(folder, page, path) of the files that one task reads."""
    files: list


class PageFilesReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        fs, root = pafs.FileSystem.from_uri(self.path)
        parts, held = [[]], 0
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
            name = PAGE_FILE.fullmatch(info.base_name)
            hidden = "/_" in info.path[len(root):]
            if info.type != pafs.FileType.File or hidden or not name:
                continue
            if held > TASK_BYTES:
                parts.append([])
                held = 0
            folder = info.path[len(root):-len(info.base_name)].strip("/")
            parts[-1].append((folder, int(name[1]), info.path))
            held += info.size
        return [_Files(part) for part in parts]

    def read(self, partition: _Files):
        fs, _ = pafs.FileSystem.from_uri(self.path)
        for folder, page, path in partition.files:
            with fs.open_input_stream(path, compression=None) as file:
                yield folder, page, file.read().decode("utf-8", "replace")


class PageFilesWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path, self.hidden = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator):
        fs, root = pafs.FileSystem.from_uri(self.path)
        mark = uuid.uuid4().hex  # of this attempt; another one may write the same files
        for row in iterator:
            folder = f"{root}/{self.hidden}/{row.folder}".rstrip("/")
            fs.create_dir(folder, recursive=True)
            with fs.open_output_stream(f"{folder}/{mark}", compression=None) as file:
                file.write(row.body.encode())
            fs.move(f"{folder}/{mark}", f"{folder}/page_{row.page}.json")
        return WriterCommitMessage()

    def commit(self, messages) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        for info in fs.get_file_info(pafs.FileSelector(f"{root}/{self.hidden}", allow_not_found=True)):
            fs.move(info.path, f"{root}/{info.base_name}")
        self.abort(messages)

    def abort(self, messages) -> None:
        fs, root = pafs.FileSystem.from_uri(self.path)
        if fs.get_file_info(f"{root}/{self.hidden}").type == pafs.FileType.Directory:
            fs.delete_dir(f"{root}/{self.hidden}")


class PageFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "page_files"

    def schema(self) -> str:
        return "folder string, page int, body string"

    def reader(self, schema) -> DataSourceReader:
        return PageFilesReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("page files are only added; write them to a new folder")
        return PageFilesWriter(self.options["path"])


def read_page_files(spark: SparkSession, path: str):
    spark.dataSource.register(PageFiles)
    return spark.read.format("page_files").load(path)


def write_page_files(pages, path: str) -> None:
    """Write rows of folder, page and body below ``path``."""
    pages.sparkSession.dataSource.register(PageFiles)
    pages.select("folder", "page", "body").write.format("page_files").mode("append").save(path)
