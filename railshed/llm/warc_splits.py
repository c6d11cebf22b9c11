"""Plan the file splits that each task reads from a directory of WARC archives.

Payload bytes can look like the start of a record, so a reader cannot safely scan for record boundaries. An
archive is split only at the offsets listed, one per line, in a small ``.splits`` sidecar index. The last line is
the archive's size, so an index that is incomplete or was built for a file of another size is ignored.

Each write produces a ``warc-run-<id>`` directory. Only the files listed in its committed manifest are read.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, pairwise
from typing import NamedTuple

from pyarrow import fs

SPLIT_BYTES = 8 << 20
RUN_PREFIX = "warc-run-"
MANIFEST = "manifest"

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_SPLITS_SUFFIX = ".splits"


class FileSplit(NamedTuple):
    """The byte range ``[start, end)`` of a file, aligned to record boundaries."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        """The size of the split in bytes on disk."""
        return self.end - self.start


def write_splits(
    filesystem: fs.FileSystem, archive_path: str, offsets: Iterable[int], file_size: int
) -> None:
    """Write an archive's sidecar index: its ascending split ``offsets``, followed by ``file_size``."""
    with filesystem.open_output_stream(archive_path + _SPLITS_SUFFIX) as file:
        file.write("".join(f"{offset}\n" for offset in (*offsets, file_size)).encode())


def _read_splits(filesystem: fs.FileSystem, archive: fs.FileInfo) -> list[int]:
    try:
        with filesystem.open_input_stream(archive.path + _SPLITS_SUFFIX) as file:
            offsets = [int(line) for line in file.read().split()]
    except FileNotFoundError:
        return []
    return offsets if offsets[-1:] == [archive.size] else []


def _list_archives(filesystem: fs.FileSystem, directory: str) -> list[fs.FileInfo]:
    entries = {
        entry.path: entry
        for entry in filesystem.get_file_info(
            fs.FileSelector(directory, recursive=True)
        )
    }
    committed_paths = set()
    for path in entries:
        run_dir, _, name = path.rpartition(f"/{MANIFEST}/")
        if name.startswith("part-") and f"{run_dir}/{MANIFEST}/_SUCCESS" in entries:
            with filesystem.open_input_stream(path) as part_file:
                committed_paths.update(
                    f"{run_dir}/{archive}"
                    for archive in part_file.read().decode().split()
                )

    def is_visible(path: str) -> bool:
        return path in committed_paths or not posixpath.basename(
            posixpath.dirname(path)
        ).startswith(RUN_PREFIX)

    archives = (
        entry
        for path, entry in entries.items()
        if entry.is_file and path.endswith(_ARCHIVE_SUFFIXES)
    )
    return [archive for archive in archives if is_visible(archive.path)]


def plan_file_splits(
    filesystem: fs.FileSystem, path: str, partition_bytes: int
) -> list[list[FileSplit]]:
    """Assign the archives at or under ``path`` to partitions, splitting large files and bin-packing small ones."""
    path_info = filesystem.get_file_info(path)
    archives = [path_info] if path_info.is_file else _list_archives(filesystem, path)

    def split_archive(archive: fs.FileInfo) -> list[FileSplit]:
        starts = [0]
        for offset, next_offset in pairwise(
            _read_splits(filesystem, archive) if archive.size > partition_bytes else []
        ):
            if next_offset - starts[-1] > partition_bytes and offset > starts[-1]:
                starts.append(offset)
        return [
            FileSplit(archive.path, start, end)
            for start, end in pairwise([*starts, archive.size])
        ]

    with ThreadPoolExecutor() as pool:
        splits = list(chain.from_iterable(pool.map(split_archive, archives)))
    partitions, current_size = [[]], 0
    for split in sorted(splits, key=lambda split: (-split.size, split)):
        if current_size and current_size + split.size > partition_bytes:
            partitions.append([])
            current_size = 0
        partitions[-1].append(split)
        current_size += split.size
    return partitions
