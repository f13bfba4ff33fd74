"""Read and write Zstandard-compressed web archives (``.warc.zst``): a dictionary followed by one frame per record."""

from riskloom.llm.warc.frames import DamagedArchive
from riskloom.llm.warc.reading import read_archives
from riskloom.llm.warc.revisits import with_revisited_payloads
from riskloom.llm.warc.writing import write_archives

__all__ = [
    "DamagedArchive",
    "read_archives",
    "with_revisited_payloads",
    "write_archives",
]
