"""File sources and object stores for reading and writing whole files in Spark tasks.

Spark's built-in file source skips names starting with an underscore and loads each binary file
fully into memory, so it cannot mirror a folder exactly. Instead, these lightweight clients are
serialized to the tasks in meterlake.sources.objects and stream each file in chunks.
"""

import hashlib
import json
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from http import HTTPStatus
from typing import Any, BinaryIO, ClassVar, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from meterlake.sources.folders import Folder

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1024 * 1024

# Files are staged here so that a lost executor never leaves a partial file at its final key.
INCOMING_FOLDER = "_incoming"

# Maps Arrow S3 options to the corresponding Spark config keys.
_S3_SETTINGS = {
    "access_key": "spark.hadoop.fs.s3a.access.key",
    "secret_key": "spark.hadoop.fs.s3a.secret.key",
    "session_token": "spark.hadoop.fs.s3a.session.token",
    "endpoint_override": "spark.hadoop.fs.s3a.endpoint",
    "region": "spark.hadoop.fs.s3a.endpoint.region",
}
_S3_ENCRYPTION_SETTING = "spark.hadoop.fs.s3a.connection.ssl.enabled"


class ListingEntry(NamedTuple):
    """A file or folder in a listing, with a path relative to the source root."""

    file_path: str
    is_file: bool
    size_bytes: int | None = None
    download_url: str | None = None


class FileSource(Protocol):
    """Interface for reading the contents of listed files."""

    column: str
    """The listing column whose value is passed to `chunks`."""

    def chunks(self, value: Any) -> Iterator[bytes]:
        """Yield a file's content in chunks. Raises OSError if it cannot be fetched."""


class Upstream(FileSource, Protocol):
    """A file source that can also list its folders."""

    def entries(self, folder: str) -> list[ListingEntry]:
        """List a folder's direct children, or return an empty list if it does not exist."""


class InlineFileSource:
    """Reads file content embedded in the listing. A null body indicates a failed download."""

    column = "body"

    def chunks(self, body: bytes | None) -> Iterator[bytes]:
        if body is None:
            raise FileNotFoundError("the download returned no body")
        yield body


@dataclass(frozen=True, kw_only=True)
class Downloads:
    """Downloads files by URL. Headers, such as auth tokens, are not forwarded on redirects."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300
    column: ClassVar[str] = "download_url"

    def chunks(self, url: str) -> Iterator[bytes]:
        request = Request(url)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        with urlopen(request, timeout=self.timeout_seconds) as response:
            remaining_bytes = int(response.headers.get("Content-Length", 0))
            for chunk in _read_chunks(response):
                remaining_bytes -= len(chunk)
                yield chunk
        if remaining_bytes > 0:
            raise OSError(f"the download ended {remaining_bytes} bytes early")


@dataclass(frozen=True)
class HttpUpstream(Downloads):
    """An HTTP source where BASE/FOLDER returns a JSON list of each file's name and download_url."""

    base_url: str

    def entries(self, folder: str) -> list[ListingEntry]:
        try:
            listing = json.loads(b"".join(self.chunks(f"{self.base_url}/{folder}")))
        except HTTPError as error:
            # Errors other than 404, such as rate limits, must not be treated as a day with no data.
            if error.code == HTTPStatus.NOT_FOUND:
                return []
            raise
        return [
            ListingEntry(
                f"{folder}/{item['name']}", True, item.get("size"), item["download_url"]
            )
            for item in listing
            if item.get("download_url")
        ]


@dataclass(frozen=True)
class ObjectStore:
    """Reads and writes files under a root folder, keyed by relative path. See open_store."""

    location: str
    s3_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    column: ClassVar[str] = "file_path"

    @cached_property
    def _files(self) -> pyarrow.fs.FileSystem:
        scheme, _, path = self.location.partition(":")
        if scheme == "file":
            return pyarrow.fs.SubTreeFileSystem(path, pyarrow.fs.LocalFileSystem())
        if scheme in ("s3", "s3a"):
            s3_fs = pyarrow.fs.S3FileSystem(**self.s3_options)
            return pyarrow.fs.SubTreeFileSystem(path.lstrip("/"), s3_fs)
        fs, root = pyarrow.fs.FileSystem.from_uri(self.location)
        return pyarrow.fs.SubTreeFileSystem(root, fs)

    def entries(self, folder: str, recursive: bool = False) -> list[ListingEntry]:
        selector = pyarrow.fs.FileSelector(
            folder, allow_not_found=True, recursive=recursive
        )
        return [
            ListingEntry(e.path, e.is_file, e.size)
            for e in self._files.get_file_info(selector)
        ]

    def chunks(self, key: str) -> Iterator[bytes]:
        with self._files.open_input_stream(key, compression=None) as stream:
            yield from _read_chunks(stream)

    def put(self, key: str, chunks: Iterable[bytes]) -> int:
        """Write a file and return its size. Only a complete write replaces an existing file."""
        if key.startswith("/") or ".." in key.split("/"):
            raise ValueError(f"the key {key!r} leads out of the store")
        staging_key = f"{INCOMING_FOLDER}/{uuid.uuid4().hex}"
        self._files.create_dir(INCOMING_FOLDER)
        stream = self._files.open_output_stream(staging_key, compression=None)
        try:
            with stream:
                size = sum(stream.write(chunk) for chunk in chunks)
            if folder := posixpath.dirname(key):
                self._files.create_dir(folder)
            self._files.move(staging_key, key)
        except BaseException:
            self._files.delete_file(staging_key)
            raise
        return size

    def parquet_footer(self, key: str) -> tuple[str, int]:
        """Return a Parquet file's schema fingerprint (column names and types) and row count."""
        footer = pyarrow.parquet.read_metadata(key, filesystem=self._files)
        columns = sorted((c.name, str(c.type)) for c in footer.schema.to_arrow_schema())
        return hashlib.sha256(repr(columns).encode()).hexdigest()[:16], footer.num_rows


def open_store(spark: SparkSession, root: str) -> ObjectStore:
    """Open the store at `root` using the Spark session's path resolution and credentials."""
    settings = {
        option: spark.conf.get(key, None) for option, key in _S3_SETTINGS.items()
    }
    s3_options = {option: value for option, value in settings.items() if value}
    if spark.conf.get(_S3_ENCRYPTION_SETTING, "true").strip().lower() == "false":
        s3_options["scheme"] = "http"
    return ObjectStore(Folder(spark, root).location, s3_options)


def open_upstream(spark: SparkSession, root: str, token: str | None = None) -> Upstream:
    """Open the upstream source at an HTTP(S) URL (with an optional bearer token) or a path."""
    if root.startswith(("https://", "http://")):
        headers = {"Authorization": f"Bearer {token}"} if token else {}
        return HttpUpstream(root.rstrip("/"), headers=headers)
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"there is no upstream at {root}")
    return open_store(spark, root)


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")
