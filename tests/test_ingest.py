import json
from hashlib import sha256
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from meterlake.days import DayRange
from meterlake.plans import ingest
from meterlake.session import session_setting
from meterlake.sources import stores
from meterlake.sources.stores import (
    CHUNK_BYTES,
    Downloads,
    InlineFileSource,
    HttpUpstream,
    open_store,
    open_upstream,
)
from tests.rows import day, read_file_tree, make_df, collect_sorted_tuples

MARCH = DayRange.of("2024-03-01", "2024-03-31")
MARCH_7_FOLDER = "year=2024/month=3/day=7"


def put(root: Path, files: dict[str, bytes]) -> str:
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body)
    return str(root)


@pytest.fixture
def publish(spark, tmp_path):
    """Return a factory that writes the given files and opens them as an upstream source."""
    return lambda files: open_upstream(spark, put(tmp_path / "upstream", files))


def test_ingest_day_copies_only_its_parquet_files_and_is_idempotent(
    publish, bronze, tmp_path
):
    included = {"a.parquet": b"a" * (2 * CHUNK_BYTES + 1), "_b 50%+.parquet": b""}
    excluded = dict.fromkeys(
        ["c.PARQUET", "d.parquet.tmp", "deeper/e.parquet", "f.parquet/part"], b"x"
    )
    other_partitions = dict.fromkeys(
        ["year=2024/month=3/day=8/g.parquet", "year=2024/month=03/day=07/h.parquet"],
        b"x",
    )
    upstream = publish(
        {
            f"{MARCH_7_FOLDER}/{name}": body
            for name, body in (included | excluded).items()
        }
        | other_partitions
    )
    existing_files = {
        "2024/03/06/old.parquet": b"old",
        "2024/03/07/old.parquet": b"old",
    }
    put(tmp_path / "bronze", existing_files | {"2024/03/07/a.parquet": b"cut short"})
    for _ in range(2):
        ingest.ingest_day(upstream, bronze, "2024-03-07")
        assert read_file_tree(tmp_path / "bronze") == existing_files | {
            f"2024/03/07/{name}": body for name, body in included.items()
        }


def test_ingest_day_copies_nothing_for_missing_partition(publish, bronze):
    upstream = publish({f"{MARCH_7_FOLDER}/a.parquet": b"a"})
    assert ingest.ingest_day(upstream, bronze, "2024-03-09").isEmpty()
    assert bronze.days() == []


def test_open_upstream_raises_for_nonexistent_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_upstream(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("text", [None, "7 March"])
def test_ingest_day_rejects_missing_or_malformed_date(publish, bronze, text):
    with pytest.raises(ValueError):
        ingest.ingest_day(publish({"a": b""}), bronze, text)


def test_offset_backfill_maps_dates_one_to_one_and_reports_missing_days(
    publish, bronze, tmp_path
):
    partitions = {
        "month=2/day=28": b"28",
        "month=2/day=29": b"29",
        "month=3/day=2": b"2",
        "month=3/day=3": b"3",
    }
    upstream = publish(
        {f"year=2024/{path}/a.parquet": body for path, body in partitions.items()}
    )
    days = DayRange.of("2026-02-28", "2026-03-03")
    status_df = ingest.ingest_range(upstream, bronze, days, year_offset=2, tasks=2)
    expected_files = {
        "2026/02/28/a.parquet": b"28",
        "2026/03/01/a.parquet": b"29",
        "2026/03/03/a.parquet": b"2",
    }
    assert read_file_tree(tmp_path / "bronze") == expected_files
    assert collect_sorted_tuples(ingest.build_copy_report(status_df, days, 2)) == [
        (None, None, 4, 3, 0, 5),
        (day("2026-02-28"), day("2024-02-28"), 1, 1, 0, 2),
        (day("2026-03-01"), day("2024-02-29"), 1, 1, 0, 2),
        (day("2026-03-02"), day("2024-03-01"), 1, 0, 0, 0),
        (day("2026-03-03"), day("2024-03-02"), 1, 1, 0, 1),
    ]


def test_file_deleted_after_listing_does_not_fail_other_copies(
    spark, publish, bronze, tmp_path
):
    upstream = publish({f"{MARCH_7_FOLDER}/a.parquet": b"new"})
    put(tmp_path / "bronze", {"2024/03/07/gone.parquet": b"old"})
    listing_df = make_df(
        spark,
        "file_path STRING",
        [(f"{MARCH_7_FOLDER}/{name}.parquet",) for name in ("a", "gone", "never")],
    )
    status_df = ingest.mirror_files(listing_df, upstream, bronze, MARCH)
    digest_df = ingest.with_bronze_digest(status_df, bronze)
    assert collect_sorted_tuples(
        digest_df, "object_key", "status", "stored_bytes", "sha256"
    ) == [
        ("2024/03/07/a.parquet", "copied", 3, sha256(b"new").hexdigest()),
        ("2024/03/07/gone.parquet", "failed", 3, sha256(b"old").hexdigest()),
        ("2024/03/07/never.parquet", "failed", None, None),
    ]
    with pytest.raises(ingest.LandingError, match="2 files .*gone.parquet"):
        ingest.require_all_copied(status_df)


def test_interrupted_transfer_leaves_no_partial_file(bronze, tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise ConnectionResetError

    put(tmp_path / "bronze", {"2024/03/07/a.parquet": b"old"})
    with pytest.raises(ConnectionResetError):
        bronze.store.put("2024/03/07/a.parquet", yield_chunk_then_fail())
    assert read_file_tree(tmp_path / "bronze") == {"2024/03/07/a.parquet": b"old"}


@pytest.mark.parametrize("key", ["../outside", "/outside", "2024/../../outside"])
def test_store_rejects_path_traversal(bronze, key):
    with pytest.raises(ValueError):
        bronze.store.put(key, [b""])


def test_mirror_files_downloads_from_urls(spark, bronze, tmp_path):
    put(tmp_path, {"published": b"body"})
    rows = [
        (f"{MARCH_7_FOLDER}/{name}.parquet", (tmp_path / name).as_uri())
        for name in ("published", "withdrawn")
    ]
    listing_df = make_df(
        spark,
        "file_path STRING, download_url STRING",
        [*rows, (f"{MARCH_7_FOLDER}/x.parquet", None)],
    )
    status_df = ingest.mirror_files(listing_df, Downloads(), bronze, MARCH)
    assert [
        status for _, status in collect_sorted_tuples(status_df, "file_path", "status")
    ] == [
        "copied",
        "failed",
        "failed",
    ]
    assert read_file_tree(tmp_path / "bronze") == {
        "2024/03/07/published.parquet": b"body"
    }


@pytest.mark.parametrize("inline", [True, False])
def test_resume_mirror_writes_only_missing_or_changed_files(
    spark, publish, bronze, tmp_path, inline
):
    source_files = {
        "copied": b"new",
        "failed": None,
        "kept": b"same",
        "replaced": b"new",
    }
    body_by_path = {
        f"{MARCH_7_FOLDER}/{name}.parquet": body for name, body in source_files.items()
    }
    listing_df = make_df(spark, "file_path STRING, body BINARY", body_by_path.items())
    upstream = publish({path: body for path, body in body_by_path.items() if body})
    source = InlineFileSource() if inline else upstream
    existing_files = {
        "extra": b"x",
        "failed": b"old",
        "kept": b"same",
        "replaced": b"old",
    }
    partition_dir = tmp_path / "bronze/2024/03/07"
    put(
        partition_dir,
        {f"{name}.parquet": body for name, body in existing_files.items()},
    )
    put(tmp_path / "bronze", {"_incoming/left-by-a-lost-executor": b"ha"})
    original_inode = (partition_dir / "kept.parquet").stat().st_ino

    expected = existing_files | {"copied": b"new", "replaced": b"new"}
    assert collect_sorted_tuples(
        ingest.resume_mirror(listing_df, source, bronze, MARCH)
    ) == [
        (f"2024/03/07/{name}.parquet", name, len(body), sha256(body).hexdigest())
        for name, body in sorted(expected.items())
    ]
    assert read_file_tree(partition_dir) == {
        f"{name}.parquet": body for name, body in expected.items()
    }
    assert (partition_dir / "kept.parquet").stat().st_ino == original_inode
    rerun_df = ingest.resume_mirror(listing_df, source, bronze, MARCH)
    assert {row.action for row in rerun_df.collect()} == {"extra", "failed", "kept"}


def test_ingest_day_from_http_upstream_with_json_listing(bronze, tmp_path):
    site = tmp_path / "site"
    entries = [
        {"name": name, "download_url": (site / "raw").as_uri()}
        for name in ("a b.parquet", "notes.txt")
    ]
    entries.append({"name": "folder.parquet", "download_url": None})
    put(site, {"raw": b"body", MARCH_7_FOLDER: json.dumps(entries).encode()})
    ingest.ingest_day(HttpUpstream(site.as_uri()), bronze, "2024-03-07")
    assert read_file_tree(tmp_path / "bronze") == {"2024/03/07/a b.parquet": b"body"}


def test_only_http_404_is_treated_as_missing_partition(spark, monkeypatch):
    def raise_http_error(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "Bearer secret"}
        raise HTTPError(
            request.full_url, int(request.full_url[-3:]), "refused", {}, None
        )

    monkeypatch.setattr(stores, "urlopen", raise_http_error)
    # The URL and token are dummy values.
    upstream = open_upstream(spark, "https://files.invalid/trips/", token="secret")
    assert upstream.entries("404") == []
    with pytest.raises(HTTPError):
        upstream.entries("429")
    assert "secret" not in repr(upstream)


def test_truncated_download_raises(monkeypatch):
    truncated_response = addinfourl(BytesIO(b"half"), {"Content-Length": "8"}, "")
    monkeypatch.setattr(stores, "urlopen", lambda request, timeout: truncated_response)
    with pytest.raises(OSError, match="4 bytes early"):
        list(Downloads().chunks("https://files.invalid/a.parquet"))


def test_store_reads_s3_options_from_session_config(spark, tmp_path):
    with session_setting(
        spark, "spark.hadoop.fs.s3a.endpoint", "http://storage.invalid"
    ):
        assert open_store(spark, str(tmp_path)).s3_options == {
            "endpoint_override": "http://storage.invalid"
        }
