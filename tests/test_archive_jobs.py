"""Test zip archive jobs against the standard library's zip and CSV readers."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import build_zip
from wakeline.plans import raw_files
from wakeline.sources.archives import list_members


def _read_archive_members(archive):
    """Return the path, content and status of each member, or None if the archive is corrupt."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
        contents = [
            (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None

    def classify_member(path, content):
        is_unsafe = re.search(r"^/|(^|/)\.\.(/|$)", path)
        is_folder = path.endswith("/")
        is_non_csv = not path.endswith(".csv")
        conditions = {
            "unsafe": is_unsafe,
            "folder": is_folder,
            "other": is_non_csv,
            "empty": not content,
        }
        return next(
            (status for status, applies in conditions.items() if applies), "csv"
        )

    return [
        (path, content, classify_member(path, content)) for path, content in contents
    ]


def _infer_type_and_total(column_name, values):
    def all_match(pattern):
        return values and all(
            re.fullmatch(pattern, value, re.ASCII) for value in values
        )

    if all_match("(?i)true|false"):
        return "boolean", sum(value.lower() == "true" for value in values)
    if all_match(r"[+-]?\d+") and all(
        -(2**63) <= int(value) < 2**63 for value in values
    ):
        return "bigint", sum(map(int, values))
    if all_match(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"):
        return "double", sum(map(float, values))
    if re.search("(?i)_(date|dt|timestamp)$", column_name) and all_match(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?"
    ):
        try:
            since_epoch = [
                datetime.fromisoformat(value) - datetime(1970, 1, 1) for value in values
            ]
            return "timestamp_ntz", sum(
                delta // timedelta(seconds=1) for delta in since_epoch
            )
        except ValueError:
            pass
    return "string", sum(map(len, values))


def test_zip_member_manifest(spark, data):
    columns = ("archive_id", "member_no", "member_path", "n_bytes", "sha256", "status")
    expected = []
    for archive in data.table("zip_archives"):
        members = _read_archive_members(archive)
        expected += [(archive["archive_id"], 0, None, None, None, "damaged")] * (
            members is None
        )
        for member_no, (path, content, status) in enumerate(members or [], 1):
            digest = hashlib.sha256(content).hexdigest()
            expected.append(
                (archive["archive_id"], member_no, path, len(content), digest, status)
            )
    manifest_df = raw_files.zip_member_manifest(spark, data.path)
    assert_rows_equal(
        manifest_df, [dict(zip(columns, row, strict=True)) for row in expected]
    )


@pytest.fixture
def downloads(tmp_path):
    folder = tmp_path / "down loads"
    (folder / "older").mkdir(parents=True)
    # The path traversal entry and the truncated download are synthetic test data.
    members = {
        "x/Visits.csv": "who,n\nAda,1\n",
        "../evil.csv": "a\n1",
        "more.csv": "a\n1",
    }
    (folder / "a+1.zip").write_bytes(build_zip(members))
    (folder / "_b.zip").write_bytes(
        build_zip(
            {"y/visits.csv": 'n,who,note\r\n2,Bo,"a\r\nb"\r\n3,"stray\r\n4,Cy\r\n'}
        )
    )
    (folder / "cut.zip").write_bytes(build_zip({"lost.csv": "a\n1"})[:20])
    (folder / "older" / "c.zip").write_bytes(build_zip({"old.csv": "a\n1"}))
    return folder


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_distributes_members_of_single_archive_across_tasks(spark, method):
    content = build_zip(
        {f"{number}.csv": f"a\n{number}" for number in range(200)}, method
    )
    members_df = list_members(
        spark.sql("SELECT 1 AS archive_id, :content AS zip_bytes", {"content": content})
    )
    assert {row.sha256 for row in members_df.collect()} == {
        hashlib.sha256(b"a\n%d" % n).hexdigest() for n in range(200)
    }
    assert len(members_df.inputFiles()) >= 8


def test_missing_archive_raises_storage_error(spark, tmp_path):
    missing_archive_df = spark.sql(
        "SELECT 1 AS archive_id, :path AS location",
        {"path": f"file:{tmp_path}/absent.zip"},
    )
    with pytest.raises(PySparkException, match="StorageError"):
        list_members(missing_archive_df)
