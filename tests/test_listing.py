"""Tests for file listing, the persisted file catalog, and non-local filesystems."""

import uuid

import pytest
from spokelake.plans.ingest.product import product_run
from spokelake.sources import file_catalog, listing
from spokelake.sources.file_catalog import FileCatalog
from tests.support import to_sorted_tuples

FILE_SIZES = {f"wide/{n} é%/{m}/file": n * m for n in range(40) for m in range(2)}
FILE_SIZES |= {"deep/" * 70 + "file": 1, "top": 0}


def create_files(root, sizes):
    for path, size in sizes.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(bytes(size))
    return str(root)


@pytest.fixture
def view(spark, tmp_path):
    """Mount ``tmp_path`` under a ViewFS URI that only Hadoop clients can open."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/lake"


@pytest.mark.parametrize("by_application", [False, True])
def test_lists_all_files_in_wide_and_deep_trees(
    spark, tmp_path, view, monkeypatch, by_application
):
    root = create_files(tmp_path, FILE_SIZES | {"_hidden/file": 1, "wide/.file": 1})
    monkeypatch.setattr(listing, "ENTRIES_PER_BATCH", 30)
    files_df = listing.list_files(spark, view if by_application else root)
    assert sorted(to_sorted_tuples(files_df.select("path", "bytes"))) == sorted(
        FILE_SIZES.items()
    )


def test_pyarrow_listing_matches_os_listing(tmp_path):
    folder = f"file://{create_files(tmp_path / 'a b%', {'empty': 0, 'full': 3, 'folder/file': 1})}/"
    assert sorted(listing.remote_entries(folder)) == sorted(
        listing.mounted_entries(folder)
    )


def test_catalog_reports_each_change_once_and_excludes_its_own_files(spark, tmp_path):
    root = create_files(tmp_path, {"a/kept": 2, "a/grown": 0, "b/lost": 1})
    assert {row.change for row in FileCatalog(spark, root).refresh().collect()} == {
        "new"
    }
    create_files(tmp_path, {"a/grown": 5, "b/empty": 0})
    (tmp_path / "b/lost").unlink()
    catalog = FileCatalog(spark.newSession(), root)
    assert to_sorted_tuples(catalog.refresh()) == [
        ("a/grown", "resized", 0, 5),
        ("a/kept", "same", 2, 2),
        ("b/empty", "new", None, 0),
        ("b/lost", "gone", 1, None),
    ]
    assert [row.change for row in catalog.refresh().collect()] == ["same"] * 3
    assert to_sorted_tuples(catalog.files("a/").select("path")) == [
        ("a/grown",),
        ("a/kept",),
    ]


def test_folders_can_be_refreshed_independently_and_concurrently(
    spark, tmp_path, monkeypatch
):
    def list_with_concurrent_refresh(session, folder):
        monkeypatch.undo()
        assert to_sorted_tuples(catalog.refresh_folder("b/")) == [
            ("b/emptied", "resized", 3, 0)
        ]
        return listing.list_files(session, folder)

    root = create_files(
        tmp_path, {"a/grown": 0, "a/lost": 1, "ab/other": 1, "b/emptied": 3}
    )
    catalog = FileCatalog(spark, root)
    catalog.refresh()
    create_files(tmp_path, {"a/grown": 5, "ab/other": 9, "b/emptied": 0})
    (tmp_path / "a/lost").unlink()
    monkeypatch.setattr(file_catalog, "list_files", list_with_concurrent_refresh)
    changes = to_sorted_tuples(catalog.refresh_folder("a"))
    assert changes == [("a/grown", "resized", 0, 5), ("a/lost", "gone", 1, None)]
    sizes = dict(to_sorted_tuples(catalog.files().select("path", "bytes")))
    assert sizes == {"a/grown": 5, "ab/other": 1, "b/emptied": 0}
    for folder in ("", "a/../..", "_file_catalog"):
        with pytest.raises(ValueError):
            catalog.refresh_folder(folder)
