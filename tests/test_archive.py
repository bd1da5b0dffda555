from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError, TallyhouseError
from tallyhouse.plans import archive as module
from tallyhouse.plans.archive import (
    ORIGIN_SCHEMA,
    DeliveryArchive,
    mark_duplicate_files,
)
from tallyhouse.sources.workspace import create_local_table, materialize
from tests.support import NOON, to_multiset, write_files

# Synthetic source files; one is intentionally malformed.
FILES = {
    "b.csv": "\ufeffage\r\n1\r\n" * 9,
    "old/a.txt": "\ufeffage\r\n1\r\n" * 9,
    "_empty.csv": "",
    ".broken.csv": 'age\n"1',
}


def create_deliveries_df(spark, file_names):
    rows = [
        (name, 1, NOON - timedelta(days=list(FILES).index(name))) for name in file_names
    ]
    return create_local_table(spark, rows, ORIGIN_SCHEMA)


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "PART_BYTES", 11)
    delivery_archive = DeliveryArchive(spark, str(tmp_path / "archive"))
    assert (
        delivery_archive.add(
            write_files(tmp_path / "source", FILES),
            create_deliveries_df(spark, ["b.csv"]),
        )
        == 1
    )
    return delivery_archive


def test_archive_deduplicates_content_and_restores_exact_bytes(
    spark, archive, tmp_path
):
    source_dir = str(tmp_path / "source")
    target_dir = tmp_path / "restored"
    assert [
        archive.add(source_dir, create_deliveries_df(spark, FILES)) for _ in range(2)
    ] == [3, 0]
    assert set(to_multiset(archive.parts.read(), "sha256", "part").values()) == {1}
    write_files(tmp_path / "source", dict.fromkeys(FILES, "changed"))
    with pytest.raises(ConstraintError, match="archived differently"):
        archive.add(source_dir, create_deliveries_df(spark, FILES))

    restored_df = mark_duplicate_files(archive.restore(str(target_dir)))
    restored_paths = [path for path in target_dir.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(target_dir)): path.read_bytes().decode()
        for path in restored_paths
    } == FILES
    assert to_multiset(restored_df.dropna(), "file_path", "copy_of") == {
        ("b.csv", "old/a.txt"): 1
    }
    with pytest.raises(TallyhouseError, match="new folder only"):
        archive.restore(str(target_dir))


def test_restore_fails_on_corrupted_archive(archive, tmp_path):
    parts_df = materialize(archive.parts.read())
    corruption_cases = {
        "missing": parts_df.limit(0),
        "altered": parts_df.withColumn("content", F.lit(b"x")),
    }
    for expected_error, corrupted_df in corruption_cases.items():
        archive.parts.replace(corrupted_df)
        with pytest.raises(ConstraintError, match=expected_error):
            archive.restore(str(tmp_path / expected_error))
