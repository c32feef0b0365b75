import shutil
from dataclasses import replace
from unittest import mock

import pytest

from eventweir.schema import CLEAN_EVENTS_SCHEMA
from eventweir.sources import dated_table, keyed_table
from eventweir.sources.batch_log import BatchLog
from eventweir.sources.dated_table import RowCountMismatchError, clean_table
from eventweir.sources.files import OwnedDirectory
from eventweir.sources.scratch import new_scratch_path, get_scratch_dir
from tests.builders import (
    DAY,
    column,
    list_data_files,
    date_at,
    make_event,
    make_df,
    stopped_at,
)


@pytest.fixture
def table(spark, tmp_path):
    events_table = clean_table(spark, str(tmp_path))
    rows = [
        make_event("a"),
        make_event("b"),
        make_event("c", DAY),
        make_event("d", 2 * DAY),
    ]
    assert events_table.overwrite(make_df(spark, CLEAN_EVENTS_SCHEMA, rows)) == 4
    return events_table


def test_replace_dates_can_empty_a_partition_and_preserves_others(table, tmp_path):
    untouched_files = {
        file
        for file in list_data_files(tmp_path)
        if str(date_at(2)) in file.parent.name
    }
    table.replace_dates(
        table.read().filter("event_id = 'a'"), [date_at(0), date_at(1), date_at(9)]
    )
    assert column(table.read()) == ["a", "d"]
    assert untouched_files and untouched_files <= list_data_files(tmp_path)
    assert not list((tmp_path / "_staging").iterdir())


def test_replacement_interrupted_mid_commit_is_recovered_exactly_once(
    spark, table, tmp_path
):
    with stopped_at(dated_table, "write_files"):
        table.replace_dates(table.read().filter("event_id = 'a'"), [date_at(0)])
    # Simulate a crash after Spark deletes the old partition but before it moves the new one in.
    shutil.rmtree(tmp_path / f"event_date={date_at(0)}")

    table.finish_replacements()
    assert column(table.read()) == ["a", "c", "d"]
    table.append(make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event("e")]))
    table.finish_replacements()
    assert column(table.read()) == ["a", "c", "d", "e"]


def test_invalid_replacements_are_rejected_without_changing_data_files(table, tmp_path):
    original_files = list_data_files(tmp_path)
    with pytest.raises(RowCountMismatchError):
        table.replace_dates(
            table.read().filter("event_id = 'a'"), [date_at(0)], {str(date_at(0)): 2}
        )
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace_dates(table.read(), [date_at(0)])
    table.finish_replacements()
    assert list_data_files(tmp_path) == original_files


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path / "log"), CLEAN_EVENTS_SCHEMA, partition_by=["event_date"]
    )
    assert column(log.read()) == []
    for batch_id, row in [
        (0, make_event("a")),
        (1, make_event("lost", DAY)),
        (1, make_event("b")),
    ]:
        log.write(make_df(spark, CLEAN_EVENTS_SCHEMA, [row]), batch_id)
    assert (column(log.read()), column(log.read(before=1))) == (["a", "b"], ["a"])


def test_keyed_table_keeps_latest_row_per_key_with_bounded_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_SNAPSHOT", 3)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), CLEAN_EVENTS_SCHEMA, ["event_id"], 0
    )
    expected = {}
    for version, key in enumerate(["a", None, None, "b", "a", "c", None, "b", "b"]):
        table.write_next(
            make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event(key, user_id=version)])
        )
        table, expected[key] = replace(table, versions=version + 1), version
        rows = table.read().select("event_id", "user_id").collect()
        assert len(rows) == len(expected) and dict(rows) == expected
    assert len(list(tmp_path.iterdir())) == 6


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
