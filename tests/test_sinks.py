"""Tests for table and file sinks, including which files are rewritten and output file counts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shopweave import storage
from shopweave.quality.layout import partition_sizes
from shopweave.session import run_concurrently, session_settings
from shopweave.sinks import catalog
from shopweave.sinks.compaction import TableCompactor
from shopweave.sinks.files import export_csv, read_csv_export
from shopweave.sinks.ledger import ChangeLog
from shopweave.sinks.upsert import KeyedTable
from shopweave.sources.text_files import read_lines, unpack_archive
from tests.comparison import list_data_files, collect_sorted_rows
from tests.records import create_df

SCHEMA = "key string, value int, part string"


@pytest.fixture
def keyed(spark, space):
    df = create_df(
        spark, SCHEMA, [("a", 1, "x"), (None, 2, "x"), ("c", 3, None), ("d", 4, "z")]
    )
    catalog.replace_table(df, space.table("keyed"), ["part"])
    return KeyedTable(
        spark, space.table("keyed"), ["key"], space.path("pending"), "part"
    )


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, keyed):
    unaffected_files = {path for path in keyed.read().inputFiles() if "part=z" in path}
    keyed.upsert(
        create_df(spark, SCHEMA, [(None, 5, "y"), ("c", 6, "y"), ("e", 7, "y")])
    )
    assert collect_sorted_rows(keyed.read()) == [
        (None, 5, "y"),
        ("a", 1, "x"),
        ("c", 6, "y"),
        ("d", 4, "z"),
        ("e", 7, "y"),
    ]
    assert unaffected_files < set(keyed.read().inputFiles())


def test_empty_upsert_rewrites_no_files(spark, keyed):
    files = sorted(keyed.read().inputFiles())
    keyed.upsert(create_df(spark, SCHEMA, []))
    assert sorted(keyed.read().inputFiles()) == files


def test_concurrent_writes_use_independent_overwrite_modes(spark, space):
    old_df = create_df(spark, SCHEMA, [("a", 1, "x")])
    new_df = create_df(spark, SCHEMA, [("b", 2, "y")])
    writes = []
    for i, overwrite in enumerate(
        [catalog.replace_partitions, catalog.replace_contents] * 3
    ):
        table = space.table(f"table_{i}")
        catalog.replace_table(old_df, table, ["part"])
        writes.append(partial(overwrite, new_df, table, ["part"]))
    assert [df.count() for df in run_concurrently(spark, *writes)] == [2, 1] * 3


def test_skewed_partition_is_split_without_splitting_other_shuffle_partitions(
    spark, space
):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 1000 < 20, concat('small', id % 1000), 'large') AS part"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table_df = catalog.replace_table(skewed_df, space.table("lopsided"), ["part"])
    task_expr = (
        f"pmod(hash(part), {spark.conf.get('spark.sql.shuffle.partitions')}) AS task"
    )
    sizes = (
        partition_sizes(table_df, ["part"])
        .selectExpr("*", task_expr)
        .orderBy("part")
        .collect()
    )
    large_partition, *small_partitions = sizes
    assert large_partition.file_count > 2
    assert {
        part.file_count
        for part in small_partitions
        if part.task != large_partition.task
    } == {1}
    assert {(part.row_count, part.row_share) for part in small_partitions} == {
        (200, 0.001)
    }
    bytes_on_disk = sum(
        Path(urlparse(path).path).stat().st_size for path in table_df.inputFiles()
    )
    assert sum(part.total_bytes for part in sizes) == bytes_on_disk


def test_unpack_archive_writes_one_part_file_per_source_file(spark, space):
    lines_df = spark.range(80, numPartitions=8).selectExpr(
        "concat(id % 5, '.txt') AS file_name", "string(id) AS line_text"
    )
    unpack_archive(lines_df, space.folder)
    assert len(list_data_files(spark, space.folder)) == 5
    assert collect_sorted_rows(read_lines(spark, space.folder)) == collect_sorted_rows(
        lines_df
    )


def test_failed_write_preserves_existing_table(spark, space):
    table = space.table("kept")
    old_rows = [("a", 1, "x")]
    catalog.replace_table(create_df(spark, SCHEMA, old_rows), table, ["part"])
    failing_df = spark.range(4).selectExpr(
        "IF(id = 3, raise_error('lost'), id) AS id", "'y' AS part"
    )
    with pytest.raises(Exception, match="lost"):
        catalog.replace_table(failing_df, table, ["part"], cluster=False)
    assert collect_sorted_rows(spark.table(table)) == old_rows
    assert catalog.replace_table(failing_df.limit(0), table, ["part"]).collect() == []
    assert catalog.list_tables(spark, space.database) == ["kept"]


@pytest.mark.parametrize("renames_before_the_stop", [0, 1, 2])
def test_replace_table_recovers_from_interrupted_swap(
    spark, space, monkeypatch, renames_before_the_stop
):
    table = space.table("kept")
    renames = []
    original_sql = spark.sql
    new_rows = [("b", 2, None), ("c", 3, "50% of a/b"), ("d", 4, " é ")]
    catalog.replace_table(create_df(spark, SCHEMA, [("a", 1, "x")]), table, ["part"])

    def run_sql_or_interrupt(statement):
        if len(renames) == renames_before_the_stop and statement.startswith(
            ("ALTER", "DROP")
        ):
            raise InterruptedError
        renames.extend([statement] if "RENAME" in statement else [])
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", run_sql_or_interrupt)
        catalog.replace_table(create_df(spark, SCHEMA, new_rows), table, ["part"])
    assert (
        collect_sorted_rows(
            catalog.replace_table(create_df(spark, SCHEMA, new_rows), table, ["part"])
        )
        == new_rows
    )
    assert catalog.list_tables(spark, space.database) == ["kept"]


@pytest.mark.parametrize("location", ["{}/plain", "file://{}/with space"])
def test_repeated_replace_table_retains_all_new_partitions(
    spark, space, tmp_path, location
):
    catalog.ensure_database(spark, space.name, location.format(tmp_path))
    for iteration in range(3):
        partition_values = [None, "plain", "50% of a/b", " é ", str(iteration)]
        rows = [(str(i), iteration, part) for i, part in enumerate(partition_values)]
        table_df = catalog.replace_table(
            create_df(spark, SCHEMA, rows), f"{space.name}.Kept", ["part"]
        )
        assert collect_sorted_rows(table_df) == rows


def test_orphan_files_are_preserved_and_do_not_block_writes(spark, space):
    table, rows = space.table("kept"), [("a", 1, "x")]
    storage.write_file(spark, space.path("warehouse/kept/left over"), b"x")
    storage.make_folder(spark, space.path("warehouse/kept__incoming/_temporary"))
    assert (
        collect_sorted_rows(
            catalog.replace_table(create_df(spark, SCHEMA, rows), table, ["part"])
        )
        == rows
    )
    assert (
        sum("left%20over" in path for path in list_data_files(spark, space.folder)) == 1
    )


def test_csv_export_distinguishes_empty_string_from_null(spark, space):
    df = create_df(
        spark, SCHEMA, [("", None, None), (None, 1, ""), ('""', 2, "a\nb"), (None,) * 3]
    )
    export_csv(df, space.folder)
    assert collect_sorted_rows(
        read_csv_export(spark, space.folder, df.schema, multiline=True)
    ) == collect_sorted_rows(df)


def test_change_log_stays_bounded_and_handles_replays(spark, space):
    change_log = ChangeLog(
        spark, space.folder, create_df(spark, SCHEMA, []).schema, ["key"], span=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        change_log.write(
            batch_id,
            create_df(
                spark, SCHEMA, [("all", batch_id, ""), (str(batch_id), batch_id, "")]
            ),
        )
    assert dict(collect_sorted_rows(change_log.current(), "key", "value")) == {
        "all": 6
    } | {str(batch_id): batch_id for batch_id in range(7)}
    assert collect_sorted_rows(change_log.recent().select("batch_id").distinct()) == [
        (5,),
        (6,),
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    spark, space, monkeypatch
):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS value",
        "CASE WHEN id < 9 THEN 'tidy' WHEN id % 99 > 0 THEN 'big' END part",
    )
    table = space.table("appended")
    files_before = catalog.replace_table(
        df, table, ["part"], cluster=False
    ).inputFiles()
    compactor = TableCompactor(
        spark, table, space.path("pending"), target_bytes=200_000
    )

    def truncate_partition_and_interrupt(*_):
        catalog.truncate_partition(spark, table, {"part": "big"})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "replace_partitions", truncate_partition_and_interrupt)
        compactor.run()
    compacted_df = compactor.run()
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(df)
    assert collect_sorted_rows(compactor.file_sizes(), "part", "files") == [
        (None, 1),
        ("big", 3),
        ("tidy", 1),
    ]
    files_after = sorted(compacted_df.inputFiles())
    assert [path for path in files_after if path in files_before] == [
        path for path in files_before if "tidy" in path
    ]
    assert list_data_files(spark, space.path("warehouse")) == files_after
    assert sorted(compactor.run().inputFiles()) == files_after
    assert spark.read.parquet(space.path("pending/rows")).isEmpty()
