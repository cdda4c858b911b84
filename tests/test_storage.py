import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gaugeflow import execution
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DENIED_STATIONS_SCHEMA, DOUBLE, INT, TEXT, record
from gaugeflow.sources import filesystem, text_files
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.sources.releases import find_release, open_release, publish, publishing
from gaugeflow.sources.tables import InputError, read_validated_table
from tests.builders import snapshot_files, store, collect_sorted

VALUES = record(station=TEXT, month=INT, version=INT, value=DOUBLE)
PIECES_SCHEMA = record(file_path=TEXT, position=INT, text=TEXT)


def test_interrupted_publish_keeps_previous_release(spark, tmp_path):
    output_dir = str(tmp_path)
    assert find_release(spark, output_dir) is None
    publish(spark, output_dir, numbers=spark.range(2))
    with pytest.raises(KeyboardInterrupt), publishing(spark, output_dir) as release:
        release.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert open_release(spark, output_dir).read("numbers").count() == 2
    publish(spark, output_dir, numbers=spark.range(3))
    assert [
        open_release(spark, output_dir, number).read("numbers").count()
        for number in (None, 1, 2)
    ] == [3, 2, 3]


def test_open_release_defaults_to_latest(spark, tmp_path):
    for number in range(1, 11):
        with publishing(spark, str(tmp_path)) as release:
            release.notes["made"] = number
        assert open_release(spark, str(tmp_path)).notes == {"made": number}


def test_concurrent_writer_fails_without_overwriting_release(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)), publishing(
        spark, str(tmp_path)
    ) as first_release:
        first_release.notes["by"] = "first"
    assert open_release(spark, str(tmp_path)).notes == {"by": "first"}


def test_write_split_creates_every_table_even_if_empty(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as release:
        release.write_split(
            spark.range(3),
            negative=F.col("id") < 0,
            small=F.col("id") < 2,
            rest=F.lit(True),
        )
    assert [
        collect_sorted(release.read(name)) for name in ("negative", "small", "rest")
    ] == [[], [(0,), (1,)], [(2,)]]


@pytest.mark.parametrize("order", ["version", None])
def test_merge_keeps_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, order
):
    session = spark.newSession()
    session.conf.set("gaugeflow.maxTableBatches", "4")
    keyed_table, expected = (
        KeyedTable(
            session, str(tmp_path), VALUES, ["station", "month"], order, bucketed=True
        ),
        {},
    )
    assert collect_sorted(keyed_table.read()) == []
    for version in (3, 5, 1, 4, 2):
        rows = [
            ("A", 1, version, None if version == 5 else 1.0),
            (f"B{version}", 1, version, 2.0),
        ]
        keyed_table.merge(
            create_literal_df(session, rows, VALUES), batch=f"batch {version}"
        )
        expected |= {
            row[0]: row
            for row in rows
            if order is None or version >= expected.get(row[0], row)[2]
        }
        assert collect_sorted(keyed_table.read()) == sorted(expected.values())
    assert len(keyed_table.applied_batches()) == 5
    assert (
        len({path.rsplit("/", 2)[0] for path in keyed_table.read().inputFiles()}) == 2
    )


def test_single_station_batch_writes_and_reads_only_its_bucket(spark, tmp_path, capsys):
    keyed_table = KeyedTable(
        spark, str(tmp_path), VALUES, ["station", "month"], "version", bucketed=True
    )
    initial_rows = [
        (f"S{number:03}", month, 1, 1.0) for number in range(200) for month in (1, 2)
    ]
    keyed_table.merge(create_literal_df(spark, initial_rows, VALUES))
    files_before = set(tmp_path.rglob("*.parquet"))
    batch_df = create_literal_df(
        spark, [("S000", 1, 2, None), ("S000", 2, 0, 9.0)], VALUES
    )
    keyed_table.merge(batch_df)
    [new_file] = set(tmp_path.rglob("*.parquet")) - files_before

    pruned_df = keyed_table.read_only(batch_df.select("station"))
    pruned_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*merge_batch#\w+ IN .*key_bucket#\w+ = ",
        capsys.readouterr().out,
    )
    assert len({path.parent.name for path in files_before}) == 16
    assert collect_sorted(keyed_table.read()) == [
        ("S000", 1, 2, None),
        *initial_rows[1:],
    ]
    for path in files_before:
        if path.parent.name != new_file.parent.name:
            path.write_text("spoilt for the test")
    assert collect_sorted(pruned_df) == [("S000", 1, 2, None), initial_rows[1]]


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), VALUES, ["station", "month"])
    keyed_table.merge(
        create_literal_df(spark, [("A", 1, 1, 1.0)], VALUES), batch="good"
    )
    with pytest.raises(Exception, match="executor lost"):
        keyed_table.merge(
            keyed_table.read().withColumn(
                "value", F.raise_error("executor lost").cast("double")
            ),
            batch="bad",
        )
    assert (collect_sorted(keyed_table.read()), keyed_table.applied_batches()) == (
        [("A", 1, 1, 1.0)],
        {"good"},
    )


def test_uncommitted_rows_are_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    keyed_table = KeyedTable(spark, str(tmp_path), VALUES, ["station", "month"])
    keyed_table.merge(create_literal_df(spark, [("A", 1, 1, 1.0)], VALUES))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "create_small_file", raise_interrupt)
        keyed_table.merge(
            create_literal_df(spark, [("A", 1, 2, 2.0), ("B", 1, 2, 2.0)], VALUES)
        )
    keyed_table.merge(create_literal_df(spark, [("C", 1, 3, 3.0)], VALUES))
    assert collect_sorted(keyed_table.read()) == [("A", 1, 1, 1.0), ("C", 1, 3, 3.0)]


def test_text_file_chunks_are_written_in_position_order(spark, tmp_path):
    chunks_df = spark.range(25_000).selectExpr(
        "'a/long.txt' file_path", "-id position", "id || 'é' text"
    )
    assert text_files.write_text_files(chunks_df, str(tmp_path)) == 1
    assert (tmp_path / "a/long.txt").read_text("utf-8") == "".join(
        f"{n}é" for n in reversed(range(25_000))
    )


def test_existing_files_are_never_overwritten(spark, tmp_path):
    def write_chunks(*chunks: tuple) -> int:
        return text_files.write_text_files(
            create_literal_df(spark, chunks, PIECES_SCHEMA), str(tmp_path)
        )

    assert write_chunks(("one", 0, "text"), ("empty", 0, "")) == 2
    files_before = snapshot_files(tmp_path)
    assert write_chunks(("one", 0, "te"), ("one", 1, "xt")) == 0
    with pytest.raises(FileExistsError):
        write_chunks(("one", 0, "text and more"))
    assert snapshot_files(tmp_path) == files_before and set(files_before) == {
        "one",
        "empty",
    }


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain path"):
        text_files.write_text_files(
            create_literal_df(spark, [("../out", 0, "x")], PIECES_SCHEMA),
            str(tmp_path / "inner"),
        )
    assert snapshot_files(tmp_path) == {}


def test_read_validated_table_rejects_missing_path_and_schema_mismatch(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_validated_table(spark, str(tmp_path / "none"), DENIED_STATIONS_SCHEMA)
    with pytest.raises(InputError, match="station_id string"):
        read_validated_table(
            spark,
            store(tmp_path / "typed", record(station_id=INT, reason=TEXT), []),
            DENIED_STATIONS_SCHEMA,
        )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(cluster_session)


def test_scratch_path_is_under_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn",
        applicationId="app-7",
        getCheckpointDir=lambda: "hdfs://shared/work/1234",
    )
    cluster_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    assert execution.new_scratch_path(cluster_session, "step").startswith(
        "hdfs://shared/work/app-7/step-"
    )
