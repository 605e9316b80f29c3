import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from siptally.operators.cube import CUBE_SCHEMA, normalize_cube
from siptally.operators.posts import project_posts
from siptally.sources import archive, cubes
from siptally.sources.files import Storage
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import SCHEMAS, create_local_table, read_table
from tests.helpers import assert_rows, make_log_line, collect_rows, write_log


def test_selects_month_by_file_name(spark, tmp_path):
    write_log(tmp_path, "2014-09-30", [make_log_line("september")])
    write_log(tmp_path, "2014-10-01", [make_log_line("first"), "not json"])
    write_log(tmp_path, "2014-10-31[a]", [make_log_line("last")])
    october_df = archive.read_posts_month(spark, str(tmp_path), "2014-10")
    assert_rows(october_df.select("text"), [("first",), ("last",)])


def test_malformed_or_missing_month_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="YYYY-MM"):
        archive.read_posts_month(spark, str(tmp_path), "2014-1")
    for folder in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(FileNotFoundError, match="no files for 2014-10"):
            archive.read_posts_month(spark, str(folder), "2014-10")


def test_inferred_and_explicit_schemas_return_same_posts(spark, tmp_path):
    lines = [
        make_log_line("tea", offset=-3600, pinned=True),
        make_log_line("tea", offset="unknown"),
        "{",
    ]
    write_log(tmp_path, "2014-10-01", lines)
    inferred_df = archive.read_posts(spark, str(tmp_path), schema=None)
    explicit_df = archive.read_posts(spark, str(tmp_path))
    assert "pinned" in inferred_df.columns
    assert_rows(project_posts(inferred_df), collect_rows(project_posts(explicit_df)))


def test_exports_one_gzip_file_per_day(spark, tmp_path):
    folder = tmp_path / "logs"
    name = "statuses.log.2014-10-01.gz"
    rows = [(1, name, "a"), (2, name, ""), (3, name, "é")]
    lines_df = create_local_table(spark, rows, SCHEMAS["status_lines"])
    archive.write_archive(lines_df.repartition(3), str(folder))
    text = gzip.decompress((folder / name).read_bytes()).decode()
    assert sorted(text.splitlines()) == ["", "a", "é"]
    assert_rows(
        archive.read_log_lines(spark, str(folder)).drop("line_id"),
        [r[1:] for r in rows],
    )


def test_exports_large_day_as_one_multi_member_gzip_file(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    folder = tmp_path / "logs"
    name = "statuses.log.2014-10-01.gz"
    lines_df = spark.range(0, 4000, 1, 8).selectExpr(
        f"'{name}' file_name", "to_json(struct(id)) line"
    )
    archive.write_archive(lines_df, str(folder))
    compressed = (folder / name).read_bytes()
    assert compressed.count(compressed[:4]) > 1
    assert len(set(gzip.decompress(compressed).splitlines())) == 4000
    assert archive.read_posts_month(spark, str(folder), "2014-10").count() == 4000
    reloaded_df = archive.read_log_lines(spark, str(folder))
    assert collect_rows(reloaded_df.groupBy("file_name").count()) == [(name, 4000)]


def test_cube_csv_round_trip(spark, tmp_path):
    cells = [(None, "en", None, None, 2**32), (' a,"b"\n', "null", -12600, "08", 1)]
    folder = cubes.write_cube(
        create_local_table(spark, cells, CUBE_SCHEMA), str(tmp_path), "2014-10"
    )
    for part_file in Path(folder).glob("*.csv"):
        assert part_file.read_text().startswith("col,lang,utc_offset,hour,count\n")
    assert_rows(normalize_cube(cubes.read_cube_rows(spark, [folder])), cells)


def test_malformed_cube_rows_csv_round_trip(spark, tmp_path, awkward_dir):
    counts_df = read_table(spark, awkward_dir, "monthly_counts")
    folders = cubes.write_cube_rows(counts_df, str(tmp_path / "cubes"), by="cube_month")
    expected = collect_rows(counts_df.select(*cubes.CUBE_HEADER).replace("", None))
    assert_rows(cubes.read_cube_rows(spark, folders), expected)


def test_write_cube_raises_if_month_exists(spark, tmp_path):
    (tmp_path / "2014-10").mkdir()
    with pytest.raises(FileExistsError):
        cubes.write_cube(
            create_local_table(spark, [], CUBE_SCHEMA), str(tmp_path), "2014-10"
        )


def test_cube_folders_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "a": b"col,lang,utc_offset,hour,count\ntea,en,0,08,3\n",
        "b": b"count,hour,note,lang,utc_offset,col\r\n4,09,x,es,,\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "cube.csv").write_bytes(content)
    cube_df = cubes.read_cube_rows(spark, [str(tmp_path / name) for name in files])
    assert_rows(cube_df, [("tea", "en", "0", "08", "3"), (None, "es", None, "09", "4")])


def test_cube_text_output_format(spark, tmp_path):
    cells = [("tea", "en", -18000, "08", 3), ("softDrink", "es", 0, None, 1)]
    cubes.write_cube_text(
        create_local_table(spark, cells, CUBE_SCHEMA), str(tmp_path / "text")
    )
    expected = [("((tea,en,08,-18000),3)",), ("((softDrink,es,null,0),1)",)]
    assert_rows(spark.read.text(str(tmp_path / "text")), expected)


def test_failed_write_leaves_no_output(spark, tmp_path):
    target = str(tmp_path / "result")
    with pytest.raises(RuntimeError), Storage(spark, target).publishing(
        target
    ) as staging:
        spark.range(1).write.parquet(staging)
        raise RuntimeError("stopped")
    assert list(tmp_path.iterdir()) == []


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert make_scratch_path(session, "edges").startswith("hdfs:///shared/edges-")
    assert make_scratch_path(session, "edges") != make_scratch_path(session, "edges")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        make_scratch_path(make_fake_cluster_session({}), "edges")


def test_local_scratch_path_does_not_set_checkpoint_dir(spark):
    checkpoint_dir_calls = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dir_calls.append,
    )
    folder = make_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "edges")
    spark.range(3).write.parquet(folder)
    assert spark.read.parquet(folder).count() == 3
    assert folder.startswith("file:/") and checkpoint_dir_calls == []
