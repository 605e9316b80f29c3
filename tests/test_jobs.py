from datetime import date, timedelta
from pathlib import Path

import pytest

from siptally.jobs import intake, reports, study
from siptally.lexicon import BILINGUAL, FULL, PUBLISHED
from siptally.operators.cube import CUBE_SCHEMA
from siptally.sources.cubes import write_cube
from siptally.sources.tables import SCHEMAS, create_local_table
from tests.helpers import MORNING, assert_rows, make_log_line, collect_rows, write_log

MONTHS = ["2014-09", "2014-10", "2014-11"]


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    write_log(
        archive_dir, "2014-09-01", [make_log_line("tea tea"), make_log_line("beer")]
    )
    write_log(
        archive_dir,
        "2014-10-01",
        [make_log_line("coffee", offset=None), make_log_line("café", "es")],
    )
    write_log(archive_dir, "2014-10-02", [make_log_line("nada", "es", offset=-12600)])
    write_log(archive_dir, "2014-11-01", [make_log_line("coffee", "ja")])
    return str(archive_dir)


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_study_writes_language_and_hour_reports(spark, archive, lexicon, tmp_path):
    report_dir = study.run_study(
        spark, archive, MONTHS, lexicon, str(tmp_path / "out"), PUBLISHED
    )
    language_report, hour_report = (
        Path(report_dir, f).read_text().splitlines() for f in reports.ALL_REPORTS[:2]
    )
    assert language_report == [
        "lang,drink_type,count,num,percentage",
        "en,tea,2,4,0.5",
        "es,coffee,1,2,0.5",
        "en,coffee,1,4,0.25",
    ]
    assert hour_report == [
        "drink_type,true_hour,percentage",
        "tea,8,0.5",
        "coffee,8,0.25",
    ]


def test_run_study_adds_months_without_rebuilding_cubes(
    spark, archive, lexicon, tmp_path
):
    output = tmp_path / "out"
    filename = reports.LANGUAGE_REPORT
    first_dir = study.run_study(
        spark, archive, MONTHS[:1], lexicon, str(output), files=[filename]
    )
    september_mtimes = snapshot_mtimes(output / "cubes" / "2014-09")
    second_dir = study.run_study(
        spark, archive, MONTHS[:2], lexicon, str(output), files=[filename]
    )
    assert snapshot_mtimes(output / "cubes" / "2014-09") == september_mtimes
    assert "coffee" in Path(second_dir, filename).read_text()
    assert "coffee" not in Path(first_dir, filename).read_text()


def test_rerun_with_changed_inputs_raises_stale_cube_error(
    spark, archive, lexicon, tmp_path
):
    def run(study_lexicon=lexicon, profile=PUBLISHED):
        study.run_study(
            spark,
            archive,
            MONTHS[:1],
            study_lexicon,
            str(tmp_path / "out"),
            profile,
            files=[],
        )

    run()
    run(lexicon.derive(lambda df: df.repartition(3)))
    with pytest.raises(study.StaleCubeError, match="2014-09 was not .* same profile;"):
        run(profile=FULL)
    with pytest.raises(study.StaleCubeError, match="same lexicon;"):
        run(lexicon.derive(lambda df: df.replace("cola", "soda")))
    write_log(Path(archive), "2014-09-02", [make_log_line("late tea")])
    with pytest.raises(study.StaleCubeError, match="same files;"):
        run()


def test_cube_round_trip_preserves_large_counts(spark, tmp_path):
    cells = [("tea", "en", 0, "08", 10**10), (None, "en", 0, "08", 2**62)]
    cube_dir = write_cube(
        create_local_table(spark, cells, CUBE_SCHEMA), str(tmp_path), "2014-10"
    )
    assert_rows(study.read_cubes(spark, [cube_dir]), cells)
    assert_rows(
        study.read_months(spark, str(tmp_path), ["2014-10"]).drop("cube_month"), cells
    )


def test_run_study_requires_profile_that_counts_volume(
    spark, archive, lexicon, tmp_path
):
    with pytest.raises(ValueError, match="no volume"):
        study.run_study(
            spark, archive, MONTHS, lexicon, str(tmp_path / "out"), BILINGUAL
        )


def test_backfill_rebuilds_only_incomplete_months(spark, archive, lexicon, tmp_path):
    root = tmp_path / "cubes"
    reference_root = str(tmp_path / "unbroken")
    study.backfill(spark, archive, MONTHS[:1], lexicon, str(root))
    september_mtimes = snapshot_mtimes(root / "2014-09")
    # Simulate partial output from a writer that was killed before writing the success marker.
    (root / "2014-10").mkdir()
    (root / "2014-10" / "part.csv").write_text(
        "col,lang,utc_offset,hour,count\ntea,en,0,08,99\n"
    )
    with pytest.raises(FileNotFoundError, match="2014-10, 2014-11"):
        study.read_months(spark, str(root), MONTHS)

    assert study.backfill(spark, archive, MONTHS, lexicon, str(root)) == MONTHS[1:]
    assert study.backfill(spark, archive, MONTHS, lexicon, str(root)) == []
    assert snapshot_mtimes(root / "2014-09") == september_mtimes
    assert len(list(root.glob(".unfinished-*/part.csv"))) == 1
    study.backfill(spark, archive, MONTHS, lexicon, reference_root)
    expected = collect_rows(study.read_months(spark, reference_root, MONTHS))
    assert_rows(study.read_months(spark, str(root), MONTHS), expected)


def test_backfill_does_not_mark_missing_month_complete(
    spark, archive, lexicon, tmp_path
):
    root = str(tmp_path / "cubes")
    months = ["2014-11", "2014-12"]
    with pytest.raises(FileNotFoundError, match="2014-12"):
        study.backfill(spark, archive, months, lexicon, root)
    write_log(Path(archive), "2014-12-01", [make_log_line("tea")])
    assert study.backfill(spark, archive, months, lexicon, root) == ["2014-12"]


def test_ingestion_partitions_by_area_and_is_idempotent(spark, tmp_path):
    # Synthetic lines, two of which are deliberately invalid.
    lines = [
        make_log_line("tea"),
        "{cut",
        make_log_line("tea", created_at="noon"),
        "",
        '{"limit": {}}',
    ]
    lines.append(make_log_line("later", at=MORNING + timedelta(1), offset=None))
    rows = [(line_id, "f.gz", line) for line_id, line in enumerate(lines)]
    lines_df = create_local_table(spark, rows, SCHEMAS["status_lines"])
    for load_id, predicate in [
        ("a", "line_id < 5"),
        ("a", "line_id < 5"),
        ("b", "line_id = 5"),
    ]:
        intake.ingest_lines(lines_df.filter(predicate), str(tmp_path), load_id)

    assert (tmp_path / "load=a" / "area=posts" / "day=2014-10-01").is_dir()
    assert intake.read_ingested(spark, str(tmp_path)).count() == 6
    expected_posts = [
        (date(2014, 10, 1), 1, "tea", "en", MORNING, 0, 0),
        (date(2014, 10, 2), 1, "later", "en", MORNING + timedelta(1), None, 5),
    ]
    assert_rows(intake.read_ingested_posts(spark, str(tmp_path)), expected_posts)
    expected_quarantined = [
        ("a", 1, "f.gz", lines[1], "malformed"),
        ("a", 2, "f.gz", lines[2], "bad_time"),
    ]
    assert_rows(
        intake.read_quarantined_lines(spark, str(tmp_path)), expected_quarantined
    )


def test_invalid_cube_rows_are_quarantined_unchanged(spark, tmp_path):
    valid_row = (1, "2014-10", "", "en", "-3600", "08", "5")
    invalid_row = (1, "2014-10", "tea", "en", " 0", "", "007")
    counts_df = create_local_table(
        spark, [valid_row, invalid_row], SCHEMAS["monthly_counts"]
    )
    summary_df = intake.validate_cube_rows(counts_df, str(tmp_path))
    assert_rows(
        summary_df, [(1, "2014-10", "ok", 1, 5), (1, "2014-10", "bad_offset", 1, 7)]
    )
    cells_df = spark.read.parquet(str(tmp_path / "cells"))
    assert collect_rows(cells_df) == [(1, "2014-10", None, "en", -3600, "08", 5)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (*invalid_row, "bad_offset")
    ]


def test_invalid_dictionary_rows_are_rejected_with_a_reason(spark, tmp_path):
    rejected = [
        ("d", "", "snack", "chips", "no_lang"),
        ("d", "en", None, "chips", "no_category"),
        ("d", "en", "snack", "  ", "no_term"),
        ("d", "en", "snack", "ice cream", "several_words"),
    ]
    accepted = [("d", "en", "snack", " Chips "), ("d", "en", "snack", "chips")]
    terms_df = create_local_table(
        spark, accepted + [row[:4] for row in rejected], SCHEMAS["custom_terms"]
    )
    entries_df = intake.validate_dictionaries(terms_df, str(tmp_path / "rejects"))
    assert collect_rows(entries_df) == [("d", "en", "snack", "chips")]
    assert_rows(spark.read.parquet(str(tmp_path / "rejects")), rejected)
