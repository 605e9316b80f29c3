from datetime import date
from pathlib import Path

import pytest

from siptally.cli import main
from siptally.jobs import intake, upkeep
from siptally.plans.catalog import QUERIES
from siptally.streaming.counts import LanguageReport, MentionCube
from siptally.streaming.posts import DeletedMentions, MentionFeed
from tests.helpers import (
    MORNING,
    assert_rows,
    make_log_line,
    make_post,
    make_posts_df,
    collect_rows,
    write_log,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test data folder and returns stdout lines."""
    write_log(
        tmp_path / "logs",
        "2014-10-01",
        [make_log_line("tea beer"), make_log_line("hot"), "{cut"],
    )
    make_posts_df(spark, [make_post(1, "tea"), make_post(2, "hot")]).write.parquet(
        f"{tmp_path}/posts"
    )
    notices_df = spark.sql(
        f"SELECT 1L AS post_id, TIMESTAMP_NTZ '{MORNING}' AS deleted_at"
    )
    notices_df.write.parquet(f"{tmp_path}/notices")

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list")] == list(QUERIES)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


def test_query_saves_result_as_parquet(run, spark, tmp_path, sample_dir):
    run(f"query category_totals --data {sample_dir} --save @/out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["drink_type", "count"]


def test_study_uses_custom_lexicon(run, tmp_path):
    (tmp_path / "terms.csv").write_text("term,lang,drink_type\nhot,en,warmth\n")
    report_path, *_ = run(
        "study --archive @/logs --months 2014-10 --output @/out --lexicon @/terms.csv"
    )
    assert (tmp_path / report_path).read_text().splitlines()[1:] == [
        "en,warmth,1,2,0.5"
    ]


def test_study_writes_totals_rates_and_language_names(run):
    paths = run(
        "study --archive @/logs --months 2014-10 --output @/out --language-names"
    )
    files = {Path(path).name: Path(path).read_text().splitlines() for path in paths}
    assert files["totals.csv"] == ["mentions,volume,percentage", f"2,3,{2 / 3}"]
    assert files["category_totals.csv"] == ["drink_type,count", "alcohol,1", "tea,1"]
    assert files["language_rates.csv"] == [
        "lang,lang_num,num,percentage",
        f"en,2,3,{2 / 3}",
    ]
    assert files["language_share.csv"] == [
        "lang,drink_type,count,num,percentage",
        f"English,tea,1,3,{1 / 3}",
        f"English,alcohol,1,3,{1 / 3}",
    ]


def test_builds_batch_and_streaming_reports_from_cubes(run, spark, tmp_path):
    run("cube --archive @/logs --month 2014-10 --output @/cubes --profile published")
    write_log(
        tmp_path / "logs", "2014-11-01", [make_log_line("nada", "es", offset=None)]
    )
    backfill_command = (
        "backfill --archive @/logs --months 2014-10 2014-11 --output @/cubes"
    )
    with pytest.raises(SystemExit, match="1"):
        run(backfill_command)
    assert run(f"{backfill_command} --profile published") == ["built: 2014-11"]
    run("reports --cubes @/cubes/2014-10 @/cubes/2014-11 --output @/reports")
    assert (tmp_path / "reports" / "hour_share.csv").read_text().splitlines()[1:] == [
        "tea,8,0.5"
    ]
    assert (
        (tmp_path / "reports" / "totals.csv")
        .read_text()
        .splitlines()[1]
        .startswith("1,3,0.33")
    )
    run("stream-report --inbox @/cubes --output @/live")
    assert collect_rows(LanguageReport(spark, f"{tmp_path}/live").result()) == [
        ("en", "tea", 1, 2, 0.5)
    ]


def test_existing_output_exits_with_error_message(run, tmp_path, capsys):
    (tmp_path / "2014-10").mkdir()
    with pytest.raises(SystemExit, match="1"):
        run("cube --archive @/logs --month 2014-10 --output @")
    assert capsys.readouterr().err.endswith("2014-10 already exists\n")


@pytest.mark.parametrize("option", ["", "--infer-schema"])
def test_matched_counts(run, spark, tmp_path, option):
    run(f"matched-counts --logs @/logs --output @/out {option}")
    lines = sorted(row.value for row in spark.read.text(f"{tmp_path}/out").collect())
    assert lines == ["((alcohol,en,08,0),1)", "((tea,en,08,0),1)"]


def test_audit_and_fields_commands(run, spark, tmp_path):
    write_log(
        tmp_path / "logs",
        "2014-10-03",
        [make_log_line("hot")] * 50 + [make_log_line("a" * 999)],
    )
    run(
        "audit --archive @/logs --first-day 2014-10-01 --last-day 2014-10-03 --save @/audit"
    )
    expected = [
        (date(2014, 10, 1), False, 3, 1, 0, 0),
        (date(2014, 10, 2), True, 0, 0, 0, 0),
        (date(2014, 10, 3), False, 51, 0, 50, 51),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/audit"), expected)
    assert any("user.utc_offset" in line for line in run("fields --logs @/logs"))


def test_ingest_quarantines_malformed_lines(run, spark, tmp_path):
    run("ingest --logs @/logs --load first --output @/out")
    quarantined_df = intake.read_quarantined_lines(spark, f"{tmp_path}/out").drop(
        "line_id"
    )
    assert collect_rows(quarantined_df) == [
        ("first", "statuses.log.2014-10-01.gz", "{cut", "malformed")
    ]


def test_table_maintenance_commands(run, spark, tmp_path):
    run("merge-load --posts @/posts --load first --table @/counts")
    counts_df = upkeep.daily_count_table(spark, f"{tmp_path}/counts").read()
    assert (date(2014, 10, 1), "en", "tea", 1) in collect_rows(counts_df)
    run("store-posts --posts @/posts --table @/stored")
    assert len(run("delete-posts --notices @/notices --table @/stored")) == 1
    remaining_df = upkeep.post_table(spark, f"{tmp_path}/stored").read()
    assert collect_rows(remaining_df.select("text")) == [("hot",)]


def test_streaming_commands(run, spark, tmp_path, lexicon):
    run("stream-cube --archive @/logs --output @/cube")
    assert MentionCube(spark, f"{tmp_path}/cube", lexicon).result().count() == 3
    run("stream-posts mention-feed --posts @/posts --output @/feed")
    assert MentionFeed(spark, f"{tmp_path}/feed", lexicon).result().count() == 1
    run("stream-deletions --posts @/posts --notices @/notices --output @/gone")
    assert DeletedMentions(spark, f"{tmp_path}/gone", lexicon).result().count() == 1
