"""End-to-end tests for the batch jobs, run through the CLI where a command is available."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from starsift.cli import build_parser
from starsift.jobs.merge import ReviewTable
from starsift.jobs.refresh import YearlyRatingTable
from starsift.schemas import REVIEW_FIELDS
from starsift.sources.csv_files import read_csv
from starsift.sources.data_folder import DataFolder
from starsift.sources.result_store import ResultStore
from tests.building import read_folder_lines, make_lines, reviews, write_dump
from tests.comparing import assert_same_rows, collect_rows

DUMP = [
    {
        "business_id": "-a_1",
        "stars": 5,
        "text": "good tea, the tea",
        "date": "2020-01-01 10:00:00",
    },
    {"business_id": "-a_1", "text": "tea", "date": "2021-06-01"},
    "",
    {"stars": 3, "date": "nope"},
    "{broken",
]


@pytest.fixture
def command(spark):
    def run(name: str, **options):
        flags = [
            str(arg)
            for option, value in options.items()
            for arg in (f"--{option.replace('_', '-')}", value)
        ]
        args = build_parser().parse_args([name, *flags])
        return args.job(spark, args)

    return run


@pytest.fixture
def dump(tmp_path) -> str:
    return write_dump(tmp_path / "dump.json", DUMP)


def test_dump_to_reports_end_to_end(spark, command, dump, out):
    for _ in range(2):
        assert command(
            "analyse", dump=dump, output=f"{out}/csv", store=f"{out}/store"
        ) == {"records": 4}
    assert read_folder_lines(f"{out}/csv/avg_ratings") == ["-a_1,5.0", "None,3.0"]
    assert read_folder_lines(f"{out}/csv/sentiment") == ["-a_1,0.2294", "None,0.0"]
    assert read_folder_lines(f"{out}/csv/keywords") == ["good,1", "tea,3"]
    assert read_folder_lines(f"{out}/csv/temporal_trends") == [
        "-a_1,2020,5.0",
        "-a_1,2021,",
        "None,,3.0",
    ]
    assert ResultStore(spark, f"{out}/store").read().count() == 9

    command("export", store=f"{out}/store", exports=f"{out}/exports")
    command("report", exports=f"{out}/exports", output=f"{out}/reports")
    assert {"0,3.0,3.1,1", "19,4.9,5.0,1"} < set(
        read_folder_lines(f"{out}/reports/rating_histogram")
    )
    assert "19,4.9,5.0,1" in read_folder_lines(f"{out}/reports/trend_histogram")
    assert read_folder_lines(f"{out}/reports/sentiment_split") == [
        "Negative,2,100.0",
        "band,frequency,pct",
    ]
    assert read_folder_lines(f"{out}/reports/keyword_ranking") == [
        "1,tea,3.0",
        "2,good,1.0",
        "position,keyword,frequency",
    ]


def test_validated_analysis(command, dump, out):
    expected_counts = {"records": 3, "invalid_records": 1, "businesses": 1}
    assert command("validate", dump=dump, output=f"{out}/csv") == expected_counts
    assert json.loads(Path(f"{out}/csv/summary.json").read_text()) == expected_counts
    assert read_folder_lines(f"{out}/csv/quarantine") == ["{broken"]
    assert set(read_folder_lines(f"{out}/csv/avg_ratings")) == {
        "business_id,avg_rating",
        "-a_1,2.5",
    }
    assert set(read_folder_lines(f"{out}/csv/temporal_trends")) == {
        "business_id,year,avg_rating",
        "-a_1,2020,5.0",
        "-a_1,2021,0.0",
    }


def test_ingest_overwrites_table_and_quarantine(spark, command, dump, out):
    for _ in range(2):
        counts = command(
            "ingest", dump=dump, table=f"{out}/table", quarantine=f"{out}/bad"
        )
    assert counts == {"valid": 3, "malformed": 1, "blank": 1}
    ingested_df = spark.read.parquet(f"{out}/table")
    assert (ingested_df.count(), dict(ingested_df.dtypes)) == (3, REVIEW_FIELDS)
    assert collect_rows(spark.read.parquet(f"{out}/bad")) == [(5, "{broken")]


def test_refresh_is_idempotent_per_load(spark, command, dump, out):
    rating_table = YearlyRatingTable(spark, f"{out}/table")
    old_review = {"business_id": "-a_1", "stars": 2.0, "date": "2020-03-03"}
    rating_table.add(
        reviews(spark, [old_review, old_review, {"business_id": ""}]), load="old"
    )
    added = [
        command("refresh", dump=dump, table=f"{out}/table", load="new")["added"]
        for _ in range(2)
    ]
    assert added == [True, False]
    assert_same_rows(
        rating_table.read(),
        [
            ("-a_1", 2020, 3, 1, 3.0),
            ("-a_1", 2021, 1, 1, None),
            (None, None, 2, 2, 3.0),
            ("", None, 1, 0, None),
        ],
    )


def test_merge_keeps_the_latest_version(spark, out):
    def make_review(review_id, day, text):
        return {"review_id": review_id, "date": day and f"2020-01-0{day}", "text": text}

    review_table = ReviewTable(spark, f"{out}/table")
    history = [
        make_review("tie", 2, "row"),
        make_review("old", 2, "a"),
        make_review("old", 2, "b"),
        make_review("old", None, "z"),
    ]
    review_table.load_history(
        reviews(
            spark, [*history, make_review("undated", None, "row"), {"text": "no id"}]
        ),
        f"{out}/rows",
    )
    dump = [
        make_review("tie", 2, "z"),
        make_review("tie", 2, "later line"),
        make_review("old", 1, "y"),
        make_review("old", None, "x"),
    ]
    dump += [
        make_review("undated", None, "line"),
        make_review("new", 1, "line"),
        make_review("", 1, "no id"),
        "{broken",
        " ",
    ]
    expected = [
        ("tie", "later line"),
        ("old", "b"),
        ("undated", "line"),
        ("new", "line"),
    ]

    changes_df = review_table.merge_dump(make_lines(spark, dump), f"{out}/lines")
    assert_same_rows(
        changes_df, [("tie", "replaced"), ("undated", "replaced"), ("new", "inserted")]
    )
    assert_same_rows(review_table.read().select("review_id", "text"), expected)
    assert collect_rows(spark.read.parquet(f"{out}/rows").select("text")) == [
        ("no id",)
    ]

    for next_dump in (dump, ["{also broken"]):
        review_table.merge_dump(make_lines(spark, next_dump), f"{out}/lines")
    assert_same_rows(review_table.read().select("review_id", "text"), expected)
    quarantined_df = spark.read.parquet(f"{out}/lines").select("line_no", "reason")
    assert_same_rows(
        quarantined_df, [(7, "no_review_id"), (8, "malformed"), (1, "malformed")]
    )


def test_update_removes_stale_results_even_after_a_crash(
    spark, command, tmp_path, out, monkeypatch
):
    def run_update(filename: str, *records: dict | str) -> None:
        command(
            "update",
            dump=write_dump(tmp_path / filename, records),
            table=f"{out}/table",
            store=f"{out}/store",
        )

    original_review = {
        "review_id": "r",
        "business_id": "gone",
        "stars": 1e300,
        "text": "bad soup",
        "date": "2020-01-01",
    }
    updated_review = {
        "review_id": "r",
        "stars": 0.1,
        "text": "good tea",
        "date": "2021-01-01",
    }
    run_update("a.json", original_review, {"review_id": "s", "text": "tea"}, "{broken")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ResultStore, "put")
        run_update("b.json", updated_review)
    run_update("a.json", original_review, {"review_id": "s", "text": "tea"}, "{broken")
    assert_same_rows(
        ResultStore(spark, f"{out}/store")
        .read()
        .select("analysis_type", "key", "value"),
        [
            ("avg_rating", "None", "0.1"),
            ("sentiment", "None", "0.2294"),
            ("temporal_trends", "None_2021", "0.1"),
            ("temporal_trends", "None_None", None),
            ("keywords", "tea", "2"),
            ("keywords", "good", "1"),
        ],
    )
    assert spark.read.parquet(f"{out}/table/quarantined_lines").count() == 1


def test_analyse_accepts_a_learned_lexicon(spark, command, data_dir, out):
    dump = DataFolder(spark, data_dir).restore_dump()
    word_list_options = {"modifiers": f"{data_dir}/modifier_words.parquet"}
    history_path = f"{data_dir}/reviews.parquet"
    baseline_lexicon_path = f"{data_dir}/lexicon.parquet"
    correlations = command(
        "learn",
        history=history_path,
        dump=dump,
        output=out,
        lexicon=baseline_lexicon_path,
        **word_list_options,
    )
    assert correlations["learned"] > 0.9 * correlations["given"] > 0
    valences = [row.valence for row in spark.read.parquet(f"{out}/lexicon").collect()]
    assert all(
        abs(valence) <= 4 and round(valence, 1) == valence for valence in valences
    )

    command(
        "analyse",
        dump=dump,
        output=f"{out}/csv",
        store=f"{out}/store",
        lexicon=f"{out}/lexicon",
        **word_list_options,
    )
    scored_df = read_csv(
        spark,
        f"{out}/business_sentiment",
        "id string, n long, mean double, band string",
        header=True,
    )
    analysed_df = read_csv(spark, f"{out}/csv/sentiment", "id string, mean double")
    assert_same_rows(analysed_df, collect_rows(scored_df.select("id", "mean")))


def test_analyse_and_validate_parse_each_line_once(
    spark, command, tmp_path, out, monkeypatch
):
    lines_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: lines_read.add(1) or value).asNondeterministic()
    source_df = make_lines(spark, [*DUMP, *["{broken"] * 25_000]).select(
        counting_udf("value").alias("value")
    )
    for module in ("starsift.sources.json_lines", "starsift.jobs.batch_analysis"):
        monkeypatch.setattr(f"{module}.read_lines", lambda *_: source_df)
    command("analyse", dump="", output=f"{out}/csv", store=f"{out}/store")
    assert (
        command("validate", dump="", output=f"{out}/csv")["invalid_records"] == 25_001
    )
    assert lines_read.value == 2 * 25_005


def test_merge_deduplicates_a_resampled_dump(command, tmp_path, out):
    source_path = write_dump(
        tmp_path / "source.json",
        [{"review_id": review_id, "text": "x" * 993} for review_id in "ab"],
    )
    resample_stats = command(
        "resample", dump=source_path, output=f"{out}/dumps", sizes_mb=1
    )
    assert resample_stats == {"1MB": {"records": 1024, "bytes": 2**20}}
    merge_counts = command(
        "merge",
        dump=f"{out}/dumps/sample=1MB",
        table=f"{out}/table",
        quarantine=f"{out}/bad",
    )
    assert merge_counts == {"inserted": 2}


def test_publish_then_stream(spark, command, dump, out):
    counts = command(
        "publish", dump=dump, records=f"{out}/the records", ledger=f"{out}/ledger"
    )
    assert counts == {"sent": 3, "blank": 1, "malformed": 1}
    command(
        "stream",
        records=f"{out}/the records",
        output=f"{out}/csv",
        store=f"{out}/store",
        checkpoint=f"{out}/at",
    )
    assert read_folder_lines(f"{out}/csv/realtime_ratings/batch_0") == [
        "-a_1,5.0",
        "None,3.0",
    ]
