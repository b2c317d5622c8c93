"""Tests for the business directory's persisted tables, reruns and schema export."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from millrace.plans import businesses, categories, reviews
from millrace.plans.adjusted_ratings import adjusted_ratings
from millrace.sources.catalog import create_scratch_database, qualified_name
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    inject_task_failure,
    write_text_file,
    collect_rows,
)


def make_business_json(business_id, category_names=None, **fields) -> str:
    return json.dumps(
        {"business_id": business_id, "categories": category_names, **fields}
    )


@pytest.fixture
def dump(table):
    return lambda *lines: table([(line,) for line in lines], "json_line string")


def test_exported_schema_matches_input_and_is_never_overwritten(spark, at):
    write_text_file(
        at("in/1.json"),
        make_business_json("a", hours={"Mon": 9}),
        make_business_json("b", hours={"Tue": 9.5}),
    )
    businesses.export_schema(spark, at("in"), at("schema.json"))
    schema_json = Path(at("schema.json")).read_text()
    with pytest.raises(FileExistsError):
        businesses.export_schema(spark, at("in"), at("schema.json"))
    df = spark.read.json(at("in"), StructType.fromJson(json.loads(schema_json)))
    assert schema_json.startswith('{\n  "')
    assert collect_rows(df.select("business_id", "hours.*")) == [
        ("a", 9, None),
        ("b", None, 9.5),
    ]


def test_merge_dump_is_idempotent_and_order_independent(spark, dump, at):
    # The truncated line is synthetic test data.
    dumps = {
        1: dump(
            make_business_json("a", name="Old", city="X"),
            make_business_json("b", name="B"),
            '{"cut": ',
            make_business_json(None),
        ),
        2: dump(make_business_json("a", name="New")),
    }
    for dump_no in (2, 1, 2, 1):
        counts = businesses.merge_dump(dumps[dump_no], dump_no, at("table"), at("bad"))
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            businesses.merge_dump(
                inject_task_failure(dumps[1]), 3, at("table"), at("stopped")
            )
    assert counts == {"dump_no": 1, "lines_read": 4, "lines_rejected": 2}
    assert collect_rows(businesses.read_businesses(spark, at("table"))) == [
        ("a", "New", None, None, None, None, 1, 2),
        ("b", "B", None, None, None, None, 1, 1),
    ]
    assert collect_rows(spark.read.parquet(at("bad"))) == [
        ("no_business_id", make_business_json(None), 1),
        ("no_json_object", '{"cut": ', 1),
    ]


def test_merge_dump_reads_input_once(spark, dump, at):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = (
        dump(make_business_json("a"), make_business_json(None))
        .coalesce(1)
        .mapInArrow(count_rows, "json_line string")
    )
    businesses.merge_dump(lines_df, 1, at("table"), at("bad"))
    assert rows_read.value == 2


def test_category_ids_are_stable_across_dumps(spark, dump, at):
    for dump_no, category_names in [
        (1, "Food, Bars"),
        (2, "Art,Food"),
        (2, "Art,Food"),
        (1, "Bars"),
    ]:
        categories.extend_dimension(
            dump(make_business_json("a", category_names)), dump_no, at("table")
        )
    dimension_df = categories.read_extended_dimension(spark, at("table"))
    assert collect_rows(dimension_df) == [(1, "Bars", 1), (2, "Food", 1), (3, "Art", 2)]


def test_bridge_joins_to_dimension_with_and_without_trimming(spark, at):
    write_text_file(
        at("in/1.json"),
        make_business_json("a", "Bars, Food"),
        make_business_json("b", "Food"),
    )
    database = create_scratch_database(spark, "directory")
    for trim, expected_category in ((True, "Food"), (False, " Food")):
        bridge_df = categories.save_bridge(spark, at("in"), database, trim)
        joined_df = bridge_df.join(
            spark.table(qualified_name(database, "categories")), "category_id"
        )
        actual_rows = collect_rows(joined_df.select("business_id", "category"))
        assert_same_rows(
            actual_rows, [("a", "Bars"), ("a", expected_category), ("b", "Food")]
        )


def test_calendar_table_is_overwritten_with_requested_file_count(spark, at):
    write_text_file(
        at("in/1.json"),
        *(json.dumps({"review_id": str(review_id)}) for review_id in range(50))
    )
    database = create_scratch_database(spark, "directory")
    assert len(reviews.save_calendar_table(spark, at("in"), database).inputFiles()) == 5
    overwritten_df = reviews.save_calendar_table(spark, at("in"), database, files=2)
    assert (len(overwritten_df.inputFiles()), overwritten_df.count()) == (2, 50)


def test_adjusted_ratings_correct_for_user_bias(table):
    baseline_rows = [
        (user, str(n), stars) for n in range(20) for user, stars in (("h", 1), ("k", 5))
    ]
    rows = [*baseline_rows, *[("h", "by_harsh", 3), ("k", "by_kind", 3)] * 5]
    ratings_df = adjusted_ratings(
        table(rows, "user_id string, business_id string, stars double"), 3
    )
    adjusted_stars = dict(
        collect_rows(ratings_df.select("business_id", "adjusted_stars"))
    )
    assert adjusted_stars["by_kind"] < 2.5 < 3.5 < adjusted_stars["by_harsh"]
