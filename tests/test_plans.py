"""Test the physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest

from ampatlas.operators import profiles, sessions, station_layout, territory
from ampatlas.operators.scope import filter_study_window
from ampatlas.operators.spatial import clipping, nearest
from ampatlas.operators.spatial.containment import locate_points
from ampatlas.operators.spatial.nearest_line import line_tree, find_nearest_line
from ampatlas.plans import demand, views
from ampatlas.plans.study import Study
from ampatlas.storage.buckets import BucketedTable
from tests.helpers import by_key, make_df, record


@pytest.fixture
def plan(capsys, staged):
    """Return a function that explains a DataFrame and checks its plan and all staged plans for unscalable operators."""

    def explain_and_validate(df) -> str:
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        for step_plan in [plan_text, *(table.plan for table in staged)]:
            assert not re.search(
                "CartesianProduct|NestedLoop|EvalPython|SinglePartition", step_plan
            )
        return plan_text

    return explain_and_validate


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return Study(spark, small_dir)


def shuffle_keys(plan_text: str) -> list[str]:
    return sorted(re.findall(r"hashpartitioning\((\w+)", plan_text))


def test_locating_assets_does_not_shuffle_registry(study, plan):
    assert shuffle_keys(plan(study.located_assets)) == ["cell_y"]


def test_sessions_are_pruned_filtered_and_reduced_before_their_only_shuffle(
    study, plan
):
    plan_text = plan(profiles.hourly_totals(filter_study_window(study.sessions())))
    assert shuffle_keys(plan_text) == ["start_date", "start_time"]
    assert "row_number(), 1, Partial" in plan_text
    assert re.search(
        r"PushedFilters: .*GreaterThan\(energia_total_periodo.*", plan_text
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(start_date_time", plan_text)
    assert not re.search("token_uid|energia_ponta|connector_uid", plan_text)


def test_spatial_joins_are_equi_joins(shuffling, small_dir, plan):
    study = Study(shuffling, small_dir)
    points_df = shuffling.range(500).selectExpr(
        "string(id) AS station_id", "id * 37 % 1000 * 90D AS x", "id * 400D AS y"
    )
    plan(locate_points(points_df, study.table("land_cover"), "cover_id", 20.0))
    plan(nearest.nearest_neighbours(points_df, "station_id", 13))
    plan(find_nearest_line(points_df, line_tree(study.roads, "road_id")))
    plan(
        clipping.length_by_polygon(
            study.roads, "road_id", study.table("land_cover"), "cover_id"
        )
    )
    plan(
        territory.find_representative_points(
            points_df.selectExpr("*", "length(station_id) AS key"), "key", "station_id"
        )
    )


def test_geometry_is_never_a_shuffle_key(shuffling, small_dir, plan, staged):
    study = Study(shuffling, small_dir)
    plan(study.land_cover.join(study.nearest_roads, "station_id"))
    assert not any(
        re.search(r"hashpartitioning\([^)]*geom", table.plan) for table in staged
    )


def test_study_writes_large_cleaned_months_without_rebalancing(
    spark, tmp_path, saved, monkeypatch
):
    monkeypatch.setattr("ampatlas.storage.store.MIN_MONTH_ROWS", 20)
    records_df = make_df(
        spark, "charge_sessions", [*map(record, range(30)), record(30, id_session=7)]
    )
    records_df.coalesce(1).write.parquet(str(tmp_path / "charge_sessions.parquet"))
    assert set(
        by_key(Study(spark, tmp_path, tmp_path / "study").cleaned_records, "record_id")
    ) == set(range(30))
    (month_plan,) = (
        plan_text
        for output_dir, plan_text in saved.items()
        if "source_month=" in output_dir
    )
    assert "REBALANCE" not in month_plan and re.search(
        "BroadcastHashJoin .*LeftAnti", month_plan
    )


def test_outcome_tagging_scans_and_shuffles_records_once(study, plan):
    plan_text = plan(
        sessions.tag_record_outcomes(study.table("charge_sessions"), study.supply)
    )
    assert (
        len(shuffle_keys(plan_text)) == plan_text.count("charge_sessions.parquet") == 1
    )


def test_district_report_scans_sessions_once_without_staging_them(
    spark, small_dir, study, plan, staged
):
    plan_text = plan(views.district_sql_report(spark.newSession(), small_dir))
    assert not any("charge_sessions" in table.plan for table in staged)
    assert plan_text.count("charge_sessions.parquet") == 1


@pytest.mark.parametrize(
    "job, share",
    [(demand.holiday_demand, 0.1), (demand.demand_report_without_metros, 0.9)],
)
def test_sessions_are_filtered_before_staging(
    spark, small_dir, study, staged, job, share
):
    job(spark, small_dir)
    (staged_row_count,) = (
        table.rows for table in staged if "start_time" in table.columns
    )
    assert 0 < staged_row_count < share * study.clean_sessions.count()


@pytest.mark.parametrize("hub_salts, shuffles", [(1, 0), (4, 1)])
def test_quantiles_shuffle_only_salted_stations(
    spark, tmp_path, plan, hub_salts, shuffles
):
    salt_expr = f"if(id % 3 = 0, id % {hub_salts}, 0) AS salt"
    input_df = spark.range(900).selectExpr(
        "string(id % 3) AS station_id", salt_expr, "id"
    )
    bucketed_df = BucketedTable(
        spark, tmp_path / "sessions", station_layout.BUCKET_KEY
    ).replace(input_df)
    medians_df = station_layout.compute_station_quantiles(
        bucketed_df, {"median": ("id", 0.5)}
    )
    assert len(re.findall(r"\) Exchange\n", plan(medians_df))) == shuffles
    assert sorted(medians_df.collect()) == [("0", 448.5), ("1", 449.5), ("2", 450.5)]


def test_salting_splits_skewed_station_with_one_salt_per_station_user(spark):
    station_expr = "if(id % 3 = 0, 'hub', string(id % 997)) AS station_id"
    user_expr = "string(nullif(id % 50, 0)) AS user_id"
    skewed_df = spark.range(30_000).selectExpr(
        "id AS record_id", station_expr, user_expr
    )
    salted_df = station_layout.salt_stations(skewed_df, skewed_df)
    assert (
        salted_df.groupBy(*station_layout.BUCKET_KEY)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 2500
    )
    user_salts_df = (
        salted_df.dropna().select("station_id", "user_id", "salt").distinct()
    )
    assert user_salts_df.count() == user_salts_df.drop("salt").distinct().count()
