"""Tests for the physical plan properties that let the jobs scale to very large datasets."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import assert_matches_sql
from tests.made_up import START, make_catalog, make_extract
from wardtally.definitions import get_sql_definition
from wardtally.jobs import get_all_jobs
from wardtally.operators.corrections import correct_encounters, get_latest_corrections
from wardtally.operators.frequency import count_labels
from wardtally.operators.groups import MAX_GROUP_ROWS_SETTING
from wardtally.plans.patients import census
from wardtally.sources.encounters import read_classified, read_eligible, read_encounters
from wardtally.sources.tables import read_table

JOBS = get_all_jobs()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_encounter_scan_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, small_dir
):
    plan = get_final_plan(count_labels(read_eligible(spark, small_dir), ["service"]))
    assert "EqualTo(clase_de_consulta,Urgencias)" in plan
    assert (
        "struct<clase_de_consulta:string,cod_diag_princl:string,diag_princ:string>"
        in plan
    )
    assert "partial_count" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "category_monthly_trend",
        "normalised_code_counts",
        "order_categories",
        "top_codes",
        "top_codes_by_age_sex",
        "weekly_excess_alerts",
    ],
)
def test_job_scans_once_without_python_udfs_cross_joins_or_single_partition(
    spark, small_dir, name
):
    plan = get_final_plan(JOBS[name](spark, small_dir))
    assert plan.count("outpatient_visits.parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_code_grouping_scans_encounters_once(spark, odd_dir, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    plans.append(get_final_plan(JOBS["learn_code_grouping"](spark, odd_dir)))
    assert "".join(plans).count("outpatient_visits.parquet") == 1


@pytest.mark.parametrize(
    "name", ["coding_audit_sample", "top_codes", "top_codes_by_age_sex"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(JOBS[name](spark, small_dir))
    )


def test_catalog_is_broadcast_only_below_threshold(spark, small_dir, configure):
    job = JOBS["service_matrix"]
    assert "BroadcastHashJoin" in get_final_plan(job(spark, small_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_final_plan(job(spark, small_dir))
    assert_matches_sql(job(spark, small_dir), small_dir, get_sql_definition(job))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each subsequent `DataFrameWriter.parquet` call."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def many_codes(spark, tmp_path, configure):
    """Generate lineitem and part tables whose codes are broadcast-sized only when compressed."""
    configure("spark.sql.autoBroadcastJoinThreshold", 300_000)
    spark.range(9000).selectExpr(
        "'N' AS l_returnflag",
        "lpad(id % 4000, 200, '0') AS l_partkey",
        "IF(id % 7 = 0, NULL, 'O') AS l_linestatus",
    ).write.save(str(tmp_path / "lineitem.parquet"))
    spark.range(10, 4010).selectExpr(
        "lpad(id, 200, '0') AS p_partkey",
        "string(nullif(id % 5, 0)) AS p_type",
        "string(id % 3) AS p_brand",
    ).write.save(str(tmp_path / "part.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("group_rows", [100_000, 100], ids=["light", "heavy"])
def test_tables_below_threshold_only_when_compressed_are_not_broadcast(
    spark, many_codes, written_plans, configure, group_rows
):
    configure(MAX_GROUP_ROWS_SETTING, group_rows)
    job = JOBS["custom_source_report"]
    report = job(spark, many_codes)
    plans = "\n".join([*written_plans, get_final_plan(report)])
    assert not re.findall("BroadcastHashJoin.*code#.*", plans)
    assert_matches_sql(report, many_codes, get_sql_definition(job))


@pytest.mark.usefixtures("heavy_groups")
def test_skewed_report_joins_code_counts_and_catalog_once_each(
    spark, many_codes, written_plans
):
    JOBS["custom_source_report"](spark, many_codes)
    assert len(re.findall("Join .*code#", "\n".join(written_plans))) == 2


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)


@pytest.mark.usefixtures("shuffled_joins")
def test_hot_code_triggers_skew_join_when_catalog_is_not_broadcast(spark, make_data):
    make_data(**make_catalog(*((f"C{n}", "Otras") for n in range(9))))
    for start in range(0, 8000, 2000):
        rows = [{"code": f"C{7 if n % 4 else n}"} for n in range(start, start + 2000)]
        data_dir = make_data(**make_extract("surgery", rows, start))
    assert "skew=true" in get_final_plan(read_classified(spark, data_dir, "source_row"))


@pytest.mark.usefixtures("shuffled_joins")
def test_hot_episode_triggers_skew_join_when_corrections_are_not_broadcast(
    spark, make_data
):
    void_correction = {
        "service": "surgery",
        "corrected_at": START,
        "change_kind": "void",
    }
    make_data(
        coding_corrections=[
            void_correction | {"correction_id": n, "episode_id": n} for n in range(9)
        ]
    )
    for start in range(0, 8000, 2000):
        rows = [{"episode_id": 7 if n % 4 else n} for n in range(start, start + 2000)]
        data_dir = make_data(**make_extract("surgery", rows, start))
    encounters = read_encounters(spark, data_dir, "source_row", "episode_id")
    latest_corrections = get_latest_corrections(
        read_table(spark, data_dir, "coding_corrections")
    )
    assert "skew=true" in get_final_plan(
        correct_encounters(encounters, latest_corrections)
    )


@pytest.mark.usefixtures("shuffled_joins")
def test_monthly_reports_are_written_without_extra_shuffle(spark, odd_dir, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, path, **options):
        plans.append(get_final_plan(writer._df))
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    job = JOBS["facility_monthly_reports"]
    assert_matches_sql(job(spark, odd_dir), odd_dir, get_sql_definition(job))
    (plan,) = plans
    assert "Exchange" not in plan.rpartition("Window")[0]


@pytest.mark.usefixtures("shuffled_joins")
def test_only_large_month_partitions_are_split_into_multiple_files(spark, make_data):
    small_months = [None, *(START + timedelta(days=31 * n) for n in range(1, 10))]
    rows = [
        {"facility_id": facility_id, "attended_at": attended_at, "code": f"C{code}"}
        for facility_id in [None, *range(39)]
        for attended_at in [START, *small_months]
        for code in range(200 if attended_at == START else 1)
    ]
    data_dir = make_data(
        **make_catalog(("C0", "Otras"), ("C0", None)),
        **make_extract("surgery", rows * 2),
    )
    job = JOBS["facility_monthly_reports"]
    reports = job(spark, data_dir)
    assert_matches_sql(reports, data_dir, get_sql_definition(job))
    files_per_month = Counter(
        re.search("month=([^/]+)", path)[1] for path in reports.inputFiles()
    )
    assert files_per_month.pop("2023-03-01") > 1
    assert list(files_per_month.values()) == [1] * len(small_months)


@pytest.mark.parametrize("threshold", [-1, "10m"])
def test_census_explodes_dates_after_last_shuffle(spark, odd_dir, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = get_final_plan(census.daily_bed_census(spark, odd_dir))
    assert "census_date" not in plan.partition("Exchange")[2]
    assert (
        len(re.findall(r"Exchange hashpartitioning\((patient|facility)_id", plan)) == 4
    )


@pytest.mark.usefixtures("shuffled_joins")
def test_census_does_not_aggregate_or_shuffle_by_category_name(spark, odd_dir):
    plan = get_final_plan(census.daily_bed_census(spark, odd_dir))
    assert not re.search("(HashAggregate|Exchange hash).*category#", plan)


def test_census_preaggregates_hot_patient_and_facility_keys(
    spark, make_data, monkeypatch
):
    max_group_sizes = {}
    original_gather_months = census._gather_months

    def spy_gather_months(spans, key, num_partitions):
        max_group_sizes[key] = max(
            count for _, count in spans.groupBy(key).count().collect()
        )
        return original_gather_months(spans, key, num_partitions)

    monkeypatch.setattr(census, "_gather_months", spy_gather_months)
    base_stay = {"facility_id": 1, "discharged_at": START + timedelta(days=3)}
    stays = [
        base_stay
        | {"patient_id": n if n % 2 else 0, "attended_at": START + timedelta(seconds=n)}
        for n in range(1, 2001)
    ]
    census_df = census.daily_bed_census(
        spark, make_data(**make_extract("inpatient", stays))
    )
    assert max_group_sizes == {"patient_id": 1, "facility_id": 1}
    assert [row.patients for row in census_df.collect()] == [1001, 1001]
