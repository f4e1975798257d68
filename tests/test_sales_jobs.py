"""Sales jobs against their DuckDB statements, on the small and the odd data."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql
from tidecast.plans import sales

JOBS = [
    (sales.sales_upsert_merge, sales.SALES_UPSERT_MERGE_SQL),
    (sales.sales_ingest_split, sales.SALES_INGEST_SPLIT_SQL),
    (sales.sales_quality_quarantine, sales.SALES_QUALITY_QUARANTINE_SQL),
    (sales.sales_snapshot_as_of, sales.SALES_SNAPSHOT_AS_OF_SQL),
    (sales.append_sales_day, sales.APPEND_SALES_DAY_SQL),
    (sales.training_data_export, sales.TRAINING_DATA_EXPORT_SQL),
    (sales.holdout_split, sales.HOLDOUT_SPLIT_SQL),
    (sales.distinct_series, sales.DISTINCT_SERIES_SQL),
    (sales.series_slice, sales.SERIES_SLICE_SQL),
    (sales.sales_preview, sales.SALES_PREVIEW_SQL),
    (sales.series_gap_report, sales.SERIES_GAP_REPORT_SQL),
    (sales.yearly_totals, sales.YEARLY_TOTALS_SQL),
    (sales.monthly_totals, sales.MONTHLY_TOTALS_SQL),
    (sales.weekday_profile, sales.WEEKDAY_PROFILE_SQL),
    (sales.month_profile, sales.MONTH_PROFILE_SQL),
    (sales.late_arrival_audit, sales.LATE_ARRIVAL_AUDIT_SQL),
    (sales.feature_lookup, sales.FEATURE_LOOKUP_SQL),
    (sales.point_in_time_features, sales.POINT_IN_TIME_FEATURES_SQL),
    (sales.region_format_monthly_totals, sales.REGION_FORMAT_MONTHLY_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_dirs, folder, job, sql):
    check_against_sql(spark, data_dirs[folder], job, sql)


def test_jobs_can_read_a_kept_current_table(spark, data_dirs):
    from tidecast.plans import forecasting
    from tidecast.plans.common import CURRENT_TABLE_CONF
    from tidecast.session import output_path

    d = data_dirs["odd"]
    merged = sales.sales_upsert_merge(spark, d)
    assert merged.count() > 0
    direct = sorted(map(tuple, sales.yearly_totals(spark, d).collect()))
    direct_fc = forecasting.series_forecast_30d(spark, d).count()
    spark.conf.set(CURRENT_TABLE_CONF, output_path(spark, "sales_current", data_dir=d))
    try:
        assert sorted(map(tuple, sales.yearly_totals(spark, d).collect())) == direct
        assert forecasting.series_forecast_30d(spark, d).count() == direct_fc
    finally:
        spark.conf.unset(CURRENT_TABLE_CONF)


def test_training_export_is_registered_with_its_time_column(spark, data_dirs):
    out = sales.training_data_export(spark, data_dirs["sf0.001"])
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES training_export").collect()}
    assert props.get("time_column") == "timestamp"
    assert spark.table("training_export").count() == out.count()
