"""Each query against its reference SQL, run by DuckDB over the same tables."""

import importlib
import os

import pytest

from oracle import compare

# (module, job function, reference SQL constant)
CASES = [
    ("holders", "count_records_job", "COUNT_RECORDS_SQL"),
    ("holders", "count_holders_job", "COUNT_HOLDERS_SQL"),
    ("holders", "assignments_by_holder_job", "ASSIGNMENTS_BY_HOLDER_SQL"),
    ("holders", "snapshot_summary_job", "SNAPSHOT_SUMMARY_SQL"),
    ("holders", "top_holders_job", "TOP_HOLDERS_SQL"),
    ("holders", "leaderboard_history_job", "LEADERBOARD_HISTORY_SQL"),
    ("holders", "holder_rank_changes_job", "HOLDER_RANK_CHANGES_SQL"),
    ("holders", "holder_concentration_job", "HOLDER_CONCENTRATION_SQL"),
    ("holders", "holder_count_trend_job", "HOLDER_COUNT_TREND_SQL"),
    ("holders", "holder_share_trend_job", "HOLDER_SHARE_TREND_SQL"),
    ("holders", "new_and_departed_holders_job", "NEW_AND_DEPARTED_HOLDERS_SQL"),
    ("holders", "mobile_share_by_holder_job", "MOBILE_SHARE_BY_HOLDER_SQL"),
    ("holders", "suppressed_by_holder_job", "SUPPRESSED_BY_HOLDER_SQL"),
    ("holders", "holder_portfolio_job", "HOLDER_PORTFOLIO_SQL"),
    ("quality", "filter_current_transmit_job", "FILTER_CURRENT_TRANSMIT_SQL"),
    ("quality", "filter_non_mobile_job", "FILTER_NON_MOBILE_SQL"),
    ("quality", "project_licences_job", "PROJECT_LICENCES_SQL"),
    ("quality", "as_text_job", "AS_TEXT_SQL"),
    ("quality", "filter_mismatches_job", "FILTER_MISMATCHES_SQL"),
    ("quality", "location_kinds_job", "LOCATION_KINDS_SQL"),
    ("quality", "value_spellings_job", "VALUE_SPELLINGS_SQL"),
    ("quality", "null_profile_job", "NULL_PROFILE_SQL"),
    ("quality", "repeated_records_job", "REPEATED_RECORDS_SQL"),
    ("quality", "replayed_landings_job", "REPLAYED_LANDINGS_SQL"),
    ("quality", "landing_lag_job", "LANDING_LAG_SQL"),
    ("quality", "out_of_order_landings_job", "OUT_OF_ORDER_LANDINGS_SQL"),
    ("quality", "union_landings_job", "UNION_LANDINGS_SQL"),
    ("quality", "partial_run_rows_job", "PARTIAL_RUN_ROWS_SQL"),
    ("quality", "page_order_check_job", "PAGE_ORDER_CHECK_SQL"),
    ("quality", "page_drift_by_run_job", "PAGE_DRIFT_BY_RUN_SQL"),
    ("quality", "extra_field_inventory_job", "EXTRA_FIELD_INVENTORY_SQL"),
    ("quality", "record_extra_fields_job", "RECORD_EXTRA_FIELDS_SQL"),
    ("quality", "licence_type_mix_job", "LICENCE_TYPE_MIX_SQL"),
    ("quality", "grid_cell_density_job", "GRID_CELL_DENSITY_SQL"),
    ("fetches", "validate_pages_job", "VALIDATE_PAGES_SQL"),
    ("fetches", "quarantine_bad_replies_job", "QUARANTINE_BAD_REPLIES_SQL"),
    ("fetches", "flatten_items_job", "FLATTEN_ITEMS_SQL"),
    ("fetches", "page_plan_job", "PAGE_PLAN_SQL"),
    ("fetches", "page_completeness_job", "PAGE_COMPLETENESS_SQL"),
    ("fetches", "page_locators_job", "PAGE_LOCATORS_SQL"),
    ("fetches", "total_pages_conflicts_job", "TOTAL_PAGES_CONFLICTS_SQL"),
    ("fetches", "item_key_inventory_job", "ITEM_KEY_INVENTORY_SQL"),
    ("fetches", "fetch_error_stats_job", "FETCH_ERROR_STATS_SQL"),
    ("fetches", "late_replies_job", "LATE_REPLIES_SQL"),
    ("fetches", "run_health_job", "RUN_HEALTH_SQL"),
    ("changes", "licence_churn_job", "LICENCE_CHURN_SQL"),
    ("changes", "skipped_records_job", "SKIPPED_RECORDS_SQL"),
    ("changes", "holder_transfers_job", "HOLDER_TRANSFERS_SQL"),
    ("changes", "licence_presence_job", "LICENCE_PRESENCE_SQL"),
    ("changes", "run_record_diff_job", "RUN_RECORD_DIFF_SQL"),
    ("changes", "shared_licence_numbers_job", "SHARED_LICENCE_NUMBERS_SQL"),
    ("usage", "channel_usage_job", "CHANNEL_USAGE_SQL"),
    ("usage", "frequency_usage_job", "FREQUENCY_USAGE_SQL"),
    ("usage", "co_sited_frequency_groups_job", "CO_SITED_FREQUENCY_GROUPS_SQL"),
    ("usage", "feed_summary_job", "FEED_SUMMARY_SQL"),
    ("usage", "top_holders_by_district_job", "TOP_HOLDERS_BY_DISTRICT_SQL"),
    ("versions", "licence_versions_job", "LICENCE_VERSIONS_SQL"),
    ("versions", "current_licences_job", "CURRENT_LICENCES_SQL"),
    ("paging", "sorted_page_job", "SORTED_PAGE_SQL"),
    ("reports", "preview_leaderboard_job", "PREVIEW_LEADERBOARD_SQL"),
    ("reports", "preview_licences_job", "PREVIEW_LICENCES_SQL"),
    ("reports", "freshness_report_job", "FRESHNESS_REPORT_SQL"),
    ("reports", "published_by_hour_job", "PUBLISHED_BY_HOUR_SQL"),
    ("graph", "holder_name_variants_job", "HOLDER_NAME_VARIANTS_SQL"),
]

DATASETS = [d for d in os.environ.get("ORACLE_DATASETS", "sf0.01,odd,sf0.1").split(",") if d]


def _resolve(module, job, sql):
    mod = importlib.import_module(f"wavereg.operators.{module}")
    return getattr(mod, job), getattr(mod, sql)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, dataset, module, job, sql):
    data_dir = os.path.join(data_root, dataset)
    fn, text = _resolve(module, job, sql)
    problem = compare(fn(spark, data_dir), data_dir, text)
    assert problem is None, problem
