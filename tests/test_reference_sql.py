"""Queries over the raw tables against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from panelkit.plans import audits, earnings, features, links, profiles, ratios, restartable, stocks, validation
from panelkit.plans.fundamentals import FIRM_YEAR_PANEL_CTE
from tests.conftest import assert_same_rows, duck

CASES = {
    "link_table_prepare": (links.link_table_prepare, links.LINK_TABLE_PREPARE_SQL),
    "firm_identifier_sets": (links.firm_identifier_sets, links.FIRM_IDENTIFIER_SETS_SQL),
    "crosswalk_audit": (links.crosswalk_audit, links.CROSSWALK_AUDIT_SQL),
    "dependency_violations": (links.dependency_violations_query, links.DEPENDENCY_VIOLATIONS_SQL),
    "profile_categorical": (links.profile_categorical, links.PROFILE_CATEGORICAL_SQL),
    "duplicate_keys": (audits.duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    "non_finite_report": (audits.non_finite_report, audits.NON_FINITE_REPORT_SQL),
    "reconcile_counts": (audits.reconcile_counts, audits.RECONCILE_COUNTS_SQL),
    "span_distribution": (audits.span_distribution, audits.SPAN_DISTRIBUTION_SQL),
    "usable_observations": (audits.usable_observations, audits.USABLE_OBSERVATIONS_SQL),
    "filing_coverage": (audits.filing_coverage, audits.FILING_COVERAGE_SQL),
    "period_counts": (audits.period_counts, audits.PERIOD_COUNTS_SQL),
    "value_frequency": (audits.value_frequency, audits.VALUE_FREQUENCY_SQL),
    "missingness_by_group": (audits.missingness_by_group, audits.MISSINGNESS_BY_GROUP_SQL),
    "cardinality_histogram": (audits.cardinality_histogram, audits.CARDINALITY_HISTOGRAM_SQL),
    "status_combinations": (audits.status_combinations, audits.STATUS_COMBINATIONS_SQL),
    "stock_security_link": (stocks.stock_security_link, stocks.stock_security_link_sql(FIRM_YEAR_PANEL_CTE)),
    "security_summary": (stocks.security_summary, stocks.SECURITY_SUMMARY_SQL),
    "forward_fill": (stocks.forward_fill_returns, stocks.FORWARD_FILL_SQL),
    "fiscal_year_end_rows": (ratios.fiscal_year_end_rows, ratios.FISCAL_YEAR_END_ROWS_SQL),
    "ratios_clean": (ratios.ratios_clean, ratios.RATIOS_CLEAN_SQL),
    "repair_report": (ratios.repair_report, ratios.REPAIR_REPORT_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, root, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", list(CASES))
def test_odd_tables(spark, odd_root, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_root), duck(odd_root), sql)


EARNINGS = {
    "earnings_clean": (earnings.earnings_clean, earnings.EARNINGS_CLEAN_SQL),
    "match_keys": (earnings.match_keys, earnings.MATCH_KEYS_SQL),
    "match_report": (earnings.match_report_query, earnings.MATCH_REPORT_SQL),
    "resolve_entities": (earnings.resolve_entities, earnings.RESOLVE_ENTITIES_SQL),
    "drop_conflicted_entities": (earnings.drop_conflicted_entities, earnings.DROP_CONFLICTED_ENTITIES_SQL),
    "dedupe_by_majority": (earnings.dedupe_by_majority, earnings.DEDUPE_BY_MAJORITY_SQL),
    "join_next_period": (earnings.join_next_period, earnings.JOIN_NEXT_PERIOD_SQL),
    "entity_aliases": (earnings.entity_aliases, earnings.ENTITY_ALIASES_SQL),
    "missing_keys": (earnings.missing_keys_query, earnings.missing_keys_sql(FIRM_YEAR_PANEL_CTE)),
    "coalesce_latest": (earnings.coalesce_latest_query, earnings.COALESCE_LATEST_SQL),
}


@pytest.mark.parametrize("name", list(EARNINGS))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_earnings_match_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = EARNINGS[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


FEATURES = {
    "percent_change": (features.percent_change, features.PERCENT_CHANGE_SQL),
    "scale_by_assets": (features.scale_by_assets, features.SCALE_BY_ASSETS_SQL),
    "winsorize": (features.winsorize, features.WINSORIZE_SQL),
    "scale_magnitude": (features.scale_magnitude, features.SCALE_MAGNITUDE_SQL),
    "prune_sparse": (features.prune_sparse, features.PRUNE_SPARSE_SQL),
    "describe_columns": (features.describe_columns, features.DESCRIBE_COLUMNS_SQL),
    "profile_numeric": (profiles.profile_numeric, profiles.PROFILE_NUMERIC_SQL),
    "profile_dates": (profiles.profile_dates, profiles.PROFILE_DATES_SQL),
    "column_profile": (profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
}


@pytest.mark.parametrize("name", list(FEATURES))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_features_match_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = FEATURES[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


VALIDATION = {
    "rolling_folds": (validation.rolling_folds, validation.ROLLING_FOLDS_SQL),
    "classification_metrics": (validation.classification_metrics, validation.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (validation.roc_auc, validation.ROC_AUC_SQL),
    "best_threshold": (validation.best_threshold, validation.BEST_THRESHOLD_SQL),
    "fold_scores": (validation.fold_scores, validation.FOLD_SCORES_SQL),
}


@pytest.mark.parametrize("name", list(VALIDATION))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_validation_match_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = VALIDATION[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


STAGED = {
    "panel_stage_restart": (restartable.panel_stage_restart, restartable.PANEL_STAGE_RESTART_SQL),
    "filing_archive_ingest": (links.filing_archive_ingest, links.FILING_ARCHIVE_INGEST_SQL),
}


@pytest.mark.parametrize("name", list(STAGED))
@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_staged_match_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    query, sql = STAGED[name]
    assert_same_rows(query(spark, folder), duck(folder), sql)


def test_stage_rerun_reads_stored_stages(spark, root):
    from panelkit.sources.stages import is_stored
    first, fps = restartable.staged_panel(spark, root)
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert all(is_stored(spark, name, fp) for name, fp in fps.items())
    again, fps2 = restartable.staged_panel(spark, root)
    assert fps2 == fps
    assert sorted(map(tuple, again.collect()), key=repr) == rows
