"""Compare each query that has a reference SQL statement with DuckDB's result for that statement."""

import pytest

from linksieve.queries import (
    cleaning,
    cleaning_sql,
    collection,
    collection_sql,
    enrichment,
    enrichment_sql,
    observations,
    observations_sql,
    scores,
    scores_sql,
)
from tests.helpers import assert_rows, run_query

CASES = {
    cleaning.harmonize_sources: cleaning_sql.HARMONIZE_SOURCES,
    cleaning.clean_sources: cleaning_sql.CLEAN_SOURCES,
    cleaning.clean_combined: cleaning_sql.CLEAN_COMBINED,
    cleaning.clean_combined_annotated: cleaning_sql.CLEAN_COMBINED_ANNOTATED,
    cleaning.conflict_report: cleaning_sql.CONFLICT_REPORT,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.shared_urls: cleaning_sql.SHARED_URLS,
    cleaning.source_label_agreement: cleaning_sql.SOURCE_LABEL_AGREEMENT,
    cleaning.merge_feed_increment: cleaning_sql.MERGE_FEED_INCREMENT,
    observations.response_features: observations_sql.RESPONSE_FEATURES,
    observations.header_features: observations_sql.HEADER_FEATURES,
    observations.dns_features: observations_sql.DNS_FEATURES,
    observations.whois_features: observations_sql.WHOIS_FEATURES,
    enrichment.upsert_domain_features: enrichment_sql.UPSERT_DOMAIN_FEATURES,
    collection.probe_history: collection_sql.PROBE_HISTORY,
    scores.soft_vote: scores_sql.SOFT_VOTE,
    scores.classification_metrics: scores_sql.CLASSIFICATION_METRICS,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.fold_metric_summary: scores_sql.FOLD_METRIC_SUMMARY,
    scores.top_features: scores_sql.TOP_FEATURES,
    scores.explain_rows: scores_sql.EXPLAIN_ROWS,
    scores.dependence_table: scores_sql.DEPENDENCE_TABLE,
    scores.export_predictions: scores_sql.EXPORT_PREDICTIONS,
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
@pytest.mark.also_on("odd", "empty")
def test_query_matches_reference_sql(spark, dataset, query):
    result_df = run_query(query, spark, dataset.folder)
    expected = dataset.sql(CASES[query])
    assert all(list(row) == result_df.columns for row in expected)
    assert_rows(result_df, expected)
