"""Each job equals its SQL statement of the same result, evaluated by DuckDB."""

import os

import pytest

from tests.oracle import assert_same
from vitrine import jobs
from vitrine.plans import customers, facts, mart, reports

CASES = [
    (jobs.transaction_fact, facts.TRANSACTION_FACT_SQL),
    (jobs.dedupe_transactions, facts.DEDUPE_TRANSACTIONS_SQL),
    (jobs.value_band, facts.VALUE_BAND_SQL),
    (jobs.enrich_contracts, facts.ENRICH_CONTRACTS_SQL),
    (jobs.interest_dimension, facts.INTEREST_DIMENSION_SQL),
    (jobs.signup_fact, facts.SIGNUP_FACT_SQL),
    (jobs.first_signup_date, facts.FIRST_SIGNUP_DATE_SQL),
    (jobs.wifi_session_fact, facts.WIFI_SESSION_FACT_SQL),
    (jobs.wifi_behavior_dimension, facts.WIFI_BEHAVIOR_DIMENSION_SQL),
    (jobs.fill_cpf, customers.FILL_CPF_SQL),
    (jobs.fill_attributes, customers.FILL_ATTRIBUTES_SQL),
    (jobs.candidate_user_id, customers.CANDIDATE_USER_ID_SQL),
    (jobs.assign_user_ids, customers.ASSIGN_USER_IDS_SQL),
    (jobs.attach_user_id, customers.ATTACH_USER_ID_SQL),
    (jobs.find_unregistered, customers.FIND_UNREGISTERED_SQL),
    (jobs.latest_customer_record, customers.LATEST_CUSTOMER_RECORD_SQL),
    (jobs.resolve_gender, customers.RESOLVE_GENDER_SQL),
    (jobs.repair_email_domains, customers.REPAIR_EMAIL_DOMAINS_SQL),
    (jobs.age_band, customers.AGE_BAND_SQL),
    (jobs.profile_history, customers.PROFILE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), base, sql)


REPORT_CASES = [
    (jobs.spend_by_value_band, reports.SPEND_BY_VALUE_BAND_SQL),
    (jobs.monthly_spend_by_chain, reports.MONTHLY_SPEND_BY_CHAIN_SQL),
    (jobs.store_daily_sales, reports.STORE_DAILY_SALES_SQL),
    (jobs.chain_affinity, reports.CHAIN_AFFINITY_SQL),
    (jobs.reconcile_purchases, reports.RECONCILE_PURCHASES_SQL),
    (jobs.top_customers_by_spend, reports.TOP_CUSTOMERS_BY_SPEND_SQL),
    (jobs.customer_rfm_scores, reports.CUSTOMER_RFM_SCORES_SQL),
    (jobs.campaign_performance, reports.CAMPAIGN_PERFORMANCE_SQL),
    (jobs.signup_to_first_purchase, reports.SIGNUP_TO_FIRST_PURCHASE_SQL),
    (jobs.signup_cohort_retention, reports.SIGNUP_COHORT_RETENTION_SQL),
    (jobs.wifi_visit_to_purchase, reports.WIFI_VISIT_TO_PURCHASE_SQL),
    (jobs.cross_channel_customers, reports.CROSS_CHANNEL_CUSTOMERS_SQL),
    (jobs.duplicate_identity_report, reports.DUPLICATE_IDENTITY_REPORT_SQL),
    (jobs.records_per_user, reports.RECORDS_PER_USER_SQL),
    (jobs.email_domain_summary, reports.EMAIL_DOMAIN_SUMMARY_SQL),
    (jobs.contract_key_conflicts, reports.CONTRACT_KEY_CONFLICTS_SQL),
    (jobs.wifi_visit_metrics, reports.WIFI_VISIT_METRICS_SQL),
    (jobs.wifi_occupancy_15min, reports.WIFI_OCCUPANCY_15MIN_SQL),
    (jobs.wifi_dwell_by_venue_hour, reports.WIFI_DWELL_BY_VENUE_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), base, sql)


PUBLISH_CASES = [
    (jobs.reload_mart_table, mart.RELOAD_MART_TABLE_SQL),
    (jobs.quarantine_unmatched_facts, mart.QUARANTINE_UNMATCHED_FACTS_SQL),
    (jobs.profile_staging_nulls, mart.PROFILE_STAGING_NULLS_SQL),
    (jobs.incremental_transaction_merge, mart.INCREMENTAL_TRANSACTION_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", PUBLISH_CASES, ids=[c[0].__name__ for c in PUBLISH_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publishing_job_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), base, sql)
