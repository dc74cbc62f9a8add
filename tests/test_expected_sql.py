import os

import pytest

from jobstar import jobs
from jobstar.operators import dimensions, quality
from jobstar.plans import analytics, export, loads, providers
from jobstar.sources import csv_records, jsonlines, pages
from tests.expected_sql import duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.skill_posting_counts, analytics.SKILL_POSTING_COUNTS_SQL),
    (jobs.company_posting_counts, analytics.COMPANY_POSTING_COUNTS_SQL),
    (jobs.daily_postings_by_provider, analytics.DAILY_POSTINGS_BY_PROVIDER_SQL),
    (jobs.salary_by_skill, analytics.SALARY_BY_SKILL_SQL),
    (jobs.skill_cooccurrence, analytics.SKILL_COOCCURRENCE_SQL),
    (jobs.top_skills_by_provider_month, analytics.TOP_SKILLS_BY_PROVIDER_MONTH_SQL),
    (jobs.cross_provider_duplicates, analytics.CROSS_PROVIDER_DUPLICATES_SQL),
    (jobs.expiring_postings, analytics.EXPIRING_POSTINGS_SQL),
    (jobs.postings_by_skill, analytics.POSTINGS_BY_SKILL_SQL),
    (jobs.postings_by_company, analytics.POSTINGS_BY_COMPANY_SQL),
    (jobs.published_on_day, export.PUBLISHED_ON_DAY_SQL),
    (jobs.vacancy_company_join, export.VACANCY_COMPANY_JOIN_SQL),
    (jobs.daily_search_documents, export.DAILY_SEARCH_DOCUMENTS_SQL),
    (jobs.row_count_gate, quality.ROW_COUNT_GATE_SQL),
    (jobs.constraint_audit, quality.CONSTRAINT_AUDIT_SQL),
    (jobs.json_paths_stage, jsonlines.JSON_PATHS_STAGE_SQL),
    (jobs.dated_path_scan, jsonlines.DATED_PATH_SCAN_SQL),
    (jobs.page_cutoff, pages.PAGE_CUTOFF_SQL),
    (jobs.jobtech_vacancies, providers.JOBTECH_VACANCIES_SQL),
    (jobs.content_hash_id, providers.CONTENT_HASH_ID_SQL),
    (jobs.composite_slug, providers.COMPOSITE_SLUG_SQL),
    (jobs.provider_filter, jobs.PROVIDER_FILTER_SQL),
    (jobs.orphan_company_keys, analytics.ORPHAN_COMPANY_KEYS_SQL),
    (jobs.ctime_timestamp_job, pages.CTIME_TIMESTAMP_SQL),
    (jobs.unicode_scrub, pages.UNICODE_SCRUB_SQL),
    (jobs.github_stage, pages.GITHUB_STAGE_SQL),
    (jobs.github_vacancies, providers.GITHUB_VACANCIES_SQL),
    (jobs.company_group_max, providers.COMPANY_GROUP_MAX_SQL),
    (jobs.landing_stage, pages.LANDING_STAGE_SQL),
    (jobs.landing_vacancies, providers.LANDING_VACANCIES_SQL),
    (jobs.relocation_postings_by_country, analytics.RELOCATION_POSTINGS_BY_COUNTRY_SQL),
    (jobs.tags_unnested, dimensions.TAGS_UNNESTED_SQL),
    (jobs.insert_if_absent, providers.INSERT_IF_ABSENT_SQL),
    (jobs.load_jobtech, loads.LOAD_JOBTECH_SQL),
    (jobs.yearly_backfill, loads.LOAD_JOBTECH_SQL),
    (jobs.load_github, loads.LOAD_GITHUB_SQL),
    (jobs.load_landing, loads.LOAD_LANDING_SQL),
    (jobs.representative_join_back, dimensions.REPRESENTATIVE_JOIN_BACK_SQL),
    (jobs.companies_representative, dimensions.COMPANIES_REPRESENTATIVE_SQL),
    (jobs.search_export, export.SEARCH_EXPORT_SQL),
    (jobs.csv_stage, csv_records.CSV_STAGE_SQL),
    (jobs.csv_reject_budget, csv_records.CSV_REJECT_BUDGET_SQL),
    (jobs.distinct_rows, csv_records.DISTINCT_ROWS_SQL),
    (jobs.provider_scoped_anti_join, csv_records.PROVIDER_SCOPED_ANTI_JOIN_SQL),
    (jobs.sequential_ids, csv_records.SEQUENTIAL_IDS_SQL),
    (jobs.json_auto_stage, jsonlines.JSON_AUTO_STAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    got = rows_of_spark(job(spark, tables))
    want = rows_of_sql(duck(tables), sql)
    assert len(got) == len(want)
    assert got == want
