import os

import pytest

from mentionflow.plans import review_jobs as rj
from tests.oracle import assert_same, duck

CASES = [
    (rj.review_table_job, rj.REVIEW_TABLE_SQL),
    (rj.filter_mentions_job, rj.FILTERED_REVIEW_ROWS_SQL),
    (rj.facet_values_job, rj.FACET_VALUES_SQL),
    (rj.probability_range_job, rj.PROBABILITY_RANGE_SQL),
    (rj.distinct_subjects_job, rj.DISTINCT_SUBJECTS_SQL),
    (rj.subject_counts_job, rj.SUBJECT_COUNTS_SQL),
    (rj.category_pivot_job, rj.CATEGORY_PIVOT_SQL),
    (rj.drill_targets_job, rj.DRILL_TARGETS_SQL),
    (rj.drill_down_job, rj.DRILL_DOWN_SQL),
    (rj.paginate_snippets_job, rj.PAGINATE_SNIPPETS_SQL),
    (rj.render_snippets_job, rj.RENDER_SNIPPETS_SQL),
    (rj.render_pages_job, rj.RENDER_PAGES_SQL),
    (rj.review_queue_job, rj.REVIEW_QUEUE_SQL),
    (rj.preview_slice_job, rj.PREVIEW_SLICE_SQL),
    (rj.instance_details_job, rj.INSTANCE_DETAILS_SQL),
    (rj.subject_profile_job, rj.SUBJECT_PROFILE_SQL),
    (rj.subject_summary_job, rj.SUBJECT_SUMMARY_SQL),
    (rj.structured_lookup_job, rj.STRUCTURED_LOOKUP_SQL),
    (rj.subject_side_by_side_job, rj.SUBJECT_SIDE_BY_SIDE_SQL),
    (rj.instance_review_status_job, rj.INSTANCE_REVIEW_STATUS_SQL),
    (rj.subject_review_status_job, rj.SUBJECT_REVIEW_STATUS_SQL),
    (rj.review_progress_job, rj.REVIEW_PROGRESS_SQL),
    (rj.review_coverage_job, rj.REVIEW_COVERAGE_SQL),
    (rj.subject_verdict_counts_job, rj.SUBJECT_VERDICT_COUNTS_SQL),
    (rj.subject_timeline_job, rj.SUBJECT_TIMELINE_SQL),
    (rj.subject_cohort_job, rj.SUBJECT_COHORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_job_matches_sql(spark, data_root, tables, job, sql):
    tables_dir = os.path.join(data_root, tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
