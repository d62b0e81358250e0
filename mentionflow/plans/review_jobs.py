"""Review jobs over a folder of tables (review_mentions, notes, subjects, annotations, ...).

The review screen's current choices are parameters; ``REVIEW_FILTERS`` and ``DRILL_CELL`` are
the example choices the registered jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import model as md
from mentionflow.operators import review as rv
from mentionflow.plans.model_jobs import LABELS_CTE
from mentionflow.sources.tables import read_table

REVIEW_FILTERS = rv.ReviewFilters(
    terms=("veloran", "tashiki"),
    categories=("Archipelago", "Atoll"),
    predictions=("Patient", "Direct ancestor"),
    probability_range=(0.5, 0.9),
)
DRILL_CELL = (1000000000017, "Atoll", "Patient")
PREVIEW_OFFSET, PREVIEW_LIMIT = 20, 10


def rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_rows(
        read_table(spark, tables_dir, "review_mentions"), read_table(spark, tables_dir, "notes")
    )


def filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.filter_mentions(rows(spark, tables_dir), REVIEW_FILTERS)


def review_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored mentions as review rows, one per mention, with the subject resolved."""
    return rv.review_table(rows(spark, tables_dir))


def filter_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows passing the multi-select filters and the probability range."""
    return rv.review_table(filtered(spark, tables_dir))


def facet_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices of each filter under the other active filters."""
    return rv.facet_values(rows(spark, tables_dir), REVIEW_FILTERS)


def probability_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest probability under the term, category and prediction filters."""
    return rv.probability_range(rows(spark, tables_dir), REVIEW_FILTERS)


def distinct_subjects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects present in the filtered rows, with their row counts."""
    return rv.distinct_subjects(filtered(spark, tables_dir))


def subject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention count per subject, category and predicted class."""
    return rv.subject_counts(rows(spark, tables_dir))


def pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.category_pivot(rv.subject_counts(rows(spark, tables_dir)))


def category_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and class, one count column per category."""
    return pivot(spark, tables_dir)


def drill_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-zero pivot cell as a link target."""
    return rv.drill_targets(pivot(spark, tables_dir))


def drill_down_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snippets behind one summary cell, with their count."""
    return rv.drill_down(rows(spark, tables_dir), *DRILL_CELL)


def paginate_snippets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of ten snippets within every summary cell."""
    return rv.paginate_snippets(rows(spark, tables_dir))


def render_snippets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escaped HTML of each snippet with the term highlighted."""
    return rv.render_snippets(rows(spark, tables_dir))


def render_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One HTML block per page of a summary cell."""
    r = rows(spark, tables_dir)
    return rv.render_pages(rv.paginate_snippets(r), rv.render_snippets(r))


def review_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, previous and next mention of the filtered list."""
    return rv.review_queue(filtered(spark, tables_dir))


def preview_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One window (offset 20, limit 10) of the filtered list."""
    return rv.preview_slice(filtered(spark, tables_dir), PREVIEW_OFFSET, PREVIEW_LIMIT)


def instance_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of the mentions named by the stored annotations."""
    ids = read_table(spark, tables_dir, "instance_annotations")
    return rv.instance_details(rows(spark, tables_dir), ids)


def subject_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the subjects in the filtered rows."""
    chosen = rv.distinct_subjects(filtered(spark, tables_dir))
    return rv.subject_profile(read_table(spark, tables_dir, "subjects"), chosen)


def subject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot rows of the subjects chosen by the filters."""
    chosen = rv.distinct_subjects(filtered(spark, tables_dir))
    return rv.subject_summary(pivot(spark, tables_dir), chosen)


def structured_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured flags of the subjects chosen by the filters."""
    chosen = rv.distinct_subjects(filtered(spark, tables_dir))
    return rv.structured_lookup(read_table(spark, tables_dir, "structured_summary"), chosen)


def subject_side_by_side_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-derived counts next to structured flags, per subject."""
    return rv.subject_side_by_side(
        rows(spark, tables_dir), read_table(spark, tables_dir, "structured_summary")
    )


def instance_review_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed or Unreviewed per review row."""
    return rv.instance_review_status(
        rows(spark, tables_dir), read_table(spark, tables_dir, "instance_annotations")
    )


def subject_review_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed or Unreviewed per subject, with its verdict count."""
    return rv.subject_review_status(
        rows(spark, tables_dir), read_table(spark, tables_dir, "subject_annotations")
    )


def review_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored verdicts and affirmations per annotator."""
    return rv.review_progress(read_table(spark, tables_dir, "instance_annotations"))


def review_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and reviewed mentions per category and class."""
    return rv.review_coverage(
        rows(spark, tables_dir), read_table(spark, tables_dir, "instance_annotations")
    )


def subject_verdict_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject-level verdict counts per subject."""
    return rv.subject_verdict_counts(read_table(spark, tables_dir, "subject_annotations"))


def subject_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and year, mentions by category and class: when evidence appears and whether it persists."""
    return rv.subject_timeline(rows(spark, tables_dir), read_table(spark, tables_dir, "notes"))


def subject_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with evidence about themselves, with reviewers' verdicts and structured flags."""
    reviewed = read_table(spark, tables_dir, "instance_annotations").select(
        "instance_id", md.class_name(md.reviewer_label("annotated_prediction")).alias("reviewed_class")
    )
    return rv.subject_cohort(
        rows(spark, tables_dir), reviewed.where("reviewed_class is not null"),
        read_table(spark, tables_dir, "subject_annotations"), read_table(spark, tables_dir, "structured_summary"),
    )


# Reference SQL (DuckDB) stating what the review jobs return, over the tables as views.
REVIEW_ROWS_CTE = """
WITH rm AS (
    SELECT * EXCLUDE (_r) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY doc_id) AS _r
        FROM review_mentions) WHERE _r = 1
), ns AS (
    SELECT doc_id, min(subject_id) AS note_subject_id FROM notes
    WHERE subject_id IS NOT NULL GROUP BY doc_id
), rows AS (
    SELECT rm.instance_id, coalesce(rm.subject_id, ns.note_subject_id) AS subject_id,
           rm.norm_term, rm.category1, rm.prediction, rm.probability,
           rm.marker_context AS snippet, rm.excluded_term, rm.doc_id
    FROM rm LEFT JOIN ns USING (doc_id)
), filtered AS (
    SELECT * FROM rows
    WHERE norm_term IN ('veloran', 'tashiki') AND category1 IN ('Archipelago', 'Atoll')
      AND prediction IN ('Patient', 'Direct ancestor') AND probability BETWEEN 0.5 AND 0.9
), counts AS (
    SELECT subject_id, category1, prediction, count(*) AS n FROM rows GROUP BY ALL
), cat_pivot AS (
    SELECT subject_id, prediction,
        sum(CASE WHEN category1 = 'Archipelago' THEN n ELSE 0 END)::BIGINT AS archipelago,
        sum(CASE WHEN category1 = 'Atoll' THEN n ELSE 0 END)::BIGINT AS atoll,
        sum(CASE WHEN category1 = 'Mainland' THEN n ELSE 0 END)::BIGINT AS mainland,
        sum(CASE WHEN category1 = 'Highland' THEN n ELSE 0 END)::BIGINT AS highland,
        sum(CASE WHEN category1 = 'Coastal' THEN n ELSE 0 END)::BIGINT AS coastal,
        sum(CASE WHEN category1 = 'Mixed' THEN n ELSE 0 END)::BIGINT AS mixed,
        sum(CASE WHEN category1 IS NULL THEN n ELSE 0 END)::BIGINT AS uncategorized
    FROM counts WHERE subject_id IS NOT NULL GROUP BY subject_id, prediction
), chosen AS (
    SELECT subject_id, count(*) AS n_rows FROM filtered WHERE subject_id IS NOT NULL GROUP BY subject_id
), pages AS (
    SELECT subject_id, category1, prediction, instance_id, pos,
           ceil(pos / 10)::INT AS page, ceil(n / 10)::INT AS total_pages
    FROM (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY subject_id, category1, prediction) AS n
          FROM rows WHERE subject_id IS NOT NULL
          WINDOW w AS (PARTITION BY subject_id, category1, prediction ORDER BY instance_id))
), html AS (
    SELECT instance_id, '<pre>' || regexp_replace(regexp_replace(
        replace(replace(replace(snippet, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
        '\\[TERM\\]', '<span class="term">', 'gi'), '\\[/TERM\\]', '</span>', 'gi') || '</pre>' AS html
    FROM rows
)
"""

REVIEW_TABLE_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, subject_id, norm_term, category1, prediction, probability, snippet FROM rows
"""
FILTERED_REVIEW_ROWS_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, subject_id, norm_term, category1, prediction, probability, snippet FROM filtered
"""
FACET_VALUES_SQL = REVIEW_ROWS_CTE + """
, p AS (SELECT * FROM rows WHERE probability BETWEEN 0.5 AND 0.9)
SELECT 'term' AS facet, norm_term AS value, count(*) AS n_rows FROM p
WHERE category1 IN ('Archipelago', 'Atoll') AND prediction IN ('Patient', 'Direct ancestor')
  AND norm_term IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'category', category1, count(*) FROM p
WHERE norm_term IN ('veloran', 'tashiki') AND prediction IN ('Patient', 'Direct ancestor')
  AND category1 IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'prediction', prediction, count(*) FROM p
WHERE norm_term IN ('veloran', 'tashiki') AND category1 IN ('Archipelago', 'Atoll')
  AND prediction IS NOT NULL GROUP BY ALL
"""
PROBABILITY_RANGE_SQL = REVIEW_ROWS_CTE + """
SELECT min(probability) AS min_probability, max(probability) AS max_probability, count(*) AS n_rows
FROM rows WHERE norm_term IN ('veloran', 'tashiki') AND category1 IN ('Archipelago', 'Atoll')
  AND prediction IN ('Patient', 'Direct ancestor')
"""
DISTINCT_SUBJECTS_SQL = REVIEW_ROWS_CTE + "SELECT subject_id, n_rows FROM chosen"
SUBJECT_COUNTS_SQL = REVIEW_ROWS_CTE + "SELECT subject_id, category1, prediction, n FROM counts"
CATEGORY_PIVOT_SQL = REVIEW_ROWS_CTE + "SELECT * FROM cat_pivot"
DRILL_TARGETS_SQL = REVIEW_ROWS_CTE + """
SELECT subject_id, prediction, category, n FROM (
    UNPIVOT cat_pivot ON archipelago, atoll, mainland, highland, coastal, mixed, uncategorized
    INTO NAME col VALUE n)
JOIN (VALUES ('archipelago', 'Archipelago'), ('atoll', 'Atoll'), ('mainland', 'Mainland'),
             ('highland', 'Highland'), ('coastal', 'Coastal'), ('mixed', 'Mixed'),
             ('uncategorized', 'uncategorized')) AS names(col, category) USING (col)
WHERE n > 0
"""
DRILL_DOWN_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, snippet, count(*) OVER () AS n_total FROM rows
WHERE subject_id = 1000000000017 AND category1 = 'Atoll' AND prediction = 'Patient'
"""
PAGINATE_SNIPPETS_SQL = REVIEW_ROWS_CTE + "SELECT * FROM pages"
RENDER_SNIPPETS_SQL = REVIEW_ROWS_CTE + "SELECT instance_id, html FROM html"
RENDER_PAGES_SQL = REVIEW_ROWS_CTE + """
SELECT subject_id, category1, prediction, page, count(*)::INT AS n_snippets,
       string_agg(html, '<hr>' ORDER BY pos) AS html
FROM pages JOIN html USING (instance_id) GROUP BY subject_id, category1, prediction, page
"""
REVIEW_QUEUE_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, row_number() OVER (ORDER BY instance_id) AS pos,
       lag(instance_id) OVER (ORDER BY instance_id) AS prev_instance_id,
       lead(instance_id) OVER (ORDER BY instance_id) AS next_instance_id
FROM filtered
"""
PREVIEW_SLICE_SQL = REVIEW_ROWS_CTE + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY instance_id) AS pos, instance_id, subject_id, norm_term,
           category1, prediction, probability, snippet FROM filtered)
WHERE pos BETWEEN 21 AND 30
"""
INSTANCE_DETAILS_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, subject_id, norm_term, category1, prediction, probability FROM rows
WHERE instance_id IN (SELECT instance_id FROM instance_annotations)
"""
SUBJECT_PROFILE_SQL = REVIEW_ROWS_CTE + """
, s AS (SELECT DISTINCT * FROM subjects WHERE subject_id IN (SELECT subject_id FROM chosen))
SELECT subject_id, name, father_name, mother_maiden_name,
    CASE WHEN coalesce(city, state, country) IS NULL THEN NULL ELSE concat_ws(', ', city, state, country) END AS address,
    CASE WHEN coalesce(birth_city, birth_state) IS NULL THEN NULL ELSE concat_ws(', ', birth_city, birth_state) END AS birthplace,
    CASE WHEN coalesce(facility_name, facility_city, facility_state) IS NULL THEN NULL
         ELSE concat_ws(', ', facility_name, facility_city, facility_state) END AS facility
FROM s
"""
SUBJECT_SUMMARY_SQL = REVIEW_ROWS_CTE + """
SELECT * FROM cat_pivot WHERE subject_id IN (SELECT subject_id FROM chosen)
"""
STRUCTURED_LOOKUP_SQL = REVIEW_ROWS_CTE + """
SELECT subject_id, strc_a, strc_b, strc_c, strc_d, strc_other FROM structured_summary
WHERE subject_id IN (SELECT subject_id FROM chosen)
"""
SUBJECT_SIDE_BY_SIDE_SQL = REVIEW_ROWS_CTE + """
SELECT r.subject_id, count(*) AS n_mentions,
    count(*) FILTER (WHERE prediction IN ('Patient', 'Patient native speaker', 'Patient lived or lives',
                                           'Patient was born/from', 'Patient speaks')) AS n_patient,
    count(*) FILTER (WHERE prediction = 'Patient_negated') AS n_negated,
    count(*) FILTER (WHERE excluded_term <> 'None') AS n_flagged,
    any_value(s.strc_a) AS strc_a, any_value(s.strc_b) AS strc_b, any_value(s.strc_c) AS strc_c,
    any_value(s.strc_d) AS strc_d, any_value(s.strc_other) AS strc_other
FROM rows r LEFT JOIN structured_summary s USING (subject_id)
WHERE r.subject_id IS NOT NULL GROUP BY r.subject_id
"""
INSTANCE_REVIEW_STATUS_SQL = REVIEW_ROWS_CTE + """
SELECT instance_id, subject_id,
    CASE WHEN instance_id IN (SELECT instance_id FROM instance_annotations) THEN 'Reviewed'
         ELSE 'Unreviewed' END AS status
FROM rows
"""
SUBJECT_REVIEW_STATUS_SQL = REVIEW_ROWS_CTE + """
, v AS (SELECT TRY_CAST(trim(subject_id) AS BIGINT) AS subject_id, count(*) AS n FROM subject_annotations
        GROUP BY 1)
SELECT s.subject_id, CASE WHEN coalesce(v.n, 0) > 0 THEN 'Reviewed' ELSE 'Unreviewed' END AS status,
       coalesce(v.n, 0) AS n_verdicts
FROM (SELECT DISTINCT subject_id FROM rows WHERE subject_id IS NOT NULL) s LEFT JOIN v USING (subject_id)
"""
REVIEW_PROGRESS_SQL = """
SELECT lower(trim(annotator)) AS annotator, count(*) AS n,
    count(*) FILTER (WHERE affirmed = 1) AS n_affirmed, count(*) FILTER (WHERE affirmed = 0) AS n_rejected,
    count(*) FILTER (WHERE affirmed IS NULL) AS n_unknown
FROM instance_annotations GROUP BY 1
"""
REVIEW_COVERAGE_SQL = REVIEW_ROWS_CTE + """
SELECT category1, prediction, count(*) AS n_mentions,
    count(*) FILTER (WHERE instance_id IN (SELECT instance_id FROM instance_annotations)) AS n_reviewed,
    n_reviewed / n_mentions AS reviewed_share
FROM rows GROUP BY ALL
"""
SUBJECT_VERDICT_COUNTS_SQL = """
SELECT subject_id,
    count(*) FILTER (WHERE v = 'documented') AS documented,
    count(*) FILTER (WHERE v = 'suggested') AS suggested,
    count(*) FILTER (WHERE v = 'unclear') AS unclear,
    count(*) FILTER (WHERE v = 'negated') AS negated,
    count(*) FILTER (WHERE v IS NULL OR v NOT IN ('documented', 'suggested', 'unclear', 'negated')) AS invalid
FROM (SELECT TRY_CAST(trim(subject_id) AS BIGINT) AS subject_id, lower(trim(verdict)) AS v
      FROM subject_annotations)
WHERE subject_id IS NOT NULL GROUP BY subject_id
"""
SUBJECT_TIMELINE_SQL = REVIEW_ROWS_CTE + """
, dated AS (
    SELECT subject_id, year::INT AS year, category1, prediction, count(*) AS n_mentions
    FROM rows JOIN (SELECT doc_id, year(min(entered_at)) AS year FROM notes GROUP BY doc_id) USING (doc_id)
    WHERE subject_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT *, lag(year) OVER (PARTITION BY subject_id, category1, prediction ORDER BY year) AS prev_year FROM dated
"""
SUBJECT_COHORT_SQL = LABELS_CTE + REVIEW_ROWS_CTE.replace("WITH rm", ", rm", 1) + """
, reviewed AS (
    SELECT instance_id, any_value(class_name) AS class_name
    FROM instance_annotations JOIN review_labels ON key = lower(trim(annotated_prediction)) JOIN names USING (label) GROUP BY instance_id
), verdicts AS (
    SELECT TRY_CAST(trim(subject_id) AS BIGINT) AS subject_id,
           list_sort(list(DISTINCT upper(trim(verdict)[1]) || lower(trim(verdict)[2:]))) AS verdicts
    FROM subject_annotations WHERE lower(trim(verdict)) IN ('documented', 'suggested', 'unclear', 'negated') GROUP BY 1
), recorded AS (SELECT DISTINCT subject_id FROM structured_summary WHERE strc_a = 1 OR strc_b = 1 OR strc_c = 1 OR strc_d = 1)
SELECT rows.subject_id, category1, count(*) AS n_evidence, count(class_name) AS n_reviewed,
       count(*) FILTER (WHERE excluded_term <> 'None') AS n_flagged, coalesce(any_value(verdicts), []) AS verdicts,
       rows.subject_id IN (SELECT subject_id FROM recorded WHERE subject_id IS NOT NULL) AS recorded
FROM rows LEFT JOIN reviewed USING (instance_id) LEFT JOIN verdicts ON verdicts.subject_id = rows.subject_id
WHERE rows.subject_id IS NOT NULL AND coalesce(class_name, prediction) IN
    ('Patient', 'Patient native speaker', 'Patient lived or lives', 'Patient was born/from', 'Patient speaks')
GROUP BY rows.subject_id, category1
"""
