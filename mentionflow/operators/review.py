"""Review analytics over scored mentions: filters, facets, per-subject roll-ups, drill-downs,
paging, rendering and review status.

Every operator is a lazy DataFrame function of the review rows. Aggregates keyed by subject use
partial (map-side) aggregation, so a subject that owns a large share of the mentions is combined
before the shuffle; ordering and paging use distributed positions instead of global windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.html import render_snippet
from mentionflow.functions.text import strip_whitespace
from mentionflow.operators.joins import bounded_broadcast
from mentionflow.operators.ordering import dense_rank_positions, grouped_positions, running_totals

REVIEW_COLUMNS = (
    "instance_id", "subject_id", "norm_term", "category1", "prediction", "probability", "snippet",
)
# Category values of the subject summary, in display order, and the column for a null category.
CATEGORIES = ("Archipelago", "Atoll", "Mainland", "Highland", "Coastal", "Mixed")
UNCATEGORIZED = "uncategorized"
# Predicted classes that attribute the term to the subject, and the negated class.
PATIENT_CLASSES = (
    "Patient", "Patient native speaker", "Patient lived or lives", "Patient was born/from",
    "Patient speaks",
)
NEGATED_CLASS = "Patient_negated"
PAGE_SIZE = 10


def review_rows(review_mentions: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per instance_id of the scored mentions, with the subject resolved.

    The subject comes from the mention row, else from a notes row of the same doc_id. The extra
    columns ``excluded_term`` and ``doc_id`` are kept for roll-ups; ``review_table`` drops them.
    """
    mentions = review_mentions.dropDuplicates(["instance_id"])
    cols = [
        "instance_id", "subject_id", "norm_term", "category1", "prediction", "probability",
        F.col("marker_context").alias("snippet"), "excluded_term", "doc_id",
    ]
    known = mentions.where(F.col("subject_id").isNotNull()).select(*cols)
    unknown = mentions.where(F.col("subject_id").isNull())
    # Only notes of mentions without a subject are looked up, so the notes table is filtered
    # (by a broadcast key list when it is small enough) before anything is shuffled.
    needed = bounded_broadcast(unknown.select("doc_id").distinct())
    note_subjects = (
        notes.select("doc_id", F.col("subject_id").alias("note_subject_id"))
        .where(F.col("note_subject_id").isNotNull())
        .join(needed, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    resolved = unknown.join(note_subjects, "doc_id", "left").withColumn(
        "subject_id", F.col("note_subject_id")
    )
    return known.unionByName(resolved.select(*cols))


def review_table(rows: DataFrame) -> DataFrame:
    return rows.select(*REVIEW_COLUMNS)


@dataclass(frozen=True)
class ReviewFilters:
    """Multi-select filters and an inclusive probability range; unset or empty is skipped."""

    terms: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    predictions: tuple[str, ...] = ()
    probability_range: tuple[float, float] | None = None

    def term(self) -> Column | None:
        return _member("norm_term", self.terms)

    def category(self) -> Column | None:
        return _member("category1", self.categories)

    def prediction(self) -> Column | None:
        return _member("prediction", self.predictions)

    def probability(self) -> Column | None:
        if self.probability_range is None:
            return None
        lo, hi = self.probability_range
        return F.coalesce(F.col("probability").between(lo, hi), F.lit(False))

    def condition(self, *, term=True, category=True, prediction=True, probability=True) -> Column:
        parts = [
            c for use, c in (
                (term, self.term()), (category, self.category()),
                (prediction, self.prediction()), (probability, self.probability()),
            ) if use and c is not None
        ]
        return reduce(and_, parts) if parts else F.lit(True)


def _member(column: str, values) -> Column | None:
    if not values:
        return None
    # A null value never passes a set filter.
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def filter_mentions(rows: DataFrame, filters: ReviewFilters) -> DataFrame:
    return rows.where(filters.condition())


def facet_values(rows: DataFrame, filters: ReviewFilters) -> DataFrame:
    """Distinct values of each facet under every other active filter but not its own: one scan."""
    prob = filters.condition(term=False, category=False, prediction=False)
    term_ok = filters.condition(category=False, prediction=False, probability=False)
    cat_ok = filters.condition(term=False, prediction=False, probability=False)
    pred_ok = filters.condition(term=False, category=False, probability=False)
    entries = F.array(
        F.struct(F.lit("term").alias("facet"), F.col("norm_term").alias("value"), (cat_ok & pred_ok).alias("keep")),
        F.struct(F.lit("category").alias("facet"), F.col("category1").alias("value"), (term_ok & pred_ok).alias("keep")),
        F.struct(F.lit("prediction").alias("facet"), F.col("prediction").alias("value"), (term_ok & cat_ok).alias("keep")),
    )
    exploded = rows.where(prob).select(F.inline(entries))
    return (
        exploded.where(F.col("keep") & F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def probability_range(rows: DataFrame, filters: ReviewFilters) -> DataFrame:
    passing = rows.where(filters.condition(probability=False))
    return passing.agg(
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def distinct_subjects(filtered: DataFrame) -> DataFrame:
    return (
        filtered.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def subject_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("subject_id", "category1", "prediction").agg(F.count(F.lit(1)).alias("n"))


def category_column(name: str) -> str:
    return name.lower()


def category_pivot(counts: DataFrame, categories=CATEGORIES) -> DataFrame:
    """One row per (subject, prediction), one count column per listed category plus
    ``uncategorized`` for a null category; always all columns, gaps are 0."""
    cells = [
        F.sum(F.when(F.col("category1") == c, F.col("n")).otherwise(F.lit(0))).cast("long").alias(category_column(c))
        for c in categories
    ]
    cells.append(
        F.sum(F.when(F.col("category1").isNull(), F.col("n")).otherwise(F.lit(0))).cast("long").alias(UNCATEGORIZED)
    )
    return counts.where(F.col("subject_id").isNotNull()).groupBy("subject_id", "prediction").agg(*cells)


def drill_targets(pivot: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Each non-zero pivot cell as (subject_id, prediction, category, n)."""
    names = [(category_column(c), c) for c in categories] + [(UNCATEGORIZED, UNCATEGORIZED)]
    cells = F.array(*[F.struct(F.lit(label).alias("category"), F.col(col).alias("n")) for col, label in names])
    return (
        pivot.select("subject_id", "prediction", F.inline(cells))
        .where(F.col("n") > 0)
    )


def cell_condition(subject_id, category: str, prediction: str) -> Column:
    cat = F.col("category1").isNull() if category == UNCATEGORIZED else F.col("category1") == category
    return (F.col("subject_id") == F.lit(subject_id)) & cat & (F.col("prediction") == prediction)


def drill_down(rows: DataFrame, subject_id, category: str, prediction: str) -> DataFrame:
    """The snippets behind one summary cell (list filters do not apply), with their count.

    The count is one scalar computed by its own aggregate; no window gathers the cell.
    """
    cell = rows.where(cell_condition(subject_id, category, prediction)).select("instance_id", "snippet")
    n_total = cell.count()
    return cell.withColumn("n_total", F.lit(n_total).cast("long"))


def paginate_snippets(rows: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages of ``page_size`` snippets within every (subject, category, prediction) cell."""
    keyed = rows.where(F.col("subject_id").isNotNull()).select(
        "subject_id", "category1", "prediction", "instance_id"
    )
    positioned = grouped_positions(
        keyed, ["subject_id", "category1", "prediction"], ["instance_id"], "pos", "n"
    )
    return positioned.select(
        "subject_id", "category1", "prediction", "instance_id", "pos",
        F.ceil(F.col("pos") / page_size).cast("int").alias("page"),
        F.ceil(F.col("n") / page_size).cast("int").alias("total_pages"),
    )


def render_snippets(rows: DataFrame) -> DataFrame:
    return rows.select("instance_id", render_snippet("snippet").alias("html"))


def render_pages(pages: DataFrame, rendered: DataFrame) -> DataFrame:
    """One HTML block per cell page: snippets in position order, separated by '<hr>'.

    A page holds at most ``PAGE_SIZE`` snippets, so each group is small by construction.
    """
    keyed = pages.join(rendered, "instance_id")
    grouped = keyed.groupBy("subject_id", "category1", "prediction", "page").agg(
        F.array_sort(F.collect_list(F.struct("pos", "html"))).alias("items")
    )
    return grouped.select(
        "subject_id", "category1", "prediction", "page",
        F.size("items").cast("int").alias("n_snippets"),
        F.array_join(F.transform("items", lambda x: x["html"]), "<hr>").alias("html"),
    )


def review_queue(filtered: DataFrame) -> DataFrame:
    """Position and neighbours of each filtered row in instance_id (string) order."""
    positioned = dense_rank_positions(filtered.select("instance_id"), ["instance_id"], "pos")
    prev = positioned.select((F.col("pos") + 1).alias("pos"), F.col("instance_id").alias("prev_instance_id"))
    nxt = positioned.select((F.col("pos") - 1).alias("pos"), F.col("instance_id").alias("next_instance_id"))
    return (
        positioned.join(prev, "pos", "left")
        .join(nxt, "pos", "left")
        .select("instance_id", "pos", "prev_instance_id", "next_instance_id")
    )


def preview_slice(filtered: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit in instance_id order (a top-k, not a sort)."""
    window = filtered.orderBy("instance_id").offset(offset).limit(limit)
    keyed = window.withColumn(
        "pos", (F.row_number().over(_single_window("instance_id")) + F.lit(offset)).cast("long")
    )
    return keyed.select("pos", *REVIEW_COLUMNS)


def _single_window(order: str):
    from pyspark.sql import Window

    # At most ``limit`` rows reach this window.
    return Window.orderBy(order)


def instance_details(rows: DataFrame, ids: DataFrame) -> DataFrame:
    chosen = ids.select("instance_id").distinct()
    return rows.join(chosen, "instance_id", "left_semi").select(
        "instance_id", "subject_id", "norm_term", "category1", "prediction", "probability"
    )


def _joined_or_null(*cols: str) -> Column:
    parts = [F.col(c) for c in cols]
    all_null = reduce(and_, [p.isNull() for p in parts])
    return F.when(all_null, F.lit(None).cast("string")).otherwise(F.concat_ws(", ", *parts))


def subject_profile(subjects: DataFrame, chosen: DataFrame) -> DataFrame:
    """Names, address, birthplace and latest facility of the chosen subjects."""
    people = subjects.dropDuplicates(["subject_id"]).join(
        chosen.select("subject_id").distinct(), "subject_id", "left_semi"
    )
    return people.select(
        "subject_id", "name", "father_name", "mother_maiden_name",
        _joined_or_null("city", "state", "country").alias("address"),
        _joined_or_null("birth_city", "birth_state").alias("birthplace"),
        _joined_or_null("facility_name", "facility_city", "facility_state").alias("facility"),
    )


def subject_summary(pivot: DataFrame, chosen: DataFrame) -> DataFrame:
    return pivot.join(chosen.select("subject_id").distinct(), "subject_id", "left_semi")


STRUCTURED_COLUMNS = ("strc_a", "strc_b", "strc_c", "strc_d", "strc_other")


def structured_lookup(structured: DataFrame, chosen: DataFrame) -> DataFrame:
    return structured.join(chosen.select("subject_id").distinct(), "subject_id", "left_semi").select(
        "subject_id", *STRUCTURED_COLUMNS
    )


def subject_side_by_side(rows: DataFrame, structured: DataFrame) -> DataFrame:
    """Per subject: text-derived counts next to the structured flags (null without a row)."""
    counts = (
        rows.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("n_mentions"),
            F.count(F.when(F.col("prediction").isin(list(PATIENT_CLASSES)), F.lit(1))).alias("n_patient"),
            F.count(F.when(F.col("prediction") == NEGATED_CLASS, F.lit(1))).alias("n_negated"),
            F.count(F.when(F.col("excluded_term") != "None", F.lit(1))).alias("n_flagged"),
        )
    )
    flags = structured.select("subject_id", *STRUCTURED_COLUMNS)
    return counts.join(flags, "subject_id", "left")


def instance_review_status(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    reviewed = annotations.select("instance_id").distinct().withColumn("_seen", F.lit(True))
    return rows.join(reviewed, "instance_id", "left").select(
        "instance_id", "subject_id",
        F.when(F.col("_seen"), F.lit("Reviewed")).otherwise(F.lit("Unreviewed")).alias("status"),
    )


def parsed_subject_id(c="subject_id") -> Column:
    """Text subject id, stripped and read as an integer; null when it is not one."""
    return strip_whitespace(c).try_cast("bigint")


def subject_review_status(rows: DataFrame, subject_annotations: DataFrame) -> DataFrame:
    subjects = rows.where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
    verdicts = (
        subject_annotations.select(parsed_subject_id().alias("subject_id"))
        .where(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("n_verdicts"))
    )
    joined = subjects.join(verdicts, "subject_id", "left")
    n = F.coalesce("n_verdicts", F.lit(0).cast("long"))
    return joined.select(
        "subject_id",
        F.when(n > 0, F.lit("Reviewed")).otherwise(F.lit("Unreviewed")).alias("status"),
        n.alias("n_verdicts"),
    )


def review_progress(annotations: DataFrame) -> DataFrame:
    who = F.lower(strip_whitespace("annotator"))
    return annotations.groupBy(who.alias("annotator")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("affirmed") == 1, F.lit(1))).alias("n_affirmed"),
        F.count(F.when(F.col("affirmed") == 0, F.lit(1))).alias("n_rejected"),
        F.count(F.when(F.col("affirmed").isNull(), F.lit(1))).alias("n_unknown"),
    )


def review_coverage(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    status = instance_review_status(rows, annotations).select("instance_id", "status")
    joined = rows.select("instance_id", "category1", "prediction").join(status, "instance_id")
    agg = joined.groupBy("category1", "prediction").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count(F.when(F.col("status") == "Reviewed", F.lit(1))).alias("n_reviewed"),
    )
    return agg.withColumn("reviewed_share", F.col("n_reviewed") / F.col("n_mentions"))


# Subject-level verdicts a reviewer may record, in their stored spelling.
SUBJECT_VERDICTS = ("Documented", "Suggested", "Unclear", "Negated")


def canonical_verdict(c="verdict") -> Column:
    """The allowed verdict matching ``c`` stripped and case-insensitively, else null."""
    v = F.lower(strip_whitespace(c))
    out = F.lit(None).cast("string")
    for name in reversed(SUBJECT_VERDICTS):
        out = F.when(v == name.lower(), F.lit(name)).otherwise(out)
    return out


def subject_verdict_counts(subject_annotations: DataFrame) -> DataFrame:
    parsed = subject_annotations.select(
        parsed_subject_id().alias("subject_id"), canonical_verdict().alias("v")
    ).where(F.col("subject_id").isNotNull())
    counts = [
        F.count(F.when(F.col("v") == name, F.lit(1))).alias(name.lower()) for name in SUBJECT_VERDICTS
    ]
    counts.append(F.count(F.when(F.col("v").isNull(), F.lit(1))).alias("invalid"))
    return parsed.groupBy("subject_id").agg(*counts)


def subject_timeline(rows: DataFrame, notes: DataFrame) -> DataFrame:
    """Mentions per subject, UTC year of the note, category and class, with the year before in which
    the subject had the same category and class.

    Mentions without a subject, or whose note is unknown or undated, are left out.
    """
    days = F.floor(F.unix_seconds("entered_at") / 86_400).cast("int")  # free of the session's time zone
    dates = notes.select("doc_id", F.year(F.date_from_unix_date(days)).alias("year")).where("year is not null")
    group = ["subject_id", "category1", "prediction"]
    counts = (rows.where("subject_id is not null").join(dates.dropDuplicates(["doc_id"]), "doc_id")
              .groupBy("subject_id", "year", "category1", "prediction").agg(F.count("*").alias("n_mentions")))
    return counts.withColumn("prev_year", F.lag("year").over(Window.partitionBy(*group).orderBy("year")))


def subject_cohort(rows: DataFrame, reviewed: DataFrame, subject_annotations: DataFrame, structured: DataFrame) -> DataFrame:
    """Subjects with evidence about themselves, per category, after the reviewers' corrections.

    ``reviewed`` has ``instance_id, reviewed_class``, which takes the place of the prediction.
    ``verdicts`` are the reviewers' verdicts on the subject; ``recorded`` says whether the structured
    data already holds one of the four main flags.
    """
    own = F.coalesce("reviewed_class", "prediction")
    flagged = F.coalesce(F.col("excluded_term") != "None", F.lit(False))
    evidence = (rows.where("subject_id is not null").join(reviewed.dropDuplicates(["instance_id"]), "instance_id", "left")
                .where(own.isin(*PATIENT_CLASSES)).groupBy("subject_id", "category1")
                .agg(F.count("*").alias("n_evidence"), F.count("reviewed_class").alias("n_reviewed"), F.count_if(flagged).alias("n_flagged")))
    verdicts = (subject_annotations.select(parsed_subject_id().alias("subject_id"), canonical_verdict().alias("v"))
                .groupBy("subject_id").agg(F.sort_array(F.collect_set("v")).alias("verdicts")))
    known = structured.where("1 in (strc_a, strc_b, strc_c, strc_d)").select("subject_id", F.lit(True).alias("known")).distinct()
    return evidence.join(verdicts, "subject_id", "left").join(known, "subject_id", "left").select(
        "subject_id", "category1", "n_evidence", "n_reviewed", "n_flagged",
        F.coalesce("verdicts", F.array().cast("array<string>")).alias("verdicts"), F.coalesce("known", F.lit(False)).alias("recorded"))


def review_cutoffs(pairs: DataFrame, open_mentions: DataFrame) -> DataFrame:
    """Per prediction and cut-off, how often reviewers agreed at or above it and how many open mentions lie there.

    ``pairs`` has ``label, prediction, probability`` of reviewed mentions, ``open_mentions`` the last two of those without
    a verdict. Every distinct probability among a prediction's pairs is a cut-off.
    """
    counted = (pairs.select("prediction", "probability", F.lit(1).alias("n_reviewed"), (F.col("label") == F.col("prediction")).cast("int").alias("n_agree"), F.lit(0).alias("n_open"))
               .unionByName(open_mentions.select("prediction", "probability", F.lit(0).alias("n_reviewed"), F.lit(0).alias("n_agree"), F.lit(1).alias("n_open"))))
    counts = ["n_reviewed", "n_agree", "n_open"]
    steps = counted.groupBy("prediction", "probability").agg(*[F.sum(c).alias(c) for c in counts], (F.sum("n_reviewed") > 0).alias("is_cutoff"))
    totals = running_totals(steps.withColumn("falling", -F.col("probability")), ["prediction"], ["falling"], counts)
    return totals.where("is_cutoff").select("prediction", F.col("probability").alias("cutoff"), "n_reviewed", "n_agree",
                                            (F.col("n_agree") / F.col("n_reviewed")).alias("agreement"), "n_open")
