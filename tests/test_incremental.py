import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mentionflow.plans import incremental as inc
from mentionflow.plans.seen_notes import rules_invalid_so_far
from mentionflow.streaming.extraction_stream import stream_mentions
from tests.helpers import dim_df, rule_lines_df

NOTES = "doc_id bigint, subject_id bigint, local_subject_id bigint, site string, loaded_at timestamp, text string"
T0 = dt.datetime(2024, 1, 1)


def _notes(spark):
    # made-up clinical-style notes for the test
    rows = [
        (1, 10, 100, "501", T0, "Pt is oak by birth. Fine."),
        (2, 10, 100, "501", T0, "Nothing about trees, but oak once. Oak twice."),
        (2, 10, 100, "501", T0, "Nothing about trees, but oak once. Oak twice."),
        (3, None, 300, "502", T0, None),
        (4, 11, 400, "502", T0, "An elm, an oak."),
        (5, 12, 500, "503", T0, "No match here at all."),
        (6, 13, 600, "503", T0, "oak"),
    ]
    return spark.createDataFrame(rows, NOTES)


def _inputs(spark, notes=None):
    terms = spark.createDataFrame([(1, "oak"), (2, "Oak"), (3, "nothing"), (4, "")], "line_no int, phrase string")
    return inc.RunInputs(
        notes=notes if notes is not None else _notes(spark),
        search_terms=terms,
        rule_lines=rule_lines_df(spark, (r"(?i)\boak\b@tree",), (r"(?i)oak once@ignore",)),
        term_categories=dim_df(spark, [("oak", "Tree", None, 0)]),
    )


def _scorer(df):
    return df.withColumn("prediction", F.lit("Patient")).withColumn("probability", F.lit(0.75))


def _paths(tmp_path, spark, with_ledger=True):
    base = str(tmp_path)
    paths = inc.RunPaths(os.path.join(base, "out"), os.path.join(base, "ledger"), os.path.join(base, "run"))
    if with_ledger:
        old = spark.createDataFrame([(5, 12, 500, "503", T0, "run-20200101-0000"),
                                     (5, 12, 500, "503", T0, "run-20200102-0000")],
                                    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in inc.LEDGER.fields))
        old.write.partitionBy("batch_id").parquet(paths.ledger)
    return paths


def test_run_writes_output_ledger_and_quarantine(spark, tmp_path):
    paths = _paths(tmp_path, spark)
    report = inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2)
    out = inc.committed_output(spark, paths).collect()
    assert sorted((r.doc_id, r.span_start) for r in out) == [(1, 6), (2, 25), (2, 35), (4, 11), (6, 0)]
    assert {r.batch_id for r in out} == {"r1-0000", "r1-0001"}
    flagged = {(r.doc_id, r.span_start): r.excluded_category for r in out}
    assert flagged[(2, 25)] == "ignore" and flagged[(1, 6)] == "None"
    ledger = inc.read_ledger(spark, paths.ledger).collect()
    mine = sorted(r.doc_id for r in ledger if r.batch_id.startswith("r1-"))
    assert mine == [1, 2, 4, 6]
    assert len([r for r in ledger if r.doc_id == 5]) == 2
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert [(r.doc_id, r.reason) for r in quarantined] == []
    assert report.pending_notes == 4 and report.mentions == 5 and report.scored_rows == 5


def test_second_run_adds_nothing(spark, tmp_path):
    paths = _paths(tmp_path, spark)
    inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2)
    first = inc.read_output(spark, paths.output).count()
    paths2 = inc.RunPaths(paths.output, paths.ledger, os.path.join(str(tmp_path), "run2"))
    report = inc.run_incremental(spark, _inputs(spark), paths2, "r2", _scorer, batch_size=2)
    assert report.pending_notes == 0
    assert inc.read_output(spark, paths.output).count() == first


def _spoil_column(file, name):
    """Overwrite a column's pages in a Parquet file that the test made, so that reading it fails."""
    meta = pq.ParquetFile(file).metadata
    column = next(c for i in range(meta.num_columns) if (c := meta.row_group(0).column(i)).path_in_schema == name)
    with open(file, "r+b") as f:
        f.seek(column.dictionary_page_offset or column.data_page_offset)
        f.write(b"\xff" * column.total_compressed_size)


def test_later_run_reads_the_text_of_new_notes_only(spark, tmp_path):
    """Text made up for the test. The text of old notes can't be read any more when the second run starts."""
    folder, seen = str(tmp_path / "notes"), str(tmp_path / "seen")
    _notes(spark).coalesce(1).write.parquet(folder)
    paths = _paths(tmp_path, spark)
    paths.seen = seen
    inc.run_incremental(spark, _inputs(spark, spark.read.parquet(folder)), paths, "r1", _scorer, batch_size=2)
    for file in tmp_path.glob("notes/*.parquet"):
        _spoil_column(file, "text")
    for file in tmp_path.glob("notes/.*.crc"):
        file.unlink()
    with pytest.raises(Exception):
        spark.read.parquet(folder).select("text").collect()

    new = spark.createDataFrame([(20, 9, 9, "501", T0, "One oak. An oak once more.")], NOTES)
    new.write.mode("append").parquet(folder)
    later = inc.RunPaths(paths.output, paths.ledger, str(tmp_path / "run2"), seen)
    report = inc.run_incremental(spark, _inputs(spark, spark.read.parquet(folder)), later, "r2", _scorer, batch_size=2)
    assert (report.search_hits, report.pending_notes, report.mentions) == (5, 1, 2)

    whole = inc.RunPaths(*(str(tmp_path / x) for x in ("full-out", "full-ledger", "full-run")))
    inc.run_incremental(spark, _inputs(spark, _notes(spark).union(new)), whole, "r3", _scorer)
    rows = [sorted(tuple(r) for r in inc.committed_output(spark, p).select(*inc.OUTPUT_COLUMNS).fillna("-").collect()) for p in (paths, whole)]
    assert rows[0] == rows[1]


def test_rules_stay_invalid_in_later_runs(spark, tmp_path):
    """The rule matches empty text in the first note only, which later runs don't judge again."""
    rules = rule_lines_df(spark, (r"(?=zz)|oak@tree", r"elm@tree"), ())
    notes = [spark.createDataFrame([(i, text)], "doc_id long, text string") for i, text in enumerate(["a zz and an oak", "an oak", "an elm"])]
    seen = str(tmp_path / "seen")
    assert rules_invalid_so_far(notes[1], rules, seen) == set()
    first = rules_invalid_so_far(notes[0].union(notes[1]), rules, seen)
    assert len(first) == 1
    assert rules_invalid_so_far(notes[1].union(notes[2]), rules, seen) == first
    assert rules_invalid_so_far(notes[1], rules.where("line like 'elm%'"), seen) == set()


def test_null_text_note_found_by_search_is_quarantined_not_ledgered(spark, tmp_path):
    paths = _paths(tmp_path, spark, with_ledger=False)
    rows = [(7, 1, 1, "1", T0, "oak"), (8, 1, 1, "1", T0, None)]
    notes = spark.createDataFrame(rows, NOTES)
    # The search never finds a null-text note: it is neither processed nor ledgered.
    inputs = _inputs(spark, notes)
    inc.run_incremental(spark, inputs, paths, "r1", _scorer)
    assert [r.doc_id for r in inc.read_ledger(spark, paths.ledger).collect()] == [7]


@pytest.mark.parametrize("stop_at", ["output", "ledger"])
def test_restart_after_a_stop_gives_one_copy(spark, tmp_path, stop_at):
    paths = _paths(tmp_path, spark)

    class Stop(RuntimeError):
        pass

    def hook(stage, batches):
        if stage == stop_at and batches == [0]:
            raise Stop()

    with pytest.raises(Stop):
        inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2, batches_per_job=1, on_stage=hook)
    visible = inc.committed_output(spark, paths).count()
    assert visible == (0 if stop_at == "output" else 3)
    inc.run_incremental(spark, _inputs(spark), paths, "r1", _scorer, batch_size=2, batches_per_job=1)
    out = inc.committed_output(spark, paths).collect()
    keys = [(r.instance_id, r.category2) for r in out]
    assert len(keys) == len(set(keys)) == 5
    ledger = [r.doc_id for r in inc.read_ledger(spark, paths.ledger).collect() if r.batch_id.startswith("r1-")]
    assert sorted(ledger) == [1, 2, 4, 6]


def test_stream_equals_batch_and_restarts_cleanly(spark, tmp_path):
    base = str(tmp_path)
    inbox = os.path.join(base, "inbox")
    notes = _notes(spark)
    notes.where("doc_id <= 2").write.parquet(inbox, mode="append")
    batch_paths = _paths(tmp_path / "batch", spark)
    inc.run_incremental(spark, _inputs(spark), batch_paths, "b", _scorer)
    want = sorted((r.instance_id, r.category2) for r in inc.committed_output(spark, batch_paths).collect())

    stream_paths = _paths(tmp_path / "stream", spark)
    inputs = _inputs(spark)

    def start(checkpoint="ckpt"):
        return stream_mentions(
            spark, inbox, notes.schema, inputs.search_terms, inputs.rule_lines, inputs.term_categories,
            stream_paths.output, stream_paths.ledger, stream_paths.run_dir, os.path.join(base, checkpoint), _scorer,
        )

    start().awaitTermination()
    notes.where("doc_id > 2").write.parquet(inbox, mode="append")
    notes.where("doc_id = 1").write.parquet(inbox, mode="append")
    start().awaitTermination()
    got = sorted((r.instance_id, r.category2) for r in inc.committed_output(spark, stream_paths).collect())
    assert got == want
    ledger = [r.doc_id for r in inc.read_ledger(spark, stream_paths.ledger).collect() if r.batch_id.startswith("stream-")]
    assert sorted(ledger) == [1, 2, 4, 6]

    spark.createDataFrame([(20, 1, 1, "1", T0, "oak")], NOTES).write.parquet(inbox, mode="append")
    start("another").awaitTermination()
    assert inc.read_ledger(spark, stream_paths.ledger).where("doc_id = 20").count() == 1


def test_work_list_checks(spark):
    from mentionflow.operators import worklist as wl

    notes = _notes(spark).union(spark.createDataFrame([(9, None, 1, "1", T0, " \t ")], NOTES))
    checks = sorted((r.doc_id, r.check, r.n_rows) for r in wl.validate_notes(notes).collect())
    assert checks == [(2, "repeated_row", 2), (3, "missing_subject", 1), (3, "null_text", 1),
                      (9, "blank_text", 1), (9, "missing_subject", 1)]
    pending = spark.createDataFrame([(3, None, 300, "502", T0), (1, 10, 100, "501", T0)],
                                    "doc_id bigint, subject_id bigint, local_subject_id bigint, site string, loaded_at timestamp")
    work = wl.number_work_items(pending, notes)
    assert sorted((r.rn, r.doc_id) for r in work.collect()) == [(1, 1), (2, 3)]
    assert [(r.doc_id, r.reason) for r in wl.quarantine(work).collect()] == [(3, "null_text")]
    batches = wl.assign_batches(work, size=1).collect()
    assert sorted((r.batch_no, r.first_rn, r.end_rn, r.n_items) for r in batches) == [(0, 1, 2, 1), (1, 2, 3, 1)]
