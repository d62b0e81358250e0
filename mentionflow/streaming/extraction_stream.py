"""Continuous extraction as note files arrive.

A file stream of notes feeds ``foreachBatch``; every micro-batch runs the incremental run on the
notes it brings, with a run id derived from the stream's own id, which lives in its checkpoint, and the epoch. The stream checkpoint records which files
were consumed; the ledger records which notes were processed. A restarted stream replays an
unfinished epoch under the same run id, so its batches are rewritten in place (dynamic partition
overwrite) and already-ledgered notes are skipped: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mentionflow.plans.incremental import RunInputs, RunPaths, Scorer, run_incremental


def stream_mentions(
    spark: SparkSession,
    notes_dir: str,
    notes_schema: StructType,
    search_terms: DataFrame,
    rule_lines: DataFrame,
    term_categories: DataFrame,
    output: str,
    ledger: str,
    runs_dir: str,
    checkpoint: str,
    scorer: Scorer,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    invalid_rules: frozenset[int] | None = None,
) -> StreamingQuery:
    """Start the extraction stream over Parquet note files in ``notes_dir``.

    A stream can't see later notes. Give it the ``invalid_rules`` that
    ``plans.extraction.invalid_mention_rules`` found on a full table, or every micro-batch decides
    on its own notes which rules are invalid.
    """
    notes = (
        spark.readStream.schema(notes_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(notes_dir)
    )

    stream_id: Future[str] = Future()

    def process(batch: DataFrame, epoch_id: int) -> None:
        run_id = f"stream-{stream_id.result()}-{epoch_id:06d}"
        inputs = RunInputs(batch, search_terms, rule_lines, term_categories, invalid_rules)
        paths = RunPaths(output=output, ledger=ledger, run_dir=f"{runs_dir.rstrip('/')}/{run_id}")
        run_incremental(batch.sparkSession, inputs, paths, run_id, scorer)

    writer = notes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    stream_id.set_result(query.id)
    return query
