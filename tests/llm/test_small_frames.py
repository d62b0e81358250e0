"""Work on small frames, and what a Python worker holds afterwards."""

import pyarrow as pa

from mentionflow.llm.tables import map_small_frames, worker_cache


class Rows:
    """Stands for a DataFrame; hands back the function that a worker would run."""

    def mapInArrow(self, function, schema):
        return function


def test_a_waiting_worker_holds_only_the_cache_of_its_stage(spark):
    own, other, sizes = worker_cache(lambda n: [n]), worker_cache(lambda n: [n]), []

    def work(frames):
        for frame in frames:
            own(1), other(1), sizes.append(len(frame))
            yield frame

    run = map_small_frames(Rows(), work, "id long", rows=2, keep=own)
    found = [x for batch in run(iter([pa.RecordBatch.from_pydict({"id": [1, 2, 3]})])) for x in batch["id"].to_pylist()]
    assert found == [1, 2, 3] and sizes == [2, 1]
    assert own.cache_info().currsize == 1 and other.cache_info().currsize == 0
