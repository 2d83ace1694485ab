"""Compute one cycle of an earliest-deadline-first Pfair schedule in independent, parallel segments."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, when

from sirenlake.llm.skew import get_num_splits
from sirenlake.session import materialize

MIN_SEGMENT_LENGTH = 2**14

_BATCH_ROWS = 2**16


class ScheduleCycle:
    """A Pfair cycle over groups ``(weight, n_streams)``, where each stream has ``weight`` (at least 1) subtasks.

    Streams are numbered in group order, and deadline ties go to the lower-numbered stream. Subtask IDs (``turn_no``)
    are assigned in stream order. Streams in a group share release times and deadlines, so no per-stream state is needed.
    """

    def __init__(self, groups: Sequence[tuple[int, int]]) -> None:
        self.groups = list(groups)
        *self.first_turns, self.length = accumulate(
            (weight * n_streams for weight, n_streams in groups), initial=0
        )

    def n_released(self, group: int, slot: int) -> int:
        """Return the number of subtasks released before ``slot`` for each stream in the group."""
        return -(-slot * self.groups[group][0] // self.length)

    def release(self, group: int, subtask: int) -> int:
        return subtask * self.length // self.groups[group][0]

    def deadline(self, group: int, subtask: int) -> int:
        return -(-(subtask + 1) * self.length // self.groups[group][0])

    def least_backlogs(self, start: int, stop: int) -> np.ndarray:
        """Return the suffix minimum of the backlog (released, pending subtasks) after each slot in ``[start, stop)``."""
        deltas = np.full(stop - start, -1, np.int64)
        deltas[0] -= start
        for group, (_, n_streams) in enumerate(self.groups):
            subtasks = range(
                self.n_released(group, start), self.n_released(group, stop)
            )
            deltas[0] += subtasks.start * n_streams
            deltas[
                [self.release(group, subtask) - start for subtask in subtasks]
            ] += n_streams
        return _suffix_min(deltas.cumsum())

    def play(self, start: int, stop: int, backlogs: dict[int, int]) -> Iterator[int]:
        """Yield the ID of the subtask scheduled in each slot in ``[start, stop)``.

        ``backlogs`` maps each group with a subtask released before ``start`` and due after it to the minimum backlog
        since that release. At most that many of the subtasks released by then can still be pending, and they are the
        ones with the lowest priority. This reconstructs the ready queue at ``start`` without replaying earlier slots.
        """
        ready_queue: list[list[int]] = []
        n_pending = 0
        active_subtasks = {
            group: self.n_released(group, start) - 1 for group in backlogs
        }
        for group, subtask in sorted(
            active_subtasks.items(), key=lambda item: self.release(*item)
        ):
            self._enqueue(ready_queue, group, subtask)
            n_pending += self.groups[group][1]
            while n_pending > backlogs[group]:
                n_pending -= _dequeue_streams(ready_queue, n_pending - backlogs[group])

        next_subtasks = (
            (group, self.n_released(group, start)) for group in range(len(self.groups))
        )
        release_queue = sorted(
            (self.release(group, subtask), group, subtask)
            for group, subtask in next_subtasks
        )
        for slot in range(start, stop):
            while release_queue[0][0] <= slot:
                _, group, subtask = release_queue[0]
                heapq.heapreplace(
                    release_queue,
                    (self.release(group, subtask + 1), group, subtask + 1),
                )
                self._enqueue(ready_queue, group, subtask)
            _, group, subtask, n_remaining = ready_queue[0]
            weight, n_streams = self.groups[group]
            yield self.first_turns[group] + (n_streams - n_remaining) * weight + subtask
            _dequeue_streams(ready_queue, 1)

    def _enqueue(self, ready_queue: list[list[int]], group: int, subtask: int) -> None:
        heapq.heappush(
            ready_queue,
            [self.deadline(group, subtask), group, subtask, self.groups[group][1]],
        )


def assign_cycle_slots(
    spark: SparkSession, cycle: ScheduleCycle, min_stretch: int = MIN_SEGMENT_LENGTH
) -> DataFrame:
    """Return the ``slot`` for each subtask ID (``turn_no``). The result does not depend on the segment length.

    The first pass computes backlogs, which depend only on release times. The second pass schedules each segment.
    """
    segment_length = max(
        min_stretch, len(cycle.groups), -(-cycle.length // get_num_splits(spark))
    )
    n_segments = -(-cycle.length // segment_length)
    n_partitions = max(
        1, min(n_segments, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    measure_backlogs = partial(_measure_backlogs, cycle=cycle, length=segment_length)
    backlogs = spark.range(0, n_segments, 1, n_partitions).mapInArrow(
        measure_backlogs, "stretch long, group long, backlog long"
    )
    backlogs = materialize(backlogs)
    segment_minima = np.array(
        [
            row.backlog
            for row in sorted(backlogs.where(col("group").isNull()).collect())
        ],
        np.int64,
    )
    segments = backlogs.repartition(n_partitions, "stretch").groupBy("stretch")
    segments = segments.agg(
        collect_list(when(col("group").isNotNull(), array("group", "backlog")))
    )
    return segments.mapInArrow(
        partial(
            _schedule_segments, cycle=cycle, length=segment_length, lows=segment_minima
        ),
        "turn_no long, slot long",
    )


def _measure_backlogs(
    batches: Iterator[pa.RecordBatch], cycle: ScheduleCycle, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's minimum backlog, overall and since each group's last release in the segment.

    The overall row has a null group. Per-group rows are emitted for each later segment that starts before the
    released subtask's deadline.
    """
    for segment in (
        segment for batch in batches for segment in batch["id"].to_pylist()
    ):
        start, stop = segment * length, min((segment + 1) * length, cycle.length)
        min_backlogs = cycle.least_backlogs(start, stop)
        rows = [(segment, None, min_backlogs[0])]
        for group in range(len(cycle.groups)):
            subtask = cycle.n_released(group, stop) - 1
            if (release := cycle.release(group, subtask)) >= start:
                segment_starts = range(stop, cycle.deadline(group, subtask), length)
                rows += [
                    (slot // length, group, min_backlogs[release - start])
                    for slot in segment_starts
                ]
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)],
            ["stretch", "group", "backlog"],
        )


def _schedule_segments(
    batches: Iterator[pa.RecordBatch],
    cycle: ScheduleCycle,
    length: int,
    lows: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, group_backlogs in zip(*batch.to_pydict().values()):
            start = segment * length
            stop = min((segment + 1) * length, cycle.length)
            min_backlogs = _suffix_min(lows[:segment])
            backlogs = {}
            for group, backlog in group_backlogs:
                next_segment = (
                    cycle.release(group, cycle.n_released(group, start) - 1) // length
                    + 1
                )
                backlogs[group] = (
                    min(backlog, int(min_backlogs[next_segment]))
                    if next_segment < segment
                    else backlog
                )
            subtasks = cycle.play(start, stop, backlogs)
            for batch_start in range(start, stop, _BATCH_ROWS):
                subtask_ids = np.fromiter(islice(subtasks, _BATCH_ROWS), np.int64)
                yield pa.record_batch(
                    {
                        "turn_no": subtask_ids,
                        "slot": batch_start + np.arange(len(subtask_ids)),
                    }
                )


def _dequeue_streams(ready_queue: list[list[int]], limit: int) -> int:
    """Dequeue up to ``limit`` streams from the highest-priority entry and return the number removed."""
    n_dequeued = min(limit, ready_queue[0][-1])
    ready_queue[0][-1] -= n_dequeued
    if not ready_queue[0][-1]:
        heapq.heappop(ready_queue)
    return n_dequeued


def _suffix_min(values: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(values[::-1])[::-1]
