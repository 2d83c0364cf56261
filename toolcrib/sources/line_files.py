"""Write encoded lines to a mounted disk from within a task. This module is pickled by value and sent to executors."""

import os
from collections.abc import Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext


def write_lines(
    batches: Iterator[pa.RecordBatch], folder: str, header: bytes, lines_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Write each ``line`` to its ``subfolder``, with file names that sort in line order. Yields nothing.

    Each file stays hidden until it is complete, and a retried task overwrites the files from its previous attempt.
    """
    task_context = TaskContext.get()
    file_counter = count()
    rows = (
        row
        for batch in batches
        for row in zip(
            *[column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
    )
    for subfolder, group in groupby(rows, itemgetter(0)):
        output_folder = os.path.join(folder, subfolder)
        lines = map(itemgetter(1), group)
        temp_path = os.path.join(
            output_folder, f".attempt-{task_context.taskAttemptId()}"
        )
        os.makedirs(output_folder, exist_ok=True)
        for first_line in lines:
            with open(temp_path, "wb") as file:
                file.writelines(
                    chain([header, first_line], islice(lines, lines_per_file - 1))
                )
            os.replace(
                temp_path,
                os.path.join(
                    output_folder,
                    f"part-{task_context.partitionId():07d}-{next(file_counter):09d}.csv",
                ),
            )
    yield from ()
