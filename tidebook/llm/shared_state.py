"""Distributed training passes over dense model state that is stored in a table and never collected to the driver.

The state is a float32 matrix with one column per coordinate, stored in column chunks. In each pass, the shuffle that
partitions the examples also replicates the full state to every task. The task outputs are then summed and merged
into the state chunk by chunk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import Batches, Columns, map_batches, map_columns
from tidebook.plans.staging import materialize

COLUMNS_PER_CHUNK = 2**15

_CHUNK_SCHEMA = "piece int, numbers binary"


@dataclass(frozen=True)
class SharedState:
    """A matrix stored as (piece, numbers) chunks. Its width is a multiple of the chunk size; missing chunks are zero."""

    pieces: DataFrame
    height: int
    width: int

    @classmethod
    def zeros(cls, spark: SparkSession, height: int, min_width: int) -> "SharedState":
        empty_df = (
            spark.range(0).selectExpr("0 AS piece", "binary('') AS numbers").limit(0)
        )
        return cls(
            empty_df, height, -(-min_width // COLUMNS_PER_CHUNK) * COLUMNS_PER_CHUNK
        )

    def after_pass(
        self,
        examples: DataFrame,
        num_tasks: int,
        train_fn: Callable[[np.ndarray, Batches], np.ndarray],
        merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> "SharedState":
        """Run one training pass across `num_tasks` tasks and return the updated state.

        Each task calls `train_fn(state, examples)`, which must return a matrix as wide as the state. The `draw` column
        determines each example's task and sort order. `merge_fn` receives a state chunk and the corresponding chunk of
        the summed task outputs.
        """
        height, width = self.height, self.width

        def train_partition(batches: Batches) -> Batches:
            state = np.zeros((height, width), np.float32)

            def load_state_and_yield_examples() -> Batches:
                for batch in batches:
                    num_state_rows = len(batch) - batch["piece"].null_count
                    for chunk_id, numbers in zip(
                        batch["piece"][:num_state_rows].to_pylist(), batch["numbers"]
                    ):
                        state[:, chunk_id * COLUMNS_PER_CHUNK :][
                            :, :COLUMNS_PER_CHUNK
                        ] = _decode_matrix(numbers)
                    if num_state_rows < len(batch):
                        yield batch[num_state_rows:]

            example_batches = load_state_and_yield_examples()
            update = train_fn(
                state, chain(list(islice(example_batches, 1)), example_batches)
            )
            for chunk_id, numbers in enumerate(
                np.hsplit(update, width // COLUMNS_PER_CHUNK)
            ):
                yield _row(chunk_id, numbers)

        def merge_chunk(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("task")
            num_state_rows = rows["task"].null_count
            matrices = list(map(_decode_matrix, rows["numbers"]))
            state = (
                matrices.pop()
                if num_state_rows
                else np.zeros((height, COLUMNS_PER_CHUNK), np.float32)
            )
            return pa.Table.from_batches(
                [_row(rows["piece"][0].as_py(), merge_fn(state, sum(matrices)))]
            )

        replicated_state = self.pieces.withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
        )
        assigned_examples = examples.withColumn(
            "task", F.pmod("draw", F.lit(num_tasks)).cast("int")
        )
        inputs = replicated_state.unionByName(
            assigned_examples, allowMissingColumns=True
        ).repartitionById(num_tasks, "task")
        updates = map_batches(
            inputs.sortWithinPartitions(F.asc_nulls_first("draw")),
            train_partition,
            _CHUNK_SCHEMA,
        )
        chunks = updates.withColumn("task", F.spark_partition_id()).unionByName(
            self.pieces, allowMissingColumns=True
        )
        return replace(
            self,
            pieces=materialize(
                chunks.groupBy("piece").applyInArrow(merge_chunk, _CHUNK_SCHEMA)
            ),
        )

    def fetch(
        self, select_fn: Callable[[np.ndarray, np.ndarray], Columns], schema: str
    ) -> pa.Table:
        """Apply `select_fn(coordinates, values)` to each chunk and collect the result, which should be small."""

        def select_rows(batches: Batches) -> Iterator[Columns]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                yield select_fn(
                    row["piece"].as_py() * COLUMNS_PER_CHUNK
                    + np.arange(COLUMNS_PER_CHUNK),
                    _decode_matrix(row["numbers"]),
                )

        return map_columns(self.pieces, select_rows, schema).toArrow()


def _decode_matrix(numbers: pa.Scalar) -> np.ndarray:
    return np.frombuffer(numbers.as_buffer(), np.float32).reshape(-1, COLUMNS_PER_CHUNK)


def _row(chunk_id: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "piece": pa.array([chunk_id], pa.int32()),
            "numbers": [numbers.astype(np.float32).tobytes()],
        }
    )
