"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

The unit of work is a *segment*: a bounded run of one conversation's messages, stored in one row. Python receives only
a small integer code per message (see `tidebook.llm.turn_taking`), and the text stays in the JVM.

Most conversations fit in one segment and need one shuffle. Longer ones are split with a range sort, and their segments
are repaired in separate tasks with the same result. Each task needs two inputs: the cost of the rest of the
conversation from each grammar state, and the state in which the repair enters the segment. Both are (min, +) prefix
products over one small matrix per segment.
"""

import hashlib
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.frames import Batches, map_batches, ship_library_to_workers
from tidebook.llm.turn_taking import (
    AFTER_USER,
    EDIT_CODES,
    END,
    ROLE_INITIALS,
    START,
    NUM_STATES,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    Lattice,
)
from tidebook.plans.joins import lookup_join
from tidebook.plans.ranking import rank_within_group
from tidebook.plans.scans import with_columns_once
from tidebook.plans.staging import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Maximum text size per segment. A segment with a single message may exceed it.
SEGMENT_BYTES = 2**22

# Maximum number of matrices collected into one row when computing a prefix product.
SCAN_WIDTH = 256

_ZERO_COSTS = [0.0] * NUM_STATES
_MIN_PLUS_IDENTITY = np.where(np.eye(NUM_STATES), 0, np.inf)


def plan_repairs(
    messages: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 256
) -> DataFrame:
    """Compute repair plans (conv_id, segment, segments, edits) from messages (conv_id, turn, role, text).

    Messages are ordered by turn (nulls first), then role and text. A message's `fault` is the first that applies:
    `blank` if it is only whitespace, `duplicate` if its role and text appeared earlier, and `truncated` if it does not
    end in one of `.!?`, ignoring trailing whitespace. Blank and duplicate messages are always deleted. The role
    initials must then match `(s?(ua)+)?`. Ties between minimum-cost repairs go to the lexicographically smallest edits.

    `edits` lists the edits in order: the `edit` code (the initial of Delete, Insert, Keep or Rerole), its `cost`, and
    the message's `turn`, `role`, `new_role`, `text` and `fault`. `gaps` counts the turns missing just before the
    message, and `is_illegal` flags an invalid transition from the previous role. Inserted messages have empty text.

    A null role or text is treated as empty, and all rows with a null id form one conversation. Repeated rows count as
    duplicates, and text is never truncated. Other columns are ignored, and empty input produces no rows.
    `segment_rows` only controls how a long conversation's edits are split across rows.
    """
    if segment_rows < 1:
        raise ValueError("A segment must be able to hold a message")
    ship_library_to_workers(messages.sparkSession)
    string_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    key = F.struct(F.col("conv_id").alias("conv_id")).alias("key")
    normalized = messages.select(
        key, F.col("turn").cast("long").alias("turn"), *string_columns
    )

    stride_expr = f"greatest(1, least({segment_rows}, {SEGMENT_BYTES} div (max(octet_length(text)) + 1))) AS stride"
    sizes = (
        normalized.groupBy("key")
        .agg(F.count("*").alias("size"), F.expr(stride_expr))
        .filter("size > stride")
    )
    long_conversations = materialize(
        sizes.selectExpr("key", "stride", "(size + stride - 1) div stride AS segments")
    )
    if max_segments := long_conversations.agg(F.max("segments")).first()[0]:
        with_stride = lookup_join(normalized, long_conversations, ["key"])
        split_segments = _with_segment_context(
            materialize(_split_into_segments(with_stride.filter("stride IS NOT NULL"))),
            max_segments,
            costs,
        )
        segments = _to_single_segments(
            with_stride.filter("stride IS NULL")
        ).unionByName(split_segments)
    else:
        segments = _to_single_segments(normalized)

    steps_type = "array<struct<edit string, place int, state int, cost long>>"
    with_steps = segments.withColumn(
        "steps",
        _apply_lattice_udf(
            _compute_repair_steps, steps_type, costs, "entry", "costs_after"
        ),
    )
    return with_steps.select(
        "key.conv_id", "segment", "segments", _build_edits().alias("edits")
    )


def get_repaired_messages(repairs: DataFrame) -> DataFrame:
    """Return the repaired messages (conv_id, segment, place, turn, role, text, edit), indexed by segment and place."""
    exploded = repairs.select(
        "conv_id", "segment", F.posexplode(_non_delete_edits()).alias("place", "kept")
    )
    message_columns = ("kept.turn", "kept.new_role AS role", "kept.text", "kept.edit")
    return exploded.selectExpr("conv_id", "segment", "place", *message_columns)


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Summarize `plan_repairs` output per conversation: conv_id, the `COUNT_COLUMNS`, `audit` and `repaired_sha256`.

    `audit` concatenates the edit codes, and the digest covers the repaired `role:text` lines. Partial digests cannot be
    merged, so a long conversation's segments stream through one task, which retains their edit codes but not the text.
    """

    def sum_over_edits(value_expr: str) -> Column:
        return F.expr(
            f"aggregate(edits, 0L, (total, edit) -> total + coalesce(bigint({value_expr}), 0))"
        )

    count_exprs = (
        "edit.gaps",
        *(f"edit.fault = '{fault}'" for fault in FAULT_TYPES),
        "edit.is_illegal",
        "edit.cost",
    )
    lines = F.transform(
        _non_delete_edits(),
        lambda edit: F.concat(edit["new_role"], F.lit(":"), edit["text"]),
    )
    segment_reports = repairs.select(
        "conv_id",
        "segment",
        "segments",
        *(
            sum_over_edits(value_expr).alias(name)
            for name, value_expr in zip(COUNT_COLUMNS, count_exprs)
        ),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    single_segment = segment_reports.filter("segments = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    multi_segment = (
        segment_reports.filter("segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return single_segment.unionByName(
        map_batches(
            multi_segment, _merge_segments, single_segment.schema.toNullable().toDDL()
        )
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != "D")


def _merge_segments(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, segments in groupby(rows, lambda row: row["conv_id"].as_py()):
        counts = np.zeros((len(COUNT_COLUMNS), 1), np.int64)
        audit = []
        digest = hashlib.sha256()
        separator = b""
        for segment in segments:
            counts[:, 0] += [segment[name].as_py() for name in COUNT_COLUMNS]
            audit.append(segment["audit"].as_py())
            if lines := segment["lines"].as_py():
                digest.update(separator + lines)
                separator = b"\n"
        columns = [
            pa.repeat(segment["conv_id"], 1),
            *counts,
            ["".join(audit)],
            [digest.hexdigest()],
        ]
        yield pa.record_batch(
            columns, ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
        )


def _with_fault(message: Column, is_duplicate: Column) -> Column:
    """Add a `fault` field to a message struct (turn, role, text)."""
    trimmed = F.rtrim(message["text"], F.lit(" \t\n\v\f\r"))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    fault = (
        F.when(trimmed == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~is_complete, "truncated")
    )
    return message.withField("fault", fault)


def _to_single_segments(df: DataFrame) -> DataFrame:
    """Collect each short conversation into a single segment with no preceding or following context."""
    collected = df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")
    )
    collected = with_columns_once(
        collected,
        said=F.transform("messages", lambda message: message.dropFields("turn")),
    )

    def flag_fault(message: Column, index: Column) -> Column:
        return _with_fault(
            message, F.array_position("said", F.col("said")[index]) <= index
        )

    return with_columns_once(
        collected, checked=F.transform("messages", flag_fault)
    ).select(
        "key",
        F.lit(0).cast("long").alias("segment"),
        F.lit(1).cast("long").alias("segments"),
        F.col("checked").alias("messages"),
        F.lit(None).cast("struct<turn long, role string>").alias("previous"),
        F.lit(START).alias("entry"),
        F.lit(_ZERO_COSTS).alias("costs_after"),
    )


def _split_into_segments(df: DataFrame) -> DataFrame:
    """Split long conversations into (key, segment, segments, messages). Partition id breaks ties between duplicates."""
    ranked = rank_within_group(
        df.withColumn("task", F.spark_partition_id()),
        ["key"],
        ["turn", "role", "text", "task"],
    )
    ranked = ranked.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_keys = ["key", "role", "digest"]
    duplicates = (
        ranked.groupBy(*dedup_keys)
        .agg(F.min("place").alias("first"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    message = _with_fault(
        F.struct("turn", "role", "text"), F.col("place") > F.col("first")
    ).alias("message")
    return (
        lookup_join(ranked, duplicates, dedup_keys)
        .groupBy("key", F.expr("(place - 1) div stride AS segment"), "segments")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", message)))["message"].alias(
                "messages"
            )
        )
    )


def _with_segment_context(
    segments: DataFrame, max_segments: int, costs: EditCosts
) -> DataFrame:
    """Add each segment's suffix costs (`costs_after`), `entry` state, and the `previous` message's turn and role."""
    join_keys = ["key", "segment"]
    matrix_type = "array<array<double>>"
    cost_matrix = _apply_lattice_udf(
        lambda lattice: _to_arrow_matrices(lattice.crossing_costs()), matrix_type, costs
    )
    backward = segments.select(
        *join_keys,
        F.expr("segments - 1 - segment AS step"),
        cost_matrix.alias("matrix"),
    )
    suffix_costs = _with_prefix_product(
        materialize(backward), _ZERO_COSTS, max_segments
    ).selectExpr(*join_keys, "vector AS costs_after")
    suffix_costs = materialize(suffix_costs)

    exit_matrix = _apply_lattice_udf(
        _compute_exit_matrices, matrix_type, costs, "costs_after", kinds=F.col("kinds")
    )
    forward = segments.select(*join_keys, _message_kinds().alias("kinds")).join(
        suffix_costs, join_keys
    )
    forward = materialize(
        forward.select(
            *join_keys,
            "costs_after",
            F.col("segment").alias("step"),
            exit_matrix.alias("matrix"),
        )
    )
    entry_vectors = _with_prefix_product(
        forward, _MIN_PLUS_IDENTITY[START].tolist(), max_segments
    )
    entry_states = entry_vectors.selectExpr(
        *join_keys, "int(array_position(vector, 0D) - 1) AS entry", "costs_after"
    )

    last_message = F.struct(
        *(F.element_at(f"messages.{name}", -1).alias(name) for name in ("turn", "role"))
    )
    previous = segments.select(
        "key", F.expr("segment + 1 AS segment"), last_message.alias("previous")
    )
    return segments.join(entry_states.join(previous, join_keys, "left"), join_keys)


def _with_prefix_product(
    df: DataFrame, start: list[float], num_steps: int
) -> DataFrame:
    """Add a `vector` column to rows (key, step, matrix): the (min, +) product of `start` and all earlier matrices.

    Steps are zero-based. Each block of steps is reduced to one matrix, and the block products are scanned recursively.
    """

    def min_plus_multiply(vector: Column, matrix: Column) -> Column:
        return F.transform(
            vector,
            lambda _, j: F.array_min(
                F.zip_with(vector, matrix, lambda v, row: v + row[j])
            ),
        )

    def append_product(acc: Column, matrix: Column) -> Column:
        return F.array_append(acc, min_plus_multiply(F.element_at(acc, -1), matrix))

    matrices = F.sort_array(F.collect_list(F.struct("step", "matrix")))["matrix"].alias(
        "matrices"
    )
    blocks = (
        df.groupBy("key", F.expr(f"step div {SCAN_WIDTH} AS run"))
        .agg(matrices)
        .withColumnRenamed("run", "step")
    )
    if num_steps <= SCAN_WIDTH:
        blocks = blocks.withColumn("vector", F.lit(start))
    else:
        product = F.aggregate(
            "matrices",
            F.lit(_MIN_PLUS_IDENTITY.tolist()),
            lambda a, b: F.transform(a, lambda v: min_plus_multiply(v, b)),
        )
        blocks = _with_prefix_product(
            materialize(blocks.withColumn("matrix", product)),
            start,
            -(-num_steps // SCAN_WIDTH),
        )
    vectors = F.slice(
        F.aggregate("matrices", F.array("vector"), append_product),
        1,
        F.size("matrices"),
    )
    exploded = blocks.select(
        "key", "step", F.posexplode(vectors).alias("place", "vector")
    )
    return df.join(
        exploded.selectExpr("key", f"step * {SCAN_WIDTH} + place AS step", "vector"),
        ["key", "step"],
    )


def _message_kinds() -> Column:
    """Encode a segment's messages as the integer codes used by `Lattice`."""

    def encode_message(message: Column) -> Column:
        role = F.array_position(
            F.lit(list(ROLE_INITIALS)), F.substring(message["role"], 1, 1)
        )
        fault = message["fault"]
        return role + F.when(fault.isNull(), 0).when(
            fault == "truncated", TRUNCATED
        ).otherwise(UNUSABLE)

    end_marker = F.array_repeat(F.lit(END), F.expr("int(segment = segments - 1)"))
    return F.concat(F.transform("messages", encode_message), end_marker).cast(
        "array<tinyint>"
    )


def _apply_lattice_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    costs: EditCosts,
    *extra_columns: str,
    kinds: Column | None = None,
) -> Column:
    """Apply `func` as an Arrow UDF to the lattice of each batch of segments, along with any extra columns."""

    @F.arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(columns[0].value_lengths().to_numpy())
        return func(
            Lattice(columns[0].flatten().to_numpy(), offsets, costs), *columns[1:]
        )

    return apply(_message_kinds() if kinds is None else kinds, *extra_columns)


def _to_arrow_matrices(values: np.ndarray) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(values.ravel(), NUM_STATES)
    return pa.FixedSizeListArray.from_arrays(rows, NUM_STATES).cast(
        pa.list_(pa.list_(pa.float64()))
    )


def _compute_exit_matrices(lattice: Lattice, costs_after: pa.Array) -> pa.Array:
    """Build each segment's transition matrix, mapping every entry state to its repair's exit state at zero cost."""
    suffix_costs = costs_after.flatten().to_numpy().reshape(-1, NUM_STATES)
    repairs = (
        lattice.cheapest_steps(np.full(len(suffix_costs), entry), suffix_costs)
        for entry in range(NUM_STATES)
    )
    return _to_arrow_matrices(
        np.stack(
            [
                _MIN_PLUS_IDENTITY[steps.states[steps.offsets[1:] - 1]]
                for steps in repairs
            ],
            axis=1,
        )
    )


def _compute_repair_steps(
    lattice: Lattice, entries: pa.Array, costs_after: pa.Array
) -> pa.Array:
    steps = lattice.cheapest_steps(
        entries.to_numpy(), costs_after.flatten().to_numpy().reshape(-1, NUM_STATES)
    )
    fields = {
        "edit": pa.array(list(EDIT_CODES)).take(steps.edits),
        "place": steps.places.astype(np.int32),
        "state": steps.states.astype(np.int32),
        "cost": steps.costs,
    }
    return pa.ListArray.from_arrays(
        steps.offsets, pa.record_batch(fields).to_struct_array()
    )


def _build_edits() -> Column:
    """Combine a segment's `steps` with their messages into edit structs, dropping the end-of-conversation step."""

    def to_edit_struct(step: Column) -> Column:
        message = F.when(step["edit"] != "I", F.get("messages", step["place"]))
        previous_in_segment = F.get("messages", step["place"] - 1).dropFields(
            "text", "fault"
        )
        previous = F.when(step["place"] == 0, F.col("previous")).otherwise(
            previous_in_segment
        )
        transition = F.concat(
            F.substring(previous["role"], 1, 1), F.substring(message["role"], 1, 1)
        )
        expected_role = F.when(step["state"] == AFTER_USER, "user").otherwise(
            "assistant"
        )
        return F.struct(
            step["edit"].alias("edit"),
            step["cost"].alias("cost"),
            message["turn"].alias("turn"),
            message["role"].alias("role"),
            F.when(step["edit"] == "K", message["role"])
            .when(step["edit"] != "D", expected_role)
            .alias("new_role"),
            F.coalesce(message["text"], F.lit("")).alias("text"),
            message["fault"].alias("fault"),
            F.greatest(message["turn"] - previous["turn"] - 1, F.lit(0)).alias("gaps"),
            F.coalesce(~transition.isin("su", "ua", "au"), F.lit(False)).alias(
                "is_illegal"
            ),
        )

    edit_steps = F.filter(
        "steps",
        lambda step: (step["edit"] == "I") | (step["place"] < F.size("messages")),
    )
    return F.transform(edit_steps, to_edit_struct)
