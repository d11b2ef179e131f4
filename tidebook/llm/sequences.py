"""Pack a mixed corpus into training sequences and store their token ids in training order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.packing import SequenceCapacity, assemble_sequences, pack_pieces
from tidebook.plans.ranking import rank_within_group
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication

SEQUENCES_LAYOUT = Layout(
    "sequences",
    "sequence_id long, doc_ids array<long>, lengths array<long>, ids binary",
    sort_by=("sequence_id",),
    total_order=True,
)


def pack_pieces_with_duplicates(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Run `pack_pieces` on `tokenize_into_pieces` output that may contain duplicate documents.

    `copy` numbers the duplicates of each id from 0, so (doc_id, copy, piece) is a unique key even for a null id. Token
    ids stay in staging and are only joined back once every piece has been assigned a position.
    """
    staged_df = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    ranked_df = rank_within_group(
        staged_df.select("doc_id", "piece", "length", "row"),
        ["doc_id", "piece"],
        ["row"],
    )
    assignments_df = pack_pieces(
        ranked_df.selectExpr("row", "length", "place - 1 AS copy"), capacity
    ).drop("length")
    return staged_df.join(assignments_df, "row").select(
        "doc_id", "copy", "piece", "start", "length", "sequence_id", "offset", "ids"
    )


def write_sequences(packed_df: DataFrame, path: str) -> DataFrame:
    """Publish the sequences of packed pieces at `<path>/version=current`, in place of earlier ones, and return them.

    The files are in the order of `sequence_id`, which is a shuffle. `lengths` gives each document's share of `ids`.
    """
    return Publication(packed_df.sparkSession, path, SEQUENCES_LAYOUT).replace(
        assemble_sequences(packed_df)
    )


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the most recently published sequences at `path`."""
    return Publication(spark, path, SEQUENCES_LAYOUT).read()
