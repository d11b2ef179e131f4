"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables. All stages
but the last preserve the input columns, whatever their names. Any column may contain nulls, texts of any length are
processed without truncation, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from tidebook.llm.mixing import mix_sources, compute_source_rates
from tidebook.llm.queries import SEQUENCE_CAPACITY, read_table, build_training_pieces
from tidebook.llm.sequences import pack_pieces_with_duplicates, write_sequences
from tidebook.llm.simhash import drop_near_duplicates
from tidebook.llm.substring_dedup import remove_repeated_passages
from tidebook.llm.toxicity import drop_toxic, fit_toxicity
from tidebook.plans.staging import materialize_with_cleanup


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the documents listed in the `labels` table.

    A long text is dropped if any passage is toxic. Null text is scored as empty, rows with a null id are scored but not
    used for training, and duplicate rows get the same result. If there are no toxic labels, all documents are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null ids sort last, and only one copy of a duplicate row is kept. All null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier and update `n_chars`. Drop documents whose words are all removed.

    Earlier means a smaller id (nulls last) or an earlier position in the same text. Texts with nothing to remove,
    including null and blank ones, are left unchanged.
    """
    deduped_df = remove_repeated_passages(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, text_length).otherwise(F.col("n_chars")),
        )
    return restore_passthrough_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), docs.columns
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Copies share an id.

    Null is treated as a separate source, null text is sized as empty, and duplicate rows get the same number of copies.
    """
    return restore_passthrough_columns(
        mix_sources(
            alias_passthrough_columns(docs, "doc_id", "text", "source"),
            compute_source_rates(docs),
        ),
        docs.columns,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every piece of every row into sequences of at most 4,096 tokens, keeping each piece's token `ids`.

    Rows with a duplicate or null id are numbered by `copy`, so (doc_id, copy, piece) is a unique key. Null or empty
    text yields only the end-of-text token, and only texts too long for one sequence are split. Other columns are ignored.
    """
    return pack_pieces_with_duplicates(
        build_training_pieces(docs), SEQUENCE_CAPACITY
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared staging directory.

    If `output` is set, the final sequences are also written there, shuffled and ready for training.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    if output is not None:
        write_sequences(docs, output)
    return docs
