"""Table-level jobs that run the corpus operators with production parameters.

Each job takes a SparkSession and a directory containing the tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, toxic), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id, turn, role, text). When
an operator returns text or token ids, most jobs output checksums instead, which is enough to audit or compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.conversations import (
    plan_repairs,
    build_repair_report,
    get_repaired_messages,
)
from tidebook.llm.divergence import (
    find_distinctive_terms,
    compute_source_divergences,
    compute_term_distributions,
)
from tidebook.llm.embedding_dedup import group_embeddings
from tidebook.llm.frames import text_bytes
from tidebook.llm.language_model import fit_language_model, score_texts
from tidebook.llm.mixing import mix_sources, compute_source_rates
from tidebook.llm.packing import SequenceCapacity, tokenize_into_pieces, pack_pieces
from tidebook.llm.secret_scan import (
    NOVEL_KIND,
    PATTERN_KINDS,
    Scan,
    fit_identifier_dictionary,
    redact_secrets,
    scan_secrets,
)
from tidebook.llm.sharding import assign_shards
from tidebook.llm.simhash import find_near_duplicate_groups
from tidebook.llm.substring_dedup import remove_repeated_passages
from tidebook.llm.token_files import read_token_files, write_token_files
from tidebook.llm.tokens import resolve_tokenizer_path
from tidebook.llm.top_k import build_index, quantize, search
from tidebook.llm.toxicity import fit_toxicity, score_toxicity
from tidebook.plans.staging import new_staging_path, materialize
from tidebook.session import apply_default_settings

SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)

# Sampling weight multipliers for sources that should be upsampled or downsampled in the mix.
SOURCE_BOOSTS = {"src1": 4.0, "src2": 2.0, "src3": 0.5, "src4": 0.25}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Every job calls this first, so it also applies the session's default resource settings."""
    apply_default_settings(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag rows whose `doc_id` hashes to the holdout fold, one of `num_folds`. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 2,
        F.lit(False),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a log-bilinear model and a unigram baseline, both trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(7).alias("held_out"), "text"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    scores = score_texts(documents, model).withColumn(
        "train_tokens", F.lit(model.total).cast("long")
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as rANS-encoded token ids, then read it back and return each document's offset and checksum."""
    path = output or new_staging_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=0
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98.

    `audited_recall` is measured on the `audited_vectors` probes that have a true match, and is null if there are none.
    """
    groups = group_embeddings(read_table(spark, data_dir, "embeddings"))
    recall = F.lit(groups.audit.recall).cast("double")
    num_probes = F.lit(groups.audit.linked_probes).cast("long")
    return groups.members.withColumns(
        {"audited_recall": recall, "audited_vectors": num_probes}
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k other embeddings by inner product for each `vec_id` divisible by `query_every`."""
    vectors = materialize(quantize(read_table(spark, data_dir, "embeddings")))
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards using the `rows` balancing policy: row counts differ by at most one.

    With bounded loads, the assignment depends on the whole dataset and not just the id, so `grown_shard` is null.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(documents, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, and return each document's word counts and a hash of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in a training sequence."""
    return tokenize_into_pieces(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        1,
        SEQUENCE_CAPACITY.tokens,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few training sequences as possible, and return each piece's checksum and position."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out(4))
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out(4).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by its boost and the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_source_rates(documents, boosts=SOURCE_BOOSTS))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within a Hamming distance of three."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_divergence_audit(
    spark: SparkSession, data_dir: str, top_terms: int = 200
) -> DataFrame:
    """For each language and source, rank the other sources by divergence and rank its overrepresented terms."""
    distributions = compute_term_distributions(read_table(spark, data_dir, "documents"))
    pairs = compute_source_divergences(distributions).selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    distinctive_terms = find_distinctive_terms(distributions, top_terms)
    return pairs.union(
        distinctive_terms.selectExpr(
            "lang", "source", "'term' AS part", "term AS item", "value", "rank"
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and a hash of the pattern-matched spans.

    Pattern spans cover the whole match, so an assignment runs from its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(
        documents, fit_identifier_dictionary(documents), Scan(whole_matches=True)
    ).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != NOVEL_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(NOVEL_KIND),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact all detected secrets in the documents."""
    documents = read_table(spark, data_dir, "documents")
    return redact_secrets(documents, fit_identifier_dictionary(documents))


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors in each conversation and list the minimum-cost edits that make its roles alternate."""
    return build_repair_report(
        plan_repairs(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages of every conversation after applying its minimum-cost repair."""
    return get_repaired_messages(
        plan_repairs(read_table(spark, data_dir, "conversations"))
    )
