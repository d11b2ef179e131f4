"""Credential detection using regex patterns and compression-based novelty scores.

Three patterns match the common formats. They miss keys stored under other names or in headers, URLs and key files,
and cannot distinguish a key from a placeholder. Every string in such a sensitive context is therefore also a
*candidate*, and is reported as `novel` if a compressor primed with the surrounding text and the corpus's identifiers
cannot compress it (`tidebook.llm.novelty`). The scan runs in a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    alias_passthrough_columns,
    apply_text_udf,
    ensure_min_parallelism,
    restore_passthrough_columns,
    sanitized_text,
)
from tidebook.llm.novelty import IdentifierDictionary

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"
SECRET_KINDS = (*PATTERN_KINDS, NOVEL_KIND)

# Per kind: a regex that captures the secret, the minimum secret length, and a prefilter that every hit must match.
_CREDENTIAL_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_PATTERNS = {
    "assign": (
        rf"""(?i:{_CREDENTIAL_NAME_PATTERN})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        f"(?i){_CREDENTIAL_NAME_PATTERN}",
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20, "AKIA[A-Z0-9]{16}"),
    "hex": ("([0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
}

# Keywords that appear in credential names, and the key prefixes used by well-known services.
_SENSITIVE_WORD_PATTERN = (
    "auth|cookie|credential|key|pass|private|pwd|salt|secret|session|signature|token"
)
_KEY_PREFIX_PATTERN = (
    "AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-|xox[abprs]-"
)

# Sensitive contexts. Each has a regex that captures the candidate, and a prefilter that every hit must match.
_VALUE_PATTERN = r"[A-Za-z0-9+/_.~-]++={0,2}"
_CONTEXT_PATTERNS = (
    (
        rf"""(?i:{_SENSITIVE_WORD_PATTERN})[\w.-]{{0,40}}+["'\]]{{0,2}}[ \t]*+(?::=|=>|[:=(>]|(?<=["']),|is )[ \t]*+"""
        rf"""[bru]?["'`]?((?<=["'`])[!#-&(-_a-~]++(?=["'`])|(?<!\w){_VALUE_PATTERN})""",
        f"(?i){_SENSITIVE_WORD_PATTERN}",
    ),
    (
        rf"""--[\w-]{{0,20}}?(?i:{_SENSITIVE_WORD_PATTERN})[\w-]{{0,20}}+ ++["']?({_VALUE_PATTERN})""",
        "--",
    ),
    (rf"\b(?:Bearer|Basic) ++({_VALUE_PATTERN})", "Bearer |Basic "),
    (r"://[^\s:/@]*+:([!-.0-?A-~]++)@", "://"),
    (
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=]++(?:\r?\n[A-Za-z0-9+/=]++)*+)",
        "PRIVATE KEY-----",
    ),
    (rf"(?<![\w-])((?:{_KEY_PREFIX_PATTERN}){_VALUE_PATTERN})", _KEY_PREFIX_PATTERN),
)

# Multi-word identifiers (snake_case, camelCase or UPPER_CASE) and their words. Random keys do not have this format.
_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z][a-z]{1,23}+(?:(?:_[A-Za-z]|[A-Z])[a-z]{1,23}+)++"
    r"|[A-Z]{2,24}+(?:_[A-Z]{2,24}+)++)(?![A-Za-z0-9+/])"
)
_IDENTIFIER_WORD_PATTERN = "[A-Za-z][a-z]{2,}|[A-Z]{3,}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "novelty": pa.float64(),
    }
)


@dataclass(frozen=True)
class Scan:
    """Secret scan configuration.

    A candidate is novel if it has at least `min_length` characters and needs at least `min_bits` bits per character,
    given `context` characters on each side.

    An `assign` span covers the assigned value. With `whole_matches`, it starts at the matched name, such as `token`.
    """

    min_length: int = 12
    min_bits: float = 5.75
    context: int = 512
    whole_matches: bool = False


def fit_identifier_dictionary(
    documents: DataFrame, max_words: int = 1024
) -> IdentifierDictionary:
    """Build a dictionary of the top `max_words` identifier words by document frequency, breaking ties alphabetically.

    All texts are scanned in full, including duplicates. If there are no identifiers, only the built-in words are used.
    """
    texts = ensure_min_parallelism(documents.select(sanitized_text()))
    identifiers = F.array_join(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_IDENTIFIER_PATTERN), 0)),
        " ",
    )
    words = F.transform(
        F.regexp_extract_all(identifiers, F.lit(_IDENTIFIER_WORD_PATTERN), 0),
        lambda word: F.lower(word),
    )
    counts = (
        texts.select(F.explode_outer(F.array_distinct(words)).alias("word"))
        .dropna()
        .groupBy("word")
        .count()
    )
    return IdentifierDictionary.of(
        [
            row.word
            for row in counts.orderBy(F.desc("count"), "word")
            .limit(max_words)
            .collect()
        ]
    )


def scan_secrets(
    documents: DataFrame, dictionary: IdentifierDictionary, config: Scan = Scan()
) -> DataFrame:
    """Scan each text in full and add `secrets`, an array of (kind, start, end, novelty) spans.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `SECRET_KINDS` order. Spans of
    the same kind never overlap, but different kinds may: a pattern match that is also novel is listed under both. Only
    novel spans have a `novelty`, in bits per character. Repeating a secret within or across texts does not prevent its
    detection.

    Empty and null texts have no spans, and an invalid UTF-8 byte counts as one character. Ids are ignored, so duplicate
    rows get identical results. An existing `secrets` column is replaced, all other columns pass through, and empty
    input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_secrets(texts, dictionary, config), pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind string, start int, end int, novelty double>>"
    secrets = apply_text_udf(
        documents.sparkSession, scan_batch, return_type, sanitized_text()
    )
    scanned_df = ensure_min_parallelism(
        alias_passthrough_columns(documents, "text")
    ).withColumn("secrets", secrets)
    return restore_passthrough_columns(
        scanned_df, documents.columns, secrets=F.col("secrets")
    )


def redact_secrets(
    documents: DataFrame,
    dictionary: IdentifierDictionary,
    config: Scan = Scan(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each `scan_secrets` span with `mask`, merging overlapping spans. Texts without secrets are unchanged."""

    def mask_spans(text: str, spans: list[tuple]) -> str:
        parts, last_end = [], 0
        for _, start, end, _ in spans:
            if start >= last_end:
                parts += [text[last_end:start], mask]
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, find_secrets(texts, dictionary, config))
        return pa.array(
            [
                mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    redacted_text = apply_text_udf(
        documents.sparkSession, redact_batch, "string", sanitized_text()
    )
    redacted_df = ensure_min_parallelism(
        alias_passthrough_columns(documents, "text")
    ).withColumn("changed", redacted_text)
    return restore_passthrough_columns(
        redacted_df, documents.columns, text=F.coalesce("changed", "text")
    )


def find_secrets(
    texts: pa.Array, dictionary: IdentifierDictionary, config: Scan = Scan()
) -> list[list[tuple]]:
    """Return the secret spans for each text in a batch."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length, prefilter) in _PATTERNS.items():
        for row, match in _iter_matches(texts, pattern, prefilter):
            if len(match[1]) >= min_length:
                spans[row].append(
                    (kind, *match.span(0 if config.whole_matches else 1), None)
                )

    text, last_row, last_end = "", None, 0
    candidates = {
        (row, *match.span(1))
        for rule in _CONTEXT_PATTERNS
        for row, match in _iter_matches(texts, *rule)
    }
    for row, start, end in sorted(
        candidates, key=lambda candidate: (*candidate[:2], -candidate[2])
    ):
        if row != last_row:
            text = texts[row].as_py()
            last_row = row
            last_end = 0
        value = text[start:end].rstrip(".")
        if start >= last_end and len(value) >= config.min_length:
            novelty = dictionary.bits_per_character(
                value, _extract_context(text, start, value, config.context)
            )
            if novelty >= config.min_bits:
                last_end = start + len(value)
                spans[row].append((NOVEL_KIND, start, last_end, novelty))
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _iter_matches(
    texts: pa.Array, pattern: str, prefilter: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for each match of `pattern`. The faster `prefilter` search skips most texts."""
    search = re.compile(pattern, re.ASCII).finditer
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        yield from ((row, match) for match in search(texts[row].as_py()))


def _extract_context(text: str, start: int, value: str, context_size: int) -> str:
    """Return the text on both sides of `value` with its copies blanked out, including partial ones at the edges."""
    end = start + len(value)
    padded_size = context_size + len(value)
    blank = " " * len(value)
    before = text[max(start - padded_size, 0) : start].replace(value, blank)
    after = text[end : end + padded_size].replace(value, blank)
    return after[:context_size] + before[max(len(before) - context_size, 0) :]
