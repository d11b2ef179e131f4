"""End-to-end tests for the corpus pipeline, running each stage on the output of the previous one."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table
from tidebook.llm.queries import read_table
from tidebook.llm.sequences import read_sequences, write_sequences
from tidebook.llm.tokens import resolve_tokenizer_path
from tidebook.plans.staging import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def land(lake, rows: list[tuple], labels: dict[int, int]) -> None:
    sources = ["large", "large", "small", None]
    records = [
        {
            "doc_id": i,
            "text": t,
            "source": sources[(i or 0) % 4],
            "n_chars": len(t or ""),
        }
        for i, t in rows
    ]
    lake.land("documents", arrow_table(SCHEMA, records))
    lake.land(
        "labels",
        arrow_table(
            "doc_id long, toxic int",
            [{"doc_id": i, "toxic": v} for i, v in labels.items()],
        ),
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, lake, tmp_path):
    rng = random.Random(9)
    # "zork" is a synthetic toxic term.
    texts = {
        i: random_text(rng, 60) + (" zork" if i % 10 == 0 else "") for i in range(300)
    }
    long_text = random_text(rng, 6000)
    passage = random_text(rng, 55)
    texts |= {
        301: long_text,
        302: long_text + " more",
        303: texts[1],
        304: passage,
        305: f"own words {passage} and more",
    }
    texts |= {
        306: " ".join(long_text.split()[:30]),
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    texts |= {309: " ".join(f"v{rng.randrange(10**5)}" for _ in range(200_000))}
    land(
        lake,
        [*texts.items(), (7, texts[7]), (None, "no id")],
        {i: int(i % 10 == 0) for i in range(200)},
    )

    docs_df = with_conflicting_columns(read_table(spark, lake.folder, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, lake.folder))
        assert output_df.dtypes == docs_df.dtypes
        assert_preserves_conflicting_columns(output_df)
        docs_df = output_df
        results = [
            *results,
            Counter(
                map(tuple, output_df.select("doc_id", "text", "n_chars").collect())
            ),
        ]
    non_toxic, deduplicated, trimmed, mixed = results

    assert texts.keys() - {row[0] for row in non_toxic} == set(range(0, 300, 10))
    assert sorted(row[0] for row in non_toxic - deduplicated) == [7, 302, 303, 401, 402]
    assert sorted(row[0] for row in deduplicated - trimmed) == [305, 306]
    assert list(trimmed - deduplicated) == [(305, "own words and more", 18)]
    assert mixed.keys() < trimmed.keys() and max(mixed.values()) > 1

    packed_df = materialize(corpus_pipeline.STAGES[-1][1](spark, docs_df, lake.folder))
    sequences = {
        row.sequence_id: row.ids
        for row in write_sequences(packed_df, f"{tmp_path}/sequences").collect()
    }
    pieces = packed_df.orderBy("piece").collect()
    actual = {}
    for row in pieces:
        ids = sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
        actual[row.doc_id, row.copy] = actual.get((row.doc_id, row.copy), b"") + ids
    assert len({(row.doc_id, row.copy, row.piece) for row in pieces}) == len(pieces)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = {}
    for (doc_id, text, _), num_copies in mixed.items():
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        ).tobytes()
        expected |= {(doc_id, copy): ids for copy in range(num_copies)}
    assert actual == expected and sum(map(len, sequences.values())) == sum(
        map(len, expected.values())
    )


@pytest.mark.parametrize("count", [0, 40])
def test_pipeline_handles_empty_labels_and_documents(spark, lake, tmp_path, count):
    land(lake, [(i, random_text(random.Random(i), 50)) for i in range(count)], {})
    packed_df = corpus_pipeline.run(spark, lake.folder, f"{tmp_path}/sequences")
    assert packed_df.columns == [
        "doc_id",
        "copy",
        "piece",
        "start",
        "length",
        "sequence_id",
        "offset",
        "ids",
        "ids_crc32",
    ]
    assert (
        packed_df.isEmpty()
        == read_sequences(spark, f"{tmp_path}/sequences").isEmpty()
        == (count == 0)
    )
