"""Each pipeline stage removes exactly the test cases injected for that stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from billsift.llm.queries import TOKENIZER_FILE, read_table
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

FOOTER = random_text("footer", 10)
ITEM = random_text("item", 25)


def write_tables(spark, folder, rows):
    docs = make_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n < 20)) for n in range(5, 90) if rows]
    make_df(spark, labels, LABELS_SCHEMA).toDF("doc_id", "toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, [(0, ITEM)] if rows else []).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    # "zorblax" is a made-up placeholder for a toxic word.
    rows = [(n, f"{random_text(n, 60)} zorblax") for n in range(20)] + [
        (n, random_text(n, 60)) for n in range(20, 100)
    ]
    rows += [(n, f"{random_text(n, 60)}\n{FOOTER}") for n in range(100, 106)]
    rows += [
        (200, random_text(20, 60)),
        (201, f"{random_text(21, 60)} more"),
        (300, f"{random_text(300, 60)} {ITEM}"),
    ]
    return write_tables(spark, tmp_path, rows + make_edge_case_documents())


def test_each_stage_removes_only_its_injected_cases(spark, planted, tokenizer_dir):
    docs, affected_ids_by_stage = read_table(spark, planted, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, planted).write.parquet(f"{planted}/{name}.parquet")
        stage_output = read_table(spark, planted, name)
        assert stage_output.schema == docs.schema
        affected_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in to_sorted_tuples(docs.exceptAll(stage_output), "doc_id")
        ]
        docs = stage_output
    assert affected_ids_by_stage == {
        "toxicity": list(range(20)),
        "line_dedup": list(range(100, 105)),
        "jaccard_join": [200, 201, 9050, 9051],
        "decontamination": [300],
    }
    assert to_sorted_tuples(docs.filter("doc_id = 100"), "text", "n_chars") == [
        (random_text(100, 60), len(random_text(100, 60)))
    ]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, planted)
    assert to_sorted_tuples(pieces.filter("start = 0"), "doc_id") == to_sorted_tuples(
        docs, "doc_id"
    )
    token_ids = np.frombuffer(
        b"".join(
            id_bytes
            for _, id_bytes in to_sorted_tuples(
                pieces.filter("doc_id = 9005"), "start", "ids"
            )
        ),
        "<u4",
    )
    assert Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE)).decode(
        token_ids[:-1].tolist()
    ) == random_text("long", 60_000)


def test_pipeline_runs_end_to_end_on_empty_tables(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert pieces.collect() == [] and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        pieces.columns
    )
