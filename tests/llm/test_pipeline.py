from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopweave.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from shopweave.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import prose, table
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows, labels, benchmark_items):
    document_rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
    ]
    table(spark, DOCUMENT_SCHEMA, document_rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, LABEL_SCHEMA, labels).write.parquet(f"{output_dir}/labels.parquet")
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


@pytest.fixture
def planted(spark, space, chance):
    """Write labelled documents, one test case per stage and edge cases; return texts by doc_id."""
    labels = [(doc_id, int(doc_id % 5 == 4)) for doc_id in range(200)]
    texts = {
        doc_id: (insulting if toxic else prose)(chance, 150) for doc_id, toxic in labels
    }
    benchmark_text = prose(chance, 40)
    texts |= {
        300: insulting(chance, 150),
        301: texts[0].replace(" ", "\n"),
        302: f"{prose(chance, 100)}|{texts[1][:400]}",
        303: f"{prose(chance, 100)} {benchmark_text}",
        304: prose(chance, 20_000),
        305: None,
        306: "",
        None: texts[2],
    }
    write_tables(
        spark,
        space.folder,
        [*texts.items(), (3, texts[3])],
        labels,
        [(1, benchmark_text)],
    )
    return texts


def test_each_stage_removes_only_expected_content(spark, space, planted):
    docs_df = spark.read.parquet(space.path("documents.parquet"))
    columns, expected = docs_df.columns, dict(planted)
    dropped_ids_by_stage = [[300, *range(4, 200, 5)], [301, 306], [], [303]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, space.folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            expected[302] = expected[302][:-400]
        assert docs_df.columns == columns
        assert dict(collect_sorted_rows(docs_df, "doc_id", "text")) == expected
    assert docs_df.count() == len(expected)
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.run(spark, space.folder)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
    token_bytes = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            packed_df.filter("doc_id = 304"), "piece", "token_ids"
        )
    )
    decode = Tokenizer.from_file(resolve_tokenizer_path()).decode
    assert (
        decode(np.frombuffer(token_bytes, TOKEN_ID_DTYPE)[:-1].tolist())
        == expected[304]
    )


def test_empty_input_produces_empty_output(spark, space):
    write_tables(spark, space.folder, [], [], [])
    assert corpus_pipeline.run(spark, space.folder).collect() == []
