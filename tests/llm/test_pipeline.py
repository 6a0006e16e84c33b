"""End-to-end tests for the corpus pipeline, using a corpus seeded with known bad records."""

from __future__ import annotations

import corpus_pipeline
from storeflow.llm.documents import read_table
from storeflow.toolkit.scratch import materialize
from tests.llm.corpus import (
    make_toxic_text,
    make_text,
    make_symbol_heavy_text,
    write_corpus,
)
from tests.support import to_tuples


def test_each_stage_removes_expected_documents(frame, tmp_path):
    clean = {
        n: "\n".join(make_text(15, (n, line)) for line in range(4)) for n in range(100)
    }
    toxic = {n: make_toxic_text(60, n) for n in range(100, 130)}
    low_quality = {n: make_symbol_heavy_text(60, n) for n in range(130, 150)}
    single_line = make_text(50, "one line")
    edge_cases = {
        200: None,
        201: "",
        202: clean[0],
        203: single_line,
        204: single_line.replace("k", "K"),
        None: make_text(60, "no id"),
    }
    texts = [*(clean | toxic | low_quality | edge_cases).items(), (5, clean[5])]
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in range(150) if n % 10
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [(n, text, "en", None, text and len(text) or 0) for n, text in texts],
        labels,
    )
    spark = frame("unused int", []).sparkSession
    docs_df = read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS kept", "3 AS row", "4 AS `a.b`"
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(dict(texts))

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, (toxic, [*low_quality, 200, 201], [], [204]), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining_ids -= set(dropped_ids)
        assert docs_df.dtypes == expected_dtypes, name
        assert {row[0] for row in to_tuples(docs_df)} == remaining_ids, name
    for doc_id, text in ((0, clean[0]), (202, "")):
        assert (doc_id, text, "en", None, len(text), 1, 2, 3, 4) in to_tuples(docs_df)
    packed_doc_ids = to_tuples(
        pack_stage(spark, docs_df, corpus_dir).filter("start = 0").select("doc_id")
    )
    assert len(packed_doc_ids) == len(remaining_ids) and set(packed_doc_ids) == set(
        zip(remaining_ids)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []
