import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    are_similar,
    brute_force_components,
    make_documents_df,
    has_other_columns,
    edge_case_rows,
    shingles,
)
from tests.support import collect_by_key, collect_rows
from tripsieve.llm import queries
from tripsieve.llm.tokens import get_vocabulary_path

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_packs_filtered_deduplicated_and_redacted_documents(spark, data_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_key(
            queries.table(spark, data_dir, "documents"), "doc_id"
        ).items()
    }
    accepted_ids = [
        row["doc_id"]
        for row in collect_rows(queries.quality_scores(spark, data_dir))
        if row["predicted"]
    ]
    ids_by_priority = sorted(
        accepted_ids, key=lambda doc_id: (len(texts[doc_id]), -doc_id)
    )
    deduped_ids = sorted(
        {
            re.sub(r"[\x20\x09-\x0D]", "", texts[doc_id]): doc_id
            for doc_id in ids_by_priority
        }.values()
    )
    expected_ids = {
        deduped_ids[min(component)]
        for component in brute_force_components(
            [shingles(texts[doc_id]) for doc_id in deduped_ids], are_similar
        )[0]
    }
    assert len(expected_ids) < len(deduped_ids) < len(accepted_ids) < len(texts)

    tokens_by_doc = {}
    for chunk in sorted(
        collect_rows(corpus_pipeline.run(spark, data_dir)),
        key=lambda chunk: chunk["start"],
    ):
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    assert tokens_by_doc.keys() == expected_ids
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    ids_with_secrets = {
        row["doc_id"]
        for row in collect_rows(queries.secret_findings(spark, data_dir))
        if row["spans"]
    }
    assert (
        {doc_id for doc_id in expected_ids if decoded[doc_id] != texts[doc_id]}
        == ids_with_secrets & expected_ids
        != set()
    )
    assert not any(
        re.search("[0-9a-f]{24}|AKIA[A-Z0-9]{16}", text) for text in decoded.values()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    docs = make_documents_df(spark, edge_case_rows()).selectExpr(
        "*", "CAST(NULL AS bigint) AS n_chars"
    )
    result_df, empty_result_df = (
        STAGES[name](spark, df, data_dir) for df in (docs, docs.limit(0))
    )
    assert {row["doc_id"] for row in collect_rows(result_df)} >= {
        None,
        -7,
        1003,
        1004,
        1005,
        1006,
    }
    assert empty_result_df.count() == 0 and empty_result_df.dtypes == result_df.dtypes
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes and all(
            map(has_other_columns, collect_rows(result_df))
        )
