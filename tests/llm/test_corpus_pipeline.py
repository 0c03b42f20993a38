import random

import pytest

import corpus_pipeline
from rimeforge.llm.tables import read_table
from rimeforge.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def test_each_stage_drops_only_expected_documents(spark, sample_dir):
    clean_labels = read_table(spark, sample_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_docs = read_table(spark, sample_dir, "documents").join(clean_labels, "doc_id")
    output = corpus_pipeline.run(spark, sample_dir)
    assert 0.5 * clean_docs.count() < clean_docs.join(output, "doc_id").count()
    assert output.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()

    retained_docs = clean_docs.join(output, "doc_id").filter(
        "n_tokens BETWEEN 500 AND 1500"
    )
    clean_texts = [text for (text,) in rows(retained_docs, "text")[:23]]
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    near_duplicate = mutate_text(random.Random(1), clean_texts[1], 1)
    # The toxic and low-quality texts are synthetic test data.
    expected_drops = {
        "toxicity": [(100, f"{clean_texts.pop()} You 1d10t, you m0r0n.")],
        "quality": [
            (101, clean_texts.pop().upper().replace(" ", "!! ")),
            (102, None),
            (103, ""),
        ],
        "near_duplicates": [
            (104, clean_texts[0]),
            (105, near_duplicate),
            (2, clean_texts[2]),
        ],
        "decontamination": [(106, f"{clean_texts.pop()}\n{benchmark_text}")],
        "tokenization": [],
    }
    remaining = [
        *enumerate(clean_texts),
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, remaining), "score", "kept", "leaks", "n_tokens"
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir), name)
        for row in expected_drops[name]:
            remaining.remove(row)
        assert rows(docs, "doc_id") == sorted(
            (doc_id,) for doc_id, _ in remaining
        ), name


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [None, 1, 2, 3, 3, 4, 5]),
        ("quality", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 3, 5, 6]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 6]),
        ("tokenization", [None, 1, 2, 3, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, sample_dir, name, kept):
    clean_labels = read_table(spark, sample_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_docs = read_table(spark, sample_dir, "documents").join(clean_labels, "doc_id")
    (clean_text,), *_ = rows(clean_docs.filter("n_chars BETWEEN 2000 AND 4000"), "text")
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # Two very long synthetic low-quality texts: one ends in a benchmark item, one in toxic text.
    low_quality = [
        random_text(random.Random(n), n).upper().replace(" ", "### ")
        for n in (100_000, 20_000)
    ]
    contaminated = f"{low_quality[0]} {benchmark_text}"
    toxic = low_quality[1] + " stupid idiot, worthless moron" * 50
    texts = [
        (1, None),
        (2, ""),
        *[(3, clean_text)] * 2,
        (4, clean_text),
        (None, clean_text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, (5, contaminated), (6, toxic)])
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert rows(stage(spark, docs, sample_dir), "doc_id") == list(zip(kept))


def test_all_stages_handle_empty_input(spark, data_root):
    docs = make_documents_df(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_root / "sf0.001")), name)
    assert rows(docs) == []
