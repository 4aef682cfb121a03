import pytest

import corpus_pipeline
from tests.llm import plain
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def article(seed, word_count=200, line_words=200):
    words = [
        word if i % 4 else "the"
        for i, word in enumerate(plain.generate_words(seed, word_count))
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, word_count, line_words)
    )


@pytest.fixture
def data_dir(frame, work):
    benchmark_df = frame("item_id long, text string", [(1, article(99, 30))])
    benchmark_df.write.parquet(work.path("benchmark.parquet"))
    return work.root


def test_each_stage_removes_only_expected_documents(spark, frame, work, data_dir):
    texts = {n: article(n) for n in range(20)} | {20: article(20, 6000)}
    clean_ids = set(texts)
    texts |= {30: article(30).upper().replace(" ", "!! "), 31: "too short", 32: None}
    texts |= {40: texts[0], 41: f"{article(41)}\n{texts[1]}"}
    # Document 50 has different line breaks, so it passes line deduplication but is still a near-duplicate.
    texts |= {
        50: article(2, 195, line_words=20),
        60: f"{article(60)} {article(99, 30)}",
    }
    docs = [
        (doc_id, text, None, "s", len(text or "")) for doc_id, text in texts.items()
    ]
    frame(DOCUMENTS_SCHEMA, docs).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    pieces_df = corpus_pipeline.run(spark, data_dir, work.path("out"))
    remaining_ids = set(texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {40}, {50}, {60}]
    ):
        output_df = spark.read.parquet(work.path(f"out/{name}"))
        remaining_ids = remaining_ids - removed_ids
        assert output_df.dtypes == frame(DOCUMENTS_SCHEMA, []).dtypes
        assert to_multiset(output_df.select("doc_id")) == to_multiset(
            zip(remaining_ids)
        )
    assert output_df.filter("doc_id = 41").first()[1:] == (
        article(41),
        None,
        "s",
        len(article(41)),
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == clean_ids | {41}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, None, 4]),
        ("line_dedup", [1, 2, 3, 3, None, 4]),
        ("near_dedup", [1, 2, 3, None, 4]),
        ("decontamination", [1, 2, 3, 3, None, 4]),
    ],
)
def test_filter_stages_handle_edge_cases_and_preserve_schema(
    spark, corpus, data_dir, name, kept
):
    texts = {1: None, 2: "", 3: article(3), None: article(3), 4: article(4, 20_000)}
    docs_df = corpus([*texts.items(), (3, texts[3])])
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        corpus((doc_id, texts[doc_id]) for doc_id in kept)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, frame, data_dir, name, stage):
    assert stage(spark, frame(DOCUMENTS_SCHEMA, []), data_dir).isEmpty()
