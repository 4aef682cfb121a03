import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, trim

from sluicebox.llm.token_counts import count_tokens
from sluicebox.llm.tokenizing import Tokenizer
from tests.llm import plain
from tests.support import to_multiset

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
# Synthetic fragments that exercise edge cases in pre-tokenization (word splitting).
FRAGMENTS = [
    *" " * 8,
    *"abSt.,.,'!<|>1\n\t\r\0\x1c\x85    　̸́éΣςİ漢😀",
    "'s",
    "'re",
    "the",
    "Word",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "Ġ",
]


def load_reference_encoder(tokenizer_name):
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_reference_encoder(spark, tokenizer_name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    encode = Tokenizer(spark, tokenizer_name).load()
    reference_encode = load_reference_encoder(tokenizer_name)
    for batch in (texts, [""], [" "], ["a", ""]):
        ids, offsets = encode(pa.array(batch))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, batch)
        )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_token_ids_match_reference_encoder(spark, name):
    assert_matches_reference_encoder(spark, name)


def test_preserves_multiword_tokens_and_disables_truncation(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTES)
    )
    tokenizer.add_tokens(["a b"])
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "spanning.json"))
    assert_matches_reference_encoder(spark, str(tmp_path / "spanning.json"))


def test_each_distinct_text_is_encoded_once_per_tokenizer(
    spark, corpus, work, either_join
):
    cache_path = work.path("cache")

    def check_counts_and_get_cache_size(docs, tokenizer_name):
        encode = load_reference_encoder(tokenizer_name)
        expected = [
            (i, len((text or "").encode()), len(encode(text or ""))) for i, text in docs
        ]
        assert to_multiset(
            count_tokens(corpus(docs), tokenizer_name, cache_path)
        ) == to_multiset(expected)
        return spark.read.parquet(cache_path).count()

    docs = [
        (1, "é a"),
        (1, "é a"),
        (None, "é a"),
        (2, None),
        (3, ""),
        (4, plain.generate_text(0, 30_000)),
    ]
    assert check_counts_and_get_cache_size(docs, BYTES) == 3
    assert (
        check_counts_and_get_cache_size([*docs, (5, "new <|endoftext|>")], BYTES) == 4
    )
    assert check_counts_and_get_cache_size(docs[:1], PIECES) == 5


def test_uses_cached_count_despite_duplicate_cache_entries(spark, corpus, work):
    count_tokens(corpus([(1, "one two")]), BYTES, work.path("first"))
    modified_cache_df = spark.read.parquet(work.path("first")).withColumn(
        "n_tokens", lit(99).cast("long")
    )
    modified_cache_df.union(modified_cache_df).write.partitionBy("tokenizer").parquet(
        work.path("second")
    )
    counts_df = count_tokens(
        corpus([(1, " one two ")]), BYTES, work.path("second"), normalize=trim
    )
    assert to_multiset(counts_df) == to_multiset([(1, 7, 99)])


def test_empty_input_returns_empty_output(corpus, work):
    assert count_tokens(corpus([]), BYTES, work.path("cache")).isEmpty()
