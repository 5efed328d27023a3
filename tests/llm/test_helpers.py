from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from siftmill.llm import queries
from siftmill.llm.batches import slice_batches
from siftmill.llm.columns import prefix_scan
from siftmill.llm.offsets import with_offsets
from siftmill.llm.vocabulary import END_TOKEN, WordSplitter, select_frequent_words
from tests.comparing import rows, values
from tests.llm.texts import ascii_lower, words


def test_prefix_scan_matches_accumulate_at_block_boundaries(frame):
    arrays = [list(range(size)) for size in (0, 1, 31, 32, 33, 64, 200)]
    numbers_df = frame("numbers ARRAY<INT>", [(array,) for array in arrays])
    totals = values(numbers_df, prefix_scan(col("numbers"), lambda acc, x: acc + x))
    assert totals == [list(accumulate(array, initial=0)) for array in arrays]


def test_offsets_are_contiguous_across_partitions(frame, as_if_large):
    sizes_df = frame(
        "id INT, size BIGINT", [(row_id, row_id % 5) for row_id in reversed(range(90))]
    )
    expected = list(
        zip(range(90), accumulate((row_id % 5 for row_id in range(90)), initial=0))
    )
    assert (
        rows(with_offsets(sizes_df, ["id"], "size", "offset"), "id", "offset")
        == expected
    )


def test_slices_respect_limits_without_splitting_oversized_rows():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d", "e", "f", "g"]})
    assert [len(chunk) for chunk in slice_batches([batch], max_size=4, max_rows=3)] == [
        3,
        1,
        3,
        1,
    ]


@given(st.lists(st.none() | st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0"), max_size=6))
def test_batch_tokenization_matches_per_text_tokenization(batch):
    tokenized = WordSplitter(fold_case=True, mark_end=True)(
        pa.array(["skipped", *batch])[1:]
    )
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    tokens_per_text = [
        tokens[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert tokens_per_text == [[*words(ascii_lower(text)), END_TOKEN] for text in batch]
    assert len(np.unique(tokenized.codes)) == len(set(tokens))


def test_select_frequent_words_respects_limit(frame):
    word_counts = [
        ("a", 9),
        ("b", 5),
        ("c", 5),
        ("d", 2),
        ("once", 1),
        ("long" * 9, 99),
    ]
    counts_df = frame("word STRING, count BIGINT", word_counts)
    assert rows(select_frequent_words(counts_df, 2), "word") == [("a",)]
    assert rows(select_frequent_words(counts_df, 9), "word") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.source_mix,
        queries.language_model_scores,
        queries.personal_data,
        queries.nearest_neighbours,
        queries.token_file_round_trip,
        queries.quality_ledger,
        queries.bpe_round_trip,
        queries.repeated_passages,
        queries.near_duplicate_groups,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
