import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftmill.llm import bpe, queries, simple8b
from siftmill.llm.token_files import read_token_files, write_token_files
from siftmill.llm.tokenizer import TextEncoder, WordTokenizer, default_tokenizer_file
from tests.comparing import get_physical_plan, rows
from tests.llm.texts import DOCS_DDL, digest, generate_text

FRAGMENTS = [*"aZé7٣日😀'.,!\x00 \t\n\r\x0b\x1c\x85\xa0"]
FRAGMENTS += map(chr, [0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x205F, 0x3000, 0xFEFF])
FRAGMENTS += ["'s", "'ll", "  ", " the", "<|endoftext|>"]


def get_token_ids(reference_tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library, texts):
    encoder = TextEncoder(tokenizer, capacity=5)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert ids_per_text == [get_token_ids(library, text) for text in texts]


def test_rejects_context_dependent_tokenizer(tmp_path):
    definition = json.loads(Path(default_tokenizer_file()).read_text(encoding="utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="plain byte-level"):
        WordTokenizer(str(tmp_path / "prefixed.json"))


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus, documents, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = get_token_ids(library, doc["text"])
        text = library.decode(ids, skip_special_tokens=False)
        return doc["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(text)

    assert Counter(rows(queries.bpe_round_trip(spark, corpus))) == Counter(
        map(build_expected_row, documents)
    )


@pytest.mark.parametrize("shared_words", [0, 40])
def test_word_join_preserves_token_order(
    frame, cluttered, tokenizer, library, shared_words
):
    rng = random.Random(0)
    fuzzed_docs = [(7, "".join(rng.choices(FRAGMENTS, k=12))) for _ in range(800)]
    docs_df = cluttered.unionByName(
        frame(DOCS_DDL, fuzzed_docs), allowMissingColumns=True
    )
    encoded_rows = bpe.encode(docs_df, tokenizer, shared_words).collect()
    actual = Counter((row.doc_id, *row.ids) for row in encoded_rows)
    assert actual == Counter(
        (row.doc_id, *get_token_ids(library, row.text)) for row in docs_df.collect()
    )


def test_reassembles_text_spanning_multiple_batches(frame, tokenizer):
    texts = ["first", generate_text(0, 300) * 500, None, "last."]
    encoded_df = bpe.encode(
        frame(DOCS_DDL, list(enumerate(texts))).coalesce(1), tokenizer
    )
    decoded_rows = rows(bpe.decode(encoded_df, tokenizer), "doc_id", "text")
    assert decoded_rows == [(doc_id, text or "") for doc_id, text in enumerate(texts)]


def test_word_table_has_one_row_per_word(frame, tokenizer):
    words_df = bpe.build_word_table(
        frame(DOCS_DDL, [(1, "to be, or to be"), (2, "to")]), tokenizer
    )
    assert rows(words_df, "word", "count") == [
        (" be", 2),
        (" or", 1),
        (" to", 1),
        (",", 1),
        ("to", 2),
    ]


def test_decoding_arbitrary_ids_matches_reference_without_shuffle(
    frame, tokenizer, library
):
    id_lists = np.random.default_rng(0).integers(0, 300, (200, 6)).tolist()
    id_lists += [[], [50256, 99_999, 13], list(range(50_257))]
    input_rows = [*enumerate(id_lists), (-1, None), (-2, [None, 13])]
    decoded_df = bpe.decode(
        frame("doc_id BIGINT, ids ARRAY<INT>", input_rows), tokenizer
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert rows(decoded_df, "doc_id", "text") == [
        (-2, "."),
        (-1, ""),
        *enumerate(expected),
    ]
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@settings(deadline=None)
@given(RUNS, st.sampled_from([0, 100, simple8b.ESCAPE_THRESHOLD, 2**32]), st.data())
def test_simple8b_round_trips_any_range(runs, escape_threshold, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(2**bits, size=count) for bits, count in runs]
    ids = np.concatenate([*parts, [2**32 - 1] * len(runs)]).astype(np.uint32)
    packed = simple8b.encode(ids, escape_threshold)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert packed.decode().tolist() == ids.tolist()
    assert packed.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_packs_greedily_and_escapes_large_ids():
    packed = simple8b.encode(
        np.array([0] * 60 + [1, 40_000, 2, 3, 4094, 30_000], np.uint16)
    )
    assert packed.words.tolist() == [
        0x2FFFFFFFFFFFFFFF,
        0xB_FFF_004_003_000_002,
        15 << 60 | 30_001,
    ]
    assert packed.escapes.tolist() == [40_000]


def test_token_files_round_trip_all_documents_in_id_order(
    spark, corpus, documents, library
):
    result_rows = (
        queries.token_file_round_trip(spark, corpus).orderBy("start").collect()
    )
    streams = [
        (doc["doc_id"], [*get_token_ids(library, doc["text"]), 0]) for doc in documents
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in result_rows
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in streams
    )
    doc_ids = [row.doc_id for row in result_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in result_rows[:-1]]),
    ]


def test_reads_token_range_across_files_and_segments(
    spark, cluttered, tokenizer, tmp_path, as_if_large
):
    path = str(tmp_path / "tokens")
    write_token_files(cluttered, tokenizer, path, end_id=70_000, segment_bytes=3000)
    all_rows = read_token_files(spark, path).orderBy("start").collect()
    assert len(list(Path(path).glob("part-*"))) == 3
    assert all(a.start + a.n_tokens == b.start for a, b in zip(all_rows, all_rows[1:]))
    assert {np.frombuffer(row.ids, "<u4")[-1] for row in all_rows} == {70_000}

    start = all_rows[5].start + 1
    end = all_rows[40].start
    assert (
        read_token_files(spark, path, start, end).orderBy("start").collect()
        == all_rows[6:40]
    )
