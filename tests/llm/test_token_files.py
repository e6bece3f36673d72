"""Tests for tokenization and the byte-plane token file format."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swellframe.llm.token_files import (
    pack_chunk,
    read_tokens,
    unpack_chunk,
    write_tokens,
)
from swellframe.llm.tokenizing import Encoder
from tests.llm.samples import make_edge_case_rows, by_id, make_documents_df
from tests.support import rows_of

WHITESPACE = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "　"]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "'s",
    "a",
    "é",
    "à",
    "1",
    "?",
    ".",
    "\0",
    "long" * 6,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
    min_size=1,
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(
        Path(path).read_text(encoding="utf-8"), memory_bits=6
    ), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer_on_full_texts(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_chunk_round_trips_and_corruption_is_detected():
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, np.uint32)
    frames = pack_chunk(ids)
    packed = bytearray(b"".join(frames))
    sizes = list(map(len, frames))
    assert unpack_chunk(packed, sizes).tolist() == ids.tolist()
    # Flip one bit to simulate corruption.
    packed[500] ^= 1
    with pytest.raises(zstandard.ZstdError):
        unpack_chunk(packed, sizes)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "token files")
    write_tokens(
        make_documents_df(spark, rows),
        output_dir,
        tokenizer_file(),
        end_id=2,
        chunk_ids=1000,
        n_shards=4,
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (by_id(row), (row[1] or "").encode())
    ):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        sorted(rows_of(read_tokens(spark, output_dir)), key=lambda row: row[1])
        == expected
    )

    token_bytes = b"".join(row[2] for row in expected)
    for chunk in spark.read.parquet(f"{output_dir}/chunks").collect():
        frames = Path(output_dir, "shards", chunk.file).read_bytes()[chunk.offset :]
        assert (
            unpack_chunk(frames, chunk.plane_bytes).tobytes()
            == token_bytes[4 * chunk.start :][: 4 * chunk.n_tokens]
        )
    with pytest.raises(FileExistsError):
        write_tokens(
            make_documents_df(spark, rows), output_dir, tokenizer_file(), end_id=2
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []), str(tmp_path / "none"), tokenizer_file(), end_id=2
    )
    assert read_tokens(spark, str(tmp_path / "none")).isEmpty()
