"""Tests for token store round trips, ordering and parity with the tokenizers library."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallystar.llm.planes import Layout, PlaneReader, PlaneWriter
from tallystar.llm.queries import (
    WORD_TOKENIZER_FILE,
    stored_token_digests,
    resolve_tokenizer_path,
)
from tallystar.llm.text_encoder import TextEncoder, WordEncoder
from tallystar.llm.token_store import read_token_store, write_token_store
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, generate_random_texts


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_token_file(ids: np.ndarray, layout: Layout) -> io.BytesIO:
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 7)):
        writer.append(np.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return buffer


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(("id_bytes", "count"), [(1, 7), (2, 1000), (4, 1003)])
def test_range_reads_return_written_token_ids(plane_bits, id_bytes, count):
    ids = np.random.default_rng(count).integers(
        1 << 8 * id_bytes, size=count, dtype=np.uint32
    )
    reader = PlaneReader(make_token_file(ids, Layout(100, id_bytes, plane_bits)))
    assert reader.doc_ids.tolist() == list(range(7)) and reader.starts[-1] == count
    for start, end in [(0, count), (0, 0), (3, 5), (count // 2, count), (count, count)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_transpose_splits_ids_into_bit_or_byte_planes():
    ids = np.array([0x0101, 0x0002, 0x0103], np.uint32)
    assert [plane.tolist() for plane in Layout(plane_bits=8).transpose(ids)] == [
        [1, 2, 3],
        [1, 0, 1],
    ]
    bit_planes = [plane[0] for plane in Layout(plane_bits=1).transpose(ids)]
    assert bit_planes == [0b10100000, 0b01100000, *[0] * 6, 0b10100000, *[0] * 7]


def test_corruption_is_detected_and_other_chunks_remain_readable():
    ids = np.random.default_rng(0).integers(1 << 16, size=300, dtype=np.uint32)
    content = bytearray(make_token_file(ids, Layout(100)).getvalue())
    # Deliberately corrupt one byte in the first plane.
    content[50] ^= 0xFF
    reader = PlaneReader(io.BytesIO(content))
    assert reader.read(100, 300).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="cut short"):
        PlaneReader(io.BytesIO(content[:-1]))


def test_rejects_token_id_too_large_for_layout():
    with pytest.raises(ValueError, match="does not fit"):
        make_token_file(np.full(7, 1 << 16, np.uint32), Layout(id_bytes=2))


@pytest.mark.parametrize(
    ("kind", "file"),
    [(WordEncoder, WORD_TOKENIZER_FILE), (TextEncoder, "byte_bpe_50k.json")],
)
def test_encoders_match_reference_tokenizer(kind, file):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_texts(2000)
    ids, offsets = kind(resolve_tokenizer_path(file)).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference_token_ids(texts, file)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="on its own"):
        WordEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_edge_case_rows_are_stored_in_doc_id_order(spark, documents, tmp_path):
    data = [
        (-5, "b"),
        (-5, "b"),
        (-5, "c"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]),
    ]
    store_dir = str(tmp_path / "store 100%")
    encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    docs_df = documents([(None, "no id"), *reversed(data)])
    write_token_store(
        docs_df,
        store_dir,
        encoder,
        end_id=1,
        layout=Layout(1000, plane_bits=1),
        shards=3,
    )

    tokens = [[*ids, 1] for ids in reference_token_ids([text for _, text in data])]
    start_offsets = accumulate(map(len, tokens), initial=0)
    assert rows(read_token_store(spark, store_dir)) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(data, start_offsets, tokens)
    ]
    assert len(list(tmp_path.glob("*/shard-*.planes"))) == 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, store_dir, encoder, end_id=1)


@pytest.mark.parametrize(
    ("table", "expected"), [([], []), ([(7, None)], [(7, 0, 1, b"\1\0\0\0")])]
)
def test_writes_readable_store_for_empty_input_or_null_text(
    spark, documents, tmp_path, table, expected
):
    write_token_store(
        documents(table),
        str(tmp_path),
        WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER_FILE)),
        end_id=1,
    )
    assert rows(read_token_store(spark, str(tmp_path))) == expected


def test_sample_checksums_match_reference_tokenizer(spark, sample_folder, sample_texts):
    tokens = [[*ids, 1] for ids in reference_token_ids(list(sample_texts.values()))]
    assert rows(stored_token_digests(spark, sample_folder)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            sample_texts, accumulate(map(len, tokens), initial=0), tokens
        )
    ]
