import json
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siptally.llm import encoding
from siptally.llm.encoding import TextEncoder
from siptally.llm.token_store import read_token_store, write_token_store
from tests.helpers import table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\u0338'sAΣİéÉß語7.,!=",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary, 1, by_word=True)


def reference_token_ids(tokenizer, texts, eos_id=1):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == reference_token_ids(
        encoder.tokenizer, texts
    )


def test_full_word_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 0)
    texts = ["never seen before", "seen before, never"]
    for _ in range(2):
        actual = encoder.encode(pa.array(texts))
        assert [ids.tolist() for ids in actual] == reference_token_ids(
            encoder.tokenizer, texts
        )


def test_round_trip_format_and_random_access(
    spark, configure, sample_dir, vocabulary, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        row["text"] for row in table_rows(sample_dir, "documents")[:300]
    ] + EDGE_CASE_TEXTS
    expected = reference_token_ids(Tokenizer.from_file(vocabulary), texts)
    store_dir = tmp_path / "a störe"
    docs = documents(spark, reversed(list(enumerate(texts))))
    write_token_store(docs, str(store_dir), TextEncoder(vocabulary, 1, by_word=True))

    rows = collect_sorted_by_id(read_token_store(spark, str(store_dir)))
    token_offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert list(map(tuple, rows)) == [
        (doc_id, token_offsets[doc_id], len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for doc_id, ids in enumerate(expected)
    ]
    assert collect_sorted_by_id(
        read_token_store(spark, str(store_dir), "doc_id IN (3, 5, 250)")
    ) == [
        rows[3],
        rows[5],
        rows[250],
    ]

    dictionary_bytes = (store_dir / "dictionary.zdict").read_bytes()
    manifest = json.loads((store_dir / "manifest.json").read_text())
    assert manifest["dictionary_sha256"] == sha256(dictionary_bytes).hexdigest()
    assert len(manifest["shard_tokens"]) == 3
    dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
    short_doc_entries = [
        e
        for e in pq.read_table(store_dir / "index").to_pylist()
        if 50 < e["n_tokens"] < 400
    ]
    size_without_dictionary = 0
    for entry in short_doc_entries:
        shard = (store_dir / "shards" / entry["file"]).read_bytes()
        frame = shard[entry["offset"] : entry["offset"] + entry["length"]]
        ids = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            np.frombuffer(ids, manifest["dtype"]).tolist() == expected[entry["doc_id"]]
        )
        size_without_dictionary += len(zstandard.compress(ids))
    assert (
        dictionary.dict_id()
        and sum(entry["length"] for entry in short_doc_entries)
        < 0.9 * size_without_dictionary
    )


def test_edge_case_rows_whitespace_tokens_and_dictionary_mismatch(
    spark, tokenizer_dir, tmp_path
):
    vocabulary = str(tokenizer_dir / "byte_bpe_50k.json")
    store_dir = tmp_path / "store"
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(vocabulary, 1, by_word=True)
    encoder = TextEncoder(vocabulary, 70_000)
    rows = [(-4, None), (2, "a  b"), (2, "a  b"), (None, "last\n")]
    docs = with_conflicting_columns(documents(spark, reversed(rows)), "shard", "ids")
    write_token_store(docs, str(store_dir), encoder)
    actual = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.ids for row in actual] == reference_token_ids(
        encoder.tokenizer, [t for _, t in rows], 70_000
    )

    with pytest.raises(FileExistsError):
        write_token_store(docs, str(store_dir), encoder)
    # Corrupt the dictionary to verify that the reader rejects it.
    (store_dir / ".dictionary.zdict.crc").unlink()
    (store_dir / "dictionary.zdict").write_bytes(b"something else")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store_dir))


def test_empty_table(spark, encoder, tmp_path):
    write_token_store(
        make_numbered_documents(spark, []), str(tmp_path / "store"), encoder
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
