"""Tests for the token store against reference tokenization of full texts."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import AddedToken, Tokenizer

from pricegap.llm import perfect_hash
from pricegap.llm.arrays import to_text_buffer
from pricegap.llm.encoding import Encoder
from pricegap.llm.queries import TOKENIZER_FILE, token_store_round_trip
from pricegap.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, settings, values


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list, name: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 100, 70_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    for seed in range(200 if count < 10 else 1):
        keys = np.random.default_rng(seed).integers(0, 1 << 64, count, np.uint64)
        pilots = perfect_hash.find_pilots(keys)[
            perfect_hash.bucket_indices(keys, count)
        ]
        assert sorted(perfect_hash.slot_indices(keys, pilots, count)) == list(
            range(count)
        )


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    parts = [
        *"asStTJΣİßÉŉªµ7'.,!#<| \t\n\x0b\x1c\x85  ́̌\0東\U0001f45f",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [f"{chr(code_point)} a{chr(code_point)}b" for code_point in range(0x300)]
    encoder = Encoder(tokenizer_file(name).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(to_text_buffer(pa.array(texts)))
    assert encoder.by_word == by_word
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize(
    "added",
    ["new york", "node.js", "york", AddedToken("#tag", single_word=True), "<|turn|>"],
)
def test_encoder_matches_reference_with_added_tokens(added):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    tokenizer.add_tokens([added])
    text = "In New York, newyorkers use node.js and a#tag or #tag<|turn|>"
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word == (str(added) == "<|turn|>")
    ids, _ = encoder.encode(to_text_buffer(pa.array([text])))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_full_cache_does_not_change_token_ids():
    encoder = Encoder(tokenizer_file().read_text(encoding="utf-8"), memo_bytes=5000)
    texts = [generate_text(i, 300) for i in range(10)]
    assert [
        encoder.encode(to_text_buffer(pa.array([text])))[0].tolist() for text in texts
    ] == reference_token_ids(texts)


@pytest.mark.parametrize("end_id, id_type", [(1, "<u2"), (70_000, "<u4")])
def test_files_index_and_readers_are_consistent_on_edge_cases(
    spark, tmp_path, end_id, id_type
):
    rows = (
        [(i * 7 % 50, generate_text(i, 20)) for i in range(50)]
        + make_edge_case_rows()
        + [(25, "hot")] * 30
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            with_conflicting_columns(documents(rows)),
            str(tmp_path),
            tokenizer_file(),
            end_id,
            keys_per_part=2,
        )
    store = TokenStore.open(str(tmp_path))
    catalog = sorted(store.catalog(spark).collect(), key=lambda row: row.start)
    counts = Counter(doc_id for doc_id, _ in rows)
    sorted_ids = [*sorted(set(counts) - {None}), None]
    assert [row[:2] for row in catalog] == [
        (doc_id, copy) for doc_id in sorted_ids for copy in range(counts[doc_id])
    ]

    fetched = [
        (row.doc_id, tuple(store.get(row.doc_id, row.copy).tolist())) for row in catalog
    ]
    expected = [
        (row[0], (*ids, end_id))
        for row, ids in zip(rows, reference_token_ids([text for _, text in rows]))
    ]
    assert Counter(fetched) == Counter(expected)
    files = sorted(tmp_path.glob("tokens/*.bin"))
    stream = np.concatenate([np.fromfile(file, id_type) for file in files])
    assert len(files) > 3 and stream.tolist() == [
        token for _, ids in fetched for token in ids
    ]

    missing_keys = [(doc_id, 0) for doc_id in range(100, 300)] + [(1, 1)]
    assert all(store.get(*key) is None for key in missing_keys)
    tokens_df = store.read(
        make_df(
            "doc_id bigint, copy bigint", missing_keys + [row[:2] for row in catalog]
        )
    )
    assert values(tokens_df, "start", "ids") == [
        (row.start, stream[row.start :][: row.n_tokens].astype("<u4").tobytes())
        for row in catalog
    ]


def test_empty_store_returns_none_and_rejects_overwrite(tmp_path):
    assert (
        write_token_store(documents([]), str(tmp_path), tokenizer_file(), 1).get(1)
        is None
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents([]), str(tmp_path), tokenizer_file(), 1)


def test_report_matches_reference_on_sample_data(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(), reference_token_ids(table["text"].to_pylist())
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")), 0)
        )
        start += len(ids) + 1
    assert values(token_store_round_trip(spark, data_dir("sf0.01"))) == expected
