"""Tests for tokenization against the reference tokenizer, and for sequence packing against exhaustive search."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from railshed.llm import jobs, tokens
from railshed.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_pieces,
)
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import DOCS_SCHEMA, edge_case_rows, with_conflicting_columns

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name=jobs.TOKENIZER_FILE):
    encoded = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def optimal_bin_count(lengths, capacity):
    @cache
    def search(n_placed, residuals):
        if n_placed == len(lengths):
            return len(residuals)
        length = lengths[n_placed]
        choices = (*residuals, capacity)
        next_states = [
            (*residuals[:i], free - length, *residuals[i + 1 :])
            for i, free in enumerate(choices)
            if free >= length
        ]
        return min(search(n_placed + 1, tuple(sorted(state))) for state in next_states)

    return search(0, ())


def expand_bin_patterns(patterns):
    return [
        sorted(Counter(dict(contents)).elements())
        for contents, count in patterns
        for _ in range(count)
    ]


def assert_contiguous_packing(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= capacity
    assert packed.sequence_id.nunique() == packed.sequence_id.max() + 1


def test_fix_dominant_sets_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(1), Counter()
    for _ in range(1500):
        min_length, max_length = rng.choice([(1, 30), (7, 16), (5, 22)])
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 9))
        ]
        fixed, counts = fix_dominant_sets(np.bincount(lengths, minlength=31))
        bins, remaining = (
            expand_bin_patterns(fixed),
            np.repeat(np.arange(31), counts).tolist(),
        )
        assert sorted(sum(bins, remaining)) == sorted(lengths) and all(
            sum(members) <= 30 for members in bins
        )
        assert len(bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
            lengths, 30
        )
        set_sizes.update(map(len, bins))
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths = rng.choices(
            [rng.randint(1, 50) for _ in range(6)], k=rng.randrange(80)
        )
        loads = []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + length)
        bins = expand_bin_patterns(
            best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=51))
        )
        assert sorted(map(sum, bins)) == sorted(loads) and sorted(
            sum(bins, [])
        ) == sorted(lengths)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 5)
    monkeypatch.setattr(tokens, "_POOL_IDS", 2000)
    rng = random.Random(3)
    # Synthetic fragments that exercise edge cases in splitting on spaces.
    fragments = [*"aZ09 \t\n\r\v.'éİΣ漢́\xa0\x1c\x00😀", "'s", " the ", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ] + [None, "a \x01 b\x01"]
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    actual = []
    for start in range(0, len(texts), 50):
        ids, counts = encoder.encode(pa.array(texts[start : start + 50]))
        actual += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == encode_texts(texts, name)


def test_sequences_contain_all_tokens_of_edge_case_documents(spark):
    rows = [*edge_case_rows(), (6, "a " * 63), (7, "a " * 64)]
    pieces = tokens.tokenize_and_chunk(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows)),
        tokenizer_path(),
        capacity=64,
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces, 64)).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 64
        actual.update(
            zip(
                row.doc_ids,
                (tuple(part.tolist()) for part in np.split(ids, row.offsets[1:])),
            )
        )
    encoded_docs = [
        (doc_id, (*ids, 0))
        for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows]))
    ]
    assert actual == Counter(
        (doc_id, ids[i : i + 64])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 64)
    )


def test_preserves_extra_columns_and_replaces_existing_offset(spark):
    pieces = with_conflicting_columns(
        make_df(spark, f"{PIECES_SCHEMA}, Offset int", [(None, 0, 5, 9)] * 3)
    )
    packed = pack_pieces(pieces, 10)
    assert packed.columns == [name for name in pieces.columns if name != "Offset"] + [
        "sequence_id",
        "offset",
    ]
    assert_contiguous_packing(packed.toPandas(), 10)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_empty_input_returns_no_pieces(spark):
    assert jobs.packing_manifest(make_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_job_packs_all_pieces_with_near_optimal_utilization(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    expected = []
    for row, ids in zip(rows, encode_texts([row["text"] for row in rows])):
        for piece, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (row["doc_id"], piece, start, len(chunk), zlib.crc32(chunk))
            )
    packed = jobs.packed_sequences(spark, data_dir)
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    packed_pdf = packed.toPandas()
    assert_contiguous_packing(packed_pdf, 2048)
    assert (
        packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 2048 + 1
    )
