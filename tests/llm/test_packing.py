import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadrisk.llm import jobs
from roadrisk.llm.kernels.encoding import Encoder
from roadrisk.llm.kernels.first_fit import first_fit
from roadrisk.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpora import create_documents_df

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "'s",
    "a",
    "the",
    "é",
    "—",
    "7",
    "!",
]
FRAGMENTS += ["😀", "\0", "<|endoftext|>", "extraordinarilyzqzqzqzq"]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, ids.size, capacity):
            yield doc_id, start, ids[start : start + capacity], ids.size


def test_job_packs_each_token_once_with_minimal_padding(
    spark, sample_dir, sample_texts
):
    pieces = jobs.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    actual = Counter(
        (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
    )
    assert actual == Counter(
        (doc_id, start, ids.size, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected_pieces(sample_texts, 1024)
    )
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_assembled_sequences_preserve_tokens_for_edge_cases(tangled, tangled_docs):
    packed_df = pack_pieces(
        tokenize_and_split(tangled_docs, capacity=100), groups=30, capacity=100
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df, capacity=100, pad_id=9).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4"), sequence.n_tokens
        assert ids[num_tokens:].tolist() == (
            [] if num_tokens.bit_count() == 1 else [9] * (100 - num_tokens)
        )
        for piece in sequence.pieces:
            actual[
                piece.doc_id, piece.start, ids[piece.offset :][: piece.length].tobytes()
            ] += 1
    pieces = expected_pieces(tangled, 100)
    assert actual == Counter(
        (doc_id, start, ids.tobytes()) for doc_id, start, ids, _ in pieces
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, [(7, "again")] * 600)), groups=6
    )
    assert packed_df.select("sequence_id").distinct().count() == 6


def test_empty_input(no_docs):
    assert jobs.packing_plan(no_docs).isEmpty()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20)))
def test_first_fit_selects_first_bin_with_capacity(lengths):
    bin_loads = [0] * len(lengths)
    for length, bin_index, offset in zip(lengths, *first_fit(np.array(lengths), 20)):
        assert bin_index == next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length
