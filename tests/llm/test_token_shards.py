import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents_df
from tickwright.llm import jobs
from tickwright.llm.token_frames import CorruptShardError, ShardReader
from tickwright.llm.token_shards import read_token_shards, write_token_shards
from tickwright.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *" \n\t\r.,'<|>0\0\x1c\x85\xa0\u1680\u2003\u3000é世😀",
    *[
        "  ",
        " ",
        "\n\n",
        "a",
        "The",
        "'s",
        "'ll",
        "ing",
        "12",
        "!!",
        "<|endoftext|>",
        "\u0301",
    ],
]
FRAGMENT_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def bpe_file(tokenizer_dir):
    return tokenizer_dir / jobs.TOKENIZER_FILE


@pytest.fixture(scope="module", params=[False, True])
def encoders(bpe_file, request):
    reference_tokenizer = Tokenizer.from_file(str(bpe_file))
    reference_tokenizer.encode_special_tokens = request.param
    return TextEncoder(bpe_file.read_text(), request.param), reference_tokenizer


def make_sample_texts():
    rng = Random(3)
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.prose(rng, 60_000)]
    texts += [corpus.prose(rng, rng.randrange(200)) for _ in range(100)]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def expected_documents(texts, tokenizer_path, eos_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    start = 0
    expected = {}
    for doc_id in sorted(texts):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            eos_id,
        ]
        packed = np.array(ids, "<u4").tobytes()
        expected[doc_id] = {"start": start, "n_tokens": len(ids), "ids": packed}
        start += len(ids)
    return expected


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.none() | FRAGMENT_TEXTS | st.text(max_size=20), min_size=1, max_size=8
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("name", "end"), [(jobs.TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_shards_round_trip_all_documents(
    spark, as_if_large, folder, tokenizer_dir, name, end
):
    texts = make_sample_texts()
    tokenizer_path = tokenizer_dir / name
    manifest = write_token_shards(
        make_documents_df(spark, texts), folder, tokenizer_path, end, shard_tokens=1000
    )
    assert manifest.count() > 16
    assert collect_by_id(read_token_shards(folder)) == expected_documents(
        texts, tokenizer_path, end
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, texts), folder, tokenizer_path, end)


def test_reads_only_requested_frames_and_detects_corruption(spark, folder, bpe_file):
    texts = make_sample_texts()
    folder = folder / "a name with spaces"
    manifest = write_token_shards(make_documents_df(spark, texts), folder, bpe_file, 2)
    first_entry = manifest.orderBy("first_doc_id").first()
    shard_path = Path(folder.path, first_entry.shard)
    expected = expected_documents(texts, bpe_file, 2)
    data = shard_path.read_bytes()

    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    expected_bytes = b"".join(
        row["ids"] for row in list(expected.values())[: first_entry.n_documents]
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == expected_bytes

    # Simulate corruption: flip one bit and leave an orphaned file from a failed task.
    offset = ShardReader(pa.BufferReader(data)).offsets[1] - 1
    shard_path.write_bytes(
        data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
    )
    shard_path.with_name("tokens-0-lost.zst").write_bytes(data[:-3])
    requested_ids = sorted(texts)[1::3]
    id_rows = [
        (doc_id,) for doc_id in [*requested_ids, requested_ids[0], None, 5, -(2**63)]
    ]
    result_df = read_token_shards(folder, spark.createDataFrame(id_rows, "doc_id long"))
    assert collect_by_id(result_df) == {
        doc_id: expected[doc_id] for doc_id in requested_ids
    }
    with pytest.raises(PythonException, match=f"document {first_entry.first_doc_id} "):
        read_token_shards(folder).collect()
    for truncated in (data[:-3], data[:4]):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(truncated))


def test_empty_input_writes_no_shards(spark, folder, bpe_file):
    assert write_token_shards(
        make_documents_df(spark, {}), folder, bpe_file, 2
    ).isEmpty()
    assert read_token_shards(folder).isEmpty()


def test_token_files_match_reference_on_sample_corpus(
    spark, sample_dir, sample_texts, bpe_file
):
    expected = expected_documents(sample_texts, bpe_file, 2)
    for row in expected.values():
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert collect_by_id(jobs.token_files(spark, sample_dir)) == expected
