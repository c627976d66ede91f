"""Test chunking against a byte-by-byte gear hash, and containment against sets of raw chunks."""

import pytest
from pyspark.sql.functions import col

from tengen.llm import fingerprints
from tengen.llm.fingerprints import Chunker
from tests.compare import assert_rows_equal, rows
from tests.llm import texts


def reference_chunks(text, chunker=Chunker()):
    chunks = set()
    chunk = b""
    rolling_hash = 0
    gear_table = fingerprints._GEAR_TABLE.tolist()
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 65536
        base_threshold = 65536 // chunker.normal_size
        threshold = (
            base_threshold // 2
            if len(chunk) <= chunker.normal_size
            else base_threshold * 2
        )
        if (
            len(chunk) >= chunker.min_size
            and rolling_hash < threshold
            or len(chunk) == chunker.max_size
        ):
            chunks.add(chunk)
            chunk, rolling_hash = b"", 0
    return (chunks | {chunk}) - {b""}


def reference_containment(part, whole):
    part_chunks = reference_chunks(part)
    whole_chunks = reference_chunks(whole)
    return (
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


@pytest.mark.parametrize(
    "chunker", [Chunker(), Chunker(16, 16, 16), Chunker(64, 200, 300)]
)
def test_edge_case_chunk_lengths_match_reference_rolling_hash(spark, chunker):
    documents = texts.make_edge_case_documents()
    actual = rows(
        fingerprints.fingerprint_documents(
            texts.make_dataframe(spark, documents), chunker
        )
    )
    lengths = [
        (doc_id, sorted(chunk & 0xFFFF for chunk in chunks))
        for doc_id, chunks in actual
    ]
    assert_rows_equal(
        lengths,
        [
            (doc_id, sorted(map(len, reference_chunks(text, chunker))))
            for doc_id, text in documents
        ],
    )


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = texts.make_prose(1500, 1)
    other = texts.make_prose(1500, 2)
    pairs = [
        (text, text),
        (text, f"é{other} {text}"),
        (text, text[: len(text) // 2] + other),
        (text, other),
    ]
    pairs += [("", None), (None, "x"), ("x", ""), ("x", "x")]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    chunks_df = pairs_df.select(
        *(fingerprints.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    scores = [
        score
        for (score,) in rows(
            chunks_df.select(fingerprints.containment(col("part"), col("whole")))
        )
    ]
    assert scores == pytest.approx([reference_containment(*pair) for pair in pairs])
    assert scores == pytest.approx([1, 1, 0.5, 0, 1, 0, 0, 1], abs=0.04)


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ValueError, match="ascend"):
        Chunker(64, 32, 256)
