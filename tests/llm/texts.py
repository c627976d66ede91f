"""Test documents and helpers. All text, including any personal data, is synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from tengen.llm.tokenization import tokenizer_path
from tengen.sources.tables import table_path

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
_VOCABULARY = _SYLLABLES + [
    first + second for first in _SYLLABLES for second in _SYLLABLES
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "piece start length ids place content cell rank offset sequence_id shard score passages toxic family quality key "
    "row row_digest language level kept count digest halves centre tile group result cut spans item_ids held_out "
    "marked n_tokens measured_text fingerprint order a.b"
).split()


def make_prose(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        _VOCABULARY, [1 / (rank + 3) for rank in range(len(_VOCABULARY))], k=n_words
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two  Words",
    "it's 12,345.6 they'll 'Re !'s ''t\n\n\n  end \n",
    "ÉCOLE école e\u0301 \u0301 İ ΟΔΟΣ ß ﬁ 碁は深い。🙂🙂\u00a0no\u2003break\u3000 \u0085 \x1c\x00 \x7f",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>\n<|endoftext|>\n <|endof text|>",
    "q" * 5000,
    make_prose(30_000, seed=0),
]


def make_edge_case_documents() -> list[Document]:
    """Return the edge-case texts, followed by duplicate rows, an id with two texts, and rows with null ids."""
    duplicates = [(100, make_prose(40, 1))] * 3 + [
        (101, make_prose(30, 2)),
        (101, make_prose(20, 3)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, -2),
        *duplicates,
        (None, make_prose(25, 4)),
        (None, None),
    ]


def make_dataframe(
    spark: SparkSession,
    documents: Iterable[Document],
    add_clashing_columns: bool = True,
) -> DataFrame:
    """Build a documents DataFrame with three partitions, including ``CLASHING_COLUMNS`` by default."""
    documents = list(documents)
    ids, texts = ([document[index] for document in documents] for index in range(2))
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    metadata_columns = {
        "lang": lit("xx"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    extra_columns = dict.fromkeys(
        CLASHING_COLUMNS if add_clashing_columns else [], lit("extra")
    )
    return df.repartition(3).withColumns(metadata_columns | extra_columns)


def write_table(data_dir: object, name: str, **columns: pa.Array) -> str:
    """Write a Parquet table to the data directory and return the directory path."""
    pq.write_table(pa.table(columns), table_path(str(data_dir), name))
    return str(data_dir)


def load(
    data_dir: str,
    name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def serialize_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
