"""Text operators configured with production parameters, each exposed as ``(spark, data_dir) -> DataFrame``."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tengen.llm.decontamination import find_contamination
from tengen.llm.fingerprints import fingerprint_documents
from tengen.llm.lattice import Vocabulary
from tengen.llm.likelihood import score_likelihood
from tengen.llm.minhash import SimilarityConfig
from tengen.llm.near_duplicates import near_duplicate_groups
from tengen.llm.packing import split_into_pieces, pack_pieces
from tengen.llm.pseudonyms import pseudonym_report
from tengen.llm.quality import classify_quality
from tengen.llm.token_counts import count_tokens
from tengen.llm.token_files import read_tokens, write_tokens
from tengen.llm.tokenization import tokenizer_path
from tengen.llm.toxicity import fit_toxicity
from tengen.sources.scratch import scratch_dir
from tengen.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
PACKED_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.tengen.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"


def read_text_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If unset, warn and fall back to a publicly known key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def require_pseudonym_key(spark: SparkSession) -> None:
    """Raise ``ValueError`` if no key is configured. One is required before publishing pseudonymised data."""
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        raise ValueError(
            f"Set {PSEUDONYM_KEY_CONF}; without it anyone could undo the pseudonyms"
        )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, each with its token ids and their checksum."""
    pieces = split_into_pieces(
        documents, tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's sequence and offset."""
    pieces = build_training_pieces(read_text_table(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS).select(*PACKED_COLUMNS)


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read it back and summarise each row."""
    output = output or scratch_dir(spark, "token-store")
    write_tokens(
        read_text_table(spark, data_dir),
        output,
        tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a quarter of the ids are held out from training."""
    documents = read_text_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_toxicity(
        documents, read_text_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its set of content-defined chunks."""
    return fingerprint_documents(read_text_table(spark, data_dir))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymised text with the number of replacements and the PII types found."""
    return pseudonym_report(read_text_table(spark, data_dir), get_pseudonym_key(spark))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a context window of ``limit`` tokens."""
    counts = count_tokens(
        read_text_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        read_text_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under the subword model. A fifth of the ids are held out from training."""
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    return score_likelihood(
        read_text_table(spark, data_dir), vocabulary, is_training=~_in_fold(1, 5)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item ids."""
    overlap = find_contamination(
        read_text_table(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, its threshold, and whether it passes."""
    documents = read_text_table(spark, data_dir)
    labels = read_text_table(spark, data_dir, "labels")
    return classify_quality(documents, labels).drop("row_digest")
