"""Near-duplicate document detection using tensored MinHash banding and exact verification.

1. Documents with identical shingle sets are deduplicated.
2. Half-keys unique to one document are dropped. Each pair of the remaining half-keys forms an LSH bucket key.
3. A bucket's *centre* is its minimum id. Buckets with the same centre are merged into a *neighbourhood*, so a
   pair that shares hundreds of buckets is compared only a few times.
4. Neighbourhoods are split into blocks of bounded size. A task verifies the candidate pairs in a block against the
   full shingle sets and emits a spanning forest rather than all pairs.
5. In a multi-block neighbourhood, documents still outside the largest component are compared with all the others,
   two blocks at a time. This ensures no candidate is missed, regardless of bucket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tengen.llm.minhash import SimilarityConfig
from tengen.llm.tables import broadcast_if_small, save_with_row_count
from tengen.llm.tasks import map_texts, group_sorted_batches, utf8_texts
from tengen.operators.components import connected_components
from tengen.operators.joins import Lookup
from tengen.sources.scratch import MaterializedTable, release, save, working_tables

BLOCK_DOCUMENTS = 512
# A document's weight increases by one per this many shingles, so a block holds only a few very long documents.
_SHINGLES_PER_DOCUMENT = 1024
_MAX_WEIGHT = BLOCK_DOCUMENTS // 2


def _deduplicate_shingle_sets(signatures: DataFrame) -> MaterializedTable:
    """Return one row per distinct shingle set, identified by its minimum document id."""
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    id_aggs = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    return save(
        valid_signatures.groupBy("digest", "n_shingles", "halves").agg(*id_aggs),
        "shingle-sets",
    )


def _exact_duplicate_edges(signatures: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each shingle set's minimum id to its duplicates. Skewed digests are salted."""
    duplicated = save(
        shingle_sets.filter(col("doc_id") < col("last_id")).select("digest", "doc_id"),
        "copied-sets",
    )
    ids = signatures.filter(col("doc_id").isNotNull()).select(
        "digest", col("doc_id").alias("b"), "_metadata.row_index"
    )
    edges = Lookup(ids, "digest").fetch(ids, "digest", duplicated, "digest", a="doc_id")
    return edges.select("a", "b").filter(col("a") != col("b"))


def _build_neighbourhoods(shingle_sets: DataFrame) -> MaterializedTable:
    """Return ``(centre, doc_id, weight)`` rows. Any two documents that share a bucket key share a neighbourhood."""
    weight = expr(f"least(1 + n_shingles div {_SHINGLES_PER_DOCUMENT}, {_MAX_WEIGHT})")
    half_keys = shingle_sets.select(
        "doc_id", weight.alias("weight"), explode("halves").alias("half")
    )
    shared_half_keys = save(
        half_keys.groupBy("half").count().filter("count > 1").select("half"),
        "shared-halves",
    )
    doc_half_keys = (
        half_keys.join(shared_half_keys.rows, "half")
        .groupBy("doc_id", "weight")
        .agg(collect_set("half").alias("halves"))
    )
    pairable = save(
        doc_half_keys.filter(size("halves") > 1).withColumn(
            "halves", sort_array("halves")
        ),
        "pairable-halves",
    )

    remaining_half_keys = F.slice("halves", col("place") + 2, size("halves"))
    bucket_keys = (
        pairable.rows.select("*", posexplode("halves").alias("place", "first"))
        .select(
            "doc_id", "weight", "first", explode(remaining_half_keys).alias("second")
        )
        .select("doc_id", "weight", xxhash64("first", "second").alias("key"))
    )
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("centre"), count("*").alias("size")
    )
    centres = save(buckets.filter("size > 1").select("key", "centre"), "bucket-centres")
    members = save(
        bucket_keys.join(centres.rows, "key")
        .select("centre", "doc_id", "weight")
        .distinct(),
        "neighbourhoods",
    )
    release(shared_half_keys, pairable, centres)
    return members


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "centre"), n_blocks_col)


def _build_cross_block_tiles(
    members: DataFrame, components: DataFrame, block_documents: int
) -> DataFrame:
    """Build two-block tiles pairing each document outside its neighbourhood's largest component with all others.

    Those documents take the first block ids and the largest component takes the rest. Its blocks are already
    connected, so they are not compared with each other.
    """
    labelled = members.join(components.toDF("doc_id", "leader"), "doc_id", "left")
    labelled = save(
        labelled.select(*members.columns, coalesce("leader", "doc_id").alias("group")),
        "labelled",
    ).rows
    component_weights = labelled.groupBy("centre", "group").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("centre").agg(
        max_by("group", "weight").alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_documents).alias("n_stray"),
        ceil(F.max("weight") / block_documents).alias("n_main"),
    )
    unresolved = save_with_row_count(block_counts.filter("n_stray > 0"), "unsettled")
    is_outside_main = col("group") != col("main")
    n_blocks = col("n_stray") + col("n_main")
    block_id = when(is_outside_main, _block_id("n_stray")).otherwise(
        col("n_stray") + _block_id("n_main")
    )
    partner_block_ids = sequence(
        lit(0), when(is_outside_main, n_blocks).otherwise(col("n_stray")) - 1
    )
    return (
        labelled.join(broadcast_if_small(unresolved), "centre")
        .withColumn("partner", explode(partner_block_ids))
        .withColumn(
            "tile",
            least(block_id, "partner") * n_blocks + greatest(block_id, "partner"),
        )
    )


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that connect components containing similar texts within each tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in group_sorted_batches(batches, "centre", "tile"):
            edges = []
            for tile in complete_tiles:
                ids, tile_texts = tile["doc_id"].to_numpy(), utf8_texts(tile["text"])
                edges += [
                    (ids[i], ids[j])
                    for i, j in similarity.links(tile_texts, tile["group"].to_numpy())
                ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
            )

    return (
        tiles.select("doc_id", "centre", "tile", "group")
        .hint("shuffle_hash")
        .join(texts, "doc_id")
        .repartition("centre", "tile")
        .sortWithinPartitions("centre", "tile", "doc_id")
        .mapInArrow(verify_tiles, "a long, b long")
    )


def _find_duplicate_components(
    documents: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> MaterializedTable:
    """Return connected components as ``(node, leader)`` rows for documents with at least one edge."""
    shingle_sets = _deduplicate_shingle_sets(signatures)
    members = _build_neighbourhoods(shingle_sets.rows)
    candidates = save_with_row_count(
        members.rows.select("doc_id").distinct(), "candidates"
    )
    texts = save(
        documents.join(broadcast_if_small(candidates), "doc_id", "semi").distinct(),
        "candidate-texts",
    )
    block_counts = members.rows.groupBy("centre").agg(
        ceil(F.sum("weight") / block_documents).alias("n_blocks")
    )
    multi_block_centres = save_with_row_count(
        block_counts.filter("n_blocks > 1"), "split-neighbourhoods"
    )

    blocks = members.rows.join(
        broadcast_if_small(multi_block_centres), "centre", "left"
    ).fillna({"n_blocks": 1})
    tiles = blocks.withColumns({"tile": _block_id("n_blocks"), "group": col("doc_id")})
    edges = _verify_candidate_edges(tiles, texts.rows, similarity).union(
        _exact_duplicate_edges(signatures, shingle_sets.rows)
    )
    components = connected_components(edges)
    if multi_block_centres.measured["n_rows"]:
        initial_components = components
        multi_block_members = members.rows.join(
            broadcast_if_small(multi_block_centres), "centre", "semi"
        )
        tiles = _build_cross_block_tiles(
            multi_block_members, initial_components.rows, block_documents
        )
        components = connected_components(
            _verify_candidate_edges(tiles, texts.rows, similarity).union(
                initial_components.rows
            )
        )
        initial_components.release()
    return components


def _min_id_per_component(components: DataFrame) -> DataFrame:
    """Map each linked document to its component's minimum id, as ``(doc_id, smallest)``. Huge components are salted."""
    min_ids = save(
        components.groupBy("leader").agg(F.min("node").alias("smallest")),
        "smallest-ids",
    )
    labelled = Lookup(components, "leader").fetch(
        components, "leader", min_ids, "leader", smallest="smallest"
    )
    return labelled.select(col("node").alias("doc_id"), "smallest")


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for the document with that id.
    Words are split on ASCII whitespace, with A-Z lowercased. A text that is null or has no words matches nothing.
    Rows that share an id are treated as one document, which can match on any of their texts. A row with a null id
    matches nothing and is kept, with a null component.
    """
    documents = documents.select(col("doc_id").cast("long"), "text")
    signatures = map_texts(
        documents,
        similarity.signatures,
        "n_shingles long, digest binary, halves array<long>",
    )
    with working_tables() as keep:
        saved_signatures = save(signatures, "signatures").rows
        component_ids = _min_id_per_component(
            _find_duplicate_components(
                documents, saved_signatures, similarity, block_documents
            ).rows
        )
        columns = (
            "doc_id",
            "n_shingles",
            coalesce("smallest", "doc_id").alias("component_id"),
        )
        groups = keep(
            save(
                saved_signatures.join(component_ids, "doc_id", "left").select(*columns),
                "groups",
            )
        )
    return groups.rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept.

    When several rows share an id, the row whose text sorts last is kept.
    Texts are shuffled only if the set of ids to drop is too large to broadcast.
    """
    with working_tables() as keep:
        groups = near_duplicate_groups(documents, similarity).filter(
            col("doc_id").isNotNull()
        )
        duplicates = (
            groups.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
        )
        saved_duplicates = keep(
            save_with_row_count(duplicates, "surplus-ids", n_repeated=count_if("kept"))
        )
    duplicate_ids = broadcast_if_small(saved_duplicates)
    unique_docs = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    if not saved_duplicates.measured["n_repeated"]:
        return unique_docs
    repeated_id_docs = documents.join(
        duplicate_ids,
        (documents["doc_id"] == duplicate_ids["doc_id"]) & duplicate_ids["kept"],
        "semi",
    )
    row_struct = struct("*")
    rows = repeated_id_docs.select(
        "doc_id",
        row_struct.alias("row"),
        struct("text", to_json(row_struct)).alias("order"),
    )
    return unique_docs.union(
        rows.groupBy("doc_id").agg(max_by("row", "order").alias("row")).select("row.*")
    )
