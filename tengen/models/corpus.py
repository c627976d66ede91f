"""Classification of games as professional or amateur based on their opening moves."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    get,
    least,
    lit,
    transform,
)

from tengen.functions import board, paths, sgf
from tengen.operators.parsing import readable_records
from tengen.sources.scratch import save

_BOOK_MOVES = 8
_FAR = 6


def _extract_features(stones: Column) -> Column:
    """Return hashed features: starting colour, exact opening moves, and each move's distance to the edges and last move."""

    def hash_opening_move(stone: Column, index: Column) -> Column:
        return F.hash(lit("book"), index, stone)

    def hash_edge_distances(stone: Column, index: Column) -> Column:
        edge_distances = (least(stone[field], lit(_FAR)) for field in ("near", "far"))
        return F.hash(lit("height"), index < _BOOK_MOVES, *edge_distances)

    def hash_move_distance(stone: Column, index: Column) -> Column:
        return F.hash(
            lit("reply"),
            least(board.distance(stone, get(stones, index - 1)), lit(_FAR)),
        )

    first_colour = array(F.hash(get(stones, 0)["colour"]))
    opening = transform(F.slice(stones, 1, _BOOK_MOVES), hash_opening_move)
    return concat(
        first_colour,
        opening,
        transform(stones, hash_edge_distances),
        transform(stones, hash_move_distance),
    )


def predict_corpus_membership(
    files_df: DataFrame, test_start: datetime, n_moves: int = 30
) -> DataFrame:
    """Train on corpus files modified before ``test_start`` and predict the probability that each other one is professional.

    The model is naive Bayes over features of the first ``n_moves`` moves, which trains in a single aggregation.
    """
    path = col("path")
    corpus = col("corpus")
    is_training = ~col("is_test")
    stones = board.stones_among(sgf.first_moves(col("main_line"), n_moves))
    examples = save(
        readable_records(files_df.filter(paths.corpus(path).isNotNull()))
        .withColumn("stones", stones)
        .select(
            "path",
            paths.corpus(path).alias("corpus"),
            _extract_features(col("stones")).alias("traits"),
            (col("modification_time") >= test_start).alias("is_test"),
        ),
        "traits",
        **{name: count_if(is_training & (corpus == name)) for name in paths.CORPORA},
    )
    if not all(examples.measured.values()):
        pro_prior = (examples.measured[paths.PROFESSIONAL_CORPUS] + 1) / (
            sum(examples.measured.values()) + 2
        )
        return examples.rows.filter("is_test").select(
            "path", "corpus", lit(pro_prior).alias("p_pro")
        )

    features_df = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=1 << 14
    ).transform(examples.rows)
    labelled_df = features_df.withColumn(
        "label", (corpus == paths.PROFESSIONAL_CORPUS).cast("double")
    )
    model = NaiveBayes(smoothing=0.3).fit(labelled_df.filter(is_training))
    p_pro = vector_to_array(col("probability"))[1]
    return model.transform(features_df.filter("is_test")).select(
        "path", "corpus", p_pro.alias("p_pro")
    )
