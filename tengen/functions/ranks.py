"""Player ranks: kyu (``30k`` up to ``1k``), amateur dan (``1d`` to ``9d``) and professional (``1p`` to ``9p``)."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rtrim, translate, when

_RANK_PATTERN = r"\A[0-9]{1,2}[kdpKDP]\??\z"


def normalize_rank(rank: Column) -> Column:
    """Lowercase a rank and strip the provisional ``?`` suffix. Return null for invalid ranks."""
    return when(rank.rlike(_RANK_PATTERN), translate(rank, "KDP?", "kdp"))


def rank_level(rank: Column) -> Column:
    """Map a rank to a numeric scale where ``1k`` is 0, ``1d`` is 1 and ``1p`` is 10. Return null for invalid ranks."""
    number = rtrim(rank, lit("kdpKDP?")).try_cast("int")
    is_kyu, is_dan = (
        rank.contains(letter) | rank.contains(letter.upper()) for letter in "kd"
    )
    return when(
        rank.rlike(_RANK_PATTERN),
        when(is_kyu, 1 - number).when(is_dan, number).otherwise(9 + number),
    )
