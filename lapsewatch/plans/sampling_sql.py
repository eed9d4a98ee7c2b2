"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.sampling`."""

from lapsewatch.plans.common_sql import union

_SAMPLING_ORDER = """
SELECT msno, is_churn,
       row_number() OVER (PARTITION BY is_churn ORDER BY md5('42:' || msno)) AS drawn,
       count(*) OVER (PARTITION BY is_churn) AS class_size,
       count(*) OVER () AS n
FROM churn_labels
"""


def _class_quota(sample_size: str) -> str:
    """Build the SQL expression for a class's share of ``sample_size``, using the largest remainder method.

    With two classes, nonzero remainders sum to n, so the one above n / 2 gets the extra row. Ties go to class 0.
    """
    doubled_remainder = f"2 * ({sample_size} * class_size % n)"
    rounds_up = f"{doubled_remainder} > n OR ({doubled_remainder} = n AND is_churn = 0)"
    return f"({sample_size} * class_size // n + ({rounds_up})::INT)"


STRATIFIED_SPLIT = f"""
SELECT msno, is_churn, if(drawn > class_size - {_class_quota("((n + 4) // 5)")}, 'holdout', 'train') AS split
FROM ({_SAMPLING_ORDER})
"""

STRATIFIED_FRACTION = f"""
SELECT msno, is_churn, drawn <= greatest(1, class_size * 4 // 5) AS in_sample FROM ({_SAMPLING_ORDER})
"""

STRATIFIED_SUBSAMPLE = union(
    f"""SELECT {size} AS sample_size, msno, is_churn, drawn <= {_class_quota(f"least({size}, n)")} AS in_sample
        FROM ({_SAMPLING_ORDER})"""
    for size in (200_000, 1_000)
)

CLASS_WEIGHTS = """
SELECT msno, is_churn,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_churn)) AS balanced_weight,
       if(is_churn = 0, 1, sum(1 - is_churn) OVER () / greatest(1, sum(is_churn) OVER ()))::DOUBLE AS positive_weight
FROM churn_labels
"""
