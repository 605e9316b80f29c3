"""Deterministic train/holdout split."""

from pyspark.sql import DataFrame


def split_holdout(
    df: DataFrame, key: str, modulus: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return training and holdout sets, holding out rows whose ``key`` is divisible by ``modulus``.

    The split depends only on the id, so assignments stay stable as the data grows.
    """
    is_holdout = f"{key} % {modulus:d} = 0"
    return df.filter(f"NOT ({is_holdout})"), df.filter(is_holdout)
