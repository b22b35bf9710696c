"""Let operators on documents pass through columns of any name."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

READ = ("doc_id", "text", "source", "n_chars")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator that returns the columns it got, in their order.

    Columns that it does not read have numbers for names while it runs, so none can
    be mistaken for one of its own.
    """

    @wraps(operator)
    def run(documents: DataFrame, *args, **options) -> DataFrame:
        names = documents.columns
        plain = [name if name in READ else f"kept_{i}" for i, name in enumerate(names)]
        return operator(documents.toDF(*plain), *args, **options).toDF(*names)

    return run
