"""Select, order and label the report columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_report_columns(df: DataFrame, layout: Sequence[tuple[str, str]], labelled: bool = False) -> DataFrame:
    """Keep the layout's columns in layout order, optionally renamed to their labels."""
    if labelled:
        return df.select(*[F.col(name).alias(label) for name, label in layout])
    return df.select(*[name for name, _ in layout])
