"""How much text a task holds at once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from renewbook.session import apply_required_conf


def test_long_texts_come_in_small_batches(spark):
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([batch.nbytes] * len(batch), pa.int64())

    texts = apply_required_conf(spark).range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))  # 30 MB
    sizes = texts.select(F.arrow_udf(batch_bytes, "long")("text").alias("n"))
    assert sizes.agg(F.count("n"), F.max("n") < 8_000_000).first() == (3000, True)
