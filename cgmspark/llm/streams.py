"""Work on rows that arrive sorted within their group, one group after another, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, key: str, order: list[str], text: str, separator: str, out: str) -> DataFrame:
    """``key`` and ``out``: the SHA-256 (lower-case hex, UTF-8) of each key's texts in ``order``, joined by ``separator``.

    The texts of a key pass through one task in order, as the digest demands, but only the digest's state is kept.
    Null texts are left out. ``key`` must not be null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []
        for batch in batches:
            for k, t in zip(batch["k"], batch["t"]):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256(t.encode())
                else:
                    state.update((separator + t).encode())
            yield pd.DataFrame(done, columns=[key, out])
            done = []
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, out])

    kind = rows.schema[key].dataType.simpleString()
    narrow = rows.select(F.col(key).alias("k"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(text).cast("string").alias("t"))
    places = [f"o{i}" for i in range(len(order))]
    return (
        narrow.where("t is not null")
        .repartition("k")
        .sortWithinPartitions("k", *places)
        .select("k", "t")
        .mapInPandas(run, f"`{key}` {kind}, `{out}` string")
    )
