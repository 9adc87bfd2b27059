"""Aggregate corpus-wide counts of 64-bit keys and return them to the blocks containing each key.

Each block sends its sorted keys and local counts as one compressed request per shard (key range).
The shard's task sums the counts and responds in the same key order. A frequent key contributes only
one entry per block, which avoids partition skew.

A large corpus needs so many shards that each request would contain only a key or two. In that case,
relay tasks merge requests from many blocks before splitting them into narrower ranges. Every task
sends a few large messages at any scale, and the hop count is logarithmic in the corpus size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstar.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    compress_sorted_ints,
    unpack,
    decompress_sorted_ints,
)
from vitalstar.llm.corpus import store

REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)

_RESPONSE_SCHEMA = "shard bigint, block bigint, counts binary, known bigint"


@dataclass(frozen=True)
class CountExchange:
    """Routing plan that splits every key range into ``fan_out`` subranges at each hop."""

    fan_out: int
    hops: int

    @classmethod
    def over(cls, min_shards: int, max_fan_out: int) -> Self:
        """Create the exchange with the fewest hops that yields at least ``min_shards`` shards."""
        hops = next(n for n in count(1) if max(max_fan_out, 2) ** n >= min_shards)
        return cls(next(n for n in count(1) if n**hops >= min_shards), hops)

    def request(
        self, block_id: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.RecordBatch:
        """Build one request per shard from a block's ascending keys and local counts."""
        shard_ids = (keys >> 32) * np.uint64(self.fan_out**hop) >> 32
        shards, offsets = np.unique(shard_ids, return_index=True)
        partitions = zip(
            shards.tolist(), np.split(keys, offsets[1:]), np.split(counts, offsets[1:])
        )
        messages = [
            {
                "shard": shard,
                "block": block_id,
                "keys": compress_sorted_ints(shard_keys),
                "counts": compress_ints(shard_counts),
            }
            for shard, shard_keys, shard_counts in partitions
        ]
        return pa.RecordBatch.from_pylist(messages, REQUEST_SCHEMA)


def resolve_count_requests(
    exchange: CountExchange, requests: DataFrame, hop: int = 1
) -> tuple[DataFrame, int]:
    """Return materialized responses by ``block`` and the number of keys with a nonzero total."""
    if hop == exchange.hops:
        responses = store(
            requests.groupBy("shard").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            ),
            "counts",
        )
        num_keys = (
            responses.select("shard", "known").distinct().agg(F.sum("known")).first()[0]
        )
        return responses, num_keys or 0

    def forward_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        sender_id = group["relay"][0].as_py()
        return pa.table(
            exchange.request(sender_id, merged.keys, merged.totals(), hop + 1)
        )

    relay_id = pmod(xxhash64("block"), lit(exchange.fan_out ** (exchange.hops - hop)))
    relay_groups = store(requests.withColumn("relay", relay_id), "requests").groupBy(
        "shard", "relay"
    )
    next_requests = relay_groups.applyInArrow(
        forward_requests, from_arrow_schema(REQUEST_SCHEMA)
    )
    responses, num_keys = resolve_count_requests(exchange, next_requests, hop + 1)
    with_parent = responses.withColumn("parent", expr(f"shard div {exchange.fan_out}"))
    cogrouped = relay_groups.cogroup(with_parent.groupBy("parent", "block"))
    return (
        store(cogrouped.applyInArrow(_route_responses, _RESPONSE_SCHEMA), "counts"),
        num_keys,
    )


def decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode one block's responses into counts, in key order."""
    return _decompress_and_concat(answers.sort_by("shard")["counts"].to_pylist())


def _decompress_and_concat(payloads: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0), *map(unpack, payloads)])


class _MergedRequests:
    """The requests received by one task, merged into sorted, deduplicated ``keys``."""

    def __init__(self, requests: pa.Table) -> None:
        request_keys = [
            decompress_sorted_ints(keys) for keys in requests["keys"].to_pylist()
        ]
        self._requests = requests
        self._cuts = lengths_to_offsets([len(keys) for keys in request_keys])[1:-1]
        self.keys, self._which = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )

    def totals(self) -> np.ndarray:
        """Sum the senders' local counts by key."""
        return np.bincount(
            self._which, _decompress_and_concat(self._requests["counts"].to_pylist())
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from the per-key totals."""
        columns = {
            "shard": self._requests["shard"],
            "block": self._requests["block"],
            "counts": [
                compress_ints(counts)
                for counts in np.split(totals[self._which], self._cuts)
            ],
            "known": np.full(len(self._requests), np.count_nonzero(totals)),
        }
        return pa.table(columns)


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.replies(merged.totals())


def _route_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).replies(decode_response_counts(answers))
