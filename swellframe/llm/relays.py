"""All-to-all message exchange between nodes, using a number of rows that grows linearly with the node count.

In a large corpus, one row per pair of nodes would amount to one row per record. Messages are instead batched into
*packets* and routed through a butterfly network: each hop replaces one more digit of the sender id with the receiver's,
and no node sends more than ``fan_out`` packets. Up to that many nodes need only one hop. Every hop reshuffles all the
data, so choose a fan-out at which a packet's payload still exceeds the per-row overhead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.llm.arrays import to_byte_buffer, lengths_to_offsets, run_starts
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

PACKET_SCHEMA = "stop bigint, labels binary, payloads binary"
_HEADER_DTYPE = np.dtype([("sender", "<u4"), ("receiver", "<u4"), ("n_bytes", "<u4")])


@dataclass(frozen=True)
class RelayNetwork:
    """A butterfly network of ``n_places`` nodes. Message tables have ``sender``, ``receiver`` and ``payload``."""

    n_places: int
    fan_out: int

    @property
    def n_hops(self) -> int:
        return next(n for n in count(1) if self.fan_out**n >= self.n_places)

    def parcels(self, messages: pa.Table, hop: int = 0) -> pa.Table:
        """Batch messages into packets by ``stop``, the node they reach after ``hop`` (the receiver on the last hop)."""
        radix = next(n for n in count(1) if n**self.n_hops >= self.n_places)
        stride = radix ** (self.n_hops - 1 - hop)
        senders, receivers = (
            messages[name].to_numpy().astype(np.int64)
            for name in ("sender", "receiver")
        )
        next_nodes = receivers // stride * stride + senders % stride
        order = np.argsort(next_nodes, kind="stable")
        data, offsets = to_byte_buffer(messages["payload"].take(order))
        headers = np.empty(len(order), _HEADER_DTYPE)
        starts = run_starts(next_nodes[order])
        headers["sender"], headers["receiver"], headers["n_bytes"] = (
            senders[order],
            receivers[order],
            np.diff(offsets),
        )
        columns = [
            next_nodes[order[starts]],
            split_record_bytes(headers, starts),
            split_record_bytes(data, offsets[starts]),
        ]
        return pa.table(columns, ["stop", "labels", "payloads"])

    def relayed(self, packets: DataFrame) -> DataFrame:
        """Forward first-hop packets through the remaining hops until each is addressed to its final receiver."""
        for hop in range(1, self.n_hops):
            packets = self.at_stops(
                packets,
                lambda incoming, hop=hop: self.parcels(unpack_messages(incoming), hop),
                PACKET_SCHEMA,
            )
        return packets

    def at_stops(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each ``stop`` group. A fixed partition count keeps Spark from coalescing small tasks."""
        n_partitions = min(
            self.n_places, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return (
            df.repartition(n_partitions, "stop")
            .groupBy("stop")
            .applyInArrow(lambda group: func(group), schema)
        )


def unpack_messages(packets: pa.Table) -> pa.Table:
    """Unpack packets into a table with one row per message."""
    headers = to_byte_buffer(packets["labels"])[0].view(_HEADER_DTYPE)
    payloads = split_record_bytes(
        to_byte_buffer(packets["payloads"])[0],
        lengths_to_offsets(headers["n_bytes"])[:-1],
    )
    return pa.table(
        {
            "sender": headers["sender"].copy(),
            "receiver": headers["receiver"].copy(),
            "payload": payloads,
        }
    )


def split_record_bytes(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``records`` at ``starts`` and return the raw bytes of each slice as a binary array."""
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())],
    )
