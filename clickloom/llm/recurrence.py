"""Distributed detection of the positions in a corpus that have duplicate hashes.

There is about one hash per word. One row per hash would be ten times the size of the corpus, so
each task packs the hashes for a bucket into a single row, called a packet. The bucket count scales
with the corpus, so each bucket holds the hashes of about `BUCKET_BYTES` of text. Duplicates within
a batch are resolved map-side and their hash is shuffled only once, so a passage shared by many
documents does not cause skew.

Packets compress less well as the bucket count grows. Rows are therefore identified by delta-encoded
sequential ids, which take about one byte regardless of the row key, and each key is sent only once.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays, workers
from clickloom.llm.hashing import mix64
from clickloom.llm.rows import ensure_deterministic_order, hint_shuffle_hash
from clickloom.scratch import materialize
from clickloom.session import get_shuffle_partitions

BUCKET_BYTES = 8 * workers.MEGABYTE
# Above this bucket count, a batch would put only a few hashes in each packet. Hashes are then
# packed per range of buckets, and routed to their final buckets after a first shuffle.
DIRECT_BUCKETS = 1 << 13
_BATCH_BYTES = 2 * workers.MEGABYTE

# A packet's address is `bucket * _ROLES + role`. `_SETTLED` entries are known duplicates.
# A `_NAMED` entry is not a position: it maps a row id to the row key, which is stored as its mark.
_PROBE, _INDEXED, _SETTLED, _NAMED, _ROLES = range(5)
_HASH_DTYPES = {"keys": "u4", "checks": "u8"}
_PAYLOAD_FIELDS = ("rows", "marks", *_HASH_DTYPES, "addresses")
_PACKET_SCHEMA = ", ".join(
    ["address long", *(f"{name} binary" for name in _PAYLOAD_FIELDS)]
)
_RUNS_SCHEMA = "row long, starts array<int>, ends array<int>"


class Probes(NamedTuple):
    """Hashes to look up, each with a position: a text's `row` and a non-negative mark within it.

    Every hash is matched against the `indexed` ones. Without `checks`, collisions cause a few false
    positives per ten thousand positions. With this secondary hash, a match requires 96 equal bits
    within a bucket.
    """

    rows: np.ndarray
    marks: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray | bool = True
    checks: np.ndarray | None = None


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the number of hash buckets from the total size of the `text` column."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BUCKET_BYTES + 1,
    )


def find_duplicate_positions(
    texts: DataFrame, make_probes: Callable[..., Iterable[Probes]], buckets: int
) -> DataFrame:
    """Find positions whose hash matches another, indexed position, and return both sides.

    `make_probes` is called per batch with the columns of `texts`, text first, and with the `row`
    key replaced by a sequential id. Texts that share a key must be equal. The result has one row
    per `row` with matches, with the matched marks as ascending half-open runs from `starts` to
    `ends`.
    """
    buckets_per_range = isqrt(buckets) if buckets > DIRECT_BUCKETS else 1
    row_column_index = texts.columns.index("row")

    def build_packets(*columns: pa.Array) -> Iterator[workers.Columns]:
        row_ids = columns[row_column_index].to_numpy()
        keys = columns[-1].to_numpy()
        routed_keys = _row_to_address(row_ids, buckets, _NAMED), {
            "rows": row_ids,
            "marks": keys,
        }
        routed_probes = (
            _route_probes(probes, buckets) for probes in make_probes(*columns[:-1])
        )
        for addresses, payload in chain([routed_keys], routed_probes):
            if buckets_per_range == 1:
                yield _pack(addresses, payload)
            else:
                yield _pack(
                    addresses // (_ROLES * buckets_per_range),
                    payload | {"addresses": addresses},
                )

    # A position's routing depends on the rest of its batch. After an executor is lost, some buckets
    # hold a task's first attempt and others its retry, so both must produce identical batches.
    ordered = ensure_deterministic_order(texts, "row")
    with_row_ids = ordered.withColumns(
        {"key": F.col("row"), "row": F.monotonically_increasing_id()}
    )
    packets = workers.map_batches(
        with_row_ids, _PACKET_SCHEMA, build_packets, _BATCH_BYTES
    )
    if buckets_per_range > 1:
        salted = packets.withColumn(
            "senders", F.spark_partition_id() % buckets_per_range
        )
        packets = workers.map_groups(
            salted, ["address", "senders"], _PACKET_SCHEMA, _forward_packets
        )
    matches = _map_buckets(
        packets, buckets, _PACKET_SCHEMA, partial(_match_bucket_hashes, buckets)
    )
    runs = _map_buckets(matches, buckets, _RUNS_SCHEMA, _build_runs_by_row)
    return hint_shuffle_hash(materialize(runs.dropDuplicates(["row"])))


def unpack_runs(
    starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's row index, start and end for a batch of `find_duplicate_positions` output."""
    row_indices = arrays.owners(arrays.lengths_to_offsets(arrays.get_lengths(starts)))
    return row_indices, starts.flatten().to_numpy(), ends.flatten().to_numpy()


def _map_buckets(
    packets: DataFrame, buckets: int, schema: str, func: Callable
) -> DataFrame:
    """Apply `func` to the packets of each bucket.

    Buckets are assigned round-robin; hash partitioning would give some tasks several and others none.
    """
    n_partitions = min(
        buckets, max(DIRECT_BUCKETS, get_shuffle_partitions(packets.sparkSession))
    )
    bucketed = packets.withColumn("bucket", (F.col("address") / _ROLES).cast("int"))
    partitioned = bucketed.repartitionById(n_partitions, "bucket")
    return workers.map_prepartitioned_groups(partitioned, ["bucket"], schema, func)


def _route_probes(
    probes: Probes, buckets: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Route each distinct hash to its hash bucket, and each in-batch duplicate to its row's bucket."""
    keys = probes.hashes.astype(np.uint32)
    checks = {} if probes.checks is None else {"checks": probes.checks}
    duplicates, group_offsets = _find_duplicates(keys, probes.hashes, *checks.values())
    roles = np.where(np.broadcast_to(probes.indexed, len(keys)), _INDEXED, _PROBE)
    group_roles = arrays.reduce_segments(np.maximum, roles[duplicates], group_offsets)
    roles[duplicates] = _SETTLED
    roles[duplicates[group_offsets[:-1]]] = group_roles
    needs_lookup = roles != _SETTLED

    rows, marks = _deduplicate_positions(
        probes.rows[duplicates], probes.marks[duplicates]
    )
    resolved = {"rows": rows, "marks": marks}
    padding = np.zeros(len(rows), np.uint32)
    payload = {"rows": probes.rows, "marks": probes.marks, "keys": keys, **checks}
    addresses = np.r_[
        (_hash_to_bucket(probes.hashes, buckets) * _ROLES + roles)[needs_lookup],
        _row_to_address(rows, buckets),
    ]
    return addresses, {
        name: np.r_[payload[name][needs_lookup], resolved.get(name, padding)]
        for name in payload
    }


def _forward_packets(packets: pa.Table) -> Iterator[workers.Columns]:
    has_keys = pc.is_valid(packets["keys"])
    for group in filter(
        len, (packets.filter(has_keys), packets.filter(pc.invert(has_keys)))
    ):
        payload = _unpack(group)
        yield _pack(payload.pop("addresses"), payload)


def _match_bucket_hashes(buckets: int, packets: pa.Table) -> Iterator[workers.Columns]:
    """Match the hashes in one bucket and route each match to its row's bucket."""
    key_packets, packets = _split_packets_by_role(packets)
    if len(key_packets):
        key_mapping = _unpack(key_packets)
        yield _pack(_row_to_address(key_mapping["rows"], buckets, _NAMED), key_mapping)
    if not len(packets):
        return
    payload = _unpack(packets)
    counts = arrays.get_lengths(packets["keys"]) // payload["keys"].itemsize
    roles = np.repeat((packets["address"].to_numpy() % _ROLES).astype(np.int8), counts)

    is_match = roles == _SETTLED
    hashes = (
        payload[name][~is_match] for name in ("keys", "checks") if name in payload
    )
    duplicates, group_offsets = _find_duplicates(*hashes)
    duplicates = np.flatnonzero(~is_match)[duplicates]
    has_indexed = (
        arrays.reduce_segments(np.maximum, roles[duplicates], group_offsets) == _INDEXED
    )
    is_match[duplicates[np.repeat(has_indexed, np.diff(group_offsets))]] = True

    rows, marks = _deduplicate_positions(
        payload["rows"][is_match], payload["marks"][is_match]
    )
    yield _pack(_row_to_address(rows, buckets), {"rows": rows, "marks": marks})


def _build_runs_by_row(packets: pa.Table) -> Iterator[workers.Columns]:
    key_packets, packets = _split_packets_by_role(packets)
    if not len(packets):
        return
    rows, marks = _deduplicate_positions(**_unpack(packets))
    run_offsets = arrays.find_run_offsets(rows, marks - np.arange(len(marks)))
    rows = rows[run_offsets[:-1]]
    starts = marks[run_offsets[:-1]]
    ends = marks[run_offsets[1:] - 1] + 1
    row_offsets = arrays.find_run_offsets(rows)
    key_mapping = _unpack(key_packets)
    keys = key_mapping["marks"][
        pc.index_in(rows[row_offsets[:-1]], pa.array(key_mapping["rows"])).to_numpy()
    ]
    yield keys, arrays.to_list_array(starts, row_offsets), arrays.to_list_array(
        ends, row_offsets
    )


def _split_packets_by_role(packets: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_key_packet = packets["address"].to_numpy() % _ROLES == _NAMED
    return packets.filter(is_key_packet), packets.filter(~is_key_packet)


def _find_duplicates(
    keys: np.ndarray, *others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group offsets of duplicates on the 32-bit key and all `others`.

    Sorting keys with their index packed into the low bits is much faster than an argsort.
    """
    packed_keys = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed_keys.sort()
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = (packed_keys[1:] ^ packed_keys[:-1]) >> 32 == 0
    indices = packed_keys[equals_previous[:-1] | equals_previous[1:]] & 0xFFFFFFFF
    if others:
        indices = indices[np.lexsort([column[indices] for column in others])]
    sizes = np.diff(
        arrays.find_run_offsets(*(column[indices] for column in (keys, *others)))
    )
    return indices[np.repeat(sizes > 1, sizes)], arrays.lengths_to_offsets(
        sizes[sizes > 1]
    )


def _deduplicate_positions(
    rows: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort positions, so that a retried task emits identical packets."""
    encoded = pa.array(rows).dictionary_encode()
    distinct_rows, ranks = np.unique(encoded.dictionary, return_inverse=True)
    positions = np.sort(ranks[encoded.indices.to_numpy()] << 32 | marks)
    positions = positions[arrays.find_run_offsets(positions)[:-1]]
    return distinct_rows[positions >> 32], positions.astype(np.int32)


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def _row_to_address(rows: np.ndarray, buckets: int, role: int = _SETTLED) -> np.ndarray:
    return _hash_to_bucket(mix64(rows), buckets) * _ROLES + role


def _pack(addresses: np.ndarray, payload: dict[str, np.ndarray]) -> workers.Columns:
    """Group the payload by address and serialize it into one packet per address."""
    order = addresses.astype(np.min_scalar_type(addresses.max(initial=0))).argsort(
        kind="stable"
    )
    addresses = addresses[order]
    offsets = arrays.find_run_offsets(addresses)
    packed = dict.fromkeys(_PAYLOAD_FIELDS, pa.nulls(len(offsets) - 1))
    for name, values in payload.items():
        packed[name] = _encode(name, values[order], offsets)
    return addresses[offsets[:-1]], *packed.values()


def _unpack(packets: pa.Table) -> dict[str, np.ndarray]:
    present_fields = (name for name in _PAYLOAD_FIELDS if not packets[name].null_count)
    return {
        name: _decode(name, packets[name].combine_chunks()) for name in present_fields
    }


def _encode(name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if name in _HASH_DTYPES:
        return arrays.to_binary_array(np.asarray(values, _HASH_DTYPES[name]), offsets)
    if name != "rows":
        return arrays.encode_varints(values, offsets)
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return arrays.encode_varints(deltas, offsets)


def _decode(name: str, column: pa.Array) -> np.ndarray:
    if name in _HASH_DTYPES:
        return arrays.from_binary_array(column)[0].view(_HASH_DTYPES[name])
    values, offsets = arrays.decode_varints(column)
    if name != "rows":
        return values
    prefix_sums = arrays.lengths_to_offsets(values)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
