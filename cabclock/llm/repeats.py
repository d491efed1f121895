"""Find the hashes that occur more than once in a corpus.

There is about one hash per word, so shuffling one row per hash would take many times the size of
the text. Instead, each chunk of texts resolves its duplicates locally and sends each distinct hash
once, packed into arrays, to a shard of the hash space. Even for a hot key, a shard receives at most
one occurrence per chunk and retains only the earliest one as it streams through its input.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, sort_array, xxhash64

from cabclock.llm.arrays import mix64, run_offsets, to_lists
from cabclock.llm.corpus import KEY, KEY_SCHEMA, Corpus
from cabclock.llm.tables import checkpoint
from cabclock.llm.tasks import Columns, make_batch_builder, map_chunks, release_memory

_SHARD_BATCH_SCHEMA = "shard bigint, place array<bigint>, tie array<bigint>, position array<int>, hash array<bigint>"


class Occurrences(NamedTuple):
    """The hash occurrences in a batch of texts, ordered by text and position.

    ``route`` is the shard key. Two occurrences match only if both hash and shard are equal, so an
    independent shard key keeps the false positive rate per occurrence at shard size / 2**64,
    regardless of corpus size.
    """

    text_no: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    route: np.ndarray


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for duplicate detection. They do not affect the result.

    ``hashes_per_shard`` bounds a task's memory. The shards are processed in ``passes`` over the
    text, and only one pass's shuffle files exist at a time. With more than ``fan_out`` shards in a
    pass, packed rows would hold only a hash or two, so an intermediate shuffle repacks them.
    """

    hashes_per_shard: int = 500_000
    passes: int = 2
    fan_out: int = 4096


def find_repeats(
    corpus: Corpus,
    occurrences_in: Callable[[pa.Array], Occurrences],
    bytes_per_hash: float,
    output_field: Literal["position", "hash"],
    spare_earliest: bool,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return ``repeats`` (sorted, distinct positions or hashes) for each document that has any.

    With ``spare_earliest``, the first occurrence of a hash in corpus order is not reported.
    """
    passes = sharding.passes
    target_shards = (
        corpus.text_bytes / bytes_per_hash / sharding.hashes_per_shard / passes
    )
    shards = max(math.ceil(target_shards), corpus.spark.sparkContext.defaultParallelism)
    schema = f"{KEY_SCHEMA}, found bigint"
    to_batch = make_batch_builder(schema)

    def process_shard(
        key: tuple[pa.Scalar], parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        frames = map(_unpack, parcels)
        if key[0].as_py() < shards:
            frames = _find_repeats_in_shard(
                frames, spare_earliest, 2 * sharding.hashes_per_shard
            )
        for frame in frames:
            yield to_batch([frame[name].to_numpy() for name in (*KEY, output_field)])
        release_memory()

    def run_pass(pass_no: int) -> DataFrame:
        partitioner = partial(
            _assign_shards, occurrences_in, spare_earliest, shards, passes, pass_no
        )
        packed = _route_to_shards(
            corpus.texts.drop("doc_id"),
            partitioner,
            math.ceil(shards / sharding.fan_out),
        )
        return checkpoint(packed.groupBy("shard").applyInArrow(process_shard, schema))

    duplicates = reduce(DataFrame.union, map(run_pass, range(passes)))
    return duplicates.groupBy(KEY).agg(
        sort_array(collect_set("found")).alias("repeats")
    )


def _route_to_shards(
    texts: DataFrame,
    partitioner: Callable[[pa.RecordBatch], list[np.ndarray]],
    shards_per_range: int,
) -> DataFrame:
    """Pack occurrences into rows that each target a single shard.

    If ``shards_per_range`` exceeds 1, rows are first packed by shard range, then salted into that
    many groups per range and repacked by shard.
    """
    if shards_per_range == 1:
        return map_chunks(
            texts, lambda chunk: _pack(*partitioner(chunk)), _SHARD_BATCH_SCHEMA
        )
    to_batch = make_batch_builder(_SHARD_BATCH_SCHEMA)

    def pack_by_range(chunk: pa.RecordBatch) -> Columns:
        shard, *fields = partitioner(chunk)
        return _pack(shard // shards_per_range, *fields, shard)

    def repack(parcels: pa.Table) -> pa.Table:
        *fields, shard = (column.to_numpy() for _, column in _unpack(parcels).items())
        return pa.table(to_batch(_pack(shard, *fields)))

    packed = map_chunks(
        texts, pack_by_range, f"{_SHARD_BATCH_SCHEMA}, onward array<bigint>"
    )
    salt = pmod(xxhash64("place", "tie", "position"), lit(shards_per_range))
    return packed.groupBy("shard", salt).applyInArrow(repack, _SHARD_BATCH_SCHEMA)


def _assign_shards(
    occurrences_in: Callable[[pa.Array], Occurrences],
    spare_earliest: bool,
    shards: int,
    passes: int,
    pass_no: int,
    chunk: pa.RecordBatch,
) -> list[np.ndarray]:
    """Return the shard and fields of each occurrence in this pass.

    Duplicates within the chunk go to bypass shards, whose ids start at ``shards``.
    """
    chunk = chunk.sort_by([(name, "ascending") for name in KEY])
    sort_key, tiebreaker = (chunk[name].to_numpy() for name in KEY)
    occurrences = occurrences_in(chunk["text"])
    in_pass = np.flatnonzero(occurrences.route % passes == pass_no)
    text_idx, position, hashes, shard_key = (column[in_pass] for column in occurrences)

    index = pd.Index(hashes)
    is_duplicate = index.duplicated()
    first_idx = np.flatnonzero(~is_duplicate)
    duplicate_idx = np.flatnonzero(
        is_duplicate if spare_earliest else index.duplicated(keep=False)
    )
    bypass_shard = shards + mix64(sort_key ^ tiebreaker) % shards
    shard = np.concatenate(
        [shard_key[first_idx] // passes % shards, bypass_shard[text_idx[duplicate_idx]]]
    )

    selected = np.concatenate([first_idx, duplicate_idx])
    row_idx = text_idx[selected]
    hashes = hashes[selected].view(np.int64)
    return [
        shard.view(np.int64),
        sort_key[row_idx],
        tiebreaker[row_idx],
        position[selected],
        hashes,
    ]


def _pack(shard: np.ndarray, *fields: np.ndarray) -> Columns:
    sorted_keys = np.sort(shard << 32 | np.arange(len(shard)))
    shard = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    offsets = run_offsets(shard)
    return [shard[offsets[:-1]], *(to_lists(offsets, field[order]) for field in fields)]


def _unpack(parcels: pa.RecordBatch | pa.Table) -> pd.DataFrame:
    fields = {
        name: pc.list_flatten(parcels[name]).to_numpy()
        for name in parcels.column_names[1:]
    }
    return pd.DataFrame(fields, copy=False)


def _find_repeats_in_shard(
    frames: Iterator[pd.DataFrame], spare_earliest: bool, batch_size: int
) -> Iterator[pd.DataFrame]:
    """Yield duplicates every ``batch_size`` rows, retaining only each hash's earliest occurrence."""
    retained: list[pd.DataFrame] = []
    for batch in _batch_frames(frames, batch_size):
        combined = pd.concat([*retained, *batch], ignore_index=True)
        has_duplicates = combined.duplicated("hash", keep=False)
        repeated = combined[has_duplicates].sort_values([*KEY, "position"])
        is_duplicate = repeated.duplicated("hash")
        yield repeated[is_duplicate] if spare_earliest else repeated
        retained = [combined[~has_duplicates], repeated[~is_duplicate]]


def _batch_frames(
    frames: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[list[pd.DataFrame]]:
    batch, n_rows = [], 0
    for frame in frames:
        batch.append(frame)
        n_rows += len(frame)
        if n_rows >= min_rows:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch
