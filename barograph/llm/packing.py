"""Pack tokenized documents into training sequences with little padding.

``tokenize_and_split`` tokenizes, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` builds the sequences. Packing uses only lengths, so callers that need just
the packing plan can drop the token ids first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    substring,
    transform,
    xxhash64,
)

from barograph.llm.batches import (
    MEGABYTE,
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
    slice_by_bytes,
)
from barograph.llm.differencing import reduce_padding, pack_bins
from barograph.llm.frames import broadcast_if_small, text_or_empty, unique_column_name
from barograph.llm.prefix_sums import prefix_sums
from barograph.llm.tokenizer import ByteLevelTokenizer
from barograph.sources.workspace import materialize

CAPACITY = 2048
END_ID = 1
ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 8 * MEGABYTE
# Limits the broadcast hash table to about 50 MB.
_MAX_BROADCAST_PLACEMENTS = 400_000
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = (
    "piece long, skipped long, length long, sequence_id long, offset long"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, and ``ids`` encoded as
    little-endian uint32. A null or empty text yields only ``end_id``. Every row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
                ids, token_counts = tokenizer.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    ID_TYPE, copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids_with_eos, token_counts + 1, capacity
                )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_size: int = 1024,
    max_padding: float = 0.02,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Pieces are ranked by length and assigned round-robin to groups of at most ``group_size``, each
    packed by Karmarkar-Karp differencing. Regardless of duplicates, every group is bounded in size
    and follows the corpus's length distribution, so it has short pieces to fill the gaps left by
    long ones. The result does not depend on input partitioning.

    If packing whole pieces leaves a group's padding fraction above ``max_padding``, some are split
    to fill the gaps. Each segment is a row with its own ``start``, ``length`` and ``ids`` (if any).

    Offsets are contiguous from 0; sequence ids are unique but not consecutive. Empty input gives
    empty output. Existing ``sequence_id`` and ``offset`` are replaced; other columns are preserved.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        lengths = group["length"].to_pylist()
        bins = pack_bins(lengths, capacity, slack=capacity // 100)
        sequences = reduce_padding(bins, lengths, capacity, max_padding)
        piece_indices, segment_starts, segment_lengths = np.array(
            [segment for seq in sequences for segment in seq]
        ).T
        segment_counts = [len(seq) for seq in sequences]
        sequence_indices = counts_to_parent_indices(segment_counts)
        offsets = counts_to_offsets(segment_lengths)
        return pa.table(
            {
                "piece": group["piece"].take(piece_indices),
                "skipped": segment_starts,
                "length": segment_lengths,
                "sequence_id": group["group"][0].as_py() * group_size
                + sequence_indices,
                "offset": offsets[:-1]
                - offsets[counts_to_offsets(segment_counts)[sequence_indices]],
            }
        )

    join_key = unique_column_name(pieces, "piece")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, monotonically_increasing_id()
        )
    )
    piece_lengths = keyed_pieces.select(
        col(join_key).alias("piece"), xxhash64("doc_id", "start").alias("lot"), "length"
    )
    num_groups = max(1, math.ceil(keyed_pieces.count() / group_size))
    placements = materialize(
        prefix_sums(piece_lengths, ["length", "lot", "piece"], col("length"))
        .select("row.piece", "row.length", "rank")
        .withColumn("group", col("rank") % num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    return _join_placements(keyed_pieces, join_key, placements)


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, unpadded ``length``, ``ids`` padded to
    ``capacity``, and the ordered ``pieces``, which can be used to build attention masks.
    """
    fields = ("offset", "doc_id", "start", "length")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(struct(*fields, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "length",
        rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _join_placements(
    pieces: DataFrame, join_key: str, placements: DataFrame
) -> DataFrame:
    """Return one row per placement, with its piece sliced to the assigned segment."""
    placement_col = unique_column_name(pieces, "placement")
    placement = col(placement_col)
    updates = {field: placement[field] for field in ("length", "sequence_id", "offset")}
    updates["start"] = col("start") + placement["skipped"]
    if "ids" in pieces.columns:
        bytes_per_id = ID_TYPE.itemsize
        updates["ids"] = substring(
            "ids",
            placement["skipped"] * bytes_per_id + 1,
            placement["length"] * bytes_per_id,
        )
    lookup = broadcast_if_small(
        placements.select(struct("*").alias(placement_col)), _MAX_BROADCAST_PLACEMENTS
    )
    return (
        pieces.join(lookup, col(join_key) == placement["piece"])
        .withColumns(updates)
        .drop(join_key, placement_col)
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = counts_to_parent_indices(piece_counts)
    starts = counts_to_positions(piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    byte_offsets = counts_to_offsets(lengths) * ID_TYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
