"""Best-fit packing of documents into training sequences, keeping related documents apart.

A sequence never holds two documents of one duplicate cluster, nor more than a few of one source.
Documents are dealt at random into blocks of bounded size, and each block is packed by one task. Only
sizes and keys take part; texts stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import WorkFolder

BLOCK_PIECES = 4096
PER_SOURCE = 4


def best_fit(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int = 1
) -> list[tuple[int, int]]:
    """Bin and start of each item, given in order of falling size.

    Open bins are sorted by the room they have left and carry a bitmap of their sources, with
    ``per_source`` bits for each, and one of their clusters. The search starts at the first bin with
    enough room and goes on to the next larger one until both bitmaps allow the item, so it finds the
    tightest compatible bin there is.
    A negative source or cluster is unknown and conflicts with nothing. Sizes are at most ``capacity``.
    """
    open_bins: list[tuple[int, int]] = []  # (room left, bin)
    sources_in: list[int] = []
    clusters_in: list[int] = []
    places = []
    all_used = (1 << per_source) - 1
    least = min(sizes, default=0)
    for size, source, cluster in zip(sizes, sources, clusters):
        first_bit = max(source, 0) * per_source
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        for at in range(bisect_left(open_bins, (size, -1)), len(open_bins)):
            room, chosen = open_bins[at]
            used = sources_in[chosen] >> first_bit & all_used
            if (source < 0 or used != all_used) and not clusters_in[chosen] & cluster_bit:
                del open_bins[at]
                break
        else:
            room, chosen = capacity, len(sources_in)
            sources_in.append(0)
            clusters_in.append(0)
        if source >= 0:  # the next free bit of this source
            used = sources_in[chosen] >> first_bit & all_used
            sources_in[chosen] |= (used + 1) << first_bit
        clusters_in[chosen] |= cluster_bit
        places.append((chosen, capacity - room))
        if room - size >= least:
            insort(open_bins, (room - size, chosen))
    return places


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a blank or null text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+")))


def pack(
    docs: DataFrame,
    capacity: int,
    size: Column,
    source: Column,
    cluster: Column,
    id_col: str = "doc_id",
    per_source: int = PER_SOURCE,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Assign every document to sequences of ``capacity`` words.

    Returns one row per piece: the id, ``piece`` (0, 1, ...), ``piece_start`` and ``piece_size`` (in
    words of the document), ``sequence_id`` and ``sequence_start`` (place in the sequence). Documents
    longer than a sequence are cut into pieces; only the last piece can be shorter than a full
    sequence. A document of size 0 gets one empty piece. Repeated rows are packed each for itself. Null
    sources and clusters conflict with nothing.

    Pieces are dealt by a hash into blocks of about ``block_pieces``, so no source or cluster
    meets in one task, however large it is. The last sequences of a block may stay partly filled.
    """
    work = WorkFolder(docs.sparkSession, "packing")
    sized = docs.select(
        F.col(id_col).alias("id"),
        size.cast("long").alias("size"),
        F.xxhash64(source).alias("source"),
        source.isNull().alias("no_source"),
        F.xxhash64(cluster).alias("cluster"),
        cluster.isNull().alias("no_cluster"),
    )
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / capacity) - 1)
    pieces = work.keep(
        sized.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .withColumn("piece_size", F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).cast("int"))
        .withColumn("piece_id", F.monotonically_increasing_id())
    )
    blocks = pieces.count() // block_pieces + 1

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["piece_size", "piece_id"], ascending=[False, True])
        sources = pd.factorize(block["source"])[0]
        clusters = pd.factorize(block["cluster"])[0]
        sources[block["no_source"].to_numpy()] = -1
        clusters[block["no_cluster"].to_numpy()] = -1
        places = best_fit(block["piece_size"].tolist(), sources.tolist(), clusters.tolist(), capacity, per_source)
        return pd.DataFrame(
            {
                "block": block["block"].to_numpy(),
                "id": block["id"].to_numpy(),
                "piece": block["piece"].to_numpy(),
                "piece_size": block["piece_size"].to_numpy(),
                "bin": [b for b, _ in places],
                "sequence_start": [s for _, s in places],
            }
        )

    id_type = sized.schema["id"].dataType.simpleString()
    packed = (
        pieces.withColumn("block", F.pmod(F.xxhash64("piece_id"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(
            pack_block,
            f"block long, id {id_type}, piece long, piece_size int, bin int, sequence_start int",
        )
    )
    return packed.select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece") * capacity).alias("piece_start"),
        "piece_size",
        F.concat_ws("-", "block", "bin").alias("sequence_id"),
        "sequence_start",
    )
