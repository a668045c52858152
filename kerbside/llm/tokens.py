"""SentencePiece encoding and decoding, with oversized documents distributed across the cluster.

A text's encoding is its best path through the piece lattice: the most likely path for a unigram
model, or the path whose adjacent pieces satisfy the merge rules for a BPE model. For an oversized
document, that path is computed with a max-plus parallel scan:

1. Split the text into fixed-size chunks, regardless of piece boundaries. The *state* of a chunk
   boundary is the piece that covers the last byte before it.
2. Compute each chunk's transfer matrix: its best score from every entry state to every exit state.
3. Multiply the matrices in the max-plus semiring, first within runs of chunks and then across a
   document's runs. A down-sweep of that tree resolves the state of every boundary.
4. Backtrace each chunk independently between its entry and exit states.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from kerbside.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from kerbside.llm.frames import (
    MEGABYTE,
    batched_arrow_udf,
    split_batches,
    materialize,
    share,
    iter_slices,
    with_struct_fields,
)
from kerbside.llm.merges import NO_PIECE
from kerbside.llm.pieces import Lattice, Vocabulary
from kerbside.sources.storage import pin, release_pinned

# With 32 KiB chunks, no task processes more than this many matrices, even for a 2 GiB text.
_CHUNKS_PER_RUN = 256
_BATCH_BYTES = 4 * MEGABYTE
_LATTICE_BYTES = 128 << 10

_CHUNKS_SCHEMA = "array<struct<bytes: binary, begin: bigint, end: bigint>>"
_TRANSFER_SCHEMA = (
    "matrix array<array<double>>, entries array<bigint>, exits array<bigint>"
)
_STATES_SCHEMA = "array<struct<part: bigint, entering: bigint, leaving: bigint>>"


def _segment(vocabulary: Vocabulary, strings: pa.Array) -> pa.Array:
    """Return each string's best path, solving repeated segments (mostly words) only once."""
    data, offsets = flatten_bytes(strings)
    is_cut = np.ones(len(data) + 1, bool)
    is_cut[1:-1] = ~vocabulary.joins[data[:-1], data[1:]]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    segments = binary_array(data, cuts).dictionary_encode()
    batches = (
        segments.dictionary[bounds]
        for bounds in iter_slices(segments.dictionary, _LATTICE_BYTES)
    )
    paths = [Lattice(vocabulary, batch).best_paths() for batch in batches]
    paths = (
        pa.chunked_array(paths, pa.list_(pa.int32()))
        .combine_chunks()
        .take(segments.indices)
    )
    return list_array(
        paths.values, paths.offsets.to_numpy()[cuts.searchsorted(offsets)]
    )


def _chunk_edges(
    vocabulary: Vocabulary, data: bytes, begin: int, end: int
) -> list[np.ndarray]:
    """Return the starts, stops, pieces and scores of a chunk's lattice edges, in sorted order."""
    lattice = Lattice(vocabulary, pa.array([data]))
    scores = vocabulary.path_scores[lattice.pieces]
    cuts = lattice.cuts
    edges = np.column_stack([lattice.starts, lattice.stops, lattice.pieces, scores])
    # Interior segments have the same best path from every state, so collapse them into one edge.
    if len(inner := np.flatnonzero((cuts[:-1] >= begin) & (cuts[1:] < end))):
        first, last = cuts[inner[0]], cuts[inner[-1] + 1]
        outer = edges[(lattice.starts < first) | (lattice.starts >= last)]
        edges = np.vstack(
            [outer, (first, last, NO_PIECE, lattice.best_scores()[inner].sum())]
        )
    # Add a sentinel edge as the only entry state of a text's first chunk.
    edges = np.unique(np.vstack([edges, (-1, 0, NO_PIECE, 0)]).astype(np.int64), axis=0)
    return list(edges[(edges[:, 1] >= begin) & (edges[:, 0] < end)].T)


def compute_transfer_matrix(
    vocabulary: Vocabulary, data: bytes, begin: int, end: int
) -> dict[str, list]:
    """Compute the transfer ``matrix`` of ``data[begin:end]`` and each state's piece stop offset.

    ``data`` includes any bytes that a piece at either boundary could cover. Each matrix element is
    the best score after the entry state's piece, up to and including the exit state's piece.
    """

    @cache
    def transition_mask(before: tuple[int, ...], after: tuple[int, ...]) -> np.ndarray:
        allowed = vocabulary.may_follow(
            np.repeat(before, len(after)), np.tile(after, len(before))
        )
        return np.where(allowed, 0, -np.inf).reshape(len(before), -1)

    starts, stops, pieces, scores = _chunk_edges(vocabulary, data, begin, end)
    entries, exits = np.flatnonzero(starts < begin), np.flatnonzero(stops >= end)
    # Map each edge that can still be extended to its best score from each entry state.
    frontier = dict(
        zip(entries, np.where(np.eye(len(entries)), 0, -np.inf), strict=True)
    )
    for node in np.unique(starts[starts >= begin]):
        incoming = [edge for edge in frontier if stops[edge] == node]
        outgoing = np.arange(*starts.searchsorted([node, node + 1]))
        step_scores = (
            transition_mask(tuple(pieces[incoming]), tuple(pieces[outgoing]))
            + scores[outgoing]
        )
        incoming_scores = np.column_stack([frontier.pop(edge) for edge in incoming])
        frontier.update(
            zip(outgoing, max_plus(incoming_scores, step_scores).T, strict=True)
        )
    matrix = np.column_stack([frontier[edge] for edge in exits])
    if end == len(data):
        # The end of the text is a single state, regardless of the last piece.
        matrix, exits = matrix.max(axis=1, keepdims=True), exits[:1]
    result = {"matrix": matrix, "entries": stops[entries], "exits": stops[exits]}
    return {name: values.tolist() for name, values in result.items()}


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of the transfer matrices of two consecutive text spans."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(
    matrices: Sequence[np.ndarray], entering: int, leaving: int
) -> list[int]:
    """Return a best path's states before, between and after consecutive transfer matrices."""
    forward = [matrices[0][[entering]]]
    for matrix in matrices[1:-1]:
        forward.append(max_plus(forward[-1], matrix))
    states = [leaving]
    for index in range(len(matrices) - 1, 0, -1):
        states.append(
            int(np.argmax(forward[index - 1][0] + matrices[index][:, states[-1]]))
        )
    return [entering, *reversed(states)]


def _extract_matrices(parts: list[dict]) -> list[np.ndarray]:
    return [np.array(part["matrix"]) for part in parts]


def _multiply_transfer_matrices(groups: pa.Array) -> pa.Array:
    return pa.array(
        [
            reduce(max_plus, _extract_matrices(parts.as_py())).tolist()
            for parts in groups
        ]
    )


def _part_states(groups: pa.Array, entering: pa.Array, leaving: pa.Array) -> pa.Array:
    def iter_states(parts: list[dict], *end_states: int) -> Iterator[dict]:
        path = boundary_states(_extract_matrices(parts), *end_states)
        for index, part in enumerate(parts):
            yield {
                "part": part["part"],
                "entering": path[index],
                "leaving": path[index + 1],
            }

    rows = zip(groups, entering, leaving, strict=True)
    return pa.array(
        [list(iter_states(*(value.as_py() for value in row))) for row in rows]
    )


def _scan(matrices: DataFrame) -> DataFrame:
    """Resolve each chunk's ``entering`` and ``leaving`` state from ``(row, part, matrix)`` rows."""
    parts = sort_array(collect_list(struct("part", "matrix"))).alias("parts")
    product_udf = batched_arrow_udf(_multiply_transfer_matrices, "array<array<double>>")
    states_udf = batched_arrow_udf(_part_states, _STATES_SCHEMA)
    runs = matrices.groupBy(
        "row", expr(f"part div {_CHUNKS_PER_RUN}").alias("part")
    ).agg(parts)
    texts = runs.withColumn("matrix", product_udf("parts")).groupBy("row").agg(parts)
    run_states = texts.select("row", inline(states_udf("parts", lit(0), lit(0))))
    runs_with_states = runs.join(run_states, ["row", "part"])
    return runs_with_states.select(
        "row", inline(states_udf("parts", "entering", "leaving"))
    )


def split_chunks(string: bytes, size: int, margin: int) -> Iterator[dict]:
    """Yield each chunk's ``bytes``, with a margin on both sides, and its offsets within them."""
    for start in range(0, len(string), size):
        begin = min(start, margin)
        data = string[start - begin : start + size + margin]
        yield {"bytes": data, "begin": begin, "end": min(begin + size, len(data))}


def _encode_oversized_texts(
    texts: DataFrame, broadcast_vocab: Broadcast, size: int, margin: int
) -> DataFrame:
    """Encode ``(kept, bytes)`` rows as ``(kept, ids)`` rows using the parallel scan."""

    def split_texts(strings: pa.Array) -> pa.Array:
        return pa.array(
            [list(split_chunks(string.as_py(), size, margin)) for string in strings]
        )

    def compute_transfers(*columns: pa.Array) -> pa.Array:
        chunks = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [compute_transfer_matrix(broadcast_vocab.value, *chunk) for chunk in chunks]
        )

    numbered = texts.withColumn("row", monotonically_increasing_id())
    exploded = posexplode(
        batched_arrow_udf(split_texts, _CHUNKS_SCHEMA)("bytes")
    ).alias("part", "chunk")
    # Materialize before any shuffle so that a retried task can't assign different row ids.
    chunks = pin(
        numbered.select("row", "kept", exploded).select(
            "row", "kept", "part", "chunk.*"
        )
    )
    transfer = batched_arrow_udf(compute_transfers, _TRANSFER_SCHEMA)(
        "bytes", "begin", "end"
    )
    scored_chunks = materialize(
        with_struct_fields(chunks.repartition("row", "part"), transfer)
    )
    release_pinned(chunks)

    start_sql = "int(entries[entering])"
    stop_sql = "int(exits[leaving])"
    aligned_bytes = expr(f"substring(bytes, {start_sql} + 1, {stop_sql} - {start_sql})")
    segment_udf = batched_arrow_udf(
        lambda strings: _segment(broadcast_vocab.value, strings), "array<int>"
    )
    backtraced = scored_chunks.join(materialize(_scan(scored_chunks)), ["row", "part"])
    backtraced = backtraced.select(
        "row", "kept", "part", segment_udf(aligned_bytes).alias("ids")
    )
    sorted_parts = sort_array(collect_list(struct("part", "ids")))
    aggregates = [
        F.first("kept").alias("kept"),
        flatten(sorted_parts["ids"]).alias("ids"),
    ]
    return backtraced.groupBy("row").agg(*aggregates).drop("row")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = 32 << 10,
) -> DataFrame:
    """Tokenize each input row, returning the ``keep`` columns and the text's piece ``ids``.

    Texts longer than ``chunk_bytes`` use the parallel scan. Any other text is a single chunk with
    known states and is encoded without a shuffle. The ids match SentencePiece's, except that a
    literal word marker is encoded as bytes so that it survives decoding. Ties occur only in
    unigram models, and resolve to the earlier state at a chunk boundary and the longer last piece
    elsewhere. Null and empty texts have no ids. A ``keep`` column named ``ids`` is replaced.
    Duplicate rows and rows without an id are encoded normally, and empty input returns no rows.
    """
    broadcast_vocab = share(docs, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BATCH_BYTES):
            ids = _segment(broadcast_vocab.value, batch["bytes"])
            yield pa.record_batch({"kept": batch["kept"], "ids": ids})

    # As in SentencePiece, the first word gets a word marker too.
    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    rows = docs.select(
        struct(*keep).alias("kept"), prefixed_text.cast("binary").alias("bytes")
    )
    is_oversized = length("bytes") > chunk_bytes
    schema = rows.selectExpr("kept", "cast(NULL AS array<int>) AS ids").schema
    regular = rows.filter(~is_oversized).mapInArrow(encode_partition, schema)
    oversized = _encode_oversized_texts(
        rows.filter(is_oversized), broadcast_vocab, chunk_bytes, vocabulary.longest
    )
    encoded = regular.union(oversized)
    return encoded.select(*(col("kept")[c].alias(c) for c in keep if c != "ids"), "ids")


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    piece_bytes = pa.concat_arrays(
        [vocabulary.spellings, pa.array(["�"], pa.large_binary())]
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(piece_bytes) - 1
    data, offsets = flatten_bytes(
        piece_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    joined = binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    texts = [
        text.removeprefix(b" ").decode(errors="replace") for text in joined.to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    This is the exact inverse of ``encode`` if the vocabulary has byte pieces. Control pieces
    produce no text. Null or unknown ids and invalid UTF-8 become U+FFFD. A null list decodes to
    null.
    """
    broadcast_vocab = share(encoded, vocabulary)
    decode_udf = batched_arrow_udf(
        lambda id_lists: _decode_ids(broadcast_vocab.value, id_lists),
        "string",
        MEGABYTE // 4,
    )
    return encoded.withColumn("text", decode_udf("ids"))
