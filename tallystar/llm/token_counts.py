"""Count tokens exactly without materializing them, by running a transducer over chunks in parallel.

Each task concatenates its texts and splits them into fixed-length chunks, ignoring text boundaries.
Each chunk defines a map from its entry state to its exit state and emitted token count. These maps
compose associatively, so a prefix scan gives every chunk its actual entry state and the cumulative
count before it (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014). A very long text is
therefore no slower per character than many short ones. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.llm.batches import Batches, flatten_bytes, map_batches, slices
from tallystar.llm.documents import sanitized_text
from tallystar.llm.transducer import END, START_STATE, PieceModel, Transducer

CHUNK_LENGTH = 256

# Number of preceding symbols used to guess a chunk's entry state. A wrong guess only costs an extra run.
_LOOKBACK = 24
_CHUNKS_PER_SCAN = 4200


@dataclass(frozen=True)
class ChunkTransitions:
    """Transition tables indexed by chunk (row) and candidate entry state (column)."""

    # Column index of the next chunk's entry state.
    onward: np.ndarray
    # Index into ``exits`` and ``emitted`` of the run that starts from this state.
    run: np.ndarray
    # For each run, its exit state and the token count emitted at every symbol.
    exits: np.ndarray
    emitted: np.ndarray


def _run_transducer(
    transducer: Transducer, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the transducer over all chunks in lockstep, each from its own entry state."""
    emitted = np.empty(chunks.shape[::-1], np.uint8)
    for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, emitted[step] = transducer.advance(states, symbols)
    return states.astype(np.int64), emitted.T


def build_chunk_transitions(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> ChunkTransitions:
    """Compute each chunk's transitions from a guessed entry state and every exit state of the previous chunk.

    Column 0 holds the guess, which is ``initial_state`` for the first chunk. When a guess is wrong, the
    observed state is tried on every chunk with the same guess, so a long run of one character converges
    in a few passes instead of one pass per chunk.
    """
    guessed_states, _ = _run_transducer(
        transducer, chunks[:-1, -_LOOKBACK:], np.zeros(len(chunks) - 1, np.int64)
    )
    guesses = pd.DataFrame(
        {
            "chunk": np.arange(len(chunks)),
            "guess": np.concatenate(([initial_state], guessed_states)),
        }
    )
    # A run key packs the chunk index into the upper 32 bits and the entry state into the lower 32.
    pending = guesses["chunk"].to_numpy() << 32 | guesses["guess"].to_numpy()
    run_keys = np.empty(0, np.int64)
    exits = np.empty(0, np.int64)
    emitted = []
    while len(pending):
        exit_states, counts = _run_transducer(
            transducer, chunks[pending >> 32], pending & 0xFFFFFFFF
        )
        run_keys = np.append(run_keys, pending)
        exits = np.append(exits, exit_states)
        emitted.append(counts)
        next_chunks = (pending >> 32) + 1
        unseen = (next_chunks < len(chunks)) & (
            pd.Index(run_keys).get_indexer(next_chunks << 32 | exit_states) < 0
        )
        mispredictions = guesses.iloc[next_chunks[unseen]][["guess"]].assign(
            state=exit_states[unseen]
        )
        retries = mispredictions.drop_duplicates().merge(guesses)
        pending = retries["chunk"].to_numpy() << 32 | retries["state"].to_numpy()
        pending = pending[pd.Index(run_keys).get_indexer(pending) < 0]

    row = run_keys >> 32
    column = pd.Series(row).groupby(row).cumcount().to_numpy()
    next_columns, run_indices = np.zeros((2, len(chunks), column.max() + 1), np.int64)
    next_columns[row, column] = column[
        pd.Index(run_keys).get_indexer((row + 1) << 32 | exits)
    ]
    run_indices[row, column] = np.arange(len(run_keys))
    return ChunkTransitions(next_columns, run_indices, exits, np.concatenate(emitted))


def prefix_scan(
    next_columns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's transition map with those of all earlier chunks, doubling the stride at every step."""
    next_columns = next_columns.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(next_columns):
        intermediate = next_columns[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        next_columns[stride:] = np.take_along_axis(
            next_columns[stride:], intermediate, axis=1
        )
        stride *= 2
    return next_columns, counts


def count_tokens_per_text(
    transducer: Transducer, texts: pa.Array, chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Return the number of tokens in each text."""
    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
    padding = np.repeat(text_ends[-1], -(text_ends[-1] + len(texts)) % chunk_length)
    stream = np.insert(
        transducer.symbols(str(flatten_bytes(texts)[0].data, "utf-8")),
        np.append(text_ends, padding),
        END,
    )
    chunks = stream.reshape(-1, chunk_length)
    end_chunk, end_step = np.divmod(text_ends + np.arange(len(texts)), chunk_length)

    cumulative = np.zeros(len(texts), np.int64)
    state = START_STATE
    total = 0
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        transducer.trim()
        tables = build_chunk_transitions(
            transducer,
            chunks[start : start + _CHUNKS_PER_SCAN],
            transducer.number(state),
        )
        next_columns, counts = prefix_scan(
            tables.onward, tables.emitted.sum(axis=1, dtype=np.int64)[tables.run]
        )
        runs = tables.run[
            np.arange(len(next_columns)), np.append(0, next_columns[:-1, 0])
        ]
        offsets = total + np.append(0, counts[:, 0])
        in_scan = (end_chunk >= start) & (end_chunk < start + _CHUNKS_PER_SCAN)
        chunk = end_chunk[in_scan] - start
        up_to_end = np.arange(chunk_length) <= end_step[in_scan, None]
        cumulative[in_scan] = offsets[chunk] + tables.emitted[runs[chunk]].sum(
            axis=1, dtype=np.int64, where=up_to_end
        )
        state = transducer.states[tables.exits[runs[-1]]]
        total = offsets[-1]
    return np.diff(cumulative, prepend=0)


def count_tokens(
    docs: DataFrame, model: PieceModel, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, excluding BOS and EOS tokens.

    Null or empty text has no tokens, and special token names are treated as ordinary text. Duplicate
    rows and rows with a null id are counted like any other. ``chunk_length`` does not affect the counts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": count_tokens_per_text(
                        broadcast_model.value.transducer, batch["text"], chunk_length
                    ),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text())
    return map_batches(
        texts_df, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
