"""Packing documents into fixed-length training sequences, in order.

Documents are joined in table order and cut into windows of at most ``window``
tokens.  Cuts fall at document ends, sentence ends or, inside long stretches
without either, between tokens.  Dynamic programming picks the cuts with the
least total of padding and penalties for splitting a document; the best earlier
cut within reach comes from a monotone queue, so the work is linear in the
number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkgate.llm.common import map_batches, read_table
from sparkgate.llm.tokens import default_tokenizer, text_encoder

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Cost of a cut, in tokens of padding: at a document's end, a sentence's end, anywhere else.
PENALTIES = (0, 2, 8)
#: Stretches in a window.  Every document and sentence end is a possible cut; where
#: none lies within the length of a stretch, there are cuts between tokens too.
STRETCHES = 64
#: Tokens that are cut at once; the unfinished last window is carried over.
BLOCK = 1 << 19
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, ascending, and the penalty kind of each."""
    kinds = np.full(doc_ends[-1] + 1, 3, np.int8)
    kinds[sentence_ends] = 1
    kinds[doc_ends] = 0
    at = np.flatnonzero(kinds < 3)
    gaps = np.diff(at, prepend=0)
    for i in np.flatnonzero(gaps > stretch):
        kinds[at[i] - gaps[i] + stretch : at[i] : stretch] = 2
    at = np.flatnonzero(kinds < 3)
    return at, kinds[at]


def best_cuts(at: list[int], penalty: list[int], window: int) -> list[int]:
    """Window ends, ascending, with the least padding plus penalties.

    ``at`` is ascending without gaps over ``window`` and its last entry always
    ends a window.
    """
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # cost so far plus position, position, index
    came_from = []
    for i, position in enumerate(at):
        while position - queue[0][1] > window:
            queue.popleft()
        best = queue[0]
        came_from.append(best[2])
        value = best[0] + window + penalty[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, i))
    cuts, i = [], len(at) - 1
    while i >= 0:
        cuts.append(at[i])
        i = came_from[i]
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    penalties: tuple[int, int, int] = PENALTIES,
) -> DataFrame:
    """One row per piece of a document, with the sequence and offset it takes.

    Every token lies in exactly one piece and sequences hold at most ``window``
    tokens.  Null and empty texts are documents of one token, ``end_id``.  Rows
    that repeat an id are packed as separate documents; null ids stay null.  Each
    partition is packed on its own, in its row order, so nothing is shuffled and
    at most one sequence per partition is left short.
    """

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        encoder = text_encoder(tokenizer_path)
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        ends_sentence = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            bare = token.removesuffix("</w>")
            ends_sentence[i] = bare[:1] in (".", "!", "?") and not any(c.isalnum() for c in bare)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, np.ndarray, int]] = []  # id, first token, tokens, document's length
        held = 0

        def cut(last: bool) -> dict[str, list]:
            nonlocal waiting, held, sequence
            ids = np.concatenate([w[2] for w in waiting])
            doc_ends = np.cumsum([len(w[2]) for w in waiting])
            at, kind = possible_cuts(doc_ends, np.flatnonzero(ends_sentence[ids]) + 1, max(1, window // STRETCHES))
            cuts = best_cuts(at.tolist(), np.take(penalties, kind).tolist(), window)
            if not last:
                cuts.pop()
            packed = cuts[-1] if cuts else 0
            bounds = np.union1d(cuts, doc_ends[doc_ends < packed]).astype(int)
            starts = np.concatenate(([0], bounds[:-1])) if len(bounds) else bounds
            which = np.searchsorted(doc_ends, starts, side="right")
            where = np.searchsorted(cuts, starts, side="right")
            doc_starts = doc_ends - [len(w[2]) for w in waiting]
            data = memoryview(ids.tobytes())
            window_starts = np.concatenate(([0], cuts)).astype(int)
            out = {
                "doc_id": [waiting[d][0] for d in which],
                "start": [int(s - doc_starts[d]) + waiting[d][1] for s, d in zip(starts, which)],
                "length": bounds - starts,
                "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, bounds)],
                "doc_tokens": [waiting[d][3] for d in which],
                "sequence_id": where + sequence,
                "offset": starts - window_starts[where],
            }
            sequence += len(cuts)
            rest = []
            for (doc_id, first, tokens, total), start, end in zip(waiting, doc_starts, doc_ends):
                if end > packed:
                    skip = max(0, packed - int(start))
                    rest.append((doc_id, first + skip, tokens[skip:], total))
            waiting, held = rest, len(ids) - packed
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(np.frombuffer(encoder.encode(text), "<u4"), np.uint32(end_id))
                waiting.append((doc_id, 0, ids, len(ids)))
                held += len(ids)
                if held >= BLOCK:
                    yield cut(last=False)
        if waiting:
            yield cut(last=True)

    return map_batches(docs.select("doc_id", "text"), pack, PIECES)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the given documents, packed into sequences."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))
