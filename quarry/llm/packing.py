"""Pack tokenised documents into training sequences without changing their order.

Documents follow each other as one stream of token ids.  Dynamic programming
chooses where to cut it: a cut at the end of a document is free, one at the
end of a sentence costs a little, and every position a sequence leaves empty
costs one.  The best predecessor of a cut is the least one in a sliding
window, which a monotone queue keeps at hand, so the time is linear.

Each task packs the documents it reads, a stretch of the stream at a time,
and hands the last sequences of a stretch on to the next.  No text is moved
between tasks, a document may be longer than memory would hold as sequences,
and only the last sequence of a task is filled up without a choice.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.vocabulary import END, read_vocabulary, vocabulary_path

SENTENCE_CUT = 4
FORCED_CUT = 32
# Sentences longer than this may also be cut at its multiples.
FORCED_STEP = 256
# Sequences of a stretch that are decided together.
STRETCH = 128
# Least length of a power of two that is kept without padding.
LEAST_POWER = 256


class Encoder:
    """Token ids of texts by a byte-level vocabulary, and which tokens end a sentence."""

    def __init__(self, path: str):
        self.encoding = read_vocabulary(path)
        ranks = self.encoding.token_byte_values()
        ends = [self.encoding.encode_single_token(token) for token in ranks if token[-1:] in b".!?\n"]
        self.ends_sentence = np.zeros(self.encoding.n_vocab, bool)
        self.ends_sentence[ends] = True

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special={END}).astype("<u4", copy=False)


def choose_cuts(ends: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Cut positions that minimise padding plus the costs of cuts.

    ``ends`` are the allowed positions in rising order, at most ``window``
    apart and from the start; the last one is always cut.  Sequences are
    padded to ``window`` unless their length is a power of two of at least
    ``LEAST_POWER``.
    """
    positions = np.r_[0, ends]
    powers: dict[int, list[int]] = {}
    size = LEAST_POWER
    while size < window:
        at = np.searchsorted(positions, positions - size)
        for j in np.flatnonzero(positions[at] == positions - size).tolist():
            powers.setdefault(j, []).append(int(at[j]))
        size *= 2
    place, cost = positions.tolist(), [0, *costs.tolist()]
    best, before = [0.0] * len(place), [0] * len(place)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0][1]] < here - window:
            queue.popleft()
        total, i = queue[0][0] + window - here, queue[0][1]
        for k in powers.get(j, ()):
            if best[k] < total:
                total, i = best[k], k
        total += cost[j]
        best[j], before[j] = total, i
        key = total + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(place[j])
        j = before[j]
    return cuts[::-1]


def _allowed(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stretch may be cut, with the costs; ``ends`` are the documents' ends."""
    cost = np.zeros(len(ids) + 1, np.int16)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[ends] = -1
    natural = np.r_[0, np.flatnonzero(cost)]
    gaps = np.diff(np.r_[natural, len(ids)])
    for low, gap in zip(natural[gaps > FORCED_STEP], gaps[gaps > FORCED_STEP]):
        cost[low + FORCED_STEP:low + gap:FORCED_STEP] = FORCED_CUT
    cost[len(ids)] = cost[len(ids)] or FORCED_CUT
    places = np.flatnonzero(cost)
    return places, np.maximum(cost[places], 0)


class _Stream:
    """The documents of a task that are not yet in a sequence."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_id: int):
        self.window, self.ends_sentence, self.next_id = window, ends_sentence, first_id
        self.parts: list[tuple] = []  # key, ids still to pack, start in the document, its length
        self.size = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.parts.append((key, ids, 0, len(ids)))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the sequences that are decided: all of them if ``last``."""
        ids = np.concatenate([p[1] for p in self.parts])
        ends = np.cumsum([len(p[1]) for p in self.parts])
        ends = ends[:-1] if ends[-1] == len(ids) and self.parts[-1][2] + len(self.parts[-1][1]) < self.parts[-1][3] \
            else ends
        cuts = choose_cuts(*_allowed(ids, ends, self.ends_sentence), self.window)
        cuts = cuts if last else cuts[:-2]
        begin, waiting = 0, deque(self.parts)
        for cut in cuts:
            offset = 0
            while begin < cut:
                key, part, start, total = waiting.popleft()
                taken = min(len(part), cut - begin)
                yield key, start, part[:taken].tobytes(), taken, total, self.next_id, offset
                if taken < len(part):
                    waiting.appendleft((key, part[taken:], start + taken, total))
                begin, offset = begin + taken, offset + taken
            self.next_id += 1
        self.parts, self.size = list(waiting), self.size - begin


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of the documents, each with its place in a sequence of at most ``window`` tokens.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``ids``, little-endian unsigned 32-bit integers; ``length``, their number;
    ``doc_tokens``; ``sequence_id``, unique in the result but not gapless; and
    ``offset`` in the sequence.  Every document ends with ``end_id``, so null
    and empty texts give one piece of one id.  Repeated rows are packed like
    others.  ``vocabulary`` is a tiktoken rank file of a byte-level vocabulary
    that every executor can read; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path(vocabulary)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType(source.select("doc_id").schema.fields + StructType.fromDDL(
        "start long, ids binary, length long, doc_tokens long, sequence_id long, offset long").fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        stream = _Stream(window, encoder.ends_sentence, TaskContext.get().partitionId() << 40)

        def packed(last: bool) -> pa.RecordBatch:
            columns = list(zip(*stream.pack(last))) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for i in range(batch.num_rows):
                ids = encoder.ids(batch.column(1)[i].as_py())
                stream.add(batch.column(0)[i].as_py(), np.append(ids, np.uint32(end_id)))
                if stream.size > STRETCH * window:
                    yield packed(False)
        if stream.size:
            yield packed(True)

    return source.mapInArrow(run, schema)
