"""Token counts of a byte-fallback piece vocabulary, by merging pairs without producing ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from .memo import WordMemo, kept_by_worker

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: No piece has a space mark after another character, so merges never leave such a segment.
_SEGMENTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_tokens(segment: str, ranks: dict[str, int]) -> int:
    """Tokens left after merging the lowest-ranked adjacent pair until none is a piece.

    Characters form a linked list; a heap holds the pairs that are pieces.  A merge lowers the count
    by one.  A character outside the vocabulary counts one token per UTF-8 byte and never merges.
    """
    n = len(segment)
    symbols = list(segment)
    count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := segment[i : i + 2]) in ranks]
    if not heap:
        return count
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        _, i, piece = heappop(heap)
        j = after[i]
        if j >= n or not symbols[i] or symbols[i] + symbols[j] != piece:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = piece, ""
        count -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := piece + symbols[k]) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := symbols[h] + piece) in ranks:
            heappush(heap, (ranks[pair], h, pair))
    return count


@kept_by_worker
def _counter(model_file: str) -> WordMemo:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ranks = {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.vocab_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    }
    return WordMemo(lambda words: [count_tokens(w, ranks) for w in words])


def count_text(text: str, counter: WordMemo) -> int:
    if not text:
        return 0
    return sum(counter.lookup(_SEGMENTS.findall(SPACE + text.replace(" ", SPACE))))


def token_counts(documents: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL_FILE) -> DataFrame:
    """``doc_id``, UTF-8 bytes and tokens of every whole text; a NULL text is empty and has none.

    ``tokenizer_dir`` holds the model file on every machine and defaults to TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([count_text(t, counter) for t in texts], pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
