"""Token counts of whole documents, however long, in bounded memory.

A huge document is encoded in overlapping chunks.  Two neighbouring chunks are
spliced at a position inside their overlap at which

- the text changes from a letter, digit or other visible character to another
  kind of character in a way that always ends a word (see ``ends_word``), and
- both encodings have a token boundary.

Words are split left to right and merges never cross words, so from such a
position on the later chunk has the tokens of the whole text, and before it
the earlier chunk has them.  If an overlap holds no such position (one word
longer than the overlap), it is widened until it does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.llm.byte_bpe import text_encoder, token_lengths
from potluck.llm.workers import built_once, text_session

# Characters at the end of a chunk that a later character could still change:
# longer than any contraction or added token.
MARGIN = 32


def ends_word(text: str, at: int) -> bool:
    """True if every split of `text` has a word boundary before position `at`."""
    before, after = text[at - 1], text[at]
    if before.isspace():
        return False
    if after.isspace():
        return True
    return before.isalpha() and not (after.isalpha() or after.isnumeric())


def spliced_ids(text: str, encode: Callable[[str], bytes], sizes: np.ndarray, chunk: int, overlap: int) -> Iterator[np.ndarray]:
    """Token ids of `text` in consecutive parts, from chunks of `chunk` characters."""
    def encoded(start: int, end: int):
        ids = np.frombuffer(encode(text[start:end]), "<u4")
        return ids, np.cumsum(sizes[ids])

    start = done = 0  # the chunk's first character; the position up to which ids were given out
    end = min(chunk, len(text))
    ids, ends = encoded(start, end)
    skip = 0  # tokens of this chunk that belong to the previous one
    while end < len(text):
        width = overlap
        while True:
            next_start = max(end - width, done)
            next_end = min(max(next_start + chunk, end + overlap), len(text))
            next_ids, next_ends = encoded(next_start, next_end)
            found = _splice(text, start, ends, next_start, next_ends, end - MARGIN)
            if found or next_start == done:
                break
            width *= 2
        if found:
            at, left, right = found
            yield ids[skip:left]
            start, end, ids, ends, skip, done = next_start, next_end, next_ids, next_ends, right, at
        else:  # the overlap has grown to the whole chunk: go on with a longer one
            end = min(end + (end - done), len(text))
            start, skip = done, 0
            ids, ends = encoded(start, end)
    yield ids[skip:]


def _splice(text: str, a: int, a_ends: np.ndarray, b: int, b_ends: np.ndarray, limit: int):
    """The last common safe boundary after `b` and up to `limit`: its position, and the tokens before it in each chunk."""
    in_a, in_b = len(text[a:limit].encode()), len(text[b:limit].encode())
    for at in range(limit, b, -1):
        if at < limit:
            size = len(text[at].encode())
            in_a, in_b = in_a - size, in_b - size
        if ends_word(text, at):
            i, j = np.searchsorted(a_ends, in_a), np.searchsorted(b_ends, in_b)
            if i < len(a_ends) and j < len(b_ends) and a_ends[i] == in_a and b_ends[j] == in_b:
                return at, i + 1, j + 1
    return None


def count_tokens(df: DataFrame, tokenizer: dict, text: str = "text", limit: int = 512, chunk: int = 16_384, overlap: int = 256) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) of whole texts.

    `tokenizer` comes from ``load_byte_bpe``.  A null text counts as empty, with
    no tokens.  Columns that already have one of the three names are replaced.
    """
    shared = text_session(df).sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode, sizes = built_once(shared, "text_encoder", text_encoder), built_once(shared, "token_lengths", token_lengths)
        counts = []
        for text in texts.to_pylist():
            if not text:
                counts.append(0)
            elif len(text) <= chunk:
                counts.append(len(encode(text)) // 4)
            else:
                counts.append(sum(map(len, spliced_ids(text, encode, sizes, chunk, overlap))))
        return pa.array(counts, pa.int64())

    return (df.withColumns({"n_tokens": count(F.col(text)), "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long")})
            .withColumn("over_limit", F.col("n_tokens") > limit))
