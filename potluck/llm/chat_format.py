"""Format conversations as token sequences with a loss mask.

Every turn reads ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and
a new line.  Roles and texts are encoded on their own as ordinary text, and the
ids of the marks, which lie beyond the vocabulary, are put between them, so no
text can produce a mark.  Inside texts, control strings such as ``<|im_end|>``
are also escaped: ``<|`` becomes ``<\\|``, and each run of backslashes that
already stands between the two characters gets one more, so nothing is lost.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.llm.byte_bpe import tiktoken_encoding
from potluck.llm.workers import built_once, text_session

MARKS = ("<|im_start|>", "<|im_end|>")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """`text` without control strings; undone by ``unescape``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _tokenizer(data: dict):
    """The encoding, and the ids of the marks: the first two beyond the vocabulary."""
    encoding = tiktoken_encoding(data)
    return encoding, encoding.n_vocab, encoding.n_vocab + 1


def assemble(turns: list[tuple[str, str]], tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a conversation, and for each token whether it is trained on.

    Trained on are the texts of the assistant, without marks and role names.
    """
    encoding, opened, closed = tokenizer
    new_line = encoding.encode_ordinary("\n")
    segments, trained = [], []
    for role, text in turns:
        segments += [[opened], encoding.encode_ordinary(escape(role) + "\n"), encoding.encode_ordinary(escape(text)), [closed], new_line]
        trained += [False, False, role == TRAINED_ROLE, False, False]
    ends = np.cumsum([0, *map(len, segments)])
    changes = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(changes, ends[:-1][trained], 1)
    np.add.at(changes, ends[1:][trained], -1)
    ids = np.array([i for s in segments for i in s], np.int32)
    return ids, np.cumsum(changes[:-1]).astype(bool)


def format_conversations(df: DataFrame, tokenizer: dict, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: `key`, `token_ids` and `loss_mask`.

    Turns are ordered by `turn`, then role and text; null turns come first, and
    repeated rows are kept.  A null role or text counts as empty.  Rows with a
    null key form one conversation.
    """
    shared = text_session(df).sparkContext.broadcast(tokenizer)
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text"))))

    @F.arrow_udf("struct<token_ids:array<int>,loss_mask:array<boolean>>")
    def formatted(conversations: pa.Array) -> pa.Array:
        tokenizer = built_once(shared, "chat", _tokenizer)
        found = [assemble([(t["role"], t["text"]) for t in c], tokenizer) for c in conversations.to_pylist()]
        ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
        ids = pa.array(np.concatenate([np.empty(0, np.int32), *(i for i, _ in found)]))
        masks = pa.array(np.concatenate([np.empty(0, bool), *(m for _, m in found)]))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, masks)], ["token_ids", "loss_mask"])

    rows = df.groupBy(F.col(key)).agg(turns.alias("turns")).withColumn("made", formatted("turns"))
    return rows.select(key, "made.token_ids", "made.loss_mask")


def read_back(ids: np.ndarray, mask: np.ndarray, tokenizer) -> tuple[str, list[tuple[str, str]], str]:
    """The formatted text of a token sequence, its turns, and the unescaped text under the loss mask."""
    encoding, opened, closed = tokenizer
    starts, ends = np.flatnonzero(ids == opened), np.flatnonzero(ids == closed)
    shown, turns, trained = [], [], []
    for start, end in zip(starts, ends):
        body = encoding.decode(ids[start + 1 : end].tolist())
        role, _, text = body.partition("\n")
        shown.append(f"{MARKS[0]}{body}{MARKS[1]}\n")
        turns.append((unescape(role), unescape(text)))
        if (under := mask[start:end]).any():
            trained.append(unescape(encoding.decode(ids[start:end][under].tolist())))
    return "".join(shown), turns, "".join(trained)


def describe(formatted: DataFrame, tokenizer: dict, key: str = "conv_id") -> DataFrame:
    """Check sums of formatted conversations, all read back from their tokens and masks.

    Per conversation: `n_turns`; `turns_sha256` of role, new line, text and new
    line of each turn; `loss_chars` and `loss_sha256` of the text trained on; and
    `formatted_chars`, the length of the formatted text.
    """
    from hashlib import sha256

    shared = text_session(formatted).sparkContext.broadcast(tokenizer)
    shape = "n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint"

    @F.arrow_udf(f"struct<{shape}>")
    def summary(token_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        tokenizer = built_once(shared, "chat", _tokenizer)
        rows = []
        for ids, mask in zip(token_ids, loss_mask):
            text, turns, trained = read_back(ids.values.to_numpy(), ids_mask(mask), tokenizer)
            spoken = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(spoken.encode()).hexdigest(), len(trained), sha256(trained.encode()).hexdigest(), len(text)))
        long, string = pa.int64(), pa.string()
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([long, string, long, string, long])]
        return pa.StructArray.from_arrays(columns, [f.split(":")[0] for f in shape.split(",")])

    def ids_mask(mask: pa.Scalar) -> np.ndarray:
        return mask.values.to_numpy(zero_copy_only=False)

    return formatted.withColumn("summary", summary("token_ids", "loss_mask")).select(key, "summary.*")
