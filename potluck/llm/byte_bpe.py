"""Token ids of byte-level BPE vocabularies, fast enough for whole corpora."""

from __future__ import annotations

import json

import numpy as np

from potluck.llm.workers import Memo, blocks

# How byte-level vocabularies split text before merging: contractions, then words,
# numbers and punctuation with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_byte_bpe(path: str) -> dict:
    """Plain tables of the tokenizer file at `path`, to be shared with workers.

    Only the standard byte-level set-up is accepted, for which ids follow the
    order of merges.
    """
    from potluck.llm.bpe_automaton import byte_symbols

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("not a standard byte-level tokenizer")
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {s: b for b, s in byte_symbols().items()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
    return {"ranks": ranks, "added": added}


def tiktoken_encoding(data: dict):
    import tiktoken

    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=data["ranks"], special_tokens=data["added"])


def token_lengths(data: dict) -> np.ndarray:
    """Length in bytes of every token, by id."""
    sizes = np.zeros(max([*data["ranks"].values(), *data["added"].values()]) + 1, np.int64)
    for token, i in data["ranks"].items():
        sizes[i] = len(token)
    for token, i in data["added"].items():
        sizes[i] = len(token.encode())
    return sizes


def text_encoder(data: dict):
    """Function from a text to its ids as consecutive little-endian 32-bit numbers.

    The tokenizer always starts a new word at a space between two visible
    characters, so the parts between such spaces are encoded once and looked up
    afterwards.  A text with other runs of white space is encoded as it stands.
    """
    encoding, added = tiktoken_encoding(data), [*data["added"]]

    def plain(text: str) -> bytes:
        special = any(a in text for a in added)
        return np.array(encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text), "<u4").tobytes()

    def after_space(part: str) -> bytes | None:
        """Ids of a part with the space before it; None if more white space touches that space or the next one."""
        return None if not part or part[0].isspace() or part[-1].isspace() else plain(" " + part)

    memo = Memo(after_space)

    def ids_of(text: str) -> bytes:
        first, *rest = text.split(" ")
        ids = [*map(memo.__getitem__, rest)]
        if None in ids or first[-1:].isspace() or rest and not first:
            return plain(text)
        return plain(first) + b"".join(ids)

    return lambda text: b"".join(map(ids_of, blocks(text)))
