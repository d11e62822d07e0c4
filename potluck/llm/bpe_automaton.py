"""Byte-pair encoding with a deterministic automaton over tokens.

The merge list of a tokenizer is compiled into an automaton whose arcs are
labelled with tokens and whose accepted paths are exactly the correct
tokenizations of words.  Compilation starts with the base symbols, all of
which may follow each other, and applies one merge gadget after another.  For
a merge ``u v -> w``:

- arcs labelled ``w`` appear wherever a ``u`` arc and then a ``v`` arc could be
  taken; they start where ``u`` arcs start and lead where ``v`` arcs lead;
- ``v`` may no longer follow ``u``.

All arcs with one label lead to one state, and tokens that may follow the same
tokens share their column, so the transition table stays small (about 11,500
states by 13,700 columns, one bit each, for 49,000 merges).

A word is encoded left to right: since the automaton is deterministic, every
prefix of the word has one state, and one token leads to it.  Decoding emits
the labels of the arcs.
"""

from __future__ import annotations

import json
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.llm.workers import Memo, blocks, built_once, text_session

START = 0
# Words whose ids a worker keeps; each takes about 200 bytes.
MEMO_WORDS = 500_000
# Stands for the end of a word while it is encoded; Unicode assigns it to no character.
WORD_END = "\U0010ffff"


class _Table:
    """Growing bit matrix: may an arc of column `c` leave state `s`?"""

    def __init__(self):
        self.bits = np.zeros((1024, 128), np.uint8)
        self.states = self.columns = 0

    def add_state(self, like: int | None = None) -> int:
        if self.states == len(self.bits):
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)])
        if like is not None:
            self.bits[self.states] = self.bits[like]
        self.states += 1
        return self.states - 1

    def add_column(self, like: int | None = None) -> int:
        c = self.columns
        if c == 8 * self.bits.shape[1]:
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)], axis=1)
        if like is not None:
            bit = (self.bits[: self.states, like >> 3] >> (like & 7)) & 1
            self.bits[: self.states, c >> 3] |= bit << (c & 7)
        self.columns += 1
        return c

    def get(self, state: int, column: int) -> bool:
        return bool(self.bits[state, column >> 3] >> (column & 7) & 1)

    def put(self, state: int, column: int, value: bool) -> None:
        mask = 1 << (column & 7)
        self.bits[state, column >> 3] = self.bits[state, column >> 3] & (255 - mask) | mask * value


def compile_merges(vocab: dict[str, int], merges: list, suffix: str) -> dict:
    """The automaton of a merge list: target state and column of every token, and the table."""
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    rules = [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs]
    made = {w for _, _, w in rules}
    if len(made) != len(rules):
        raise ValueError("two merges make the same token")
    table = _Table()
    size = max(vocab.values()) + 1
    state, column = [0] * size, [0] * size
    start, inner, final = table.add_state(), table.add_state(), table.add_state()
    base, unused = table.add_column(), table.add_column()
    table.put(start, base, True)
    table.put(inner, base, True)
    in_state, in_column = {}, {}
    for token, i in vocab.items():
        if i not in made:
            state[i], column[i] = (final if suffix and token.endswith(suffix) else inner), base
            in_state[state[i]] = in_state.get(state[i], 0) + 1
            in_column[base] = in_column.get(base, 0) + 1
    for u, v, w in rules:
        if not table.get(state[u], column[v]):  # the parts never meet
            state[w], column[w] = final, unused
            in_state[final] = in_state.get(final, 0) + 1
            continue
        state[w], column[w] = state[v], column[u]
        in_state[state[w]] += 1
        in_column[column[w]] += 1
        if in_state[state[u]] > 1:
            in_state[state[u]] -= 1
            state[u] = table.add_state(like=state[u])
            in_state[state[u]] = 1
        if in_column[column[v]] > 1:
            in_column[column[v]] -= 1
            column[v] = table.add_column(like=column[v])
            in_column[column[v]] = 1
        table.put(state[u], column[v], False)
        if u == v:  # of u u u the first two merge, so u w never occurs
            in_column[column[w]] -= 1
            column[w] = table.add_column(like=column[w])
            in_column[column[w]] = 1
            table.put(state[u], column[w], False)
    width = (table.columns + 7) // 8
    return {"state": state, "column": column, "table": np.ascontiguousarray(table.bits[: table.states, :width])}


def load_automaton(path: str) -> dict:
    """Compile the tokenizer file at `path` into the plain tables that workers share."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
        raise ValueError("only plain byte-pair encodings are supported")
    suffix = model.get("end_of_word_suffix") or ""
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    words = {t: i for t, i in model["vocab"].items() if t not in added}
    decoder = (spec.get("decoder") or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"unsupported decoder {decoder}")
    # Normalising and splitting into words stay with the tokenizer library; it needs no vocabulary for that.
    splitter = spec | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": []}}
    return compile_merges(words, model["merges"], suffix) | {
        "vocab": words, "suffix": suffix, "added": added, "splitter": json.dumps(splitter), "decoder": decoder,
    }


def word_encoder(data: dict):
    """Function from one pre-split word to its token ids as consecutive little-endian 32-bit numbers.

    At each position a trie tells how far any token can reach.  The tokens that
    start there form a chain from the longest down, and the first that has an arc
    from the present state is taken.
    """
    suffix = data["suffix"]
    table = [row.tobytes() for row in data["table"]]
    spelled = {t[: -len(suffix)] + WORD_END if suffix and t.endswith(suffix) else t: i for t, i in data["vocab"].items()}
    trie, chains = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), {"": None}
    for token in spelled:
        trie.add_word(token)
    for prefix in sorted({t[:n] for t in spelled for n in range(1, len(t) + 1)}):
        chain = chains[prefix[:-1]]
        if prefix in spelled:
            # An arc: where its bit stands in a state's row, the state it leads to, its token, and the next shorter one.
            i = spelled[prefix]
            column = data["column"][i]
            chain = (column >> 3, 1 << (column & 7), data["state"][i], i.to_bytes(4, "little"), len(prefix), chain)
        chains[prefix] = chain
    reach, longest, last = trie.longest_prefix, max(map(len, spelled)), WORD_END if suffix else ""

    def encode(word: str) -> bytes:
        word += last
        at, end, row, ids, taken = 0, len(word), table[START], [], []
        while at < end:
            ahead = word[at : at + longest]
            arc = chains[ahead[: reach(ahead)]]
            while True:
                while arc and not row[arc[0]] & arc[1]:
                    arc = arc[5]
                if arc:
                    break
                # No arc leads on from here: take the next shorter token one step back.
                at, row, arc = taken.pop()
                arc = arc[5]
                ids.pop()
            taken.append((at, row, arc))
            ids.append(arc[3])
            at, row = at + arc[4], table[arc[2]]
        return b"".join(ids)

    return encode


def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def latin_splitter(spec: dict):
    """Fast normaliser and word splitter for visible Latin text, or None if the file's rules are others.

    Lower-casing and the classes of these characters are the same in every
    Unicode version, so the result equals the library's.
    """
    normalizers = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [n["type"] for n in normalizers] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    if not splits[0]["invert"] or splits[0]["behavior"] != "Removed" or splits[1]["add_prefix_space"] or splits[1]["use_regex"]:
        return None
    find, symbols = regex.compile(splits[0]["pattern"]["Regex"]).findall, byte_symbols()

    def split(text: str) -> list[str]:
        words = find(text.lower())
        return words if text.isascii() else [w.encode().decode("latin-1").translate(symbols) for w in words]

    return split


def text_encoder(data: dict):
    """Function from a whole text to its token ids as consecutive little-endian 32-bit numbers."""
    from tokenizers import Tokenizer

    splitter = Tokenizer.from_str(data["splitter"])
    normalize = splitter.normalizer.normalize_str if splitter.normalizer else str
    split = splitter.pre_tokenizer.pre_tokenize_str
    split_latin, is_latin = latin_splitter(json.loads(data["splitter"])), re.compile("[!-~\u00a1-\u024f]+").fullmatch
    words = Memo(word_encoder(data), limit=200_000)
    added = data["added"]
    at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def encode_plain(text: str) -> bytes:
        if split_latin and is_latin(text):
            return b"".join([words[w] for w in split_latin(text)])
        return b"".join([words[w] for w, _ in split(normalize(text))])

    def encode_part(part: str) -> bytes:
        if not at_added or not at_added.search(part):
            return encode_plain(part)
        return b"".join([np.array([added[p]], "<i4").tobytes() if p in added else encode_plain(p) for p in at_added.split(part)])

    memo = Memo(encode_part, MEMO_WORDS)
    is_latin_text = re.compile("[\n -~\u00a1-\u024f]+").fullmatch

    def encode_words(text: str) -> bytes:
        """White space only separates words here, so what stands between spaces is encoded alone."""
        text = text.replace("\n", " ")
        if split_latin and is_latin_text(text) and not (at_added and at_added.search(text.lower())):
            text = text.lower()  # as the splitter would do; fewer different words to keep
        return b"".join(map(memo.__getitem__, text.split(" ")))

    if data["suffix"]:
        return lambda text: b"".join(map(encode_words, blocks(text)))
    return lambda text: b"".join(map(encode_part, blocks(text)))


def id_decoder(data: dict):
    """Function from token ids to text: the labels of the arcs, put together as the tokenizer file says."""
    labels = {i: t for t, i in data["vocab"].items()} | {i: t for t, i in data["added"].items()}
    if data["decoder"] is None:
        return lambda ids: " ".join([labels[i] for i in ids])
    from tokenizers import decoders

    decoder = decoders.ByteLevel()
    return lambda ids: decoder.decode([labels[i] for i in ids])


def encode(df: DataFrame, automaton: dict, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts as column `ids` (array of int).

    `automaton` comes from ``load_automaton``.  A null or empty text gives an
    empty array; an existing column named `ids` is replaced, others are kept.
    """
    shared = text_session(df).sparkContext.broadcast(automaton)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = built_once(shared, "text_encoder", text_encoder)
        found = [encoder(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return df.withColumn(ids, ids_of(F.col(text)))


def decode(df: DataFrame, automaton: dict, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for as column `text`; null ids give an empty text."""
    shared = text_session(df).sparkContext.broadcast(automaton)

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        decoder = built_once(shared, "id_decoder", id_decoder)
        return pa.array([decoder(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows], pa.string())

    return df.withColumn(text, text_of(F.col(ids)))
