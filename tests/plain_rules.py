"""The cleaning and batching rules worked out step by step, to check the jobs against."""

import json
from itertools import groupby

from potluck.functions.text import FILLER_WORDS, NOISE_TERMS

NOISE_WORDS = {term for term in NOISE_TERMS if " " not in term}
TWO_WORDS = {tuple(term.split()) for term in NOISE_TERMS if " " in term}
KEPT = set("abcdefghijklmnopqrstuvwxyz0123456789-")


def without_notes(phrase: str) -> str:
    """Leave out everything from an opening bracket to the next closing one; a lone bracket stays."""
    opened = phrase.find("(")
    closed = phrase.find(")", opened)
    if opened < 0 or closed < 0:
        return phrase
    return phrase[:opened] + without_notes(phrase[closed + 1:])


def cleaned(phrase: str) -> str:
    """What is left of one lower-case phrase, connecting and short words included."""
    runs = ["".join(run) for _, run in groupby(without_notes(phrase), lambda c: c.isalnum() or c == "_")]
    text, skip = "", 0
    for i, run in enumerate(runs):
        if skip:
            skip -= 1
        elif runs[i + 1:i + 2] == [" "] and (run, *runs[i + 2:i + 3]) in TWO_WORDS:
            skip = 2
        elif run not in NOISE_WORDS:
            text += run
    return " ".join("".join(c for c in part if c in KEPT) for part in text.split() if KEPT & set(part))


def word_set(phrases: list[str]) -> list[str]:
    """Distinct words of lower-case phrases in the order in which they first occur."""
    words = " ".join(map(cleaned, phrases)).split()
    return list(dict.fromkeys(w for w in words if len(w) >= 3 and w not in FILLER_WORDS))


def phrases_between_commas(text) -> list[str]:
    """The text's phrases, lower-cased and trimmed, without blank ones."""
    return [phrase.strip() for phrase in (text or "").lower().split(",") if phrase.strip()]


def tokens_of_text(text):
    return word_set((text or "").lower().split(","))


def tokens_of_array(values):
    phrases = []
    for v in values or []:
        if v is None or isinstance(v, (list, dict)):
            continue
        s = str(v).strip().lower()
        if s:
            phrases.append(s)
    return word_set(phrases)


def tokens_of_json_field(obj, key="NER"):
    if key not in obj:
        return "missing", []
    v = obj[key]
    if v is None:
        return "null", []
    if isinstance(v, str):
        return "string", tokens_of_text(v)
    if isinstance(v, list):
        return "array", tokens_of_array(v)
    return "other", []


def json_text_equal(a, b):
    return json.loads(a) == json.loads(b)


def plain_batches(rows, max_records=100, max_age_us=30_000_000):
    """The count-or-age rule on one key's (order, ts_us) rows in order: (batch_index, reason)."""
    out = []
    index, size, clock, members = 1, 0, None, []
    for i, (_, t) in enumerate(rows):
        if clock is None:
            clock = t
        size += 1
        members.append(i)
        reason = "count" if size >= max_records else ("age" if t - clock >= max_age_us else None)
        out.append([index, None])
        if reason:
            for m in members:
                out[m][1] = reason
            index, size, clock, members = index + 1, 0, t, []
    return [tuple(x) for x in out]
