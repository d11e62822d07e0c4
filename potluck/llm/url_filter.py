"""Judge URLs by lists of blocked and allowed sites, without a join.

A rule such as ``example.net/en/`` names a host and the start of a path; it
covers the host and its subdomains.  Each list is stored as a cascade of Bloom
filters.  The first level holds the listed keys.  The second holds those keys of
the corpus that the first takes for listed ones, the third the listed keys that
the second takes for such errors, and so on until no error is left.  As the
levels are built over every key that the corpus's URLs can ask for, answers for
that corpus are exact, while the filters need about `BITS_PER_KEY` bits for each
listed key and are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 12
HASHES = 6


def host_of(url: str) -> Column:
    """The host in lower-case A-Z: what stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_shapes(rules: Iterable[str]) -> list[tuple[int, int]]:
    """The distinct (labels of the host, characters of the path) among the rules, longest paths first."""
    split = [r.partition("/") for r in rules]
    return sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in split}, reverse=True)


def keys_of(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """Every rule of the given shapes that would cover this host and path, longest first."""
    labels = host.split(".") if host else []
    found = {".".join(labels[-n:]) + path[:size] for n, size in shapes if n <= len(labels) and size <= len(path)}
    return sorted(found, key=lambda k: (-len(k), k))


def positions(keys: list[str], level: int, size: int) -> np.ndarray:
    """Bit positions of each key in a filter of `size` bits; every level hashes anew."""
    hashes = np.array([divmod(xxhash.xxh3_128_intdigest(k, level), 1 << 64) for k in keys], np.uint64).reshape(-1, 2)
    return (hashes[:, :1] + np.arange(HASHES, dtype=np.uint64) * (hashes[:, 1:] | np.uint64(1))) % np.uint64(size)


def passes(keys: list[str], level: int, bits: np.ndarray) -> np.ndarray:
    at = positions(keys, level, 8 * len(bits)).astype(np.int64)
    return ((bits[at >> 3] >> (at & 7)) & 1).all(axis=1)


def listed(keys: list[str], levels: list[np.ndarray]) -> np.ndarray:
    """For each key whether it is in the list that the cascade stands for."""
    result, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, bits in enumerate(levels):
        if not len(open_):
            break
        inside = passes([keys[i] for i in open_], level, bits)
        result[open_[~inside]] = level % 2 == 1  # stopped at a level of errors: no error, so listed
        open_ = open_[inside]
    result[open_] = len(levels) % 2 == 1
    return result


def _filter(keys: DataFrame, level: int) -> np.ndarray:
    """The Bloom filter of a column `key`, put together from 64-bit words on the executors."""
    words = -(-max(keys.count(), 1) * BITS_PER_KEY // 64)

    @F.arrow_udf("array<bigint>")
    def bits(column: pa.Array) -> pa.Array:
        at = positions(column.to_pylist(), level, 64 * words).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, at.size + 1, HASHES), pa.int32()), pa.array(at.ravel()))

    at = keys.select(F.explode(bits("key")).alias("at"))
    merged = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow()
    filled = np.zeros(words, "<i8")
    filled[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return filled.view(np.uint8)


def build_cascade(keys: DataFrame, universe: DataFrame) -> list[np.ndarray]:
    """Bloom filters that tell exactly which keys of `universe` are among `keys`.

    Both have one column `key`.  Only keys that a level takes in wrongly go on to
    the next, so the work shrinks from level to level.
    """
    levels: list[np.ndarray] = []
    inside, outside = keys.distinct(), universe.join(keys, "key", "left_anti").distinct()
    while True:
        levels.append(_filter(inside, len(levels)))
        inside, outside = _taken_in(outside, len(levels) - 1, levels[-1]), inside
        if inside.isEmpty():
            return levels


def _taken_in(keys: DataFrame, level: int, bits: np.ndarray) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def taken(column: pa.Array) -> pa.Array:
        return pa.array(passes(column.to_pylist(), level, shared.value))

    return keys.where(taken("key"))


def judge(df: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to a table of URLs.

    `rules` maps rules like ``example.net/en/`` to ``allow`` or ``block``.  The
    longest rule that covers a URL decides; without one, `rule` is null and the
    verdict is `default`.  A null URL or one without ``://`` has an empty host
    and path and so no rule.
    """
    spark = df.sparkSession
    shapes = rule_shapes(rules)
    plain = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    parts = df.withColumns({"host": host_of(url), "path": path_of(url)}).select(*plain, "host", "path")

    @F.arrow_udf("array<string>")
    def asked(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([keys_of(h, p, shapes) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.list_(pa.string()))

    longest = max((size for _, size in shapes), default=0)
    sites = parts.select("host", F.substring("path", 1, longest).alias("path")).distinct()
    universe = sites.select(F.explode(asked("host", "path")).alias("key")).distinct()
    cascades = {}
    for verdict in sorted(set(rules.values())):
        keys = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string")
        cascades[verdict] = build_cascade(keys, universe)
    shared = spark.sparkContext.broadcast(cascades)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def decided(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        asked_for = [keys_of(h, p, shapes) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        keys = sorted({k for row in asked_for for k in row})
        known = {k: verdict for verdict, levels in shared.value.items() for k, yes in zip(keys, listed(keys, levels)) if yes}
        found = [next((k for k in row if k in known), None) for row in asked_for]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array([known.get(k, default) for k in found])], ["rule", "verdict"])

    return parts.withColumn("__found", decided("host", "path")).select(*plain, "host", "path", "__found.rule", "__found.verdict")
