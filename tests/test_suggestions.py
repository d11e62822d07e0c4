"""The search for similar sets against brute force."""

import random
from collections import defaultdict

from potluck.functions import text as T
from potluck.operators import set_search
from potluck.operators.set_search import most_similar
from potluck.plans import recipes, scoring, suggestions


def check(found, queries, items, k):
    """Every query has its k highest similarities, each right for its pair."""
    got = defaultdict(dict)
    for query, item, similarity in found:
        assert item not in got[query]
        got[query][item] = similarity
    for query, words in queries.items():
        exact = {i: len(words & other) / len(words | other) for i, other in items.items() if words & other}
        assert all(abs(exact[i] - s) < 1e-12 for i, s in got[query].items())
        wanted = sorted(exact.values(), reverse=True)[:k]
        assert [round(s, 9) for s in sorted(got[query].values(), reverse=True)] == [round(s, 9) for s in wanted]


def test_search_equals_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    draw = lambda: {words[min(int(rng.expovariate(0.08)), 59)] for _ in range(rng.randint(1, 12))}
    items = {i: draw() for i in range(300)} | {i: {"w0"} for i in range(300, 330)} | {400: set()}
    queries = {i: draw() | ({"unknown"} if i % 7 == 0 else set()) for i in range(80)} | {90: {"w0"}, 91: {"unknown"}, 92: set(), 93: set(words), 94: {"w0"}}
    frame = lambda sets, name: spark.createDataFrame([(i, [*s, None]) for i, s in sets.items()], f"{name} bigint, tokens array<string>")
    found = most_similar(frame(queries, "q"), frame(items, "r"), "q", "r", "tokens", 5).collect()
    check(found, queries, items, 5)
    assert most_similar(frame(queries, "q"), frame(items, "r").limit(0), "q", "r", "tokens", 5).count() == 0


def test_search_over_many_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_search, "SETS_PER_BLOCK", 90)
    monkeypatch.setattr(set_search, "QUERIES_PER_GROUP", 70)
    rng = random.Random(2)
    draw = lambda size: {f"w{rng.randrange(400)}" for _ in range(size)}
    items = {i: draw(rng.randint(1, 20)) for i in range(400)} | {500: draw(900)}
    queries = {i: draw(rng.randint(1, 20)) for i in range(200)} | {i: items[i] for i in range(200, 210)} | {300: draw(900)}
    frame = lambda sets, name: spark.createDataFrame([(i, [*s]) for i, s in sets.items()], f"{name} bigint, tokens array<string>")
    check(most_similar(frame(queries, "q"), frame(items, "r"), "q", "r", "tokens", 3).collect(), queries, items, 3)


def test_recipes_for_requests(spark, sf0001):
    found = suggestions.recipes_for_request(spark, sf0001).collect()
    items = {r.row_no: set(r.tokens) for r in recipes.tokenize_text(spark, sf0001).collect()}
    bodies = scoring.with_request_fields(spark.read.parquet(f"{sf0001}/score_requests.parquet"))
    asked = bodies.where(T.json_kind(bodies.ingredients_value).isin("string", "array"))
    queries = {r.request_id: set(r.tokens) for r in asked.select("request_id", scoring.request_tokens(asked.ingredients_value).alias("tokens")).collect()}
    check(found, queries, items, 10)
    assert {r.request_id for r in found} <= set(queries)
