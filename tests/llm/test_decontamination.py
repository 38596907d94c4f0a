"""Leaked benchmark items, also with other numbers and names; all texts are made up for the tests."""

import random

from cardwatch.llm.decontamination import find_leaks

ITEM = ("A farmer called Tom has 12 apples and gives 5 apples to his friend Ann before he walks 3 km home "
        "and counts the 12 apples again")


def _leaks(spark, texts, items, **options):
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts], "doc_id long, text string, share string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["item_id"], round(r["share"], 2))
                  for r in find_leaks(docs, benchmark, **options).collect())


def test_changed_details_are_caught_and_inconsistent_ones_are_not(spark):
    noise = " ".join(f"filler{i}" for i in range(30))
    changed = ITEM.replace("12", "70").replace("5", "9").replace("Tom", "Bob").replace("Ann", "Eve").replace("km", "miles")
    texts = [(1, f"{noise} {ITEM} {noise}"), (2, f"{noise}. {changed}, {noise}"), (3, noise),
             (4, None), (5, ""), (6, "12 apples"), (None, ITEM), (7, ITEM), (7, ITEM),
             (8, " ".join(ITEM.split()[:9])), (9, f"{changed}. {ITEM}")]
    got = _leaks(spark, texts, [(1, ITEM), (2, None), (3, ""), (4, "12 apples")])
    assert got == [(-1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0), (6, 4, 1.0), (7, 1, 1.0), (9, 1, 1.0)]
    assert _leaks(spark, [(1, ITEM.replace("12 apples again", "31 apples again"))], [(1, ITEM)]) == [(1, 1, 0.85)]
    counted = lambda numbers: " ".join(f"{n} {c}apples {c}pears {c}figs {c}nuts" for n, c in zip(numbers, "abcdefgh"))
    assert _leaks(spark, [(1, counted(range(20, 28)))], [(1, counted([5] * 8))]) == []


def test_one_number_in_two_roles(spark):
    item = ("On the first morning of the market 5 apples and 5 pears lie in the basket of the old farmer who wants to know "
            "how many pieces of fruit there are to sell before the evening comes")
    changed = item.replace("5 apples", "3 apples").replace("5 pears", "8 pears")
    assert [r[:2] for r in _leaks(spark, [(1, changed)], [(1, item)])] == [(1, 1)]


def test_names_that_begin_sentences_are_details(spark):
    item = "Tom has 5 apples. Ann has 7 apples. Bob has 3 apples. How many apples do they have in total?"
    changed = item.replace("Tom", "Eve").replace("Ann", "Joe").replace("Bob", "Sue")
    assert _leaks(spark, [(1, changed), (2, f"so {item.lower()}"), (3, f"filler {changed}")], [(1, item)]) \
        == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]


def test_short_items_inside_longer_documents(spark):
    items = [(1, "What is the capital of France?"), (2, "Which river flows through the old town?"),
             (3, "Name colours."), (4, "Which river flows through the very old town?")]
    texts = [(1, "some words before What is the capital of France? and after"), (2, "some words what is the capital of Spain? and after"),
             (3, "filler one. Name colours. Filler two"), (4, "they name colours often"),
             (5, "filler Which river flows through the very old town? filler")]
    assert _leaks(spark, texts, items) == [(1, 1, 1.0), (3, 3, 1.0), (5, 4, 1.0)]


def test_plain_passages_equal_a_direct_count_in_several_passes(spark):
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(10, 40)))) for i in range(20)]
    texts = []
    for i in range(60):
        w = rng.choice(items)[1].split()
        cut = rng.randrange(len(w))
        texts.append((i, " ".join([*rng.sample(words, 15), *w[cut:], *rng.sample(words, 15)])))

    def grams(t):
        w = t.split()
        return {tuple(w[i:i + 8]) for i in range(len(w) - 7)}

    want = sorted((d, i, round(len(grams(t) & grams(b)) / len(grams(b)), 2)) for d, t in texts for i, b in items
                  if len(grams(t) & grams(b)) >= 0.5 * len(grams(b)))
    assert want and _leaks(spark, texts, items, windows_per_pass=100) == want


def test_empty_tables(spark):
    assert _leaks(spark, [], [(1, ITEM)]) == [] and _leaks(spark, [(1, ITEM)], []) == []


def test_numbers_alone_are_no_evidence(spark):
    series = "Continue the series " + " ".join(str(3 * i) for i in range(1, 13))
    table = "Rainfall by month " + " ".join(str(7 * i + 1) for i in range(60)) + " end"
    assert _leaks(spark, [(1, table), (2, f"See: {series} and so on")], [(1, series)]) == [(2, 1, 1.0)]
