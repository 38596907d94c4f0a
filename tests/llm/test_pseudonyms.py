"""Format-preserving pseudonyms; all personal data here are made up for the tests."""

import random
import re

from cardwatch.llm.pseudonyms import Permutation, Pseudonyms, check_digit, pseudonymise

TEXT = ("Card 4111 1111 1111 1111 or 4111-1111-1111-1111, account 9807915762804490. Call +1 (017) 555-7713, "
        "born 1984-02-29 or 29.02.1984, due 12/31/2024, not 2023-02-30. From 144.137.247.239, not 999.1.1.1; "
        "mail Anna.34@mail7.example.com or a_b@x.org, ssn 123-45-6789, id b44e15e09fd3.")


def test_permutation_is_one_to_one_and_undone():
    p = Permutation(b"k")
    for size in (1, 2, 3, 10, 97, 1000):
        out = [p.forward(x, size, "t") for x in range(size)]
        assert sorted(out) == list(range(size)) and [p.backward(y, size, "t") for y in out] == list(range(size))


def test_formats_survive_and_values_stay_linked():
    new, n = Pseudonyms(b"k").replace(TEXT)
    assert n >= 12 and len(new) - len(TEXT) in range(-8, 9)
    one, two = re.search(r"Card ([\d ]+) or ([\d-]+),", new).groups()
    assert one.replace(" ", "") == two.replace("-", "") != "4" + "1" * 15
    assert check_digit(one.replace(" ", "")[:-1]) == one[-1]
    y, m, d, d2, m2, y2 = re.search(r"born (\d{4})-(\d\d)-(\d\d) or (\d\d)\.(\d\d)\.(\d{4})", new).groups()
    assert (y, m, d) == (y2, m2, d2) != ("1984", "02", "29")
    assert "2023-02-30" in new and "999.1.1.1" in new and "@mail7.example.com" in new and "b44e15e09fd3" in new
    for secret in ("9807915762804490", "555-7713", "144.137.247.239", "Anna.34", "123-45-6789", "12/31/2024"):
        assert secret not in new
    assert Pseudonyms(b"k", undo=True).replace(new)[0] == TEXT
    assert Pseudonyms(b"other").replace(TEXT)[0] != new


def test_random_numbers_round_trip():
    rng, forth, back = random.Random(1), Pseudonyms(b"k"), Pseudonyms(b"k", undo=True)
    for _ in range(500):
        text = f"x {rng.randrange(10 ** rng.randrange(13, 19))} y"
        assert back.replace(forth.replace(text)[0])[0] == text


def test_documents(spark):
    rows = [(1, TEXT, 7), (2, None, 7), (2, None, 7), (None, "", 7), (4, "no data " * 20000, 7), (5, TEXT, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    got = pseudonymise(docs, key="k").collect()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == 6 and texts[1] == texts[5] == Pseudonyms(b"k").replace(TEXT)[0]
    assert texts[2] is None and texts[None] == "" and texts[4] == "no data " * 20000
    assert pseudonymise(docs.limit(0)).count() == 0
