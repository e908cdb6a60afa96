import random
from collections import Counter

import pytest

from sentiflow.llm import spelling


def edits(word, alphabet):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} |
            {a + c + b for a, b in cuts for c in alphabet}) - {word}


def plain_variants(words, min_letters, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_letters and n >= min_count}
    alphabet = set("".join(counts))
    near = {w: edits(w, alphabet) & counts.keys() for w in counts}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def rows(spark, words):
    return spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, rotation string")


@pytest.mark.parametrize("ratio", [2, 10])
def test_variants_equal_brute_force(spark, ratio):
    chance = random.Random(ratio)
    words = [None, "", "aaa", "aaa", "aaaa", "aaaa", "aaaaa", "aaaaa", "éab", "éab", "eab", "eab"] + ["abc"] * 900
    for _ in range(4000):  # runs of equal letters, and counts of very different size
        word = "".join(chance.choices("aabbcé", k=chance.randrange(2, 6)))
        words += [word] * chance.choice([1, 1, 2, 40])
    found = spelling.spelling_variants(rows(spark, words), 3, 2, ratio)
    assert {tuple(r) for r in found.collect()} == plain_variants([w for w in words if w], 3, 2, ratio)


def test_chains_of_forms_and_empty_tables(spark):
    chain = ["colours", "colour", "colou", "colo", "col"]
    words = [w for k, w in enumerate(chain) for _ in range(2 ** (2 * k + 1))]
    found = {r.word: r.root for r in spelling.spelling_variants(rows(spark, words), 3, 2, 4).collect()}
    assert found == dict.fromkeys(chain, "col")
    assert spelling.spelling_variants(rows(spark, words).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(rows(spark, words), min_ratio=1)


def test_letter_runs(spark):
    texts = [(1, "Straßen-BAHNHOF, ÀÉÎÕÜÝÞ x1abcdefg2"), (2, None), (3, ""), (4, "abcdef ghijkl")]
    found = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [
        (1, "straßen"), (1, "bahnhof"), (1, "ÀÉÎÕÜÝÞ"), (1, "abcdefg")]
