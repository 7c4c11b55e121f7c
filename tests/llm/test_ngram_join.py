"""The grouped prefix join against a comparison of all pairs. All texts are made up for the tests."""

import random

import pytest

from pedalstat.llm.ngram_join import linked_documents
from tests.llm.test_text_operators import lower, made_up_rows, words


def chains(rng):
    """Copies that each change one more word than the last, so that only neighbours are similar enough."""
    text = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(12):
        rows.append((1000 - i, " ".join(text)))
        for at in rng.sample(range(150), 2):
            text[at] = f"v{i}x{at}"
    return rows


def plain_components(rows, width, percent):
    sets = []
    for _, text in rows:
        w = words(lower(text))
        sets.append({tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted(((doc, len(s), least.get(find(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("width, percent", [(3, 90), (1, 70)])
def test_components_match_all_pairs(spark, width, percent):
    rows = made_up_rows() + chains(random.Random(3))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(4)
    got = linked_documents(df, width=width, percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == plain_components(rows, width, percent)


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
