from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tempora.llm.spelling_variants import near_words, signatures, spelling_variants


def one_edit_away(word: str, letters: str) -> set[str]:
    places = range(len(word) + 1)
    added = {word[:i] + c + word[i:] for i in places for c in letters}
    replaced = {word[:i] + c + word[i + 1 :] for i in places[:-1] for c in letters}
    return (added | replaced | {word[:i] + word[i + 1 :] for i in places[:-1]}) - {word}


@given(st.text("abcé", min_size=5, max_size=12), st.data())
def test_near_words_share_a_signature(word, data):
    other = data.draw(st.sampled_from(sorted(one_edit_away(word, "abcé"))))
    assert set(signatures(word)) & set(signatures(other))


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in (t or "").split())
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = "".join(sorted({c for w in words for c in w}))
    near = {w: [x for x in one_edit_away(w, letters) if x in words] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


def test_groups_equal_a_comparison_of_all_words(spark):
    # Made-up words: chains of forms, ties, accents, anagrams and short words.
    often = {"colour": 40, "color": 9, "colr": 9, "colou": 4, "colours": 4, "colourss": 3, "doloré": 6, "dolorè": 6, "dolor": 3, "lodor": 3, "aaaaa": 3, "aaaaaa": 7, "a" * 5000: 3, "b" + "a" * 4999: 6, "rare": 9, "rarer": 2}
    texts = [" ".join([w] * n) for w, n in often.items()] + [None, "", " ", "colour colour colour"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(texts)))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_words(spark, texts):
    assert spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 0


def test_signatures_stay_off_the_driver(spark):
    words = spark.range(50).selectExpr("concat('word', id) AS word", "id AS n")
    plan = near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
